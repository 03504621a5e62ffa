"""Version manifests that track a table's data folders.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses data. Each
write therefore goes to a new folder and then commits a numbered manifest listing the table's
folders. Readers use the highest-numbered manifest, which makes writes atomic.
"""

from __future__ import annotations

import json
from collections.abc import Container, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from keyloom.sources.files import Folder
from keyloom.sources.spec import TableSpec


class Load(NamedTuple):
    """An idempotency key for a write: a source name and a monotonically increasing batch ID."""

    source: str
    batch: int = 0


@dataclass(frozen=True)
class Version:
    """The metadata for one version of a table.

    Attributes:
        number: The version number, incremented on each write; 0 if the table was never written.
        spec: The table spec that the data was written with, including its partition count.
        file_format: The format of the data files.
        folders: The folder of each non-empty partition, relative to the store root.
        loads: The last batch ID applied from each source.
    """

    number: int
    spec: TableSpec
    file_format: str
    folders: Mapping[str, str] = field(default_factory=dict)
    loads: Mapping[str, int] = field(default_factory=dict)

    @property
    def is_divided(self) -> bool:
        """Whether partition pruning applies, i.e. the table is partitioned and has data."""
        return self.spec.is_partitioned and bool(self.folders)

    def includes(self, load: Load | None) -> bool:
        """Return whether ``load`` has already been applied. Always False if ``load`` is None."""
        return load is not None and load.batch <= self.loads.get(load.source, -1)

    def after(self, load: Load | None) -> Version:
        """Return this version with ``load`` recorded as applied."""
        return (
            replace(self, loads={**self.loads, load.source: load.batch})
            if load
            else self
        )

    def only(self, partitions: Container[str]) -> Version:
        """Return a copy pruned to the given partitions."""
        folders = {
            part: path for part, path in self.folders.items() if part in partitions
        }
        return replace(self, folders=folders)

    def emptied(self) -> Version:
        """Return a copy with no data folders or applied loads."""
        return replace(self, folders={}, loads={})


def latest_version(
    folder: Folder, table_name: str, last_seen: int = 0
) -> Version | None:
    """Return the table's current version, or None if it has never been written.

    Given a ``last_seen`` version number, probes forward from that version. Otherwise lists all
    manifests, which gets slower as the version history grows.
    """
    if last_seen and folder.exists(_version_path(table_name, last_seen)):
        while folder.exists(_version_path(table_name, last_seen + 1)):
            last_seen += 1
    elif file_name := folder.last_name(f"{table_name}/versions/*.json"):
        last_seen = int(file_name.removesuffix(".json"))
    else:
        return None
    manifest = json.loads(
        folder.read_text(_version_path(table_name, last_seen)),
        object_hook=_lists_to_tuples,
    )
    return Version(**{**manifest, "spec": TableSpec(**manifest["spec"])})


def list_old_version_files(folder: Folder, table_name: str) -> list[str]:
    """List the manifest paths of all versions except the current one."""
    return [
        f"{table_name}/versions/{name}"
        for name in folder.names(f"{table_name}/versions/*.json")[:-1]
    ]


def publish_version(folder: Folder, table_name: str, version: Version) -> None:
    """Commit ``version`` as current. Fails if another writer already committed that number."""
    folder.publish_text(
        _version_path(table_name, version.number), json.dumps(asdict(version))
    )


def _version_path(table_name: str, version_number: int) -> str:
    return f"{table_name}/versions/{version_number:012d}.json"


def _lists_to_tuples(fields: dict[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }

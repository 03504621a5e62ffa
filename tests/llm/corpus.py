"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 ... !!!",
    "\0",
    "Ünï 😀 中文 İ ß",
    "a" * 200_000,
]

_SYLLABLES = ["ba", "ke", "li", "mu", "no", "pa", "re", "so", "ta", "ve", "wi", "zu"]


def words(
    rng: random.Random, count: int, syllables: list[str] = _SYLLABLES
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, count: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate ``count`` random words, grouped into sentences of up to ten words."""
    tokens = words(rng, count, syllables)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_df(spark, "doc_id bigint, text string", rows)


def make_labelled_documents(
    spark: SparkSession, rows: list[tuple], label_type: str = "int"
) -> list[DataFrame]:
    """Create the documents and labels DataFrames from ``(text, label)`` pairs."""
    labels_df = create_df(
        spark,
        f"doc_id bigint, label {label_type}",
        enumerate(label for _, label in rows),
    )
    return [documents(spark, enumerate(text for text, _ in rows)), labels_df]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a string column per space-separated name, to test collisions with operator columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Iterable[tuple]
) -> str:
    """Write all corpus tables as Parquet and return their directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        create_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the five-word shingles of a text, or a single shingle if it has one to four words."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def min_id_per_component(ids: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}

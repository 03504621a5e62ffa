"""Table schemas and keys for the music catalogue."""

from __future__ import annotations

from keyloom.sources.spec import TableSpec

COUNTRIES = TableSpec("countries", {"name": "string"}, key=("name",))

PERFORMERS = TableSpec(
    "performers",
    {
        "name": "string",
        "country": "string",
        "gender": "string",
        "type": "string",
        "born": "string",
        "died": "string",
        "styles": "array<string>",
    },
    key=("name",),
)

# Change feed of pending edits. Unlike a stored table, it may contain duplicate writes.
PERFORMER_WRITES = TableSpec(
    "performer_writes",
    {"write_id": "bigint", **PERFORMERS.columns, "changed": "array<string>"},
    key=("write_id",),
)

ALBUMS = TableSpec(
    "albums",
    {
        "title": "string",
        "performer": "string",
        "year": "int",
        "country": "string",
        "quality": "string",
        "status": "string",
    },
    key=("title",),
)

ALBUMS_BY_COUNTRY = TableSpec(
    "albums_by_country",
    {"country": "string", "year": "int", **ALBUMS.columns},
    key=("country", "year", "title"),
)

PERFORMERS_BY_STYLE = TableSpec(
    "performers_by_style",
    {"style": "string", "performer": "string"},
    key=("style", "performer"),
)

STYLE_DISTRIBUTION = TableSpec(
    "performers_distribution_by_style",
    {"type": "string", "style": "string", "count": "bigint"},
    key=("type", "style"),
)

# Keyed by rank rather than count, so styles with equal counts do not overwrite each other.
TOP_STYLES = TableSpec(
    "top_ten_styles",
    {"type": "string", "rank": "int", "style": "string", "count": "bigint"},
    key=("type", "rank"),
)

ALBUMS_BY_DECADE = TableSpec(
    "albums_by_decade_and_country",
    {"decade": "string", "country": "string", "album_count": "bigint"},
    key=("decade", "country"),
)

HIGH_VOLUME_DECADES = ALBUMS_BY_DECADE.named("albums_by_decade_and_country_sql")

DERIVED_TABLES = (
    PERFORMERS_BY_STYLE,
    STYLE_DISTRIBUTION,
    TOP_STYLES,
    ALBUMS_BY_DECADE,
    HIGH_VOLUME_DECADES,
)

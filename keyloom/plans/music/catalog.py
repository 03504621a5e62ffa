"""Import and export the music catalogue as headerless CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.joins import union_all
from keyloom.plans.music.tables import ALBUMS, COUNTRIES, DERIVED_TABLES, PERFORMERS
from keyloom.runtime import run_concurrently
from keyloom.sources.csv import QuotedCsv, integer, text, text_list
from keyloom.sources.lines import BULK_LINES, filter_lines_by_file, escape_leading_bom
from keyloom.sources.loading import rejected_rows_spec, reload_csv, upsert_csv
from keyloom.sources.store import Store

PERFORMERS_CSV = QuotedCsv(
    {
        "name": text(),
        "country": text().optional(),
        "gender": text().optional(),
        "type": text().optional(),
        "born": text().optional(),
        "died": text().optional(),
        "styles": text_list().optional(),
    }
)

ALBUMS_CSV = QuotedCsv(
    {
        "performer": text().optional(),
        "title": text(),
        "year": integer().optional(),
        "country": text().optional(),
        "quality": text().optional(),
        "status": text().optional(),
    }
)

COUNTRIES_CSV = QuotedCsv({"name": text()})

CATALOG_FILES = {
    "performers.csv": (PERFORMERS, PERFORMERS_CSV),
    "albums.csv": (ALBUMS, ALBUMS_CSV),
    "countries.csv": (COUNTRIES, COUNTRIES_CSV),
}

EXPORTS_FOLDER = "catalog_exports"


def load_performers(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the performers table from CSV lines, keeping the last record per name."""
    return reload_csv(store.table(PERFORMERS), PERFORMERS_CSV.parse(lines)).read()


def load_albums(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the albums table from CSV lines, keeping the last record per title."""
    return reload_csv(store.table(ALBUMS), ALBUMS_CSV.parse(lines)).read()


def load_catalog(
    store: Store, lines: DataFrame, allow_empty: bool = False
) -> DataFrame:
    """Create the music tables, load the three CSV files and return load statistics.

    ``performers.csv`` and ``albums.csv`` overwrite their tables; ``countries.csv`` is upserted.

    Returns:
        One row per table with counts of input ``lines``, ``rejected`` lines, valid lines
        ``replaced`` by a later line with the same key, and rows ``stored`` after the load.

    Raises:
        FileNotFoundError: If a file is missing or empty and ``allow_empty`` is false. Raised
            before any write.
    """
    if not allow_empty and (
        missing := [
            n for n in CATALOG_FILES if filter_lines_by_file(lines, n).isEmpty()
        ]
    ):
        raise FileNotFoundError(f"missing or empty: {', '.join(missing)}")
    for spec in DERIVED_TABLES:
        store.table(spec).create()
    load_tasks = (partial(_load_file, store, lines, name) for name in CATALOG_FILES)
    return union_all(run_concurrently(store.spark, *load_tasks))


def export_catalog(source: Store, target: Store) -> DataFrame:
    """Export the catalogue as CSV for ``load-catalog`` and read back the exported lines.

    Each run writes a new folder under ``catalog_exports`` in the target and marks it as saved
    once all files are written. Rows containing line breaks do not fit the line-delimited format
    and are quarantined in the target.
    """
    with target.saving(EXPORTS_FOLDER) as folder:
        export_tasks = (
            partial(_export_file, source, target, folder, name)
            for name in CATALOG_FILES
        )
        return union_all(run_concurrently(source.spark, *export_tasks))


def _load_file(store: Store, all_lines: DataFrame, file_name: str) -> DataFrame:
    spec, csv_format = CATALOG_FILES[file_name]
    lines = filter_lines_by_file(all_lines, file_name)
    parsed = csv_format.parse(lines)
    if spec is COUNTRIES:
        stored = upsert_csv(store.table(spec), parsed).read()
        deduplicated = parsed.rows.select(*spec.key).distinct()
    else:
        stored = deduplicated = reload_csv(store.table(spec), parsed).read()
    dfs_by_kind = {
        "lines": lines,
        "rejected": parsed.rejects,
        "winners": deduplicated,
        "stored": stored,
    }
    tagged = union_all(
        df.select(F.lit(name).alias("kind")) for name, df in dfs_by_kind.items()
    )
    return tagged.agg(
        *(F.count_if(F.col("kind") == name).alias(name) for name in dfs_by_kind)
    ).select(
        F.lit(spec.name).alias("table_name"),
        "lines",
        "rejected",
        (F.col("lines") - F.col("rejected") - F.col("winners")).alias("replaced"),
        "stored",
    )


def _export_file(
    source: Store, target: Store, folder: str, file_name: str
) -> DataFrame:
    spec, csv_format = CATALOG_FILES[file_name]
    rows = source.read(spec).withColumn("line", csv_format.line_of_row())
    path = f"{folder}/{file_name}"
    has_line_break = F.concat_ws("", *spec.columns).rlike(r"[\r\n]")
    rejected = rows.filter(has_line_break).withColumn("reason", F.lit("line_break"))
    target.table(rejected_rows_spec(spec.named(f"{spec.name}_export"), spec)).rebuild(
        rejected
    )
    target.writer(
        rows.filter(~has_line_break).select(escape_leading_bom(F.col("line")))
    ).text(path)
    key = csv_format.texts_of_line()[list(csv_format.fields).index(*spec.key)]
    lines = target.reader().text(path).toDF("line")
    return lines.select(
        F.lit(file_name).alias("file_name"), key.alias("row_key"), "line"
    )


def music_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three catalogue CSV files and return load statistics per table."""
    store = Store.scratch(spark, data_dir)
    return load_catalog(store, store.read(BULK_LINES), allow_empty=True)


def music_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all performers, albums and countries as CSV lines in the bulk load format."""
    return export_catalog(Store(spark, data_dir), Store.scratch(spark))


def performers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performers table that loading the export ``performers.csv`` gives."""
    store = Store.scratch(spark, data_dir)
    return load_performers(
        store, filter_lines_by_file(store.read(BULK_LINES), "performers.csv")
    )


def albums_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``albums.csv`` and return the resulting albums table."""
    store = Store.scratch(spark, data_dir)
    return load_albums(
        store, filter_lines_by_file(store.read(BULK_LINES), "albums.csv")
    )

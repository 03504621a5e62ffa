"""Clean performer countries and dates, and report changes and remaining data quality issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.arrays import true_condition_names
from keyloom.functions.dates import complete_partial_date, parse_date_strict
from keyloom.functions.text import fill_blank, is_blank
from keyloom.operators.joins import skew_join
from keyloom.plans.music.decades import filter_albums_with_valid_year
from keyloom.plans.music.tables import ALBUMS, PERFORMERS
from keyloom.sources.store import Store


def get_cleaning_expressions() -> dict[str, Column]:
    """Return the cleaning expressions, keyed by column name."""
    return {
        "country": fill_blank(F.col("country")),
        "born": complete_partial_date(F.col("born")),
        "died": complete_partial_date(F.col("died")),
    }


def clean_in_place(store: Store) -> DataFrame:
    """Fill blank countries and complete partial dates, updating only the changed values."""
    expressions = get_cleaning_expressions()
    changed_cols = true_condition_names(
        {name: ~expr.eqNullSafe(F.col(name)) for name, expr in expressions.items()}
    )
    table = store.table(PERFORMERS)
    updates = (
        table.read()
        .withColumn("changed", changed_cols)
        .filter(F.size("changed") > 0)
        .select(
            "name", "changed", *(expr.alias(name) for name, expr in expressions.items())
        )
    )
    return table.upsert_columns(updates, changed="changed").read()


def clean_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performers with blank countries filled and partial dates completed."""
    return clean_in_place(Store.scratch(spark, data_dir))


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field that cleaning would change."""
    change_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_value"),
            expr.alias("new_value"),
        )
        for name, expr in get_cleaning_expressions().items()
    )
    performers = Store(spark, data_dir).read(PERFORMERS)
    change_log = performers.select("name", F.inline(F.array(*change_structs)))
    return change_log.filter(~F.equal_null("old_value", "new_value"))


def distinct_death_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw death dates in ascending order, for profiling their formats."""
    dates = Store(spark, data_dir).read(PERFORMERS).select("died")
    return dates.filter(~is_blank(F.col("died"))).distinct().orderBy("died")


def performer_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report birth and death dates that are still invalid or inconsistent after cleaning."""
    born, died = F.col("born"), F.col("died")
    failed_checks = true_condition_names(
        {
            "born_invalid": ~is_blank(born) & parse_date_strict(born).isNull(),
            "died_invalid": ~is_blank(died) & parse_date_strict(died).isNull(),
            "died_before_born": parse_date_strict(died) < parse_date_strict(born),
        }
    )
    cleaned = (
        Store(spark, data_dir).read(PERFORMERS).withColumns(get_cleaning_expressions())
    )
    return cleaned.select(
        "name", F.explode(failed_checks).alias("problem"), "born", "died"
    )


def albums_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums released after the year their performer died or disbanded."""
    store = Store(spark, data_dir)
    death_years = (
        store.read(PERFORMERS)
        .select(
            F.col("name").alias("performer"),
            get_cleaning_expressions()["died"].alias("died"),
        )
        .withColumn("last_year", F.year(parse_date_strict(F.col("died"))))
        .dropna(subset="last_year")
    )
    albums = filter_albums_with_valid_year(store.read(ALBUMS)).select(
        "title", "performer", "year"
    )
    return (
        skew_join(albums, death_years, ["performer"])
        .filter(F.col("year") > F.col("last_year"))
        .select(
            *albums.columns,
            "died",
            (F.col("year") - F.col("last_year")).alias("years_after"),
        )
    )

"""Monthly means across a country's stations, and aggregate tables refreshed on every load."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.dates import year_month_key
from keyloom.functions.numbers import finite
from keyloom.operators.joins import skew_join
from keyloom.plans.weather.tables import READINGS, STATION, STATIONS, station_countries
from keyloom.runtime import materialize
from keyloom.sources.records import create_literal_df
from keyloom.sources.spec import TableSpec, hash_partition_expr
from keyloom.sources.store import Store

STORED_SEASONS = TableSpec(
    "stored_seasons",
    {"country": "string", "first_month": "int", "last_month": "int"},
    key=("country", "first_month", "last_month"),
)

MEASURES = ("temperature", "pressure")


@dataclass(frozen=True)
class Season:
    """The scope of a monthly means report: one country and an inclusive range of months."""

    country: str
    first_month: int
    last_month: int

    @classmethod
    def parse(cls, text: str) -> Season:
        """Parse a ``country:first_month-last_month`` string, such as ``FR:3-6``."""
        country, month_range = text.rsplit(":", 1)
        first_month, last_month = month_range.split("-")
        return cls(country, int(first_month), int(last_month))

    def stations(self, store: Store) -> DataFrame:
        """Return the IDs of stations whose country code exactly matches ``country``."""
        stations = station_countries(store.read(STATIONS))
        return stations.filter(F.col("country_code") == self.country).select(STATION)

    def in_months(self) -> Column:
        """Return a predicate for readings within the season's month range."""
        return F.col("month").between(self.first_month, self.last_month)

    @property
    def means_table(self) -> TableSpec:
        """Table spec for the season's stored monthly means."""
        count_columns = {"readings": "bigint", "from_lines": "bigint"}
        columns = {
            "year_month": "string",
            **count_columns,
            **dict.fromkeys(MEASURES, "double"),
        }
        name = f"monthly_means_{self.country}_{self.first_month}_{self.last_month}"
        return TableSpec(name, columns, key=("year_month",))

    @property
    def loaded_table(self) -> TableSpec:
        """Table spec for the keys of the season's readings ingested since it was registered."""
        columns = {name: READINGS.columns[name] for name in READINGS.key}
        name = f"{self.means_table.name}_loaded"
        return TableSpec(
            name,
            columns,
            READINGS.key,
            split_by=(hash_partition_expr("year", "month"),),
        )


FRENCH_SPRING = Season("FR", first_month=3, last_month=6)


def monthly_means(store: Store, season: Season) -> DataFrame:
    """Compute the ``readings`` count and the mean of each measure per ``year`` and ``month``.

    Readings are pre-aggregated by station and month, so the join stays cheap even with skewed
    stations or a large station table.
    """

    def mean_from_partials(measure: str) -> Column:
        return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(
            measure
        )

    partial_aggs = (
        store.read(READINGS)
        .filter(season.in_months())
        .groupBy(STATION, "year", "month")
        .agg(
            F.count("*").alias("readings"),
            *(
                F.sum(finite(F.col(measure))).alias(f"{measure}_sum")
                for measure in MEASURES
            ),
            *(
                F.count(finite(F.col(measure))).alias(f"{measure}_count")
                for measure in MEASURES
            ),
        )
    )
    return (
        partial_aggs.join(season.stations(store), STATION, "left_semi")
        .groupBy("year", "month")
        .agg(F.sum("readings").alias("readings"), *map(mean_from_partials, MEASURES))
        .withColumn("year_month", year_month_key(F.col("year"), F.col("month")))
    )


def store_season(store: Store, season: Season) -> None:
    """Build a season's means table and register it for refresh, unless already registered."""
    if season not in stored_seasons(store):
        means = monthly_means(store, season).withColumn("from_lines", F.lit(0))
        store.table(season.means_table).rebuild(means)
        season_df = create_literal_df(
            store.spark, STORED_SEASONS.columns, [astuple(season)]
        )
        store.table(STORED_SEASONS).upsert(season_df)


def stored_seasons(store: Store) -> list[Season]:
    """Return the seasons registered by :func:`store_season`."""
    table = store.table(STORED_SEASONS)
    return [Season(*row) for row in table.read().collect()] if table.has_files() else []


def refresh_seasons(store: Store, upserted_df: DataFrame) -> None:
    """Recompute the stored means for the months affected by already upserted readings."""
    for season in stored_seasons(store):
        keys = upserted_df.filter(season.in_months()).select(*READINGS.key).distinct()
        season_keys = materialize(
            skew_join(keys, season.stations(store), [STATION], "left_semi")
        )
        affected_months = (
            store.table(season.loaded_table)
            .upsert(season_keys)
            .read()
            .groupBy("year", "month")
            .agg(F.count("*").alias("from_lines"))
            .join(
                season_keys.select("year", "month").distinct(),
                ["year", "month"],
                "left_semi",
            )
        )
        updated_means = monthly_means(store, season).join(
            affected_months, ["year", "month"]
        )
        store.table(season.means_table).upsert(updated_means)

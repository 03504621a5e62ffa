"""Run user-supplied SQL queries and SQL functions against a store's tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.plans.registry import get_store_tables
from keyloom.sources.catalog import register_sql_function, register_namespace, run_sql
from keyloom.sources.spec import TableSpec
from keyloom.sources.store import Store

WIND_SECTOR = {"wind_sector(speed float, direction int)": """
        CASE
            WHEN speed = 0 THEN 'calm'
            WHEN speed BETWEEN 0 AND 120 AND direction BETWEEN 0 AND 360
            THEN array('N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW')[int(round(direction / 45)) % 8]
        END
    """}

WIND_ROSE_QUERY = """
    WITH winds AS (
        SELECT weather_station, wind_speed, wind_sector(wind_speed, wind_direction) AS sector
        FROM raw_weather_data
    ),
    per_station AS (
        SELECT weather_station, sector, count(*) AS winds, sum(wind_speed) AS speeds
        FROM winds
        WHERE sector IS NOT NULL
        GROUP BY weather_station, sector
    )
    SELECT country_code, sector, sum(winds) AS readings,
        sum(winds) / sum(sum(winds)) OVER (PARTITION BY country_code) AS share,
        sum(speeds) / sum(winds) AS mean_speed
    FROM per_station JOIN weather_station ON per_station.weather_station = weather_station.id
    WHERE country_code IS NOT NULL
    GROUP BY country_code, sector
"""


def query_by_sql(
    store: Store,
    text: str,
    functions: Mapping[str, str] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run a SQL query against the store's tables, including quarantine and index tables.

    Tables are available by unqualified name and, if ``namespace`` is given, also by qualified name.
    ``functions`` maps signatures such as ``twice(n int)`` to the SQL expressions that define them.
    """
    for signature, body in (functions or {}).items():
        if not (match := re.fullmatch(r"\s*(\w+)\s*\((.*)\)\s*", signature, re.DOTALL)):
            raise ValueError(
                f"{signature!r} is not a name followed by parameters in brackets"
            )
        register_sql_function(store.spark, *match.groups(), body)
    tables = get_store_tables(store).values()
    if namespace:
        register_namespace(store, tables, namespace)
    return run_sql(store, tables, text)


def store_report(
    store: Store,
    text: str,
    table: str,
    key: Sequence[str],
    functions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite a table with the result of a SQL query, leaving it unchanged on failure."""
    result = query_by_sql(store, text, functions)
    return (
        store.table(TableSpec(table, dict(result.dtypes), tuple(key)))
        .replace(result)
        .read()
    )


def sql_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's wind rose in SQL, using a SQL function for the wind sector."""
    store = Store.scratch(spark, data_dir)
    return store_report(
        store, WIND_ROSE_QUERY, "wind_rose", ["country_code", "sector"], WIND_SECTOR
    )

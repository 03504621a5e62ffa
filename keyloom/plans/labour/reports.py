"""Reports on the stored labour table, all sorted by year in ascending order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.plans.labour.tables import RATE, UNEMPLOYMENT
from keyloom.sources.catalog import run_sql
from keyloom.sources.records import bind_schema
from keyloom.sources.store import Store

# Format strings for a year's rate and its full record. Nulls are rendered as "null".
RATE_LINE = "Year(%s), unemployment %% : %s"
RECORD_LINE = "Year(%s), unemployment %% : %s, footnotes: %s"

HIGH_YEARS_QUERY = """
    SELECT year, unemployed_percentage_to_labor
    FROM unemployment_stats
    WHERE unemployed_percentage_to_labor > :above AND NOT isnan(unemployed_percentage_to_labor)
    ORDER BY year
"""


def unemployment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's unemployment rate with a formatted report line."""
    rates = Store(spark, data_dir).read(UNEMPLOYMENT).select("year", RATE)
    return rates.orderBy("year").withColumn(
        "report_line", F.format_string(RATE_LINE, "year", RATE)
    )


def unemployment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed record and report line for each year. Raises if a column is missing."""
    records = bind_schema(
        Store(spark, data_dir).read(UNEMPLOYMENT), UNEMPLOYMENT.columns
    )
    report_line = F.format_string(RECORD_LINE, "year", RATE, "footnotes")
    return records.orderBy("year").withColumn("report_line", report_line)


def unemployment_high_years(
    spark: SparkSession, data_dir: str, above: float = 8.0
) -> DataFrame:
    """Return the years whose unemployment rate exceeds ``above`` percent, using Spark SQL."""
    return run_sql(
        Store(spark, data_dir), [UNEMPLOYMENT], HIGH_YEARS_QUERY, {"above": above}
    )

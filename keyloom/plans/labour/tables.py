"""Table definitions for the labour statistics. Counts are in thousands of people."""

from __future__ import annotations

from keyloom.sources.lines import lines_table
from keyloom.sources.spec import TableSpec

RATE = "unemployed_percentage_to_labor"

UNEMPLOYMENT_LINES = lines_table("unemployment_lines")

UNEMPLOYMENT = TableSpec(
    "unemployment_stats",
    {
        "year": "bigint",
        "civil_non_institutional_count": "int",
        "civil_labor_count": "int",
        "labor_population_percentage": "double",
        "employed_count": "int",
        "employed_percentage": "double",
        "agriculture_part_count": "int",
        "non_agriculture_part_count": "int",
        "unemployed_count": "int",
        RATE: "double",
        "not_labor_count": "int",
        "footnotes": "string",
    },
    key=("year",),
)

"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from keyloom.functions.arrays import as_set
from keyloom.functions.dates import complete_partial_date, decade_label, year_month_key
from keyloom.functions.instants import epoch_seconds, format_epoch_seconds
from keyloom.functions.numbers import clipped, finite
from keyloom.functions.text import fill_blank, recode, whitespace_tokens, word_terms
from tests.support import assert_rows, create_df

# Each case holds the input data type, the expression and a list of (input, expected) pairs.
CASES = {
    "blank": (
        "string",
        fill_blank,
        [(None, "Unknown"), ("\t ", "Unknown"), (" ", " "), (" x", " x")],
    ),
    "recode with a default": (
        "string",
        lambda value: recode(value, {"Person": "artist"}, F.lit("Unknown")),
        [("Person", "artist"), ("person", "Unknown"), (None, "Unknown")],
    ),
    "recode keeping the rest": (
        "string",
        lambda value: recode(value, {":)": "joy"}, value),
        [(":)", "joy"), ("love", "love"), (None, None)],
    ),
    "tokens": (
        "string",
        whitespace_tokens,
        [(" A\tb!　c ", ["a", "b!　c"]), (None, [])],
    ),
    "terms": (
        "string",
        word_terms,
        [("Neo-Drift's 2", ["Neo", "Drift", "s", "2"]), (None, [])],
    ),
    "set": ("array<string>", as_set, [(["b", None, "a", "b"], ["a", "b"]), (None, [])]),
    "decade": (
        "int",
        decade_label,
        [(1999, "1990-2000"), (2000, "2000-2010"), (None, None)],
    ),
    "month": (
        "int",
        lambda month: year_month_key(F.lit(2014), month),
        [(3, "2014-03"), (None, None)],
    ),
    "partial date": (
        "string",
        complete_partial_date,
        [
            ("1950", "1950-01-01"),
            ("1980-13", "1980-13-01"),
            ("1950\n", "1950\n"),
            (None, None),
        ],
    ),
    "time": (
        "timestamp_ntz",
        lambda timestamp: format_epoch_seconds(epoch_seconds(timestamp)),
        [
            (datetime(1969, 12, 31, 23, 59, 59, 999_999), "1969-12-31 23:59:59"),
            (datetime(2014, 3, 9, 2, 30), "2014-03-09 02:30:00"),
        ],
    ),
    "finite": (
        "double",
        finite,
        [(1.5, 1.5), (float("nan"), None), (float("-inf"), None)],
    ),
    "clipped": (
        "double",
        lambda value: clipped(value, 2),
        [(9.0, 2), (-9.0, -2), (None, None)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    data_type, expression, pairs = CASES[case]
    input_df = create_df(spark, f"value {data_type}", [(value,) for value, _ in pairs])
    result_df = input_df.select(expression(F.col("value")))
    assert_rows(result_df, [(expected,) for _, expected in pairs], ordered=True)

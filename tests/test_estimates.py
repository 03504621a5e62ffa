"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import bisect
from collections import Counter

from keyloom.plans.messages.trends import approx_frequent_tokens
from keyloom.plans.messages.windows import stream_approx_keyword_reach
from keyloom.plans.music.decades import approx_performers_by_decade_country
from keyloom.plans.weather.climate import approx_temperature_quantiles
from tests.support import run_duckdb, tokenize_message, to_tuples, write_tables

EXACT_PERFORMERS_SQL = """
    SELECT country, coalesce(decade, 'all'), count(*), count(DISTINCT performer)
    FROM (
        SELECT *, (year // 10 * 10) || '-' || (year::BIGINT // 10 * 10 + 10) AS decade FROM albums
    )
    WHERE year >= 1900 AND performer IS NOT NULL AND country <> 'Unknown'
    GROUP BY country, ROLLUP (decade)
"""

EXACT_REACH_SQL = r"""
    SELECT CASE WHEN token LIKE '%)' THEN 'joy' WHEN token LIKE '%(' THEN 'sadness' ELSE token END,
        (time_bucket(INTERVAL 10 MINUTE, received_at) + INTERVAL 10 MINUTE)::VARCHAR,
        count(*), count(DISTINCT user_id)
    FROM (
        SELECT *, unnest(regexp_extract_all(lower(text), '[^ \x09-\x0D]+')) AS token FROM messages
    )
    WHERE token IN ('love', 'hate', ':)', ':-)', ':(', ':-(')
    GROUP BY ALL
"""

SORTED_TEMPERATURES_SQL = """
    SELECT country_code, month, list(temperature ORDER BY temperature)
    FROM raw_weather_data r JOIN weather_station s ON r.weather_station = s.id
    WHERE country_code IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
"""


def assert_distinct_counts(estimated, exact):
    """Assert the last column is within 5% or 2, whichever is larger, and the rest match exactly."""
    for actual, expected in zip(
        sorted(to_tuples(estimated)), sorted(to_tuples(exact)), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert abs(actual[-1] - expected[-1]) <= max(2, 0.05 * expected[-1])


def assert_frequent_tokens(spark, data_dir):
    texts = to_tuples(run_duckdb(data_dir, "SELECT text FROM messages"))
    counts = Counter(token for (text,) in texts for token in tokenize_message(text))
    total = counts.total()
    rows = to_tuples(approx_frequent_tokens(spark, data_dir))
    reported_tokens = {token for token, _, _ in rows}
    assert len(reported_tokens) == len(rows)
    assert reported_tokens >= {
        token for token, count in counts.items() if count >= 0.002 * total
    }
    for token, estimate, reported_total in rows:
        assert reported_total == total and counts[token] >= 0.001 * total
        assert abs(estimate - counts[token]) <= 0.001 * total


def test_distinct_performers(spark, data_dir):
    estimated = approx_performers_by_decade_country(spark, data_dir)
    assert_distinct_counts(estimated, run_duckdb(data_dir, EXACT_PERFORMERS_SQL))


def test_keyword_reach(spark, data_dir):
    estimated = stream_approx_keyword_reach(spark, data_dir)
    assert_distinct_counts(estimated, run_duckdb(data_dir, EXACT_REACH_SQL))


def test_temperature_quantiles(spark, data_dir):
    estimated = sorted(to_tuples(approx_temperature_quantiles(spark, data_dir)))
    exact = sorted(to_tuples(run_duckdb(data_dir, SORTED_TEMPERATURES_SQL)))
    for actual, (country, month, values) in zip(estimated, exact, strict=True):
        assert actual[:3] == (country, month, len(values))
        tolerance = 0.01 * len(values) + 1
        for quantile, value in zip((0.05, 0.5, 0.95), actual[3:], strict=True):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_frequent_tokens(spark, data_dir):
    assert_frequent_tokens(spark, data_dir)


def test_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    # Synthetic messages: a few tokens near the frequency thresholds among 100,000 that occur once.
    def make_text(message_id):
        common_tokens = [
            f"every{step}" for step in (1, 4, 5, 9, 11) if message_id % step == 0
        ]
        return " ".join(
            [*common_tokens, *(f"{message_id}_{position}" for position in range(100))]
        )

    messages = [
        {"message_id": message_id, "text": make_text(message_id)}
        for message_id in range(1000)
    ]
    assert_frequent_tokens(spark, write_tables(tmp_path, messages=messages))

"""Check that approximate reports match the exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import UTC

import pytest

from tests.helpers import to_records, run_sql, table, to_tuples
from threadwarden.operators import sketches
from threadwarden.plans import reports_sql


def scored_messages(data_dir):
    arrivals = {
        row["msg_offset"]: row["arrived_at"]
        for row in table(data_dir, "scored_messages")
    }
    decoded = run_sql(data_dir, reports_sql.DECODE_SCORED_MESSAGES).to_pylist()
    return [{**row, "arrived_at": arrivals[row["msg_offset"]]} for row in decoded]


def assert_approx_percentile(value, percentile, values):
    assert value in values
    assert sum(x < value for x in values) <= (percentile + 0.5) / 100 * len(values)
    assert sum(x <= value for x in values) >= (percentile - 0.5) / 100 * len(values)


def assert_frequency_estimates(actual, exact):
    total = exact.total()
    assert {name for name, n in exact.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, reported_total in actual:
        assert reported_total == total
        assert abs(estimate - exact[name]) <= 0.0025 * total <= exact[name]


@pytest.mark.query("approx_daily_offenders")
def test_daily_offenders(result, data_dir):
    by_day = defaultdict(list)
    for row in scored_messages(data_dir):
        if row["user_name"] is not None:
            by_day["all"].append(row)
            by_day[str(row["arrived_at"].date())].append(row)

    actual = to_records(result)

    assert sorted(day["day_name"] for day in actual) == sorted(by_day)
    for day in actual:
        rows = by_day[day["day_name"]]
        assert day["n_messages"] == len(rows)
        flagged = [row for row in rows if row["label"]]
        for column, subset in [("n_users", rows), ("n_offenders", flagged)]:
            exact = len({row["user_name"] for row in subset})
            assert abs(day[column] - exact) <= max(2, 0.05 * exact)


@pytest.mark.query("approx_frequent_offenders")
def test_frequent_offenders(result, data_dir):
    flagged = (row["user_name"] for row in scored_messages(data_dir) if row["label"])
    exact = Counter(name for name in flagged if name is not None)
    assert_frequency_estimates(to_tuples(result), exact)


def test_frequent_offenders_when_cardinality_exceeds_sketch_capacity(spark):
    scored_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN -floor(sqrt(id / 60)) ELSE id END)"
        " AS user_name",
        "2 AS label",
    )
    exact = Counter(name for name, _ in to_tuples(scored_df))
    assert_frequency_estimates(to_tuples(sketches.frequent_offenders(scored_df)), exact)


@pytest.mark.query("approx_length_quantiles")
def test_length_quantiles(result, data_dir):
    texts = (row["comment_text"] for row in table(data_dir, "video_comments"))
    lengths = [len(text.split()) for text in texts if text is not None]
    actual = to_tuples(result)
    assert [percentile for percentile, _, _ in actual] == [25, 50, 75, 90, 95, 99]
    assert {n_rows for _, _, n_rows in actual} == {len(lengths)}
    for percentile, length, _ in actual:
        assert_approx_percentile(length, percentile, lengths)


@pytest.mark.query("approx_delay_quantiles")
def test_delay_quantiles(result, data_dir):
    delays = defaultdict(list)
    for row in scored_messages(data_dir):
        if row["event_time"]:
            arrived_at = row["arrived_at"]
            event_time = row["event_time"].replace(tzinfo=UTC)
            delays[arrived_at.date()].append(
                math.floor((arrived_at - event_time).total_seconds())
            )
    actual = to_tuples(result)
    expected_keys = [
        (day, percentile) for day in sorted(delays) for percentile in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in actual) == expected_keys
    for day, percentile, delay, n_messages in actual:
        assert n_messages == len(delays[day])
        assert_approx_percentile(delay, percentile, delays[day])

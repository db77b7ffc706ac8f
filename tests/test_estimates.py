"""Test approximate aggregation and forecasting jobs against exact values and held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import NEW_YEAR, collect_row_counts, make_df
from tests.comparing import run_sql
from topicmill.operators.forecast import WEEK_HOURS, forecast_week
from topicmill.operators.traffic import (
    estimate_distinct_users,
    find_idle_periods,
    size_percentiles,
)
from topicmill.plans import topics
from topicmill.plans.equivalent_sql import with_shared_relations

QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}


def _approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_approx_distinct_users_on_edge_case_data(spark, awkward_dir):
    query = with_shared_relations(
        "SELECT topic, timestamp, address FROM addressed_records"
    )
    daily_addresses = defaultdict(list)
    for row in run_sql(awkward_dir, query).to_pylist():
        daily_addresses[row["topic"], row["timestamp"].date()].append(row["address"])
    estimates = topics.approx_distinct_users(spark, awkward_dir).collect()
    counts = {
        topic_and_day: len(addresses)
        for topic_and_day, addresses in daily_addresses.items()
    }
    assert {(row.topic, row.day): row.messages for row in estimates} == counts
    for row in estimates:
        trailing_week = [
            set(daily_addresses[row.topic, row.day - timedelta(days=days_ago)])
            for days_ago in range(7)
        ]
        assert row.day_users == _approx_count(len(trailing_week[0]))
        assert row.week_users == _approx_count(len(set.union(*trailing_week)))


def test_distinct_user_estimates_are_accurate_at_high_cardinality(spark):
    records_df = spark.range(400_000).selectExpr(
        "'t' AS topic",
        "timestamp_seconds(id div 100000 * 3 * 86400) AS timestamp",
        "string(id - id div 100000 * 50000) AS address",
    )
    estimates = estimate_distinct_users(records_df).orderBy("day").collect()
    assert [row.day_users for row in estimates] == _approx_count([100_000] * 4)
    assert [row.week_users for row in estimates] == _approx_count(
        [100_000, 150_000, 200_000, 200_000]
    )


def _assert_percentiles(row, sizes):
    assert (row.messages, row.min_bytes, row.max_bytes) == (
        len(sizes),
        min(sizes),
        max(sizes),
    )
    for name, q in QUANTILES.items():
        assert row[name] in sizes
        assert sum(size < row[name] for size in sizes) / len(sizes) <= q + 0.001
        assert sum(size <= row[name] for size in sizes) / len(sizes) >= q - 0.001


def test_size_percentiles_on_edge_case_data(spark, awkward_dir):
    query = (
        "SELECT topic, list(octet_length(value)) FROM topic_messages "
        "WHERE value IS NOT NULL GROUP BY topic"
    )
    sizes = dict(map(dict.values, run_sql(awkward_dir, query).to_pylist()))
    for row in topics.approx_message_sizes(spark, awkward_dir).collect():
        _assert_percentiles(row, sizes.pop(row.topic))
    assert not sizes


def test_size_percentiles_for_small_and_large_topics(spark):
    rng = random.Random(4)
    counts = (1, 2, 3, 20, 60_000)
    sizes = {str(n): [int(rng.expovariate(1 / 90)) for _ in range(n)] for n in counts}
    rows = [(topic, bytes(size)) for topic in sizes for size in sizes[topic]]
    for row in size_percentiles(
        make_df(spark, rows, "topic STRING, value BINARY")
    ).collect():
        _assert_percentiles(row, sizes[row.topic])


def _sum_squared_errors(rows, column):
    return sum((row[column] - row["actual"]) ** 2 for row in rows)


def _generate_traffic(spark, rate):
    """Generate four weeks of synthetic messages with Poisson-like noise around an hourly rate."""
    rng = random.Random(6)
    means = map(rate, range(4 * WEEK_HOURS))
    rows = [
        (
            NEW_YEAR + timedelta(hours=hour),
            max(round(rng.gauss(mean, math.sqrt(mean))), 0),
        )
        for hour, mean in enumerate(means)
    ]
    hourly_counts_df = make_df(spark, rows, "timestamp TIMESTAMP, n INT")
    return hourly_counts_df.selectExpr(
        "'t' AS topic", "timestamp", "explode(array_repeat(0, n))"
    )


def _seasonal_rate(hour):
    return (
        200
        * (1.5 + math.sin(hour * math.tau / 24))
        * (0.6 if hour % WEEK_HOURS >= 120 else 1)
    )


@pytest.mark.parametrize(
    "rate",
    [
        pytest.param(_seasonal_rate, id="steady"),
        pytest.param(
            lambda hour: _seasonal_rate(hour) * (1 + hour / 2000), id="growing"
        ),
        pytest.param(
            lambda hour: 0 if 390 < hour < 400 else _seasonal_rate(hour), id="outage"
        ),
        pytest.param(
            lambda hour: 60_000 if hour == 200 else _seasonal_rate(hour), id="storm"
        ),
        pytest.param(
            lambda hour: 3000 if hour % WEEK_HOURS == 3 else _seasonal_rate(hour),
            id="spike",
        ),
        pytest.param(
            lambda hour: 0 if hour < WEEK_HOURS else _seasonal_rate(hour), id="young"
        ),
    ],
)
def test_forecast_beats_seasonal_naive_baseline(spark, rate):
    rows = forecast_week(
        _generate_traffic(spark, rate), topics.FORECAST_START
    ).collect()
    assert _sum_squared_errors(rows, "forecast") < 0.85 * _sum_squared_errors(
        rows, "baseline"
    )


def test_forecast_beats_seasonal_naive_baseline_on_sample_data(spark, sample_dir):
    rows = topics.forecast_topic_volume(spark, sample_dir).collect()
    assert _sum_squared_errors(rows, "forecast") < _sum_squared_errors(rows, "baseline")


def test_forecast_has_no_leakage_from_holdout_week(spark):
    forecast_dfs = [
        forecast_week(_generate_traffic(spark, rate), topics.FORECAST_START).drop(
            "actual"
        )
        for rate in (
            _seasonal_rate,
            lambda hour: _seasonal_rate(hour) if hour < 3 * WEEK_HOURS else 1,
        )
    ]
    assert collect_row_counts(forecast_dfs[0]) == collect_row_counts(forecast_dfs[1])


def test_forecast_job_on_edge_case_data(spark, awkward_dir):
    message_hours = run_sql(
        awkward_dir, "SELECT topic, date_trunc('hour', timestamp) FROM topic_messages"
    )
    counts = Counter(tuple(row.values()) for row in message_hours.to_pylist())
    rows = topics.forecast_topic_volume(spark, awkward_dir).toArrow().to_pylist()
    assert (
        len({(row["topic"], row["hour_start"]) for row in rows})
        == len(rows)
        == 4 * WEEK_HOURS
    )
    for topic, hour, actual, baseline, forecast in map(dict.values, rows):
        assert (actual, baseline) == (
            counts[topic, hour],
            counts[topic, hour - timedelta(weeks=1)],
        )
        assert 0 <= forecast < math.inf


def test_forecast_uses_older_history_but_tracks_recent_weeks(spark):
    recent_df = _generate_traffic(spark, _seasonal_rate)
    high_volume_df = _generate_traffic(spark, lambda hour: 2 * _seasonal_rate(hour))
    history_dfs = [
        high_volume_df.withColumn(
            "timestamp", F.col("timestamp") - timedelta(weeks=weeks)
        )
        for weeks in (4, 8, 12)
    ]
    totals = [
        forecast_week(
            reduce(DataFrame.union, history_dfs[:n], recent_df), topics.FORECAST_START
        )
        .agg(F.sum("forecast"), F.sum("actual"))
        .first()
        for n in (2, 3)
    ]
    assert totals[0][0] != totals[1][0]
    assert all(
        forecast == pytest.approx(actual, rel=0.2) for forecast, actual in totals
    )


def test_forecast_is_robust_to_old_outlier_timestamp(spark):
    traffic_df = _generate_traffic(spark, _seasonal_rate).select("topic", "timestamp")
    outlier_df = make_df(
        spark, [("t", NEW_YEAR.replace(year=1901))], "topic STRING, at TIMESTAMP"
    )
    totals = [
        forecast_week(messages_df, topics.FORECAST_START)
        .agg(F.sum("forecast"))
        .first()[0]
        for messages_df in (traffic_df, traffic_df.union(outlier_df))
    ]
    assert totals[1] == pytest.approx(totals[0])


def test_find_idle_periods_reports_ongoing_outage(spark):
    times = {"stopped": [0, 600], "running": range(0, 54_601, 600)}
    rows = [
        (topic, NEW_YEAR + timedelta(seconds=s))
        for topic in times
        for s in times[topic]
    ]
    messages_df = make_df(spark, rows, "topic STRING, timestamp TIMESTAMP")
    columns = ("topic", "silent_s", "ongoing")
    assert collect_row_counts(find_idle_periods(messages_df).select(*columns)) == {
        ("stopped", 54_000, True): 1
    }
    next_day_df = find_idle_periods(
        messages_df, as_of=NEW_YEAR + timedelta(days=1)
    ).select(*columns)
    assert collect_row_counts(next_day_df) == {
        ("stopped", 85_800, True): 1,
        ("running", 31_800, True): 1,
    }

"""Test operators that split skewed groups across tasks against plain Python reference results."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import NEW_YEAR, collect_row_counts, make_df
from topicmill.operators import consumers, joins
from topicmill.operators.history import name_history
from topicmill.operators.identities import link_identities
from topicmill.operators.ordered import (
    running_max,
    running_sum,
    with_next_flagged,
    with_preceding,
)


def test_running_aggregates_are_independent_of_block_size(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), n, rng.choice([None, *range(-5, 99)])) for n in range(400)
    ]
    expected, preceding_values = {}, defaultdict(list)
    for key, n, value in rows:
        expected[
            n, sum(preceding_values[key]), max(preceding_values[key], default=None)
        ] = 1
        preceding_values[key] += [] if value is None else [value]
    df = make_df(spark, rows, "k STRING, n INT, v INT")
    aggregates = {"s": running_sum("v"), "m": running_max("v")}
    for block_size in (1, 7, 1000):
        result_df = with_preceding(
            df, ["k"], F.expr(f"n div {block_size}"), ["n"], **aggregates
        )
        assert collect_row_counts(result_df.select("n", "s", "m")) == expected


def test_with_next_flagged_spans_partitions_without_flagged_rows(spark):
    flagged = [3, 4, 700]
    df = make_df(spark, [(n,) for n in range(1000)], "n INT")
    result_df = with_next_flagged(
        df.withColumn("flag", F.col("n").isin(flagged)), ["n"], "flag"
    )
    assert collect_row_counts(result_df.select("n", "next.n")) == {
        (n, min((candidate for candidate in flagged if candidate > n), default=None)): 1
        for n in range(1000)
        if n not in flagged
    }


def test_name_history_merges_hot_key_with_tied_timestamps_across_partitions(
    spark, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        name
        for name, count in zip("ABABCA", (1, 700, 3, 2, 290, 4))
        for _ in range(count)
    ]
    rows = [("hot", NEW_YEAR, 0, n, name, "x") for n, name in enumerate(names)]
    rows += [
        (address, NEW_YEAR + timedelta(seconds=n), 0, -n, "AB"[n % 2], "x")
        for address in "az"
        for n in range(200)
    ]
    base_schema = "address STRING, timestamp TIMESTAMP, partition INT, offset BIGINT"
    history_df = name_history(
        make_df(spark, rows, f"{base_schema}, firstName STRING, lastName STRING")
    )

    expected = []
    for address, address_rows in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(address_rows, key=lambda row: row[4])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (address, version, run[0][4], "x", run[0][1], end_time, len(run))
            )
    assert (
        sorted(tuple(row.values()) for row in history_df.toArrow().to_pylist())
        == expected
    )


def test_link_identities_handles_long_chains_and_large_star_graphs(spark):
    chain = [f"c{n:03}" for n in range(400)]
    star = [f"s{n:04}" for n in range(2000)]
    rows = [(a.encode(), member) for a, b in pairwise(chain) for member in (a, b)]
    rows += [(b"shared", member) for member in star] + [(None, "alone"), (None, "c007")]
    components = (chain, star, ["alone"])
    expected = {
        (member, component[0], len(component))
        for component in components
        for member in component
    }
    result_df = link_identities(
        make_df(spark, rows + rows[:9], "key BINARY, address STRING")
    )
    assert collect_row_counts(result_df) == dict.fromkeys(expected, 1)


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, configured, monkeypatch, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    for width, expect_broadcast in ((1, True), (1000, False)):
        lookup_df = spark.range(50).withColumn("text", F.repeat(F.lit("x"), width))
        joined_df = spark.range(99).join(joins.broadcast_if_small(lookup_df), "id")
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out, joined_df.count()) == (
            expect_broadcast,
            50,
        )


@pytest.fixture
def nothing_is_small(configured, monkeypatch):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configured({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


def _make_skewed_df(spark):
    """Build a DataFrame where half the keys are 7, a quarter are null, and the rest are unique."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END AS k"
    return spark.range(0, 32_000, numPartitions=32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    skewed_df = _make_skewed_df(spark)
    lookup_df = make_df(spark, zip([7, 7, 9, -1, None], "abcde"), "k INT, v STRING")
    assert collect_row_counts(
        joins.join_lookup(skewed_df, lookup_df, ["k"], how)
    ) == collect_row_counts(skewed_df.join(lookup_df, "k", how))


def test_salted_join_distributes_identical_rows_across_tasks(
    spark, nothing_is_small, configured
):
    configured({"spark.sql.shuffle.partitions": "32"})
    joined_df = joins.join_lookup(
        _make_skewed_df(spark), spark.range(999).toDF("k"), ["k"], "left"
    )
    rows_per_task = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert rows_per_task.total() == 32_000 and max(rows_per_task.values()) < 5000


def test_link_identities_handles_graph_shrinking_below_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    chain = [f"c{n:02}" for n in range(80)]
    rows = [(a.encode(), member) for a, b in pairwise(chain) for member in (a, b)]
    result_df = link_identities(make_df(spark, rows, "key BINARY, address STRING"))
    assert collect_row_counts(result_df) == {
        (member, chain[0], len(chain)): 1 for member in chain
    }


@pytest.mark.parametrize("commit_repeats", [1, 100_000])
def test_daily_delay_bounds_block_size_when_end_offset_is_committed_early(
    spark, monkeypatch, commit_repeats
):
    max_block_sizes = []

    def with_preceding_spy(df, keys, block, order, **aggregates):
        max_block_sizes.append(
            df.groupBy(*keys, block).count().agg(F.max("count")).first()[0]
        )
        return with_preceding(df, keys, block, order, **aggregates)

    monkeypatch.setattr(consumers, "with_preceding", with_preceding_spy)
    topic_partition_exprs = ("'t' AS topic", "0 AS partition")
    messages_df = spark.range(400_000).selectExpr(
        *topic_partition_exprs, "id AS offset", "timestamp_millis(id) AS timestamp"
    )
    commits_df = spark.range(commit_repeats).selectExpr(
        *topic_partition_exprs,
        "'g' AS group_id",
        "400000L AS committed_offset",
        "timestamp_millis(id + 1000) AS committed_at",
    )
    (row,) = consumers.daily_delay(messages_df, commits_df).collect()
    assert (row.handled, row.pending, row.max_delay_s) == (400_000, 0, 1)
    assert row.mean_delay_s == pytest.approx(sum(range(1001)) / 1000 / 400_000)
    assert max(max_block_sizes) <= 2**16 + 1

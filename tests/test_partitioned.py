"""Tests for partitioned tables: streaming micro-batches and audited daily loads."""

from datetime import date

import pytest

from tests.builders import (
    ANN,
    BO,
    NULL_USER,
    collect_row_counts,
    make_df,
    make_message,
    make_messages_df,
)
from tests.failures import SimulatedCrash, simulate_crash, reset_catalog
from topicmill.errors import TableExists
from topicmill.operators.daily_loads import load_audited_days, build_load_report
from topicmill.operators.validation import USER_RECORD
from topicmill.sources import partitioned
from topicmill.sources.partitioned import PartitionedTable
from topicmill.streaming.runner import in_few_files

DAY_SECONDS = 86_400


def test_write_batch_is_idempotent_across_crashes(spark, warehouse):
    table = warehouse.batch_table().ensure()
    with simulate_crash(PartitionedTable, "adopt"), pytest.raises(SimulatedCrash):
        table.write_batch(make_df(spark, [BO]), 0)
    assert table.read().isEmpty()
    assert table.write_batch(make_df(spark, [ANN]), 0)
    assert not table.write_batch(make_df(spark, [BO]), 0)
    assert collect_row_counts(table.read()) == {ANN: 1}

    # Simulate a partially written batch directory that was never registered in the catalog.
    spark.sql(
        f"ALTER TABLE {table.partitions.name} DROP PARTITION (fold_level=0, first_batch=0)"
    )
    table.write_batch(make_df(spark, [ANN, BO]), 0)
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1}


def test_batch_compaction_reduces_file_count_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(partitioned, "BATCHES_PER_FOLD", 2)
    table = warehouse.batch_table().ensure("n BIGINT")
    table.write_batch(make_df(spark, [(-1,)], "n BIGINT"), -1)
    for batch_id in range(9):
        for _ in range(2):
            table.fold(batch_id, in_few_files)
            table.write_batch(make_df(spark, [(batch_id,)], "n BIGINT"), batch_id)
        assert sorted(table.read().collect()) == [(n,) for n in range(-1, batch_id + 1)]
    reset_catalog(warehouse)
    files = table.stored().selectExpr("input_file_name()")
    assert sorted(collect_row_counts(files).values()) == [1, 1, 8]
    assert table.stored(before=8).count() == 9


def test_batch_table_rejects_existing_regular_table(warehouse):
    warehouse.table().create()
    with pytest.raises(TableExists, match="batch by batch"):
        warehouse.batch_table().ensure()


def test_daily_partitions_are_published_or_quarantined_atomically_and_once(
    spark, warehouse
):
    def make_daily_messages(day_offset, valid_count):
        values = [*[ANN] * valid_count, None, b"noise"]
        return [
            make_message(n, value, second=day_offset * DAY_SECONDS)
            for n, value in enumerate(values)
        ]

    table, quarantine = map(warehouse.partitioned_table, ("daily", "held"))
    output_tables = (table, quarantine, warehouse.table("verdicts"))
    messages = make_messages_df(
        spark,
        *make_daily_messages(0, valid_count=18),
        *make_daily_messages(1, valid_count=17),
    )
    with simulate_crash(PartitionedTable, "adopt"), pytest.raises(SimulatedCrash):
        load_audited_days(messages, USER_RECORD, *output_tables)
    assert table.read().isEmpty() and quarantine.read().isEmpty()
    with simulate_crash(output_tables[2], "append"), pytest.raises(SimulatedCrash):
        load_audited_days(messages, USER_RECORD, *output_tables)
    reset_catalog(warehouse)
    for _ in range(2):
        load_audited_days(messages, USER_RECORD, *output_tables)

    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert collect_row_counts(table.read()) == {
        (*ANN, first_day): 18,
        (*NULL_USER, first_day): 2,
    }
    assert collect_row_counts(build_load_report(*output_tables)) == {
        (first_day, 20, 1, True, 20, 0, 1): 1,
        (second_day, 19, 1, False, 0, 19, 0): 1,
    }

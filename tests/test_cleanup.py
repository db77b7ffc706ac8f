import pytest

from tests.builders import (
    ANN,
    BO,
    CY,
    NULL_USER,
    SWAPPED_ID,
    collect_row_counts,
    make_df,
    make_message,
    make_messages_df,
    encode_value,
)
from topicmill.errors import TopicmillError
from topicmill.model import MAIN_TOPIC, USER_SCHEMA
from topicmill.operators import cleanup
from topicmill.operators.cleanup import (
    deduplicate,
    find_deleted_addresses,
    erase_addresses,
    repair_from_messages,
)
from topicmill.operators.decoding import at_risk_of_misdecoding
from topicmill.plans.tables import repair_misdecoded_rows

USER_WITH_OFFSET_SCHEMA = f"topic STRING, partition INT, offset BIGINT, {USER_SCHEMA}"


def _get_input_files(table):
    return set(collect_row_counts(table.read().selectExpr("input_file_name()")))


def test_deduplicate_reports_removed_counts_and_is_idempotent(spark, warehouse):
    table = warehouse.table().create()
    partly_null_user = (None, "A", None)
    blank_user = ("", "", "")
    table.append(
        make_df(
            spark,
            [
                ANN,
                ANN,
                ANN,
                NULL_USER,
                NULL_USER,
                partly_null_user,
                partly_null_user,
                blank_user,
            ],
        )
    )
    assert deduplicate(table)[1:] == (2, 3)
    assert collect_row_counts(table.read()) == {
        ANN: 1,
        partly_null_user: 1,
        blank_user: 1,
    }
    files = table.read().inputFiles()
    assert deduplicate(table)[1:] == (0, 0)
    assert table.read().inputFiles() == files


def test_deduplicate_rejects_streaming_state_table(warehouse):
    warehouse.batch_table().ensure()
    with pytest.raises(TopicmillError, match="not an ordinary table"):
        deduplicate(warehouse.table())


def test_key_is_deleted_only_if_latest_message_is_tombstone(spark, registry):
    messages = make_messages_df(
        spark,
        *[
            make_message(0, ANN, "gone"),
            make_message(1, None, "gone", second=9),
            make_message(2, BO, "gone"),
        ],
        *[make_message(3, None, "back"), make_message(4, CY, "back")],
        *[make_message(5, CY, key=None), make_message(6, None, key=None)],
    )
    assert collect_row_counts(find_deleted_addresses(messages, registry)) == {
        (ANN[0],): 1,
        (BO[0],): 1,
    }


@pytest.mark.parametrize("max_named_files", [0, 10])
def test_erase_addresses_rewrites_only_affected_files_and_is_idempotent(
    spark, warehouse, monkeypatch, max_named_files
):
    monkeypatch.setattr(cleanup, "MAX_NAMED_FILES", max_named_files)
    table = warehouse.table().create()
    rows = [
        (0, *BO),
        (1, *ANN),
        (1, " ANN@a.test", "x", "y"),
        (1, *NULL_USER),
        (2, *CY),
    ]
    table.append(
        make_df(spark, rows, f"n INT, {USER_SCHEMA}").repartitionById(3, "n").drop("n")
    )
    files_before = _get_input_files(table)
    addresses = make_df(spark, [(ANN[0],)], "address STRING")
    assert erase_addresses(table, addresses) == 2
    assert collect_row_counts(table.read()) == {BO: 1, NULL_USER: 1, CY: 1}
    files_after = _get_input_files(table)
    assert len(files_before & files_after) == (2 if max_named_files else 0)
    assert erase_addresses(table, addresses) == 0
    assert _get_input_files(table) == files_after


def test_repair_updates_rows_in_place_and_is_idempotent(spark, warehouse, registry):
    swapped_user = (BO[0], BO[2], BO[1])
    values = [ANN, encode_value(swapped_user, SWAPPED_ID), CY, b"noise"]
    messages = make_messages_df(
        spark, *[make_message(n, value) for n, value in enumerate(values)]
    )
    stored_rows = [
        (MAIN_TOPIC, 0, n, *user)
        for n, user in enumerate([NULL_USER, swapped_user, CY, NULL_USER, BO])
    ]
    table = warehouse.table().create(USER_WITH_OFFSET_SCHEMA)
    table.append(
        make_df(spark, stored_rows, USER_WITH_OFFSET_SCHEMA).repartitionByRange(
            5, "offset"
        )
    )
    files_before = _get_input_files(table)

    repaired_df = repair_from_messages(table, messages, registry)
    assert collect_row_counts(repaired_df.select("offset", "damage")) == {
        (0, "nulled"): 1,
        (1, "wrong"): 1,
    }
    users = [row[3:] for row in table.read().orderBy("offset").collect()]
    assert users == [ANN, BO, CY, NULL_USER, BO]
    files_after = _get_input_files(table)
    assert len(files_before & files_after) == 3
    assert repair_from_messages(table, messages, registry).isEmpty()
    assert _get_input_files(table) == files_after


def test_repair_preserves_row_count_when_message_was_loaded_twice(
    spark, warehouse, registry
):
    table = warehouse.table().create(USER_WITH_OFFSET_SCHEMA)
    table.append(
        make_df(spark, [(MAIN_TOPIC, 0, 0, *NULL_USER)] * 2, USER_WITH_OFFSET_SCHEMA)
    )
    repair_from_messages(table, make_messages_df(spark, make_message(0, ANN)), registry)
    assert collect_row_counts(table.read()) == {(MAIN_TOPIC, 0, 0, *ANN): 2}


def test_only_messages_decoded_differently_across_schema_versions_are_at_risk(
    spark, registry
):
    messages = make_messages_df(
        spark,
        *[make_message(0, ANN), make_message(1, encode_value(ANN, SWAPPED_ID))],
        *[
            make_message(2, ANN, topic="signups"),
            make_message(3, ANN, topic="unregistered"),
        ],
    )
    assert collect_row_counts(
        at_risk_of_misdecoding(messages, registry).select("offset")
    ) == {(1,): 1, (2,): 1}


def test_repair_job_is_idempotent(spark, warehouse, awkward_dir):
    assert not repair_misdecoded_rows(spark, awkward_dir, warehouse=warehouse).isEmpty()
    repaired_row_counts = collect_row_counts(
        warehouse.table("users_of_all_topics").read()
    )
    assert repair_misdecoded_rows(spark, awkward_dir, warehouse=warehouse).isEmpty()
    assert (
        collect_row_counts(warehouse.table("users_of_all_topics").read())
        == repaired_row_counts
    )

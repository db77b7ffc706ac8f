"""Tests for the physical plan properties that keep jobs fast at scale."""

import re

import pytest

from tests.builders import collect_row_counts, make_df
from topicmill.cli import get_builtin_jobs
from topicmill.functions.avro import avro_decode
from topicmill.functions.avro_schema import AvroSchema, Field
from topicmill.functions.columns import DAY, HOUR, normalise_email, to_micros
from topicmill.model import MAIN_TOPIC
from topicmill.operators.copying import reencode_latest
from topicmill.operators.decoding import decode_records_with_address
from topicmill.operators.joins import filter_by_batch_keys
from topicmill.operators.publishing import Encoding, prepare_per_topic, prepare_requests
from topicmill.operators.validation import filter_accepted, validate
from topicmill.sources.inputs import Inputs
from topicmill.streaming.spans import overlaps_any_span, compute_time_spans

JOBS = get_builtin_jobs()
# The JVM interprets larger methods instead of compiling them, which is about ten times slower.
JIT_METHOD_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys, configured):
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def _build_row_wise_queries(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    job_names = (
        "topic_batch_scan",
        "validate_records",
        "decode_latest_schema",
        "decode_by_schema_id",
    )
    wide_schema = AvroSchema(
        tuple(Field(f"f{n}", ("null", "string")) for n in range(16))
    )
    return [
        *[JOBS[name](spark, data_dir) for name in job_names],
        prepare_requests(inputs.requests(), Encoding.of(inputs.registry(), MAIN_TOPIC)),
        prepare_per_topic(inputs.requests(), inputs.registry()),
        reencode_latest(inputs.messages().read(), inputs.registry()),
        decode_records_with_address(inputs.messages().read(), inputs.registry()),
        avro_decode(inputs.messages().read(), "value", [wide_schema]),
    ]


def test_serde_and_validation_use_codegen_without_shuffle(spark, awkward_dir, plan_of):
    for df in _build_row_wise_queries(spark, awkward_dir):
        assert not re.search("Exchange|Python|Arrow", plan_of(df))
        method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        assert method_sizes and all(
            0 < int(size) < JIT_METHOD_LIMIT_BYTES for size in method_sizes
        )


def test_decoding_twice_and_aggregating_stays_under_jit_method_limit(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["schema_version_impact"](spark, awkward_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < JIT_METHOD_LIMIT_BYTES
    )


def test_scan_uses_topic_filter_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["decode_pinned_schema"](spark, awkward_dir))
    assert "EqualTo(topic,signups)" in plan
    assert (
        "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>"
        in plan
    )


def test_filters_do_not_repeat_decoding_or_parsing(
    spark, awkward_dir, registry, plan_of
):
    inputs = Inputs(spark, awkward_dir)
    validation_plan = plan_of(filter_accepted(validate(inputs.requests())))
    assert validation_plan.count("from_json(StructField(objects") == 1
    records = decode_records_with_address(inputs.messages().read(), registry).filter(
        "email > lastName"
    )
    filters = [line for line in plan_of(records).splitlines() if "Filter" in line]
    assert filters and not any("regexp_extract" in line for line in filters)


def test_preview_uses_top_n_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["preview"](spark, awkward_dir))
    assert "TakeOrderedAndProject(limit=20" in plan and "Exchange" not in plan


def test_batch_time_ranges_are_pushed_down_to_state_scan(spark, warehouse, plan_of):
    day_micros = to_micros(DAY)
    state = warehouse.batch_table().ensure("at BIGINT")
    state.write_batch(spark.range(0, 100 * day_micros, day_micros).toDF("at"), 0)
    batch = make_df(spark, [(3 * day_micros,), (90 * day_micros + 1,)], "at BIGINT")
    filtered_state = state.stored().filter(
        overlaps_any_span(compute_time_spans(batch, "at", HOUR), "at", "at")
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(at," in plan_of(filtered_state)
    assert collect_row_counts(filtered_state) == {
        (3 * day_micros,): 1,
        (90 * day_micros,): 1,
    }


def test_small_batch_is_broadcast_to_filter_stored_rows_before_shuffle(
    spark, awkward_dir, plan_of
):
    stored_addresses = (
        Inputs(spark, awkward_dir)
        .users()
        .select(normalise_email().alias("address"))
        .distinct()
    )
    batch = make_df(spark, [("probe@watch.test",), ("new@x.test",)], "address STRING")
    matched_addresses = filter_by_batch_keys(stored_addresses, batch, ["address"])
    plan = plan_of(matched_addresses)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert collect_row_counts(matched_addresses) == {("probe@watch.test",): 1}

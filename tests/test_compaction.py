import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    ANN,
    BO,
    CY,
    NEW_YEAR,
    NULL_USER,
    collect_row_counts,
    make_df,
    local_path,
)
from tests.failures import SimulatedCrash, simulate_crash
from topicmill.model import TARGET_FILE_BYTES
from topicmill.operators.compaction import (
    cluster_by,
    compact,
    plan_file_groups,
    find_unused_files,
)
from topicmill.plans import storage, tables
from topicmill.sources.inputs import DATA_FILE_SCHEMA, Inputs
from topicmill.sources.selection import FileSelection


def _make_sized_files_df(spark, *sizes_kb, seed=0):
    """Build a DataFrame that writes one incompressible file of roughly each size in KB."""
    rng = random.Random(sum(sizes_kb) + seed)
    rows = [
        (n, rng.randbytes(1000)) for n, size in enumerate(sizes_kb) for _ in range(size)
    ]
    return make_df(spark, rows, "n INT, noise BINARY").repartitionById(
        len(sizes_kb), "n"
    )


def test_compact_merges_small_files_and_retains_originals(spark, warehouse):
    table = warehouse.table().create()
    for user in (ANN, ANN, NULL_USER):
        table.append(make_df(spark, [user]))
    old_files = [local_path(path) for path in table.read().inputFiles()]
    assert compact(table) == (
        3,
        3,
        sum(path.stat().st_size for path in old_files),
        1,
        1,
    )
    assert len(table.read().inputFiles()) == 1
    assert collect_row_counts(table.read()) == {ANN: 2, NULL_USER: 1}


def test_compact_is_noop_below_min_input_files(spark, warehouse):
    table = warehouse.table().create()
    assert compact(table) == (0, 0, 0, 0, 0)
    table.append(make_df(spark, [ANN]))
    assert compact(table) == (1, 0, 0, 0, 1)
    table.append(make_df(spark, [BO]))
    files = set(table.read().inputFiles())
    assert compact(table, min_input_files=3) == (2, 0, 0, 0, 2)
    assert set(table.read().inputFiles()) == files


def test_compact_skips_large_files_in_mixed_size_parts(spark, warehouse):
    table = warehouse.table().create("n INT, noise BINARY")
    table.append(_make_sized_files_df(spark, 90, 5, 5))
    table.append(_make_sized_files_df(spark, 200))
    table.append(_make_sized_files_df(spark, 7))
    expected_rows = collect_row_counts(table.read())
    files = table.read().inputFiles()
    large_files = {path for path in files if local_path(path).stat().st_size >= 75_000}

    report = compact(table, target_bytes=100_000)
    live_files = {
        local_path(row.file_path) for row in FileSelection.of(table).files().collect()
    }
    assert (report.files_before, report.rewritten_files, report.files_after) == (
        5,
        3,
        3,
    )
    assert len(live_files) == 3 and set(map(local_path, large_files)) < live_files
    assert collect_row_counts(table.read()) == expected_rows
    assert compact(table, target_bytes=100_000).rewritten_files == 0
    assert compact(table, target_bytes=200_000).rewritten_files == 2
    assert collect_row_counts(table.read()) == expected_rows


def test_find_unused_files_lists_only_expired_unreferenced_files(spark, warehouse):
    table = warehouse.table().create("n INT, noise BINARY")
    assert find_unused_files(table).isEmpty()
    table.append(_make_sized_files_df(spark, 90, 5))
    table.append(_make_sized_files_df(spark, 7))
    table.write_part(_make_sized_files_df(spark, 1))
    expected_rows = collect_row_counts(table.read())
    compact(table, target_bytes=100_000)

    assert find_unused_files(table).isEmpty()
    unused_files = find_unused_files(table, older_than=timedelta()).collect()
    assert len(unused_files) == 3
    for row in unused_files:
        local_path(row.file_path).unlink()
    assert collect_row_counts(table.read()) == expected_rows


def test_compacted_files_are_near_target_size(spark, warehouse):
    table = warehouse.table().create("n INT, noise BINARY")
    target_bytes = 200_000
    table.append(_make_sized_files_df(spark, *[120] * 5, *[30] * 10, *[2] * 10))
    expected_rows = collect_row_counts(table.read())
    report = compact(table, target_bytes)
    sizes = [row.file_size_bytes for row in FileSelection.of(table).files().collect()]
    assert len(sizes) == report.added_files
    assert 1 < len(sizes) <= 2 * math.ceil(report.rewritten_bytes / target_bytes) - 1
    assert max(sizes) <= 1.5 * target_bytes
    assert collect_row_counts(table.read()) == expected_rows


@pytest.mark.parametrize(
    "parts",
    [[[45] * 16, *[[1]] * 9], [*[[45] * 4] * 2, *[[1]] * 4], [[40] * 4, [1], [1]]],
    ids=["one large part", "two full parts", "one file in all"],
)
def test_tiny_parts_do_not_cause_task_skew(spark, warehouse, parts):
    table = warehouse.table().create("n INT, noise BINARY")
    target_bytes = 200_000
    part_dfs = [
        _make_sized_files_df(spark, *sizes, seed=n) for n, sizes in enumerate(parts)
    ]
    table.switch_to({table.write_part(part_df): {} for part_df in part_dfs})
    expected_rows = collect_row_counts(table.read())
    report = compact(table, target_bytes)
    sizes = [row.file_size_bytes for row in FileSelection.of(table).files().collect()]
    assert report.rewritten_files == sum(map(len, parts))
    assert (
        len(sizes)
        == report.added_files
        <= 2 * math.ceil(report.rewritten_bytes / target_bytes) - 1
    )
    assert max(sizes) <= target_bytes
    assert collect_row_counts(table.read()) == expected_rows


def test_failed_compaction_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table().create()
    table.append(make_df(spark, [ANN, BO]))
    files = table.read().inputFiles()
    with simulate_crash(table, "switch_to"), pytest.raises(SimulatedCrash):
        compact(table)
    assert set(warehouse.table().read().inputFiles()) == set(files)


def test_query_planned_before_compaction_still_succeeds(spark, warehouse):
    table = warehouse.table().create()
    table.append(make_df(spark, [ANN, BO, CY]))
    pre_compaction_df = table.read()
    assert compact(table).rewritten_files == 3
    assert (
        collect_row_counts(table.read())
        == collect_row_counts(pre_compaction_df)
        == {ANN: 1, BO: 1, CY: 1}
    )


def test_cluster_by_sorts_across_files_and_splits_hot_key(spark, warehouse):
    users = [(f"{letter}{n}", "A", "B") for letter in "aZé😀～" for n in range(60)]
    users += [ANN] * 300 + [NULL_USER] * 20
    table = warehouse.table().create()
    table.append(make_df(spark, users))
    clustered_rows = cluster_by(table, "email", min_files=6).collect()

    files = [
        pq.read_table(local_path(path)) for path in sorted(table.read().inputFiles())
    ]
    on_disk = [
        (n, email)
        for n, rows in enumerate(files, 1)
        for email in rows["email"].to_pylist()
    ]
    sort_keys = [(email is None, (email or "").encode()) for _, email in on_disk]
    assert sort_keys == sorted(sort_keys)
    assert Counter(on_disk) == Counter(
        (row.file_no, row.email) for row in clustered_rows
    )
    assert max(rows.num_rows for rows in files) < 150
    assert collect_row_counts(table.read()) == Counter(users)


def _assert_valid_compaction_groups(groups, files_df):
    small_files = [
        f
        for f in files_df.collect()
        if not f.replaced_at and f.file_size_bytes < 384 * 2**20
    ]
    assert sorted(row.file_path for row in groups) == sorted(
        f.file_path for f in small_files
    )
    groups_by_table = defaultdict(lambda: defaultdict(list))
    for row in groups:
        groups_by_table[row.table_name][row.group_id].append(row.file_size_bytes)
    for sizes_by_group in groups_by_table.values():
        total_bytes = sum(map(sum, sizes_by_group.values()))
        ungrouped = sizes_by_group.pop(None, [])
        assert len(sizes_by_group) + len(ungrouped) <= math.ceil(
            total_bytes / TARGET_FILE_BYTES
        )
        for sizes in sizes_by_group.values():
            assert len(sizes) >= 2 and sum(sizes) <= 1.75 * TARGET_FILE_BYTES


def test_plan_file_groups_respects_size_bounds_and_is_deterministic(spark):
    rng = random.Random(1)
    table_names = ["big"] * 3000 + [f"t{n % 150}" for n in range(250)]
    rows = [
        (f"f{n}", table_name, int(2 ** rng.uniform(0, 30)), 1, NEW_YEAR, None)
        for n, table_name in enumerate(table_names)
    ]
    files_df = make_df(spark, rows, DATA_FILE_SCHEMA)
    groups = plan_file_groups(files_df).collect()
    _assert_valid_compaction_groups(groups, files_df)
    assert set(plan_file_groups(files_df.repartition(3)).collect()) == set(groups)


def test_small_file_groups_job(spark, awkward_dir):
    groups = storage.small_file_groups(spark, awkward_dir).collect()
    _assert_valid_compaction_groups(groups, Inputs(spark, awkward_dir).data_files())


def test_compact_table_job(spark, awkward_dir):
    input_rows = Inputs(spark, awkward_dir).users_with_files().collect()
    (report,) = tables.compact_table(spark, awkward_dir).collect()
    assert (
        report.files_before
        == report.rewritten_files
        == len({row.data_file for row in input_rows})
    )
    assert report.added_files == report.files_after == 1
    assert report.row_count == len(input_rows)
    assert report.distinct_records == len({row[:3] for row in input_rows})
    assert report.text_bytes == sum(
        len((text or "").encode()) for r in input_rows for text in r[:3]
    )


def test_compact_table_job_skips_import_for_populated_table(
    spark, warehouse, awkward_dir
):
    table = warehouse.table().create()
    for user in (ANN, BO):
        table.append(make_df(spark, [user]))
    (report,) = tables.compact_table(spark, awkward_dir, warehouse=warehouse).collect()
    assert (report.files_before, report.files_after, report.row_count) == (2, 1, 2)


def test_cluster_table_by_email_job(spark, awkward_dir):
    clustered_df = tables.cluster_table_by_email(spark, awkward_dir)
    assert collect_row_counts(clustered_df.drop("file_no")) == collect_row_counts(
        Inputs(spark, awkward_dir).users()
    )
    rows = clustered_df.collect()
    sorted_rows = sorted(
        (row.email is None, (row.email or "").encode(), row.file_no) for row in rows
    )
    file_numbers = [file_no for *_, file_no in sorted_rows]
    assert file_numbers[0] == 1 < file_numbers[-1] and all(
        b - a in (0, 1) for a, b in pairwise(file_numbers)
    )

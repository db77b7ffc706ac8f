import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import (
    ANN,
    BO,
    CY,
    NULL_USER,
    collect_row_counts,
    make_df,
    local_path,
)
from tests.failures import SimulatedCrash, simulate_crash, reset_catalog
from topicmill.errors import (
    ConcurrentChange,
    IncompatibleColumns,
    TableExists,
    TableNotFound,
)
from topicmill.operators.compaction import compact
from topicmill.sources.selection import FileSelection
from topicmill.sources.table import Table
from topicmill.sources.warehouse import Warehouse


def test_create_makes_unpartitioned_external_table(spark, warehouse):
    table = warehouse.table().create()
    columns = spark.catalog.listColumns(table.name)
    assert [(c.name, c.dataType, c.nullable, c.isPartition) for c in columns] == [
        (name, "string", True, False) for name in ("email", "firstName", "lastName")
    ]
    catalog_tables = [
        t for t in spark.catalog.listTables(warehouse.database) if not t.isTemporary
    ]
    assert [(t.name, t.tableType) for t in catalog_tables] == [("users", "EXTERNAL")]
    assert table.read().count() == 0
    spark.sql(f"INSERT INTO {table.name} VALUES {ANN}")
    assert collect_row_counts(table.read()) == {ANN: 1}


def test_create_existing_table_fails_and_preserves_rows(spark, warehouse):
    warehouse.table().create().append(make_df(spark, [ANN]))
    with pytest.raises(TableExists):
        warehouse.table().create("other INT")
    assert collect_row_counts(warehouse.table().read()) == {ANN: 1}


def test_append_to_missing_table_fails(spark, warehouse):
    with pytest.raises(TableNotFound):
        warehouse.table().append(make_df(spark, [ANN]))


def test_another_session_sees_appends_and_overwrites_without_refresh(spark, warehouse):
    table = warehouse.table().create()
    reader_session = spark.newSession()
    table.append(make_df(spark, [ANN, NULL_USER]))
    assert collect_row_counts(reader_session.table(table.name)) == {
        ANN: 1,
        NULL_USER: 1,
    }
    table.append(make_df(spark, [ANN]))
    assert collect_row_counts(reader_session.table(table.name)) == {
        ANN: 2,
        NULL_USER: 1,
    }
    table.overwrite(make_df(spark, [BO]))
    assert collect_row_counts(reader_session.table(table.name)) == {BO: 1}


def test_uncommitted_and_failed_writes_are_not_visible(spark, warehouse):
    table = warehouse.table().create()
    table.write_part(make_df(spark, [ANN]))
    failing_col = (
        F.when(F.col("id") < 7, "a").otherwise(F.raise_error("no")).alias("email")
    )
    with pytest.raises(Exception, match="no"):
        table.append(spark.range(0, 8, 1, 8).select(failing_col))
    assert table.read().count() == 0


def test_full_compaction_keeps_table_insertable_and_retains_old_files(spark, warehouse):
    table = warehouse.table().create()
    table.append(make_df(spark, [ANN, BO]))
    old_files = table.read().inputFiles()
    compact(table)
    spark.sql(f"INSERT INTO {table.name} VALUES {CY}")
    assert collect_row_counts(table.read()) == {ANN: 1, BO: 1, CY: 1}
    assert not set(old_files) & set(table.read().inputFiles())
    assert all(local_path(path).exists() for path in old_files)


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_rewrite_fails_after_concurrent_batch_write(spark, warehouse, write):
    table = warehouse.table().create()
    stale_selection = FileSelection.of(table)
    write(warehouse.table(), make_df(spark, [BO]))
    with pytest.raises(ConcurrentChange):
        stale_selection.replace_by(table.write_part(make_df(spark, [CY])))
    assert collect_row_counts(table.read()) == {BO: 1}


def test_crash_during_overwrite_preserves_rows_for_all_readers(spark, warehouse):
    table = warehouse.table().create()
    table.append(make_df(spark, [ANN]))
    with simulate_crash(Table, "switch_to"), pytest.raises(SimulatedCrash):
        table.overwrite(make_df(spark, [BO]))
    assert (
        collect_row_counts(spark.table(table.name))
        == collect_row_counts(warehouse.table().read())
        == {ANN: 1}
    )


def test_crash_during_conversion_to_view_preserves_rows(spark, warehouse, monkeypatch):
    def crash_before_creating_view(statements):
        Table._run(table, statements[:-1])
        raise SimulatedCrash

    table = warehouse.table().create()
    table.append(make_df(spark, [ANN]))
    monkeypatch.setattr(table, "_run", crash_before_creating_view)
    with pytest.raises(SimulatedCrash):
        table.sink_table()
    assert collect_row_counts(warehouse.table().read()) == {ANN: 1}


def test_schema_evolution_allows_only_explicit_column_additions(spark, warehouse):
    table = warehouse.table().create()
    table.append(make_df(spark, [ANN]))
    files = table.read().inputFiles()
    extra_column_df = make_df(spark, [("5", "b")], "phone STRING, email STRING")
    with pytest.raises(IncompatibleColumns):
        table.append(extra_column_df)
    with pytest.raises(IncompatibleColumns):
        table.add_columns(StructType.fromDDL("phone STRING, EMAIL INT"))
    assert table.add_columns(extra_column_df.schema) == ["phone"]
    assert table.read().inputFiles() == files
    table.append(extra_column_df)
    assert collect_row_counts(table.read()) == {
        (*ANN, None): 1,
        ("b", None, None, "5"): 1,
    }


def test_table_is_recovered_after_catalog_reset(spark, warehouse):
    table = warehouse.table().create()
    table.append(make_df(spark, [CY]))
    table.overwrite(make_df(spark, [ANN]))
    table.add_columns(StructType.fromDDL("phone STRING"))
    table.append(make_df(spark, [BO]))
    table.write_part(make_df(spark, [NULL_USER]))
    reset_catalog(warehouse)
    assert collect_row_counts(warehouse.sql(f"SELECT * FROM {table.name}")) == {
        (*ANN, None): 1,
        (*BO, None): 1,
    }


def test_warehouse_is_created_if_missing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's new" / "lake"), "made_here")
    table = warehouse.table().create()
    table.append(make_df(spark, [ANN]))
    table.append(make_df(spark, [BO]))
    assert compact(warehouse.table()).files_after == 1
    assert collect_row_counts(spark.table("made_here.users")) == {ANN: 1, BO: 1}


def test_rejects_table_name_or_location_used_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.table().create()
    with pytest.raises(TableExists, match="another folder"):
        Warehouse(spark, str(tmp_path), warehouse.database).table().read()
    with pytest.raises(TableExists, match="holds the table"):
        Warehouse(
            spark, warehouse.folder.path, f"{warehouse.database}_too"
        ).table().read()

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from tests.rows import make_df, stock, collect_sorted, write_tables
from tillroll import Mart, Table, Workspace
from tillroll.sources.schemas import INVENTORY
from tillroll.sources.workspace import shared_folder

MONDAY = date(2026, 9, 28)
TUESDAY = date(2026, 9, 29)


def make_inventory_snapshot(spark, snapshot_date: date, *quantities: int):
    rows = [
        stock(inventory_date=snapshot_date, stock_quantity=n, product_id=f"P{n}")
        for n in quantities
    ]
    return make_df(spark, "inventory", rows)


def collect_quantities(df) -> list[int]:
    return collect_sorted(df, "stock_quantity")


def contents(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@pytest.fixture
def table(spark, tmp_path):
    df = make_inventory_snapshot(spark, MONDAY, 1, 2).union(
        make_inventory_snapshot(spark, TUESDAY, 3)
    )
    return Table(spark, tmp_path / "inventory", "inventory_date").replace(df)


def test_replace_partitions_does_not_modify_existing_files(spark, table):
    files_before = contents(table.path)
    table.replace_partitions(make_inventory_snapshot(spark, TUESDAY, 4), {"2026-09-29"})
    assert collect_quantities(table.read()) == [1, 2, 4]
    assert files_before.items() <= contents(table.path).items()
    assert [directory.rpartition("/")[2] for directory in table.unused_folders()] == [
        "inventory_date=2026-09-29"
    ]


def test_replace_partitions_with_empty_input_clears_partitions(spark, table):
    table.replace_partitions(
        make_inventory_snapshot(spark, MONDAY), {"2026-09-28", "2026-09-29"}
    )
    assert table.read().isEmpty()
    assert table.read().columns == INVENTORY.columns


def test_append_once_is_idempotent_after_compaction(spark, table):
    initial_revision = table.revision()
    table.append_once(make_inventory_snapshot(spark, MONDAY, 5), "run")
    assert collect_quantities(table.read(since=initial_revision)) == [5]
    table.compact().append_once(make_inventory_snapshot(spark, MONDAY, 5), "run")
    assert collect_quantities(table.read()) == [1, 2, 3, 5]
    assert len(table.read().inputFiles()) == 2


def test_only_latest_batch_id_is_tracked_per_stream(spark, table):
    for run_id in ["stream/0", "nightly", "stream/1", "stream/1"]:
        table.append_once(make_inventory_snapshot(spark, MONDAY, 5), run_id)
    assert table.runs() == {"nightly", "stream/1"}
    assert collect_quantities(table.read()) == [1, 2, 3, 5, 5, 5]


def test_failed_write_preserves_existing_rows(spark, table):
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            table.read().withColumn(
                "store_id", raise_error("stopped on purpose").cast("string")
            )
        )
    assert collect_quantities(table.read()) == [1, 2, 3]


def test_concurrent_write_conflict_fails_without_lost_update(spark, table):
    other_writer = Table(spark, table.path)
    with pytest.raises(FileExistsError):
        table.replace(
            make_inventory_snapshot(spark, MONDAY, 8),
            verify=lambda _: other_writer.append(
                make_inventory_snapshot(spark, MONDAY, 9)
            ),
        )
    assert collect_quantities(table.read()) == [1, 2, 3, 9]


def test_upsert_matches_null_keys(spark, table):
    table.upsert(
        make_inventory_snapshot(spark, MONDAY, 7), ["inventory_date", "safety_stock"]
    )
    assert collect_quantities(table.read()) == [3, 7]


def test_mart_reads_stored_tables_with_partition_pruning(
    spark, table, tmp_path, capsys
):
    tuesday_df = Mart(spark, str(tmp_path)).inventory.filter(
        col("inventory_date") == TUESDAY
    )
    tuesday_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(inventory_date" in capsys.readouterr().out
    assert collect_quantities(tuesday_df) == [3]


def test_working_copy_does_not_modify_source(spark, tmp_path):
    rows = [
        stock(inventory_date=MONDAY, stock_quantity=1),
        stock(inventory_date=TUESDAY, stock_quantity=2),
    ]
    data_dir = write_tables(tmp_path / "data", inventory=rows)
    files_before = contents(data_dir)
    workspace = Workspace(spark, tmp_path / "work")
    workspace.working_copy(data_dir, INVENTORY).replace_partitions(
        make_inventory_snapshot(spark, MONDAY, 6), {"2026-09-28"}
    )
    assert collect_quantities(workspace.working_copy(data_dir, INVENTORY).read()) == [
        2,
        6,
    ]
    assert collect_quantities(workspace.table(INVENTORY.name).read({"2026-09-29"})) == [
        2
    ]
    assert contents(data_dir) == files_before


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pos_transactions"):
        Mart(spark, str(tmp_path)).lines.count()


def make_session_stub(master: str, configured_dir: str | None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert (
        shared_folder(make_session_stub("yarn", "hdfs:///shared")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_stub("yarn", None))
    assert Path(shared_folder(make_session_stub("local[2]", None))).is_dir()

from types import SimpleNamespace

import pytest

from tillscope.sources.files import Location
from tillscope.sources.schemas import SchemaMismatch
from tillscope.sources.scratch import materialize, scratch_block, scratch_path
from tillscope.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "with space"))
    store.publish("numbers", spark.range(2))
    return store


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def read_ids(store, name="numbers"):
    return sorted(row.id for row in store.read(name).collect())


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append("numbers", spark.range(5, 6))
        transaction.replace("others", spark.range(1))
        transaction.set_mark("step", 3)
        assert read_ids(transaction) == [0, 1, 5]
        assert read_ids(reopen_warehouse(warehouse)) == [0, 1]
        assert "others" not in reopen_warehouse(warehouse)
    after = reopen_warehouse(warehouse)
    assert (read_ids(after), read_ids(after, "others"), after.mark("step")) == (
        [0, 1, 5],
        [0],
        3,
    )


def test_failed_transaction_rolls_back(spark, warehouse, tmp_path):
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SchemaMismatch), warehouse.transaction() as transaction:
        transaction.replace("numbers", spark.range(9))
        transaction.append("numbers", spark.range(1).toDF("other"))
    assert read_ids(warehouse) == read_ids(reopen_warehouse(warehouse)) == [0, 1]
    assert sorted(tmp_path.rglob("*")) == files_before


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse):
    reader = reopen_warehouse(warehouse)
    warehouse.publish("numbers", warehouse.read("numbers").filter("id > 0"))
    assert (read_ids(reader), read_ids(warehouse)) == ([0, 1], [1])
    assert warehouse.unused_folders() == reader.folders("numbers")
    assert reader.unused_folders() == []


def test_rejects_commit_from_stale_writer(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.publish("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_writer.publish("numbers", spark.range(4))
    assert read_ids(reopen_warehouse(warehouse)) == [0, 1, 2]


def test_external_files_are_not_modified(spark, warehouse, tmp_path):
    source = tmp_path / "source"
    spark.range(2).write.parquet(str(source))
    files_before = sorted(source.iterdir())
    with warehouse.transaction() as transaction:
        transaction.create("copy", spark.range(0).schema, borrow=str(source))
        transaction.append("copy", spark.range(7, 8))
    assert read_ids(warehouse, "copy") == [0, 1, 7]
    warehouse.publish("copy", spark.range(0))
    assert sorted(source.iterdir()) == files_before


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_block_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_block(spark):
        inner_df = materialize(spark.range(1))
    assert all(Location(spark, file).matches() for file in outer_df.inputFiles())
    assert not any(Location(spark, file).matches() for file in inner_df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    # Stub a session running on a cluster.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")

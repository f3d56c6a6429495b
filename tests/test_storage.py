from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart.errors import (
    ConcurrentWriteError,
    LocationError,
    MissingTableError,
    SchemaError,
)
from reelmart.sources.operational import Source
from reelmart.sources.scratch import (
    materialize,
    materialize_and_measure,
    get_scratch_root,
)
from reelmart.sources.table_store import TableStore
from tests.support.failures import stop_at_publication
from tests.support.tables import list_file_mtimes, make_df, collect_tuples


def read_stored_ids(spark, target, table_name):
    return sorted(
        row[0] for row in collect_tuples(TableStore(spark, target).read(table_name))
    )


def test_transaction_commits_tables_atomically(spark, target):
    store = TableStore(spark, target)
    with store.transaction() as txn:
        txn.append("first", spark.range(2))
        assert not TableStore(spark, target).exists("first")
    with stop_at_publication(1), store.transaction() as txn:
        txn.append("first", spark.range(2, 4))
        txn.append("second", spark.range(1))
    assert read_stored_ids(spark, target, "first") == [0, 1]
    with pytest.raises(MissingTableError):
        store.read("second")


def test_replace_and_drop_preserve_existing_files_and_snapshots(spark, target):
    store = TableStore(spark, target)
    with store.transaction() as txn:
        txn.append("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    mtimes_before = list_file_mtimes(target)
    with store.transaction() as txn:
        txn.replace("numbers", store.read("numbers").filter("id > 1"))
    assert read_stored_ids(spark, target, "numbers") == [2]
    assert [
        spark.read.parquet(directory).count() for directory in store.unused_folders()
    ] == [3]
    with store.transaction() as txn:
        txn.drop("numbers")
        txn.create("numbers", "id bigint")
    assert read_stored_ids(spark, target, "numbers") == []
    assert snapshot_df.count() == 3
    assert mtimes_before.items() <= list_file_mtimes(target).items()


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, target
):
    store = TableStore(spark, target)
    with store.transaction() as txn:
        for size in (1, 2):
            txn.append("numbers", spark.range(size))
    store.compact()
    assert (read_stored_ids(spark, target, "numbers"), len(store.unused_folders())) == (
        [0, 0, 1],
        2,
    )


def test_append_rejects_schema_mismatch(spark, target):
    with pytest.raises(SchemaError, match="string"), TableStore(
        spark, target
    ).transaction() as txn:
        txn.create("names", "id string")
        txn.append("names", spark.range(1))


def test_stale_writer_raises_concurrent_write_error(spark, target):
    first_store = TableStore(spark, target)
    second_store = TableStore(spark, target)
    with first_store.transaction() as txn:
        txn.append("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError), second_store.transaction() as txn:
        txn.append("numbers", spark.range(5, 6))
    assert read_stored_ids(spark, target, "numbers") == [0]


def test_only_written_and_cleared_partitions_are_replaced(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a folder with spaces")
    with store.transaction() as txn:
        txn.replace_partitions(
            "parts",
            make_df(spark, "id int, part int", [(1, 1), (2, 2), (3, -3)]),
            ["part"],
        )
    with store.transaction() as txn:
        txn.replace_partitions(
            "parts",
            make_df(spark, "id int, part int", [(9, 1)]),
            ["part"],
            clear=[(2,)],
        )
    assert sorted(collect_tuples(store.read("parts"))) == [(3, -3), (9, 1)]
    assert store.partitions("parts") == [(-3,), (1,)]


def test_table_directory_excludes_rejected_and_dropped_rows(spark, target):
    store = TableStore(spark, target)
    with store.transaction() as txn:
        txn.append("even", spark.range(100, 110))
    with store.transaction() as txn:
        txn.drop("even")
        txn.append_split(
            spark.range(5), F.col("id") % 2 == 0, into="even", otherwise="odd"
        )
        txn.append("even", spark.range(6, 7))
    assert sorted(
        collect_tuples(spark.read.parquet(store.home("even")).select("id"))
    ) == [(0,), (2,), (4,), (6,)]


def test_store_opens_latest_version(spark, target):
    for version in range(1, 20):
        with TableStore(spark, target).transaction() as txn:
            txn.marks["number"] = version
        assert TableStore(spark, target).version == version


def test_append_split_allows_one_empty_output(spark, target):
    with TableStore(spark, target).transaction() as txn:
        txn.append_split(spark.range(3), F.col("id") > 5, into="high", otherwise="low")
    assert (
        read_stored_ids(spark, target, "high"),
        read_stored_ids(spark, target, "low"),
    ) == ([], [0, 1, 2])


@pytest.mark.parametrize("suffix", ["", "/", "/inventory.parquet", "/elsewhere/.."])
def test_source_path_is_rejected_as_target(spark, shop, suffix):
    with pytest.raises(LocationError):
        Source(spark, shop).open_target(f"file://{shop}{suffix}")


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_materialize_metrics_include_filtered_out_rows(spark):
    filtered_df, input_count = materialize_and_measure(
        spark.range(5), F.count("*"), keep=F.col("id") > 9
    )
    assert (filtered_df.count(), input_count) == (0, 5)


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LocationError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=stub_context))

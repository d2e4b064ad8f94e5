from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, lit, nullif

from demandcast.session import run_concurrently, materialise, new_scratch_path
from demandcast.sources.store import TableStore, repartition_by_label


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def partition_by_id_range(df):
    return repartition_by_label(df, nullif(floor(col("id") / 10), lit(2)))


def test_transaction_commits_tables_atomically(spark, store):
    with store.transaction() as txn:
        txn.overwrite_all({"a": spark.range(2), "b": spark.range(3)})
        assert ids(txn.read("a")) == [0, 1]
        assert not store.snapshot().has_table("a")
    assert ids(TableStore(spark, store.root).read("b")) == [0, 1, 2]


def test_failed_write_preserves_last_commit(spark, store):
    with store.transaction() as txn:
        txn.overwrite("a", spark.range(2))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException), store.transaction() as txn:
        txn.mark_applied("batch")
        txn.overwrite_all({"a": spark.range(5), "b": failing_df})
    assert ids(store.read("a")) == [0, 1]
    assert not store.snapshot().has_applied("batch")


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, store):
    with store.transaction() as txn:
        txn.overwrite("a", partition_by_id_range(spark.range(30)))
    before = store.snapshot()
    with store.transaction() as txn:
        txn.replace("a", partition_by_id_range(spark.range(1)), ["0", "1"])

    assert ids(store.read("a")) == [0, *range(20, 30)]
    assert store.snapshot().folders("a")["none"] == before.folders("a")["none"]
    assert ids(before.read("a", ["1"])) == list(range(10, 20))
    assert store.unused_folders() == before.folders("a")["0"] + before.folders("a")["1"]


@pytest.mark.parametrize(("first", "second"), [("july", "june"), (0, 1)])
def test_apply_once_is_idempotent(spark, store, first, second):
    def append_batch(txn, batch_df):
        txn.append("a", batch_df)

    applied = [
        store.apply_once(batch_id, append_batch, spark.range(1))
        for batch_id in (first, first, second, first)
    ]
    assert applied == [True, False, True, False]
    assert ids(store.read("a")) == [0, 0]


def test_compaction_merges_folders_and_preserves_rows(spark, store):
    with store.transaction() as txn:
        for start in (0, 4, 8):
            txn.append("a", partition_by_id_range(spark.range(start, start + 4)))
    before = store.snapshot().folders("a")
    store.compact("a")
    after = store.snapshot().folders("a")
    assert (len(before["0"]), len(after["0"]), after["1"]) == (3, 1, before["1"])
    assert ids(store.read("a")) == list(range(12))


def test_empty_table_preserves_schema(spark, store):
    with store.transaction() as txn:
        txn.overwrite("a", partition_by_id_range(spark.range(0)))
    assert (store.read("a").dtypes, store.read("a").count()) == ([("id", "bigint")], 0)
    with pytest.raises(LookupError):
        store.read("b")


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(
        ValueError, match="struct<id:bigint>"
    ), store.transaction() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.range(1).toDF("other"))


def test_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.set_note("winner", "slower")
        with TableStore(spark, store.root).transaction() as fast_txn:
            fast_txn.set_note("winner", "faster")
    assert store.snapshot().note("winner") == "faster"


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "numbers")


def test_concurrent_actions_preserve_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "analytics")
    results = run_concurrently(
        spark, spark.range(4).count, lambda: context.getLocalProperty("team")
    )
    assert results == [4, "analytics"]

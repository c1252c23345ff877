"""Tests for store transactions, snapshots and scratch storage."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from jobsieve.schemas import ASSESSMENTS, EXCLUDED, POSITION_IDS
from jobsieve.session import run_concurrently
from jobsieve.sources import scratch
from jobsieve.sources import store as store_module
from jobsieve.sources.store import CommitConflictError, Store, Transaction, open_tables
from tests.support import make_df, values, write_tables


@pytest.fixture
def store(spark, tmp_path):
    scores = [
        {"position_id": position_id, "value": 0} for position_id in (None, None, 1, 2)
    ]
    return Store(
        spark,
        str(tmp_path / "store"),
        write_tables(tmp_path / "in", assessments=scores),
    )


def make_assessments_df(spark, *pairs):
    return make_df(
        spark, ASSESSMENTS, [dict(zip(ASSESSMENTS.columns, pair)) for pair in pairs]
    )


def stored(source):
    return values(
        source.read(ASSESSMENTS).where("position_id IS NOT NULL"),
        "position_id",
        "value",
    )


def test_unwritten_tables_fall_back_to_inputs_or_are_empty(store):
    assert stored(store) == [(1, 0), (2, 0)]
    assert store.read(EXCLUDED).columns == ["position_id"]
    assert store.read(EXCLUDED).isEmpty()


def test_writes_are_isolated_until_commit(spark, store):
    initial_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.upsert(ASSESSMENTS, make_assessments_df(spark, (2, 5), (3, 5)))
        assert stored(transaction) == [(1, 0), (2, 5), (3, 5)]
        assert stored(store) == [(1, 0), (2, 0)]
    assert stored(open_tables(spark, store.folder.path)) == [(1, 0), (2, 5), (3, 5)]
    assert stored(initial_snapshot) == [(1, 0), (2, 0)]


def test_failed_transaction_commits_nothing(spark, store):
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.replace(ASSESSMENTS, make_assessments_df(spark, (9, 9)))
        raise KeyboardInterrupt
    assert store.newest_version() == 0
    assert stored(store) == [(1, 0), (2, 0)]


def test_second_concurrent_commit_raises_conflict(spark, store):
    with pytest.raises(CommitConflictError), store.transaction() as slow_txn:
        slow_txn.upsert(ASSESSMENTS, make_assessments_df(spark, (1, 1)))
        with store.transaction() as fast_txn:
            fast_txn.upsert(ASSESSMENTS, make_assessments_df(spark, (2, 2)))
    assert stored(store) == [(1, 0), (2, 2)]


def test_retry_succeeds_after_cross_table_commit_conflict(spark, store):
    with pytest.raises(CommitConflictError), store.transaction() as slow_txn:
        slow_txn.upsert(ASSESSMENTS, make_assessments_df(spark, (1, 1)))
        with store.transaction() as fast_txn:
            fast_txn.replace(EXCLUDED, make_assessments_df(spark, (2, 0)))
    with store.transaction() as retry_txn:
        retry_txn.upsert(ASSESSMENTS, make_assessments_df(spark, (1, 1)))
    assert stored(store) == [(1, 1), (2, 0)]
    assert values(store.read(EXCLUDED), "position_id") == [2]


def test_written_table_is_self_contained_and_relocatable(spark, store, tmp_path):
    with store.transaction() as transaction:
        transaction.upsert(ASSESSMENTS, make_assessments_df(spark, (1, 1)))
    new_root = shutil.copytree(tmp_path / "store", tmp_path / "moved")
    assessments_df = open_tables(spark, str(new_root)).read(ASSESSMENTS)
    assert assessments_df.count() == 4
    assert all("/moved/" in file for file in assessments_df.inputFiles())


def test_upsert_writes_only_changed_rows_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    expected = {1: 0, 2: 0}
    for step in range(5):
        with store.transaction() as transaction:
            transaction.upsert(
                ASSESSMENTS, make_assessments_df(spark, (step + 2, step), (0, step))
            )
        expected |= {step + 2: step, 0: step}
        assert stored(store) == sorted(expected.items())
        change_folders = store.snapshot().folders(ASSESSMENTS)["changes"]
        assert [spark.read.parquet(folder).count() for folder in change_folders] == [
            2
        ] * (step % 3)
    assert store.read(ASSESSMENTS).where("position_id IS NULL").count() == 2


def test_lookup_prunes_partitions_by_batch_keys(spark, store, capsys):
    for value in (1, 2):
        with store.transaction() as transaction:
            transaction.upsert(
                ASSESSMENTS,
                make_assessments_df(spark, *((n, value) for n in range(400))),
            )
    pruned_df = store.snapshot().read(
        ASSESSMENTS, near=make_assessments_df(spark, (7, None))
    )
    rows = values(pruned_df, "position_id", "value")
    assert (7, 2) in rows and (7, 1) not in rows and len(rows) < 400

    pruned_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"PartitionFilters: .*part#", plan))
        == plan.count("ReadSchema")
        == 2
    )


def test_fetch_returns_latest_rows_matching_filter(spark, store):
    overlay = Store.scratch(spark, store.inputs)
    for value, ids in ((1, range(2, 400)), (2, range(100, 200))):
        with overlay.transaction() as transaction:
            transaction.upsert(
                ASSESSMENTS, make_assessments_df(spark, *((n, value) for n in ids))
            )
    snapshot = overlay.snapshot()
    fetched_df = snapshot.fetch(
        ASSESSMENTS, lambda df: df.where("nvl(position_id, 1) % 3 > 0")
    )
    assert values(fetched_df, "position_id", "value") == [
        (None, 0),
        (None, 0),
        (1, 0),
    ] + [(n, 2 if 100 <= n < 200 else 1) for n in range(2, 400) if n % 3]
    assert snapshot.fetch(EXCLUDED).isEmpty()


def test_partition_count_grows_with_table_size(spark, store, settings, monkeypatch):
    settings({store_module.BUCKETS_CONF_KEY: ""})
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 20_000)
    partition_counts = []
    for row_count in (3, 30_000, 5):
        with store.transaction() as transaction:
            df = spark.range(row_count).selectExpr(
                "id AS position_id", f"{row_count} AS value"
            )
            transaction.upsert(ASSESSMENTS, df)
        (base_folder,) = store.snapshot().folders(ASSESSMENTS)["base"]
        partition_counts.append(len(store.folder.glob(f"{base_folder}/part=*")))
    assert partition_counts[:2] == [0, 0] and partition_counts[2] > 4
    assert stored(store) == [(n, 5 if n < 5 else 30_000) for n in range(30_000)]


def test_highest_id_does_not_rescan_files(spark, store):
    with store.transaction() as transaction:
        transaction.upsert(ASSESSMENTS, make_assessments_df(spark, (50, 1)))
        assert transaction.highest_id(ASSESSMENTS) == 50
    for file in store.read(ASSESSMENTS).inputFiles():
        Path(file.removeprefix("file://")).write_text(
            "deliberately corrupted for the test"
        )
    with store.transaction() as transaction:
        for new_id, expected_max_id in ((40, 50), (60, 60)):
            transaction.upsert(ASSESSMENTS, make_assessments_df(spark, (new_id, 1)))
            assert transaction.highest_id(ASSESSMENTS) == expected_max_id


def test_mirror_syncs_incrementally_and_rebuilds_after_replace(spark, store):
    def write_and_mirror(write_fn, position_id):
        with store.transaction() as transaction:
            write_fn(
                transaction, ASSESSMENTS, make_assessments_df(spark, (position_id, 1))
            )
            transaction.mirror(ASSESSMENTS, POSITION_IDS)
        return values(store.read(POSITION_IDS).dropna(), "position_id")

    large_id = 10**9
    assert write_and_mirror(Transaction.upsert, 3) == [1, 2, 3]
    for file in store.read(ASSESSMENTS).inputFiles():
        Path(file.removeprefix("file://")).write_text(
            "deliberately corrupted for the test"
        )
    assert write_and_mirror(Transaction.upsert, large_id) == [1, 2, 3, large_id]
    pruned_df = store.snapshot().read(
        POSITION_IDS, near=make_assessments_df(spark, (large_id + 1, None))
    )
    assert values(pruned_df, "position_id") == [large_id]
    assert write_and_mirror(Transaction.replace, 7) == [7]


@pytest.mark.parametrize("first_rows", [1, 50_000])
def test_appends_are_compacted_to_limit_folder_count(
    spark, store, monkeypatch, first_rows
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    boundaries = [0, *range(first_rows, first_rows + 7)]
    for start, end in zip(boundaries, boundaries[1:]):
        with store.transaction() as transaction:
            transaction.append(
                EXCLUDED, spark.range(start, end, 1, 1).toDF("position_id")
            )
    assert values(store.read(EXCLUDED), "position_id") == list(range(boundaries[-1]))
    assert len(store.snapshot().folders(EXCLUDED)["base"]) <= 3


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, store):
    written_folders = []
    for position_id in range(2):
        with store.transaction() as transaction:
            transaction.replace(EXCLUDED, make_assessments_df(spark, (position_id, 0)))
            written_folders += transaction.folders(EXCLUDED)["base"]
    assert store.snapshot().unused_folders() == written_folders[:1]
    assert all(store.folder.exists(folder) for folder in written_folders)


def test_missing_input_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path), str(tmp_path / "missing")).read(ASSESSMENTS)


def test_materialize_writes_to_checkpoint_dir(spark, settings, tmp_path):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    assert scratch.materialize(spark.range(3)).count() == 3
    assert list(Path(tmp_path).glob("jobsieve-*/step-*/*.parquet"))


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(unscoped_df))
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "spark://cluster.example"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

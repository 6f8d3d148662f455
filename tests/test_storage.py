"""Writes are idempotent and can recover from an interruption at any point."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from songwire.operators.ranking import max_row_per_key
from songwire.schemas import CLEAN_ROWS
from songwire.storage import files
from songwire.storage.folders import AppendFolder, Batch, CleanDatasets, RawArchive
from songwire.storage.scratch import get_shared_folder, new_work_folder
from songwire.storage.tables import SnapshotTable, UpsertTable
from tests.building import START, START_MS, frame

NUMBERS_SCHEMA = "id BIGINT"
PAIRS_SCHEMA = "key INT, value INT"


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def failing(spark):
    return spark.range(0, 4, numPartitions=2).selectExpr(
        "if(id < 3, id, raise_error('lost')) id"
    )


def test_replayed_batch_is_appended_once(spark, tmp_path):
    for _ in range(2):
        folder = AppendFolder(spark, str(tmp_path), NUMBERS_SCHEMA)
        assert folder.append(spark.range(5), Batch("job", 1000)) == 5
    assert ids(folder.read()) == [0, 1, 2, 3, 4]


def test_writers_with_same_batch_time_do_not_collide(spark, tmp_path):
    folder = AppendFolder(spark, str(tmp_path), NUMBERS_SCHEMA)
    folder.append(spark.range(2), Batch("one", 1000))
    folder.append(spark.range(2, 4), Batch("other", 1000))
    folder.append(spark.range(2), Batch("one", 1000))
    assert ids(folder.read()) == [0, 1, 2, 3]


def test_retry_completes_append_interrupted_between_files(spark, tmp_path, monkeypatch):
    batch = Batch("job", 1000, files=3)
    original_rename = files.rename

    def rename_then_fail(*args):
        original_rename(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", rename_then_fail)
        AppendFolder(spark, str(tmp_path), NUMBERS_SCHEMA).append(
            spark.range(30), batch
        )
    folder = AppendFolder(spark, str(tmp_path), NUMBERS_SCHEMA)
    folder.append(spark.range(30), batch)
    assert ids(folder.read()) == list(range(30))
    assert len(list(tmp_path.glob("batch-*"))) == 3


def test_failed_append_exposes_no_rows(spark, tmp_path):
    folder = AppendFolder(spark, str(tmp_path), NUMBERS_SCHEMA)
    batch = Batch("job", 1000)
    with pytest.raises(Exception, match="lost"):
        folder.append(failing(spark), batch)
    assert ids(folder.read()) == []
    folder.append(spark.range(2), batch)
    assert ids(folder.read()) == [0, 1]


@pytest.mark.parametrize(
    ("file_format", "magic"), [("avro", b"Obj\x01"), ("parquet", b"PAR1")]
)
def test_archive_round_trips_text_with_batch_timestamp(
    spark, tmp_path, file_format, magic
):
    texts = {None, "", " a\r\nb\0 ", "\U0001f3b5"}
    archive = RawArchive(spark, str(tmp_path / "raw"), file_format)
    assert archive.read_dated().collect() == []
    archive.append(
        frame(spark, "tweet STRING", zip(texts)), Batch("job", 5000, files=1)
    )
    stored_rows = (
        archive.read_dated().select(F.unix_millis("written_at"), "tweet").collect()
    )
    assert set(stored_rows) == {(5000, text) for text in texts}
    (data_file,) = tmp_path.glob("raw/batch-*")
    assert data_file.read_bytes().startswith(magic)


def test_archive_time_filter_prunes_files(spark, tmp_path):
    archive = RawArchive(spark, str(tmp_path))
    archive.append(frame(spark, "tweet STRING", [("wanted",)]), Batch("job", START_MS))
    # Deliberately corrupt, so that opening it would fail the test.
    (tmp_path / "batch-5000-part.avro").write_text("not Avro")
    recent_df = archive.read_dated().filter(F.col("written_at") >= START)
    assert [row.tweet for row in recent_df.collect()] == ["wanted"]


def test_batch_overwrites_only_its_own_partition(spark, tmp_path):
    datasets = CleanDatasets(spark, str(tmp_path))
    for time_ms, tweet_ids in [
        (5000, ["a"]),
        (10_000, ["b"]),
        (10_000, ["c"]),
        (15_000, []),
    ]:
        df = frame(
            spark, CLEAN_ROWS, [{"tweet_id": tweet_id} for tweet_id in tweet_ids]
        )
        assert datasets.write(df, Batch("job", time_ms, files=1)) == len(tweet_ids)
    stored_rows = datasets.read().select("batch_ms", "tweet_id").collect()
    assert sorted(stored_rows) == [(5000, "a"), (10_000, "c")]
    assert {path.name for path in tmp_path.iterdir()} == {
        "batch_ms=5000",
        "batch_ms=10000",
    }


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing(spark))
    assert ids(table.read()) == [10, 11]


def test_snapshot_cleanup_removes_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA).replace(spark.range(1))
    (previous_run_snapshot,) = tmp_path.iterdir()
    table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
    assert previous_run_snapshot.exists()
    assert len(table.superseded()) == 2
    assert ids(table.read()) == list(range(5))


def make_max_value_table(spark, path) -> UpsertTable:
    def merge(df):
        return max_row_per_key(df, ["key"], ["value"])

    return UpsertTable(spark, str(path), PAIRS_SCHEMA, ["key"], merge, fold_at=3)


def test_small_upsert_merges_into_larger_table(spark, tmp_path, either_size):
    table = make_max_value_table(spark, tmp_path)
    initial_values = dict.fromkeys(range(20), 5)
    table.upsert(frame(spark, PAIRS_SCHEMA, initial_values.items()))
    table.upsert(frame(spark, PAIRS_SCHEMA, [(1, 9), (2, 0), (30, 1)]))
    assert sorted(table.read().collect()) == sorted(
        (initial_values | {1: 9, 30: 1}).items()
    )


def test_upsert_compaction_preserves_table_contents(spark, tmp_path):
    for value in (3, 7, 1, 7, 5, 2, 4):
        make_max_value_table(spark, tmp_path).upsert(
            frame(spark, PAIRS_SCHEMA, [(0, value), (value, -value)])
        )
    table = make_max_value_table(spark, tmp_path)
    assert dict(table.read().collect()) == {
        0: 7,
        1: -1,
        2: -2,
        3: -3,
        4: -4,
        5: -5,
        7: -7,
    }
    assert len(table.read_unmerged().inputFiles()) <= 3


def test_work_folder_is_under_session_checkpoint_dir(spark):
    assert new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

"""Tests for FolderTopic log semantics: contiguous offsets, receipts and starting offsets."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from songwire.sources.feeds import stream_polled_lines
from songwire.sources.topics import POSITIONS_SCHEMA, FolderTopic
from songwire.statements import load_statement
from songwire.storage.folders import Batch
from songwire.storage.ledger import VersionedState, PartitionState
from songwire.streaming.producer import (
    producer_receipts,
    receipt_folder,
    start_producer,
)
from songwire.streaming.runner import start_job
from tests.building import START_MS, add_rows, at, frame
from tests.comparing import assert_matches_sql


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"), partitions=3)


def messages(spark, start_id: int, end_id: int, num_partitions: int = 1):
    ids_df = spark.range(start_id, end_id, numPartitions=num_partitions)
    return ids_df.selectExpr("string(NULL) AS key", "string(id) AS value")


def assert_gapless(records_df) -> None:
    offsets_by_partition = defaultdict(list)
    for row in records_df.collect():
        offsets_by_partition[row.partition_id].append(row.record_offset)
    assert offsets_by_partition and all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def refuse(*_):
    raise OSError("the output is full")


def test_offsets_are_contiguous_across_batches_tasks_and_replays(spark, topic):
    batches = [(0, 4, 1, 1), (4, 4, 1, None), (4, 15, 5, None), (15, 17, 4, 3)]
    for batch_index, (start_id, end_id, num_partitions, num_files) in enumerate(
        batches
    ):
        messages_df = messages(spark, start_id, end_id, num_partitions)
        batch = Batch("producer", START_MS + batch_index, num_files)
        delivery = topic.send(messages_df, batch)
        assert (
            FolderTopic(spark, topic.path, partitions=3).send(messages_df, batch)
            == delivery
        )
        stored_offsets = topic.sent(
            batch, "partition_id BIGINT, record_offset BIGINT"
        ).collect()
        assert sorted(stored_offsets) == [
            (partition, offset)
            for partition, offset_range in delivery.spans.items()
            for offset in range(offset_range.first_offset, offset_range.next_offset)
        ]
    assert_gapless(topic.read())
    assert sorted(int(row.record_value) for row in topic.read().collect()) == list(
        range(17)
    )


@pytest.mark.parametrize(
    "failing", ["sending", "noting the ends", "storing the receipts"]
)
def test_every_record_has_one_receipt_after_crash_recovery(
    spark, topic, settings, tmp_path, monkeypatch, failing
):
    receipts = receipt_folder(spark, str(tmp_path / "receipts"))
    failure_points = {
        "sending": (topic, "send"),
        "noting the ends": (PartitionState, "record"),
        "storing the receipts": (receipts, "append"),
    }

    def produce(*line_ids: int) -> None:
        add_rows(
            tmp_path, "feed_lines", [(n, 0, at(0), f"tunes {n}") for n in line_ids]
        )
        feed = stream_polled_lines(spark, str(tmp_path), settings)
        start_producer(feed, ["tunes"], topic, settings, receipts).awaitTermination()

    produce(0, 1)
    initial_receipts = set(receipts.read().collect())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*failure_points[failing], refuse)
        produce(2, 3)
    assert set(receipts.read().collect()) == initial_receipts
    produce(4)
    assert initial_receipts < set(receipts.read().collect())
    joined_df = receipts.read().join(
        topic.read(), ["partition_id", "record_offset"], "full"
    )
    assert sorted(joined_df.select("line_id", "record_value").collect()) == [
        (n, f"tunes {n}") for n in range(5)
    ]
    assert_gapless(joined_df)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_receipts_cover_every_forwarded_line(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    receipts_df = producer_receipts(spark, str(data_dir))
    forwarded_sql = (
        f"SELECT line_id, line AS value FROM ({load_statement('tracked_lines')})"
    )
    assert_matches_sql(receipts_df.select("line_id", "value"), forwarded_sql, data_dir)
    assert_gapless(receipts_df)
    assert {row.partition_id for row in receipts_df.collect()} == set(range(8))


@pytest.mark.parametrize(
    ("committed", "expected"), [(None, [[12, 13]]), (3, [[9], [12, 13]])]
)
def test_data_before_starting_offsets_triggers_no_micro_batches(
    spark, topic, settings, committed, expected
):
    for start_id in (0, 3, 6, 9):
        topic.send(
            messages(spark, start_id, start_id + 3),
            Batch("producer", START_MS + start_id),
        )
    starting_offsets = (
        "latest"
        if committed is None
        else frame(spark, POSITIONS_SCHEMA, [(0, committed)])
    )
    single_file_settings = replace(settings, max_bytes_per_batch=1)
    consumed_batches = []
    records = topic.stream("reader", single_file_settings, starting_offsets)
    topic.send(messages(spark, 12, 14), Batch("producer", START_MS + 1000))

    def collect_batch(batch_df, batch) -> dict:
        consumed_batches.append(
            sorted(int(row.record_value) for row in batch_df.collect())
        )
        return {}

    start_job("reader", records, collect_batch, single_file_settings).awaitTermination()
    assert consumed_batches == expected


def test_versioned_state_prunes_only_its_own_old_versions(spark, tmp_path):
    VersionedState(spark, str(tmp_path)).write("from an earlier run")
    state = VersionedState(spark, str(tmp_path))
    for value in range(12):
        state.write(value)
    assert VersionedState(spark, str(tmp_path)).read() == 11
    assert len(list(tmp_path.iterdir())) == 3

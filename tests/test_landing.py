"""Tests for producer and consumer startup, batching, progress reporting and failure recovery."""

import json
import logging
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from songwire.operators.tracking import collect_track_terms
from songwire.plans.audits.feed import count_term_hits
from songwire.plans.upkeep.crawling import open_fetch_log
from songwire.sources.feeds import stream_landing_folder
from songwire.sources.topics import (
    POSITIONS_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_stored_topic,
)
from songwire.storage.folders import CleanDatasets, RawArchive
from songwire.streaming.commits import CommitLog, get_latest_commits
from songwire.streaming.consumer import publish_group_commits, start_consumer
from songwire.streaming.enrichers import StaticEnricher, create_fetch_log_enricher
from songwire.streaming.producer import (
    message_folder,
    start_file_intake,
    start_producer,
)
from songwire.streaming.progress import ProgressLog
from songwire.streaming.quarantine import Quarantine
from songwire.streaming.resume import position_table, record_archive, start_from_commits
from songwire.streaming.runner import run_jobs, start_job
from songwire.streaming.upserts import PostTable
from tests.building import add_rows, at, frame, link, page, post, record


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return open_stored_topic(spark, str(tmp_path))


@pytest.fixture
def deliver(tmp_path):
    return lambda *records: add_rows(tmp_path, "topic_records", records)


@pytest.fixture
def archive(spark, tmp_path) -> RawArchive:
    return RawArchive(spark, str(tmp_path / "raw"))


@pytest.fixture
def datasets(spark, tmp_path) -> CleanDatasets:
    return CleanDatasets(spark, str(tmp_path / "clean"))


@pytest.fixture
def no_pages(spark) -> StaticEnricher:
    return StaticEnricher(frame(spark, "page_fetches", []))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def values(df, column: str) -> list:
    return sorted(row[column] for row in df.collect())


def refuse(*_):
    raise OSError("the output is full")


def test_latest_offsets_are_resolved_only_on_first_start(
    topic, deliver, archive, settings
):
    deliver(record(0, "before"))
    start_consumer(topic, settings, archive=archive).awaitTermination()
    assert archive.read().inputFiles() == []

    deliver(record(1, "while stopped"), record(0, "new partition", partition=1))
    start_consumer(topic, settings, archive=archive).awaitTermination()
    assert values(archive.read(), "tweet") == ["new partition", "while stopped"]


def test_consumer_runs_until_stopped_and_refreshes_page_lookup(
    spark, topic, deliver, datasets, settings, caplog, tmp_path
):
    caplog.set_level(logging.INFO, "songwire")
    fetch_log = open_fetch_log(spark, str(tmp_path / "page_fetches.parquet"))
    enricher = create_fetch_log_enricher(
        fetch_log, str(tmp_path / "pages"), refresh_seconds=0
    )
    live_settings = replace(settings, drain=False, interval_ms=100)
    consumer = start_consumer(
        topic, live_settings, datasets=datasets, enricher=enricher, start="earliest"
    )
    (query,) = consumer.queries
    try:
        for offset in range(2):
            deliver(*[record(offset, post(url=link("a")))] * 3)
            query.processAllAvailable()
            add_rows(
                tmp_path,
                "page_fetches",
                [(offset, link("a"), at(0), 200, page(duration=99))],
            )
        assert query.isActive
    finally:
        query.stop()
    assert values(datasets.read(), "duration") == [0, 0, 0, 99, 99, 99]
    assert len(datasets.read().inputFiles()) == 2
    assert "consumer-clean: batch 1 stored 3 rows in clean" in caplog.messages


def test_sinks_run_separately_each_receive_every_message(
    topic, deliver, archive, datasets, no_pages, settings
):
    deliver(record(0, post()))
    for outputs in ({"archive": archive}, {"datasets": datasets, "enricher": no_pages}):
        start_consumer(topic, settings, start="earliest", **outputs).awaitTermination()
    assert (archive.read().count(), datasets.read().count()) == (1, 1)


def test_switching_between_one_and_both_sinks_does_not_skip_or_duplicate_records(
    spark, topic, deliver, archive, datasets, no_pages, settings, tmp_path
):
    commit_log = CommitLog(spark, str(tmp_path / "commits"), "mine")
    raw = {"archive": archive}
    clean = {"datasets": datasets, "enricher": no_pages}
    committed_offsets = []
    for offset, outputs in enumerate([raw, raw | clean, clean, raw, raw | clean]):
        deliver(record(offset, post(id_str=str(offset))))
        start_consumer(
            topic, settings, commits=commit_log, **outputs
        ).awaitTermination()
        committed_offsets.append(
            values(get_latest_commits(commit_log.read()), "next_offset")
        )
    assert values(datasets.read(), "tweet_id") == ["1", "2", "3", "4"]
    assert values(archive.read(), "tweet") == [
        post(id_str=tweet_id) for tweet_id in "1234"
    ]
    assert committed_offsets == [[], [2], [2], [3], [5]]


def test_restart_after_failure_between_write_and_commit_commits_exactly_once(
    spark, topic, deliver, archive, datasets, no_pages, settings, tmp_path, monkeypatch
):
    commit_log = CommitLog(spark, str(tmp_path / "commits"))
    outputs = {
        "archive": archive,
        "datasets": datasets,
        "enricher": no_pages,
        "commits": commit_log,
    }

    def consume() -> list:
        start_consumer(topic, settings, start="earliest", **outputs).awaitTermination()
        return (
            commit_log.read()
            .sort("commit_id")
            .select("next_offset", "committed_rows")
            .collect()
        )

    deliver(record(7, None), record(3, "after a gap"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(commit_log, "append", refuse)
        consume()
    assert consume() == [(8, 2)]
    deliver(record(3, "after a gap"))
    assert consume() == [(8, 2), (8, 3)]
    assert (archive.read().count(), datasets.read().count()) == (3, 3)


@pytest.fixture
def both(spark, archive, datasets, no_pages, tmp_path) -> dict:
    commit_log = CommitLog(spark, str(tmp_path / "commits"))
    return {
        "archive": archive,
        "datasets": datasets,
        "enricher": no_pages,
        "commits": commit_log,
    }


def test_publishing_commits_reads_each_record_once(
    spark, deliver, tmp_path, monkeypatch
):
    queries = []

    def start_job_spy(*args, **kwargs):
        queries.append(start_job(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr("songwire.streaming.consumer.start_job", start_job_spy)
    add_rows(tmp_path, "page_fetches", [])
    deliver(
        record(4, post()),
        record(4, post()),
        record(9, None),
        record(0, "", partition=1),
    )
    commits_df = publish_group_commits(spark, str(tmp_path))
    assert sorted(commits_df.collect()) == [("lander", 0, 10, 3), ("lander", 1, 1, 1)]
    assert (
        sum(batch.numInputRows for query in queries for batch in query.recentProgress)
        == 4
    )


@pytest.mark.parametrize(
    ("output", "step"),
    [("archive", "append"), ("datasets", "write"), ("commits", "append")],
)
def test_in_step_mode_writes_and_commits_exactly_once_after_failure(
    topic, deliver, archive, datasets, both, settings, monkeypatch, output, step
):
    def consume() -> None:
        start_consumer(
            topic, settings, start="earliest", in_step=True, **both
        ).awaitTermination()

    deliver(record(7, None), record(3, "after a gap"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(both[output], step, refuse)
        consume()
    assert both["commits"].read().isEmpty()
    deliver(record(3, "after a gap"))
    consume()
    commits_df = both["commits"].read().sort("commit_id")
    assert commits_df.select("next_offset", "committed_rows").collect() == [
        (8, 2),
        (8, 3),
    ]
    assert (archive.read().count(), datasets.read().count()) == (3, 3)


@pytest.mark.parametrize("in_step", [True, False])
def test_rejects_checkpoint_reuse_with_different_in_step_mode(
    topic, archive, both, settings, in_step
):
    start_consumer(topic, settings, in_step=in_step, **both).awaitTermination()
    for outputs in (both, {"archive": archive}):
        with pytest.raises(ValueError, match="in_step"):
            start_consumer(topic, settings, in_step=not in_step, **outputs)


@pytest.mark.parametrize("interval_ms", [5000, 60_000])
def test_upsert_keeps_latest_edit_at_any_trigger_interval(
    spark, topic, deliver, no_pages, settings, tmp_path, interval_ms
):
    deliver(
        record(0, post(text="original"), seconds=1),
        record(1, post(text="edit"), seconds=21),
    )
    table = PostTable(spark, str(tmp_path / "posts"))
    job_settings = replace(settings, interval_ms=interval_ms)
    table.start(
        topic.stream("posts", job_settings, "earliest"), no_pages, job_settings
    ).awaitTermination()
    assert values(table.read(), "text_status") == ["edit"]


def test_tracking_scales_to_many_terms_and_case_variants(spark):
    case_variants = [
        "".join(
            letter.upper() if mask >> i & 1 else letter
            for i, letter in enumerate("a" * 14)
        )
        for mask in range(10_001)
    ]
    assert collect_track_terms(
        frame(spark, "track_terms", enumerate(case_variants))
    ) == ["a" * 14]
    terms = collect_track_terms(
        frame(spark, "track_terms", ((n, f"<{n}>") for n in range(20_000)))
    )
    hits_df = count_term_hits(
        frame(spark, "line STRING", [("<0> <19999>",), ("<19999>",)]), terms
    )
    assert hits_df.count() == 20_000
    assert sorted(hits_df.filter("matched_lines > 0").collect()) == [
        ("<0>", 1, 0),
        ("<19999>", 2, 1),
    ]


def test_failure_between_sink_writes_is_reported_and_recovered(
    spark, topic, deliver, archive, datasets, no_pages, settings, tmp_path, monkeypatch
):
    deliver(record(0, post()), record(1, None, seconds=4))
    progress = ProgressLog(spark, str(tmp_path / "progress"))

    def consume(checkpoint: str) -> None:
        with progress.listening():
            start_consumer(
                topic,
                replace(settings, checkpoint=checkpoint, progress=progress.path),
                archive=RawArchive(spark, archive.path),
                datasets=datasets,
                enricher=no_pages,
                start="earliest",
            ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(datasets, "write", refuse)
        consume(settings.checkpoint)
    assert (archive.read().count(), datasets.read().count()) == (2, 0)
    consume(f"file://{settings.checkpoint}/")
    assert (archive.read().count(), datasets.read().count()) == (2, 2)

    report = {(row.output, row.error): row for row in progress.report().collect()}
    assert report.pop(("clean", "OSError: the output is full")).stored_rows == 0
    assert report.keys() == {("raw", None), ("clean", None)}
    for row in report.values():
        assert (row.batch_id, row.input_rows, row.stored_rows, row.error) == (
            0,
            2,
            2,
            None,
        )
        assert (row.start_position, row.end_position) == ('{"0": 0}', '{"0": 2}')
        assert row.duration_ms > 0 and row.input_rows_per_second == 0.5


def test_file_intake_limits_batch_size_and_ingests_each_file_once(
    spark, landing, settings, tmp_path
):
    output = message_folder(spark, str(tmp_path / "messages"))
    single_file_settings = replace(settings, max_bytes_per_batch=1)
    (landing / "1").write_bytes("a\r\n\r\n b \ré\n".encode())
    (landing / "2").write_bytes(b"a")
    start_file_intake(str(landing), output, single_file_settings).awaitTermination()
    (landing / "3").write_bytes("c d\r\n".encode())
    start_file_intake(str(landing), output, single_file_settings).awaitTermination()
    assert values(output.read(), "value") == [" b ", "a", "a", "c d", "é"]
    assert len(output.read().inputFiles()) == 3


def test_producer_assigns_unique_offsets_and_null_keys(spark, landing, topic, settings):
    for filename in "12":
        (landing / filename).write_text("Tunes\nother\nTunes\n")
        feed = stream_landing_folder(spark, str(landing), settings)
        start_producer(feed, ["tunes"], topic, settings).awaitTermination()
    records = topic.read().collect()
    assert [(row.record_key, row.record_value) for row in records] == [
        (None, "Tunes")
    ] * 4
    assert len({(row.partition_id, row.record_offset) for row in records}) == 4


def test_one_failing_job_stops_the_others(
    spark, landing, topic, archive, settings, monkeypatch
):
    (landing / "1").write_text("tunes\n")
    monkeypatch.setattr(archive, "append", refuse)
    live_settings = replace(settings, drain=False, interval_ms=100)
    feed = stream_landing_folder(spark, str(landing), live_settings)
    with pytest.raises(StreamingQueryException, match="the output is full"):
        run_jobs(
            live_settings,
            lambda: start_producer(feed, ["tunes"], topic, live_settings),
            lambda: start_consumer(
                topic, live_settings, archive=archive, start="earliest"
            ),
        )
    assert spark.streams.active == []


def test_resumes_from_rewound_commit_then_from_saved_offsets(
    spark, topic, deliver, settings, tmp_path
):
    deliver(
        *(
            record(offset, f"{part}:{offset}", part)
            for part in (0, 1)
            for offset in (1, 3, 5)
        )
    )
    commits = [
        (1, "lander", 0, 6, at(0)),
        (2, "lander", 0, 2, at(0)),
        (3, "other", 1, 0, at(9)),
    ]
    archive = record_archive(spark, str(tmp_path / "archive"))
    offset_table = position_table(spark, str(tmp_path / "positions"))

    def resume(checkpoint: str) -> list[str]:
        commits_df = frame(spark, "offset_commits", commits)
        job_settings = replace(settings, checkpoint=str(tmp_path / checkpoint))
        start_from_commits(
            topic, commits_df, archive, offset_table, job_settings
        ).awaitTermination()
        return values(archive.read(), "tweet")

    assert resume("first") == ["0:3", "0:5"]
    assert offset_table.read().collect() == [("lander", 0, 6)]
    deliver(record(6, "0:6"), record(6, "1:6", partition=1))
    assert (
        resume("first") == resume("lost and made anew") == ["0:3", "0:5", "0:6", "1:6"]
    )


def test_failure_before_saving_offsets_does_not_duplicate_archived_records(
    spark, topic, deliver, settings, tmp_path, monkeypatch
):
    deliver(record(0, "read"), record(1, "unread"))
    commits_df = frame(spark, "offset_commits", [(1, "lander", 0, 1, at(0))])
    offset_table = position_table(spark, str(tmp_path / "positions"))

    def resume() -> list[str]:
        archive = record_archive(spark, str(tmp_path / "archive"))
        start_from_commits(
            topic, commits_df, archive, offset_table, settings
        ).awaitTermination()
        return values(archive.read(), "tweet")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(offset_table, "upsert", refuse)
        resume()
    assert resume() == ["unread"]
    assert offset_table.read().collect() == [("lander", 0, 2)]


def test_every_record_is_either_accepted_or_quarantined(
    spark, topic, deliver, settings, tmp_path
):
    deliver(
        record(0, post()), record(0, post()), record(1, None), record(2, post(lang=1))
    )
    job = Quarantine(spark, str(tmp_path / "quarantine"))
    job.start(
        topic.stream("quarantine", settings, "earliest"), settings
    ).awaitTermination()
    assert values(job.accepted.read(), "record_value") == [post(), post()]
    assert values(job.read(), "reason") == ["empty", "lang"]


def test_kafka_starts_unspecified_partitions_at_latest_offset(spark, settings):
    kafka = KafkaTopic(spark, "broker.example:9092", "posts", partitions=3)
    options = kafka.stream_options(
        "job", settings, frame(spark, POSITIONS_SCHEMA, [(1, 40), (7, 2)])
    )
    assert json.loads(options["startingOffsets"]) == {
        "posts": {"0": -1, "1": 40, "2": -1}
    }
    assert options["maxOffsetsPerTrigger"] == "10000"
    assert (
        kafka.stream_options("job", settings, "latest")["startingOffsets"] == "latest"
    )
    with pytest.raises(ValueError, match="newest"):
        kafka.stream_options("job", settings, "newest")


def test_kafka_records_match_stored_topic_schema(spark, topic):
    kafka_df = spark.sql(
        "SELECT binary(NULL) key, binary('é') value, 2 partition, 5L offset, now() timestamp"
    )
    records_df = from_kafka(kafka_df)
    assert records_df.dtypes == topic.read().dtypes
    assert records_df.drop("arrived_at").collect() == [(5, 2, None, "é")]

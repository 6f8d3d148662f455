"""Test that each batch reads only the data it needs, regardless of how much is already stored."""

from songwire.functions.times import HOUR_MS, MINUTE_MS
from songwire.operators.pages import newest_pages
from songwire.plans.upkeep.crawling import open_fetch_log
from songwire.sources.tables import stream_table
from songwire.statements import load_statement
from songwire.storage.clustered import ClusteredTable
from songwire.storage.folders import Batch
from songwire.streaming import page_snapshot
from songwire.streaming.enrichers import SnapshotEnricher, create_fetch_log_enricher
from songwire.streaming.page_snapshot import PageSnapshot
from songwire.streaming.page_wait import PageIntervalJoin
from songwire.streaming.sessions import UserSessions
from tests.building import (
    START_MS,
    add_rows,
    at,
    make_author,
    frame,
    link,
    page,
    post,
    record,
)
from tests.comparing import assert_matches_sql


def track_rows_read(table: ClusteredTable, file_rows: int) -> list[int]:
    """Set the table's rows per file and return a list that records the rows scanned per read."""
    original_read, counts = table.read_clusters, []

    def read_and_count(clusters):
        df = original_read(clusters)
        counts.append(df.count())
        return df

    table.file_rows, table.read_clusters = file_rows, read_and_count
    return counts


def collect_enriched_durations(spark, enricher, *items: object) -> list[int]:
    records = frame(
        spark, "topic_records", [record(0, post(url=link(item))) for item in items]
    )
    return sorted(
        row.duration for row in enricher.clean(records, Batch("job", 0)).collect()
    )


def test_enrichment_reads_only_uncached_pages(spark, tmp_path, as_if_large):
    snapshot = PageSnapshot(spark, str(tmp_path / "pages"))
    rows_read = track_rows_read(snapshot, file_rows=20)
    fetches = [(n, link(n), at(0), 200, page(duration=n)) for n in range(600)]
    snapshot.upsert(newest_pages(frame(spark, "page_fetches", fetches)))
    enricher = SnapshotEnricher(snapshot)
    assert collect_enriched_durations(spark, enricher, 5, 5, 7, "unknown") == [
        0,
        5,
        5,
        7,
    ]
    assert collect_enriched_durations(spark, enricher, 7, "unknown") == [0, 7]
    assert collect_enriched_durations(spark, enricher, 7, 9) == [7, 9]
    assert rows_read[0] <= 3 * 20 and rows_read[1] == 0 and 0 < rows_read[2] <= 20


def test_refresh_or_restart_parses_only_new_fetches(spark, tmp_path, monkeypatch):
    parsed_ids = []

    def spy_newest_pages(fetches):
        parsed_ids.append([row.fetch_id for row in fetches.collect()])
        return newest_pages(fetches)

    monkeypatch.setattr(page_snapshot, "newest_pages", spy_newest_pages)
    fetch_log = open_fetch_log(spark, str(tmp_path / "page_fetches.parquet"))
    for n in (1, 2):
        add_rows(tmp_path, "page_fetches", [(n, link(n), at(0), 200, page(duration=n))])
        enricher = create_fetch_log_enricher(
            fetch_log, str(tmp_path / "pages"), refresh_seconds=0
        )
        assert (
            collect_enriched_durations(spark, enricher, 1, n)
            == collect_enriched_durations(spark, enricher, 1, n)
            == [1, n]
        )
    assert parsed_ids == [[1], [2]]


def test_long_running_session_does_not_rescan_other_users(spark, tmp_path, settings):
    def make_post_record(user_id: object, elapsed_ms: int) -> tuple:
        author = make_author(id_str=str(user_id))
        timestamp_ms = str(START_MS + elapsed_ms)
        return record(
            0,
            post(
                id_str=f"{user_id}-{elapsed_ms}", user=author, timestamp_ms=timestamp_ms
            ),
        )

    job = UserSessions(spark, str(tmp_path / "sessions"))
    rows_read = track_rows_read(job.activity, file_rows=25)
    for hour in range(20):
        start_ms = hour * HOUR_MS
        user_posts = [
            make_post_record(f"{hour}-{n}", start_ms + n * MINUTE_MS // 2)
            for n in range(100)
        ]
        bot_posts = [
            make_post_record("bot", start_ms + minute * MINUTE_MS)
            for minute in (0, 20, 40)
        ]
        late_post = make_post_record("0-0", hour * MINUTE_MS)
        add_rows(tmp_path, "topic_records", [*user_posts, *bot_posts, late_post])
        records = stream_table(spark, str(tmp_path), "topic_records", settings)
        job.start(records, settings).awaitTermination()
    assert_matches_sql(job.read(), load_statement("stream_user_sessions"), tmp_path)
    assert max(rows_read) < 350 and job.activity.stored_rows() > 2000
    # Each late post adds a file to read until the eighth batch compacts them.
    assert rows_read[9] < 150


def test_late_row_does_not_rescan_intervening_records(spark, tmp_path, settings):
    job = PageIntervalJoin(spark, str(tmp_path / "waits"))
    rows_read = track_rows_read(job.records, file_rows=20)

    def append_and_process(records: list, fetches: list) -> None:
        tables = {"topic_records": records, "page_fetches": fetches}
        for name, rows in tables.items():
            add_rows(tmp_path, name, rows)
        streams = (
            stream_table(spark, str(tmp_path), name, settings) for name in tables
        )
        job.start(*streams, settings).awaitTermination()

    append_and_process(
        [record(n, post(url=link("a")), seconds=60 * n) for n in range(1000)], []
    )
    append_and_process([], [(n, link("a"), at(60 * n), 200, page()) for n in (15, 995)])
    assert_matches_sql(job.read(), load_statement("stream_page_wait"), tmp_path)
    assert max(rows_read) <= 6 * 20

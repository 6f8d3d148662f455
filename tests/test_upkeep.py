"""Tests for the validation checks and secondary outputs of maintenance jobs and audits."""

import random
from collections import Counter

import pytest

from songwire.operators.enrichment import build_page_index
from songwire.operators.pages import newest_pages
from songwire.plans.audits.caching import compute_cache_savings
from songwire.plans.audits.reconciliation import reconcile
from songwire.plans.upkeep import history
from songwire.plans.upkeep.backfill import repair_lookups
from songwire.plans.upkeep.deletions import (
    DeletedIds,
    DeletionError,
    PostEraser,
    erase_deleted,
)
from tests.building import at, with_read_counter, frame, link, page, post, record
from tests.worked_examples import AUDITS, day, landed, make_link_record

DELETE_NOTICE = '{"delete": {"status": {"id_str": "2"}}}'


@pytest.fixture
def stores(spark) -> dict:
    return {
        "landed": frame(spark, "landed_posts", [landed(1), landed(2)]),
        "archive": frame(spark, "archived_messages", [(at(0), post())]),
        "records": frame(spark, "topic_records", [record(0, DELETE_NOTICE)]),
    }


def test_erasure_raises_if_deleted_post_remains(spark, stores, tmp_path, monkeypatch):
    monkeypatch.setattr(PostEraser, "posts", lambda _, df: df)
    with pytest.raises(DeletionError, match="1 deleted posts remain"):
        erase_deleted(
            **stores, known=DeletedIds(spark, f"{tmp_path}/ids"), path=str(tmp_path)
        )


@pytest.mark.parametrize(
    ("broken", "error"),
    [
        ((PostEraser, "posts"), DeletionError),
        ((history, "latest_versions"), history.HistoryError),
    ],
)
def test_invalid_history_is_not_published(
    spark, stores, tmp_path, monkeypatch, broken, error
):
    monkeypatch.setattr(*broken, lambda *args: args[-1])
    fetches_df = frame(spark, "page_fetches", [])
    deleted_ids = DeletedIds(spark, f"{tmp_path}/ids")
    with pytest.raises(error):
        history.publish_history(
            **stores, fetches=fetches_df, deleted=deleted_ids, path=str(tmp_path)
        )
    assert not history.history_table(spark, str(tmp_path)).exists()


@pytest.fixture
def fetches(spark):
    return frame(spark, "page_fetches", [(1, link("a"), at(0), 200, page(duration=7))])


def test_history_avoids_redundant_source_scans(
    spark, stores, fetches, tmp_path, either_size
):
    instrumented_dfs, read_counters = {}, {}
    for name, df in stores.items():
        instrumented_dfs[name], read_counters[name] = with_read_counter(df)
    deleted_ids = DeletedIds(spark, f"{tmp_path}/ids")
    history.publish_history(
        **instrumented_dfs, fetches=fetches, deleted=deleted_ids, path=str(tmp_path)
    )
    scans = {
        name: counter.value / stores[name].count()
        for name, counter in read_counters.items()
    }
    # A salted join needs an extra scan of the messages to detect hot keys (skewed links).
    message_scans = 1 if build_page_index(newest_pages(fetches)).fits_broadcast else 2
    assert scans == {"landed": 2, "archive": message_scans, "records": message_scans}


def test_history_applies_edge_case_delete_notices_even_after_they_expire(
    spark, fetches, tmp_path, either_size
):
    # Synthetic notices: duplicated, escaped, embedded in a post, wrongly typed, truncated, blank.
    archived_messages = [
        DELETE_NOTICE,
        DELETE_NOTICE,
        r'{"\u0064elete": {"status": {"id_str": "3"}}}',
        None,
    ]
    topic_messages = [
        post(id_str="7", delete={"status": {"id_str": "4"}}),
        '{"delete": {"status": {"id_str": 5}}}',
        '{"delete": {"status": {"id_str": "6"',
        "",
    ]
    landed_df = frame(
        spark, "landed_posts", [landed(n) for n in (None, 1, 1, 2, 3, 4, 5, 6)]
    )
    archive_df = frame(
        spark, "archived_messages", [(at(0), text) for text in archived_messages]
    )
    records_df = frame(
        spark,
        "topic_records",
        [record(*offset_and_value) for offset_and_value in enumerate(topic_messages)],
    )
    deleted_ids = DeletedIds(spark, f"{tmp_path}/ids")

    def publish_and_get_ids(*message_dfs) -> list[str]:
        table = history.publish_history(
            landed_df, *message_dfs, fetches, deleted_ids, str(tmp_path)
        )
        return sorted(row.tweet_id for row in table.read().collect())

    assert publish_and_get_ids(archive_df, records_df) == ["1", "5", "6", "7"]
    assert publish_and_get_ids(archive_df.limit(0), records_df.limit(0)) == [
        "1",
        "5",
        "6",
    ]
    assert sorted(row.tweet_id for row in deleted_ids.read().collect()) == [
        "2",
        "3",
        "4",
    ]


def test_repair_updates_only_failed_lookups_and_is_idempotent(
    spark, fetches, either_size
):
    rows = [
        *[landed(1, main_title=None)] * 2,
        landed(None, main_title=None),
        landed(2, main_title=""),
        landed(3, main_title=None, url=None),
        landed(4, main_title=None, url=link("never fetched")),
    ]
    landed_df = frame(spark, "landed_posts", rows)
    page_index = build_page_index(newest_pages(fetches))
    repaired_df = repair_lookups(landed_df, page_index)
    assert repaired_df.columns == [*landed_df.columns, "repaired"]
    assert Counter(
        repaired_df.select("tweet_id", "main_title", "duration", "repaired").collect()
    ) == {
        ("1", "Song by Band", 7, True): 2,
        (None, "Song by Band", 7, True): 1,
        ("2", "", 100, False): 1,
        ("3", None, 100, False): 1,
        ("4", None, 100, False): 1,
    }
    assert Counter(repair_lookups(repaired_df, page_index).collect()) == Counter(
        repaired_df.collect()
    )


def test_reconciliation_aggregates_by_day_and_side(spark):
    tables = AUDITS["archive_landing_reconciliation"].tables
    daily_df = reconcile(
        *(frame(spark, name, rows) for name, rows in tables.items())
    ).daily
    assert sorted(daily_df.collect()) == [
        (day(0), "archive", 2, 0, 1),
        (day(0), "landed", 2, 1, 1),
        (day(1), "archive", 1, 1, 0),
        (day(1), "landed", 1, 0, 0),
        (day(2), "archive", 1, 1, 0),
    ]


def test_cache_savings_track_link_expiry_across_blocks(spark):
    rng, ttls = random.Random(1), (7, 60, 2000, 9000)
    lookups = sorted((rng.randrange(8000), rng.choice("ammmmmmz")) for _ in range(3000))
    expected, expires_at = Counter(), {}
    for ttl in ttls:
        for seconds, item_id in lookups:
            if seconds >= expires_at.get((ttl, item_id), 0):
                expires_at[ttl, item_id] = seconds + ttl
                expected[ttl, at(seconds - seconds % 3600)] += 1

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    records = [
        make_link_record(offset, item_id, seconds)
        for offset, (seconds, item_id) in enumerate(lookups)
    ]
    hourly_rows = (
        compute_cache_savings(frame(session, "topic_records", records), ttls)
        .toArrow()
        .to_pylist()
    )
    actual = {
        (row["lifetime_seconds"], row["hour_start"]): row["requests"]
        for row in hourly_rows
    }
    assert Counter(actual) == expected

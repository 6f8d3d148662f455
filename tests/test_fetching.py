"""Tests for page fetching. The service is stubbed, so no network connections are opened."""

import io
import urllib.error
import urllib.request
from collections import Counter
from email import message_from_string

import pytest

from songwire.functions.times import DAY_MS, SECOND_MS, now_ms
from songwire.plans.upkeep import crawling
from songwire.plans.upkeep.crawling import fetch_due_pages, open_fetch_log
from songwire.sources.web import Fetcher, SameSiteRedirectHandler, http_get
from songwire.storage.folders import Batch
from songwire.streaming.enrichers import LiveEnricher, failure_table
from songwire.streaming.page_snapshot import PageSnapshot
from tests.building import add_rows, at, frame, link, page, post, record


def make_stub_fetcher(html: str | None) -> Fetcher:
    """Build a fetcher that responds with the status code at the end of each URL.

    Requests time out if the URL has no such suffix or ``html`` is None.
    """

    def stub_transport(url: str, timeout: float) -> tuple[int, str]:
        if html is None or not url[-3:].isdigit():
            raise TimeoutError(url)
        return int(url[-3:]), html

    return Fetcher(transport=stub_transport, backoff_seconds=0, tasks=2)


def make_link_records(spark, *urls: str | None):
    return frame(spark, "topic_records", [record(0, post(url=url)) for url in urls])


def test_retries_only_transient_failures_and_skips_external_hosts(spark):
    service_urls = map(link, [200, 200, 404, 429, 503, "silent"])
    external_urls = [
        "https://open.tunes.example.test/200",
        "https://open.tunes.example@a.test/200",
        None,
    ]
    attempts_df = make_stub_fetcher(page()).fetch(
        frame(spark, "url STRING", zip([*service_urls, *external_urls]))
    )
    assert attempts_df.rdd.getNumPartitions() == 2
    rows = attempts_df.collect()
    assert Counter(row.http_status for row in rows) == {
        200: 1,
        404: 1,
        429: 3,
        503: 3,
        None: 3,
    }
    assert len({row.fetch_id for row in rows}) == len(rows)


def test_rerun_fetches_only_missing_pages_after_cooldown(spark, tmp_path, monkeypatch):
    existing_fetches = [
        (1, link("fresh200"), at(-3600), 200, ""),
        (2, link("old200"), at(-90_000), 200, ""),
    ]
    add_rows(tmp_path, "page_fetches", existing_fetches)
    fetch_log = open_fetch_log(spark, str(tmp_path / "page_fetches.parquet"))
    records_df = make_link_records(
        spark, *map(link, ["fresh200", "old200", "new200", "new200", 404])
    )
    assert [
        fetch_due_pages(records_df, fetch_log, make_stub_fetcher(page()))
        for _ in range(2)
    ] == [3, 0]
    monkeypatch.setattr(crawling, "now_ms", lambda: now_ms() + 2 * DAY_MS)
    assert fetch_due_pages(records_df, fetch_log, make_stub_fetcher(page())) == 1
    assert fetch_log.read().count() == 6


def test_interrupted_run_preserves_completed_slices(spark, tmp_path, monkeypatch):
    fetch_log = open_fetch_log(spark, str(tmp_path / "fetches"))
    records_df = make_link_records(spark, *(link(f"{i}-200") for i in range(30)))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(crawling.log, "info", interrupt)
        fetch_due_pages(
            records_df, fetch_log, make_stub_fetcher(page()), slice_links=10
        )
    saved_count = fetch_log.read().count()
    assert 0 < saved_count < 30
    assert (
        fetch_due_pages(
            records_df, fetch_log, make_stub_fetcher(page()), slice_links=10
        )
        == 30 - saved_count
    )


def make_live_enricher(spark, folder, html: str | None) -> LiveEnricher:
    tables = PageSnapshot(spark, f"{folder}/pages"), failure_table(
        spark, f"{folder}/failures"
    )
    return LiveEnricher(
        make_stub_fetcher(html), open_fetch_log(spark, f"{folder}/fetches"), *tables
    )


def test_batches_attempt_failing_link_once_then_back_off(spark, tmp_path):
    records_df = make_link_records(spark, link(404), link("silent"))
    start_ms = now_ms()

    def run_batch_and_count_attempts(seconds_later: int) -> Counter:
        batch = Batch("consumer", start_ms + seconds_later * SECOND_MS)
        assert (
            make_live_enricher(spark, tmp_path, page()).clean(records_df, batch).count()
            == 2
        )
        fetch_log = open_fetch_log(spark, f"{tmp_path}/fetches")
        return Counter(row.http_status for row in fetch_log.read().collect())

    assert (
        run_batch_and_count_attempts(0)
        == run_batch_and_count_attempts(5)
        == {404: 1, None: 1}
    )
    assert (
        run_batch_and_count_attempts(60)
        == run_batch_and_count_attempts(175)
        == {404: 1, None: 2}
    )


def test_live_pages_are_refetched_only_when_stale(spark, tmp_path):
    fetch_log = open_fetch_log(spark, str(tmp_path / "fetches"))
    records_df = make_link_records(spark, link(200), link(200), None)

    # Enrich one batch and return its sorted durations.
    def landed(html: str | None, days_later: int) -> list[int]:
        enricher = make_live_enricher(spark, tmp_path, html)
        enriched_df = enricher.clean(
            records_df, Batch("consumer", now_ms() + days_later * DAY_MS)
        )
        return sorted(row.duration for row in enriched_df.collect())

    assert landed(page(duration=1), days_later=0) == [0, 1, 1]
    assert landed(page(duration=2), days_later=0) == [0, 1, 1]
    assert fetch_log.read().count() == 1
    assert landed(None, days_later=2) == [0, 1, 1]
    assert landed(page(duration=2), days_later=3) == [0, 2, 2]


def test_http_get_returns_error_page_decoded_with_declared_charset(monkeypatch):
    def raise_not_found(opener, request, timeout):
        assert request.full_url == link("%C3%A9%20?a=%20")
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        raise urllib.error.HTTPError(
            request.full_url, 404, "", headers, io.BytesIO(b"\xe9")
        )

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_not_found)
    assert http_get(link("é ?a=%20"), 1) == (404, "é")


@pytest.mark.parametrize(
    ("target", "followed"),
    [
        (link("b"), True),
        ("https://elsewhere.test/", False),
        ("http://open.tunes.example/", False),
    ],
)
def test_follows_only_same_site_redirects(target, followed):
    request = urllib.request.Request(link("a"))
    redirected_request = SameSiteRedirectHandler().redirect_request(
        request, None, 302, "", {}, target
    )
    assert (redirected_request is not None) == followed

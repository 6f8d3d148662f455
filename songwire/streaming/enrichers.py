"""Enrich micro-batches with stored or freshly fetched pages to produce clean rows.

A small page table is broadcast in full. For a large one, each batch looks up only its own links.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import SECOND_MS
from songwire.operators.enrichment import (
    clean_linked_messages,
    build_clean_rows,
    build_page_index,
)
from songwire.operators.messages import with_link
from songwire.operators.pages import (
    MAX_PAGE_AGE_SECONDS,
    is_successful_fetch,
    newest_pages,
    extract_page_fields,
    retry_backoff_ms,
)
from songwire.operators.posts import filter_not_null
from songwire.operators.splits import repartition_if_few_splits
from songwire.settings import build_backlog_settings, get_service_host
from songwire.sources.tables import stream_append_folder, read_table
from songwire.sources.web import Fetcher
from songwire.storage.folders import AppendFolder, Batch
from songwire.storage.scratch import (
    Measured,
    checkpointed,
    checkpoint_with_metrics,
    new_work_folder,
)
from songwire.streaming.page_snapshot import LinkTable, PageSnapshot

# Approximate number of pages that fit in a broadcast.
_PAGE_CACHE_SIZE = 100_000


class Enricher(ABC):
    """Base class for joining batches with pages. Subclasses provide the page source."""

    host: str

    def clean(
        self, records: DataFrame, batch: Batch, keep: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return one clean row per record, ``keep`` columns first, scanning ``records`` once."""
        records = repartition_if_few_splits(records)
        pages = self.all_pages(batch)
        if pages and pages.fits_broadcast:
            return build_clean_rows(records, "record_value", pages, self.host, keep)
        linked_df = checkpointed(with_link(records, "record_value", self.host))
        links = checkpoint_with_metrics(
            filter_not_null(linked_df, "url").select("url").distinct()
        )
        return clean_linked_messages(
            linked_df, "record_value", self.pages_for(links, batch), keep
        )

    def all_pages(self, batch: Batch) -> Measured | None:
        """Return an index of all known pages (see ``build_page_index``), or None if unavailable."""
        return None

    @abstractmethod
    def pages_for(self, links: Measured, batch: Batch) -> Measured:
        """Return a page index containing at least the known pages for ``links``."""


class SnapshotEnricher(Enricher):
    """Enriches from a page snapshot, caching recently used pages.

    The cache is invalidated every ``refresh_seconds``, after calling ``update`` to add any fetches
    made since the last refresh. Updates are incremental, so no page is parsed twice.
    """

    def __init__(
        self,
        snapshot: PageSnapshot,
        host: str = DEFAULT_HOST,
        refresh_seconds: float = float("inf"),
        update: Callable[[], object] = lambda: None,
    ):
        self.host = host
        self._snapshot = snapshot
        self._refresh_ms = refresh_seconds * SECOND_MS
        self._update = update
        self._refreshed_ms: int | None = None
        self._all: Measured | None = None
        self._recent: Measured | None = None

    def all_pages(self, batch: Batch) -> Measured | None:
        if (
            self._refreshed_ms is None
            or batch.time_ms - self._refreshed_ms >= self._refresh_ms
        ):
            self._update()
            fits_in_cache = self._snapshot.stored_rows() <= _PAGE_CACHE_SIZE
            self._all = (
                build_page_index(self._snapshot.read()) if fits_in_cache else None
            )
            self._recent, self._refreshed_ms = None, batch.time_ms
        return self._all

    def pages_for(self, links: Measured, batch: Batch) -> Measured:
        """Add ``links`` to the cache and return it. Links with no page are cached as null rows."""
        if self._recent is None:
            pages = self._looked_up(links)
        else:
            cached_pages = self._recent.frame
            if self._recent.rows + links.rows > _PAGE_CACHE_SIZE:
                cached_pages = cached_pages.join(links.hinted(), "url", "semi")
            cache_misses = checkpoint_with_metrics(
                links.frame.join(self._recent.hinted(), "url", "anti")
            )
            pages = cached_pages.unionByName(
                self._looked_up(cache_misses), allowMissingColumns=True
            )
        self._recent = build_page_index(pages)
        return self._recent

    def _looked_up(self, links: Measured) -> DataFrame:
        return links.frame.join(self._snapshot.rows_for(links), "url", "left")


def create_fetch_log_enricher(
    fetches: AppendFolder,
    folder: str,
    host: str = DEFAULT_HOST,
    refresh_seconds: float = 600,
) -> SnapshotEnricher:
    """Create an enricher that maintains its own snapshot of the ``fetches`` log in ``folder``."""
    snapshot = PageSnapshot(fetches.spark, f"{folder}/snapshot")
    settings = build_backlog_settings(fetches.spark, folder)

    def upsert_new_fetches() -> None:
        snapshot.start(
            stream_append_folder(fetches, settings), settings
        ).awaitTermination()

    return SnapshotEnricher(snapshot, host, refresh_seconds, upsert_new_fetches)


class StaticEnricher(Enricher):
    """Enriches from a static ``fetches`` table, which is assumed complete and parsed only once."""

    def __init__(self, fetches: DataFrame, host: str = DEFAULT_HOST):
        self.host = host
        self._fetches = fetches
        self._pages: Measured | None = None
        self._lookup: SnapshotEnricher | None = None

    def all_pages(self, batch: Batch) -> Measured:
        if self._pages is None:
            self._pages = checkpoint_with_metrics(newest_pages(self._fetches))
        return self._pages

    def pages_for(self, links: Measured, batch: Batch) -> Measured:
        if self._lookup is None:
            spark = self._fetches.sparkSession
            snapshot = PageSnapshot(spark, new_work_folder(spark, "pages"))
            snapshot.upsert(self.all_pages(batch).frame)
            self._lookup = SnapshotEnricher(snapshot, self.host)
        return self._lookup.pages_for(links, batch)


def failure_table(spark: SparkSession, path: str) -> LinkTable:
    """Return the table of failure counts and next retry times per link for ``LiveEnricher``."""
    return LinkTable(spark, path, "failures BIGINT, retry_ms BIGINT")


class LiveEnricher(Enricher):
    """Fetches a batch's unknown links before it is written, so no row has to wait for a backfill.

    Each distinct link is fetched once, and its page is then served from ``snapshot`` until it is
    ``max_age_seconds`` old. Each link gets one attempt per batch, with the timeout capped at
    ``max_timeout_seconds``. A failed link keeps its previous page, is recorded in ``failures``,
    and is skipped until its backoff expires. Every attempt is appended to ``fetch_log``.
    """

    def __init__(
        self,
        fetcher: Fetcher,
        fetch_log: AppendFolder,
        snapshot: PageSnapshot,
        failures: LinkTable,
        max_age_seconds: float = MAX_PAGE_AGE_SECONDS,
        max_timeout_seconds: float = 3.0,
    ):
        self.host = fetcher.host
        timeout = min(fetcher.timeout_seconds, max_timeout_seconds)
        self._fetcher = replace(fetcher, attempts=1, timeout_seconds=timeout)
        self._log = fetch_log
        self._snapshot = snapshot
        self._failures = failures
        self._max_age_ms = int(max_age_seconds * SECOND_MS)

    def pages_for(self, links: Measured, batch: Batch) -> Measured:
        pages = checkpointed(self._snapshot.rows_for(links))
        prior_failures = checkpointed(self._failures.rows_for(links))
        fresh_pages = pages.filter(
            F.unix_millis("fetched_at") > batch.time_ms - self._max_age_ms
        )
        in_backoff = prior_failures.filter(F.col("retry_ms") > batch.time_ms)
        to_fetch = links.frame.join(
            fresh_pages.select("url").union(in_backoff.select("url")), "url", "anti"
        )
        attempts = checkpoint_with_metrics(
            self._fetcher.fetch(to_fetch), failures=F.count_if(~is_successful_fetch())
        )
        if attempts.rows:
            self._log.append(attempts.frame, batch)
            new_pages = checkpointed(extract_page_fields(attempts.frame))
            self._snapshot.upsert(new_pages)
            pages = self._snapshot.merge(pages.unionByName(new_pages))
        if attempts.metrics["failures"]:
            self._note_failures(
                attempts.frame.filter(~is_successful_fetch()), prior_failures, batch
            )
        return build_page_index(pages)

    def _note_failures(
        self, attempts: DataFrame, prior_failures: DataFrame, batch: Batch
    ) -> None:
        failure_counts = attempts.join(
            prior_failures.select("url", "failures"), "url", "left"
        ).withColumn("failures", F.coalesce("failures", F.lit(0)) + 1)
        backoff_ms = retry_backoff_ms(
            F.col("http_status"), F.col("failures"), self._max_age_ms
        )
        updates = failure_counts.withColumn("retry_ms", batch.time_ms + backoff_ms)
        self._failures.upsert(updates.drop("http_status", "html"))


def create_static_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    """Create an enricher from the page fetches in ``data_dir``, which are assumed complete."""
    return StaticEnricher(
        read_table(spark, data_dir, "page_fetches"), get_service_host(spark)
    )

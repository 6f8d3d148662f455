"""Distributed fetching of pages from the music service."""

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from string import punctuation
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songwire import schemas
from songwire.functions.links import DEFAULT_HOST

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds. Returns (status, body) or raises one of _FETCH_ERRORS.
Transport = Callable[[str, float], tuple[int, str]]

_HEADERS = {"User-Agent": "songwire"}
_FETCH_ERRORS = (OSError, HTTPException, ValueError, LookupError)
_ATTEMPTS_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "micros": pa.int64(),
        "http_status": pa.int32(),
        "html": pa.string(),
    }
)
_MAX_LINKS_IN_MEMORY = 256
_FETCH_COLUMNS = schemas.names(schemas.PAGE_FETCHES)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET a page, following only same-site redirects. Error statuses are returned, not raised."""
    opener = urllib.request.build_opener(SameSiteRedirectHandler)
    request = urllib.request.Request(quote(url, safe=punctuation), headers=_HEADERS)
    try:
        response = opener.open(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, "replace")


class SameSiteRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Treats a redirect to another host or scheme as the final response instead of following it."""

    def redirect_request(self, request, body, code, message, headers, new_url):
        if urlsplit(new_url)[:2] != urlsplit(request.full_url)[:2]:
            return None
        return super().redirect_request(request, body, code, message, headers, new_url)


@dataclass(frozen=True)
class Fetcher:
    """Fetches links with at most ``tasks * threads`` concurrent requests to the service.

    Attributes:
        host: The only host to contact. Links come from untrusted posts, so those on a
            look-alike host are skipped.
        tasks: Number of fetch tasks. Defaults to one per cluster core.
        attempts: Maximum attempts per link. Fetch errors, HTTP 429 and HTTP 5xx are retried.
        backoff_seconds: Delay before the first retry. Doubles with each subsequent retry.
    """

    host: str = DEFAULT_HOST
    tasks: int | None = None
    threads: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def fetch(self, links_df: DataFrame) -> DataFrame:
        """Fetch each distinct ``url`` and return one ``schemas.PAGE_FETCHES`` row per attempt.

        Failures are recorded as rows rather than raised. Every evaluation of the result repeats
        the requests, so materialize it before use.
        """
        num_tasks = self.tasks or links_df.sparkSession.sparkContext.defaultParallelism
        allowed_urls_df = (
            links_df.filter(F.col("url").startswith(f"https://{self.host}/"))
            .select("url")
            .distinct()
        )
        attempts_df = allowed_urls_df.repartition(num_tasks).mapInArrow(
            self._fetch_partition,
            "url STRING, micros BIGINT, http_status INT, html STRING",
        )
        return attempts_df.withColumns(
            {
                "fetch_id": F.xxhash64("url", "micros"),
                "fetched_at": F.timestamp_micros("micros"),
            }
        ).select(*_FETCH_COLUMNS)

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _MAX_LINKS_IN_MEMORY):
                    urls = batch["url"].slice(offset, _MAX_LINKS_IN_MEMORY).to_pylist()
                    rows = [
                        row
                        for attempt_rows in pool.map(self._try_link, urls)
                        for row in attempt_rows
                    ]
                    yield pa.RecordBatch.from_pylist(rows, _ATTEMPTS_SCHEMA)

    def _try_link(self, url: str) -> list[dict]:
        attempt_rows = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            started_at_us = time.time_ns() // 1000
            try:
                status, html = self.transport(url, self.timeout_seconds)
            except _FETCH_ERRORS:
                status, html = None, None
            attempt_rows.append(
                {
                    "url": url,
                    "micros": started_at_us,
                    "http_status": status,
                    "html": html,
                }
            )
            if status is not None and status != 429 and status < 500:
                break
        return attempt_rows

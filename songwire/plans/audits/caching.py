"""Simulate how many page requests enrichment would make under different cache TTLs.

Whether a lookup is a request (a cache miss) depends on the previous request for the same URL, so
requests form a chain through that URL's lookups. A single hot URL may account for most lookups, so
the timeline is split into equal-sized blocks. Each block first computes the chain's exit point for
every possible entry point. Pointer doubling over this small set of edges finds the actual entry
points, and all blocks then traverse their own segment of the chain in parallel.
"""

import sys
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.links import DEFAULT_HOST
from songwire.functions.times import HOUR_MS
from songwire.operators.lookup import join_lookup_table
from songwire.operators.messages import get_linked_records
from songwire.operators.ordered import Ordered, join_as_of
from songwire.settings import get_service_host
from songwire.sources.tables import read_for_parsing
from songwire.storage.scratch import checkpointed, iteration_steps

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CACHE_TTLS_SECONDS = (5, 60, 600, 3600, 86400)

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = HOUR_MS * 1000


def compute_cache_savings(
    records: DataFrame,
    ttls: Sequence[int] = CACHE_TTLS_SECONDS,
    host: str = DEFAULT_HOST,
) -> DataFrame:
    """Compute ``lookups``, ``requests`` and ``hit_rate`` per TTL (in seconds) and UTC hour.

    Each distinct record with a link is a lookup. It is a request if it is the first for its URL or
    arrives at least one TTL after that URL's last request. Cache hits do not refresh the TTL.
    """
    ttls = sorted(set(ttls))
    if not ttls or ttls[0] <= 0:
        raise ValueError("there must be lifetimes, and all must be positive")
    lookups = get_linked_records(records, host).distinct()
    lookup_counts = checkpointed(
        lookups.groupBy("url", F.unix_micros("arrived_at").alias("at")).count()
    )
    timeline = Ordered.in_ranges(lookup_counts, ["url"], ["at"]).blocked
    cross_block_urls = _find_cross_block_links(timeline)
    entry_times = (
        _entries(timeline, set(cross_block_urls.values()), ttls)
        if cross_block_urls
        else {}
    )

    def compute_hourly_counts(rows: pa.Table) -> pa.Table:
        return _LookupBlock(rows).hourly_counts(ttls, cross_block_urls, entry_times)

    return (
        timeline.groupBy("_block")
        .applyInArrow(
            compute_hourly_counts,
            "lifetime BIGINT, hour BIGINT, lookups BIGINT, requests BIGINT",
        )
        .groupBy(
            F.col("lifetime").cast("int").alias("lifetime_seconds"),
            F.timestamp_micros("hour").alias("hour_start"),
        )
        .agg(F.sum("lookups").alias("lookups"), F.sum("requests").alias("requests"))
        .withColumn("hit_rate", F.expr("(lookups - requests) / lookups"))
    )


def _find_cross_block_links(timeline: DataFrame) -> dict[int, str]:
    """Map each block whose first URL continues from the previous block to that URL."""
    block_bounds = sorted(
        timeline.groupBy("_block").agg(F.min("url"), F.max("url")).collect()
    )
    return {
        block_id: first_url
        for (_, _, prev_url), (block_id, first_url, _) in pairwise(block_bounds)
        if first_url == prev_url
    }


def _entries(
    timeline: DataFrame, urls: set[str], ttls: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Map (block, TTL) to the first request time of the URL continued from the previous block."""

    def compute_transitions(rows: pa.Table) -> pa.Table:
        return _LookupBlock(rows).passages(ttls)

    urls_df = timeline.sparkSession.createDataFrame(pa.table({"url": sorted(urls)}))
    cross_block_lookups = timeline.join(F.broadcast(urls_df), "url", "semi")
    transitions = cross_block_lookups.groupBy("_block", "url").applyInArrow(
        compute_transitions, "url STRING, lifetime BIGINT, at BIGINT, expiry BIGINT"
    )
    successors = join_as_of(
        transitions,
        cross_block_lookups,
        key="url",
        row_time="expiry",
        event_time="at",
        tiebreak="_block",
        forward=True,
    )
    join_keys = ["url", "lifetime", "at"]
    with iteration_steps(timeline.sparkSession) as checkpoint:
        edges = checkpoint(
            successors.select(*join_keys, F.col("event.at").alias("to"), "event._block")
        )
        first_requests = edges.frame.groupBy("url", "lifetime").agg(
            F.min("at").alias("at")
        )
        visited, prev_count = (
            checkpoint(first_requests.withColumn("_block", F.lit(-1))),
            0,
        )
        while visited.rows > prev_count:
            frontier = (
                visited.frame.drop("_block")
                .join(edges.frame, join_keys)
                .filter("to IS NOT NULL")
            )
            frontier = frontier.select("url", "lifetime", "to", "_block")
            prev_count, visited = visited.rows, checkpoint(
                visited.frame.union(frontier)
            )
            first_hops = edges.frame.selectExpr(
                "url", "lifetime", "at AS start", "to AS at"
            )
            two_hop_edges = join_lookup_table(
                first_hops, edges, join_keys, "inner"
            ).filter("to IS NOT NULL")
            edges = checkpoint(
                two_hop_edges.selectExpr(
                    "url", "lifetime", "start AS at", "to", "_block"
                )
            )
        return {(row._block, row.lifetime): row.at for row in visited.frame.collect()}


class _LookupBlock:
    """A block of lookup counts, sorted by and unique on URL and timestamp."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("url", "ascending"), ("at", "ascending")])
        self.at = self.rows["at"].to_numpy()
        self.link_changes = pc.not_equal(
            self.rows["url"][1:], self.rows["url"][:-1]
        ).to_numpy()

    def next_requests(self, ttl: int) -> np.ndarray:
        """Return the index of the request that would follow each lookup if it were a cache miss.

        A URL's last request points to the next URL's first lookup.
        """
        capped_gaps = np.minimum(np.diff(self.at), ttl * _MICROS_PER_SECOND)
        elapsed = np.append(
            0,
            np.where(self.link_changes, ttl * _MICROS_PER_SECOND, capped_gaps).cumsum(),
        )
        return np.searchsorted(elapsed, elapsed + ttl * _MICROS_PER_SECOND)

    def passages(self, ttls: Sequence[int]) -> pa.Table:
        """Return the final cache expiry per TTL and possible first request. Expects a single URL."""
        tables, indices = [], np.arange(len(self.at))
        for ttl in ttls:
            next_indices = self.next_requests(ttl)
            last_indices = np.where(next_indices < len(indices), next_indices, indices)
            while (last_indices != last_indices[last_indices]).any():
                last_indices = last_indices[last_indices]
            entry_indices = indices[: next_indices[0] + 1]
            columns = {
                "url": self.rows["url"][: len(entry_indices)],
                "lifetime": np.full(len(entry_indices), ttl),
                "at": self.at[entry_indices],
                "expiry": self.at[last_indices[entry_indices]]
                + ttl * _MICROS_PER_SECOND,
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def hourly_counts(
        self,
        ttls: Sequence[int],
        cross_block_urls: Mapping[int, str],
        entry_times: Mapping[tuple[int, int], int],
    ) -> pa.Table:
        block_id = self.rows["_block"][0].as_py()
        tables = []
        hours, hour_indices = np.unique(
            self.at - self.at % _MICROS_PER_HOUR, return_inverse=True
        )
        lookup_counts = np.bincount(hour_indices, self.rows["count"].to_numpy()).astype(
            np.int64
        )
        first_url_times = self.at[: np.append(self.link_changes, True).argmax() + 1]
        for ttl in ttls:
            entry_time = entry_times.get((block_id, ttl), first_url_times[-1] + 1)
            index = (
                int(np.searchsorted(first_url_times, entry_time))
                if block_id in cross_block_urls
                else 0
            )
            next_indices = self.next_requests(ttl).tolist()
            request_indices = []
            while index < len(next_indices):
                request_indices.append(index)
                index = next_indices[index]
            columns = {
                "lifetime": np.full(len(hours), ttl),
                "hour": hours,
                "lookups": lookup_counts,
                "requests": np.bincount(
                    hour_indices[request_indices], minlength=len(hours)
                ),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)


def page_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly page requests for the topic's links under several cache TTLs."""
    records = read_for_parsing(spark, data_dir, "topic_records")
    return compute_cache_savings(records, host=get_service_host(spark))

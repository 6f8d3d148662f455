"""Exact deduplication with skew-safe salted aggregation, using only DataFrame operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.staging import temporary_tables, written
from songwire.operators.lookup import join_lookup_table, prefilter_by_keys
from songwire.storage.scratch import checkpoint_with_metrics


def find_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """Group rows with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``row_key``. The ``digest`` is only used to find candidates. Their full texts
    are then compared, so a hash collision costs time but never merges different texts. Texts with
    a unique digest need no comparison and are filtered out before the shuffle.

    Null text is treated as empty, and a null id sorts below all other ids. Rows with the same id and
    text each count towards ``group_size``, and exactly one row per group is ``kept``. Texts are
    compared in full regardless of length. Empty input produces an empty result.
    """
    rows = docs.select(corpus.doc_id(), corpus.text(), corpus.row_key()).withColumns(
        {"digest": digest("text"), "text_sha256": F.sha2("text", 256)}
    )
    with temporary_tables(docs.sparkSession) as materialize:
        metadata = materialize(rows.drop("text"))
        duplicate_digests = checkpoint_with_metrics(
            metadata.groupBy("digest").count().filter("count > 1").select("digest")
        )
        groups = materialize(
            _aggregate_duplicate_groups(
                prefilter_by_keys(rows, duplicate_digests, "digest"), salts
            ).drop("text")
        )
        members = _join_duplicate_groups(rows, metadata, groups, salts)
        numbered = written(
            members.withColumn("row_number", F.monotonically_increasing_id())
        )
    return _mark_kept_rows(numbered)


def _aggregate_duplicate_groups(candidates: DataFrame, salts: int) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` per distinct text with a three-stage aggregation.

    The text is part of the grouping key in every stage. Each task first combines its own duplicates
    in the map-side partial aggregation. Those results are then merged into ``salts`` groups per
    digest, so at most that many rows per text reach the final stage, regardless of skew.
    """
    salt = (F.spark_partition_id() % salts).alias("salt")
    salted_groups = candidates.groupBy("digest", salt, "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return salted_groups.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _join_duplicate_groups(
    rows: DataFrame, metadata: DataFrame, groups: DataFrame, salts: int
) -> DataFrame:
    """Join each row to its duplicate group by digest, using the full text for hash collisions."""
    group_aggs = [F.max(name).alias(name) for name in ("keep_id", "group_size")]
    has_collision = F.col("texts") > 1
    by_digest = checkpoint_with_metrics(
        groups.groupBy("digest").agg(F.count("*").alias("texts"), *group_aggs),
        collisions=F.count_if(has_collision),
    )
    members = join_lookup_table(metadata, by_digest, ["digest"]).filter(
        ~has_collision.eqNullSafe(True)
    )
    if by_digest.metrics["collisions"]:
        colliding_digests = checkpoint_with_metrics(
            by_digest.frame.filter(has_collision).select("digest")
        )
        colliding_rows = written(
            join_lookup_table(rows, colliding_digests, ["digest"], "semi", metadata)
        )
        colliding_groups = checkpoint_with_metrics(
            _aggregate_duplicate_groups(colliding_rows, salts)
        )
        resolved_rows = join_lookup_table(
            colliding_rows, colliding_groups, ["digest", "text"]
        ).drop("text")
        members = members.drop("texts").unionByName(resolved_rows)
    return members.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "text_sha256",
        "row_key",
    )


def _mark_kept_rows(members: DataFrame) -> DataFrame:
    """Flag one row per group as ``kept``, breaking ties by the lowest ``row_number``."""
    has_keep_id = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    candidates = members.filter(has_keep_id & (F.col("group_size") > 1)).groupBy(
        "row_key"
    )
    first_rows = candidates.agg(
        F.min("row_number").alias("first"), F.count("*").alias("n")
    )
    ties = checkpoint_with_metrics(first_rows.filter("n > 1").drop("n"))
    is_first = F.coalesce("first", "row_number") == F.col("row_number")
    return join_lookup_table(members, ties, ["row_key"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (has_keep_id & is_first).alias("kept"),
        "text_sha256",
        "row_key",
    )

"""Helpers to read a corpus, build row keys, sample texts and filter rows by keep/drop verdicts."""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.llm.staging import written
from songwire.operators.lookup import join_lookup_table, prefilter_by_keys
from songwire.operators.splits import repartition_if_few_splits
from songwire.sources.tables import table_path
from songwire.storage.scratch import checkpoint_with_metrics


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: ``doc_id``, plus ``quality`` and ``toxic`` as 0, 1 or null."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select an operator's input columns, repartitioning if there are fewer splits than cores."""
    return repartition_if_few_splits(docs.select(doc_id(), text(), *extra_columns))


def row_key() -> Column:
    """Build a composite key from the document id and a hash of the text.

    It distinguishes documents with null or duplicate ids. Only exact duplicates share a key.
    """
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("row_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``. False for null ids."""
    return (F.crc32(doc_id().cast("string")) % num_folds).eqNullSafe(fold)


def sample_texts(
    docs: DataFrame,
    max_texts: int,
    max_bytes: int,
    stratum: Column | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Sample up to ``max_texts`` distinct, untruncated texts totalling at most ``max_bytes``.

    Returns ``stratum`` and ``text``. If ``among`` is given, only documents whose ``doc_id`` appears
    in it are eligible. Sampling is hash-based, so only the selected texts are shuffled and the
    result is independent of row order and partitioning. Duplicates do not make a text more likely
    to be selected. Strata are sampled equally as long as they have enough texts.
    """
    stratum_col = (F.lit("") if stratum is None else stratum).alias("stratum")
    keyed = docs.select(doc_id(), stratum_col, text()).withColumn(
        "key", F.xxhash64("stratum", "text")
    )
    metadata = keyed.withColumn("bytes", F.octet_length("text")).drop("text")
    if among is not None:
        # Avoid a semi join: Spark would push it below the projection and shuffle the texts.
        metadata = join_lookup_table(
            metadata,
            checkpoint_with_metrics(among.select(doc_id()).distinct()),
            ["doc_id"],
            "inner",
        )
    candidates = written(
        metadata.filter(F.col("bytes") <= max_bytes).drop("doc_id").distinct()
    )
    stratum_counts = checkpoint_with_metrics(candidates.groupBy("stratum").count())
    rank_in_stratum = (F.col("key") / 2.0**64 + 0.5) * F.col("count")
    # Prefilter with a loose rank bound, or every task would send its own top rows to be merged.
    top_candidates = join_lookup_table(candidates, stratum_counts, ["stratum"]).filter(
        rank_in_stratum <= 2 * max_texts + 100
    )
    top_rows = top_candidates.orderBy(rank_in_stratum, "key").limit(max_texts).collect()
    cumulative_bytes = itertools.accumulate(row.bytes for row in top_rows)
    keys = [
        row.key
        for row, total_bytes in zip(top_rows, cumulative_bytes)
        if total_bytes <= max_bytes
    ]
    sampled_keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = keyed.join(F.broadcast(sampled_keys), "key", "semi")
    return written(sample.select("stratum", "text").distinct())


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, once: bool = False
) -> DataFrame:
    """Filter ``docs`` by ``verdicts`` (``row_key``, ``kept``), preserving all columns.

    Rows with the same id and text share a verdict, and are deduplicated if ``once`` is set. Only
    the exceptions (keys to drop or deduplicate) are joined, and only texts that may match them are
    shuffled.
    """
    by_key = verdicts.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    is_exception = ~F.col("kept") | (F.lit(once) & (F.col("n") > 1))
    exceptions = checkpoint_with_metrics(
        by_key.filter(is_exception).drop("n"), repeated=F.count_if("kept")
    )
    rows = docs.select(F.struct("*").alias("row"), row_key())
    candidates = (
        rows
        if exceptions.fits_broadcast
        else prefilter_by_keys(rows, exceptions, "row_key")
    )
    joined = join_lookup_table(candidates, exceptions, ["row_key"], sample=verdicts)
    result = joined.filter(F.col("kept").isNull()).select("row")
    if candidates is not rows:
        result = result.union(
            prefilter_by_keys(rows, exceptions, "row_key", "anti").select("row")
        )
    if exceptions.metrics["repeated"]:
        duplicate_groups = joined.filter("kept").groupBy("row_key")
        canonical_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        result = result.union(duplicate_groups.agg(canonical_row).select("row"))
    return result.select("row.*")

"""Feed audits: tracked term matches, delivery to the topic and rate limit losses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songwire.functions.documents import get_json_integer, string_at, with_json_fields
from songwire.functions.evaluation import with_computed_columns
from songwire.functions.text import digest, find_mentioned_terms, string_array_literal
from songwire.functions.times import hour_of
from songwire.operators.posts import filter_not_null
from songwire.operators.tracking import is_tracked, normalize_terms, collect_track_terms
from songwire.schemas import RECORD_ID
from songwire.sources.tables import read_for_parsing, read_table

_MAX_WITHHELD = 10**18 - 1


def count_term_hits(lines: DataFrame, terms: Iterable[str | None]) -> DataFrame:
    """Count the lines that match each term, and the lines that match only that term."""
    terms = normalize_terms(terms)
    lines_with_terms = with_computed_columns(
        lines, {"terms": find_mentioned_terms(F.col("line"), terms)}
    )
    hits = lines_with_terms.select(
        F.explode("terms").alias("term"), F.size("terms").alias("terms_in_line")
    )
    all_terms = lines.sparkSession.range(1).select(
        F.explode(string_array_literal(terms)).alias("term")
    )
    return (
        hits.unionByName(all_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.count("terms_in_line").alias("matched_lines"),
            F.count_if(F.col("terms_in_line") == 1).alias("sole_lines"),
        )
    )


def deliveries(
    lines: DataFrame, terms: Iterable[str | None], records: DataFrame
) -> DataFrame:
    """Compare how often the producer received each tracked message and how often it reached the topic.

    Messages are joined on their digest, so neither side shuffles the message text.
    """
    received_counts = (
        lines.filter(is_tracked(F.col("line"), terms))
        .groupBy(digest("line").alias("digest"))
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("times_heard"))
    )
    sent_counts = (
        filter_not_null(records, "record_value")
        .groupBy(digest("record_value").alias("digest"))
        .agg(
            F.count_distinct(*RECORD_ID).alias("times_sent"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    times_sent = F.col("times_sent")
    times_received = F.col("times_heard")
    status = (
        F.when(times_sent == 0, "lost")
        .when(times_sent < times_received, "short")
        .when(times_sent == times_received, "ok")
        .otherwise("surplus")
    )
    joined = (
        received_counts.join(sent_counts, "digest", "left")
        .drop("digest")
        .fillna({"times_sent": 0})
    )
    return joined.withColumn("status", status)


def count_withheld_posts(lines: DataFrame) -> DataFrame:
    """Count the posts received and the posts reported as withheld, per connection and hour.

    Limit notices contain the connection's running total and can arrive out of order, so the hourly
    loss is the increase in the running maximum of that total.
    """
    fields = {"post": string_at("$.id_str"), "track": get_json_integer("$.limit.track")}
    # Parsing drops the sign of -0, so insert a digit after every minus sign to preserve it.
    signed_track = get_json_integer(
        "$.limit.track", F.try_parse_json(F.regexp_replace("line", "-", "-1"))
    )
    track = F.col("track")
    valid_total = F.when(
        track.between(1, _MAX_WITHHELD) | ((track == 0) & (signed_track == 0)), track
    )
    hourly_counts = (
        with_json_fields(lines, "line", fields)
        .groupBy("connection_id", hour_of("received_at").alias("hour_start"))
        .agg(
            F.count("post").alias("posts"),
            F.count(valid_total).alias("notices"),
            F.max(valid_total).alias("total"),
        )
    )
    connection_window = Window.partitionBy("connection_id").orderBy("hour_start")
    preceding_window = connection_window.rowsBetween(Window.unboundedPreceding, -1)
    delta = F.col("total") - F.coalesce(F.max("total").over(preceding_window), F.lit(0))
    return hourly_counts.withColumn("withheld", F.greatest(delta, F.lit(0))).drop(
        "total"
    )


def track_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many feed lines each tracked term matches, in total and exclusively."""
    terms = collect_track_terms(read_table(spark, data_dir, "track_terms"))
    return count_term_hits(read_table(spark, data_dir, "feed_lines"), terms)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the producer's input with the topic to find lost or duplicated tracked messages."""
    return deliveries(
        read_table(spark, data_dir, "feed_lines"),
        collect_track_terms(read_table(spark, data_dir, "track_terms")),
        read_table(spark, data_dir, "topic_records"),
    )


def rate_limit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many posts the feed withheld per connection and hour."""
    return count_withheld_posts(read_for_parsing(spark, data_dir, "feed_lines"))

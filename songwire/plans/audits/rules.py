"""Audits of the extraction rules: valid values they null out and external links they accept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.documents import with_json_fields
from songwire.functions.links import DEFAULT_HOST, extract_host
from songwire.operators.messages import POST_FIELDS, get_linked_records, typed_fields
from songwire.settings import get_service_host
from songwire.sources.tables import read_for_parsing, read_table


def count_blanked_values(messages: DataFrame, json_col: str) -> DataFrame:
    """Count ``messages`` that lose a valid value, per first invalid key (``bad_key``) and column.

    Clean rows drop every field after the first invalid one. This shows which feed errors lose the
    most data, and what a replay with a more lenient rule would recover.
    """
    json_keys = F.lit([key for key, _ in POST_FIELDS.values()])
    validity_flags = F.array(*(F.col(name).isNotNull() for name in POST_FIELDS)).alias(
        "is_sound"
    )
    pattern_counts = (
        with_json_fields(messages, json_col, typed_fields())
        .groupBy(validity_flags)
        .count()
    )
    first_invalid_index = F.array_position("is_sound", False).cast("int") - 1
    nulled_fields = pattern_counts.select(
        "*", F.posexplode("is_sound").alias("index", "was_sound")
    ).filter(F.col("was_sound") & first_invalid_index.between(0, F.col("index")))
    column_name = F.lit(list(POST_FIELDS))[F.col("index")]
    return nulled_fields.groupBy(
        json_keys[first_invalid_index].alias("bad_key"),
        column_name.alias("column_name"),
    ).agg(F.sum("count").alias("messages"))


def find_external_hosts(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Find hosts other than the service host among the links extracted for clean rows.

    The link pattern accepts any character in place of a dot and any suffix after the host, so
    malformed links and lookalike domains are landed too. They are never fetched, but downstream
    users of the table might follow them.
    """
    linked_records = get_linked_records(records, host).withColumn(
        "host", extract_host(F.col("url"))
    )
    return (
        linked_records.filter(F.col("host") != host)
        .distinct()
        .groupBy("host")
        .agg(
            F.count_distinct("url").alias("links"),
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
    )


def blanked_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many valid values in the topic's messages are nulled out by each invalid field."""
    return count_blanked_values(
        read_for_parsing(spark, data_dir, "topic_records"), "record_value"
    )


def lookalike_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts in the topic that match the link pattern but are not the music service."""
    return find_external_hosts(
        read_table(spark, data_dir, "topic_records"), get_service_host(spark)
    )

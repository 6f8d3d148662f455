"""Early detection of schema drift in the feed or pages that would null out extracted columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.documents import json_type, get_json_map, with_json_fields
from songwire.functions.markup import attribute, decode_entities, extract_head_elements
from songwire.functions.times import day_of
from songwire.operators.coverage import compute_daily_coverage
from songwire.operators.pages import is_successful_fetch
from songwire.operators.posts import filter_not_null
from songwire.sources.tables import read_for_parsing


def compute_key_coverage(messages: DataFrame) -> DataFrame:
    """Compute key and JSON type coverage per ``day`` for parsable ``text`` and its user object."""

    def extract_keys(scope: str, path: str) -> Column:
        return F.transform(
            F.map_entries(get_json_map(path)),
            lambda entry: F.struct(
                F.lit(scope).alias("scope"),
                entry["key"].alias("field"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    fields = {
        "message_keys": extract_keys("message", "$"),
        "user_keys": F.coalesce(extract_keys("user", "$.user"), F.array()),
    }
    parsed = filter_not_null(with_json_fields(messages, "text", fields), "message_keys")
    return compute_daily_coverage(
        parsed, F.concat("message_keys", "user_keys"), "messages"
    )


def compute_tag_coverage(fetches: DataFrame) -> DataFrame:
    """Count the pages per day that have each lowercased meta tag ``property`` or ``name``."""

    def extract_label(tag: Column, attr_name: str) -> Column:
        return F.struct(
            F.lit(attr_name).alias("attribute"),
            attribute(tag, attr_name).alias("label"),
        )

    def extract_labels(tag: Column) -> Column:
        return F.array(extract_label(tag, "property"), extract_label(tag, "name"))

    raw_labels = F.flatten(
        F.transform(extract_head_elements(F.col("html")), extract_labels)
    )
    normalized_labels = F.transform(
        F.filter(raw_labels, lambda entry: entry["label"] != ""),
        lambda entry: entry.withField(
            "label", F.lower(decode_entities(entry["label"]))
        ),
    )
    pages = fetches.filter(is_successful_fetch()).withColumn(
        "day", day_of("fetched_at")
    )
    return compute_daily_coverage(pages, F.array_distinct(normalized_labels), "pages")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message keys and JSON types seen each day in the archive and the topic."""
    archive = read_for_parsing(spark, data_dir, "archived_messages")
    records = read_for_parsing(spark, data_dir, "topic_records")
    archived_messages = archive.select(day_of("written_at"), "tweet")
    topic_messages = records.select(day_of("arrived_at"), "record_value")
    return compute_key_coverage(
        archived_messages.union(topic_messages).toDF("day", "text")
    )


def meta_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the meta tags seen each day in the fetched pages."""
    return compute_tag_coverage(read_for_parsing(spark, data_dir, "page_fetches"))

"""Jobs that extract fields from raw messages, without page enrichment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.functions.documents import (
    get_json_array,
    is_object,
    string_at,
    with_json_fields,
)
from songwire.functions.links import DEFAULT_HOST, extract_candidate_links
from songwire.functions.text import extract_device_name
from songwire.operators.messages import POST_FIELDS, with_link, with_post_fields
from songwire.operators.posts import filter_not_null
from songwire.schemas import RECORD_ID
from songwire.settings import get_service_host
from songwire.sources.tables import read_for_parsing, read_table


def extract_all_links(records: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Extract all candidate links per distinct record, numbered from 1 in order of appearance."""
    candidates = F.posexplode(extract_candidate_links("record_value", host))
    exploded = records.select(*RECORD_ID, candidates.alias("position", "candidate"))
    return exploded.withColumn("position", F.col("position") + 1).distinct()


def count_messages_by_source(records: DataFrame) -> DataFrame:
    """Count messages per source tag and extract each tag's device name."""
    posts = with_post_fields(records, "record_value", through="source")
    counts = filter_not_null(posts, "source").groupBy("source").count()
    device = extract_device_name(F.col("source")).alias("device")
    return counts.select("source", device, F.col("count").alias("messages"))


def extract_full_posts(messages: DataFrame, json_col: str) -> DataFrame:
    """Extract the fields that clean rows omit: each post's full text, hashtags and parent post.

    A repost contains only a truncated copy of the original, so its text and hashtags are read from
    the original. Unlike in clean rows, an invalid field does not affect the other fields.
    """
    is_repost = is_object("$.retweeted_status")

    def when_repost(repost_value: Column, default: Column) -> Column:
        return F.when(is_repost, repost_value).otherwise(default)

    reply_to_id = string_at("$.in_reply_to_status_id_str")
    original_text, original_tags = _extract_text_and_hashtags("$.retweeted_status")
    post_text, post_tags = _extract_text_and_hashtags("$")
    tags = F.transform(
        when_repost(original_tags, post_tags), lambda tag: string_at("$.text", tag)
    )
    fields = {
        "tweet_id": string_at("$.id_str"),
        "kind": when_repost(
            F.lit("repost"), F.nvl2(reply_to_id, F.lit("reply"), F.lit("original"))
        ),
        "parent_id": when_repost(string_at("$.retweeted_status.id_str"), reply_to_id),
        "full_text": when_repost(original_text, post_text),
        "hashtags": F.coalesce(F.array_compact(tags), F.array()),
    }
    return filter_not_null(
        with_json_fields(messages, json_col, fields), "tweet_id"
    ).select(*fields)


def _extract_text_and_hashtags(path: str) -> tuple[Column, Column]:
    """Return the text and hashtag objects of the post at ``path``, preferring the extended form."""
    extended_text = string_at(f"{path}.extended_tweet.full_text")
    extended_tags = get_json_array(f"{path}.extended_tweet.entities.hashtags")
    return (
        F.coalesce(extended_text, string_at(f"{path}.text")),
        F.nvl2(
            extended_text, extended_tags, get_json_array(f"{path}.entities.hashtags")
        ),
    )


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract strictly typed post and author fields per topic row, up to the first invalid field."""
    records = read_for_parsing(spark, data_dir, "topic_records")
    return with_post_fields(records, "record_value").select(*RECORD_ID, *POST_FIELDS)


def longest_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each topic row's music link: the longest link that matches the service host."""
    records = read_table(spark, data_dir, "topic_records")
    return with_link(records, "record_value", get_service_host(spark)).select(
        *RECORD_ID, "url"
    )


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every music link in the topic, not just the longest per record."""
    return extract_all_links(
        read_table(spark, data_dir, "topic_records"), get_service_host(spark)
    )


def source_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source tags seen in the topic, with their device names and message counts."""
    return count_messages_by_source(read_for_parsing(spark, data_dir, "topic_records"))


def full_post_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full text, hashtags and parent of every post in the raw archive."""
    return extract_full_posts(
        read_for_parsing(spark, data_dir, "archived_messages"), "tweet"
    )

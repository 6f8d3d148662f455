"""Tests for physical plan properties that determine how the jobs scale on a large cluster."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame

from songwire.operators.enrichment import build_clean_rows, build_page_index
from songwire.operators.messages import with_post_fields
from songwire.operators.pages import newest_pages
from songwire.operators.posts import get_timestamped_posts
from songwire.operators.splits import repartition_if_few_splits
from songwire.plans.audits.topic import check_offset_continuity
from songwire.plans.reports.audiences import (
    build_audience_cube,
    compute_song_duration_stats,
)
from songwire.plans.reports.charts import rank_hashtags_by_artist
from songwire.sources.tables import read_table


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: read_table(spark, str(sample_dir), name)


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def shuffled_columns(plan_text: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_cleaning_parses_once_without_python_udfs_or_shuffles(table, plan):
    page_index = build_page_index(newest_pages(table("page_fetches")))
    plan_text = plan(
        build_clean_rows(table("topic_records"), "record_value", page_index)
    )
    assert plan_text.count("parseJson") == plan_text.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<record_value:string>" in plan_text
    assert "Python" not in plan_text
    assert shuffled_columns(plan_text) == set()


def test_large_join_does_not_shuffle_raw_text(table, plan, as_if_large):
    pages_df = newest_pages(table("page_fetches").union(table("page_fetches")))
    clean_df = build_clean_rows(
        table("topic_records"), "record_value", build_page_index(pages_df)
    )
    shuffled = shuffled_columns(plan(pages_df) + plan(clean_df))
    assert "_slice" in shuffled
    assert not shuffled & {"html", "record_value"}


def test_parsed_field_filters_do_not_reparse_and_source_filters_are_pushed_down(
    table, plan
):
    posts_df = get_timestamped_posts(
        with_post_fields(table("topic_records"), "record_value"), "user_id"
    )
    plan_text = plan(posts_df.filter("language = 'en' AND partition_id = 3"))
    assert plan_text.count("parseJson") == 1
    assert "EqualTo(partition_id,3)" in plan_text


def test_offset_audit_prunes_payload_column(table, plan):
    assert "record_value" not in plan(check_offset_continuity(table("topic_records")))


def test_report_filters_are_pushed_down_to_scan(table, plan):
    plan_text = plan(compute_song_duration_stats(table("landed_posts")))
    assert (
        "EqualTo(type,music.song)" in plan_text
        and "GreaterThan(duration,0)" in plan_text
    )


def test_audience_cube_shuffles_ids_once_after_partial_aggregation(table, plan):
    plan_text = plan(build_audience_cube(table("landed_posts")))
    plan_nodes = plan_text.split("\n\n")
    pre_shuffle_nodes = [
        prev for prev, node in pairwise(plan_nodes) if "id" in shuffled_columns(node)
    ]
    assert len(pre_shuffle_nodes) == 1 and "partial_" in pre_shuffle_nodes[0]
    assert plan_text.count("ReadSchema") == 1 and "Broadcast" not in plan_text


def test_rankings_apply_partial_limit_before_shuffle(table, plan):
    assert "row_number(), 5, Partial" in plan(
        rank_hashtags_by_artist(table("landed_posts"))
    )


def test_repartitions_only_inputs_with_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism)
    assert repartition_if_few_splits(df) is df
    assert (
        repartition_if_few_splits(df.coalesce(1)).rdd.getNumPartitions() == parallelism
    )

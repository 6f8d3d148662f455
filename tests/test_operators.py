"""Tests that large-group operators match brute-force results and keep partitions balanced."""

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from songwire.operators.graphs import connected_components, page_rank, find_tree_roots
from songwire.operators.lookup import KeySalter, join_lookup_table, prefilter_by_keys
from songwire.operators.ordered import Ordered, join_as_of
from songwire.operators.ranking import max_row_per_key, with_rank
from songwire.storage import scratch
from songwire.storage.scratch import iteration_steps, checkpoint_with_metrics
from tests.building import at, frame


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    df = frame(
        spark, "key STRING", [("hot",)] * 50 + [("a",), ("unknown",), (None,), (None,)]
    )
    lookup_df = frame(
        spark, "key STRING, value INT", [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    joined_df = join_lookup_table(
        df.repartition(7), checkpoint_with_metrics(lookup_df), ["key"], how
    )
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_prefilter_splits_rows_without_false_negatives(spark, either_size):
    df = spark.range(20_000)
    keys = checkpoint_with_metrics(spark.range(0, 20_000, 7))
    candidates, excluded = (
        {*prefilter_by_keys(df, keys, "id", how).collect()} for how in ("semi", "anti")
    )
    assert {*keys.frame.collect()} <= candidates and len(candidates) < 1.01 * keys.rows
    assert len(candidates | excluded) == len(candidates) + len(excluded) == 20_000


@pytest.mark.parametrize(("partitions", "other_columns"), [(32, []), (1, ["id"])])
def test_salting_distributes_hot_and_null_keys(spark, partitions, other_columns):
    key = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key")
    df = spark.range(0, 30_000, numPartitions=partitions).select(key, *other_columns)
    salter = KeySalter(df, ["key"])
    max_group_size = (
        salter.spread(df).groupBy(*salter.keys).count().agg(F.max("count")).first()[0]
    )
    assert max_group_size < 30_000 / 12


def test_broadcast_requires_measured_size_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 10_000)
    assert checkpoint_with_metrics(
        frame(spark, "text STRING", [("x" * 5_000,)])
    ).fits_broadcast
    assert not checkpoint_with_metrics(
        frame(spark, "text STRING", [("é" * 5_000,)])
    ).fits_broadcast


def test_max_row_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [(1, "\U0001d400", None), (1, "Ａ", "b"), (1, None, "z"), (2, None, None)]
    result_df = max_row_per_key(
        frame(spark, "key INT, a STRING, b STRING", rows), ["key"], ["a"]
    )
    assert sorted(result_df.collect()) == [rows[0], rows[3]]


def test_ranks_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(300).selectExpr("id", "least(id % 5, 1) AS key")
    ranked_rows = (
        with_rank(df, ["key"], [F.desc("id")]).orderBy("key", F.desc("id")).collect()
    )
    assert [row.rank for row in ranked_rows] == [*range(1, 61), *range(1, 241)]


def test_running_total_for_hot_key_is_balanced_across_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr("id", "'hot' AS key")
    totals = Ordered.in_ranges(df, ["key"], ["id"]).with_running(
        "total", F.sum, F.col("id")
    )
    partition_sizes_df = totals.rows.groupBy(F.spark_partition_id()).agg(
        F.count("total")
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 20_000 * 0.4


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("instants", [2, 200])
def test_as_of_join_matches_brute_force(spark, as_if_large, forward, instants):
    rng = random.Random(instants)

    def generate_rows(keys: str, count: int) -> list[tuple]:
        return [
            (rng.choice(keys), at(rng.randrange(instants)), n) for n in range(count)
        ]

    rows = generate_rows("aaaaabc", 200)
    events = generate_rows("aaaaabd", 60)
    joined_df = join_as_of(
        frame(spark, "key STRING, asked TIMESTAMP, row INT", rows),
        frame(spark, "key STRING, seen TIMESTAMP, id INT", events),
        key="key",
        row_time="asked",
        event_time="seen",
        tiebreak="id",
        forward=forward,
    )

    def find_nearest_event_id(key, row_ts):
        key_events = sorted(
            (event_ts, event_id)
            for event_key, event_ts, event_id in events
            if event_key == key
        )
        if forward:
            return next(
                (event_id for event_ts, event_id in key_events if event_ts >= row_ts),
                None,
            )
        return next(
            (
                event_id
                for event_ts, event_id in reversed(key_events)
                if event_ts <= row_ts
            ),
            None,
        )

    expected = [
        (row_id, find_nearest_event_id(key, row_ts)) for key, row_ts, row_id in rows
    ]
    assert sorted(joined_df.select("row", "event.id").collect()) == expected


def test_find_tree_roots_resolves_chains_and_returns_null_for_cycles(
    spark, either_size
):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 35)},
        **{100: 999, 101: 100},
        **{200: 200, 300: 301, 301: 302, 302: 300, 303: 302},
    }
    expected = [
        *((node, 0, node, True) for node in range(35)),
        (100, 100, 0, False),
        (101, 100, 1, False),
        *((node, None, None, False) for node in (200, 300, 301, 302, 303)),
    ]
    nodes_df = frame(spark, "node INT, parent INT", parents.items())
    assert sorted(find_tree_roots(nodes_df).collect()) == expected


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain, star = range(60), range(100, 140)
    edges = [
        *zip(chain, chain[1:]),
        *((100, node) for node in star),
        (7, 6),
        (500, 500),
    ]
    components: dict[int, set] = {}
    for row in connected_components(
        frame(spark, "a INT, b INT", edges)
    ).frame.collect():
        components.setdefault(row.component, set()).add(row.node)
    assert sorted(components.values(), key=min) == [set(chain), set(star)]


def test_size_estimates_do_not_compound_over_iterations(spark, capsys):
    with iteration_steps(spark) as materialize:
        df = spark.range(3)
        for _ in range(4):
            df = materialize(df.join(df, "id")).frame
        df.explain("cost")
        scratch_dir = Path(urlsplit(df.inputFiles()[0]).path).parents[1]
        assert scratch_dir.exists()
    assert re.search(r"sizeInBytes=[0-9.]+ (B|KiB)\)", capsys.readouterr().out)
    assert not scratch_dir.exists()


def test_page_rank_matches_power_iteration(spark, either_size):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (3, 2, 1), (3, 4, 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    incoming_weights = weights.sum(axis=0)
    weights[4] = 1
    scores = np.full(5, 1 / 5)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = frame(spark, "source INT, target INT, weight BIGINT", edges)
    ranked_rows = sorted(page_rank(edges_df, 7, 0.85).collect())
    assert [row.weight for row in ranked_rows] == list(incoming_weights)
    assert [row.score for row in ranked_rows] == pytest.approx(list(scores))

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from songwire.llm.popcount_join import (
    choose_band_count,
    embed_fingerprint,
    build_grid_masks,
    hamming_components,
)
from songwire.llm.simhash import find_near_duplicates
from tests.building import frame
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_prose, split_words


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower_case=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_groups(fingerprints: list[int], radius: int) -> set[frozenset[int]]:
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other for other in unvisited if distance(member, other) <= radius
            }
            unvisited -= neighbours
            component.extend(neighbours)
        components.add(frozenset(component))
    return components


def flip_random_bits(
    rng: random.Random, bits: int, num_flips: int, among: int = 64
) -> int:
    return bits ^ sum(1 << 63 - bit for bit in rng.sample(range(among), num_flips))


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    rng = random.Random(1)
    fingerprints = [signed(rng.getrandbits(64)) for _ in range(40)]
    embeddings_df = frame(spark, "bits BIGINT", zip(fingerprints)).select(
        "bits", embed_fingerprint(F.col("bits"))
    )
    for (a, point_a), (b, point_b) in itertools.combinations(
        embeddings_df.collect(), 2
    ):
        popcount_diffs = (
            (a >> shift & 3).bit_count() - (b >> shift & 3).bit_count()
            for shift in range(0, 64, 2)
        )
        assert (
            distance(point_a, point_b)
            == sum(map(abs, popcount_diffs))
            <= distance(a, b)
        )


def test_grid_masks_tolerate_any_four_changed_segments_and_band_count_grows_with_input():
    for num_bands in (6, 7):
        masks = build_grid_masks(num_bands, 4)
        for segments in itertools.combinations(range(32), 4):
            changed_bits = sum(3 << 2 * segment for segment in segments)
            assert any(not mask & changed_bits for mask in masks)
    assert (
        choose_band_count(0, 4)
        == 6
        < choose_band_count(10**8, 4)
        < choose_band_count(10**10, 4)
    )


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 1024), (4, 8), (1, 8), (0, 8)])
def test_connected_components_match_all_pairs_reference(spark, radius, tile_size):
    rng = random.Random(radius + tile_size)
    chain = itertools.accumulate(
        [4] * 40, lambda bits, n: flip_random_bits(rng, bits, n), initial=0
    )
    dense_cluster = (
        flip_random_bits(rng, 2**64 - 1, rng.randrange(8), among=22) for _ in range(400)
    )
    originals = [rng.getrandbits(64) for _ in range(200)]
    perturbed = [
        flip_random_bits(rng, bits, 3 + i % 4) for i, bits in enumerate(originals)
    ]
    fingerprints = [
        signed(bits) for bits in (*chain, *dense_cluster, *originals, *perturbed)
    ]
    fingerprints_df = frame(spark, "fingerprint BIGINT", zip(fingerprints))
    components_df = hamming_components(fingerprints_df, radius, tile_size)
    components = (
        components_df.groupBy("component").agg(F.collect_list("fingerprint")).collect()
    )
    assert {frozenset(members) for _, members in components} == reference_groups(
        fingerprints, radius
    )


def test_component_id_is_minimum_doc_id_in_component(spark, as_if_large):
    rng = random.Random(3)
    long_text = random_prose(rng, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO words",
        long_text,
        f"{long_text} more",
        *[random_prose(rng, 30)] * 20,
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "without an id"), (3, "one")]
    results = find_near_duplicates(make_documents(spark, rows)).collect()
    expected_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.fingerprint) for row in results) == Counter(
        expected_fingerprints
    )
    for component in reference_groups([bits for _, bits in expected_fingerprints], 4):
        members = [row for row in results if row.fingerprint in component]
        min_doc_id = min(
            (row.doc_id for row in members if row.doc_id is not None), default=None
        )
        assert all(
            (row.component_id, row.kept) == (min_doc_id, row.doc_id == min_doc_id)
            for row in members
        )

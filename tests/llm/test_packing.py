import math
import random
from collections import Counter

import numpy as np
import pytest

from songwire.llm.packing import (
    SumOfSquaresPacker,
    tokenize_and_split,
    place,
    assemble_sequences,
)
from tests.building import frame
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_prose


def sum_of_squares(gaps: list[int]) -> int:
    return sum(count**2 for gap, count in Counter(gaps).items() if gap)


def assert_gapless(placements: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(1)
    lengths = [rng.randint(1, 20) for _ in range(400)]
    packer, gaps = SumOfSquaresPacker(20, sum(lengths)), []
    for length in lengths:
        feasible_bins = [i for i, gap in enumerate(gaps) if gap >= length]
        candidates = [
            [*gaps[:i], gaps[i] - length, *gaps[i + 1 :]] for i in feasible_bins
        ]
        if not feasible_bins or len(gaps) < sum(lengths) / 20:
            candidates.append([*gaps, 20 - length])
        sequence_id, offset = packer.add(length)
        gaps += [20] * (sequence_id == len(gaps))
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )
    with pytest.raises(ValueError, match="21 tokens"):
        packer.add(21)


def test_packing_is_within_one_percent_of_lower_bound_with_skewed_lengths(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 4096) for _ in range(8000)] + [
        700
    ] * 4000
    placements = place(
        frame(spark, "length BIGINT", zip(lengths)), 4096, group_pieces=3000
    ).collect()
    assert sorted(row.length for row in placements) == sorted(lengths)
    assert max(Counter(row.sequence_id >> 32 for row in placements).values()) < 3300
    assert assert_gapless(placements, 4096) <= 1.01 * math.ceil(sum(lengths) / 4096)


def test_preserves_extra_columns_regardless_of_name(spark):
    rows = [
        (length, length % 2 or None, f"{length}", 7) for length in [*range(1, 9), 3, 3]
    ]
    pieces_df = frame(
        spark, "length BIGINT, number BIGINT, row STRING, total BIGINT", rows
    )
    placements = place(pieces_df, 8, group_pieces=4).collect()
    assert Counter(row[:4] for row in placements) == Counter(rows)
    assert_gapless(placements, 8)


def test_packs_every_document_and_splits_only_oversized_ones(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        random_prose(random.Random(3), 500),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    placements_df = place(
        tokenize_and_split(make_documents(spark, rows), tokenizer, 32, end_id=1), 32
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), 32)
        expected.update(
            (doc_id, start // 32, start, *ids[start : start + 32]) for start in starts
        )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(placements_df).collect()
    }
    placements = placements_df.collect()
    assert assert_gapless(placements, 32) == len(sequences)
    assert expected == Counter(
        (*row[:3], *sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in placements
    )

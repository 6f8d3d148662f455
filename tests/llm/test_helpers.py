"""Tests for integer packing, text chunking, sampling and verdict filtering."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.arrays import pack, pack_sorted, unpack, unpack_sorted
from songwire.llm.texts import (
    LOWER_CASE_TABLE,
    Words,
    iter_chunk_slices,
    apply_text_udf,
)
from tests.llm.corpora import make_documents, split_words


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_integers_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert unpack(pack(values), np.uint64).tolist() == numbers
    assert unpack_sorted(pack_sorted(np.sort(values)), np.uint64).tolist() == sorted(
        numbers
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("aZÉ \n "), min_size=1),
    st.sampled_from([pa.utf8(), pa.large_utf8()]),
)
def test_words_split_on_whitespace_and_text_boundaries(texts, string_type):
    words = Words.of(
        pa.array(["sliced off", *texts], string_type)[1:], LOWER_CASE_TABLE
    )
    actual = pa.ListArray.from_arrays(words.offsets, words.vocabulary.take(words.ids))
    assert actual.to_pylist() == [split_words(text, lower_case=True) for text in texts]


def test_only_single_text_chunks_may_exceed_size_limit():
    texts = pa.array(["ab", "cd", "", "e", "f" * 9, "g"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 4)
    ]
    assert chunks == [["ab", "cd", ""], ["e"], ["f" * 9], ["g"]]


def test_text_udf_replaces_nulls_and_invalid_utf8(spark):
    texts_df = spark.sql("SELECT explode(array(string(X'61FF'), NULL)) AS text")
    result_df = texts_df.select(apply_text_udf(lambda chunk: chunk, "text", "STRING"))
    assert result_df.collect() == [("a�",), ("",)]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    rows = [(n, f"text {n:04d}", "rare" if n < 5 else "common") for n in range(400)]
    docs = make_documents(
        spark, rows + [rows[-1]] * 400 + [(0, "too long" * 99, "rare")]
    )

    def collect_sample(df, max_bytes: int) -> list:
        return sorted(corpus.sample_texts(df, 30, max_bytes, F.col("lang")).collect())

    sample = collect_sample(docs, 500)
    assert len(set(sample)) == len(sample) == 30
    assert sum(row.stratum == "rare" for row in sample) == 5
    smaller_sample = collect_sample(docs.repartition(7), 95)
    assert len(smaller_sample) == 10 and set(smaller_sample) < set(sample)


def test_filter_by_verdicts_handles_null_ids_shared_ids_and_duplicate_rows(
    spark, either_size
):
    rows = [
        (1, "stay"),
        (1, "go"),
        (None, "stay"),
        (None, "go"),
        (2, "stay"),
        (2, "stay"),
    ]
    docs = make_documents(spark, rows).withColumn("kept", F.lit("untouched"))
    verdicts_df = docs.select(corpus.row_key(), (F.col("text") == "stay").alias("kept"))
    for deduplicate, expected_ids in {
        False: [1, 2, 2, None],
        True: [1, 2, None],
    }.items():
        filtered_df = corpus.filter_by_verdicts(docs, verdicts_df, deduplicate)
        assert filtered_df.columns == docs.columns
        assert (
            sorted((row.doc_id for row in filtered_df.collect()), key=str)
            == expected_ids
        )

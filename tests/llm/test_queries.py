"""End-to-end tests for the queries and the pipeline on sample, edge-case and empty tables."""

import random
import struct
import zlib
from concurrent.futures import Future, ThreadPoolExecutor
from hashlib import sha256

import pytest
import xxhash

import corpus_pipeline
from songwire.llm import queries
from songwire.llm.corpus import read_documents, read_labels
from songwire.llm.staging import written
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_insults,
    random_junk,
    random_prose,
    write_tables,
)

PER_DOCUMENT_QUERIES = [
    queries.perplexity_quality,
    queries.rule_verdicts,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.language_model_scores,
    queries.near_copies,
    queries.predicted_languages,
    queries.token_digests,
    queries.license_labels,
]
ALL_QUERIES = [corpus_pipeline.run, *PER_DOCUMENT_QUERIES, queries.packing_plan]
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, ["aa", None][doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(20, random_prose(random.Random(1), 40), "aa")] * 3,
    (20, "another text under the same id", "bb"),
    (21, "MIT license, or the Apache-License. MIT License. All rights reserved.", "aa"),
    *[(None, None, None), (None, "no id", "aa")] * 2,
    (-(2**63), random_prose(random.Random(2), 600_000), "aa"),
]
EDGE_CASE_LABELS = [
    (20, 1, 0),
    (20, 1, 0),
    (0, 1, 1),
    (3, None),
    (None, 1, 1),
    (4, 1, 1),
    (99, 1, 0),
]


def run_all(spark, data_dir: str) -> dict[object, Future]:
    """Run all queries concurrently, since small queries spend most of their time waiting."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda run: run(spark, data_dir).toArrow(), query)
            for query in ALL_QUERIES
        }


@pytest.fixture(scope="module")
def on_odd(spark, tmp_path_factory):
    return run_all(
        spark,
        write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, EDGE_CASE_LABELS),
    )


@pytest.fixture(scope="module")
def on_nothing(spark, tmp_path_factory):
    return run_all(spark, write_tables(tmp_path_factory.mktemp("nothing"), [], []))


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_result_per_edge_case_row(on_odd, query):
    doc_ids = on_odd[query].result()["doc_id"].to_pylist()
    assert sorted(doc_ids, key=str) == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=str
    )


def get_result_row(results: dict, query: object, doc_id: int) -> dict:
    return next(
        row for row in results[query].result().to_pylist() if row["doc_id"] == doc_id
    )


@pytest.mark.parametrize("doc_id", [0, 3, 5])
def test_digests_match_token_ids_and_decoded_text(on_odd, library, doc_id):
    token_ids = library.encode(
        EDGE_CASE_TEXTS[doc_id] or "", add_special_tokens=False
    ).ids
    packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
    decoded = library.decode(token_ids, False).encode()
    expected = [
        doc_id,
        len(token_ids),
        sha256(packed).hexdigest(),
        sha256(decoded).hexdigest(),
    ]
    assert (
        list(get_result_row(on_odd, queries.token_digests, doc_id).values()) == expected
    )
    packed_with_eod = packed + struct.pack("<I", queries.END_OF_DOCUMENT_ID)
    assert get_result_row(on_odd, queries.packing_plan, doc_id)[
        "ids_crc32"
    ] == zlib.crc32(packed_with_eod)


def test_fingerprints_folds_and_licenses_match_expected_values(on_odd):
    for doc_id, fingerprint in {0: 0, 3: xxhash.xxh64_intdigest(b"one", 42)}.items():
        assert (
            get_result_row(on_odd, queries.near_copies, doc_id)["fingerprint"]
            == f"{fingerprint:016x}"
        )
    for doc_id in range(len(EDGE_CASE_TEXTS)):
        checksum = zlib.crc32(str(doc_id).encode())
        score_row = get_result_row(on_odd, queries.language_model_scores, doc_id)
        assert score_row["held_out"] == (checksum % 7 == 2)
        assert get_result_row(on_odd, queries.toxicity_scores, doc_id)["held_out"] == (
            checksum % 5 == 0
        )
    license_rows = [
        tuple(get_result_row(on_odd, queries.license_labels, n).values())
        for n in (0, 21)
    ]
    assert license_rows == [
        (0, 0, 0, None, None, "", "", 0),
        (21, 11, 3, 0, 6, "apache,mit", "all-rights-reserved,apache,mit", 1),
    ]


def test_packing_includes_all_tokens_of_edge_case_rows(on_odd):
    token_count = sum(on_odd[queries.token_digests].result()["n_tokens"].to_pylist())
    packed_count = sum(on_odd[queries.packing_plan].result()["length"].to_pylist())
    assert packed_count == token_count + len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_input_returns_no_rows_and_same_columns(on_nothing, on_odd, query):
    result = on_nothing[query].result()
    assert (
        result.num_rows == 0
        and result.column_names == on_odd[query].result().column_names
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(4)
    clean = {n: random_prose(rng, 60) for n in range(250)} | {
        250: random_prose(rng, 9000)
    }
    low_quality = {n: random_junk(rng) for n in range(300, 320)}
    toxic = {n: add_insults(rng, random_prose(rng, 60)) for n in range(400, 450)}
    exact_duplicates = {-n: clean[7] for n in range(1, 30)}
    near_duplicates = {600: f"{clean[250]} ka"}
    rows = [
        (n, text, "aa")
        for n, text in (
            clean | low_quality | toxic | exact_duplicates | near_duplicates
        ).items()
    ]
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in clean | low_quality | toxic
        if n % 10
    ]
    data_dir = write_tables(tmp_path, [*rows, rows[0]], labels)

    docs_df = input_df = read_documents(spark, data_dir)
    expected_ids = {row[0] for row in rows}
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, exact_duplicates, near_duplicates]
    ):
        docs_df, expected_ids = (
            written(stage(spark, docs_df, data_dir)),
            expected_ids - removed.keys(),
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(
        row.doc_id for row in packed_df.filter("piece = 0").collect()
    ) == sorted(clean)


def test_held_out_labels_and_languages_do_not_affect_predictions(
    spark, tmp_path_factory
):
    # With lie=True, held-out rows get incorrect toxicity labels and languages to detect leakage.
    def predictions(lie: bool) -> list:
        rng, rows, labels = random.Random(5), [], []
        for n in range(150):
            lang = ["aa", "bb"][n % 2]
            is_mislabeled = lie and zlib.crc32(str(n).encode()) % 5 == 0
            text = (
                add_insults(rng, random_prose(rng, 30, lang))
                if n < 30
                else random_prose(rng, 30, lang)
            )
            rows.append((n, text, "cc" if is_mislabeled else lang))
            labels.append((n, 1, int((n < 30) != is_mislabeled)))
        data_dir = write_tables(tmp_path_factory.mktemp("folds"), rows, labels)
        model_queries = queries.toxicity_scores, queries.predicted_languages
        return [sorted(query(spark, data_dir).collect()) for query in model_queries]

    assert predictions(lie=False) == predictions(lie=True)


@pytest.mark.parametrize(
    ("query", "counted", "is_right", "least"),
    [
        (queries.perplexity_quality, "quality = 1", "kept", 0.99),
        (queries.perplexity_quality, "quality = 0", "NOT kept", 0.9),
        (
            queries.rule_verdicts,
            "quality >= 0 AND NOT base_failed",
            "kept = (quality = 1)",
            0.99,
        ),
        (queries.toxicity_scores, "held_out AND toxic >= 0", "predicted = toxic", 0.93),
        (queries.predicted_languages, "held_out", "lang_pred = lang", 0.98),
    ],
)
def test_accuracy_on_the_sample_tables(
    spark, sample_dir, query, counted, is_right, least
):
    data_dir = str(sample_dir)
    ground_truth_df = read_documents(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id", "left"
    )
    eval_df = query(spark, data_dir).join(ground_truth_df, "doc_id").filter(counted)
    assert eval_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from songwire.llm.exact_dedup import _aggregate_duplicate_groups, find_exact_duplicates
from songwire.llm.queries import exact_copies
from songwire.statements import load_statement
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[3:6],
            "One",
            "one ",
            "é",
            "é",
            *["hot"] * 90,
        ]
    ),
    *[(500, "repeated")] * 3,
    *[(None, "only null ids")] * 2,
    (None, "one"),
    (None, "alone"),
    (3, "shares its id"),
]


def run_reference_sql(documents) -> Counter:
    connection = duckdb.connect()
    connection.register("documents", documents)
    return Counter(connection.sql(load_statement("exact_copies")).fetchall())


@pytest.mark.parametrize("digest", [F.xxhash64, lambda text: F.length(text) % 3])
def test_groups_only_identical_texts_despite_hash_collisions(
    spark, either_size, digest
):
    docs = make_documents(spark, ROWS)
    result_df = find_exact_duplicates(docs, salts=3, digest=digest).drop("row_key")
    assert Counter(map(tuple, result_df.collect())) == run_reference_sql(docs.toArrow())


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    documents = spark.read.parquet(str(sample_dir / "documents.parquet")).toArrow()
    result_df = exact_copies(spark, str(sample_dir))
    assert Counter(map(tuple, result_df.collect())) == run_reference_sql(documents)


def test_salted_shuffle_precedes_shuffle_by_text(spark, capsys):
    _aggregate_duplicate_groups(
        make_documents(spark, ROWS).withColumn("digest", F.xxhash64("text")), salts=8
    ).explain()
    plan = capsys.readouterr().out
    final_exchange, salted_exchange = (
        line for line in plan.splitlines() if "Exchange" in line
    )
    assert (
        "text#" in salted_exchange
        and "text#" in final_exchange
        and salted_exchange.count("#") == final_exchange.count("#") + 1
    )
    assert "partial_max(doc_id" in plan and "Python" not in plan

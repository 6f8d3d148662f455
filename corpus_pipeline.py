"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one. All but the last only filter rows and leave
the columns unchanged. Training labels for the two classifiers are read from the data directory.
Every stage handles nulls in any column, duplicate rows, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.llm import corpus, queries
from songwire.llm.exact_dedup import find_exact_duplicates
from songwire.llm.packing import tokenize_and_split, place, assemble_sequences
from songwire.llm.quality_classifier import classify_quality
from songwire.llm.simhash import find_near_duplicates
from songwire.llm.staging import temporary_tables, written
from songwire.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no words or score poorly against their language's trusted set."""
    return corpus.filter_by_verdicts(
        docs, classify_quality(docs, queries.read_trusted_ids(spark, data_dir))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null text is scored as empty text."""
    model = queries.train_toxicity_model(spark, data_dir)
    return docs.filter(model.score(corpus.text()) < queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest ID."""
    return corpus.filter_by_verdicts(docs, find_exact_duplicates(docs), once=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping a single row with the smallest ID."""
    duplicate_groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return corpus.filter_by_verdicts(docs, duplicate_groups, once=True)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    capacity = queries.SEQUENCE_TOKENS
    chunks = tokenize_and_split(
        docs, queries.standard_tokenizer(), capacity, queries.END_OF_DOCUMENT_ID
    )
    return place(chunks.withColumn("ids_crc32", F.crc32("ids")), capacity)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = corpus.read_documents(spark, sf_dir)
    with temporary_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()

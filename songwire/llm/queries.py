"""Queries that run each operator on a dataset's full ``documents`` table with production settings.

Models hold out one fold of the documents from training so that their results can be evaluated.
"""

import os
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songwire.llm import text_measures
from songwire.llm.bpe import Tokenizer
from songwire.llm.corpus import documents, in_fold, read_documents, read_labels
from songwire.llm.deleted_interpolation import score_texts
from songwire.llm.exact_dedup import find_exact_duplicates
from songwire.llm.language_id import fit_language_model, identify_languages
from songwire.llm.licenses import scan_licenses
from songwire.llm.packing import tokenize_and_split, place
from songwire.llm.quality_classifier import classify_quality
from songwire.llm.quality_rules import apply_rules
from songwire.llm.simhash import find_near_duplicates
from songwire.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5


@cache
def standard_tokenizer(folder: str | None = None) -> Tokenizer:
    """``word_bpe_49k.json`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Tokenizer(Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).filter(F.col("quality") == 1).select("doc_id")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train with fold 0 of 5 held out. Non-toxic labels are only used to estimate the class prior."""
    docs = (
        read_documents(spark, data_dir).select("doc_id", "text").filter(~in_fold(5, 0))
    )
    labels = (
        read_labels(spark, data_dir).select("doc_id", "toxic").filter(~in_fold(5, 0))
    )
    prior = (
        labels.distinct().agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    )
    return fit_toxicity(docs, labels.filter(F.col("toxic") == 1), prior)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and its ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return classify_quality(docs, read_trusted_ids(spark, data_dir)).drop("row_key")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and ``kept``."""
    report = (
        text_measures.n_words,
        text_measures.word_chars,
        text_measures.n_symbols,
        text_measures.n_dup_lines,
        text_measures.n_repeat_words,
    )
    return apply_rules(read_documents(spark, data_dir), report=report).selectExpr(
        "* EXCEPT (rejected_by, kept)",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and add-one unigram models."""
    return score_texts(read_documents(spark, data_dir), ~in_fold(7, 2)).selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_documents(spark, data_dir)
    return identify_languages(
        docs, fit_language_model(docs.filter(~in_fold(5, 0)))
    ).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids."""
    docs = read_documents(spark, data_dir)
    chunks = tokenize_and_split(
        docs, standard_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return place(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = documents(read_documents(spark, data_dir))
    return docs.withColumn("coded", standard_tokenizer().round_trip("text")).selectExpr(
        "doc_id",
        "octet_length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name or by matching license text."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(array_sort(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )

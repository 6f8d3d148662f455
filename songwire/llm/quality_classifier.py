"""Quality classifier that rejects texts with high perplexity under a model of trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.kneser_ney import fit_kneser_ney
from songwire.llm.staging import written
from songwire.operators.lookup import join_lookup_table
from songwire.storage.scratch import checkpoint_with_metrics

# Quantiles are computed from a log-scale histogram of all values, with this many bins per decade.
_BINS_PER_DECADE = 200


@dataclass(frozen=True)
class QualitySettings:
    """Classifier settings. Training uses at most ``max_texts`` trusted texts and ``max_bytes``.

    A language's perplexity threshold is ``tolerance`` times the ``quantile`` of the perplexities of
    its held-out trusted texts, so the rejection rate tracks the amount of low-quality text instead
    of being fixed. Languages with fewer than ``min_texts`` held-out texts use the global threshold.

    Out-of-vocabulary (OOV) words are not penalized for their spelling, so gibberish has low
    perplexity. The OOV score (``strangeness``: total tokens divided by tokens that are not word
    shapes) therefore has its own threshold, ``strangeness_tolerance`` times the ``quantile``.
    Languages with fewer than ``min_texts`` texts skip this check, as their valid words are OOV too.

    A single rare word could get a very short text rejected, so both thresholds are multiplied by
    ``10 ** (leeway / n_tokens)``.
    """

    order: int = 3
    vocabulary_size: int = 1 << 15
    max_texts: int = 20_000
    max_bytes: int = 16 * 1024 * 1024
    quantile: float = 0.95
    tolerance: float = 4.0
    min_texts: int = 20
    leeway: float = 6.0
    strangeness_tolerance: float = 2.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Classify each row of ``docs`` (with ``lang``), using ``trusted_ids`` as the reference set.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity``, ``kept`` and
    ``row_key`` for each input row. Thresholds are inclusive and texts are scored in full. A text
    with far more OOV words than is typical for its language is rejected regardless of perplexity.

    Null texts and texts without words are rejected. A null ``lang`` uses the global thresholds.
    Rows that share an id are scored as one document, so duplicate rows do not change perplexity;
    rows without an id are scored individually. If there are no trusted texts, no threshold applies
    and every text with words is kept. Empty input returns an empty result.
    """
    key = F.coalesce(corpus.doc_id(), F.xxhash64(corpus.text())).alias("key")
    keyed_docs = corpus.documents(docs, F.col("lang").cast("string").alias("lang"), key)
    # Hold out half of the trusted texts to calibrate thresholds. Duplicates land in the same split.
    train_docs = docs.filter(F.hash(corpus.text()) % 2 == 0)
    sample_limits = settings.max_texts, settings.max_bytes
    train_sample = corpus.sample_texts(train_docs, *sample_limits, among=trusted_ids)
    model = fit_kneser_ney(train_sample, settings.order, settings.vocabulary_size)

    doc_metadata = written(
        keyed_docs.withColumns(
            {
                "row_key": corpus.row_key(),
                "bytes": F.octet_length("text"),
                "has_words": F.col("text").rlike(r"[^\x20\x09-\x0D]"),
            }
        ).drop("text")
    )
    log_probs = model.log_probabilities(
        keyed_docs, doc_metadata.agg(F.sum("bytes")).first()[0] or 0
    )
    perplexity = F.pow(10.0, -F.col("log10_probability") / F.col("n_tokens")).alias(
        "perplexity"
    )
    # The end-of-text token is never a word shape, so the denominator is at least 1.
    oov_score = F.expr("n_tokens / (n_tokens - n_shapes) AS strangeness")
    metrics = written(log_probs.select("key", "n_tokens", perplexity, oov_score))
    scored = written(doc_metadata.join(metrics, "key"))

    trusted_lookup = checkpoint_with_metrics(
        trusted_ids.select(corpus.doc_id()).distinct()
    )
    train_hashes = checkpoint_with_metrics(
        train_sample.select(F.xxhash64("text").alias("text_hash"))
    )
    trusted_scores = join_lookup_table(
        scored.filter("has_words"), trusted_lookup, ["doc_id"], "semi"
    )
    distinct_scores = trusted_scores.select(
        "lang", "perplexity", "strangeness", "row_key.text_hash"
    ).distinct()
    thresholds = written(
        _compute_thresholds(
            join_lookup_table(distinct_scores, train_hashes, ["text_hash"], "anti"),
            settings,
        )
    )
    global_thresholds = thresholds.filter("lang IS NULL").first()
    lang_thresholds = checkpoint_with_metrics(
        thresholds.filter(F.col("texts") >= settings.min_texts).drop("texts")
    )
    leeway = F.pow(10.0, settings.leeway / F.col("n_tokens"))
    max_perplexity = (
        F.coalesce(
            "limit", F.lit(global_thresholds and global_thresholds.limit).cast("double")
        )
        * leeway
    )
    null_lang_oov_threshold = F.when(
        F.isnull("lang"),
        F.lit(global_thresholds and global_thresholds.strangest).cast("double"),
    )
    passes_oov_check = (
        F.col("strangeness")
        <= F.coalesce("strangest", null_lang_oov_threshold) * leeway
    )
    passes_thresholds = F.coalesce(
        (F.col("perplexity") <= max_perplexity) & passes_oov_check, F.lit(True)
    )
    return join_lookup_table(scored, lang_thresholds, ["lang"]).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        max_perplexity.alias("max_perplexity"),
        (F.col("has_words") & passes_thresholds).alias("kept"),
        "row_key",
    )


def _compute_thresholds(held_out: DataFrame, settings: QualitySettings) -> DataFrame:
    """Return the perplexity threshold (``limit``), OOV threshold (``strangest``) and text count
    (``texts``) per ``lang``. The row with a null ``lang`` holds the global values."""

    def estimate_quantile(measure: str) -> Column:
        min_bin = F.min(F.when(F.col("measure") == measure, F.col("bin")))
        return F.pow(10.0, min_bin / _BINS_PER_DECADE)

    rollup_lang = F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias(
        "lang"
    )
    bin_index = F.ceil(F.log10("value") * _BINS_PER_DECADE).alias("bin")
    histogram_window = Window.partitionBy("lang", "measure")
    return (
        held_out.unpivot("lang", ["perplexity", "strangeness"], "measure", "value")
        .select(rollup_lang, "measure", bin_index)
        .groupBy("lang", "measure", "bin")
        .count()
        .withColumn("texts", F.sum("count").over(histogram_window))
        .withColumn("so_far", F.sum("count").over(histogram_window.orderBy("bin")))
        .filter(F.col("so_far") >= settings.quantile * F.col("texts"))
        .groupBy("lang", "texts")
        .agg(
            (settings.tolerance * estimate_quantile("perplexity")).alias("limit"),
            (settings.strangeness_tolerance * estimate_quantile("strangeness")).alias(
                "strangest"
            ),
        )
    )

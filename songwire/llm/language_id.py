"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one binary classifier on byte n-grams predicts each bit.
The codewords are far apart in Hamming distance, so decoding tolerates several classifier errors.
Decoding minimises a margin loss weighted by each classifier's per-language accuracy (Escalera,
Pujol and Radeva, "On the decoding process in ternary error-correcting output codes", 2010).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.texts import (
    build_translation_table,
    as_struct,
    from_byte_buffers,
    matches_regex,
    apply_text_udf,
    to_byte_buffers,
    translate_bytes,
)

UNDETERMINED = "und"

_LETTERS_TABLE = build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalpha()), lower_case=True
)
_MAX_NGRAM_LENGTH = 3
_CHUNK_BYTES = 256 * 1024
_BATCH_ROWS = 512
_MAX_EXHAUSTIVE_LANGUAGES = 7


@dataclass(frozen=True)
class LanguageSettings:
    """Training and prediction settings for language identification.

    Training samples at most ``max_texts`` texts and ``max_bytes`` in total, split evenly across
    languages. N-grams are hashed into ``2 ** feature_bits`` features, and ``ridge`` is the L2
    penalty. A prediction is ambiguous if the top two scores differ by less than ``min_lead``.
    """

    max_texts: int = 6_000
    max_bytes: int = 32 * 1024 * 1024
    feature_bits: int = 11
    ridge: float = 1.0
    min_lead: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``code`` and ``trust`` have shape (languages, bits)."""

    languages: pa.Array
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    settings: LanguageSettings

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its ``score`` (0 to 1) and an ``ambiguous`` flag."""
        schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
        return apply_text_udf(self.predict_chunk, text, schema, _CHUNK_BYTES)

    def predict_chunk(self, texts: pa.Array) -> pa.StructArray:
        # The first two columns are placeholders, so unscored texts resolve to UNDETERMINED.
        scores = np.zeros((len(texts), len(self.languages) + 2))
        scorable_rows = np.flatnonzero(
            matches_regex(texts, r"\pL") & (len(self.languages) > 0)
        )
        for start in range(0, len(scorable_rows), _BATCH_ROWS):
            rows = scorable_rows[start : start + _BATCH_ROWS]
            margins = (
                _compute_ngram_profiles(texts.take(rows), self.settings.feature_bits)
                @ self.weights
            )
            scores[rows, 2:] = self.decode(margins)
        labels = pa.concat_arrays([pa.array([UNDETERMINED] * 2), self.languages])
        second_score, best_score = np.sort(scores, axis=1)[:, -2:].T
        return as_struct(
            lang_pred=labels.take(scores.argmax(axis=1)),
            score=best_score.round(9),
            ambiguous=best_score - second_score < self.settings.min_lead,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to scores that sum to 1 per text. A lower weighted loss scores higher."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        losses = np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T
        raw_scores = losses**-4.0
        return raw_scores / raw_scores.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a matrix of -1 and 1 whose rows differ in at least half of their bits. Uses an
    exhaustive code for a small number of languages and a Hadamard code otherwise."""
    rows = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(num_languages - 1, 1)) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (num_languages - 1).bit_length()) & rows
        )
    return 2.0 * (bits & 1) - 1


def fit_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Spark computes n-gram profiles for the sample, then one ridge regression per bit is fitted in a
    single solve. Class weights are balanced, so every language contributes equally.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & corpus.text().rlike(r"\p{L}")
    )
    lang = F.col("lang").cast("string")
    sample_df = corpus.sample_texts(
        valid_df, settings.max_texts, settings.max_bytes, lang
    )
    packed = apply_text_udf(
        partial(_pack_ngram_profiles, settings.feature_bits),
        "text",
        "BINARY",
        _CHUNK_BYTES,
    )
    table = sample_df.select("stratum", packed.alias("profile")).toArrow()
    table = table.sort_by([("stratum", "ascending"), ("profile", "ascending")])
    encoded = table["stratum"].combine_chunks().dictionary_encode()
    labels = encoded.indices.to_numpy()
    num_features = 1 << settings.feature_bits
    profiles = (
        to_byte_buffers(table["profile"].combine_chunks())[0]
        .view("<f2")
        .reshape(-1, num_features)
    )
    codewords = build_codewords(len(encoded.dictionary))
    class_counts = np.bincount(labels)

    sample_weights = (len(labels) / (len(class_counts) * class_counts))[labels]
    batch_slices = [
        slice(i, i + _BATCH_ROWS) for i in range(0, len(labels), _BATCH_ROWS)
    ]
    gram = np.diag(np.full(num_features, settings.ridge))
    moments = np.zeros((num_features, codewords.shape[1]))
    for rows in batch_slices:
        batch = profiles[rows].astype(np.float32)
        weighted = batch.T * sample_weights[rows].astype(np.float32)
        gram += weighted @ batch
        moments += weighted @ codewords[labels[rows]]
    weights = np.linalg.solve(gram, moments)

    correct_counts = np.ones(codewords.shape)
    for rows in batch_slices:
        is_correct = (
            profiles[rows].astype(np.float64) @ weights * codewords[labels[rows]] > 0
        )
        np.add.at(correct_counts, labels[rows], is_correct)
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        encoded.dictionary, codewords, decoding_weights, weights, settings
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred``, ``score``, ``ambiguous``.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties are broken by language sort order. Null and duplicate ids are passed
    through, and empty input produces an empty result.
    """
    predicted_df = corpus.documents(docs_df).select(
        "doc_id", model.predict("text").alias("predicted")
    )
    return predicted_df.select("doc_id", "predicted.*")


def _compute_ngram_profiles(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-gram frequencies.

    Digits and punctuation are treated as spaces, and all-space n-grams are ignored.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(padding, texts, padding, "")
    )
    letters = (translate_bytes(data, _LETTERS_TABLE) ^ ord(" ")).astype(np.uint32)
    row_offsets = np.repeat(np.arange(len(texts)) << feature_bits, np.diff(offsets))
    counts = np.zeros(len(texts) << feature_bits)
    ngrams = letters
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        # Multiplicative hashing with a different odd multiplier per n. All-space n-grams hash to 0.
        feature_ids = (
            ngrams * np.uint32(pow(0x9E3779B1, n, 1 << 32)) >> 32 - feature_bits
        )
        counts += np.bincount(
            row_offsets[: len(ngrams)] + feature_ids, minlength=len(counts)
        )
        ngrams = ngrams[:-1] << 8 | letters[n:]
    counts = counts.reshape(len(texts), -1)
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _pack_ngram_profiles(feature_bits: int, texts: pa.Array) -> pa.Array:
    batches = (texts[i : i + _BATCH_ROWS] for i in range(0, len(texts), _BATCH_ROWS))
    data = np.vstack(
        [
            _compute_ngram_profiles(batch, feature_bits).astype("<f2")
            for batch in batches
        ]
    ).view(np.uint8)
    return from_byte_buffers(
        data.ravel(), np.arange(len(texts) + 1) * data.shape[1], pa.binary()
    )

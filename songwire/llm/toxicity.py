"""A toxicity classifier trained with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation provides confirmed toxic texts but no confirmed non-toxic ones. The negative-class risk
is therefore estimated as the risk on unlabelled text minus the positive-class contribution,
weighted by the class prior. Overfitting drives that estimate below zero, so training stops
minimising it whenever it is negative.

In both training and scoring, a text takes the maximum score over its sliding 300-word windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songwire.llm import corpus
from songwire.llm.arrays import lengths_to_offsets, owners, find_run_offsets
from songwire.llm.staging import temporary_tables
from songwire.llm.texts import (
    ALPHANUMERIC_TABLE,
    Words,
    as_struct,
    apply_text_udf,
    find_word_indices,
)

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—… "
_TERMS_SCHEMA = "n_words BIGINT, terms ARRAY<STRUCT<term: STRING, places: ARRAY<INT>>>"
_WINDOW_WORDS = 300
# Window sums use fixed-point arithmetic, so a word exiting the window leaves no rounding error.
_FIXED_POINT_UNIT = 2.0**-40
# Added to every weight in training, so the gradient uses the tied window with the most terms.
_TIE_BREAK = 1e-6


@dataclass(frozen=True)
class ToxicitySettings:
    """Sampling limits and hyperparameters for training the toxicity classifier.

    The toxic and unlabelled samples are each capped at ``max_texts`` texts and ``max_bytes`` bytes.

    The features are all sampled words that are significantly more frequent in the toxic set. Each
    needs a G-statistic of at least ``min_evidence``, and the toxic fraction of the texts containing
    it, estimated from the prior, must reach ``min_purity``. ``sparsity`` is the L1 weight penalty.

    Underestimating the prior makes the model treat toxic texts as non-toxic, while a moderate
    overestimate does little harm. The risk therefore multiplies the prior odds by ``prior_margin``.
    """

    max_texts: int = 6_000
    max_bytes: int = 24 * 1024 * 1024
    min_evidence: float = 4.0
    min_purity: float = 0.4
    sparsity: float = 1e-6
    prior_margin: float = 1.2
    steps: int = 600
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Features:
    """Sliding-window features for ``size`` texts: the ordered ``changes`` in the sublinear
    frequencies of ``terms`` as a window moves word by word into, through and out of ``texts``.
    """

    texts: np.ndarray
    terms: np.ndarray
    changes: np.ndarray
    size: int

    @classmethod
    def of(
        cls,
        texts: np.ndarray,
        terms: np.ndarray,
        positions: np.ndarray,
        n_words: np.ndarray,
    ) -> "Features":
        """Build features from the text index, term index and word position of each occurrence."""
        # Place the texts on one axis, padded by a window, and give each term a disjoint key range.
        text_offsets = lengths_to_offsets(n_words + _WINDOW_WORDS)
        keys = np.sort(
            terms * text_offsets[-1] + text_offsets[texts] + positions.astype(np.int64)
        )
        rank = np.arange(len(keys))
        n_preceding = rank - np.searchsorted(keys, keys - _WINDOW_WORDS, "right")
        n_following = np.searchsorted(keys, keys + _WINDOW_WORDS) - rank - 1
        term_ids, entry_positions = np.divmod(keys, text_offsets[-1])
        event_positions = np.concatenate(
            [entry_positions + _WINDOW_WORDS, entry_positions]
        )
        deltas = np.concatenate(
            [-_marginal_tf_weight(n_following), _marginal_tf_weight(n_preceding)]
        )
        sort_order = np.argsort(event_positions, kind="stable")
        text_ids = owners(np.searchsorted(event_positions[sort_order], text_offsets))
        return cls(
            text_ids, np.tile(term_ids, 2)[sort_order], deltas[sort_order], len(n_words)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the maximum weighted window sum for each text."""
        return self._sums(weights)[1] * _FIXED_POINT_UNIT

    def until_worst(self, weights: np.ndarray) -> np.ndarray:
        """Return ``changes`` zeroed after each text's highest-scoring window, so that they sum to
        that window's term frequencies."""
        sums, max_sums = self._sums(weights + _TIE_BREAK)
        peaks = np.flatnonzero(sums == max_sums[self.texts])
        first_peak = np.full(self.size, len(sums))
        np.minimum.at(first_peak, self.texts[peaks], peaks)
        return self.changes * (np.arange(len(sums)) <= first_peak[self.texts])

    def _sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fixed-point weighted window sum after each change and its maximum per text."""
        sums = (
            np.rint(self.changes * (weights / _FIXED_POINT_UNIT)[self.terms])
            .astype(np.int64)
            .cumsum()
        )
        max_sums = np.zeros(self.size, np.int64)
        np.maximum.at(max_sums, self.texts, sums)
        return sums, max_sums


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with non-negative weights, so benign words cannot offset toxic ones."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score ``text`` from 0 to 1; 0.5 or more is toxic. With no words, only the bias applies."""
        return apply_text_udf(self.score_chunk, text, "DOUBLE")

    def score_chunk(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        term_ids = find_word_indices(words.vocabulary, self.terms)[words.ids]
        matches = np.flatnonzero(term_ids >= 0)
        text_ids = owners(np.searchsorted(matches, words.offsets))
        features = Features.of(
            text_ids, term_ids[matches], matches - words.offsets[text_ids], words.counts
        )
        return pa.array(_sigmoid(features.times(self.weights) + self.bias))


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a model using the ``docs`` in ``toxic_ids`` as positives and all ``docs`` as unlabelled
    examples, of which the fraction ``prior`` is assumed to be toxic.

    Texts are deduplicated, null texts are treated as empty, and null ids never match. If there are
    no positive examples, the returned model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be a share, not {prior}")

    def sample_examples(confirmed: bool) -> DataFrame:
        id_filter = toxic_ids if confirmed else None
        sample = corpus.sample_texts(
            docs, settings.max_texts, settings.max_bytes, among=id_filter
        )
        return sample.select(
            F.xxhash64("text", F.lit(confirmed)).alias("example"),
            F.lit(confirmed).alias("confirmed"),
            apply_text_udf(_locate_terms, "text", _TERMS_SCHEMA).alias("found"),
        )

    with temporary_tables(docs.sparkSession) as materialize:
        examples = materialize(
            sample_examples(confirmed=True).union(sample_examples(confirmed=False))
        )
        metadata = (
            examples.select("example", "confirmed", "found.n_words")
            .toArrow()
            .sort_by("example")
        )
        is_positive = metadata["confirmed"].to_numpy()
        if is_positive.all() or not is_positive.any():
            return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
        occurrences = examples.select("example", "confirmed", F.inline("found.terms"))
        terms = _select_discriminative_terms(occurrences, is_positive, prior, settings)
        terms_df = docs.sparkSession.createDataFrame(pa.table({"term": terms}))
        matches = occurrences.join(F.broadcast(terms_df), "term", "semi").toArrow()
    counts = pc.list_value_length(matches["places"]).to_numpy()
    features = Features.of(
        np.searchsorted(
            metadata["example"].to_numpy(), matches["example"].to_numpy()
        ).repeat(counts),
        find_word_indices(matches["term"], terms).repeat(counts),
        pc.list_flatten(matches["places"]).to_numpy(),
        metadata["n_words"].to_numpy(),
    )
    weights, bias = minimise_risk(features, len(terms), is_positive, prior, settings)
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for the full text of each input row.

    The score depends only on the text, and null texts are treated as empty. Null and duplicate ids
    are passed through, and an empty input gives an empty result.
    """
    return corpus.documents(docs).select("doc_id", model.score("text").alias("score"))


def minimise_risk(
    features: Features,
    n_terms: int,
    is_positive: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk under sigmoid loss with Adam, returning the weights and bias.

    While the estimated negative-class risk is below zero, each step increases it instead.
    """
    prior = settings.prior_margin * prior / (settings.prior_margin * prior + 1 - prior)
    positive_coeffs = np.where(is_positive, prior / is_positive.sum(), 0)
    negative_coeffs = (
        np.where(is_positive, 0, 1 / (~is_positive).sum()) - positive_coeffs
    )
    theta, moment1, moment2 = np.zeros((3, n_terms + 1))
    theta[-1] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    for step in range(1, settings.steps + 1):
        scores = _sigmoid(features.times(theta) + theta[-1])
        score_grads = (
            negative_coeffs - positive_coeffs
            if negative_coeffs @ scores >= 0
            else -negative_coeffs
        )
        logit_grads = score_grads * scores * (1 - scores)
        deltas = features.until_worst(theta)
        weight_grads = np.bincount(
            features.terms, deltas * logit_grads[features.texts], n_terms
        )
        gradient = np.append(weight_grads + settings.sparsity, logit_grads.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12
        theta -= settings.learning_rate * moment1 / (1 - 0.9**step) / scale
        theta[:-1] = np.maximum(theta[:-1], 0)
    return _prune_spurious_weights(features, theta[:-1], theta[-1], is_positive), float(
        theta[-1]
    )


def _prune_spurious_weights(
    features: Features, weights: np.ndarray, bias: float, is_positive: np.ndarray
) -> np.ndarray:
    """Zero the weights, smallest first, that raise non-toxic texts' scores more than toxic ones'.

    The gradient ascent steps assign weight to benign words. The training texts stay below the
    threshold, but a long text has many windows, and some could accumulate enough to cross it.
    """
    pair_keys, pair_indices = np.unique(
        features.terms << 32 | features.texts, return_inverse=True
    )
    counts = np.bincount(pair_indices, features.until_worst(weights))
    offsets = np.searchsorted(pair_keys >> 32, np.arange(len(weights) + 1))
    logits = features.times(weights) + bias
    weights = weights.copy()
    target_signs = np.where(is_positive | (logits >= 0), 1, -1)
    for term_id in np.argsort(weights, kind="stable"):
        term_slice = slice(offsets[term_id], offsets[term_id + 1])
        text_ids = pair_keys[term_slice] & 0xFFFFFFFF
        pruned_logits = logits[text_ids] - counts[term_slice] * weights[term_id]
        if (
            target_signs[text_ids]
            @ (_sigmoid(logits[text_ids]) - _sigmoid(pruned_logits))
            < -_FIXED_POINT_UNIT
        ):
            logits[text_ids], weights[term_id] = pruned_logits, 0
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _marginal_tf_weight(counts: np.ndarray) -> np.ndarray:
    """Return the increase in sublinear term frequency, 1 + log(n), from adding 1 to ``counts``."""
    return np.where(counts > 0, np.log1p(1 / np.maximum(counts, 1)), 1.0)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into words, removing punctuation and applying Unicode lowercasing."""
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    terms = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return Words(terms.dictionary, terms.indices.to_numpy()[words.ids], words.offsets)


def _locate_terms(texts: pa.Array) -> pa.StructArray:
    words = _tokenize(texts)
    text_ids = owners(words.offsets)
    keys = text_ids << 32 | words.ids
    sort_order = np.argsort(keys, kind="stable")
    run_offsets = find_run_offsets(keys[sort_order])
    unique_keys = keys[sort_order[run_offsets[:-1]]]
    positions = pa.ListArray.from_arrays(
        run_offsets, (sort_order - words.offsets[text_ids]).astype(np.int32)
    )
    entries = as_struct(
        term=words.vocabulary.take(unique_keys & 0xFFFFFFFF), places=positions
    )
    offsets = np.searchsorted(unique_keys >> 32, np.arange(len(texts) + 1))
    return as_struct(
        n_words=words.counts, terms=pa.ListArray.from_arrays(offsets, entries)
    )


def _select_discriminative_terms(
    occurrences: DataFrame,
    is_positive: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> pa.Array:
    def log_likelihood(doc_freq: Column, n_texts: int) -> Column:
        return sum(
            F.coalesce(n * F.log(n / n_texts), F.lit(0.0))
            for n in (doc_freq, n_texts - doc_freq)
        )

    n_positive = int(is_positive.sum())
    n_unlabelled = int((~is_positive).sum())
    p = F.count_if("confirmed")
    u = F.count_if(~F.col("confirmed"))
    alt_log_likelihood = log_likelihood(p, n_positive) + log_likelihood(u, n_unlabelled)
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(p + u, n_positive + n_unlabelled)
    )
    is_discriminative = (
        prior * p / n_positive > max(prior, settings.min_purity) * u / n_unlabelled
    )
    selected_terms = (
        occurrences.groupBy("term")
        .agg(F.when(is_discriminative, g_statistic).alias("evidence"))
        .filter(F.col("evidence") >= settings.min_evidence)
    )
    return pa.array(sorted(row.term for row in selected_terms.collect()), pa.string())

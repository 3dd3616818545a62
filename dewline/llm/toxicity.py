"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields examples of toxic text, but hardly any that are confirmed clean. Unlabelled text
is a mix of both, so given the toxic class ``prior``, the risk on the clean class is

    risk on unlabelled texts as clean - prior * risk on the toxic examples as clean.

A flexible model overfits by driving this estimate below zero. Training therefore clips it at zero,
using the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).

The model is linear in the log text length and in two binary features per word or word stem: whether
it occurs at all and whether it occurs at least twice. The latter distinguishes repeated use from an
accidental stem match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import (
    combine_hashes,
    index_in,
    to_list_array,
    bounds_to_run_ids,
    is_run_start,
)
from dewline.llm.text import NON_ALPHANUMERIC_BYTES, Words, make_text_udf
from dewline.runtime import materialize

MAX_TOXIC = 10_000
MAX_UNLABELLED = 30_000

_STEM_BYTES = (4, 6)
# Bit set in a term's hash to mark its second occurrence in a text.
_REPEATED_FLAG = np.uint64(1)
_SHINGLE_WORDS = 3
_SHORT_TEXT_WORDS = 100
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model. ``weights`` holds the hashed term weights, the length weight, then the bias."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Without words, only the bias applies."""
        vocabulary = np.unique(self.terms & ~_REPEATED_FLAG)

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            hashes, rows, n_words = _hash_words_and_stems(
                Words.of(texts, NON_ALPHANUMERIC_BYTES)
            )
            in_vocab = index_in(hashes & ~_REPEATED_FLAG, vocabulary) >= 0
            design = _Design.of(
                *_extract_terms(hashes[in_vocab], rows[in_vocab]), n_words, self.terms
            )
            return pa.array(_sigmoid(design.times(self.weights)))

        return make_text_udf(predict_probabilities, "double")(text)


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    max_terms: int = 2_000,
    min_g_statistic: float = 8.0,
    l1_penalty: float = 0.15,
    steps: int = 600,
) -> ToxicityModel:
    """Fit a model on the ``text`` of confirmed ``toxic`` rows and ``unlabelled`` corpus rows.

    Training uses at most ``max_toxic`` and ``max_unlabelled`` rows, sampled by a hash of the text
    and approximately deduplicated. The features are the ``max_terms`` terms most significantly
    overrepresented in toxic texts, with a G statistic of at least ``min_g_statistic``. Only their
    presence in the sampled texts is collected to the driver. ``l1_penalty`` is the penalty per unit
    of weight, in units of one toxic example's loss.

    Null text is treated as empty, and other columns are ignored. If there are no toxic or no
    unlabelled examples, every text gets the score ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    examples = materialize(
        _sample_examples(toxic, max_toxic, True).unionByName(
            _sample_examples(unlabelled, max_unlabelled, False)
        )
    )
    counts = dict(examples.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return ToxicityModel(
            np.zeros(0, np.uint64), np.array([0, np.log(prior / (1 - prior))])
        )
    terms = _select_informative_terms(
        examples, counts[True], counts[False], prior, max_terms, min_g_statistic
    )

    def filter_to_vocabulary(term_lists: pa.Array) -> pa.Array:
        in_vocab = index_in(term_lists.flatten().to_numpy().view(np.uint64), terms) >= 0
        bounds = np.searchsorted(
            np.flatnonzero(in_vocab), term_lists.offsets.to_numpy()
        )
        return to_list_array(term_lists.flatten().filter(in_vocab), bounds)

    filtered = examples.withColumn(
        "terms", F.arrow_udf(filter_to_vocabulary, "array<long>")("terms")
    )
    sample = filtered.toArrow().sort_by([("toxic", "ascending"), ("draw", "ascending")])
    sample_terms = sample["terms"].combine_chunks()
    design = _Design.of(
        sample_terms.flatten().to_numpy().view(np.uint64),
        bounds_to_run_ids(sample_terms.offsets.to_numpy()),
        sample["n_words"].to_numpy(),
        terms,
    )
    penalties = np.append(
        np.full(len(terms), l1_penalty * prior / counts[True]), [0, 0]
    )
    weights = _minimize_risk(
        design, sample["toxic"].to_numpy(), prior, penalties, steps
    )
    return ToxicityModel(terms, weights)


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Run `fit_toxicity` with documents labelled ``toxic`` = 1 as positives and all as unlabelled.

    The other labels are only used to estimate the prior: the toxic fraction of up to
    ``max_unlabelled`` labelled documents, deduplicated as in training and smoothed towards 0.1 for
    small samples. Null labels and ids are ignored. A document is toxic if any of its labels is.
    """
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )

    def sample_texts(labels_df: DataFrame, limit: int) -> DataFrame:
        # Sample the ids first to bound the broadcast size and avoid shuffling the corpus.
        sampled = labels_df.orderBy(F.xxhash64("doc_id")).limit(limit)
        return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")

    def minhash_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NON_ALPHANUMERIC_BYTES)
        return pa.array(_compute_minhashes(words.hashes(), words.bounds))

    by_minhash = sample_texts(doc_labels, max_unlabelled).groupBy(
        make_text_udf(minhash_texts, "long")("text")
    )
    toxic_rates = by_minhash.agg(
        F.avg((F.col("toxic") == 1).cast("int")).alias("share")
    )
    n_toxic, n_groups = toxic_rates.agg(
        F.round(F.sum("share"), 3), F.count("*")
    ).first()
    prior = ((n_toxic or 0) + 0.1) / (n_groups + 1)
    toxic = sample_texts(doc_labels.filter(F.col("toxic") == 1), max_toxic)
    return fit_toxicity(
        toxic, docs, prior, max_toxic=max_toxic, max_unlabelled=max_unlabelled
    )


@dataclass(frozen=True)
class _Design:
    """A design matrix of sparse binary term features and log text lengths."""

    rows: np.ndarray
    columns: np.ndarray
    lengths: np.ndarray
    n_terms: int

    @staticmethod
    def of(
        hashes: np.ndarray, rows: np.ndarray, n_words: np.ndarray, terms: np.ndarray
    ) -> "_Design":
        columns = index_in(hashes, terms)
        width = len(terms) + 1
        flat_indices = np.unique(rows[columns >= 0] * width + columns[columns >= 0])
        return _Design(
            *np.divmod(flat_indices, width),
            np.log1p(n_words / _SHORT_TEXT_WORDS),
            len(terms),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        term_scores = np.bincount(self.rows, weights[self.columns], len(self.lengths))
        return term_scores + weights[-2] * self.lengths + weights[-1]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        term_sums = np.bincount(self.columns, values[self.rows], self.n_terms)
        return np.append(term_sums, [(values * self.lengths).sum(), values.sum()])


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word and stem hashes, the row index of each, and the word count per text."""
    rows = bounds_to_run_ids(words.bounds)
    hashes, row_indices = [words.hashes()], [rows]
    for stem_size in _STEM_BYTES:
        has_stem = words.ends - words.starts > stem_size
        starts = words.starts[has_stem]
        stems = Words(
            words.data, words.offsets, starts, starts + stem_size, words.bounds
        )
        hashes.append(~stems.hashes())
        row_indices.append(rows[has_stem])
    return np.concatenate(hashes), np.concatenate(row_indices), np.diff(words.bounds)


def _extract_terms(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep up to two occurrences of each hash per text, marking the second with `_REPEATED_FLAG`."""
    # A batch of texts has fewer than 2 ** 24 rows, which leaves 40 bits of the key for the hash.
    keys = rows.astype(np.uint64) << 40 | hashes >> 24
    order = np.argsort(keys)
    is_repeat = ~is_run_start(keys[order])
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))
    return (
        hashes[order[keep_mask]] & ~_REPEATED_FLAG | is_repeat[keep_mask],
        rows[order[keep_mask]],
    )


def _sample_examples(docs: DataFrame, limit: int, is_toxic: bool) -> DataFrame:
    """Sample at most ``limit`` texts as term sets, keeping one per group of near-duplicates."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NON_ALPHANUMERIC_BYTES)
        hashes, rows, n_words = _hash_words_and_stems(words)
        terms, rows = _extract_terms(hashes, rows)
        term_lists = to_list_array(
            terms.view(np.int64), np.searchsorted(rows, np.arange(len(texts) + 1))
        )
        columns = (
            _compute_minhashes(hashes[: len(words.starts)], words.bounds),
            n_words,
            term_lists,
        )
        return pa.StructArray.from_arrays(columns, ["family", "n_words", "terms"])

    features_udf = make_text_udf(
        extract_features, "family long, n_words long, terms array<long>"
    )
    hashed = docs.select(F.xxhash64("text").alias("draw"), "text")
    cutoff = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()
    )
    return (
        hashed.filter(F.col("draw") <= F.lit(cutoff[0]))
        .select("draw", features_udf("text").alias("about"))
        .groupBy("about.family")
        .agg(F.min("draw").alias("draw"), F.min_by("about", "draw").alias("about"))
        .select(F.lit(is_toxic).alias("toxic"), "draw", "about.n_words", "about.terms")
    )


def _compute_minhashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the MinHash of each text's shingles, which near-duplicates are likely to share."""
    positions = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    shingles = hashes
    for lag in range(1, _SHINGLE_WORDS):
        shingles = combine_hashes(
            shingles, np.where(positions >= lag, np.roll(hashes, lag), 0)
        )
    minhashes = np.zeros(len(bounds) - 1, np.uint64)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    minhashes[non_empty_rows] = np.minimum.reduceat(shingles, bounds[non_empty_rows])
    return minhashes.view(np.int64)


def _select_informative_terms(
    examples: DataFrame,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
    limit: int,
    min_g_statistic: float,
) -> np.ndarray:
    """Select terms estimated to occur mostly in toxic texts, in descending order of G statistic."""
    counts = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("hits"),
            F.count_if(~F.col("toxic")).alias("others"),
        )
    )
    toxic_hits = F.col("hits")
    unlabelled_hits = F.col("others")
    pooled_rate = (toxic_hits + unlabelled_hits) / (n_toxic + n_unlabelled)
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / (size * pooled_rate))
        ).otherwise(0)
        for observed, size in ((toxic_hits, n_toxic), (unlabelled_hits, n_unlabelled))
    )
    selected = (
        counts.filter(
            (toxic_hits / n_toxic > unlabelled_hits / n_unlabelled)
            & (g_statistic >= min_g_statistic)
        )
        .filter(prior * toxic_hits / n_toxic >= unlabelled_hits / n_unlabelled / 2)
        .orderBy(g_statistic.desc(), "term")
        .limit(limit)
    )
    return np.array([row.term for row in selected.collect()], np.int64).view(np.uint64)


def _minimize_risk(
    design: _Design,
    is_toxic: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize the non-negative PU risk under logistic loss with Adam, keeping term weights >= 0."""
    toxic_loss_weights = np.where(is_toxic, prior / is_toxic.sum(), 0)
    clean_loss_weights = np.where(is_toxic, -toxic_loss_weights, 1 / (~is_toxic).sum())
    weights, first_moment, second_moment = np.zeros((3, len(penalties)))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        logits = design.times(weights)
        scores = _sigmoid(logits)
        if (clean_loss_weights * np.logaddexp(0, logits)).sum() >= 0:
            gradient = design.transposed_times(
                clean_loss_weights * scores - toxic_loss_weights * (1 - scores)
            )
        else:
            # The estimated risk on clean texts is negative, so take a gradient ascent step on it.
            gradient = design.transposed_times(-clean_loss_weights * scores)
        gradient += penalties
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - (step - 1) / steps) * update
        weights[: design.n_terms] = np.maximum(weights[: design.n_terms], 0)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

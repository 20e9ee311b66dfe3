"""Toxicity scoring of deobfuscated text.

The classifier is a noisy-OR model: every word, and every stem of three to seven letters, has a non-negative weight, and
``score = 1 - exp(-(base + total weight of the most toxic window))``. Adding text therefore never lowers a score, and a
word that only co-occurs with insults in the training data gets no weight, as the insults already explain those labels.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.llm.batches import map_text_batches, apply_text_udf
from bordereau.llm.deobfuscation import Deobfuscator, restore, train_deobfuscator
from bordereau.llm.ragged import RaggedArray, lengths_to_offsets
from bordereau.llm.selection import hash_sample
from bordereau.llm.words import extract_letter_words
from bordereau.sources.scratch import staged

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
WINDOW_WORDS = 300
STEM_LENGTHS = (3, 4, 5, 6, 7)

_MIN_LIFT = 4
_L1_PENALTY = 1.0
_WINDOW_PASSES = 2
_EM_ITERATIONS = 200
_UNITS_PER_WEIGHT = 10**6
_STEM_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


class Weights(NamedTuple):
    """Sorted feature hashes, their fixed-point weights (``units``), and the bias term (``base``)."""

    features: np.ndarray
    units: np.ndarray
    base: float

    @classmethod
    def of(cls, features: np.ndarray, weights: np.ndarray, base: float) -> "Weights":
        units = np.int64(np.round(weights * _UNITS_PER_WEIGHT))
        order = np.argsort(features)
        order = order[units[order] > 0]
        return cls(features[order], units[order], base)

    def worst_windows(self, texts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return each text's maximum weight over ``WINDOW_WORDS`` consecutive words, and that window's features."""
        vocab, tokens = extract_letter_words(texts)
        features = _extract_features(vocab)
        known = features.where(np.isin(features.values, self.features))
        word_weights = known.holding(
            self.units[np.searchsorted(self.features, known.values)]
        ).sums()
        # The maximum is always reached by a window starting at a weighted word, so only those starts are checked.
        hits = np.flatnonzero(word_weights[tokens.values])
        text_ids = np.searchsorted(tokens.offsets, hits, "right") - 1
        ends = np.searchsorted(
            hits, np.minimum(hits + WINDOW_WORDS, tokens.offsets[text_ids + 1])
        )
        prefix_sums = lengths_to_offsets(word_weights[tokens.values[hits]])
        window_sums = prefix_sums[ends] - prefix_sums[:-1]
        top = np.lexsort((-window_sums, text_ids))[np.diff(text_ids, prepend=-1) > 0]

        totals, starts, lengths = np.zeros((3, len(texts)), np.int64)
        totals[text_ids[top]], starts[text_ids[top]], lengths[text_ids[top]] = (
            window_sums[top],
            top,
            ends[top] - top,
        )
        return totals / _UNITS_PER_WEIGHT, known.spell_out(
            RaggedArray.cut(tokens.values[hits], starts, lengths)
        )


@dataclass(frozen=True)
class ToxicityModel:
    deobfuscator: Deobfuscator
    weights: Broadcast

    def score(self, text: Column | str) -> Column:
        """Score each text independently from 0 to 1, without truncation. Null or empty text gets the minimum score."""

        def score_texts(texts: RaggedArray) -> pa.Array:
            window_weights, _ = self.weights.value.worst_windows(
                restore(texts, self.deobfuscator.model.value)
            )
            return pa.array(-np.expm1(-self.weights.value.base - window_weights))

        return apply_text_udf(text, score_texts, "double")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the deobfuscator on all ``docs``, and the classifier on a hash sample of up to ``max_examples`` labels.

    A clean example is represented by its average window, and a toxic one by its most toxic window. That window depends
    on the weights, so training alternates between selecting windows and fitting weights.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are dropped, and other columns are ignored.
    If an id has several texts, the minimum is used. Identical texts are deduplicated into one example, which is toxic
    if any of its labels is 1. With no toxic examples (e.g. empty input tables), every score is near zero.
    """
    deobfuscator = train_deobfuscator(docs)
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.expr("max(toxic = 1) AS toxic"))
    sample = hash_sample(doc_labels, F.xxhash64("doc_id"), max_examples)
    matched = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    labelled = matched.groupBy("doc_id", "toxic").agg(F.expr("min(text) AS text"))
    deduplicated = labelled.groupBy("text").agg(
        F.expr("if(max(toxic), xxhash64(text), NULL) AS example")
    )
    with staged(
        deduplicated.withColumn("text", deobfuscator.restore("text"))
    ) as examples:
        num_toxic, num_clean = examples.selectExpr(
            "count(example)", "count_if(example IS NULL)"
        ).first()
        feature_stats = (
            _select_discriminative_features(examples, num_toxic, num_clean)
            .toArrow()
            .sort_by("feature")
        )
        features, toxic_counts, clean_counts = (
            column.to_numpy() for column in feature_stats.columns
        )
        weights = Weights.of(
            features, np.log1p(toxic_counts / (clean_counts + 10)), 0.0
        )
        for _ in range(_WINDOW_PASSES):
            windows = _extract_most_toxic_windows(
                examples.where("example IS NOT NULL"), weights
            ).toArrow()
            weights = _fit_weights(
                windows, features, clean_counts, num_toxic, num_clean
            )
    return ToxicityModel(
        deobfuscator, docs.sparkSession.sparkContext.broadcast(weights)
    )


def _extract_features(words: RaggedArray) -> RaggedArray:
    """Return the stem hashes and the whole-word hash of each word."""
    terms = words.values * _STEM_HASH_BASE ** (words.positions() + 1).astype(np.uint64)
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
    starts = words.offsets[:-1, None]
    lengths = words.lengths[:, None]
    prefix_lengths = np.hstack((np.tile(STEM_LENGTHS, (len(words), 1)), lengths))
    hashes = (
        prefix_sums[starts + np.minimum(prefix_lengths, lengths)] - prefix_sums[starts]
    )
    hashes[:, -1] = ~hashes[:, -1]
    is_valid = prefix_lengths <= lengths
    return RaggedArray.of_lengths(hashes[is_valid].view(np.int64), is_valid.sum(axis=1))


def _select_discriminative_features(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> DataFrame:
    """Return each ``feature`` found in multiple toxic ``examples`` and rare in clean ones, with its ``clean_uses``."""

    def count_features(batch: pa.RecordBatch, texts: RaggedArray) -> pa.Table:
        vocab, tokens = extract_letter_words(texts)
        text_ids = tokens.owners()
        window_scale = WINDOW_WORDS / tokens.lengths.clip(WINDOW_WORDS)
        occurrences = {
            "example": batch["example"].take(text_ids),
            "word": tokens.values,
            "uses": window_scale[text_ids],
        }
        word_counts = _sum_counts_by_key(pa.table(occurrences), "word")
        features = _extract_features(vocab).take(word_counts["word"].to_numpy())
        return _sum_counts_by_key(
            word_counts.take(features.owners()).append_column(
                "feature", pa.array(features.values)
            ),
            "feature",
        )

    return (
        map_text_batches(
            examples, count_features, "example long, feature long, uses double"
        )
        .groupBy("feature")
        .agg(
            F.expr("count(example) AS examples"),
            F.expr("sum(nvl2(example, 0, uses)) AS clean_uses"),
        )
        .where(
            f"examples > 1 AND examples * {num_clean} >= {_MIN_LIFT * num_toxic} * clean_uses"
        )
    )


def _sum_counts_by_key(counts: pa.Table, key: str) -> pa.Table:
    totals = counts.group_by(["example", key], use_threads=False).aggregate(
        [("uses", "sum")]
    )
    return totals.rename_columns({"uses_sum": "uses"})


def _extract_most_toxic_windows(examples: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per ``feature`` occurrence in each ``example``'s most toxic window, which bounds the row count."""

    def extract_window_features(batch: pa.RecordBatch, texts: RaggedArray) -> pa.Table:
        _, features = weights.worst_windows(texts)
        return pa.table(
            {
                "example": batch["example"].take(features.owners()),
                "feature": features.values,
            }
        )

    return map_text_batches(
        examples, extract_window_features, "example long, feature long"
    )


def _fit_weights(
    windows: pa.Table,
    features: np.ndarray,
    clean_counts: np.ndarray,
    num_toxic: int,
    num_clean: int,
) -> Weights:
    """Maximise the L1-penalised log-likelihood by expectation-maximisation. The objective is concave."""
    windows = windows.sort_by([("example", "ascending"), ("feature", "ascending")])
    _, example_idx = np.unique(windows["example"].to_numpy(), return_inverse=True)
    feature_idx = np.searchsorted(features, windows["feature"].to_numpy())
    exposure = (
        np.bincount(feature_idx, minlength=len(features)) + clean_counts + _L1_PENALTY
    )
    weights, base = np.ones(len(features)), 0.01
    for _ in range(_EM_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -base - np.bincount(example_idx, weights[feature_idx], num_toxic)
        )
        weights *= (
            np.bincount(feature_idx, inverse_probs[example_idx], len(features))
            / exposure
        )
        base = (base * inverse_probs.sum() + 0.01) / (num_toxic + num_clean + 1)
    return Weights.of(features, weights, float(base))

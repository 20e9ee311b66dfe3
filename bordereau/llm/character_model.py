"""A character-level 4-gram language model of words, trained on the full corpus using a fixed-size count table.

The letters a-z each have their own symbol, other letters are hashed into 20 buckets, and any other character is a word
boundary. The table has one entry per n-gram of symbols, so counts are never pruned, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.llm.batches import ship_package, iter_text_slices, sanitize_text
from bordereau.llm.words import decode_code_points, folded_letters

NUM_SYMBOLS = 48
BOUNDARY, NOTHING = 0, NUM_SYMBOLS - 1
CONTEXT_LENGTH = 3
NUM_CONTEXTS = NUM_SYMBOLS**CONTEXT_LENGTH
# Costs are quantized to integers so that ties between their sums are exact.
UNITS_PER_NAT = 8

_FIRST_HASHED_SYMBOL = 27
_PRIOR_WEIGHT = 4
# Minimum relative weight of the lower-order model. Keeps the cost of unseen n-grams from growing with corpus size.
_MIN_BACKOFF = 0.02


@cache
def symbol_table() -> np.ndarray:
    """Return a lookup table from code point to symbol."""
    letters = folded_letters()
    hashed_symbols = _FIRST_HASHED_SYMBOL + letters % (NOTHING - _FIRST_HASHED_SYMBOL)
    return np.uint8(
        np.where(letters <= ord("z"), letters - (ord("a") - 1), hashed_symbols)
        * (letters > 0)
    )


def encode_contexts(symbols: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
    """Pack up to three preceding symbols of the same word into one integer per position.

    ``symbols`` must end with a boundary.
    """
    contexts, same_word = np.int32(0), True
    for lag in range(CONTEXT_LENGTH):
        previous = np.roll(symbols, lag + 1)[positions] * same_word
        contexts = contexts + previous * np.int32(NUM_SYMBOLS**lag)
        same_word = previous != BOUNDARY
    return contexts


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context * NUM_SYMBOLS + symbol]`` is a negative log probability. Repeated boundaries have zero cost."""

    costs: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts, smoothing each order by interpolation with the next lower order."""
        counts_by_order = [counts.reshape((NUM_SYMBOLS,) * (CONTEXT_LENGTH + 1))]
        for _ in range(CONTEXT_LENGTH):
            counts_by_order.append(counts_by_order[-1].sum(axis=0))
        probs = np.float32(1 / NUM_SYMBOLS)
        for order_counts in reversed(counts_by_order):
            totals = order_counts.sum(axis=-1, keepdims=True)
            prior_weight = np.maximum(_PRIOR_WEIGHT, _MIN_BACKOFF * totals)
            probs = (order_counts + prior_weight * probs) / (totals + prior_weight)
        costs = (
            (np.log(probs) * -UNITS_PER_NAT)
            .round()
            .clip(0, 255)
            .astype(np.uint8)
            .reshape(NUM_CONTEXTS, NUM_SYMBOLS)
        )
        costs[:, NOTHING] = costs[0, BOUNDARY] = 0
        return cls(costs.ravel())

    def advance(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each context by one symbol and return the new contexts and the transition costs."""
        ngrams = contexts * NUM_SYMBOLS + symbols
        next_contexts = (ngrams - ngrams // NUM_CONTEXTS * NUM_CONTEXTS) * (
            symbols != BOUNDARY
        )
        return np.where(symbols == NOTHING, contexts, next_contexts), self.costs.take(
            ngrams
        )


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train on every 4-gram in the ``text`` of ``docs``. Counts are pre-aggregated per partition before the shuffle."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.int64)
        for _, texts in iter_text_slices(batches):
            code_points, _ = decode_code_points(texts)
            symbols = np.insert(
                symbol_table().take(code_points.values),
                code_points.offsets[1:],
                BOUNDARY,
            )
            np.add.at(
                partition_counts,
                encode_contexts(symbols, slice(None)) * NUM_SYMBOLS + symbols,
                1,
            )
        ngrams = np.flatnonzero(partition_counts[1:]) + 1
        yield pa.record_batch(
            {"gram": np.int32(ngrams), "uses": partition_counts[ngrams]}
        )

    ship_package(docs.sparkSession)
    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "gram int, uses long"
    )
    ngram_totals = (
        partial_counts_df.groupBy("gram")
        .agg(F.expr("float(sum(uses)) AS uses"))
        .toArrow()
    )
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.float32)
    counts[ngram_totals["gram"].to_numpy()] = ngram_totals["uses"].to_numpy()
    return CharacterModel.of_counts(counts)

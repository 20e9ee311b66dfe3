"""Language identification using bit-sliced Bloom filters of character n-grams.

Each table cell stores one bit per filter, so ANDing an n-gram's three cells gives a bitmask of the filters that contain
it. Each language has one filter with all of its training n-grams. In a large corpus, quotations add many n-grams from
other languages to that filter, so seven more filters hold only the n-grams above increasing frequency thresholds. The
predicted language is the one with the most bits set in its byte of the masks, after correcting for false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.functions.text import sql_string
from bordereau.llm.batches import apply_text_udf
from bordereau.llm.grams import count_ngrams, hash_ngrams
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.words import extract_letter_words
from bordereau.sources.scratch import staged

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
# Minimum relative frequency within a language for an n-gram to be added to each of that language's filters.
FREQUENCY_THRESHOLDS = (0, 2e-6, 6e-6, 2e-5, 6e-5, 2e-4, 6e-4, 2e-3)
CELLS_PER_NGRAM = 16
MAX_TABLE_BYTES = 64 * 1024**2

_NUM_HASHES = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """``cells[cell, language]`` has one bit per filter; ``false_positives`` is each filter's false positive rate."""

    languages: list[str]
    cells: np.ndarray
    false_positives: np.ndarray

    def masks(self, ngrams: np.ndarray, languages: slice = slice(None)) -> np.ndarray:
        """Return the bitmask of matching filters per n-gram and language. The lowest bit marks any occurrence."""
        base = (ngrams & 2**32 - 1).view(np.int64)
        stride = (ngrams >> 32).view(np.int64)
        cell_indices = (
            (base + i * stride) % len(self.cells) for i in range(_NUM_HASHES)
        )
        return np.bitwise_and.reduce(
            [self.cells[index, languages] for index in cell_indices]
        )

    def corrected_hits(self, words: RaggedArray, word_ids: RaggedArray) -> np.ndarray:
        """Return an unbiased count of matching n-grams per text and language, averaged over the language's filters."""
        ngrams = hash_ngrams(words, NGRAM_ORDERS)
        hits = np.zeros((len(word_ids), len(self.languages)))
        for language, fp_rates in enumerate(self.false_positives):
            if language % 8 == 0:
                masks = self.masks(ngrams.values, slice(language, language + 8))
            popcounts = ((_BYTE_TO_BITS - fp_rates) / (1 - fp_rates)).mean(axis=1)
            word_hits = ngrams.holding(popcounts[masks[:, language % 8]]).sums(float)
            hits[:, language] = word_ids.holding(word_hits[word_ids.values]).sums(float)
        return hits

    def identify(self, texts: RaggedArray) -> pa.Array:
        words, word_ids = extract_letter_words(texts)
        hits = self.corrected_hits(words, word_ids).clip(0)
        letter_counts = words.holding(
            np.strings.isalpha(words.values.view("U1"))
        ).sums()
        has_letter = word_ids.holding(letter_counts[word_ids.values]).sums() > 0
        labels = np.where(
            has_letter,
            np.array(self.languages, object)[hits.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = has_letter * hits.max(axis=1) / hits.sum(axis=1).clip(1e-9)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    filters: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Predict the ``language`` of the full text, with its fraction of all corrected hits as ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if there was no training data. Ties,
        including at zero hits, go to the language with more training documents, then to the name that sorts first.
        """
        return apply_text_udf(
            text,
            lambda texts: self.filters.value.identify(texts),
            "language string, score double",
        )


def train_language_identifier(
    docs: DataFrame, max_table_bytes: int = MAX_TABLE_BYTES
) -> LanguageIdentifier:
    """Train an identifier for any number of languages on the full ``text`` of all ``docs`` with a non-null ``lang``.

    Duplicate rows all count, null or empty texts add no n-grams, and other columns are ignored. The table is sized for
    the language with the most n-grams. Capping it at ``max_table_bytes`` drops no n-grams but adds false positives.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    labelled = labelled.withColumn("lang", F.make_valid_utf8("lang"))
    ranked = sorted(
        (-count, lang) for lang, count in labelled.groupBy("lang").count().collect()
    )
    languages = [lang for _, lang in ranked] or [UNDETERMINED]

    label_sql = f"array_position(array({', '.join(map(sql_string, languages))}), lang) - 1 AS label"
    with staged(
        count_ngrams(labelled.selectExpr(label_sql, "text"), NGRAM_ORDERS)
    ) as counts:
        totals = counts.groupBy("label").agg(
            F.expr("sum(uses) AS total"), F.expr("count(*) AS grams")
        )
        (max_ngrams,) = totals.agg(F.expr("coalesce(max(grams), 0)")).first()
        num_blocks = max(
            min(CELLS_PER_NGRAM * max_ngrams, max_table_bytes // len(languages)) // 8, 1
        )
        blocks = _build_filter_blocks(
            counts.join(F.broadcast(totals), "label"), 8 * num_blocks
        ).toArrow()
    return LanguageIdentifier(
        docs.sparkSession.sparkContext.broadcast(
            _build_bit_sliced_filters(languages, blocks, num_blocks)
        )
    )


def _build_filter_blocks(counts: DataFrame, num_cells: int) -> DataFrame:
    """Pack each language's filter bytes into blocks of eight cells, so the table size bounds the row count."""
    filters_sql = " + ".join(
        f"if(uses / total >= {threshold}, {1 << bit}L, 0)"
        for bit, threshold in enumerate(FREQUENCY_THRESHOLDS)
    )
    cell_exprs = (
        f"((gram & {2**32 - 1}) + {i} * shiftrightunsigned(gram, 32)) % {num_cells}"
        for i in range(_NUM_HASHES)
    )
    return (
        counts.selectExpr(
            "label",
            f"{filters_sql} AS filters",
            f"explode(array({', '.join(cell_exprs)})) AS cell",
        )
        .groupBy("label", F.expr("cell DIV 8 AS block"))
        .agg(F.expr("bit_or(shiftleft(filters, int(cell % 8 * 8))) AS bits"))
    )


def _build_bit_sliced_filters(
    languages: list[str], blocks: pa.Table, num_blocks: int
) -> LanguageBloomFilters:
    packed = np.zeros((len(languages), num_blocks), "<i8")
    packed[blocks["label"].to_numpy(), blocks["block"].to_numpy()] = blocks[
        "bits"
    ].to_numpy()
    by_language = packed.view(np.uint8)
    set_bits = np.array(
        [np.bincount(cells, minlength=256) @ _BYTE_TO_BITS for cells in by_language]
    )
    return LanguageBloomFilters(
        languages,
        np.ascontiguousarray(by_language.T),
        (set_bits / (8 * num_blocks + 1)) ** _NUM_HASHES,
    )

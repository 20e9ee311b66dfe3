"""Restore words obfuscated by leetspeak, spacing or repeated characters, using a noisy channel model.

Each text is represented in full as a lattice: a homoglyph may be replaced by a letter it resembles, and a repeated
character or a gap between two words may be deleted. Viterbi decoding finds the path that minimizes the channel cost
plus the cost under a character-level language model trained on the corpus.
"""

import sys
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from bordereau.llm.batches import apply_text_udf
from bordereau.llm.character_model import (
    CONTEXT_LENGTH,
    NOTHING,
    UNITS_PER_NAT,
    CharacterModel,
    encode_contexts,
    symbol_table,
    train_character_model,
)
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.viterbi import NO_EDGE, Lattice, find_best_path
from bordereau.llm.words import folded_letters

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "()": "o",
    "|)": "d",
    "|<": "k",
    "/\\": "a",
    "\\/": "v",
}
SPACES = " \t\n\v\f\r\N{NO-BREAK SPACE}\N{EN SPACE}\N{EM SPACE}\N{THIN SPACE}\N{IDEOGRAPHIC SPACE}"
SEPARATORS = (
    SPACES
    + ".-_*~^/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
)

# Channel costs in nats.
HOMOGLYPH_COST = 1.5
DOUBLING_COST = 4.0
REPEAT_COST = 0.5
# Cost of deleting a gap relative to keeping it: with whitespace, without whitespace, and between single characters.
SPLIT_COST = 4.0
JOINER_COST = 0.75
SPACED_OUT_COST = -2.0
# Penalty for leaving a homoglyph as is, since the language model does not score it. Lower in numbers and punctuation.
LITERAL_SYMBOL_COST = 6.0
COMMON_LITERAL_SYMBOL_COST = 2.5

_PUNCTUATION = "!("
# Edge indices at each lattice position. A fourth edge holds the second letter of an ambiguous homoglyph.
_PLAIN, _OMITTED, _FIRST_LETTER = range(3)
# Surrogates never occur in valid text, so they are safe placeholders for two-character homoglyphs and end of text.
_PLACEHOLDERS = {
    glyph: chr(0xD800 + i) for i, glyph in enumerate(HOMOGLYPHS) if len(glyph) > 1
}
_END_MARKER = chr(0xDFFF)
_CODEC = ("utf-32-le", "surrogatepass")


@dataclass(frozen=True)
class Deobfuscator:
    model: Broadcast

    def restore(self, text: Column | str) -> Column:
        """Return the full text with obfuscated words restored. Null produces an empty string."""
        return apply_text_udf(
            text,
            lambda texts: restore(texts, self.model.value).to_bytes().cast(pa.string()),
            "string",
        )


class TextLattice(NamedTuple):
    """Texts as code points, with a ``lattice`` of candidate replacements for the spans from ``starts`` to ``ends``."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lattice: Lattice

    def along(self, path: np.ndarray) -> RaggedArray:
        """Reconstruct the texts by applying the substitutions and deletions selected by ``path``."""
        code_points = self.points.copy()
        omitted = path == _OMITTED
        replaced = np.flatnonzero(path >= _FIRST_LETTER)
        code_points[self.starts[replaced]] = self.lattice.symbols[
            replaced, path[replaced]
        ] + (ord("a") - 1)
        deletions = RaggedArray.cut(
            np.arange(len(code_points)),
            self.starts[omitted],
            (self.ends - self.starts)[omitted],
        )
        joined_text = np.delete(code_points, deletions.values).tobytes().decode(*_CODEC)
        for glyph, placeholder in _PLACEHOLDERS.items():
            joined_text = joined_text.replace(placeholder, glyph)
        return RaggedArray.of_bytes(
            [text.encode() for text in joined_text.split(_END_MARKER)[:-1]]
        )


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train a character model on all ``docs`` and return a deobfuscator that uses it as a broadcast variable."""
    return Deobfuscator(
        docs.sparkSession.sparkContext.broadcast(train_character_model(docs))
    )


def restore(texts: RaggedArray, model: CharacterModel) -> RaggedArray:
    text_lattice = build_text_lattice(texts)
    return text_lattice.along(find_best_path(text_lattice.lattice, model))


def build_text_lattice(texts: RaggedArray) -> TextLattice:
    """Build a lattice with a position for each homoglyph, repeated character and gap that could split a word."""
    joined_text = "".join(
        text.decode() + _END_MARKER for text in texts.to_byte_strings()
    )
    for glyph, placeholder in _PLACEHOLDERS.items():
        joined_text = joined_text.replace(glyph, placeholder)
    code_points = np.frombuffer(joined_text.encode(*_CODEC), np.uint32)
    letters = folded_letters().take(code_points)
    symbols = symbol_table().take(code_points)
    is_homoglyph = _build_homoglyph_table()[0].take(code_points) > 0
    is_word_char = (letters > 0) | is_homoglyph
    folded = np.where(is_homoglyph, code_points, letters)
    is_repeat = is_word_char & (folded == np.roll(folded, 1))
    gap_starts, gap_ends, gap_costs, is_spaced_out = _find_separator_gaps(
        code_points, is_word_char
    )

    is_candidate = is_homoglyph | is_repeat
    is_candidate[gap_starts] = True
    starts = np.flatnonzero(is_candidate)
    ends = starts + 1
    is_gap = ~is_word_char[starts]
    glyph_idx = np.flatnonzero(is_homoglyph[starts])
    ends[is_gap] = gap_ends

    edges = np.zeros((len(starts), 4), np.uint8)
    costs = np.zeros((len(starts), 4), np.float32)
    edges[:, _PLAIN], edges[:, _OMITTED] = symbols[starts], NOTHING
    edges[glyph_idx, _FIRST_LETTER:] = _build_homoglyph_table()[
        :, code_points[is_homoglyph]
    ].T
    costs[:, _OMITTED] = np.where(is_repeat[starts - 1], REPEAT_COST, DOUBLING_COST)
    costs[is_gap, _PLAIN], costs[is_gap, _OMITTED] = (-gap_costs).clip(
        0
    ), gap_costs.clip(0)
    costs[glyph_idx, :_FIRST_LETTER] += _compute_literal_costs(
        code_points, is_homoglyph, (letters > 0) | is_spaced_out
    )[:, None]
    costs[:, _FIRST_LETTER:] = HOMOGLYPH_COST
    has_edge = edges > 0
    has_edge[:, _PLAIN], has_edge[:, _OMITTED] = True, is_gap | is_repeat[starts]

    tail_idx = ends + np.arange(CONTEXT_LENGTH)[:, None]
    tails = np.where(
        tail_idx < np.append(starts, len(code_points))[1:],
        symbols.take(tail_idx, mode="clip"),
        NOTHING,
    )
    quantized_costs = np.where(has_edge, np.int16(costs * UNITS_PER_NAT), NO_EDGE)
    return TextLattice(
        code_points,
        starts,
        ends,
        Lattice(edges, quantized_costs, encode_contexts(symbols, starts), tails),
    )


def _find_separator_gaps(
    code_points: np.ndarray, is_word_char: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return starts, ends and costs of separator runs between word characters, and a mask of spaced-out characters."""
    starts, ends = _find_runs(_build_character_mask(SEPARATORS).take(code_points))
    is_gap = is_word_char[starts - 1] & is_word_char[ends]
    starts, ends = starts[is_gap], ends[is_gap]
    is_single = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    between_singles = is_single[starts - 1] & is_single[ends]
    is_spaced_out = np.zeros_like(is_single)
    is_spaced_out[starts[between_singles] - 1] = is_spaced_out[
        ends[between_singles]
    ] = True
    space_counts = np.cumsum(
        _build_character_mask(SPACES).take(code_points), dtype=np.int32
    )
    costs = np.select(
        [between_singles, space_counts[ends] > space_counts[starts - 1]],
        [SPACED_OUT_COST, SPLIT_COST],
        JOINER_COST,
    )
    return starts, ends, costs, is_spaced_out


def _compute_literal_costs(
    code_points: np.ndarray, is_homoglyph: np.ndarray, is_wordlike: np.ndarray
) -> np.ndarray:
    """Return the cost of leaving each homoglyph as is, based on whether its run adjoins a letter or is spaced out."""
    starts, ends = _find_runs(is_homoglyph)
    in_word = np.repeat(
        is_wordlike[starts - 1] | is_wordlike[starts] | is_wordlike[ends], ends - starts
    )
    return np.where(
        in_word & ~_build_character_mask(_PUNCTUATION)[code_points[is_homoglyph]],
        LITERAL_SYMBOL_COST,
        COMMON_LITERAL_SYMBOL_COST,
    )


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    transitions = np.flatnonzero(mask != np.roll(mask, 1))
    return transitions[::2], transitions[1::2]


@cache
def _build_character_mask(characters: str) -> np.ndarray:
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[list(map(ord, characters))] = True
    return mask


@cache
def _build_homoglyph_table() -> np.ndarray:
    """Build a lookup table from code point to the symbols of its first and second candidate letters (0 if none)."""
    table = np.zeros((2, sys.maxunicode + 1), np.uint8)
    for glyph, letters in HOMOGLYPHS.items():
        table[: len(letters), ord(_PLACEHOLDERS.get(glyph, glyph))] = symbol_table()[
            list(map(ord, letters))
        ]
    return table

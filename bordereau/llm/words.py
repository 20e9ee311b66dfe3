"""Word tokenization for batches of UTF-8 texts. Words are deduplicated so that later steps process each only once."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from bordereau.llm.ragged import RaggedArray


class Spans(NamedTuple):
    """Start and end offsets of the words in a batch's values, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TokenizedTexts(NamedTuple):
    """The distinct words of a batch (``vocabulary``), and each text as a row of vocabulary indices (``uses``)."""

    vocabulary: RaggedArray
    uses: RaggedArray


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (0x20 and 0x09 to 0x0D)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def find_spans(
    texts: RaggedArray, mask: np.ndarray, breaks: np.ndarray | None = None
) -> Spans:
    """Find the maximal runs where ``mask`` is true. Runs also end at text boundaries and before any of ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.offsets] = False
    if breaks is not None:
        continues_run[breaks] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def split_runs(
    texts: RaggedArray, mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[TokenizedTexts, Spans]:
    spans = find_spans(texts, mask, breaks)
    vocabulary, word_ids = RaggedArray.of_lengths(
        texts.values[mask], spans.ends - spans.starts
    ).distinct()
    return TokenizedTexts(vocabulary, RaggedArray(word_ids, spans.offsets)), spans


def split_on_whitespace(texts: RaggedArray) -> tuple[TokenizedTexts, Spans]:
    return split_runs(texts, non_whitespace_mask(texts.values))


def decode_code_points(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Decode the texts into rows of code points, and return them with the byte offset of each code point."""
    byte_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return (
        RaggedArray(code_points, np.searchsorted(byte_offsets, texts.offsets)),
        byte_offsets,
    )


def casefold_letter(character: str) -> str:
    """Lowercase a letter or combining mark; return the empty string for any other character."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""


@cache
def folded_letters() -> np.ndarray:
    """Return a lookup table of ``casefold_letter`` for every code point, with 0 for the empty string."""
    return np.fromiter(
        (
            ord(casefold_letter(chr(point)) or "\0")
            for point in range(sys.maxunicode + 1)
        ),
        np.uint32,
    )


def extract_letter_words(texts: RaggedArray) -> TokenizedTexts:
    """Tokenize each text into runs of letters, represented as lowercase code points."""
    chunks, _ = split_on_whitespace(texts)
    code_points, _ = decode_code_points(chunks.vocabulary)
    casefolded = folded_letters()[code_points.values]
    words, _ = split_runs(code_points.holding(casefolded), casefolded > 0)
    return TokenizedTexts(words.vocabulary, words.uses.spell_out(chunks.uses))

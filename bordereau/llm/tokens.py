"""Text encoding with the tokenizers library, caching token ids per word when that gives identical results."""

import json
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

from bordereau.llm.bpe_rules import byte_alphabet
from bordereau.llm.ragged import RaggedArray
from bordereau.llm.words import non_whitespace_mask, split_runs

# Per-worker cache limit, at about 150 bytes per word. Frequent words appear early, so eviction keeps the older half.
REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40

# Normalizers and pre-tokenizers of a lowercasing word tokenizer. None of them depends on context across whitespace, or
# between an ASCII letter and a following period or comma.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For words made of these letters, the steps above reduce to lowercasing and byte-level encoding.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class TextEncoder:
    """Encodes texts using a JSON tokenizer definition, without truncation, padding or adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _encodes_words_independently(json.loads(definition))
        self._merge_word = self.tokenizer.model.tokenize
        self._alphabet = "".join(byte_alphabet())
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: RaggedArray, end_id: int) -> RaggedArray:
        """Return the token ids of each text followed by ``end_id``, as unsigned 32-bit integers."""
        if self.by_word:
            (words, word_indices), _ = split_runs(
                texts,
                non_whitespace_mask(texts.values),
                _find_punctuation_after_letters(texts.values),
            )
            ids = RaggedArray.of_bytes(
                self._encode_words(words.to_byte_strings()), np.uint32
            ).spell_out(word_indices)
        else:
            ids = RaggedArray.of_bytes(
                [self._encode_text(text) for text in texts.to_byte_strings()], np.uint32
            )
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        return [
            cached_ids or self._learn(word)
            for word, cached_ids in zip(words, map(self._known.get, words))
        ]

    def _learn(self, word: bytes) -> bytes:
        if _PLAIN_WORD.fullmatch(text := word.decode()):
            byte_level_word, _ = charmap_decode(
                text.lower().encode(), "strict", self._alphabet
            )
            ids = _pack_ids([token.id for token in self._merge_word(byte_level_word)])
        else:
            ids = self._encode_text(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self._known[word] = ids
        return ids

    def _encode_text(self, text: bytes) -> bytes:
        return _pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return this worker's cached encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _encodes_words_independently(parts: dict) -> bool:
    return (
        (parts["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (parts["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not parts["model"].get("dropout")
        and all(
            _is_word_internal_token(token["content"]) and not token["normalized"]
            for token in parts["added_tokens"]
        )
    )


def _is_word_internal_token(content: str) -> bool:
    return not content.isalpha() and not any(
        character.isspace() or character in ".," for character in content
    )


def _find_punctuation_after_letters(content: np.ndarray) -> np.ndarray:
    punctuation_indices = (
        np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(","))) + 1
    )
    return punctuation_indices[
        (content[punctuation_indices - 1] | 0x20) - np.uint8(ord("a")) < 26
    ]

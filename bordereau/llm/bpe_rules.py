"""Pre-tokenization and merge rules for a byte-level BPE tokenizer."""

import heapq
import json
import re
import sys
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from bordereau.llm.ragged import RaggedArray
from bordereau.llm.words import TokenizedTexts, decode_code_points

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max
# Multi-pass merging is quadratic in word length, so longer words use a heap instead.
_LONG_WORD_BYTES = 128


class BpeRules:
    """BPE rules parsed from a ``tokenizers`` JSON definition. Truncation and padding settings are ignored."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_type(config)
        vocab = config["model"]["vocab"]
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.classes = _character_classes()

        alphabet = byte_alphabet()
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {id_: token for token, id_ in self.added.items()}
        id_to_bytes |= {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if id_ not in id_to_bytes
        }
        self.spellings = RaggedArray.of_bytes(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.products = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self.rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        token_to_rank = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            token_to_rank.get(part, -1) >= rank
            for rank, pair in enumerate(merges)
            for part in pair
        ):
            raise ValueError(
                "every merge must rank after the merges that make its parts"
            )
        sorted_pairs = sorted(self.rank_of)
        self._pairs = np.array([*sorted_pairs, np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(self.rank_of.get, sorted_pairs), _NO_MERGE], np.int32
        )

    def split(self, texts: RaggedArray) -> TokenizedTexts:
        """Pre-tokenize each text into words. An added token is always a single word, and no other word overlaps it."""
        code_points, byte_offsets = decode_code_points(texts)
        added_spans = np.searchsorted(byte_offsets, self._added_spans(texts))
        is_boundary = np.zeros(len(code_points.values) + 3, bool)
        is_boundary[code_points.offsets] = is_boundary[added_spans] = True
        is_start = self._word_starts(code_points.values, is_boundary)
        for start, stop in added_spans.tolist():
            is_start[start + 1 : stop] = False
        starts = byte_offsets[is_start]
        vocabulary, word_ids = RaggedArray(
            texts.values, np.append(starts, len(texts.values))
        ).distinct()
        return TokenizedTexts(
            vocabulary, RaggedArray(word_ids, np.searchsorted(starts, texts.offsets))
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Return the token IDs of each word by applying the merges in rank order."""
        is_long = words.lengths > _LONG_WORD_BYTES
        symbols = words.holding(self.byte_ids[words.values])
        short_ids = self._merge_in_passes(symbols.take(np.flatnonzero(~is_long)))
        long_ids = [
            self._merge_by_heap(word)
            for word in symbols.take(np.flatnonzero(is_long)).to_lists().to_pylist()
        ]
        return interleave(
            ~is_long,
            short_ids,
            RaggedArray.of_bytes(
                [np.int32(ids).tobytes() for ids in long_ids], np.int32
            ),
        )

    def _added_spans(self, texts: RaggedArray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or b"(?!)"
        )
        buffer = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(buffer, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of where the byte-level split regex starts a match, computed from adjacent characters."""
        size = len(code_points)
        classes = self.classes[code_points]
        is_start = np.zeros(size + 3, bool)
        transitions = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_start[transitions] = True
        # Split off the last character of a whitespace run. If it is a plain space, it prefixes the next word.
        after_space = transitions[
            (classes[transitions - 1] == _SPACE) & ~is_boundary[transitions]
        ]
        is_start[after_space - 1] = True
        is_start[after_space] = code_points[after_space - 1] != ord(" ")
        is_start |= is_boundary
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:size])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        return is_start[:size]

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each symbol at ``idx`` with the next symbol in its word, or ``_NO_MERGE``."""
        next_idx = (idx + 1).clip(max=len(symbols) - 1)
        pairs = symbols[idx].astype(np.int64) << 32 | symbols[next_idx]
        pair_idx = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_idx] == pairs)
            & (word_ids[idx] == word_ids[next_idx])
            & (next_idx > idx)
        )
        return np.where(can_merge, self._pair_ranks[pair_idx], _NO_MERGE)

    def _merge_in_passes(self, words: RaggedArray) -> RaggedArray:
        """Apply merges in vectorized passes. Each pass merges all occurrences of every word's lowest-rank pair."""
        symbols, word_ids = words.values, words.owners()
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        done_word_ids = [word_ids[:0]]
        done_symbols = [symbols[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            active = min_ranks != _NO_MERGE
            done_word_ids.append(word_ids[~active])
            done_symbols.append(symbols[~active])
            idx = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            idx = idx[
                (
                    idx
                    - np.maximum.accumulate(
                        np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
                    )
                )
                % 2
                == 0
            ]
            symbols[idx] = self.products[ranks[idx]]
            stale = np.zeros(len(symbols), bool)
            stale[idx] = stale[idx - 1] = True
            active[idx + 1] = False
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            idx = np.flatnonzero(stale[active])
            ranks[idx] = self._ranks_at(symbols, word_ids, idx)
        word_ids = np.concatenate(done_word_ids)
        token_ids = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return RaggedArray.of_lengths(
            token_ids, np.bincount(word_ids, minlength=len(words))
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        size, tombstone = len(symbols), -1
        symbols, prev_idx, next_idx = (
            [*symbols, tombstone],
            list(range(-1, size)),
            list(range(1, size + 1)),
        )

        def get_rank(idx: int) -> int | None:
            return self.rank_of.get(symbols[idx] << 32 | symbols[next_idx[idx]])

        heap = [
            (rank, idx) for idx in range(size) if (rank := get_rank(idx)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, idx = heapq.heappop(heap)
            if get_rank(idx) != rank:
                continue
            symbols[idx], symbols[next_idx[idx]] = int(self.products[rank]), tombstone
            next_idx[idx] = next_idx[next_idx[idx]]
            prev_idx[next_idx[idx]] = idx
            for changed_idx in (prev_idx[idx], idx):
                if changed_idx >= 0 and (rank := get_rank(changed_idx)) is not None:
                    heapq.heappush(heap, (rank, changed_idx))
        return [symbol for symbol in symbols if symbol != tombstone]


def interleave(
    mask: np.ndarray, true_rows: RaggedArray, false_rows: RaggedArray
) -> RaggedArray:
    """Recombine rows computed separately for the true and false positions of ``mask``, in their original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_rows) + np.cumsum(~mask)) - 1
    return (true_rows + false_rows).take(indices)


def _validate_tokenizer_type(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a code point from U+0100 upward."""
    fallback_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(fallback_points))
        for byte in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the ``tokenizers`` library's Unicode version, which may differ from Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), np.uint32)] = class_id
    return classes

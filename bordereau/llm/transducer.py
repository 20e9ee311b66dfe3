"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a file that tasks memory-map.

Each id is emitted on the earliest arc where it is common to all words that follow that arc. A state's remaining output
is then independent of the path that reached it, so words share suffixes as well as prefixes.

File layout (little-endian): the root state, the number of arcs and the number of ids (int64 each); the sorted arc
keys, ``state * 257 + label`` (int64); the arcs' output offsets (int64); their targets and the output ids (int32).
"""

from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from bordereau.llm.ragged import RaggedArray, lengths_to_offsets

_END_OF_WORD = 256
_NUM_LABELS = 257


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile ``(word, token ids)`` entries into a serialised transducer. Words must be unique."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            branch = list(group)
            common_ids = (
                commonprefix([ids for _, ids in branch])
                if len(branch) > 1
                else branch[0][1]
            )
            target = build_state(branch, depth + 1, len(common_ids)) if label else 0
            arcs.append(
                (label[0] if label else _END_OF_WORD, target, common_ids[num_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(sorted((word, tuple(ids)) for word, ids in entries), 0, 0)
    keys = np.fromiter(
        (
            state * _NUM_LABELS + label
            for arcs, state in states.items()
            for label, _, _ in arcs
        ),
        "<i8",
    )
    targets = np.fromiter((target for arcs in states for _, target, _ in arcs), "<i4")
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets(np.fromiter(map(len, outputs), np.int64)).astype("<i8")
    ids = np.fromiter(chain.from_iterable(outputs), "<i4")
    header = np.array([root, len(keys), len(ids)], "<i8")
    return b"".join(part.tobytes() for part in (header, keys, offsets, targets, ids))


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        self.root, num_arcs, _ = buffer[:24].view("<i8").tolist()
        _, keys, offsets, targets, ids = np.split(
            buffer, np.cumsum([24, 8 * num_arcs, 8 * (num_arcs + 1), 4 * num_arcs])
        )
        self.keys = keys.view("<i8")
        self.targets = targets.view("<i4")
        self.outputs = RaggedArray(ids.view("<i4"), offsets.view("<i8"))

    def translate(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return a mask of the in-vocabulary words, and their token ids. All words advance one arc per iteration."""
        labels = np.insert(
            words.values.astype(np.int64), words.offsets[1:], _END_OF_WORD
        )
        paths = RaggedArray.of_lengths(
            np.zeros(len(labels), np.int64), words.lengths + 1
        )
        found = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = paths.offsets[active]
        states = np.full(len(active), self.root, np.int64)
        while len(active):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, lookup_keys).clip(max=len(self.keys) - 1)
            paths.values[positions] = arcs
            matched = self.keys[arcs] == lookup_keys
            at_end = labels[positions] == _END_OF_WORD
            found[active[matched & at_end]] = True
            pending = matched & ~at_end
            active = active[pending]
            positions = positions[pending] + 1
            states = self.targets[arcs[pending]].astype(np.int64)
        return found, self.outputs.spell_out(paths.take(np.flatnonzero(found)))

"""A Merkle subtree stored in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a path to the root touches few pages or cache lines regardless of their
size. Node addresses are computed arithmetically, so no pointers are stored.
"""

from __future__ import annotations

from binascii import hexlify
from dataclasses import dataclass
from hashlib import sha256

import numpy as np

from bordereau.llm.ragged import RaggedArray

DIGEST_BYTES = 32


def node_count(fanout: int, levels: int) -> int:
    return (fanout**levels - 1) // (fanout - 1)


def node_address(fanout: int, levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the array offsets of the nodes at ``depth`` and ``index`` in a complete tree with ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    bottom_levels = levels - levels // 2
    if depth < top_levels:
        return node_address(fanout, top_levels, depth, index)
    subtree, local_index = np.divmod(index, fanout ** (depth - top_levels))
    start = node_count(fanout, top_levels) + subtree * node_count(fanout, bottom_levels)
    return start + node_address(fanout, bottom_levels, depth - top_levels, local_index)


@dataclass(frozen=True)
class Subtree:
    """A Merkle subtree with one digest per row of ``nodes``. Level 0 holds the leaves; unused slots stay zero."""

    fanout: int
    height: int
    leaves: int
    nodes: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray, fanout: int, height: int) -> Subtree:
        """Build ``height`` levels above ``leaves``. A parent is the SHA-256 of its children's joined hex digests."""
        tree = cls(
            fanout,
            height,
            len(leaves),
            np.zeros((node_count(fanout, height + 1), DIGEST_BYTES), np.uint8),
        )
        tree.nodes[tree._level(0)] = leaves
        stride = 2 * DIGEST_BYTES * fanout
        for level in range(height):
            children = hexlify(tree.nodes[tree._level(level)].tobytes())
            parents = (
                sha256(children[start : start + stride]).digest()
                for start in range(0, len(children), stride)
            )
            tree.nodes[tree._level(level + 1)] = as_digests(b"".join(parents))
        return tree

    @property
    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def siblings(
        self, level: int, index: np.ndarray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Return the hex digests of the left siblings and of the right siblings of each given node at ``level``."""
        group = (index - index % self.fanout)[:, None] + np.arange(self.fanout)

        def concat_digests(mask: np.ndarray) -> RaggedArray:
            hex_digests = hexlify(
                self.nodes[self._addresses(level, group[mask])].tobytes()
            )
            return RaggedArray.of_lengths(
                np.frombuffer(hex_digests, np.uint8),
                2 * DIGEST_BYTES * mask.sum(axis=1),
            )

        return concat_digests(group < index[:, None]), concat_digests(
            (group > index[:, None]) & (group < self._width(level))
        )

    def _width(self, level: int) -> int:
        return -(-self.leaves // self.fanout**level)

    def _level(self, level: int) -> np.ndarray:
        return self._addresses(level, np.arange(self._width(level)))

    def _addresses(self, level: int, index: np.ndarray) -> np.ndarray:
        return node_address(self.fanout, self.height + 1, self.height - level, index)


def as_digests(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)

"""Vectorised Viterbi decoding over the character lattice of a batch of texts.

A lattice is a sequence of choice points, each followed by unambiguous symbols. After three such symbols, or a word
boundary, all paths converge on the same model state, so the lattice can be split there into independent chains. These
chains are short and are decoded in lockstep, with all of them advancing one step per iteration.
"""

from typing import NamedTuple

import numpy as np

from bordereau.llm.batches import slice_bounds
from bordereau.llm.character_model import (
    BOUNDARY,
    NUM_CONTEXTS,
    NOTHING,
    CharacterModel,
)
from bordereau.llm.ragged import RaggedArray

NO_EDGE = -1
# Longer chains (e.g. in base64) are decoded in blocks of BLOCK_CHOICES, with OVERLAP_CHOICES of context on each side.
BLOCK_CHOICES = 192
OVERLAP_CHOICES = 32

_CHOICES_PER_BATCH = 2**15
_COST_BITS = 24


class Lattice(NamedTuple):
    """Per choice point: its edges' ``symbols`` and channel ``costs``, the model context if all preceding text is read
    literally, and the next three unambiguous symbols (``tails``). Edge 0 is the literal reading and wins ties.
    """

    symbols: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    tails: np.ndarray


def find_best_path(lattice: Lattice, model: CharacterModel) -> np.ndarray:
    """Return the edge taken at each choice point on the path that minimises channel cost plus model cost."""
    chain_ends = (
        np.flatnonzero(
            (lattice.tails[-1] != NOTHING) | (lattice.tails == BOUNDARY).any(axis=0)
        )
        + 1
    )
    chain_lengths = np.diff(chain_ends, prepend=0)
    block_counts = -(-chain_lengths // BLOCK_CHOICES)
    chains = RaggedArray.of_lengths(
        np.repeat(chain_ends - chain_lengths, block_counts), block_counts
    )
    core_starts = chains.values + BLOCK_CHOICES * chains.positions()
    starts = np.maximum(core_starts - OVERLAP_CHOICES, chains.values)
    lengths = (
        np.minimum(
            core_starts + BLOCK_CHOICES + OVERLAP_CHOICES,
            np.repeat(chain_ends, block_counts),
        )
        - starts
    )

    path = np.zeros(len(lattice.costs), np.int8)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start, batch_end in slice_bounds(
        lengths[longest_first], _CHOICES_PER_BATCH
    ):
        blocks = longest_first[batch_start:batch_end]
        for step, edges in enumerate(
            _decode_chains(lattice, model, starts[blocks], lengths[blocks])
        ):
            choices = starts[blocks[: len(edges)]] + step
            active_core_starts = core_starts[blocks[: len(edges)]]
            in_core = (choices >= active_core_starts) & (
                choices < active_core_starts + BLOCK_CHOICES
            )
            path[choices[in_core]] = edges[in_core]
    return path


def _decode_chains(
    lattice: Lattice, model: CharacterModel, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the best edge of each active chain at each step. Chains must be sorted by descending length."""
    chains = np.arange(len(starts))
    contexts = lattice.contexts[starts]
    costs = np.zeros(len(starts), np.int32)
    max_edges = lattice.costs.shape[1]
    backpointers = []
    for step in range(lengths[0]):
        choices = starts.take(chains) + step
        parents, edges = np.divmod(
            np.flatnonzero(lattice.costs.take(choices, axis=0) != NO_EDGE), max_edges
        )
        chains = chains.take(parents)
        choices = choices.take(parents)
        contexts = contexts.take(parents)
        flat_edge_idx = choices * max_edges + edges
        costs = costs.take(parents) + lattice.costs.take(flat_edge_idx)
        for symbols in (
            lattice.symbols.take(flat_edge_idx),
            *lattice.tails.take(choices, axis=1),
        ):
            contexts, model_costs = model.advance(contexts, symbols)
            costs += model_costs

        # When a chain ends, keep only its lowest-cost path, regardless of state.
        num_active_chains = np.count_nonzero(lengths > step + 1)
        states = chains * NUM_CONTEXTS + contexts * (chains < num_active_chains)
        order = np.argsort(states << _COST_BITS | costs, kind="stable")
        survivors = order[np.diff(states.take(order), prepend=-1) != 0]
        active_paths = survivors[
            : np.searchsorted(chains.take(survivors), num_active_chains)
        ]
        backpointers.append(
            (
                np.int32(parents.take(survivors)),
                np.int8(edges.take(survivors)),
                len(active_paths),
            )
        )
        chains = chains.take(active_paths)
        contexts = contexts.take(active_paths)
        costs = costs.take(active_paths)

    reversed_edges = []
    best_paths = np.zeros(0, np.int32)
    for parents, edges, active_paths in reversed(backpointers):
        best_paths = np.concatenate((best_paths, np.arange(active_paths, len(edges))))
        reversed_edges.append(edges.take(best_paths))
        best_paths = parents.take(best_paths)
    return reversed_edges[::-1]

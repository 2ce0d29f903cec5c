"""Minimal acyclic finite-state acceptors and a transducer-based search for string pairs at edit distance 1.

An acceptor has one initial state per group of strings. Operations are vectorized over all states in a layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vitrine.llm.frames import binary_array, sizes_to_offsets, concat_ranges, run_starts
from vitrine.llm.texts import first_occurrence_mask, repeat_indices

# END terminates every string and leads to the single FINAL state. Character labels are greater than END.
END = FINAL = 0
BEFORE_EDIT, AFTER_EDIT = 0, 1


class Acceptor(NamedTuple):
    """A deterministic acceptor with arcs sorted by source state and label."""

    first_arcs: np.ndarray
    """The offset of each state's first arc, followed by the total arc count."""
    keys: np.ndarray
    """Packed arc keys: the source state in the upper 32 bits and the label in the lower 32 bits."""
    targets: np.ndarray
    skips: np.ndarray
    """The number of strings accepted via earlier arcs of the same state. Their sum along a path is the string's rank."""
    initial: np.ndarray
    """The initial state of each group."""


def minimal_acceptor(groups: np.ndarray, strings: np.ndarray) -> Acceptor:
    """Build the minimal acceptor for distinct ``strings``, given as label rows terminated and padded with :data:`END`.

    Rows must be sorted within each run of ``groups``. The trie is minimized bottom-up by merging nodes that have the
    same height and identical outgoing arcs (Revuz, 1992).
    """
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[:, 0], differs[1:, 1:] = run_starts(groups), strings[1:] != strings[:-1]
    remaining = (
        (strings != END).sum(axis=1) + 1 - np.arange(differs.shape[1])[:, None]
    ).astype(np.int32)
    is_new_node = np.logical_or.accumulate(differs, axis=1).T & (remaining >= 0)
    nodes = np.cumsum(is_new_node).reshape(is_new_node.shape) - 1
    depths, rows = np.nonzero(is_new_node)
    heights = np.zeros(len(rows), np.int32)
    np.maximum.at(heights, nodes[remaining > 0], remaining[remaining > 0])

    # Each non-root node has exactly one incoming arc, so ordering arcs by target already gives the required sort order.
    children = np.flatnonzero(depths)
    parents = nodes[depths[children] - 1, rows[children]]
    labels = strings[rows[children], depths[children] - 1]
    states = np.full(len(rows), FINAL)
    num_states = 1
    arcs_by_height = []
    for height in range(1, heights.max() + 1):
        arcs = np.flatnonzero(heights[parents] == height)
        level_nodes, degrees = np.unique(parents[arcs], return_counts=True)
        signatures = binary_array(states[children[arcs]] << 32 | labels[arcs], degrees)
        classes = signatures.dictionary_encode().indices.to_numpy()
        states[level_nodes] = num_states + classes
        num_states += classes.max() + 1
        arcs_by_height.append(arcs[np.repeat(first_occurrence_mask(classes), degrees)])
    arcs = np.concatenate(arcs_by_height)
    return Acceptor(
        first_arcs=sizes_to_offsets(np.bincount(states[parents[arcs]])),
        keys=states[parents[arcs]] << 32 | labels[arcs],
        targets=states[children[arcs]],
        skips=rows[children[arcs]] - rows[parents[arcs]],
        initial=states[depths == 0],
    )


# A move function takes the transducer's input labels and the output acceptor's states. For each valid transition, it
# returns the label index, the output acceptor's next state, and the number of strings skipped.
Moves = tuple[np.ndarray, np.ndarray, np.ndarray]


def _copy(acceptor: Acceptor, labels: np.ndarray, states: np.ndarray) -> Moves:
    search_keys = states << 32 | labels
    arcs = np.searchsorted(acceptor.keys[:-1], search_keys)
    matched = np.flatnonzero(acceptor.keys[arcs] == search_keys)
    return matched, acceptor.targets[arcs[matched]], acceptor.skips[arcs[matched]]


def _replace_by_greater(
    acceptor: Acceptor, labels: np.ndarray, states: np.ndarray
) -> Moves:
    first_greater = np.searchsorted(acceptor.keys, states << 32 | labels, "right")
    counts = (acceptor.first_arcs[states + 1] - first_greater) * (labels != END)
    arcs = concat_ranges(first_greater, counts)
    return repeat_indices(counts), acceptor.targets[arcs], acceptor.skips[arcs]


def _delete(acceptor: Acceptor, labels: np.ndarray, states: np.ndarray) -> Moves:
    matched = np.flatnonzero(labels != END)
    return matched, states[matched], np.zeros_like(matched)


# The transducer's arcs. Insertions and substitutions with a smaller label are omitted: they only yield mirrored pairs.
ONE_EDIT = (
    (BEFORE_EDIT, _copy, BEFORE_EDIT),
    (BEFORE_EDIT, _replace_by_greater, AFTER_EDIT),
    (BEFORE_EDIT, _delete, AFTER_EDIT),
    (AFTER_EDIT, _copy, AFTER_EDIT),
)


class Layer(NamedTuple):
    """The arcs of a composition that consume the n-th label. State IDs are local to each layer."""

    sources: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    """Two skip counts per arc: one for the input acceptor and one for the output acceptor."""
    accepts: np.ndarray


def compose(acceptor: Acceptor) -> Iterator[Layer]:
    """Compose acceptor, :data:`ONE_EDIT` and acceptor, yielding the layers reachable from each group's initial state."""
    in_states = acceptor.initial
    out_states = acceptor.initial
    edit_states = np.full(len(acceptor.initial), BEFORE_EDIT)
    while len(in_states):
        degrees = acceptor.first_arcs[in_states + 1] - acceptor.first_arcs[in_states]
        arc_sources = repeat_indices(degrees)
        arcs = concat_ranges(acceptor.first_arcs[in_states], degrees)
        transitions = []
        for from_state, move, to_state in ONE_EDIT:
            active = np.flatnonzero(edit_states[arc_sources] == from_state)
            matched, out_targets, skips = move(
                acceptor,
                acceptor.keys[arcs[active]] & 0xFFFFFFFF,
                out_states[arc_sources[active]],
            )
            in_arcs = arcs[active[matched]]
            triples = acceptor.targets[in_arcs] << 32 | out_targets << 1 | to_state
            transitions.append(
                (
                    arc_sources[active[matched]],
                    triples,
                    np.column_stack([acceptor.skips[in_arcs], skips]),
                )
            )
        sources, triples, skips = map(np.concatenate, zip(*transitions, strict=True))
        states, targets = np.unique(triples, return_inverse=True)
        yield Layer(
            sources, targets, skips, triples == FINAL << 32 | FINAL << 1 | AFTER_EDIT
        )
        in_states = states >> 32
        out_states = (states & 0xFFFFFFFF) >> 1
        edit_states = states & 1


def _trim_layers(layers: list[Layer]) -> list[Layer]:
    """Keep only the arcs on an accepting path, sorted by source state."""
    trimmed, live_states = [], np.zeros(0, np.int64)
    for layer in reversed(layers):
        live_arcs = np.flatnonzero(layer.accepts | np.isin(layer.targets, live_states))
        live_arcs = live_arcs[np.argsort(layer.sources[live_arcs])]
        trimmed.append(Layer(*(field[live_arcs] for field in layer)))
        live_states = trimmed[-1].sources
    return trimmed[::-1]


def one_edit_pairs(groups: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Return row index pairs of same-group strings at edit distance 1. The first is never shorter than the second."""
    group_starts = np.flatnonzero(run_starts(groups))
    states = np.arange(len(group_starts))
    ranks = np.column_stack([group_starts, group_starts])
    accepted = []
    for layer in _trim_layers(list(compose(minimal_acceptor(groups, strings)))):
        starts = np.searchsorted(layer.sources, states)
        degrees = np.searchsorted(layer.sources, states, "right") - starts
        arcs = concat_ranges(starts, degrees)
        states = layer.targets[arcs]
        ranks = np.repeat(ranks, degrees, axis=0) + layer.skips[arcs]
        accepted.append(ranks[layer.accepts[arcs]])
    # Deduplicate, because deleting any character in a run of identical characters yields the same pair.
    return np.unique(np.concatenate(accepted), axis=0)

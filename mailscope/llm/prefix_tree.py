"""Jaccard similarity join of two bounded collections of sets, using a prefix tree over one side.

All sets sort their elements in the same global order. Sets with a common prefix share a tree path,
so a probe set's overlap with that prefix is computed only once. At each node, a probe is pruned if
it could not reach the threshold even by fully matching the longest remaining suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from mailscope.llm import arrays


@dataclass
class Node:
    """A compressed prefix tree node, with pruning bounds for the sets in its subtree."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    children: dict[int, "Node"] = field(default_factory=dict)
    ending_here: list[int] = field(default_factory=list)


def build_tree(sets: list[np.ndarray], sizes: np.ndarray) -> Node:
    """Build a prefix tree from ``sets``, each sorted in ascending order.

    A set's size may also count elements that are unique to that set.
    """
    root = Node(np.zeros(0, np.int64), 0, int(sizes.max(initial=0)))
    for set_id, (suffix, size) in enumerate(zip(sets, sizes.tolist())):
        node = root
        while True:
            prefix_length = _common_prefix_length(node.edge, suffix)
            if prefix_length < len(node.edge):
                _split(node, prefix_length)
            suffix = suffix[prefix_length:]
            node.longest_rest = max(node.longest_rest, len(suffix))
            node.smallest_size = min(node.smallest_size, size)
            if not len(suffix):
                node.ending_here.append(set_id)
                break
            node = node.children.setdefault(int(suffix[0]), Node(suffix, 0, size))
    return root


def find_similar_sets(
    tree: Node,
    sizes: np.ndarray,
    probes: list[np.ndarray],
    probe_sizes: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set_id, probe_ids)`` for each set in the tree with at least one matching probe.

    A probe matches if its Jaccard similarity to the set is at least ``threshold_pct`` percent.
    """
    index = _InvertedIndex(probes)

    def meets_threshold(
        overlap: np.ndarray, probe_ids: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + threshold_pct) * overlap >= threshold_pct * (
            probe_sizes[probe_ids] + size
        )

    stack = [(tree, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, probe_ids, overlap = stack.pop()
        if len(node.edge):
            overlap = overlap + index.count_in(node.edge)[probe_ids]
            max_remaining = np.minimum(
                index.count_after(node.edge[-1], probe_ids), node.longest_rest
            )
            is_candidate = meets_threshold(
                overlap + max_remaining, probe_ids, node.smallest_size
            )
            probe_ids, overlap = probe_ids[is_candidate], overlap[is_candidate]
        if len(probe_ids):
            for set_id in node.ending_here:
                if len(
                    matches := probe_ids[
                        meets_threshold(overlap, probe_ids, sizes[set_id])
                    ]
                ):
                    yield set_id, matches
            stack += [(child, probe_ids, overlap) for child in node.children.values()]


class _InvertedIndex:
    """Maps elements to probe sets, so an edge's overlap is computed for all probes at once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._offsets = arrays.lengths_to_offsets([len(elements) for elements in sets])
        flat_elements = np.concatenate(sets)
        set_ids = arrays.offsets_to_row_indices(self._offsets)
        order = flat_elements.argsort(kind="stable")
        self._elements = flat_elements[order]
        self._owners = set_ids[order]
        self._by_owner = set_ids * len(flat_elements)
        self._by_owner[order] += np.arange(len(flat_elements))

    def count_in(self, elements: np.ndarray) -> np.ndarray:
        """Count how many of ``elements`` each set contains."""
        starts = self._elements.searchsorted(elements)
        postings = arrays.concat_ranges(
            starts, self._elements.searchsorted(elements, "right") - starts
        )
        return np.bincount(self._owners[postings], minlength=len(self._offsets) - 1)

    def count_after(self, element: int, set_ids: np.ndarray) -> np.ndarray:
        """Count the elements greater than ``element`` in each of the given sets."""
        search_keys = set_ids * len(self._elements) + self._elements.searchsorted(
            element, "right"
        )
        return self._offsets[set_ids + 1] - self._by_owner.searchsorted(search_keys)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _split(node: Node, prefix_length: int) -> None:
    """Split the node's edge after ``prefix_length`` elements, moving the suffix to a new child."""
    suffix = node.edge[prefix_length:]
    child = Node(
        suffix, node.longest_rest, node.smallest_size, node.children, node.ending_here
    )
    node.edge, node.children, node.ending_here = (
        node.edge[:prefix_length],
        {int(suffix[0]): child},
        [],
    )
    node.longest_rest += len(suffix)

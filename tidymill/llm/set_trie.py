"""Trie-based set similarity join within a single block.

All sets use the same element ordering, so sets with a common prefix share a path. The trie is traversed
once per batch of probe sets. Each probe's overlap with a prefix is computed once and reused by all
descendants, and a probe is pruned when the upper bound on its overlap cannot meet the similarity
threshold. Subtrees with no remaining probes are skipped.
"""

from dataclasses import dataclass, field

import numpy as np

_PROBES_PER_TRAVERSAL = 512
_ELEMENTS_PER_STEP = 512


@dataclass
class _Node:
    """A trie node covering sorted sets ``[first, stop)``, whose incoming edge spans path positions ``[start, end)``."""

    first: int
    stop: int
    start: int
    end: int = 0
    children: list["_Node"] = field(default_factory=list)


def merge_similar(
    paths: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the groups of sets with Jaccard similarity of at least ``min_percent`` and return each set's group label.

    Each path holds the elements a set might share with other sets, while ``sizes`` gives the full set sizes.
    Sets already in the same group are not compared, and a merged group takes the smallest label.
    """
    order = sorted(range(len(paths)), key=lambda i: paths[i].tobytes())
    lengths = np.array([len(paths[i]) for i in order])
    elements, element_ids = np.unique(
        np.concatenate([paths[i] for i in order]), return_inverse=True
    )
    paths, sizes, groups = (
        np.split(element_ids, np.cumsum(lengths)[:-1]),
        sizes[order].astype(np.int64),
        groups[order],
    )
    root = _build_trie(paths)

    def traverse(batch_start: int, batch_stop: int) -> None:
        """Probe the trie with sets ``[batch_start, batch_stop)``, comparing each with the sets that sort after it."""
        probe_bitmaps = np.zeros(
            (len(elements), (batch_stop - batch_start + 7) // 8), np.uint8
        )
        for bit, path in enumerate(paths[batch_start:batch_stop]):
            probe_bitmaps[path, bit // 8] |= 128 >> bit % 8

        stack = [
            (
                root,
                np.arange(batch_start, batch_stop),
                np.zeros(batch_stop - batch_start, np.int64),
            )
        ]
        while stack:
            node, probes, overlaps = stack.pop()
            subtree = slice(node.first, node.stop)
            max_length = lengths[subtree].max()
            min_size = sizes[subtree].min()
            group = groups[node.first]
            is_candidate = probes < node.stop - 1
            if (groups[subtree] == group).all():
                is_candidate &= groups[probes] != group
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]

            for depth in [*range(node.start, node.end, _ELEMENTS_PER_STEP), node.end]:
                max_overlaps = np.minimum(
                    overlaps + max_length - depth, lengths[probes]
                )
                is_candidate = (100 + min_percent) * max_overlaps >= min_percent * (
                    sizes[probes] + min_size
                )
                probes, overlaps = probes[is_candidate], overlaps[is_candidate]
                if not len(probes) or depth == node.end:
                    break
                edge = paths[node.first][
                    depth : min(depth + _ELEMENTS_PER_STEP, node.end)
                ]
                overlaps += np.unpackbits(probe_bitmaps[edge], axis=1).sum(
                    axis=0, dtype=np.int16
                )[probes - batch_start]

            if len(probes) and node.children:
                stack.extend((child, probes, overlaps) for child in node.children)
            elif len(probes):
                # No elements remain at a leaf, so the upper bound equals the exact overlap.
                matched_groups = np.append(groups[probes], group)
                groups[np.isin(groups, matched_groups)] = matched_groups.min()

    for batch_start in range(0, len(paths), _PROBES_PER_TRAVERSAL):
        traverse(batch_start, min(batch_start + _PROBES_PER_TRAVERSAL, len(paths)))
    return groups[np.argsort(order)]


def _build_trie(paths: list[np.ndarray]) -> _Node:
    """Build a path-compressed trie (radix tree) from sorted paths, with one leaf per path."""
    prefix_lengths = np.array(
        [_common_prefix_length(a, b) for a, b in zip(paths, paths[1:])], np.int64
    )
    root = _Node(0, len(paths), 0)
    stack = [root]
    while stack:
        node = stack.pop()
        node_prefix_lengths = prefix_lengths[node.first : node.stop - 1]
        if not len(node_prefix_lengths):
            node.end = len(paths[node.first])
            continue
        node.end = int(node_prefix_lengths.min())
        bounds = [
            node.first,
            *(
                np.flatnonzero(node_prefix_lengths == node.end) + node.first + 1
            ).tolist(),
            node.stop,
        ]
        node.children = [
            _Node(first, stop, node.end) for first, stop in zip(bounds, bounds[1:])
        ]
        stack.extend(node.children)
    return root


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())

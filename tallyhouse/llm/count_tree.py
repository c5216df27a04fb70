"""An R-tree over the count vectors of sets (Zhang et al., ICDE 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of two vectors' element-wise minima is an upper bound on the sets' overlap. Using a bounding box's
upper corner in place of one vector gives a bound for every set in that box.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.words import group_offsets, lookup_sorted

FAN_OUT = 8
MIN_GROUPS = 16


class CountTree:
    """A packed R-tree of the given sets, each a sorted array of distinct token hashes."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(tokens) for tokens in sets])
        # With about one token per bucket, the overlap bound for unrelated sets is half their size.
        n_buckets = max(int(self._sizes.mean()), MIN_GROUPS)
        points = np.stack(
            [np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in sets]
        )
        self._points = points.astype(np.min_scalar_type(points.max()))

        # Similar sets have similar sizes and usually the same minimum token, so this sort order
        # packs them into the same bounding box.
        size_class = np.floor(4 * np.log2(self._sizes))
        self._order = np.lexsort(([tokens[0] for tokens in sets], size_class))
        sizes = self._sizes[self._order]
        self._levels = [(self._points[self._order], sizes, sizes)]
        while len(self._levels[-1][0]) > FAN_OUT:
            corners, min_sizes, max_sizes = self._levels[-1]
            child_offsets = np.arange(0, len(corners), FAN_OUT)
            self._levels.append(
                (
                    np.maximum.reduceat(corners, child_offsets),
                    np.minimum.reduceat(min_sizes, child_offsets),
                    np.maximum.reduceat(max_sizes, child_offsets),
                )
            )

    def search(self, probe: int, percent: int, mask: np.ndarray) -> np.ndarray:
        """Find the sets in ``mask`` whose Jaccard similarity to ``probe`` may reach ``percent``."""
        point = self._points[probe]
        size = self._sizes[probe]
        nodes = np.zeros(1, dtype=np.int64)
        for height in reversed(range(len(self._levels))):
            corners, min_sizes, max_sizes = self._levels[height]
            nodes = (FAN_OUT * nodes[:, None] + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if height == 0:
                nodes = nodes[mask[self._order[nodes]]]
            count_bound = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            max_overlap = np.minimum(count_bound, max_sizes[nodes])
            min_union = size + np.maximum(min_sizes[nodes] - max_overlap, 0)
            nodes = nodes[100 * max_overlap >= percent * min_union]
        return self._order[nodes]


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, percent: int
) -> np.ndarray:
    """Merge the clusters of similar sets under their minimum label and return the new labels.

    Sets that already share a label are skipped, so near-duplicates cost about one comparison each.
    """
    tree, labels = CountTree(sets), labels.copy()
    for probe, tokens in enumerate(sets):
        mask = labels != labels[probe]
        mask[:probe] = False
        for candidate in tree.search(probe, percent, mask) if mask.any() else ():
            if labels[candidate] != labels[probe] and _are_similar(
                tokens, sets[candidate], percent
            ):
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                labels[labels == max_label] = min_label
    return labels


def find_similar(
    sets: Sequence[np.ndarray], is_probe: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each probe with candidates, yield its index and the indices of similar non-probe sets."""
    tree = CountTree(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    for probe in np.flatnonzero(is_probe):
        tokens, candidates = sets[probe], tree.search(probe, percent, ~is_probe)
        if len(candidates):
            candidate_tokens = np.concatenate(
                [sets[candidate] for candidate in candidates]
            )
            is_shared = lookup_sorted(tokens, candidate_tokens) < len(tokens)
            overlap = np.add.reduceat(
                is_shared, group_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = len(tokens) + sizes[candidates] - overlap
            yield probe, candidates[100 * overlap >= percent * union]


def _are_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    overlap = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)

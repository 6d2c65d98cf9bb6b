"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance joins.

Adjacent codes in Gray order differ in few bits. Each node stores the bits common to its subtree
that no ancestor already stores. A search accumulates the Hamming distance to those bits as it
descends, and prunes a subtree once the distance exceeds the limit (Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce", EDBT 2015).
"""

from collections.abc import Iterator

import numpy as np

_FANOUT = 4
_VISIT_BATCH_SIZE = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index of ``codes`` in which matches must be equal on all bits in ``fixed_mask``."""

    def __init__(self, codes: np.ndarray, fixed_mask: np.uint64 = np.uint64(0)):
        self.codes = codes[np.lexsort((gray_rank(codes), codes & fixed_mask))]
        self._fixed = fixed_mask
        # Leaves first: each node's bit pattern and a mask of the shared bits no ancestor covers.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pattern = self.codes
        shared_mask = ~np.zeros_like(self.codes)
        while len(pattern) > 1:
            group_starts = np.arange(0, len(pattern), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(pattern & shared_mask, group_starts)
            parent_mask = shared_ones | np.bitwise_and.reduceat(
                ~pattern & shared_mask, group_starts
            )
            self._levels.append(
                (
                    pattern,
                    shared_mask & ~np.repeat(parent_mask, _FANOUT)[: len(pattern)],
                )
            )
            pattern, shared_mask = shared_ones, parent_mask

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs i < j whose ``codes`` are within ``max_distance`` bits."""
        root_visits = np.zeros((3, len(self.codes)), np.int64)
        root_visits[0] = np.arange(len(self.codes))
        stack = [(len(self._levels), root_visits)] if self._levels else []
        while stack:
            height, visits = stack.pop()
            if not height:
                yield visits[0], visits[1]
            elif visits.shape[1] > _VISIT_BATCH_SIZE:
                stack += [(height, half) for half in np.array_split(visits, 2, axis=1)]
            elif visits.size:
                stack.append(
                    (height - 1, self._descend(visits, height - 1, max_distance))
                )

    def clusters(self, max_distance: int) -> np.ndarray:
        """Map each code to the first code in its connected component of close pairs."""
        root = np.arange(len(self.codes))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := root[left] != root[right]).any():
                left = root[left[unmerged]]
                right = root[right[unmerged]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := root[root], root):
                    root = grandparent
        return self.codes[root]

    def _descend(
        self, visits: np.ndarray, height: int, max_distance: int
    ) -> np.ndarray:
        """Expand (query index, node, distance) visits to child nodes, pruning non-matches."""
        pattern, node_mask = self._levels[height]
        visits = np.repeat(visits, _FANOUT, axis=1)
        query_idx, node, distance = visits
        node *= _FANOUT
        node += np.arange(len(node)) % _FANOUT
        diff_bits = self.codes[query_idx] ^ pattern.take(node, mode="clip")
        diff_bits &= node_mask.take(node, mode="clip")
        distance += np.bitwise_count(diff_bits)
        has_later_code = (node < len(pattern)) & (
            (node + 1) * _FANOUT**height - 1 > query_idx
        )
        is_close = (distance <= max_distance) & (diff_bits & self._fixed == 0)
        return visits[:, has_later_code & is_close]

"""An R-tree over count vectors that prunes most pairs of sets without comparing their elements.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The sum of the
element-wise minimum of two vectors is an upper bound on the overlap of their sets. Using a bounding box's upper
corner gives a bound for every set in that box (Zhang et al., "An Efficient Framework for Exact Set Similarity
Search Using Tree Structure Indexes", 2017).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from staymatch.llm.kernels.text import Ragged

_FAN_OUT = 8
# Size budget for the count matrix. Within it, about one bucket per element of the largest set gives tight bounds.
_MAX_COUNTS = 1 << 22


class Box(NamedTuple):
    """An R-tree node. A leaf holds a single point."""

    members: np.ndarray
    upper_corner: np.ndarray
    smallest: int
    largest: int
    children: list["Box"]


def meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Return whether two sets with the given ``overlap`` and combined ``total_size`` meet a Jaccard ``threshold``."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


class CountTree:
    """An index over the ``indexed_rows`` of sorted hash ``sets``. Any row of ``sets`` can be used as a query."""

    def __init__(self, sets: Ragged, indexed_rows: np.ndarray, threshold: Fraction):
        self._sets = sets
        self._sizes = sets.sizes
        self._threshold = threshold
        num_sets = len(self._sizes)
        num_buckets = max(16, min(self._sizes.max(), _MAX_COUNTS // num_sets))
        flat_indices = (
            np.repeat(np.arange(num_sets) * num_buckets, self._sizes)
            + sets.values % num_buckets
        )
        self._points = (
            np.bincount(flat_indices, minlength=num_sets * num_buckets)
            .astype(np.int32)
            .reshape(num_sets, num_buckets)
        )
        self._root = self._pack(indexed_rows)

    def _pack(self, members: np.ndarray) -> Box:
        """Bulk-load top-down, partitioning points along their widest dimension. Set size counts as a dimension."""
        points = self._points[members]
        sizes = self._sizes[members]
        upper_corner, children = points.max(0), []
        if len(members) > 1:
            widths = upper_corner - points.min(0)
            sort_keys = (
                sizes if np.ptp(sizes) > widths.max() else points[:, widths.argmax()]
            )
            partitions = np.array_split(
                members[np.argsort(sort_keys, kind="stable")],
                min(_FAN_OUT, len(members)),
            )
            children = [self._pack(partition) for partition in partitions]
        return Box(members, upper_corner, sizes.min(), sizes.max(), children)

    def candidates(
        self, probes: np.ndarray, components: np.ndarray, box: Box | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of an indexed row and a later row in ``probes`` whose similarity bound meets the threshold.

        Pairs in the same component are skipped. The caller may merge ``components`` during iteration.
        """
        box = box or self._root
        probes, box_components = (
            probes[probes > box.members.min()],
            components[box.members],
        )
        if (box_components == box_components[0]).all():
            probes = probes[components[probes] != box_components[0]]
        if not len(probes):
            return
        max_overlap = np.minimum(
            np.minimum(self._points[probes], box.upper_corner).sum(1), box.largest
        )
        total_size = self._sizes[probes] + np.maximum(max_overlap, box.smallest)
        probes = probes[
            meets_jaccard_threshold(max_overlap, total_size, self._threshold)
        ]
        for child in box.children:
            yield from self.candidates(probes, components, child)
        if not box.children:
            yield from ((int(box.members[0]), probe) for probe in probes.tolist())

    def links(
        self, probes: np.ndarray, spanning: bool
    ) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """Verify candidate pairs and return ``(first, second, overlap)`` edges and a component ID for each row.

        With ``spanning``, matching rows are merged into one component and not compared again, so a cluster of
        near-duplicates costs about one comparison per member.
        """
        edges = []
        components = np.arange(len(self._sizes))
        for first, second in self.candidates(probes, components):
            if components[first] != components[second]:
                overlap = len(
                    np.intersect1d(
                        self._sets.row(first),
                        self._sets.row(second),
                        assume_unique=True,
                    )
                )
                if meets_jaccard_threshold(
                    overlap, self._sizes[first] + self._sizes[second], self._threshold
                ):
                    edges.append((first, second, overlap))
                    if spanning:
                        components[components == components[second]] = components[first]
        return edges, components

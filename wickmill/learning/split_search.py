"""Histogram-based split search over the sampled features, for one level of several trees at once.

A node's histogram holds the hessian and gradient sums per bin. Both are quantized and packed into
one integer, so a single pass accumulates both and the result does not depend on summation order.
Only the sibling with the smaller weight is built from its rows; the other is derived by histogram
subtraction from the parent. A split after an empty bin is equivalent to the previous split, so
only non-empty bins are scored.

Nodes are processed in small batches, and the histogram buffers are reused for the whole fit:
allocating fresh memory pages at every level would cost as much as computing the sums.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

MIN_CHILD_WEIGHT = 1.0
MIN_GAIN = 1e-6

_MAX_CELLS_PER_BATCH = 1 << 17


def compute_split_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the candidate split thresholds for a feature's values, in ascending order."""
    distinct = np.unique(values)
    if len(distinct) > max_bins:
        distinct = np.unique(
            np.sort(values)[np.arange(max_bins) * len(values) // max_bins]
        )
    return distinct[1:]


class BinnedFeatures:
    """Feature values mapped to histogram cells: ``feature index * per_feature + bin index``.

    A split is identified by a cell and sends that feature's higher cells to the right child. The
    sentinel split ``size`` sends nothing right and marks a leaf. Holdout rows are stored after the
    training rows.
    """

    def __init__(self, inputs: np.ndarray, holdout_inputs: np.ndarray, max_bins: int):
        bin_edges = [compute_split_thresholds(values, max_bins) for values in inputs.T]
        self.fitting_rows, self.features = inputs.shape
        self.per_feature = max(map(len, bin_edges)) + 1
        self.size = self.features * self.per_feature
        self.thresholds = np.full(self.size + 1, np.nan)
        self.cells = np.empty(
            (len(inputs) + len(holdout_inputs), self.features), np.intp
        )
        for feature, (edges, values) in enumerate(
            zip(bin_edges, np.vstack((inputs, holdout_inputs)).T)
        ):
            offset = feature * self.per_feature
            self.thresholds[offset : offset + len(edges)] = edges
            self.cells[:, feature] = offset + np.searchsorted(
                edges, values, side="right"
            )


class QuantizedGradients:
    """Hessians and gradients per model and row, quantized so that 32-bit sums are exact.

    ``packed`` holds the quantized hessian in its low 32 bits and the quantized gradient in its high
    32 bits. ``units`` holds the two quantization scales for each model.
    """

    def __init__(self, hessian: np.ndarray, gradient: np.ndarray):
        values = np.array([hessian, gradient])
        _, exponent = np.frexp(np.abs(values).sum(axis=-1))
        self.units = np.ldexp(np.float32(1), exponent - 23)
        low, high = np.rint(values / self.units[..., None]).astype(np.int64)
        self.packed = (high << 32) + low


def unpack_gradient_sums(packed_sums: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Unpack sums into hessians and gradients, using the quantization scales of each sum."""
    values = np.array([packed_sums, packed_sums >> 32], np.int32).astype(np.float32)
    values *= scales
    return values


class SplitSearch:
    """Finds splits from the histograms of the current and parent levels, stored by node index."""

    def __init__(self, bins: BinnedFeatures, l1: float, l2: float):
        self.bins = bins
        self.l1 = np.float32(l1)
        self.l2 = np.float32(l2)
        self._at_once = max(1, _MAX_CELLS_PER_BATCH // bins.size)
        self._first_cells = np.arange(self._at_once + 1) * bins.size
        self._level = self._above = np.empty(
            (0, bins.features, bins.per_feature), np.int64
        )

    def count(
        self, gradients: QuantizedGradients, node_indices: np.ndarray, num_nodes: int
    ) -> None:
        """Start a new level and build the histograms of ``num_nodes`` nodes.

        ``node_indices`` holds each row's node index per model, or -1 to skip the row.
        """
        bins, self._level, self._above = self.bins, self._above, self._level
        if len(self._level) < 2 * num_nodes:
            self._level = np.empty(
                (3 * num_nodes, bins.features, bins.per_feature), np.int64
            )
        node_indices = np.where(gradients.packed, node_indices, -1).ravel()
        (active_rows,) = (node_indices >= 0).nonzero()
        node_indices = node_indices.take(active_rows)
        for batch in self._parts(0, num_nodes):
            in_batch = (
                (node_indices >= batch.start) & (node_indices < batch.stop)
                if num_nodes > self._at_once
                else ...
            )
            rows = active_rows[in_batch]
            cells = bins.cells.take(rows % bins.fitting_rows, axis=0).ravel()
            if num_nodes > 1:
                cells += (node_indices[in_batch] * bins.size).repeat(bins.features)
            self._level[batch].view(np.uint8).fill(0)
            np.add.at(
                self._level.ravel(),
                cells,
                gradients.packed.take(rows).repeat(bins.features),
            )

    def add_siblings(self, parents: np.ndarray) -> None:
        """Append sibling histograms by subtraction, given the parents' indices in the previous level."""
        for node, parent in enumerate(parents.tolist()):
            np.subtract(
                self._above[parent], self._level[node], self._level[len(parents) + node]
            )

    def best_splits(
        self,
        first_node: int,
        packed_sums: np.ndarray,
        scales: np.ndarray,
        feature_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the node index, best split and packed left sum of each node that gains from a split.

        The search starts at ``first_node``. ``packed_sums``, ``scales`` and ``feature_mask`` (the
        allowed features) are indexed by node. Ties go to the first split.
        """
        totals = unpack_gradient_sums(packed_sums, scales)
        min_scores = self._score(totals) + MIN_GAIN
        node_stats = np.concatenate([scales, totals])
        num_cells = self.bins.size
        excluded_features = ~feature_mask
        results = []
        for batch in self._parts(first_node, len(packed_sums)):
            splits, left_sums = self._left_sums(
                self._level[batch], packed_sums[batch], excluded_features[batch]
            )
            offsets = splits.searchsorted(
                self._first_cells[: batch.stop - batch.start + 1]
            )
            split_stats = node_stats[:, batch].repeat(
                offsets[1:] - offsets[:-1], axis=1
            )
            scores = self._split_scores(
                unpack_gradient_sums(left_sums, split_stats[:2]), split_stats[2:]
            )
            for node, (start, stop) in enumerate(
                pairwise(offsets.tolist()), batch.start
            ):
                best_index = start + scores[start:stop].argmax()
                if scores[best_index] > min_scores[node]:
                    results += (
                        node,
                        splits.item(best_index) % num_cells,
                        left_sums.item(best_index),
                    )
        return np.array(results, np.int64).reshape(-1, 3).T

    def newton_steps(self, packed_sums: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Return the leaf value that minimises each node's regularised loss."""
        hessian, gradient = unpack_gradient_sums(packed_sums, scales)
        return -self._shrunk(gradient) / (hessian + self.l2)

    def _parts(self, start: int, stop: int) -> Iterator[slice]:
        return (
            slice(n, min(n + self._at_once, stop))
            for n in range(start, stop, self._at_once)
        )

    @staticmethod
    def _left_sums(
        histograms: np.ndarray, packed_sums: np.ndarray, excluded_features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices of the non-empty histogram cells and the cumulative sum at each."""
        is_candidate = histograms != 0
        last_bins = histograms[:, :, -1]
        is_candidate[:, :, -1] = True
        is_candidate[excluded_features] = False
        (splits,) = is_candidate.ravel().nonzero()
        # Subtract the node total from each feature's last bin to reset the cumsum for the next one.
        last_bins -= packed_sums[:, None]
        left_sums = histograms.take(splits).cumsum()
        last_bins += packed_sums[:, None]
        return splits, left_sums

    def _split_scores(self, left: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Sum both children's scores, or give 0 if either is below ``MIN_CHILD_WEIGHT``.

        Overwrites ``totals`` in place.
        """
        right = np.subtract(totals, left, out=totals)
        scores = self._score(left)
        scores += self._score(right)
        scores *= np.minimum(left[0], right[0]) >= MIN_CHILD_WEIGHT
        return scores

    def _score(self, sums: np.ndarray) -> np.ndarray:
        scores = np.square(self._shrunk(sums[1]))
        scores /= sums[0] + self.l2
        return scores

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - gradient.clip(-self.l1, self.l1) if self.l1 else gradient

"""A random forest (Breiman, 2001) on one symbol's rows, inside a task."""

import math
from typing import NamedTuple

import numpy as np

from wickmill.learning.ensemble import LEAF, Ensemble


class _Samples(NamedTuple):
    """The drawn rows of all trees, with their ``node``, and their ``draws`` in all and as ups."""

    node: np.ndarray
    row: np.ndarray
    draws: np.ndarray
    ups: np.ndarray

    def where(self, selection: np.ndarray) -> "_Samples":
        return _Samples(*(column[selection] for column in self))


def fit_forest(
    inputs: np.ndarray, label: np.ndarray, trees: int, seed: int
) -> Ensemble:
    """Grow trees on bootstrap samples until their leaves are pure; a margin counts votes for 1.

    All trees advance together, a level at a time.
    """
    random = np.random.default_rng(seed)
    ranks = np.array([np.unique(column, return_inverse=True)[1] for column in inputs.T])
    draws = random.multinomial(
        len(inputs), np.full(len(inputs), 1 / len(inputs)), size=trees
    )
    drawn = np.nonzero(draws)
    samples = _Samples(*drawn, draws[drawn], (draws * label)[drawn])
    levels = []
    tree = np.arange(trees)
    next_level = trees
    while len(tree):
        share = np.bincount(samples.node, samples.ups) / np.bincount(
            samples.node, samples.draws
        )
        samples = samples.where(((share > 0) & (share < 1))[samples.node])
        offers = random.permuted(np.tile(np.arange(len(ranks)), (len(tree), 1)), axis=1)
        feature, threshold = _choose_splits(samples, offers, inputs, ranks)

        is_split = feature != LEAF
        child = 2 * np.cumsum(is_split) - 2
        left = next_level + child
        levels.append(
            (tree, feature, np.where(is_split, threshold, share), left, left + 1)
        )
        samples = samples.where(is_split[samples.node])
        goes_right = (
            inputs[samples.row, feature[samples.node]] >= threshold[samples.node]
        )
        samples = samples._replace(node=child[samples.node] + goes_right)
        tree = np.repeat(tree[is_split], 2)
        next_level += len(tree)
    return Ensemble(0.0, *map(np.concatenate, zip(*levels)))


def _choose_splits(
    samples: _Samples, offers: np.ndarray, inputs: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best feature and threshold among the first of its shuffled ``offers``.

    A node tries the square root of the number of features, and more while all were constant.
    """
    count, width = offers.shape
    feature = np.full(count, LEAF)
    threshold = np.zeros(count)
    best = np.zeros(count)
    for tried, offered in enumerate(offers.T):
        if tried >= math.isqrt(width):
            samples = samples.where(feature[samples.node] == LEAF)
        if not len(samples.node):
            break
        nodes, purity, neighbours = _find_best_splits(
            samples, ranks[offered[samples.node], samples.row]
        )
        better = purity > best[nodes]
        nodes = nodes[better]
        feature[nodes], best[nodes] = offered[nodes], purity[better]
        below, above = inputs[neighbours[:, better], offered[nodes]].astype(float)
        threshold[nodes] = np.where(np.isfinite(below), (below + above) / 2, above)
    return feature, threshold


def _find_best_splits(
    samples: _Samples, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes that can be cut, each one's best Gini purity, and the two rows around that cut."""
    order = np.argsort(samples.node << 32 | rank)
    (node, row, draws, ups), rank = samples.where(order), rank[order]
    cuts = np.flatnonzero((node[:-1] == node[1:]) & (rank[:-1] < rank[1:]))
    owner = node[cuts]

    def on_both_sides(amount: np.ndarray) -> np.ndarray:
        total = np.bincount(node, amount)
        right = np.cumsum(total)[owner] - np.cumsum(amount)[cuts]
        return np.array([total[owner] - right, right])

    purity = (on_both_sides(ups) ** 2 / on_both_sides(draws)).sum(axis=0)
    best = np.zeros(node[-1] + 1)
    np.maximum.at(best, owner, purity)
    winners = cuts[purity == best[owner]]
    nodes, first = np.unique(node[winners], return_index=True)
    return nodes, best[nodes], row[[winners[first], winners[first] + 1]]

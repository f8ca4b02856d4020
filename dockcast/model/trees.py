"""Boosted regression trees over arrays, for a training set that one task can hold.

The same model as MLlib's ``GBTRegressor``: at most ``max_bins`` bins per feature, each
split the one that lowers the variance most, the first tree fitted to the labels and
every later one to twice the remaining error. As one fit needs no jobs of its own, many
of them run side by side in the tasks of a single job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dockcast.model.boosting import TreeParams, best_round

PURE = np.finfo(float).eps
# Splits that part the rows alike differ by rounding only; the first of them is taken.
SAME = 1e-9
# Means that differ by less, relative to their size, are equal.
ROUNDING = 1e-12


@dataclass
class Tree:
    """Nodes as in a heap: node n has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray  # -1 for a leaf
    split: np.ndarray  # the last bin that goes left
    value: np.ndarray
    gain: np.ndarray  # times the number of rows

    def predict(self, bins: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(bins.shape[1], int), np.arange(bins.shape[1])
        while len(inner := rows[self.feature[at[rows]] >= 0]):
            node = at[inner]
            at[inner] = 2 * node + 1 + (bins[self.feature[node], inner] > self.split[node])
            rows = inner
        return self.value[at]

    def size(self) -> int:
        return 1 + 2 * int((self.feature >= 0).sum())


@dataclass
class Boosted:
    trees: list[Tree]
    best_round: int
    rounds_fitted: int
    losses: list[float]

    def predict(self, bins: np.ndarray, step: float) -> np.ndarray:
        total = np.zeros(bins.shape[1])
        for n, tree in enumerate(self.trees):
            total += tree.predict(bins) * (step if n else 1.0)
        return total

    def importances(self, features: int) -> np.ndarray:
        """Each feature's share of the gain."""
        total = np.zeros(features)
        for tree in self.trees:
            inner = tree.feature >= 0
            total += np.bincount(tree.feature[inner], tree.gain[inner], features)
        return total / total.sum() if total.any() else total


def thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Where to cut a feature: between all its values, or else into bins of about equal size."""
    found, counts = np.unique(values, return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    most = min(max_bins, len(values))
    if len(between) < most:
        return between
    cuts, target, stride = [], len(values) / most, len(values) / most
    reached = np.cumsum(counts).tolist()
    for n, cut in enumerate(between.tolist()):
        if abs(reached[n] - target) < abs(reached[n + 1] - target):
            cuts.append(cut)
            target += stride
    return np.array(cuts)


def binned(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of every value, one row per feature."""
    return np.stack([np.searchsorted(cut, column).astype(np.uint8 if len(cut) < 256 else np.int32) for cut, column in zip(cuts, features.T)])


def _counted(bins: np.ndarray, n_bins: int, rows: np.ndarray, place: np.ndarray, nodes: int, target: np.ndarray) -> np.ndarray:
    """Number of rows and sum of their targets, per node, feature and bin.

    One feature at a time, so that what is added up stays in the processor's cache.
    """
    found = np.empty((2, len(bins), nodes * n_bins))
    first, weights, whole = place * n_bins, target[rows], len(rows) == len(target)
    for feature, column in enumerate(bins):
        cells = first + (column if whole else column[rows])
        found[0, feature] = np.bincount(cells, minlength=nodes * n_bins)
        found[1, feature] = np.bincount(cells, weights, nodes * n_bins)
    return found.reshape(2, len(bins), nodes, n_bins).transpose(0, 2, 1, 3)


def _best_splits(counted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node, its best split: gain, feature and bin."""
    sums = counted.cumsum(3)
    left, every = sums[..., :-1], sums[..., -1:]
    right = every - left
    with np.errstate(divide="ignore", invalid="ignore"):
        means = left[1] / left[0], right[1] / right[0]
        apart = np.abs(means[0] - means[1])
        # What the split takes off the variance.
        gain = left[0] / every[0] * (right[0] / every[0]) * apart**2
        gain = np.where(apart > ROUNDING * (np.abs(means[0]) + np.abs(means[1])), gain, 0.0)
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, -np.inf).reshape(len(gain), -1)
    most = gain.max(1)
    top = (gain >= (most - SAME * np.abs(most))[:, None]).argmax(1)
    return most, top // left.shape[3], top % left.shape[3]


def grow(bins: np.ndarray, n_bins: int, target: np.ndarray, max_depth: int) -> Tree:
    """Fit one tree, level by level.

    Of two sibling nodes only the smaller one is counted; the other has the rest of their parent.
    """
    size = 2 ** (max_depth + 1) - 1
    tree = Tree(np.full(size, -1), np.zeros(size, int), np.zeros(size), np.zeros(size))
    at, rows, open_nodes = np.zeros(len(target), int), np.arange(len(target)), np.array([0])
    tree.value[0] = target.mean()
    counted = _counted(bins, n_bins, rows, at, 1, target) if n_bins > 1 else None
    for depth in range(max_depth if n_bins > 1 else 0):
        gain, feature, split = _best_splits(counted)
        splits, place = gain > 0, np.searchsorted(open_nodes, at[rows])
        rows, place = rows[splits[place]], place[splits[place]]
        if not len(rows):
            break
        node = open_nodes[splits]
        tree.feature[node], tree.split[node] = feature[splits], split[splits]
        tree.gain[node] = gain[splits] * np.bincount(place, minlength=len(splits))[splits]
        at[rows] = 2 * at[rows] + 1 + (bins[feature[place], rows] > split[place])
        sizes = np.bincount(at[rows], minlength=size)
        with np.errstate(invalid="ignore"):
            means = np.bincount(at[rows], target[rows], size) / sizes
            spread = np.bincount(at[rows], (target[rows] - means[at[rows]]) ** 2, size) / sizes
        children = np.stack([2 * node + 1, 2 * node + 2], 1)
        tree.value[children] = means[children]
        is_open = spread[children] >= PURE
        if depth + 1 == max_depth or not is_open.any():
            break
        smaller = sizes[children].argmin(1)
        one = children[np.arange(len(node)), smaller]
        needed = is_open.any(1)
        slot = np.full(size, -1)
        slot[one[needed]] = np.arange(needed.sum())
        mine = rows[slot[at[rows]] >= 0]
        of_smaller = _counted(bins, n_bins, mine, slot[at[mine]], int(needed.sum()), target)
        pairs = np.stack([of_smaller, counted[:, splits][:, needed] - of_smaller], 2)
        swapped = smaller[needed] == 1
        pairs[:, swapped] = pairs[:, swapped, ::-1]
        counted = pairs[:, is_open[needed]]
        open_nodes = children[is_open]
        rows = rows[np.isin(at[rows], open_nodes)]
    for node in range(size // 2 - 1, -1, -1):  # a split whose sides agree is no split
        left, right = 2 * node + 1, 2 * node + 2
        if tree.feature[node] >= 0 and tree.feature[left] < 0 and tree.feature[right] < 0 and tree.value[left] == tree.value[right]:
            tree.feature[node], tree.value[node] = -1, tree.value[left]
    return tree


def boost(train: np.ndarray, label: np.ndarray, held_out: np.ndarray, held_out_label: np.ndarray, params: TreeParams) -> Boosted:
    """Fit on binned ``train``, and keep the trees up to the best round on ``held_out``.

    Stops when ``params.patience`` rounds have brought no better loss, or when nothing is left
    to learn. Without held-out rows there is nothing to stop on, and all rounds are kept.
    """
    n_bins = int(train.max(initial=0)) + 1
    fitted, expected = np.zeros(len(label)), np.zeros(len(held_out_label))
    trees, losses, best = [], [], 0
    for done in range(1, params.max_rounds + 1):
        tree = grow(train, n_bins, 2 * (label - fitted) if trees else label, params.max_depth)
        weight = params.step_size if trees else 1.0
        trees.append(tree)
        fitted += weight * tree.predict(train)
        if not len(held_out_label):
            best = done
            continue
        expected += weight * tree.predict(held_out)
        losses.append(float(np.float32(np.mean((held_out_label - expected) ** 2))))
        best, stopped = best_round(losses, params.patience)
        if stopped or (done >= params.first_stage and not np.any(label - fitted)):
            break
    return Boosted(trees[:best], best, len(trees), losses)

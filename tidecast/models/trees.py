"""NumPy training of regression tree ensembles on batches of series.

MLlib fits one model per job, which does not scale to a million series. Spark therefore builds the
features, groups the rows and scores the results, and each task calls this module per batch.
A single series is too small to vectorise efficiently, so a batch's trees are grown together; each
model is independent of the other series in its batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from typing import ClassVar, NamedTuple

import numpy as np

_TREES_BETWEEN_CHECKS = 25
# Number of feature matrix cells that fit in a CPU core's cache.
_CELLS_PER_BATCH = 40_000
# NumPy copies a broadcast column into its buffer if the buffer fits several rows, which is slower.
_BUFFER_SIZE = 256
# Boosting amortises NumPy call overhead over many series, but searches nodes in small chunks.
_CELLS_PER_GROWER = 600_000
_CELLS_PER_SEARCH = 60_000
# Block size for prefix sums over adjacent bins.
_RUN = 8
_MIN_GAIN = 1e-24
# Below this limit, float32 represents integers and half-integers exactly.
_FLOAT32_EXACT_LIMIT = 2**22

# The feature matrix and the targets of one series, in time order.
Sample = tuple[np.ndarray, np.ndarray]
_Pair = tuple[np.ndarray, np.ndarray]


def _reduce_precision(values: np.ndarray) -> np.ndarray:
    """Round to about ten significant digits so that summation order cannot affect a split."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(np.rint(mantissa * 2**34), exponent - 34)


class Trees(NamedTuple):
    """A tree ensemble that predicts ``base`` plus one leaf value from each tree.

    All nodes are stored in shared arrays, and each tree starts at its ``root``. A row goes to a
    node's ``left`` child, or to ``left + 1`` if its ``feature`` exceeds the node's ``value``.
    A node whose ``left`` is 0 is a leaf. ``low`` and ``high`` are infinite, except for a forest,
    where they clip predictions that rounding error pushes outside the target range.
    """

    root: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    base: float
    low: float = -np.inf
    high: float = np.inf

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict each row of a feature matrix."""
        x, row, node = (
            _reduce_precision(x),
            np.arange(len(x))[:, None],
            np.tile(self.root, (len(x), 1)),
        )
        while (left := self.left[node]).any():
            node = np.where(
                left, left + (x[row, self.feature[node]] > self.value[node]), node
            )
        return (self.base + self.value[node].sum(axis=1)).clip(self.low, self.high)


class Ensembles:
    """Multiple models packed into shared arrays to predict one row per model in a single pass."""

    def __init__(self, models: Sequence[Trees]) -> None:
        # Node 0 is a zero-valued leaf. Each model's sum starts from it, matching ``Trees.predict``.
        offsets = list(accumulate((len(model.left) for model in models), initial=1))
        roots = [
            np.append(0, model.root + offset) for model, offset in zip(models, offsets)
        ]
        lefts = [
            (model.left + offset) * (model.left > 0)
            for model, offset in zip(models, offsets)
        ]
        self._root = np.concatenate(roots)
        self._left = np.concatenate([[0], *lefts])
        self._value = np.concatenate([[0.0], *(model.value for model in models)])
        self._feature = np.concatenate([[0], *(model.feature for model in models)])
        self._starts = np.flatnonzero(self._root == 0)
        self._owner = np.cumsum(self._root == 0) - 1
        self._base, self._low, self._high = np.array(
            [(m.base, m.low, m.high) for m in models]
        ).T

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict row ``i`` of a feature matrix with model ``i``."""
        x, node = _reduce_precision(x), self._root.copy()
        active = np.flatnonzero(self._left[node])
        while len(active):
            current = node[active]
            goes_right = (
                x[self._owner[active], self._feature[current]] > self._value[current]
            )
            node[active] = children = self._left[current] + goes_right
            active = active[self._left[children] > 0]
        sums = np.add.reduceat(self._value[node], self._starts)
        return (self._base + sums).clip(self._low, self._high)


def _fast_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid, using the fastest bounds-checking mode."""
    return values.take(indices, mode="wrap")


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Return the flat indices of true values in a large sparse mask, scanning eight at a time."""
    words = mask.reshape(-1, 8)
    (nonzero_words,) = (words.view(np.uint64).ravel() != 0).nonzero()
    word_idx, offset = words[nonzero_words].nonzero()
    return 8 * nonzero_words[word_idx] + offset


def _centred(y: np.ndarray, n_train: int) -> tuple[float, np.ndarray]:
    """Return the training mean (exact for a constant series) and all targets centred on it."""
    shifted = _reduce_precision(y) - _reduce_precision(y[0])
    mean = shifted[:n_train].mean()
    return (
        np.clip(_reduce_precision(y[0]) + mean, y[:n_train].min(), y[:n_train].max()),
        shifted - mean,
    )


class _BoostingState:
    """Boosting state for one series; only its first ``n_train`` rows are used for training.

    ``bins`` holds the quantile bin for each feature and row. Bin edges are deduplicated, so a
    short series has few bins. A *cell* is a flattened (feature, bin) index.
    """

    def __init__(
        self, x: np.ndarray, y: np.ndarray, n_train: int, depth: int, n_bins: int
    ) -> None:
        x = _reduce_precision(x)
        quantiles = np.sort(x[:n_train], axis=0)[
            np.arange(1, n_bins) * n_train // n_bins
        ].T
        distinct = map(np.unique, quantiles)
        self.edges = np.full((len(quantiles), n_bins), np.inf)
        self.bins = np.empty(x.T.shape, np.intp)
        self.n_train = n_train
        self.n_bins = 1
        for feature, edges in enumerate(distinct):
            self.edges[feature, : len(edges)] = edges
            self.bins[feature] = edges.searchsorted(x[:, feature])
            self.n_bins = max(self.n_bins, len(edges) + 1)
        self.base, self.residual = _centred(y, n_train)
        self.splits = np.empty((0, 2**depth - 1), np.intp)
        self.leaves = np.empty((0, 2**depth))
        self.held_out_errors = [np.square(self.residual[n_train:]).sum()]

    def add(self, splits: np.ndarray, n_bins: int, leaves: np.ndarray) -> None:
        """Append one complete tree per row; splits are level-order cells with stride ``n_bins``."""
        cells = splits // n_bins * self.edges.shape[1] + splits % n_bins
        self.splits = np.vstack([self.splits, cells])
        self.leaves = np.vstack([self.leaves, leaves])

    def model(self, n_trees: int) -> Trees:
        """Build a model from the first ``n_trees`` trees, pruning unreachable nodes."""
        cells = self.splits[:n_trees]
        leaves = self.leaves[:n_trees]
        value = np.hstack([self.edges.take(cells), leaves])
        n_splits = cells.shape[1]
        is_leaf, reachable = np.ones((2, *value.shape), bool)
        for node in reversed(range(n_splits)):
            is_leaf[:, node] = (value[:, node] == np.inf) & is_leaf[:, 2 * node + 1]
            np.copyto(value[:, node], value[:, 2 * node + 1], where=is_leaf[:, node])
        for node in range(n_splits):
            has_children = reachable[:, node] & ~is_leaf[:, node]
            reachable[:, 2 * node + 1] = reachable[:, 2 * node + 2] = has_children
        index = reachable.cumsum().reshape(value.shape) - 1
        feature, left = np.zeros((2, *value.shape), np.intp)
        feature[:, :n_splits], left[:, :n_splits] = (
            cells // self.edges.shape[1],
            index[:, 1::2],
        )
        left[is_leaf] = 0
        return Trees(
            index[:, 0],
            feature[reachable],
            value[reachable],
            left[reachable],
            self.base,
        )


class _TreeGrower:
    """Grows one least-squares tree per series from histograms, level by level.

    Each row's weight is 1 plus its scaled-down target, so one histogram encodes counts and sums.
    Only the smaller child's histogram is built; its sibling's is derived by histogram subtraction.
    Subtraction rounds differently, so nodes with near-tied splits are recomputed from their rows.
    """

    def __init__(
        self, states: Sequence[_BoostingState], min_leaf: int, depth: int
    ) -> None:
        self._lengths = [len(s.residual) for s in states]
        self.min_leaf = min_leaf
        self.depth = depth
        self.n_bins = max(s.n_bins for s in states)
        bins = np.hstack([s.bins for s in states])
        self.ends = np.cumsum(self._lengths)
        cells = bins + self.n_bins * np.arange(len(bins))[:, None]
        self.cells = cells.astype(np.min_scalar_type(self.n_bins * len(bins)))
        self.root = np.repeat(np.arange(len(states)), self._lengths)
        self.trains = (
            np.concatenate([np.arange(len(s.residual)) < s.n_train for s in states])
            * 1.0
        )
        self._sizes = np.array([s.n_train for s in states], float)
        can_split = self._sizes >= 2 * min_leaf
        train_mask = self.trains * can_split[self.root]
        self._open_roots = np.flatnonzero(can_split)
        self._learnt = slice(None) if train_mask.all() else np.flatnonzero(train_mask)
        self._learnt_cells = self.cells.T[self._learnt]

        # Histogram layout: the first bin of every block, then the second of every block, and so on.
        self._n_runs = -(-self.n_bins // _RUN)
        offset, feature, block = np.indices((_RUN, len(bins), self._n_runs)).reshape(
            3, -1
        )
        self._cell_at, stride = (
            feature * self.n_bins + block * _RUN + offset,
            len(bins) * self._n_runs,
        )
        slot = (can_split.cumsum() - 1)[self.root[self._learnt], None]
        max_pairs = 1 + min(
            len(states) << max(depth - 2, 0), len(slot) // max(2 * min_leaf, 1)
        )
        self._root_places = (
            self._places_among(len(self._open_roots)) + slot * stride
        ).ravel()
        self._places = self._places_among(max_pairs)
        self._counts = np.empty((_RUN, max_pairs, stride))
        self._levels = np.empty((2, 2 * max_pairs, _RUN * stride))
        search_shape = (1 + _CELLS_PER_SEARCH // (_RUN * stride), _RUN * stride)
        self._wide = np.empty(search_shape)
        self._narrow = np.empty((3, *search_shape), "f4")

    def _places_among(self, n_nodes: int) -> np.ndarray:
        """Return each training cell's histogram index for node 0 in a batch of ``n_nodes``."""
        block, offset = np.divmod(np.arange(self.n_bins), _RUN)
        buffer_rows = (
            offset * n_nodes * len(self.cells) + np.arange(len(self.cells))[:, None]
        )
        return _fast_take(
            (buffer_rows * self._n_runs + block).astype("i4"), self._learnt_cells
        )

    def grow(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow one tree per series; return the split cells, leaf means and per-row predictions."""
        n_trees = len(self.ends)
        n_rows = len(self.root)
        width = len(self._cell_at)
        target = target * self.trains
        rows = np.arange(n_rows)
        scale = np.maximum(4 * np.bincount(self.root, np.abs(target)), 1e-300)
        weights = (1 + target / scale.repeat(self._lengths))[self._learnt]
        node = self.root.copy()
        sizes = self._sizes
        active = self._open_roots
        splits = []
        if len(active):
            cell_weights = weights.repeat(len(self.cells))
            counts = np.bincount(self._root_places, cell_weights, len(active) * width)
            histograms = np.empty((len(active), width))
            self._accumulate(counts.reshape(_RUN, len(active), -1), histograms)
        for level in range(self.depth):
            split = np.full(len(sizes), self.n_bins - 1)
            n_left = sizes.copy()
            goes_right = False
            if len(active):
                split[active], n_left[active], is_ambiguous = self._best_cells(
                    histograms, width
                )
                if len(ambiguous := active[is_ambiguous]):
                    node_rows, slot = self._rows_in(ambiguous, node, len(sizes))
                    split[ambiguous], n_left[ambiguous] = self._recount(
                        node_rows, slot, weights
                    )
                row_cell = _fast_take(
                    self.cells, _fast_take(split // self.n_bins * n_rows, node) + rows
                )
                goes_right = row_cell > _fast_take(split.astype(row_cell.dtype), node)
            splits.append(split.reshape(n_trees, -1))
            node += node
            node += goes_right
            sizes = np.array([n_left, sizes - n_left]).ravel("F")
            if len(active) and level + 1 < self.depth:
                out = self._levels[level % 2]
                active, histograms = self._children(
                    active, histograms, node, sizes, weights, out
                )
        means = np.bincount(node, target, len(sizes)) / np.maximum(sizes, 1)
        return np.hstack(splits), means.reshape(n_trees, -1), _fast_take(means, node)

    def _rows_in(self, node_ids: np.ndarray, node: np.ndarray, n_nodes: int) -> _Pair:
        """Return the training rows in the given nodes and each row's index into ``node_ids``."""
        slot = np.full(n_nodes, -1)
        slot[node_ids] = np.arange(len(node_ids))
        slots = _fast_take(slot, node[self._learnt])
        (rows,) = (slots >= 0).nonzero()
        return rows, slots.take(rows)

    def _accumulate(self, counts: np.ndarray, out: np.ndarray) -> None:
        """Write bin prefix sums to ``out``, using blocks to vectorise better than ``cumsum``."""
        for lower, upper in pairwise(counts):
            upper += lower
        totals = counts[-1]
        block_prefix = (
            totals.reshape(-1, self._n_runs).cumsum(axis=1).reshape(totals.shape)
        )
        block_prefix -= totals
        np.add(
            counts.swapaxes(0, 1),
            block_prefix[:, None],
            out=out.reshape(len(out), _RUN, -1),
        )

    def _children(
        self,
        parents: np.ndarray,
        histograms: np.ndarray,
        node: np.ndarray,
        sizes: np.ndarray,
        weights: np.ndarray,
        out: np.ndarray,
    ) -> _Pair:
        """Return the children that are large enough to split, and their cumulative histograms."""
        smaller = 2 * parents + (sizes[1::2] < sizes[::2])[parents]
        can_split = sizes >= 2 * self.min_leaf
        (parent_idx,) = (can_split[smaller ^ 1] & (sizes[smaller] > 0)).nonzero()
        if not len(parent_idx):
            return parent_idx, out[:0]
        # Sort the smaller children by descending size so that all splittable nodes are contiguous.
        parent_idx = parent_idx[(-sizes[smaller[parent_idx]]).argsort()]
        smaller = smaller[parent_idx]
        n_pairs = len(parent_idx)
        larger_histograms = out[:n_pairs]
        smaller_histograms = out[n_pairs : 2 * n_pairs]
        rows, slot = self._rows_in(smaller, node, len(sizes))
        indices = (slot * self._counts.shape[2]).repeat(len(self.cells))
        indices += self._places.take(rows, axis=0).ravel()
        self._counts[:, :n_pairs] = 0
        np.add.at(
            self._counts.ravel(), indices, weights.take(rows).repeat(len(self.cells))
        )
        self._accumulate(self._counts[:, :n_pairs], smaller_histograms)
        histograms.take(parent_idx, axis=0, out=larger_histograms, mode="clip")
        larger_histograms -= smaller_histograms
        active = np.concatenate([smaller ^ 1, smaller[can_split[smaller]]])
        return active, out[: len(active)]

    def _best_cells(self, histograms: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Return each node's best cell, left row count, and whether rounding could change them."""
        total = histograms[:, -1:]
        n_rows = np.rint(total)
        mean = total / n_rows
        min_product = self.min_leaf * (n_rows - self.min_leaf)
        # Rounding error in a sum of n weights is below n * n * 2**-53; each gain uses a few sums.
        tolerance = (
            2.0**-48 * (self._sizes.max() + _RUN) ** 2 / np.sqrt(min_product)
        ).astype("f4")
        size = n_rows.astype("f4")
        product_cutoff = (min_product - 0.5).astype("f4")
        gain_cutoff = np.empty_like(size)
        is_candidate = np.empty(histograms.shape, bool)
        for start in range(0, len(histograms), len(self._wide)):
            chunk = slice(start, start + len(self._wide))
            sums = histograms[chunk]
            buffer, (n_left, gain, product) = (
                self._wide[: len(sums)],
                self._narrow[:, : len(sums)],
            )
            n_left[:] = np.rint(sums, out=buffer)
            buffer *= mean[chunk]
            gain[:] = np.subtract(sums, buffer, out=buffer)
            np.square(gain, out=gain)
            np.subtract(size[chunk], n_left, out=product)
            product *= n_left
            gain /= product
            # Gains are below 0.5, so only splits that violate min_leaf change, becoming negative.
            product -= product_cutoff[chunk]
            best = np.fmin(gain, product, out=gain).max(axis=1, keepdims=True)
            gain_cutoff[chunk] = best * (1 - 2**-19) - tolerance[chunk] * np.sqrt(best)
            np.greater_equal(gain, gain_cutoff[chunk], out=is_candidate[chunk])
        candidates = _sparse_flatnonzero(is_candidate)
        slot, position = np.divmod(candidates, width)
        cell = self._cell_at[position]
        count = np.rint(histograms.take(candidates))
        best = np.full(len(histograms), self.n_bins - 1)
        n_left = n_rows.ravel()
        best[slot], n_left[slot] = cell, count
        np.minimum.at(best, slot, cell)
        # Cells with the same feature and left row count are equivalent splits.
        is_distinct = (cell // self.n_bins != best[slot] // self.n_bins) | (
            count != n_left[slot]
        )
        is_ambiguous = (
            (gain_cutoff <= _MIN_GAIN) | (min_product >= _FLOAT32_EXACT_LIMIT)
        ).ravel()
        is_ambiguous[slot[is_distinct]] = True
        return best, n_left, is_ambiguous

    def _recount(
        self, rows: np.ndarray, slot: np.ndarray, weights: np.ndarray
    ) -> _Pair:
        """Recompute each node's best cell and left row count directly from its rows."""
        n_features = len(self.cells)
        n_nodes = slot.max() + 1
        width = n_features * self.n_bins
        index = (self._learnt_cells[rows] + width * slot[:, None]).ravel()
        histograms = np.bincount(
            index, weights[rows].repeat(n_features), n_nodes * width
        )
        gain = histograms.reshape(-1, self.n_bins).cumsum(axis=1).reshape(-1, width)
        n_left = np.rint(gain)
        last_bin = slice(self.n_bins - 1, self.n_bins)
        n_rows = n_left[:, last_bin]
        gain -= n_left * (gain[:, last_bin] / n_rows)
        gain *= gain
        product = n_left * (n_rows - n_left)
        np.copyto(
            product, np.inf, where=product < self.min_leaf * (n_rows - self.min_leaf)
        )
        gain /= product
        # The last bin sends every row left. It is the fallback when no real split has any gain.
        gain[:, last_bin] = _MIN_GAIN
        best = gain.argmax(axis=1)
        return best, n_left[np.arange(n_nodes), best]


def _batch_fits_for_cache(
    states: Sequence[_BoostingState],
) -> Iterator[list[_BoostingState]]:
    states = sorted(states, key=lambda state: state.n_bins)
    offsets = accumulate(
        state.bins.size + len(state.bins) * state.n_bins for state in states
    )
    for _, batch in groupby(
        zip(offsets, states), key=lambda pair: pair[0] // _CELLS_PER_GROWER
    ):
        yield [state for _, state in batch]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss.

    A tree has up to ``2 ** depth`` leaves of at least ``min_leaf`` rows, and splits at the edges of
    ``n_bins`` quantile bins. The defaults are typical for histogram-based boosting.

    Setting ``patience`` enables early stopping: rows after ``training_share`` are held out for
    validation, training stops once ``patience`` consecutive trees fail to reduce the validation
    error, and the best model so far is kept.
    """

    n_trees: int = 200
    rate: float = 0.1
    patience: int | None = None
    training_share: float = 0.8
    depth: int = 5
    n_bins: int = 255
    min_leaf: int = 20
    name: str = "boosted"
    # Model size does not grow with the row count, so many models can be fitted in one batch.
    rows_at_once: ClassVar[int] = 32_000

    def fit(self, samples: Sequence[Sample]) -> list[Trees]:
        """Fit one model per sample."""
        fraction = 1 if self.patience is None else self.training_share
        states = [
            _BoostingState(x, y, int(fraction * len(y)), self.depth, self.n_bins)
            for x, y in samples
        ]
        active = states
        while active := [state for state in active if self._n_wanted(state) > 0]:
            for batch in _batch_fits_for_cache(active):
                n_remaining = self.n_trees - max(len(state.leaves) for state in batch)
                self._extend(batch, min(max(map(self._n_wanted, batch)), n_remaining))
        return [state.model(self._best_size(state)) for state in states]

    def _extend(self, states: Sequence[_BoostingState], n_trees: int) -> None:
        grower = _TreeGrower(states, self.min_leaf, self.depth)
        errors = np.zeros(len(states))
        residual = np.concatenate([state.residual for state in states])
        rounds = []
        for _ in range(n_trees):
            with np.errstate(divide="ignore", invalid="ignore"):
                np.setbufsize(_BUFFER_SIZE)
                splits, means, fitted = grower.grow(residual)
            residual -= self.rate * fitted
            if self.patience is not None:
                errors = np.bincount(
                    grower.root, np.square(residual * (1 - grower.trains))
                )
            rounds.append((splits, self.rate * means, errors))
        by_series = [np.stack(part, axis=1) for part in zip(*rounds)]
        residuals = np.split(residual, grower.ends[:-1])
        for state, series_residual, splits, leaves, errors in zip(
            states, residuals, *by_series
        ):
            state.residual = series_residual
            state.add(splits, grower.n_bins, leaves)
            state.held_out_errors.extend(errors)

    def _best_size(self, state: _BoostingState) -> int:
        if self.patience is None:
            return len(state.leaves)
        best, errors = 0, state.held_out_errors
        for n_trees, error in enumerate(errors):
            if error < errors[best] and n_trees - best <= self.patience:
                best = n_trees
        return best

    def _n_wanted(self, state: _BoostingState) -> int:
        """Return the number of trees to add before the next check, capped by early stopping."""
        if not state.residual[: state.n_train].any():
            return 0
        limit = (
            self.n_trees
            if self.patience is None
            else self._best_size(state) + self.patience
        )
        return min(min(limit, self.n_trees) - len(state.leaves), _TREES_BETWEEN_CHECKS)


@dataclass(frozen=True)
class Forest:
    """A random forest: the mean of trees grown on bootstrap samples, each using all features.

    Split search is exact. Unless limited by ``max_depth`` or ``min_leaf``, a tree grows until the
    rows in each leaf have identical targets or identical features.
    """

    n_trees: int = 200
    seed: int = 42
    max_depth: int | None = None
    min_leaf: int = 1
    name: str = "forest"

    def fit(self, samples: Sequence[Sample]) -> list[Trees]:
        """Fit one model per sample."""
        return [self._fit_one(x, y) for x, y in samples]

    def _fit_one(self, x: np.ndarray, y: np.ndarray) -> Trees:
        x, (base, target) = _reduce_precision(x), _centred(y, len(y))
        draws = np.random.default_rng(self.seed).integers(
            len(y), size=(self.n_trees, len(y))
        )
        counts = np.array([np.bincount(rows, minlength=len(y)) for rows in draws])
        batch_size = 1 + _CELLS_PER_BATCH // x.size
        roots = []
        levels = []
        n_nodes = 0
        for batch in np.split(counts, range(batch_size, self.n_trees, batch_size)):
            roots.append(n_nodes + np.arange(len(batch)))
            for feature, value, is_split in self._levels(x, target, batch):
                n_nodes += len(is_split)
                levels.append(
                    (feature, value, is_split * (n_nodes + 2 * is_split.cumsum() - 2))
                )
        return Trees(
            np.concatenate(roots),
            *map(np.concatenate, zip(*levels)),
            base,
            y.min(),
            y.max(),
        )

    def _levels(
        self, x: np.ndarray, y: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each node's feature, value and split flag, one level at a time.

        An entry is a (tree, row) pair. For each feature, ``order`` sorts entries by node and value.
        """
        node, row = np.nonzero(counts)
        entry = (counts > 0).cumsum().reshape(counts.shape) * (counts > 0) - 1
        by_value = entry[:, x.T.argsort(stable=True)].swapaxes(0, 1)
        order = by_value[by_value >= 0].reshape(x.shape[1], -1)
        depth = 0
        weight = counts[node, row] * 1.0
        x = x.T.take(row, axis=1)
        y = y[row]
        feature_idx = np.arange(len(x))[:, None]
        while order.size:
            node_ids = node[order[0]]
            w = weight[order[0]]
            target = y[order[0]]
            starts = np.flatnonzero(np.diff(node_ids, prepend=-1))
            total = np.bincount(node_ids, w)
            mean = np.bincount(node_ids, w * target) / total
            is_impure = np.minimum.reduceat(target, starts) < np.maximum.reduceat(
                target, starts
            )
            deviation = np.empty(len(y))
            deviation[order[0]] = w * (target - mean[node_ids])

            values = x.take(order + feature_idx * len(y))
            n_left = weight.take(order)
            n_left[:, starts[1:]] -= total[:-1]
            n_left.cumsum(axis=1, out=n_left)
            n_right = total[node_ids] - n_left
            is_valid = (n_left >= self.min_leaf) & (n_right >= self.min_leaf)
            is_valid &= (is_impure & (depth != self.max_depth))[node_ids]
            is_valid[:, :-1] &= values[:, :-1] < values[:, 1:]
            gain = deviation.take(order).cumsum(axis=1)
            n_right *= n_left
            gain *= gain
            gain /= n_right.clip(1, np.inf, out=n_right)
            gain = np.where(is_valid, np.fmax(gain, 0, out=gain), -1.0)
            best = gain.max(axis=0)
            candidates = np.flatnonzero(
                best == np.maximum.reduceat(best, starts)[node_ids]
            )
            split_idx = candidates[candidates.searchsorted(starts)]
            feature = gain[:, split_idx].argmax(axis=0)
            is_split = best[split_idx] >= 0
            threshold = (
                values[feature, split_idx] / 2
                + values[feature, split_idx + is_split] / 2
            )
            yield feature, np.where(is_split, threshold, mean / self.n_trees), is_split

            active = np.flatnonzero(is_split[node_ids])
            order = order.take(active, axis=1)
            node_ids = node_ids[active]
            goes_right = (
                x.take((feature * len(y))[node_ids] + order[0]) > threshold[node_ids]
            )
            node[order[0]] = (2 * is_split.cumsum() - 2)[node_ids] + goes_right
            children = node.take(order).astype(np.min_scalar_type(2 * is_split.sum()))
            by_child = children.argsort(kind="stable")
            order = order.take(by_child + feature_idx * len(node_ids))
            depth = depth + 1

"""Multiclass gradient boosting using histograms that Spark aggregates over all training rows.

MLlib's boosted trees support only binary classification and cannot regularize leaf values, so this module follows
the second-order method of Chen and Guestrin (2016) instead. Tasks sum gradients per node, feature
and bin. Splits are chosen from these histograms, whose size does not depend on the number of rows.

Each tree level takes one pass and uses the current round's gradients. A pass aggregates only the child with the
smaller Hessian sum, because its sibling's histogram can be derived by subtraction from the parent's.

Transferring cached rows to and from Python costs as much as aggregating them. Rows that no tree can distinguish are
therefore grouped, margins are rewritten only every few rounds, and a round's passes read only the bundled bins and
packed gradients of its sample. Models trained on the same rows share everything except margins and gradients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame

from pregame.functions import quoted
from pregame.models.base import FitJob, Learner, Model
from pregame.models.blocks import Blocks
from pregame.models.bundles import (
    bundle_features,
    build_node_finders,
    take_rows,
    iter_slices,
)
from pregame.models.dealing import alike_together
from pregame.models.examples import ROW_HASH, TrainingView, select_shared_columns
from pregame.models.gradients import (
    QUANTIZATION_STEP,
    MAX_GROUP_ROWS,
    unpack_group_sizes,
    unpack_gradients,
    pack_gradients,
)
from pregame.models.trees import (
    NO_SPLIT,
    BoostedModel,
    level_nodes,
    get_reachable_bins,
    compute_base_margins,
    to_bins,
)

# Refresh the cached margins after this many passes, which is every sixth round at the default depth.
# Between refreshes, each round applies the missing trees to the stale margins on the fly.
_PASSES_PER_UPDATE = 24
_BLOCK_ROWS = 250_000


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees that capture nonlinear effects in unscaled features."""

    rounds: int = 400
    depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.9
    column_sample: float = 0.9
    l2: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            self.rounds >= 1
            and 1 <= self.depth <= 8
            and 2 <= self.bins <= 256
            and self.l2 > 0
        ):
            raise ValueError(
                "Boosting needs a round, a depth of 1 to 8, 2 to 256 bins and a positive l2."
            )

    @classmethod
    def fit_all(cls, rows: DataFrame, jobs: Sequence[FitJob]) -> list[Model]:
        return boost(rows, jobs, [_prior_margins(job) for job in jobs])


def _prior_margins(job: FitJob) -> np.ndarray:
    """Return intercept-only base margin coefficients that predict the class priors."""
    coefficients = np.zeros((len(job.training.labels), len(job.features) + 1))
    coefficients[:, -1] = np.log(
        [count / job.training.size for count in job.training.label_counts.values()]
    )
    return coefficients


def _group_equivalent_rows(
    bins: np.ndarray, margins: np.ndarray, label_codes: np.ndarray, hashes: np.ndarray
) -> dict:
    """Group rows with identical bins and margins, since no tree can distinguish them.

    `bundles`, `margins` and the label `counts` are stored per group. Sampling is still per row, so
    all row `hashes` are kept, ordered to match `counts`.
    """
    order = np.lexsort([*margins, *bins])
    is_group_start = np.arange(len(order)) % MAX_GROUP_ROWS == 0
    for values in (bins.take(order, axis=1), margins.take(order, axis=1)):
        is_group_start[1:] |= (values[:, 1:] != values[:, :-1]).any(axis=0)
    first_indices = order[is_group_start]
    count_indices = (
        label_codes[order].astype(np.intp) * len(first_indices)
        + is_group_start.cumsum()
        - 1
    )
    counts = np.bincount(count_indices, minlength=len(margins) * len(first_indices))
    return {
        "bundles": bundle_features(bins.take(first_indices, axis=1)),
        "margins": margins.take(first_indices, axis=1),
        "counts": counts.astype(np.uint8).reshape(len(margins), -1),
        "hashes": hashes[order[count_indices.argsort()]],
    }


def _build_binned_block(
    setups: list[tuple[TrainingView, list, np.ndarray]], columns: dict[str, np.ndarray]
) -> list[dict]:
    """Build a block containing each model's grouped training rows and base margins."""
    block = []
    setup_keys = [
        (view, edges, base_coefs.tolist()) for view, edges, base_coefs in setups
    ]
    for key, (view, edges, base_coefs) in zip(setup_keys, setups):
        if (first_match := setup_keys.index(key)) < len(block):
            block.append(block[first_match])
        else:
            x, label_codes = view.take(columns)
            hashes = columns[ROW_HASH][view.chosen(columns)].view(np.uint64)
            block.append(
                _group_equivalent_rows(
                    to_bins(x, edges),
                    compute_base_margins(base_coefs, x),
                    label_codes,
                    hashes,
                )
            )
    return block


def _iter_margins(
    rows: dict, request: SimpleNamespace
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield consecutive slices of the groups with their margins at the start of the requested round."""
    bundles, finders = rows["bundles"], []
    for feature, cut, value in zip(*request.newer_rounds):
        finders += build_node_finders(
            bundles,
            get_reachable_bins(feature, cut, request.depth, *request.grid),
            value,
        )
    for group_slice, combinations in iter_slices(bundles):
        margins = rows["margins"][:, group_slice].copy()
        for finder in finders:
            for margin, leaf_values, bits in zip(
                margins, finder.value_of_bit, finder.bits(combinations)
            ):
                margin += leaf_values.take(bits, mode="wrap")
        yield group_slice, margins


def _update_margins(rows: dict, request: SimpleNamespace) -> dict:
    """Return `rows` with margins updated to the start of the requested round."""
    updated_margins = np.empty_like(rows["margins"])
    for group_slice, margins in _iter_margins(rows, request):
        updated_margins[:, group_slice] = margins
    return {**rows, "margins": updated_margins}


def _sample_gradients(rows: dict, request: SimpleNamespace) -> dict:
    """Subsample rows for a round and return only what its passes read: `bundles` and packed gradients (`words`)."""
    # Multiplying a row's hash by the round's odd salt keeps it uniform and is deterministic across retries.
    is_sampled = rows["hashes"] * request.row_salt <= int(request.row_sample * 2**64)
    # The cumulative count overflows, but the difference across any one group fits in a byte.
    cumulative_counts = np.zeros(len(is_sampled) + 1, np.uint8)
    np.cumsum(is_sampled.view(np.uint8), dtype=np.uint8, out=cumulative_counts[1:])
    group_end_counts = cumulative_counts.take(
        rows["counts"].astype(np.intp).cumsum(), mode="wrap"
    )
    counts = np.diff(group_end_counts, prepend=np.uint8(0)).reshape(
        rows["counts"].shape
    )
    packed_gradients = np.empty(counts.shape, np.int32)
    for group_slice, margins in _iter_margins(rows, request):
        packed_gradients[:, group_slice] = pack_gradients(
            margins, counts[:, group_slice]
        )
    sampled_groups = np.flatnonzero(counts.any(axis=0))
    return {
        "bundles": take_rows(rows["bundles"], sampled_groups),
        "words": packed_gradients.take(sampled_groups, axis=1, mode="wrap"),
    }


def _for_each_model(
    step: Callable, requests: Sequence, block: list[dict]
) -> list[dict | None]:
    """Apply `step` to each model's rows in the block, returning None for models that have finished training."""
    return [request and step(rows, request) for rows, request in zip(block, requests)]


def _iter_requested_groups(
    sample: dict, request: SimpleNamespace
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Yield (class, gradient statistics, cell indices per bundle) for each slice's groups in the requested nodes."""
    bundles, finders, (n_classes, n_nodes) = sample["bundles"], [], request.wanted.shape
    if request.level:
        reachable_bins = get_reachable_bins(
            request.feature, request.cut, request.level, *request.grid
        )
        finders = build_node_finders(
            bundles,
            reachable_bins[np.arange(n_classes)[:, None], request.wanted],
            request.wanted // 2,
        )
    for group_slice, combinations in iter_slices(bundles):
        packed_gradients = sample["words"][:, group_slice]
        group_sizes = unpack_group_sizes(packed_gradients)
        if not request.level:
            yield from (
                (label, unpack_gradients(class_gradients, group_sizes), combinations)
                for label, class_gradients in enumerate(packed_gradients)
            )
        for finder in finders:
            for label, bits in enumerate(finder.bits(combinations)):
                select_groups = partial(
                    np.ndarray.take, indices=np.flatnonzero(bits != 0), mode="wrap"
                )
                cells = list(map(select_groups, combinations))
                if n_nodes > 1:
                    node = finder.value_of_bit[label].take(
                        select_groups(bits), mode="wrap"
                    )
                    for bundle, cell in zip(bundles, cells):
                        cell += node * bundle.bins.shape[1]
                yield label, unpack_gradients(
                    select_groups(packed_gradients[label]), select_groups(group_sizes)
                ), cells


def _build_histogram(sample: dict, request: SimpleNamespace) -> np.ndarray:
    """Sum quantized gradients and Hessians by class, sampled column, requested node and bin."""
    (n_classes, n_nodes), (n_features, n_bins) = request.wanted.shape, request.grid
    bundle_histograms = [
        np.zeros((n_classes, n_nodes * bundle.bins.shape[1]), complex)
        for bundle in sample["bundles"]
    ]
    for label, grad_stats, cells in _iter_requested_groups(sample, request):
        for totals, cell in zip(bundle_histograms, cells):
            np.add.at(totals[label], cell, grad_stats)
    sums = np.zeros((n_features, n_classes * n_nodes * n_bins), complex)
    for bundle, totals in zip(sample["bundles"], bundle_histograms):
        nonzero_cells = np.flatnonzero(totals != 0)
        node = nonzero_cells // bundle.bins.shape[1]
        bin_offset = node * n_bins
        combination = nonzero_cells - node * bundle.bins.shape[1]
        grad_stats = totals.take(nonzero_cells)
        for feature, feature_bins in zip(bundle.features, bundle.bins):
            np.add.at(
                sums[feature],
                bin_offset + feature_bins.take(combination, mode="wrap"),
                grad_stats,
            )
    sums = sums.reshape(n_features, n_classes, n_nodes, n_bins)[
        request.columns, np.arange(n_classes)[:, None]
    ]
    return np.stack([sums.real, sums.imag]).astype(np.int64)


def _build_histograms(requests: Sequence, block: list[dict]) -> list[np.ndarray]:
    return [
        _build_histogram(rows, request)
        for rows, request in zip(block, requests)
        if request
    ]


class _ForestBuilder:
    """Driver-side training state for one boosted model."""

    def __init__(
        self, job: FitJob, edges: list[list[float]], start: np.ndarray
    ) -> None:
        self.settings = settings = job.learner
        shape = (settings.rounds, len(start))
        n_features = len(job.features)
        node_shape = (*shape, 2**settings.depth - 1)
        self.model = BoostedModel(
            job.training.labels,
            job.features,
            edges,
            start,
            feature=np.zeros(node_shape),
            cut=np.full(node_shape, NO_SPLIT),
            gain=np.zeros(node_shape),
            value=np.zeros((*shape, 2**settings.depth)),
        )
        column_rng, row_rng = np.random.default_rng(settings.seed).spawn(2)
        n_columns = max(1, int(n_features * settings.column_sample))
        self._columns = np.sort(
            column_rng.random((*shape, n_features)).argsort()[..., :n_columns]
        )
        self._row_salts = row_rng.integers(
            2**64, size=settings.rounds, dtype=np.uint64
        ) | np.uint64(1)
        self._grid = (n_features, settings.bins)
        self._parents = self._right_is_lighter = None

    def levels(self, number: int) -> int:
        """Return how many passes the model needs in round `number`."""
        return self.settings.depth if number < self.settings.rounds else 0

    def round_request(self, number: int, rounds_cached: int) -> SimpleNamespace | None:
        """Build a round's request: its row sampling parameters and the trees not yet applied to the cached margins."""
        if not self.levels(number):
            return None
        model = self.model
        pending_rounds = slice(rounds_cached, number)
        return SimpleNamespace(
            newer_rounds=(
                model.feature[pending_rounds],
                model.cut[pending_rounds],
                model.value[pending_rounds],
            ),
            depth=self.settings.depth,
            row_salt=self._row_salts[number],
            row_sample=self.settings.row_sample,
            grid=self._grid,
        )

    def level_request(self, number: int, level: int) -> SimpleNamespace | None:
        """Build a level's request: the round's splits so far, sampled columns and node indices to aggregate (`wanted`)."""
        if level >= self.levels(number):
            return None
        node_indices = np.zeros((len(self.model.labels), 1), np.intp)
        if level:
            node_indices = np.arange(0, 2**level, 2) + self._right_is_lighter
        return SimpleNamespace(
            level=level,
            wanted=node_indices,
            feature=self.model.feature[number],
            cut=self.model.cut[number],
            columns=self._columns[number],
            grid=self._grid,
        )

    def grow(self, number: int, level: int, histogram: np.ndarray) -> None:
        """Grow a round's trees by one level using the histogram computed for `level_request`."""
        if level:
            left = np.where(
                self._right_is_lighter[:, None, :, None],
                self._parents - histogram,
                histogram,
            )
            histogram = np.stack([left, self._parents - left], axis=-2).reshape(
                *left.shape[:3], 2**level, -1
            )
        self._split_level(number, level, histogram)
        self._parents = histogram

    def _split_level(self, number: int, level: int, histogram: np.ndarray) -> None:
        settings = self.settings
        model = self.model
        nodes = level_nodes(level)
        # Gradient and Hessian sums on each side of a split, by class, node and candidate split.
        left = (
            histogram.swapaxes(2, 3)
            .cumsum(axis=-1)
            .reshape(2, len(model.labels), 2**level, -1)
        )
        parent = left[..., -1:]
        right = parent - left

        def compute_structure_score(grad_stats: np.ndarray) -> np.ndarray:
            return grad_stats[0] ** 2 / (grad_stats[1] + settings.l2)

        meets_min_child_weight = (
            np.minimum(left[1], right[1]) >= settings.min_child_weight
        )
        gains = meets_min_child_weight * (
            compute_structure_score(left)
            + compute_structure_score(right)
            - compute_structure_score(parent)
        )
        best_split = gains.argmax(axis=-1)
        gain = gains.max(axis=-1)
        column_index, cut = np.divmod(best_split, settings.bins)
        model.feature[number, :, nodes] = np.take_along_axis(
            self._columns[number], column_index, axis=1
        )
        model.cut[number, :, nodes] = np.where(gain > 0, cut, NO_SPLIT)
        model.gain[number, :, nodes] = gain
        best_left = np.where(
            gain[..., None] > 0,
            np.take_along_axis(left, best_split[None, ..., None], -1),
            parent,
        )
        self._right_is_lighter = 2 * best_left[1, ..., 0] > parent[1, ..., 0]
        if level == settings.depth - 1:
            leaf_stats = np.concatenate(
                [best_left, parent - best_left], axis=-1
            ).reshape(2, len(model.labels), -1)
            model.value[number] = (
                -settings.learning_rate * leaf_stats[0] / (leaf_stats[1] + settings.l2)
            )


def _compute_bin_edges(
    rows: DataFrame, jobs: Sequence[FitJob]
) -> list[list[list[float]]]:
    """Compute bin edges per job and feature as the distinct approximate quantiles of the job's training rows."""
    job_keys = [(job.training, tuple(job.features), job.learner.bins) for job in jobs]
    edges_by_key = {}
    for training, features, bins in dict.fromkeys(job_keys):
        quantiles = rows.filter(training.condition).approxQuantile(
            list(map(quoted, features)), [edge / bins for edge in range(1, bins)], 1e-4
        )
        edges_by_key[training, features, bins] = [
            sorted(set(edges)) for edges in quantiles
        ]
    return [edges_by_key[key] for key in job_keys]


def boost(
    rows: DataFrame, jobs: Sequence[FitJob], base_coefs: Sequence[np.ndarray]
) -> list[BoostedModel]:
    """Fit the trees for all `jobs` in shared passes, starting from the linear base margins defined by `base_coefs`."""
    training_df, views = select_shared_columns(rows, jobs)
    edges = _compute_bin_edges(rows, jobs)
    builders = list(map(_ForestBuilder, jobs, edges, base_coefs))
    setups = list(zip(views, edges, base_coefs))
    n_rows = max(job.training.size for job in jobs)
    rounds_cached = passes_since_update = 0
    repartition = partial(alike_together, setups, n_rows)
    with Blocks(
        training_df,
        n_rows,
        partial(_build_binned_block, setups),
        _BLOCK_ROWS,
        repartition,
    ) as blocks:
        for round_index in range(max(job.learner.rounds for job in jobs)):
            if passes_since_update >= _PASSES_PER_UPDATE:
                requests = [
                    builder.round_request(round_index, rounds_cached)
                    for builder in builders
                ]
                blocks.update(partial(_for_each_model, _update_margins, requests))
                rounds_cached, passes_since_update = round_index, 0
            requests = [
                builder.round_request(round_index, rounds_cached)
                for builder in builders
            ]
            blocks.derive(partial(_for_each_model, _sample_gradients, requests))
            for level in range(
                max(builder.levels(round_index) for builder in builders)
            ):
                requests = [
                    builder.level_request(round_index, level) for builder in builders
                ]
                active_builders = [
                    builder for builder, request in zip(builders, requests) if request
                ]
                for builder, histogram in zip(
                    active_builders,
                    blocks.sum(partial(_build_histograms, requests)),
                    strict=True,
                ):
                    builder.grow(round_index, level, QUANTIZATION_STEP * histogram)
                passes_since_update += 1
    return [builder.model for builder in builders]

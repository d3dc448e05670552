"""Test the gradient boosting numerics that run inside model tasks against naive reference implementations."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from mudcast.models import boosting
from mudcast.models.boosting import Cuts, BoostingParams, BinnedRows, fit_nodes
from mudcast.models.ensemble import Ensemble
from tests.helpers import NODE_ARROW_TYPE, make_leaf_node, make_split_node

FEATURE_NAMES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def sample():
    """Return noisy training data with many ties, a constant column and a mostly zero column."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 5)).round(1)
    values[:, 3], values[:, 4] = 7.0, np.maximum(values[:, 4] - 0.5, 0)
    margin = 2 * values[:, 0] - 3 * values[:, 4] + values[:, 1] * values[:, 2]
    return values, (rng.random(400) < 1 / (1 + np.exp(-margin))).astype(int)


def to_feature_table(values):
    return pa.table(dict(zip(FEATURE_NAMES, values.T)))


def fit_model_batch(values, target, counts, pos_weight, param_sets):
    """Fit one model per parameter set, each with its own row ``counts``, and return the nodes of each model."""
    binned_rows = BinnedRows(Cuts.of(values), values)
    class_counts = [
        [
            np.bincount(binned_rows.merged, row_counts * (target == label))
            for row_counts in counts
        ]
        for label in (0, 1)
    ]
    return fit_nodes(
        binned_rows, np.array(class_counts), pos_weight, param_sets
    ).to_pylist()


def fit(values, target, params, pos_weight=1.0, count=1):
    """Fit a single model and return its nodes with null fields dropped."""
    (nodes,) = fit_model_batch(values, target, [count], pos_weight, [params])
    return [
        {name: value for name, value in node.items() if value is not None}
        for node in nodes
    ]


def make_ensemble(nodes, base_margin=0.0):
    return Ensemble(FEATURE_NAMES, base_margin, pa.array(nodes, NODE_ARROW_TYPE))


def brute_force_boost(values, target, sample_weight, params, nodes):
    """Return the margins from exact greedy boosting, trying every value of every feature as a split at each node.

    Small nodes often have several equally good splits. Ties are broken by following the split chosen in ``nodes``.
    """
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}
    split_masks = [
        column < value
        for column in values.T
        for value in np.unique(column.round(6))[::-1] - 1e-7
    ]

    def soft_threshold_neg_gradient(mask):
        return -np.sign(gradient[mask].sum()) * max(
            abs(gradient[mask].sum()) - params.l1, 0
        )

    def score_node(mask):
        return soft_threshold_neg_gradient(mask) ** 2 / (
            hessian[mask].sum() + params.l2
        )

    def grow_tree(mask, depth, node):
        candidate_splits = (
            [(mask & below, mask & ~below) for below in split_masks] if depth else []
        )
        valid_splits = [
            split
            for split in candidate_splits
            if all(hessian[side].sum() >= params.min_child_weight for side in split)
        ]
        best_score = max(
            [
                score_node(mask),
                *(score_node(yes) + score_node(no) for yes, no in valid_splits),
            ]
        )
        if "feature" in node:
            below = values[:, node["feature"]] < node["threshold"]
            yes, no = next(
                split for split in valid_splits if (split[0] == mask & below).all()
            )
            assert score_node(yes) + score_node(no) == pytest.approx(
                best_score, rel=1e-5
            )
            children = (
                nodes_by_id[node["tree"], node[side]]
                for side in ("yes_node", "no_node")
            )
            return sum(map(grow_tree, (yes, no), 2 * [depth - 1], children))
        assert score_node(mask) == pytest.approx(best_score, rel=1e-5, abs=1e-5)
        return (
            mask * soft_threshold_neg_gradient(mask) / (hessian[mask].sum() + params.l2)
        )

    margin = np.zeros(len(target))
    for tree in range(params.trees):
        probability = 1 / (1 + np.exp(-margin))
        gradient, hessian = sample_weight * (
            probability - target
        ), sample_weight * probability * (1 - probability)
        margin += params.learning_rate * grow_tree(
            np.ones(len(target), bool), params.depth, nodes_by_id[tree, 0]
        )
    return margin


@pytest.mark.parametrize("count", [1, 1000], ids=["light", "heavy"])
@pytest.mark.parametrize(
    "setting",
    [
        BoostingParams(12, 3, 5, 0.3, 2, 1),
        BoostingParams(8, 4, 2, 0.05, 3, 3),
        BoostingParams(5, 2, 49, 0.5, 2, 0),
    ],
)
def test_boosting_matches_brute_force(sample, setting, count):
    values, target = sample
    nodes = fit(values, target, setting, 0.73, count)
    expected = brute_force_boost(
        values, target, count * np.where(target, 0.73, 1.0), setting, nodes
    )
    np.testing.assert_allclose(
        make_ensemble(nodes).margins(to_feature_table(values)), expected, atol=1e-4
    )


def test_fit_is_independent_of_other_models_and_rows_in_batch(sample):
    values, target = sample
    param_sets = [
        BoostingParams(9, 2, 3),
        BoostingParams(6, 4, 1, 0.3),
        BoostingParams(2, 1, 40),
    ]
    counts = np.random.default_rng(8).integers(0, [[2], [9], [2]], (3, 400))
    individual_fits = [
        fit_model_batch(
            values[row_counts > 0],
            target[row_counts > 0],
            [row_counts[row_counts > 0]],
            0.73,
            [params],
        )[0]
        for row_counts, params in zip(counts, param_sets)
    ]
    assert fit_model_batch(values, target, counts, 0.73, param_sets) == individual_fits


@pytest.mark.parametrize(
    ("nodes_at_once", "strip_rows"), [(1, 1), (7, 5), (1000, 1000)]
)
def test_trees_are_independent_of_node_batch_and_strip_sizes(
    sample, monkeypatch, nodes_at_once, strip_rows
):
    param_sets = [
        BoostingParams(6 - i // 10, 1 + i % 7, 1 + i % 3, 0.3) for i in range(40)
    ]
    counts = np.random.default_rng(5).integers(0, 3, (40, 400))
    baseline = fit_model_batch(*sample, counts, 0.73, param_sets)
    monkeypatch.setattr(boosting, "NODES_AT_ONCE", nodes_at_once)
    monkeypatch.setattr(boosting, "STRIP_ROWS", strip_rows)
    assert fit_model_batch(*sample, counts, 0.73, param_sets) == baseline


@pytest.mark.parametrize("cuts", [255, 256, 257, 2**16 - 1, 2**16, 2**16 + 1])
def test_finds_last_split_at_integer_width_boundaries(cuts):
    values = np.zeros((cuts + 1, 5))
    values[:, 0] = np.arange(cuts + 1)
    nodes = fit(values, values[:, 0] == 0, BoostingParams(2, 1, 0, 0.1, 0, 0))
    assert [node["threshold"] for node in nodes if "feature" in node] == pytest.approx(
        [1, 1], abs=1e-6
    )
    first_leaf, second_leaf = (node["leaf"] for node in nodes if node["node"] == 1)
    assert (first_leaf, second_leaf) == pytest.approx(
        (0.2, 0.1 * (1 + np.exp(-0.2))), rel=1e-2
    )


def test_learns_half_inch_threshold_to_nearest_hundredth():
    values = np.random.default_rng(2).normal(size=(600, 5))
    values[:, 0] = np.append(np.zeros(450), np.arange(1, 151) / 100)
    model = make_ensemble(
        fit(values, (values[:, 0] < 0.5).astype(int), BoostingParams())
    )
    dry_margin, wet_margin = model.margins(
        to_feature_table(np.array([[0.49, 0, 0, 0, 0], [0.5, 0, 0, 0, 0]]))
    )
    assert dry_margin > 1 and wet_margin < -1


def test_fitted_trees_respect_hyperparameters(sample):
    values, target = sample
    nodes = fit(values, target, BoostingParams(30, 2, 8))
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}
    assert {node["tree"] for node in nodes} == set(range(30))
    assert make_ensemble(nodes).depth == 2
    assert min(node["cover"] for node in nodes) >= 8
    for node in (node for node in nodes if "feature" in node):
        assert node["gain"] > 0 and node["feature"] != 3
        assert node["cover"] == sum(
            nodes_by_id[node["tree"], node[side]]["cover"]
            for side in ("yes_node", "no_node")
        )


@pytest.mark.parametrize(
    "target", [[1, 1, 1, 1], [0, 1, 0, 1]], ids=["one class", "no signal"]
)
def test_unsplittable_rows_give_leaf_only_model(target):
    values = np.ones((4, 5))
    target = np.array(target, float)
    unregularised_params = BoostingParams(50, 3, 0, 1.0, 0, 0)
    model = make_ensemble(fit(values, target, unregularised_params))
    assert model.depth == 0
    assert 1 / (1 + np.exp(-model.margins(to_feature_table(values)))) == pytest.approx(
        4 * [target.mean()], abs=1e-4
    )


@pytest.mark.parametrize("least_weight", [2, 15, 30, 49])
def test_merging_equivalent_rows_gives_bit_identical_margins(sample, least_weight):
    """Rounded values repeat across folds and targets, so a merged row has a different count in each fit."""
    values = sample[0].round()
    target = sample[1]
    param_sets = 5 * [BoostingParams(20, 4, least_weight, 0.1)]
    binned_rows = BinnedRows(Cuts.of(values), values)
    held_out_counts = np.zeros((2, 5, len(binned_rows)), int)
    np.add.at(held_out_counts, (target, np.arange(400) % 5, binned_rows.merged), 1)
    counts = held_out_counts.sum(axis=1, keepdims=True) - held_out_counts
    merged_rows, merged_counts, copies = boosting.merge_equivalent_rows(
        boosting.usable_cuts(binned_rows, counts, 0.73, param_sets), values, counts
    )
    *_, full_result = boosting.boost(binned_rows, counts, 0.73, param_sets)
    *_, merged_result = boosting.boost(
        merged_rows, merged_counts, 0.73, param_sets, copies
    )
    assert len(merged_rows) < len(binned_rows)
    np.testing.assert_array_equal(
        merged_result.margin[:, merged_rows.merged], full_result.margin
    )


def test_ensemble_matches_hand_computed_values():
    nodes = [
        make_split_node(0, 0, 0, 0.25, 1, 2, 30, 100),
        make_leaf_node(0, 1, 1.0, 75),
        make_leaf_node(0, 2, -1.0, 25),
    ]
    nodes += [
        make_split_node(1, 0, 1, 1.0, 1, 2, 10, 100),
        make_leaf_node(1, 1, 0.5, 50),
        make_leaf_node(1, 2, -0.5, 50),
    ]
    model = make_ensemble(nodes)
    row_on_threshold = [0.25, 0.4, 0, 0, 0]
    row_with_nan = [0.0, np.nan, 0, 0, 0]
    feature_table = to_feature_table(np.array([row_on_threshold, row_with_nan]))
    assert model.staged_margins(feature_table).tolist() == [[0, -1, -0.5], [0, 1, 0.5]]
    assert model.expected_margin() == 0.5
    assert [values[0] for values in model.attributions(feature_table)] == pytest.approx(
        [-1.5, 0.5, 0, 0, 0]
    )


def test_attributions_match_brute_force_shapley_values(sample):
    values, target = sample
    nodes = fit(values, target, BoostingParams(3, 6, 1, 0.5, 1, 0))
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}

    def compute_expectation(row, coalition, tree, node_id=0):
        node = nodes_by_id[tree, node_id]
        if "leaf" in node:
            return node["leaf"]
        yes, no = node["yes_node"], node["no_node"]
        if node["feature"] in coalition:
            return compute_expectation(
                row,
                coalition,
                tree,
                yes if row[node["feature"]] < node["threshold"] else no,
            )
        return (
            sum(
                nodes_by_id[tree, child]["cover"]
                * compute_expectation(row, coalition, tree, child)
                for child in (yes, no)
            )
            / node["cover"]
        )

    def evaluate_coalition(row, coalition):
        return sum(compute_expectation(row, coalition, tree) for tree in range(3))

    def compute_shapley_value(row, feature):
        coalitions = [order[: order.index(feature)] for order in permutations(range(5))]
        return np.mean(
            [
                evaluate_coalition(row, (*coalition, feature))
                - evaluate_coalition(row, coalition)
                for coalition in coalitions
            ]
        )

    model = make_ensemble(nodes, 0.3)
    rows = values[:4]
    actual = np.array(model.attributions(to_feature_table(rows)))
    np.testing.assert_allclose(
        actual,
        [[compute_shapley_value(row, feature) for row in rows] for feature in range(5)],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        model.expected_margin() + actual.sum(axis=0),
        model.margins(to_feature_table(rows)),
        atol=1e-12,
    )


def test_attributions_are_additive_with_forty_features():
    values = np.random.default_rng(9).normal(size=(300, 40)).round(1)
    feature_names = [f"x{i}" for i in range(40)]
    nodes = fit(values, values.sum(axis=1) > 0, BoostingParams(20, 4, 2))
    model = Ensemble(feature_names, 0.0, pa.array(nodes, NODE_ARROW_TYPE))
    feature_table = pa.table(dict(zip(feature_names, values.T)))
    np.testing.assert_allclose(
        model.expected_margin() + sum(model.attributions(feature_table)),
        model.margins(feature_table),
        atol=1e-12,
    )


@pytest.mark.parametrize("cuts_at_once", [1, 7, 10_000])
def test_trees_are_independent_of_split_batch_size(sample, monkeypatch, cuts_at_once):
    baseline = fit(*sample, BoostingParams(6, 4, 2, 0.3))
    monkeypatch.setattr(boosting, "CUTS_AT_ONCE", cuts_at_once)
    assert fit(*sample, BoostingParams(6, 4, 2, 0.3)) == baseline


def test_unreached_nodes_are_not_evaluated(sample, monkeypatch):
    """A cover of 100 allows only two leaves of at least 40, so each tree has 3 of the 255 nodes its depth permits."""
    original_pull, gradient_sizes = boosting._pull, []

    def pull_spy(gradient, l1):
        gradient_sizes.append(gradient.size)
        return original_pull(gradient, l1)

    monkeypatch.setattr(boosting, "_pull", pull_spy)
    assert len(fit(*sample, BoostingParams(4, 7, 40))) == 4 * 3
    assert max(gradient_sizes) == 3


@pytest.mark.parametrize("strip_rows", [1, 16, 100])
def test_no_branch_sums_are_exact_with_tied_values(monkeypatch, strip_rows):
    monkeypatch.setattr(boosting, "STRIP_ROWS", strip_rows)
    rng = np.random.default_rng(6)
    tied_values = np.repeat(np.arange(40), np.arange(40, 0, -1))
    values = np.column_stack(
        [tied_values, np.ones(len(tied_values)), rng.permutation(len(tied_values))]
    )
    row_stats = rng.integers(-(2**19), 2**21, (2, 3, len(tied_values)), "i4")
    cuts = Cuts.of(values)
    binned_rows = BinnedRows(cuts, values)
    expected = row_stats[:, :, binned_rows.merged] @ (
        values[:, cuts.feature] >= cuts.threshold
    ).astype(int)
    np.testing.assert_array_equal(
        binned_rows.no_sums(row_stats), expected.transpose(0, 2, 1)
    )


@pytest.mark.parametrize("cells_at_once", [1, 1000])
def test_trees_are_independent_of_margin_batch_size(sample, monkeypatch, cells_at_once):
    param_sets = [BoostingParams(7 - i, 3, 2, 0.3) for i in range(7)]
    counts = np.random.default_rng(7).integers(0, 3, (7, 400))
    baseline = fit_model_batch(*sample, counts, 0.73, param_sets)
    monkeypatch.setattr(boosting, "CELLS_AT_ONCE", cells_at_once)
    assert fit_model_batch(*sample, counts, 0.73, param_sets) == baseline

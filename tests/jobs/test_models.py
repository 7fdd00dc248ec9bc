"""Evaluate the models on held-out rows against NumPy reference fits."""

import numpy as np
import pytest

from skyledger.plans.models.colours import cluster_colours
from skyledger.plans.models.supervised import (
    classify_stars_and_galaxies,
    fill_ellipticity,
)
from skyledger.registry import QUERIES
from skyledger.sources.tables import read_table
from tests.support.tables import make_catalog_line, make_single_file_table

MAGNITUDES = range(9, 15)
ELLIPTICITIES = range(50, 55)
MORPHOLOGY_POSITIONS = [*MAGNITUDES, *range(21, 33)]


def extract_features(lines_df, rows, positions) -> np.ndarray:
    fields_by_line = {row[:2]: row.line_text.split(",") for row in lines_df.collect()}
    return np.array(
        [
            [
                float(fields_by_line[row[:2]][position - 1].strip().rstrip("dDfF"))
                for position in positions
            ]
            for row in rows
        ]
    )


def split(lines_df, rows, positions, target_col):
    """Yield the design matrix (with intercept) and targets for the training set, then the test set."""
    for split_name in ("train", "test"):
        split_rows = [row for row in rows if row.row_use == split_name]
        yield np.c_[
            extract_features(lines_df, split_rows, positions), np.ones(len(split_rows))
        ], np.array([row[target_col] for row in split_rows])


def make_synthetic_catalog(spark, positions, features, **columns):
    """Build a catalog with one line per feature row; ``shape`` and ``label`` supply one value per line."""
    lines = [
        make_catalog_line(
            n,
            shape=columns.get("shape", [0.5] * len(features))[n],
            others=dict(zip(positions, row)),
        )
        for n, row in enumerate(features)
    ]
    if "label" in columns:
        lines = [
            f"{line.rpartition(',')[0]},{label}"
            for line, label in zip(lines, columns["label"])
        ]
    return make_single_file_table(spark, lines)


def test_ellipticity_error_matches_least_squares_baseline(spark, datasets):
    rows = QUERIES["ellipticity_fill_model"](spark, datasets["ordinary"]).collect()
    lines_df = read_table(spark, datasets["ordinary"], "catalog_lines")
    (x_train, y_train), (x_test, y_test) = split(
        lines_df, rows, ELLIPTICITIES, "measured"
    )
    errors = np.array([row.predicted for row in rows if row.row_use == "test"]) - y_test
    assert np.linalg.norm(errors) <= 1.02 * np.linalg.norm(
        x_test @ np.linalg.lstsq(x_train, y_train)[0] - y_test
    )
    assert all(
        (row.row_use == "fill") == (row.measured is None) and np.isfinite(row.predicted)
        for row in rows
    )


def test_ellipticity_model_is_fitted_on_training_rows_only(spark):
    features = np.random.default_rng(1).uniform(-0.4, 0.4, (60, 5))
    features[:, 4] = features[:, 3]
    shapes = [0.9 if n % 5 == 0 else row[0] + row[3] for n, row in enumerate(features)]
    shapes[1:5] = ["", "-1", "NaN", "1"]
    rows = (
        fill_ellipticity(
            make_synthetic_catalog(spark, ELLIPTICITIES, features, shape=shapes)
        )
        .orderBy("line_no")
        .collect()
    )
    assert [row.row_use for row in rows[:7]] == [
        "test",
        "fill",
        "fill",
        "fill",
        "fill",
        "test",
        "train",
    ]
    assert [row.predicted for row in rows] == pytest.approx(
        features[:, 0] + features[:, 3], abs=1e-4
    )


def test_classifier_accuracy_matches_logistic_regression_baseline(spark, datasets):
    rows = QUERIES["star_galaxy_classifier"](spark, datasets["ordinary"]).collect()
    lines_df = read_table(spark, datasets["ordinary"], "catalog_lines")
    (x_train, y_train), (x_test, y_test) = split(
        lines_df, rows, MORPHOLOGY_POSITIONS, "label"
    )
    weights = np.zeros(x_train.shape[1])
    for _ in range(30):
        p = (1 + np.tanh(x_train @ weights / 2)) / 2
        weights += np.linalg.lstsq(
            x_train.T * (p * (1 - p)) @ x_train, x_train.T @ (y_train - p)
        )[0]
    accuracy = np.mean(
        [row.predicted == row.label for row in rows if row.row_use == "test"]
    )
    assert accuracy >= np.mean((x_test @ weights >= 0) == y_test) - 0.01
    assert all(
        0 <= row.p_galaxy <= 1 and row.predicted == (row.p_galaxy >= 0.5)
        for row in rows
    )


def test_classifier_handles_separable_classes_and_invalid_labels(spark):
    features = np.random.default_rng(2).normal(20, 1, (200, len(MORPHOLOGY_POSITIONS)))
    is_galaxy = np.arange(200) % 2
    features[:, -1] += 20 * is_galaxy
    labels = [0, "", " 0", "1.0", "2", *is_galaxy[5:]]
    lines_df = make_synthetic_catalog(
        spark, MORPHOLOGY_POSITIONS, features, label=labels
    )
    rows = classify_stars_and_galaxies(lines_df).orderBy("line_no").collect()
    assert [row.row_use for row in rows[:7]] == [
        "test",
        "score",
        "score",
        "score",
        "score",
        "test",
        "train",
    ]
    assert [row.predicted for row in rows] == list(is_galaxy)


@pytest.mark.parametrize(
    ("labels", "predicted"), [(["1", "", ""], None), (["0", "1", "1"], 1)]
)
def test_classifier_handles_empty_or_single_class_training_set(
    spark, labels, predicted
):
    rows = classify_stars_and_galaxies(
        make_synthetic_catalog(
            spark, MORPHOLOGY_POSITIONS, [[20] * 18] * 3, label=labels
        )
    ).collect()
    assert [(row.p_galaxy, row.predicted) for row in rows] == [
        (predicted, predicted)
    ] * 3


def test_colour_clustering_cost_matches_best_of_ten_kmeans_runs(spark, datasets):
    rows = QUERIES["colour_clusters"](spark, datasets["ordinary"]).collect()
    colours = -np.diff(
        extract_features(
            read_table(spark, datasets["ordinary"], "catalog_lines"), rows, MAGNITUDES
        )
    )

    def compute_squared_distances(clusters):
        centroids = np.array(
            [
                colours[clusters == cluster].mean(axis=0)
                for cluster in np.unique(clusters)
            ]
        )
        return ((colours[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(
            colours, 5, replace=False
        )
        clusters = (
            ((colours[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(200):
            clusters = compute_squared_distances(clusters).argmin(axis=1)
        return compute_squared_distances(clusters).min(axis=1).sum()

    assignments = np.array([row.cluster_no for row in rows])
    assert set(assignments) == set(range(5))
    assert (
        np.mean(compute_squared_distances(assignments).argmin(axis=1) == assignments)
        >= 0.98
    )
    assert compute_squared_distances(assignments)[
        np.arange(len(assignments)), assignments
    ].sum() <= 1.05 * min(map(compute_kmeans_cost, range(10)))


@pytest.mark.parametrize("n_colours", [1, 3, 5])
def test_clustering_separates_rare_colours_and_drops_invalid_magnitudes(
    spark, n_colours
):
    common = [[20] * 6] * 4000
    rare = [[20 + n / 100, *[20] * 5] for n in range(1, n_colours)]
    invalid = [[text, *[20] * 5] for text in ("0", "40", "NaN", "", "junk")]
    rows = (
        cluster_colours(
            make_synthetic_catalog(spark, MAGNITUDES, common + rare + invalid)
        )
        .orderBy("line_no")
        .collect()
    )
    assert len(rows) == len(common + rare)
    assert len({row.cluster_no for row in rows[: len(common)]}) == 1
    assert {row.cluster_no for row in rows} == set(range(n_colours))


@pytest.mark.parametrize(
    "name", ["ellipticity_fill_model", "star_galaxy_classifier", "colour_clusters"]
)
def test_models_handle_edge_case_and_empty_tables(spark, datasets, name):
    assert QUERIES[name](spark, datasets["awkward"]).collect()
    assert not QUERIES[name](spark, datasets["empty"]).collect()


@pytest.mark.parametrize("scale", [1e-200, 1e13, 1e200])
def test_predictions_are_invariant_to_feature_scale(spark, scale):
    features = np.random.default_rng(3).uniform(
        -0.4, 0.4, (200, len(MORPHOLOGY_POSITIONS))
    )
    shapes = features[:, 0] - features[:, 3]
    is_galaxy = np.arange(200) % 2
    imputed_df = fill_ellipticity(
        make_synthetic_catalog(spark, ELLIPTICITIES, scale * features, shape=shapes)
    )
    assert [
        row.predicted for row in imputed_df.orderBy("line_no").collect()
    ] == pytest.approx(shapes, abs=1e-4)
    features[:, -1] += 5 * is_galaxy
    classified_df = classify_stars_and_galaxies(
        make_synthetic_catalog(
            spark, MORPHOLOGY_POSITIONS, scale * features, label=is_galaxy
        )
    )
    assert [
        row.predicted for row in classified_df.orderBy("line_no").collect()
    ] == list(is_galaxy)

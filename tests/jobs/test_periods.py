"""Validate the period search against a least-squares fit at every trial period."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.registry import QUERIES
from skyledger.sources.tables import table_path
from tests.support import plain
from tests.support.settings import LARGE_DATA_SETTINGS, settings


def load_searchable_curves(data_dir: str) -> dict[str, np.ndarray]:
    curves = defaultdict(list)
    for fields in plain.parse_records(
        pq.read_table(table_path(data_dir, "exposure_lines"))["line_text"].to_pylist()
    ):
        if (
            len(fields) >= 6
            and None
            not in (point := [plain.parse_finite(fields[index]) for index in (2, 3, 5)])
            and point[1] > 0
        ):
            curves[fields[0]].append(point)
    curve_arrays = {key: np.array(points).T for key, points in curves.items()}
    return {
        key: curve
        for key, curve in curve_arrays.items()
        if len(set(curve[0])) > 1 and len(set(curve[2])) >= 20
    }


def compute_reference_powers(
    flux: np.ndarray, error: np.ndarray, time: np.ndarray
) -> dict[float, float]:
    def compute_chi2(*terms):
        design = np.column_stack([np.ones_like(time), *terms]) / error[:, None]
        target = (flux - flux[0]) / error
        return np.square(
            design @ np.linalg.lstsq(design, target, rcond=1e-10)[0] - target
        ).sum()

    phases = {200 / k: 2 * np.pi * time * k / 200 for k in range(20, 1001)}
    constant_chi2 = compute_chi2()
    return {
        period: 1 - compute_chi2(np.cos(phase), np.sin(phase)) / constant_chi2
        for period, phase in phases.items()
    }


@pytest.mark.parametrize(
    ("name", "setup"),
    [
        ("ordinary", {}),
        ("awkward", {}),
        ("awkward", LARGE_DATA_SETTINGS),
        ("empty", {}),
    ],
)
def test_best_period_matches_least_squares_reference(spark, datasets, name, setup):
    with settings(spark, setup):
        rows = QUERIES["light_curve_periods"](spark, datasets[name]).collect()
    curves = load_searchable_curves(datasets[name])
    assert sorted(row[:2] for row in rows) == sorted(
        (key, curve.shape[1]) for key, curve in curves.items()
    )
    for key, _, power, period in rows:
        powers = compute_reference_powers(*curves[key])
        assert (power, powers[period]) == pytest.approx(
            [max(powers.values())] * 2, abs=1e-7
        )

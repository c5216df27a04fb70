"""Tests for clustering series by seasonal profile."""

import numpy as np
import pytest
from pytest import approx

from tallyhouse.queries.series import seasonal_shape_clusters
from tests.brute_force import monthly_series
from tests.building import collect_sorted_rows, make_order_lines
from tests.odd_tables import write_tables


@pytest.fixture
def one_peak_dir(tmp_path) -> str:
    """Write nine series with distinct seasonal profiles that all peak in the same month."""
    series = {f"s{n}": ([100 + n * n] + [10] * 11) * 2 for n in range(9)}
    return write_tables(tmp_path / "in", {"order_lines": make_order_lines(series)})


@pytest.fixture
def two_shapes_dir(tmp_path) -> str:
    """Write scaled copies of two seasonal profiles, plus series ineligible for clustering."""
    series = {f"a{n}": [0.1 * n] * 24 for n in (10, 30, 70)} | {
        "zero": [0] * 24,
        "short": [1] * 23,
    }
    series |= {f"b{n}": [n * (t % 12) for t in range(24)] for n in range(1, 8)}
    return write_tables(tmp_path / "in", {"order_lines": make_order_lines(series)})


def compute_inertia(profiles: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        profiles[labels == n].var(axis=0).sum() * (labels == n).sum()
        for n in set(labels)
    )


@pytest.mark.parametrize(
    "folder", ["medium_dir", "odd_dir", "one_peak_dir", "two_shapes_dir"]
)
def test_clusters_converge_with_inertia_no_worse_than_peak_month_baseline(
    spark, warehouse, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for name, series in sorted(monthly_series(data_dir).items()):
        if series.n_obs >= 24 and sum(series.y) > 0:
            month_indices = [month_start.month - 1 for month_start in series.months]
            expected[name] = (
                np.bincount(month_indices, series.y)
                / np.bincount(month_indices)
                / np.mean(series.y)
            )
    profiles = np.array(list(expected.values()))

    rows = collect_sorted_rows(seasonal_shape_clusters(spark, data_dir, warehouse))
    names, peak_months, labels, distances = map(np.array, zip(*rows))
    num_clusters = min(6, len(np.unique(profiles.round(9), axis=0)))
    assert list(names) == list(expected) and set(labels) == set(range(num_clusters))
    assert list(peak_months) == list(profiles.round(12).argmax(axis=1) + 1)

    centroids = np.array(
        [profiles[labels == n].mean(axis=0) for n in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == approx(centroid_distances[range(len(labels)), labels], abs=1e-9)
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        compute_inertia(profiles, labels)
        <= compute_inertia(profiles, (peak_months - 1) // 2) + 1e-9
    )
    assert collect_sorted_rows(warehouse.table("seasonal_patterns").read()) == [
        (n, (labels == n).sum(), approx(centroids[n])) for n in range(num_clusters)
    ]


def test_empty_input_returns_no_clusters(spark, empty_dir):
    assert seasonal_shape_clusters(spark, empty_dir).isEmpty()

"""Forecasts per station and per month: quality, independence of other rows, saved models."""

from __future__ import annotations

import os

import numpy as np
import pytest
from uvlake.functions.forest import fit_forest, predict_forest


@pytest.fixture(scope="module")
def history_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_one_tree_finds_the_steps_of_a_function():
    x = np.arange(40.0)
    features, label = np.stack([x, x % 4], axis=1), np.where(x < 16, 1.0, 5.0) + (x % 4 == 3)
    forest = fit_forest(features, label, np.full(40, 1000.0), trees=3, depth=3, max_bins=64, seed=1)
    assert np.allclose(predict_forest(forest, features, 3), label)


def test_equal_rows_give_one_leaf():
    forest = fit_forest(np.ones((1, 3)), np.array([4.0]), np.array([2.0]), trees=5, depth=4, max_bins=8, seed=1)
    assert predict_forest(forest, np.zeros((2, 3)), 5).tolist() == [4.0, 4.0]

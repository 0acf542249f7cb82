import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.builders import day, create_df
from tests.test_training import stored
from wickmill.learning.forest import fit_forest

FEATURES = ["noise", "planted", "constant"]


def make_examples(spark, count: int, seed: int, symbols: str = "A"):
    values = np.random.default_rng(seed).normal(size=(count, 2)).tolist()
    rows = [
        (s, day(n), *v, 1.0, int(v[1] > 0))
        for s in symbols
        for n, v in enumerate(values)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return create_df(
        spark, f"symbol string, date date, {feature_schema}, label int", rows
    )


def test_margin_changes_match_rescoring_with_swapped_features():
    rng = np.random.default_rng(0)
    inputs, *replacements = rng.normal(size=(4, 150, 5)).astype(np.float32)
    forest = fit_forest(inputs, rng.integers(0, 2, 150), trees=9, seed=1)
    changes = forest.margin_changes(inputs, np.array(replacements))
    for replacement_idx, feature_idx in np.ndindex(3, 5):
        swapped = np.where(
            np.arange(5) == feature_idx, replacements[replacement_idx], inputs
        )
        expected = forest.margins(swapped) - forest.margins(inputs)
        assert_allclose(changes[replacement_idx, :, feature_idx], expected)

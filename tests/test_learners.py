import numpy as np
import pytest
from numpy.testing import assert_allclose

from wickmill.learning import split_search
from wickmill.learning.forest import fit_forest


def planted(num_samples, seed=0):
    """Generate nine features, one constant, and a label that is the XOR of two thresholded features."""
    inputs = (
        np.random.default_rng(seed).normal(size=(num_samples, 9)).astype(np.float32)
    )
    inputs[:, 8] = 1
    return inputs, ((inputs[:, 0] > 0.3) != (inputs[:, 1] > -0.2)).astype(int)


def test_packed_hessian_and_gradient_sums_round_trip_across_signs_and_scales():
    rng = np.random.default_rng(5)
    scales = np.float32([[1e-9], [1], [1e9]])
    hessian = rng.random((3, 500), np.float32) * scales
    gradient = (
        rng.random((3, 500), np.float32) - np.float32([[0], [0.6], [1]])
    ) / scales
    quantized = split_search.QuantizedGradients(hessian, gradient)
    sums = split_search.unpack_gradient_sums(
        quantized.packed.sum(axis=1), quantized.units
    )
    assert_allclose(sums, [hessian.sum(axis=1), gradient.sum(axis=1)], rtol=1e-4)


def test_forest_fits_training_data_and_generalises():
    (train_inputs, train_labels), (test_inputs, test_labels) = planted(1000), planted(
        2000, seed=1
    )
    forest = fit_forest(train_inputs, train_labels, trees=100, seed=42)
    assert ((forest.margins(train_inputs) > 50) == train_labels).all()
    assert ((forest.margins(test_inputs) > 50) == test_labels).mean() > 0.93

"""Tests for image operators against per-pixel reference implementations."""

from itertools import product

import numpy as np
import pytest

from fitloom.operators import images
from fitloom.operators.images import ImageShape
from fitloom.sources.tables import create_dataframe


def _make_image_df(spark, image: np.ndarray, element_type: str = "double"):
    return create_dataframe(
        spark, [(image.ravel().tolist(),)], f"pixels array<{element_type}>"
    )


def test_kernels_are_not_flipped(spark):
    top_left = [[1, 0, 0], [0, 0, 0], [0, 0, 0]]
    result = images.apply_filter_bank(
        _make_image_df(spark, np.arange(1, 5), "int"),
        "pixels",
        ImageShape(2, 2),
        [top_left],
    )
    assert result.collect() == [(0, [0, 0, 0, 1])]


def test_filters_of_any_size_sum_over_channels(spark):
    rng = np.random.default_rng(0)
    shape = ImageShape(4, 5, 2)
    image = rng.normal(size=shape)
    kernels = [
        rng.normal(size=(height, width, 2))
        for height, width in [(3, 3), (2, 4), (7, 1)]
    ]

    for kernel_idx, response in images.apply_filter_bank(
        _make_image_df(spark, image), "pixels", shape, kernels
    ).collect():
        kernel = kernels[kernel_idx]
        expected = np.zeros(shape[:2])
        for y, x, ky, kx in product(*map(range, (*shape[:2], *kernel.shape[:2]))):
            row = y + ky - (kernel.shape[0] - 1) // 2
            column = x + kx - (kernel.shape[1] - 1) // 2
            if 0 <= row < shape.height and 0 <= column < shape.width:
                expected[y, x] += kernel[ky, kx] @ image[row, column]
        assert response == pytest.approx(expected.ravel())


def test_max_pooling_ignores_padding(spark):
    result = images.pooling_pyramid(
        _make_image_df(spark, -np.arange(1.0, 10)),
        "pixels",
        ImageShape(3, 3),
        n_poolings=2,
    )
    assert result.collect() == [(1, 2, 2, [-1, -3, -7, -9]), (2, 1, 1, [-1])]


def test_pooled_responses_match_filtering_then_pooling(spark):
    shape = ImageShape(5, 6)
    kernels = [images.VERTICAL_EDGES, images.HORIZONTAL_EDGES]
    df = _make_image_df(spark, np.random.default_rng(0).integers(0, 256, shape), "int")
    responses_df = images.apply_filter_bank(df, "pixels", shape, kernels)
    first, second = images.pooling_pyramid(
        responses_df, "response", shape, n_poolings=1
    ).collect()

    assert (
        images.pooled_responses(df, "pixels", shape, kernels).first().features
        == first.pooled + second.pooled
    )


def test_large_image_batch_is_filtered_in_chunks(spark, monkeypatch):
    original_correlate = images._correlate

    def correlate_with_batch_limit(batch, kernel):
        if len(batch) > 1000:
            raise MemoryError(f"{len(batch)} images at once")
        return original_correlate(batch, kernel)

    monkeypatch.setattr(images, "_correlate", correlate_with_batch_limit)
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "array_repeat(int(id), 784) AS pixels"
    )
    doubled_df = images.apply_filter_bank(df, "pixels", ImageShape(28, 28), [[[2]]])

    matching_df = doubled_df.filter("response = array_repeat(int(2 * id), 784)").select(
        "id"
    )
    assert sorted(row.id for row in matching_df.collect()) == list(range(3000))

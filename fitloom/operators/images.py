"""Filter and pool image columns using vectorized operations on slices of Arrow batches.

Each image is a flat array in row-major, channels-last order, starting at the top left.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, IntegralType

from fitloom.functions.arrays import SLICE_BYTES, derive_columns, to_lists, to_matrix

# Edge detection kernels in row-major order.
VERTICAL_EDGES = ((-1, 0, 1), (-2, 0, 2), (-1, 0, 1))
HORIZONTAL_EDGES = ((-1, -2, -1), (0, 0, 0), (1, 2, 1))
DIAGONAL_EDGES = ((1, 0), (0, -1))


class ImageShape(NamedTuple):
    """Dimensions used to reshape a flat array into an image."""

    height: int
    width: int
    channels: int = 1

    def pooled(self) -> "ImageShape":
        """Return the shape after one 2 x 2 pooling step."""
        return ImageShape((self.height + 1) // 2, (self.width + 1) // 2, self.channels)


def _to_image_array(column: pa.Array, shape: ImageShape) -> np.ndarray:
    return to_matrix(column, shape.height * shape.width * shape.channels).reshape(
        -1, *shape
    )


def _flatten_images(images: np.ndarray) -> pa.Array:
    return to_lists(images.reshape(len(images), -1))


def _kernel_bank(kernels: Sequence[ArrayLike], shape: ImageShape) -> list[np.ndarray]:
    filter_bank = [np.atleast_3d(kernel) for kernel in kernels]
    if any(kernel.shape[2] != shape.channels for kernel in filter_bank):
        raise ValueError(f"every kernel must have {shape.channels} channel(s)")
    return filter_bank


def _correlate(images: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    n_images, height, width, _ = images.shape
    padding = [((size - 1) // 2, size // 2) for size in kernel.shape[:2]]
    padded = np.pad(images, [(0, 0), *padding, (0, 0)])
    response = np.zeros((n_images, height, width), np.result_type(images, kernel))
    for dy, dx, channel in zip(*np.nonzero(kernel)):
        response += (
            kernel[dy, dx, channel]
            * padded[:, dy : dy + height, dx : dx + width, channel]
        )
    return response[..., np.newaxis]


def _max_pool(images: np.ndarray) -> np.ndarray:
    _, height, width, _ = images.shape
    # Pad odd dimensions by repeating the edge so that padding cannot change the maximum.
    padded = np.pad(
        images, [(0, 0), (0, height % 2), (0, width % 2), (0, 0)], mode="edge"
    )
    row_pooled = np.maximum(padded[:, 0::2], padded[:, 1::2])
    return np.maximum(row_pooled[:, :, 0::2], row_pooled[:, :, 1::2])


def apply_filter_bank(
    rows: DataFrame, image_col: str, shape: ImageShape, kernels: Sequence[ArrayLike]
) -> DataFrame:
    """Return one row per image and ``kernel_no``, replacing the image with its same-size filter ``response``.

    Uses cross-correlation with stride 1 and zero padding, summed over channels; kernels are not
    flipped. Responses are integers if the images and all kernels are integers, and doubles otherwise.
    """
    filter_bank = _kernel_bank(kernels, shape)
    is_integral = isinstance(
        rows.schema[image_col].dataType.elementType, IntegralType
    ) and all(kernel.dtype.kind == "i" for kernel in filter_bank)
    spark_type, arrow_type = (
        (IntegerType(), pa.int32()) if is_integral else (DoubleType(), pa.float64())
    )

    def compute_responses(batch: pa.RecordBatch) -> list[pa.Array]:
        images = _to_image_array(batch[image_col], shape)
        return [
            _flatten_images(_correlate(images, kernel)).cast(pa.list_(arrow_type))
            for kernel in filter_bank
        ]

    response_cols = [f"_response_{kernel_no}" for kernel_no in range(len(filter_bank))]
    responses_df = derive_columns(
        rows,
        [image_col],
        dict.fromkeys(response_cols, ArrayType(spark_type)),
        compute_responses,
        SLICE_BYTES,
    )
    return responses_df.select(
        "*", F.posexplode(F.array(*response_cols)).alias("kernel_no", "response")
    ).drop(*response_cols)


def pooling_pyramid(
    rows: DataFrame, image_col: str, shape: ImageShape, n_poolings: int
) -> DataFrame:
    """Return one row per image and level (``pool_no``), with the ``pooled`` image, its ``height`` and ``width``.

    Each level applies 2 x 2 max pooling to the previous one, ignoring out-of-bounds pixels.
    """

    def compute_pyramid(batch: pa.RecordBatch) -> list[pa.Array]:
        pyramid = [_to_image_array(batch[image_col], shape)]
        for _ in range(n_poolings):
            pyramid.append(_max_pool(pyramid[-1]))
        return [
            _flatten_images(level).cast(batch[image_col].type) for level in pyramid[1:]
        ]

    pooled_cols = [f"_pooled_{pool_no}" for pool_no in range(1, n_poolings + 1)]
    level_exprs, level_shape = [], shape
    for pool_no, name in enumerate(pooled_cols, start=1):
        level_shape = level_shape.pooled()
        level_exprs.append(
            f"struct({pool_no} AS pool_no, {level_shape.height} AS height, {level_shape.width} AS width, {name} AS pooled)"
        )
    pooled_df = derive_columns(
        rows,
        [image_col],
        dict.fromkeys(pooled_cols, rows.schema[image_col].dataType),
        compute_pyramid,
        SLICE_BYTES,
    )
    return pooled_df.selectExpr("*", f"inline(array({', '.join(level_exprs)}))").drop(
        *pooled_cols
    )


def pooled_responses(
    rows: DataFrame, image_col: str, shape: ImageShape, kernels: Sequence[ArrayLike]
) -> DataFrame:
    """Replace the image with ``features``: all kernel responses, max-pooled once and concatenated."""
    filter_bank = _kernel_bank(kernels, shape)

    def extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
        images = _to_image_array(batch[image_col], shape)
        return [
            _flatten_images(
                np.stack(
                    [_max_pool(_correlate(images, kernel)) for kernel in filter_bank],
                    axis=1,
                ).astype(np.float64)
            )
        ]

    return derive_columns(
        rows,
        [image_col],
        {"features": ArrayType(DoubleType())},
        extract_features,
        SLICE_BYTES,
    )

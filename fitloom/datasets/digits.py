"""Handwritten digits dataset: a file position, a label from 0 to 9 and 28 x 28 greyscale pixels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import has_null
from fitloom.operators.images import ImageShape

ID = "file_pos"
SHAPE = ImageShape(28, 28)
N_PIXELS = SHAPE.height * SHAPE.width
N_CLASSES = 10
MAX_PIXEL_VALUE = 255


def image_rejection_reason() -> Column:
    """Return the reason an image is invalid, or null if it is valid."""
    pixels = F.col("pixels")
    return (
        F.when(~F.array_size(pixels).eqNullSafe(N_PIXELS), "bad_width")
        .when(
            (F.array_min(pixels) < 0) | (F.array_max(pixels) > MAX_PIXEL_VALUE),
            "bad_range",
        )
        .when(has_null(pixels), "null_pixel")
    )


def defect() -> Column:
    """Return the reason a row is invalid for training, or null if both its image and label are valid."""
    return F.coalesce(
        image_rejection_reason(),
        F.when(F.col("label").between(0, N_CLASSES - 1), None).otherwise("bad_label"),
    )


def blank_image() -> Column:
    """Return an all-zero placeholder for an invalid image whose row must be kept."""
    return F.array_repeat(F.lit(0), N_PIXELS)


def vectors(images_df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols`` and the pixels as ``features`` for each valid image."""
    return images_df.filter(image_rejection_reason().isNull()).select(
        *passthrough_cols, F.col("pixels").alias("features")
    )


def examples(images_df: DataFrame) -> DataFrame:
    """Build training examples from valid images with a label from 0 to 9."""
    return images_df.filter(defect().isNull()).selectExpr(
        f"{ID} AS key", "label", "pixels AS features"
    )

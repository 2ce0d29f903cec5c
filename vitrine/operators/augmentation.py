"""Random affine augmentation of photos and their bounding boxes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, try_divide, when

from vitrine.functions.geometry import Box
from vitrine.functions.randomness import DEFAULT_SEED, uniform
from vitrine.operators import pixels
from vitrine.operators.arrow_maps import map_rows
from vitrine.operators.pictures import PICTURE, is_intact

JITTER_COLUMNS = ("angle", "scale", "shift_x", "shift_y")


@dataclass(frozen=True)
class JitterLimits:
    """Symmetric limits on rotation (in degrees), scaling and translation (as fractions of the image size)."""

    angle: float = 50.0
    scale: float = 0.1
    shift: float = 0.0625


def jitter_photos(
    photos: DataFrame, limits: JitterLimits = JitterLimits(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an augmented copy of each intact photo with its sampled parameters. Use a different seed per copy."""
    ranges = {
        "angle": (-limits.angle, limits.angle),
        "scale": (1 - limits.scale, 1 + limits.scale),
        "shift_x": (-limits.shift, limits.shift),
        "shift_y": (-limits.shift, limits.shift),
    }
    with_params = photos.filter(is_intact()).withColumns(
        {
            name: uniform(seed, name, "image_id", low=low, high=high)
            for name, (low, high) in ranges.items()
        }
    )

    def warp_photo(
        height: int, width: int, data: bytes, params: list[float]
    ) -> Iterator[tuple[Any, ...]]:
        yield pixels.to_stored(
            pixels.warp(pixels.to_array(height, width, data), *params)
        )

    return map_rows(
        with_params.withColumn("draws", array(*JITTER_COLUMNS)),
        warp_photo,
        [*PICTURE, "draws"],
        "height int, width int, pixels binary",
    )


def transform_boxes(boxes: DataFrame, min_visible: float = 0.4) -> DataFrame:
    """Transform centre-form boxes to match their photos, using each row's ``width``, ``height`` and jitter parameters.

    Returns the axis-aligned bounds of each transformed box, clipped to the image. ``kept`` is true if the ``visible``
    fraction is at least ``min_visible``; otherwise the box coordinates are null.
    """
    with_rotation = boxes.selectExpr(
        "*",
        "scale * cos(radians(angle)) AS _cos",
        "scale * sin(radians(angle)) AS _sin",
        "(cx - 0.5D) * width AS _dx",
        "(cy - 0.5D) * height AS _dy",
    )
    transformed = Box.from_centre(
        expr("width * (0.5D + shift_x) + _cos * _dx - _sin * _dy"),
        expr("height * (0.5D + shift_y) + _sin * _dx + _cos * _dy"),
        expr("abs(_cos) * w * width + abs(_sin) * h * height"),
        expr("abs(_sin) * w * width + abs(_cos) * h * height"),
    )
    width = col("width")
    height = col("height")
    unclipped = Box.of()
    clipped = unclipped.clipped(width, height)
    return (
        with_rotation.withColumns(transformed._asdict())
        .withColumn(
            "visible", coalesce(try_divide(clipped.area, unclipped.area), lit(0.0))
        )
        .withColumn("kept", col("visible") >= min_visible)
        .withColumns(
            {
                name: when(col("kept"), coord)
                for name, coord in clipped.centre_form(width, height).items()
            }
        )
        .select(*boxes.columns, "visible", "kept")
    )

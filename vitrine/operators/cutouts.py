"""Extracting garment cutouts from photos using polygon annotations or detection masks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from vitrine.functions.geometry import Box
from vitrine.operators import pixels
from vitrine.operators.arrow_maps import map_rows
from vitrine.operators.layout import salted_join, widen
from vitrine.operators.pictures import PICTURE, is_intact
from vitrine.workspace import materialize

WHITE = 255


def _select_intact_pictures(photos: DataFrame, join_key: str) -> DataFrame:
    return photos.filter(is_intact()).select(col("image_id").alias(join_key), *PICTURE)


def _with_crop_window(df: DataFrame, box: Box) -> DataFrame:
    """Add ``window`` by clipping ``box`` to the image bounds, and drop rows where it is empty."""
    window = array(*box.clipped(col("width"), col("height")))
    return df.withColumn("window", window).filter(
        "window[0] < window[2] AND window[1] < window[3]"
    )


def cut_out_regions(regions: DataFrame, photos: DataFrame) -> DataFrame:
    """Crop each region's bounding box and whiten pixels outside its polygon; ``garment_pixels`` counts those inside."""

    def crop_row(
        height: int, width: int, data: bytes, window: list[int], points: list[int]
    ) -> Iterator[tuple[Any, ...]]:
        left, top, right, bottom = window
        foreground = pixels.polygon_mask(points, left, top, right - left, bottom - top)
        crop = pixels.to_array(height, width, data)[top:bottom, left:right]
        yield *pixels.to_stored(
            np.where(foreground[:, :, None], crop, np.uint8(WHITE))
        ), int(foreground.sum())

    box = Box(col("x"), col("y"), expr("bigint(x) + w"), expr("bigint(y) + h"))
    # Force a sort-merge join: pixel data compresses so well that Spark would underestimate its size and broadcast it.
    joined = widen(regions, "file_id").join(
        widen(_select_intact_pictures(photos, "file_id"), "file_id").hint("merge"),
        "file_id",
    )
    with_window = _with_crop_window(joined, box).drop("x", "y", "w", "h")
    return map_rows(
        with_window,
        crop_row,
        [*PICTURE, "window", "points"],
        "height int, width int, pixels binary, garment_pixels bigint",
    )


def cut_out_detections(
    detections: DataFrame,
    photos: DataFrame,
    min_score: float = 0.9,
    white_threshold: int = 200,
) -> DataFrame:
    """Crop each detection scoring above ``min_score`` to a BGRA image.

    Pixels outside the mask are set to white. Pixels with all channels above ``white_threshold`` are made transparent
    and counted in ``transparent``.
    """

    def crop_row(
        height: int, width: int, data: bytes, window: list[int], mask: bytes
    ) -> Iterator[tuple[Any, ...]]:
        left, top, right, bottom = window
        foreground = (
            np.frombuffer(mask, np.uint8).reshape(height, width, 1)[
                top:bottom, left:right
            ]
            != 0
        )
        crop = np.where(
            foreground,
            pixels.to_array(height, width, data)[top:bottom, left:right],
            np.uint8(WHITE),
        )
        is_transparent = (crop > white_threshold).all(axis=2)
        yield *pixels.to_stored(
            np.dstack([crop, ~is_transparent * np.uint8(255)])
        ), int(is_transparent.sum())

    confident = (
        detections.filter((col("score") > min_score) & col("mask").isNotNull())
        .select("image_id", "det_idx", *Box._fields, "mask")
        .distinct()
    )
    joined = salted_join(
        _select_intact_pictures(photos, "image_id"),
        materialize(confident),
        ["image_id"],
        "det_idx",
    )
    with_window = _with_crop_window(joined, Box.of().truncated()).drop(*Box._fields)
    valid_df = with_window.filter("octet_length(mask) = bigint(height) * width")
    return map_rows(
        valid_df,
        crop_row,
        [*PICTURE, "window", "mask"],
        "height int, width int, pixels binary, transparent bigint",
    )

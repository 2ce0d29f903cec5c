"""Transformations on DataFrames of decoded images, stored as ``height``, ``width`` and BGR ``pixels``."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, when

from vitrine.operators import pixels
from vitrine.operators.arrow_maps import map_rows
from vitrine.operators.edits import Edit, EditError, fit_within
from vitrine.operators.layout import prepare_lookup, widen
from vitrine.operators.ranking import number_rows
from vitrine.workspace import materialize

PICTURE = ("height", "width", "pixels")
THUMBNAIL_BOX = 128
OUTFIT_WIDTH, OUTFIT_HEIGHT = 450, 900

_MEASURED_PICTURE_SCHEMA = "height int, width int, pixels binary, mean_level double"


def is_intact() -> Column:
    """Check that the image dimensions are positive and match the byte length of ``pixels``. Never returns null."""
    return expr(
        "coalesce(height > 0 AND width > 0 AND octet_length(pixels) / 3 = bigint(height) * width, false)"
    )


def _to_stored_with_mean(image: np.ndarray) -> tuple[Any, ...]:
    mean_level = image.sum(axis=0, dtype=np.uint32).sum(dtype=np.uint64) / image.size
    return *pixels.to_stored(image), float(mean_level)


def edit_pictures(images: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    """Apply ``edits`` in order to a batch or streaming DataFrame of images, and add the result's ``channel_means``.

    Images that are corrupt or rejected by an edit are returned as null, with the reason in ``error``.
    """

    def apply_edits(
        height: int, width: int, data: bytes | None
    ) -> Iterator[tuple[Any, ...]]:
        try:
            if data is None:
                raise EditError("damaged")
            image = pixels.to_array(height, width, data)
            for edit in edits:
                image = edit(image)
        except EditError as error:
            yield str(error), None, None, None, None
        else:
            channel_sums = image.sum(axis=0, dtype=np.uint32).sum(
                axis=0, dtype=np.uint64
            )
            yield None, *pixels.to_stored(image), (
                channel_sums / (image.size // 3)
            ).tolist()

    validated = images.withColumn("pixels", when(is_intact(), col("pixels")))
    return map_rows(
        validated,
        apply_edits,
        PICTURE,
        "error string, height int, width int, pixels binary, channel_means array<double>",
    )


def make_thumbnails(images: DataFrame, max_size: int = THUMBNAIL_BOX) -> DataFrame:
    """Downscale images to fit ``max_size``, adding ``resized`` and ``mean_level``. Corrupt images become null."""
    flagged = images.withColumn(
        "resized", when(is_intact(), greatest("height", "width") > max_size)
    )
    return edit_pictures(flagged, [fit_within(max_size)]).selectExpr(
        "* EXCEPT (error, channel_means)",
        "(channel_means[0] + channel_means[1] + channel_means[2]) / 3 AS mean_level",
    )


def pair_consecutive(photos: DataFrame) -> DataFrame:
    """Pair the valid photos of each collection in id order, as ``first`` and ``second`` with their ids."""
    valid_photos = materialize(
        photos.filter(is_intact()).select("image_id", "collection")
    )
    numbered = number_rows(valid_photos, ["image_id"], by=["collection"])
    pair_assignments = prepare_lookup(
        numbered.selectExpr(
            "image_id", "position DIV 2 AS pair", "position % 2 AS seat"
        )
    )
    agg_exprs = []
    for index, name in enumerate(("first", "second")):
        agg_exprs.append(expr(f"max(if(seat = {index}, image_id, NULL)) AS {name}_id"))
        agg_exprs.append(
            expr(
                f"any_value(if(seat = {index}, struct(height, width, pixels), NULL), true) AS {name}"
            )
        )
    paired = (
        widen(photos.join(pair_assignments, "image_id"), "collection", "pair")
        .groupBy("collection", "pair")
        .agg(*agg_exprs)
    )
    return paired.filter("second_id IS NOT NULL").drop("collection", "pair")


def combine_pairs(
    pairs: DataFrame,
    modes: Sequence[str] = ("blend", "vertical", "horizontal"),
    weights: tuple[float, float] = (0.7, 0.3),
) -> DataFrame:
    """Combine each pair into one image per ``mode``, resizing the ``second`` image to fit the ``first``."""
    if min(weights) < 0 or not math.isclose(sum(weights), 1.0):
        raise ValueError(
            f"blend weights must not be negative and must sum to 1, got {weights}"
        )
    combiners = {
        "blend": lambda a, b: pixels.to_levels(
            a * float(weights[0])
            + pixels.resize(b, a.shape[1], a.shape[0]) * float(weights[1])
        ),
        "vertical": lambda a, b: pixels.stack_vertically(a, b, a.shape[1]),
        "horizontal": lambda a, b: pixels.stack_vertically(
            a.swapaxes(0, 1), b.swapaxes(0, 1), a.shape[0]
        ).swapaxes(0, 1),
    }
    if unknown_modes := set(modes) - set(combiners):
        raise ValueError(f"unknown modes: {sorted(unknown_modes)}")

    def combine(
        first: dict[str, Any], second: dict[str, Any]
    ) -> Iterator[tuple[Any, ...]]:
        for mode in modes:
            yield mode, *_to_stored_with_mean(
                combiners[mode](pixels.to_array(**first), pixels.to_array(**second))
            )

    return map_rows(
        pairs, combine, ["first", "second"], f"mode string, {_MEASURED_PICTURE_SCHEMA}"
    )


def render_outfits(outfits: DataFrame, crops: DataFrame) -> DataFrame:
    """Render each distinct outfit once, stacking the top above the bottom, and count the ``posts`` that share it.

    ``crops`` has one image per ``file_id`` and ``side`` and is read several times. Outfits with a missing crop are
    dropped.
    """
    renderable = outfits.select("top_file_id", "bottom_file_id")
    crop_keys = prepare_lookup(crops.select("file_id", "side"))
    for side in ("top", "bottom"):
        side_keys = crop_keys.filter(col("side") == side).selectExpr(
            f"file_id AS {side}_file_id", "true AS found"
        )
        renderable = (
            renderable.join(side_keys, f"{side}_file_id", "left")
            .filter(f"found OR {side}_file_id IS NULL")
            .drop("found")
        )

    # Deduplicate the renderable outfits before joining the pixel data.
    with_crops = renderable.groupBy("top_file_id", "bottom_file_id").agg(
        count("*").alias("posts")
    )
    for side in ("top", "bottom"):
        side_crops = crops.filter(col("side") == side).selectExpr(
            f"file_id AS {side}_file_id", f"struct(height, width, pixels) AS {side}"
        )
        with_crops = with_crops.join(
            side_crops.hint("merge"), f"{side}_file_id", "left"
        )

    def render(*garments: dict[str, Any] | None) -> Iterator[tuple[Any, ...]]:
        images = [
            pixels.to_array(**garment) for garment in garments if garment is not None
        ]
        stacked = (
            images[0]
            if len(images) == 1
            else pixels.stack_vertically(*images, images[1].shape[1])
        )
        yield stacked.shape[1], stacked.shape[0], *_to_stored_with_mean(
            pixels.resize(stacked, OUTFIT_WIDTH, OUTFIT_HEIGHT)
        )

    with_outfit_key = with_crops.withColumn(
        "outfit",
        expr(
            "concat(coalesce(string(top_file_id), ''), '_', coalesce(string(bottom_file_id), ''))"
        ),
    )
    return map_rows(
        widen(with_outfit_key, "outfit"),
        render,
        ["top", "bottom"],
        f"stack_width int, stack_height int, {_MEASURED_PICTURE_SCHEMA}",
    )

"""Training preprocessing for labelled 32 x 32 pictures stored in channel-first RGB format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from vitrine.functions.randomness import DEFAULT_SEED, uniform
from vitrine.operators import pixels
from vitrine.operators.arrow_maps import map_byte_matrices, map_rows
from vitrine.operators.layout import prepare_lookup, ensure_parallelism
from vitrine.operators.pictures import PICTURE, is_intact
from vitrine.operators.splits import positional_split
from vitrine.vocabulary import PICTURE_CLASSES
from vitrine.workspace import materialize

PICTURE_SIZE = 32
PICTURE_BYTES = 3 * PICTURE_SIZE * PICTURE_SIZE

# Mean and standard deviation of each RGB channel over the whole dataset, on a scale from 0 to 1.
CHANNEL_MEANS = (0.49139968, 0.48215827, 0.44653124)
CHANNEL_STDS = (0.24703233, 0.24348505, 0.26158768)


def is_valid_picture() -> Column:
    """Check that the row has a known label and the expected byte length. The result is never null."""
    return expr(
        f"coalesce(label >= 0 AND label < {len(PICTURE_CLASSES)} AND octet_length(data) = {PICTURE_BYTES}, false)"
    )


def split_pictures(pictures: DataFrame) -> DataFrame:
    """Return ``picture_id``, ``split`` and ``split_index`` for valid pictures. Only ids are sorted, not pixel data."""
    # Sorting samples its input first, so checkpoint the ids to avoid scanning the pixel data twice.
    ids = materialize(pictures.filter(is_valid_picture()).select("picture_id"))
    return positional_split(ids, ["picture_id"], test=0.3, valid=0.2)


def with_pictures(assignments: DataFrame, pictures: DataFrame) -> DataFrame:
    """Join ``label`` and ``data`` onto ``assignments`` by ``picture_id``."""
    return ensure_parallelism(pictures.select("picture_id", "label", "data")).join(
        prepare_lookup(assignments), "picture_id"
    )


def _to_channel_last(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(-1, 3, PICTURE_SIZE * PICTURE_SIZE).swapaxes(1, 2)


def interleave_channels(pictures: DataFrame) -> DataFrame:
    """Replace channel-first ``data`` with ``pixels`` in row-major, interleaved RGB order."""
    return map_byte_matrices(
        pictures, "data", PICTURE_BYTES, _to_channel_last, "pixels binary"
    )


def to_tensors(
    pictures: DataFrame,
    means: Sequence[float] = CHANNEL_MEANS,
    stds: Sequence[float] = CHANNEL_STDS,
    channel_last: bool = True,
) -> DataFrame:
    """Replace ``data`` with ``tensor``: pixel values scaled to [0, 1], then standardised per channel."""

    def standardise(matrix: np.ndarray) -> np.ndarray:
        values = ((_to_channel_last(matrix) / 255 - means) / stds).astype(np.float32)
        return values if channel_last else values.swapaxes(1, 2)

    return map_byte_matrices(
        pictures, "data", PICTURE_BYTES, standardise, "tensor array<float>"
    )


def pool_planes(matrix: np.ndarray, grid: int = 8) -> np.ndarray:
    """Average-pool each channel to ``grid`` x ``grid`` cells scaled to [-1, 1]. Each matrix row is one picture."""
    pooled = matrix.reshape(
        -1, 3, grid, PICTURE_SIZE // grid, grid, PICTURE_SIZE // grid
    ).mean(axis=(3, 5))
    return pooled.reshape(len(matrix), -1) / 127.5 - 1


def extract_pooled_features(pictures: DataFrame, grid: int = 8) -> DataFrame:
    """Replace ``data`` with the ``features`` computed by :func:`pool_planes`."""
    return map_byte_matrices(
        pictures,
        "data",
        PICTURE_BYTES,
        partial(pool_planes, grid=grid),
        "features array<double>",
    )


def downsample_photos(photos: DataFrame) -> DataFrame:
    """Replace each photo with ``data`` in the size and layout of the labelled pictures, or null if it is corrupt."""

    def downsample(
        height: int, width: int, pixel_bytes: bytes | None
    ) -> Iterator[tuple[bytes | None]]:
        if pixel_bytes is None:
            yield (None,)
        else:
            resized = pixels.resize(
                pixels.to_array(height, width, pixel_bytes), PICTURE_SIZE, PICTURE_SIZE
            )
            yield (resized[:, :, ::-1].transpose(2, 0, 1).tobytes(),)

    return map_rows(
        photos.withColumn("pixels", when(is_intact(), col("pixels"))),
        downsample,
        PICTURE,
        "data binary",
    )


def apply_random_flips(pictures: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flip ``data`` horizontally (``flip_h``) and vertically (``flip_v``), each with probability 0.5."""

    def flip(
        data: bytes, flip_h: bool, flip_v: bool
    ) -> Iterator[tuple[bytes, bool, bool]]:
        channels = np.frombuffer(data, np.uint8).reshape(3, PICTURE_SIZE, PICTURE_SIZE)
        yield channels[
            :, :: -1 if flip_v else 1, :: -1 if flip_h else 1
        ].tobytes(), flip_h, flip_v

    with_flags = pictures.withColumns(
        {name: uniform(seed, name, "picture_id") < 0.5 for name in ("flip_h", "flip_v")}
    )
    return map_rows(
        with_flags,
        flip,
        ["data", "flip_h", "flip_v"],
        "data binary, flip_h boolean, flip_v boolean",
    )

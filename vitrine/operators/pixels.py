"""The few NumPy helpers that picture jobs call inside their tasks. A picture is a height x width x 3 array."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np


def to_array(height: int, width: int, pixels: bytes) -> np.ndarray:
    """The stored form of an intact picture as an array."""
    return np.frombuffer(pixels, np.uint8).reshape(height, width, 3)


def to_stored(picture: np.ndarray) -> tuple[int, int, bytes]:
    """The array as ``height``, ``width`` and ``pixels``."""
    return picture.shape[0], picture.shape[1], picture.tobytes()


def to_levels(values: np.ndarray) -> np.ndarray:
    """Values from 0 to 255 as the nearest bytes, halves rounded up."""
    return np.add(values, 0.5, out=np.empty(values.shape, np.uint8), casting="unsafe")


def _resample_rows(
    rows: np.ndarray, size: int, finish: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """``size`` rows, each the mean of the stretch of old rows that it covers."""
    count = len(rows)
    # New row i starts ``into[i] / size`` of the way through old row ``first[i]``.
    first, into = np.divmod(np.arange(size + 1) * count, size)
    into = into.astype(np.float32)[:, None, None]
    if size < count:
        split_off = rows[np.minimum(first, count - 1)] * (into / size)
        return finish(
            (np.add.reduceat(rows, first[:-1]) + np.diff(split_off, axis=0))
            / (count / size)
        )
    result = finish(rows).take(first[:-1], axis=0)
    mixed = np.flatnonzero((first[1:] > first[:-1]) & (into[1:, 0, 0] > 0))
    upper = rows[first[mixed]]
    lower = rows[first[mixed] + 1]
    lower -= upper
    lower *= into[mixed + 1] / count
    lower += upper
    result[mixed] = finish(lower)
    return result


def resize(picture: np.ndarray, width: int, height: int) -> np.ndarray:
    """Stretch by area averaging, which neither aliases nor shifts the mean level."""
    columns = _resample_rows(
        picture.transpose(1, 2, 0).astype(np.float32, order="C"), width, np.asarray
    )
    return _resample_rows(
        np.ascontiguousarray(columns.transpose(2, 0, 1)), height, to_levels
    )


def warp(
    picture: np.ndarray,
    degrees: float,
    scale: float = 1.0,
    shift_x: float = 0.0,
    shift_y: float = 0.0,
) -> np.ndarray:
    """Scale and turn clockwise about the centre, then shift by shares of the size. Uncovered pixels are black."""
    height, width = picture.shape[:2]
    cos = math.cos(math.radians(degrees)) / scale
    sin = math.sin(math.radians(degrees)) / scale
    dx = np.arange(width) + 0.5 - width * (0.5 + shift_x)
    dy = np.arange(height)[:, None] + 0.5 - height * (0.5 + shift_y)
    x = np.floor(width / 2 + cos * dx + sin * dy).astype(np.int64)
    y = np.floor(height / 2 - sin * dx + cos * dy).astype(np.int64)
    covered = (x >= 0) & (x < width) & (y >= 0) & (y < height)
    return picture[y.clip(0, height - 1), x.clip(0, width - 1)] * covered[:, :, None]


def polygon_mask(
    points: Sequence[int], left: int, top: int, width: int, height: int
) -> np.ndarray:
    """Which pixels of a window lie on a closed outline or inside it by the even-odd rule, in exact arithmetic."""
    start = np.array(points, np.int64).reshape(-1, 2) - (left, top)
    end = np.roll(start, -1, axis=0)
    upward = (start[:, 1] > end[:, 1])[:, None]
    (x0, y0), (x1, y1) = np.where(upward, end, start).T, np.where(upward, start, end).T

    rows = np.arange(height)
    edge, y = np.nonzero(
        (y0 < y1)[:, None] & (y0[:, None] <= rows) & (rows <= y1[:, None])
    )
    step, remainder = np.divmod((y - y0[edge]) * (x1 - x0)[edge], (y1 - y0)[edge])
    x = x0[edge] + step
    crossing = y < y1[edge]
    cells = y[crossing] * (width + 1) + (x[crossing] + 1).clip(0, width)
    crossings = np.bincount(cells, minlength=height * (width + 1)).reshape(
        height, width + 1
    )
    mask = crossings.cumsum(axis=1)[:, :width] % 2 == 1

    touched = (remainder == 0) & (x >= 0) & (x < width)
    mask[y[touched], x[touched]] = True
    for level in np.nonzero((y0 == y1) & (y0 >= 0) & (y0 < height))[0]:
        low, high = sorted((x0[level], x1[level]))
        mask[y0[level], max(low, 0) : max(high + 1, 0)] = True
    return mask


def stack_vertically(upper: np.ndarray, lower: np.ndarray, width: int) -> np.ndarray:
    """One picture above the other, both stretched to ``width`` and keeping their heights."""
    return np.concatenate(
        [
            part if part.shape[1] == width else resize(part, width, len(part))
            for part in (upper, lower)
        ]
    )

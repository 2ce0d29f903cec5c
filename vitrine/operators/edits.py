"""Image transforms for :func:`vitrine.operators.pictures.edit_pictures`, which accepts any array-to-array function."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from vitrine.operators import pixels

Edit = Callable[[np.ndarray], np.ndarray]

# Luma weights in BGR order, scaled by 1000.
_LUMA = (114, 587, 299)


class EditError(ValueError):
    """Raised when an edit cannot be applied to an image. The message becomes the row's ``error``."""


def crop(x: int, y: int, width: int, height: int) -> Edit:
    """Crop to a region that must lie within the image. A negative size extends left from ``x`` or up from ``y``."""
    (left, right), (top, bottom) = sorted((x, x + width)), sorted((y, y + height))

    def apply(image: np.ndarray) -> np.ndarray:
        if not (
            0 <= left < right <= image.shape[1] and 0 <= top < bottom <= image.shape[0]
        ):
            raise EditError("crop")
        return image[top:bottom, left:right]

    return apply


def grey() -> Edit:
    """Convert to greyscale, keeping three channels."""
    return (
        lambda image: ((image @ np.array(_LUMA) + 500) // 1000)
        .astype(np.uint8)[:, :, None]
        .repeat(3, axis=2)
    )


def rotate(degrees: float, zoom: float = 1.0) -> Edit:
    """Rotate clockwise about the centre, keeping the image dimensions."""
    return lambda image: pixels.warp(image, degrees, zoom)


def resize(width: int, height: int) -> Edit:
    """Resize to a fixed width and height."""
    return lambda image: pixels.resize(image, width, height)


def scale(x_factor: float, y_factor: float) -> Edit:
    """Scale the width and height independently, to a minimum of one pixel each."""
    return lambda image: pixels.resize(
        image,
        max(1, int(image.shape[1] * x_factor + 0.5)),
        max(1, int(image.shape[0] * y_factor + 0.5)),
    )


def fit_within(max_size: int) -> Edit:
    """Downscale so both sides are at most ``max_size``, preserving the aspect ratio. Images are never upscaled."""

    def apply(image: np.ndarray) -> np.ndarray:
        long_side = max(image.shape[:2])
        height, width = (
            max(1, (2 * side * max_size + long_side) // (2 * long_side))
            for side in image.shape[:2]
        )
        return image if long_side <= max_size else pixels.resize(image, width, height)

    return apply


def swap_channels() -> Edit:
    """Convert between BGR and RGB."""
    return lambda image: image[:, :, ::-1]


def brighten(factor: float) -> Edit:
    """Multiply pixel values by ``factor``, clipping to [0, 255]."""
    return lambda image: pixels.to_levels((image * float(factor)).clip(0, 255))

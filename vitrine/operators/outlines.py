"""Convert a detector's segmentation mask to the polygon stored in an annotation file."""

from __future__ import annotations

import numpy as np


def trace_outline(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the ``(x, y)`` contour vertices of the first connected component, counter-clockwise from its first pixel.

    Uses 8-connectivity and ignores holes. Returns an empty list for an empty mask.
    """
    width = mask.shape[1] + 2
    foreground = np.pad(mask.astype(bool), 1).tobytes()
    start = foreground.find(1)
    if start < 0:
        return []
    # Trace one pixel edge at a time: ``forward`` is the offset along the edge and ``outward`` the offset across it.
    pixel, forward, outward = first_edge = start, width, -1
    path = []
    while True:
        if foreground[pixel + forward + outward]:
            path.append(pixel)
            pixel, forward, outward = pixel + forward + outward, outward, -forward
        elif foreground[pixel + forward]:
            path.append(pixel)
            pixel += forward
        else:
            forward, outward = -outward, forward
        if (pixel, forward, outward) == first_edge:
            break
    vertices = [
        point
        for i, point in enumerate(path)
        if point - path[i - 1] != path[(i + 1) % len(path)] - point
    ]
    return [(vertex % width - 1, vertex // width - 1) for vertex in vertices or [start]]

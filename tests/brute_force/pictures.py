"""Pixel-level reference implementations of the image jobs."""

import hashlib
import struct
import zlib

import numpy as np

from tests.brute_force import annotations


def digest(image):
    return hashlib.md5(np.asarray(image, np.uint8).tobytes()).hexdigest()


def decode_image(row):
    """Decode the row's image to an integer array, or return None if its dimensions or buffer size are invalid."""
    height = row["height"] or 0
    width = row["width"] or 0
    if min(height, width) <= 0 or len(row["pixels"] or b"") != height * width * 3:
        return None
    return np.frombuffer(row["pixels"], np.uint8).reshape(height, width, 3).astype(int)


def valid_photos(data):
    return {
        row["image_id"]: image
        for row in data.rows("photos")
        if (image := decode_image(row)) is not None
    }


def polygon_contains(points, x, y):
    """Return a mask of the ``x``, ``y`` pixels inside or on the polygon, using rightward ray casting."""
    vertices = list(zip(points[::2], points[1::2]))
    on_edge = np.zeros(x.shape, bool)
    inside = np.zeros(x.shape, bool)
    for (ax, ay), (bx, by) in zip(vertices, vertices[1:] + vertices[:1]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        on_edge |= (
            (cross == 0)
            & (min(ax, bx) <= x)
            & (x <= max(ax, bx))
            & (min(ay, by) <= y)
            & (y <= max(ay, by))
        )
        inside ^= ((ay > y) != (by > y)) & ((cross > 0) == (by > ay))
    return on_edge | inside


def garment_crops(data):
    """Yield ``(region, crop, garment pixel count)`` for each usable region that overlaps a valid photo."""
    photos = valid_photos(data)
    for region in data.once(annotations.regions):
        if region["verdict"] == "usable" and region["file_id"] in photos:
            photo = photos[region["file_id"]]
            y, x = np.indices(photo.shape[:2])
            mask = polygon_contains(region["points"], x, y)
            window = np.s_[
                max(region["y"], 0) : max(region["y"] + region["h"], 0),
                max(region["x"], 0) : max(region["x"] + region["w"], 0),
            ]
            if mask[window].size:
                yield region, np.where(mask[:, :, None], photo, 255)[window], int(
                    mask[window].sum()
                )


def detection_cutouts(data):
    photos = valid_photos(data)
    for row in data.rows("detections"):
        photo = photos.get(row["image_id"])
        if (
            row["score"] > 0.9
            and photo is not None
            and len(row["mask"] or b"") == photo.size // 3
        ):
            masked_photo = photo.copy()
            masked_photo[np.array(list(row["mask"])).reshape(photo.shape[:2]) == 0] = (
                255
            )
            x1, y1, x2, y2 = (
                max(int(row[name]), 0) for name in ("x1", "y1", "x2", "y2")
            )
            crop = masked_photo[y1:y2, x1:x2]
            if crop.size:
                alpha = np.where(crop.min(axis=2) > 200, 0, 255)
                crop_stats = {
                    "width": crop.shape[1],
                    "height": crop.shape[0],
                    "transparent": int((alpha == 0).sum()),
                }
                yield {
                    "image_id": row["image_id"],
                    "det_idx": row["det_idx"],
                    **crop_stats,
                    "digest": digest(np.dstack([crop, alpha])),
                }


def decode_png(content):
    """Decode an 8-bit PNG without palette or interlacing to a BGR array, or return None if it is corrupt."""
    compressed, offset = b"", 8
    while offset + 12 <= len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += content[offset + 8 : offset + 8 + size] * (chunk_type == b"IDAT")
        offset += size + 12
    try:
        width, height, _, colour_type = struct.unpack_from(">IIBB", content, 16)
        raw = zlib.decompress(compressed)
    except (struct.error, zlib.error):
        return None
    if content[-8:-4] != b"IEND":
        return None
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    rows = [[0] * (channels * (width + 1))]
    for start in range(0, len(raw), 1 + width * channels):
        prev_row, row = rows[-1], [0] * channels
        for value in raw[start + 1 : start + 1 + width * channels]:
            a, b, c = row[-channels], prev_row[len(row)], prev_row[len(row) - channels]
            paeth = min(
                (abs(a + b - c - candidate), order, candidate)
                for order, candidate in enumerate((a, b, c))
            )[2]
            row.append((value + (0, a, b, (a + b) // 2, paeth)[raw[start]]) % 256)
        rows.append(row)
    return np.array(rows)[1:, channels:].reshape(height, width, channels)[
        :, :, [0, 0, 0] if channels == 1 else [2, 1, 0]
    ]

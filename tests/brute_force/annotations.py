"""Reference implementations of the annotation parsing jobs."""

import re
from collections import defaultdict
from datetime import UTC, datetime

from tests.brute_force.text import parse_json
from vitrine.vocabulary import GARMENT_CLASSES

SLOTS = {"outer": "아우터", "bottom": "하의", "onepiece": "원피스", "top": "상의"}


def get_nested(value, *steps):
    for step in steps:
        if isinstance(step, int):
            value = (
                value[step] if isinstance(value, list) and len(value) > step else None
            )
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def documents(data):
    """Return ``(row, parsed document)`` pairs, with None for documents that cannot be parsed."""
    return [
        (row, parse_json((row["doc"] or "").removeprefix("\N{BYTE ORDER MARK}"), dict))
        for row in data.rows("garment_annotations")
    ]


def get_first_object(document, section, slot):
    entry = get_nested(
        document, "데이터셋 정보", "데이터셋 상세설명", section, SLOTS[slot], 0
    )
    return entry if isinstance(entry, dict) else {}


def outline(polygon):
    vertex_ids = sorted(
        int(key[3:])
        for key in polygon
        if re.fullmatch("X좌표[0-9]+", key) and f"Y{key[1:]}" in polygon
    )
    points = polygon.get(
        "좌표", [(polygon[f"X좌표{i}"], polygon[f"Y좌표{i}"]) for i in vertex_ids]
    )
    return [int(value) for point in points for value in point]


def rectangle(document, slot):
    return [
        get_first_object(document, "렉트좌표", slot).get(key)
        for key in ("X좌표", "Y좌표", "가로", "세로")
    ]


def created(document):
    text = get_nested(document, "데이터셋 정보", "파일 생성일자")
    try:
        return (
            datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
            if len(text) == 19
            else None
        )
    except (TypeError, ValueError):
        return None


def garment_labels(data):
    for row, document in data.once(documents):
        for slot in SLOTS:
            if label := get_first_object(document, "라벨링", slot):
                yield {
                    "file_id": row["file_id"],
                    "slot": slot,
                    "style_folder": row["style_folder"],
                    "style": get_nested(
                        document,
                        "데이터셋 정보",
                        "데이터셋 상세설명",
                        "라벨링",
                        "스타일",
                        0,
                        "스타일",
                    ),
                    "category": label.get("카테고리"),
                    "materials": label.get("소재"),
                    "detail": get_nested(label, "디테일", 0),
                    "created": created(document),
                }


def regions(data):
    for row, document in data.once(documents):
        for slot in SLOTS:
            polygon = get_first_object(document, "폴리곤좌표", slot)
            if not (polygon and get_first_object(document, "라벨링", slot)):
                continue
            points = outline(polygon)
            xs, ys = points[::2], points[1::2]
            area = (
                abs(sum(xs[i - 1] * ys[i] - xs[i] * ys[i - 1] for i in range(len(xs))))
                / 2
            )
            x, y, w, h = (
                None if value is None else int(value)
                for value in rectangle(document, slot)
            )
            height, width = (
                int(get_nested(document, "이미지 정보", key) or 0)
                for key in ("이미지 높이", "이미지 너비")
            )
            if None in (x, y, w, h) or h <= 0:
                verdict = "no_rect"
            elif 100 * w < 45 * h:
                verdict = "narrow"
            elif min(height, width) <= 0:
                verdict = "no_size"
            else:
                verdict = "small" if 100 * area <= height * width else "usable"
            yield dict(
                file_id=row["file_id"],
                slot=slot,
                x=x,
                y=y,
                w=w,
                h=h,
                points=points,
                area=area,
                verdict=verdict,
            )


def merged_slots(data):
    detections_by_image = defaultdict(list)
    for detection in data.rows("detections"):
        detections_by_image[detection["image_id"]].append(detection)
    slot_classes = {
        "top": (0, 1, 4, 5),
        "outer": (2, 3),
        "bottom": (6, 7, 8),
        "onepiece": (9, 10, 11, 12),
    }
    for row, document in data.once(documents):
        for slot in SLOTS if document is not None else ():
            category = get_first_object(document, "라벨링", slot).get("카테고리")
            box = rectangle(document, slot)
            points = (
                None
                if detections_by_image[row["file_id"]]
                else outline(get_first_object(document, "폴리곤좌표", slot))
            )
            applied = [
                det
                for det in detections_by_image[row["file_id"]]
                if det["score"] > 0.9 and det["class_id"] in slot_classes[slot]
            ]
            for det in applied:
                category = (
                    list(GARMENT_CLASSES)[det["class_id"]]
                    if category is None
                    else category
                )
                points = [
                    value for point in det["outline"] or () for value in point.values()
                ]
                x1, y1, x2, y2 = (int(det[name]) for name in ("x1", "y1", "x2", "y2"))
                box = [x1, y1, x2 - x1, y2 - y1] if slot in ("top", "bottom") else box
            yield dict(
                file_id=row["file_id"],
                slot=slot,
                category=category,
                **dict(zip("xywh", box)),
                points=points or None,
                applied=len(applied),
            )

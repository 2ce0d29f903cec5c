"""Reference parsers for the text file formats in the dataset directory."""

import csv
import re
from collections import Counter, defaultdict
from itertools import zip_longest
from xml.etree import ElementTree

from tests.brute_force.text import files, integer, parse_json, lines, number
from vitrine.vocabulary import CLOTHING_QUOTAS, WINE_MEASUREMENTS

MISSING_VALUES = (None, "", "-1")


def flat_catalog(data):
    for path, text in files(data, "catalog/flat/*.csv"):
        header, *body = lines(text)
        columns = header[1].split(" ")
        for line_no, line in (entry for entry in body if entry[1]):
            fields = next(csv.reader([line], delimiter=" "))
            is_malformed = len(fields) != len(columns)
            values = (
                {}
                if is_malformed
                else {
                    name: field
                    for name, field in zip(columns, fields)
                    if field not in MISSING_VALUES
                }
            )
            materials = values.get("소재")
            if materials is not None:
                materials = (
                    re.findall("'(.*?)'", materials)
                    if re.fullmatch(r"\[('[^']*'(, '[^']*')*)?\]", materials)
                    else [materials]
                )
            parsed = {
                "file_path": values.get("file_path"),
                "style": values.get("스타일"),
                "category": values.get("카테고리"),
            }
            yield {
                "path": path,
                "line_no": line_no,
                "bad": is_malformed,
                **parsed,
                "materials": materials,
            }


def json_catalog(data):
    def has_valid_type(key, value):
        return (
            type(value) is int and integer(str(value), 64) is not None
            if key == "id"
            else type(value) is str
        )

    json_keys = dict(
        item_id="id",
        file_path="file_path",
        style_folder="file_style_path",
        style="스타일",
        category="카테고리",
        material="소재",
        detail="디테일",
    )
    record_counts = Counter()
    for segment in ("female", "male"):
        for _, text in files(data, f"catalog/{segment}/*.jsonl"):
            for record in (parse_json(line, dict) for _, line in lines(text)):
                fields = {
                    key: value
                    for key, value in (record or {}).items()
                    if key in json_keys.values()
                }
                if record is not None and all(
                    value is None or has_valid_type(key, value)
                    for key, value in fields.items()
                ):
                    record_counts[
                        segment,
                        *(
                            None if fields.get(key) in MISSING_VALUES else fields[key]
                            for key in json_keys.values()
                        ),
                    ] += 1
    return [
        {**dict(zip(("segment", *json_keys), values)), "copies": count}
        for values, count in record_counts.items()
    ]


def measurements(data):
    parsers = {**dict.fromkeys(WINE_MEASUREMENTS, number), "quality": integer}
    for path, text in files(data, "wine/*/*.csv"):
        (_, header), *body = lines(text)
        separator = ";" if ";" in header else ","
        columns = [
            name.strip('"').lower().replace(" ", "_")
            for name in header.split(separator)
        ]
        for line_no, line in (entry for entry in body if entry[1]):
            fields = line.split(separator)
            values = {
                name: parsers[name](field)
                for name, field in zip(columns, fields)
                if name in parsers and field
            }
            error = (
                "field_count"
                if len(fields) != len(columns)
                else "not_number" if None in values.values() else None
            )
            parsed = {name: None if error else values.get(name) for name in parsers}
            yield {
                "path": path,
                "line_no": line_no,
                "kind": path.split("/")[1],
                "error": error,
                **parsed,
            }


def clean_image_path(path):
    return (
        None
        if path is None or path == "None" or not path.strip(" ") or path.endswith("/")
        else path
    )


def mirror_lines(data):
    for path, text in files(data, "users/*.txt") + files(data, "users/*.tsv"):
        is_tsv = path.endswith(".tsv")
        for line_no, line in (entry for entry in lines(text)[is_tsv:] if entry[1]):
            fields = line.split("\t" if is_tsv else ", ")
            if not is_tsv:
                fields.insert(1, None)
            is_malformed = (
                len(fields) != 5
                or integer(fields[0], 64) is None
                or integer(fields[3]) is None
            )
            values = (
                [None] * 5
                if is_malformed
                else [
                    int(fields[0]),
                    fields[1],
                    fields[2],
                    int(fields[3]),
                    clean_image_path(fields[4]),
                ]
            )
            yield {
                "path": path,
                "line_no": line_no,
                "bad": is_malformed,
                **dict(
                    zip(("id", "user_code", "username", "age", "image_path"), values)
                ),
            }


def box_labels(data):
    for path, text in files(data, "cars/*/labels/*/*.txt"):
        *_, split, filename = path.split("/")
        for line_no, line in (
            entry for entry in lines(text) if entry[1] and filename != "classes.txt"
        ):
            class_field, *box_fields = line.split(" ")
            values = [integer(class_field), *map(number, box_fields)]
            error = "format"
            parsed = [None] * 5
            if len(values) == 5 and None not in values:
                class_id, cx, cy, w, h = values
                error = (
                    None
                    if class_id >= 0
                    and 0 <= cx <= 1
                    and 0 <= cy <= 1
                    and 0 < w <= 1
                    and 0 < h <= 1
                    else "range"
                )
                parsed = (
                    parsed
                    if error
                    else [class_id, cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2]
                )
            metadata = {
                "path": path,
                "line_no": line_no,
                "split": split,
                "stem": filename.split(".")[0],
            }
            yield {
                **metadata,
                "error": error,
                **dict(zip(("class_id", "x1", "y1", "x2", "y2"), parsed)),
            }


def xml_boxes(data):
    for path, text in files(data, "cars/*/xml/*.xml"):
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            continue
        width, height = (
            number(root.findtext(f"size/{name}")) or 0 for name in ("width", "height")
        )
        for object_no, element in enumerate(root.findall("object"), 1):
            corners = {
                name: number(element.findtext(f"bndbox/{name}"))
                for name in ("xmin", "ymin", "xmax", "ymax")
            }
            x1, y1, x2, y2 = corners.values()
            normalized_box = [None] * 4
            if None not in corners.values() and min(width, height) > 0:
                normalized_box = [
                    (x1 + x2) / 2 / width,
                    (y1 + y2) / 2 / height,
                    (x2 - x1) / width,
                    (y2 - y1) / height,
                ]
            yield {
                "path": path,
                "object_no": object_no,
                "name": element.findtext("name"),
                **corners,
                **dict(zip(("cx", "cy", "w", "h"), normalized_box)),
            }


def quota_files(data, quotas=CLOTHING_QUOTAS):
    category_counts = Counter()
    for path, text in files(data, "clothes/annos/*.json"):
        objects = [
            value
            for key, value in sorted((parse_json(text, dict) or {}).items())
            if "item" in key and isinstance(value, dict)
        ]
        entries = [
            value["category_name"]
            for value in objects
            if value.get("category_name") in quotas
        ]
        selected = []
        for category in entries:
            category_counts[category] += 1
            selected += [category] * (category_counts[category] <= quotas[category])
        if selected:
            yield {
                "path": path,
                "picked": sorted(selected),
                "entries": len(entries),
                "target": path.replace("clothes/", "labeled/"),
            }


def log_attributes(data):
    catalog = data.rows("garment_catalog")
    columns = {"detail": "detail", "style": "style", "texture": "material"}
    attribute_by_token = {
        row[column]: attribute
        for attribute, column in columns.items()
        for row in catalog
        if row[column] not in MISSING_VALUES
    }
    for path, text in files(data, "logs/*.log"):
        tokens_by_attribute = defaultdict(list)
        for _, line in lines(text):
            for token in line.split("'")[1:-1:2]:
                tokens_by_attribute[attribute_by_token.get(token)].append(token)
        for garment_no, values in enumerate(
            zip_longest(*(tokens_by_attribute[attribute] for attribute in columns)), 1
        ):
            yield {"path": path, "garment_no": garment_no, **dict(zip(columns, values))}

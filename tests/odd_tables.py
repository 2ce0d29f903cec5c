"""Small input tables of edge cases. All names, addresses and corrupt files are synthetic test data."""

import base64
import json
import math
import random
import struct
import unicodedata
import zlib
from datetime import UTC, datetime, timedelta

# Adding nine hours gives a wall-clock time that falls in the DST gap of the test session's time zone.
START = datetime(2024, 3, 9, 17, 30, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")
LONG_MATERIAL = " ".join(f"실{number}" for number in range(12))


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def png(width, height, channels, seed=0):
    """Build a PNG of random pixels with 1 (greyscale), 3 (RGB) or 4 (RGBA) channels."""

    def make_chunk(chunk_type, body):
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )

    rng = random.Random(seed)
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    scanlines = b"".join(b"\0" + rng.randbytes(width * channels) for _ in range(height))
    return (
        b"\x89PNG\r\n\x1a\n"
        + make_chunk(b"IHDR", header)
        + make_chunk(b"IDAT", zlib.compress(scanlines))
        + make_chunk(b"IEND", b"")
    )


def jpeg(width, height):
    """Build a solid grey JPEG of at most 8x8 pixels."""

    def make_segment(marker, body):
        return bytes([0xFF, marker]) + struct.pack(">H", len(body) + 2) + body

    huffman_table = bytes([1, *[0] * 15, 0])
    tables = (
        make_segment(0xDB, bytes([0, *[1] * 64]))
        + make_segment(0xC4, b"\x00" + huffman_table)
        + make_segment(0xC4, b"\x10" + huffman_table)
    )
    frame_header = make_segment(
        0xC0, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    return (
        b"\xff\xd8"
        + tables
        + frame_header
        + make_segment(0xDA, b"\x01\x01\x00\x00\x3f\x00")
        + b"\x3f\xff\xd9"
    )


def _catalog(chance):
    styles = [
        "모던",
        "모던",
        "모던,캐주얼",
        "캐주얼,모던",
        "모던,캐주얼,힙합",
        "힙합",
        "힙합, 모던",
        ",모던",
        ",",
        "트래디셔널",
        "모던 ",
    ]
    styles.append(unicodedata.normalize("NFD", "모던"))
    materials = [
        "우븐",
        "우븐",
        "저지",
        "니트",
        "울/캐시미어",
        "헤어 니트",
        "니트 니트",
        "모던",
        " 우븐",
        LONG_MATERIAL,
        f"우븐 {LONG_MATERIAL}",
    ]
    item_groups = [
        ("female", ["티셔츠", "티셔츠", "티셔츠", "셔츠", "긴팔 셔츠", "가디건"], 130),
        ("female", ["팬츠", "팬츠", "드레스", "긴팔 드레스"], 35),
        ("male", ["티셔츠", "점퍼"], 14),
        ("male", ["코트"], 25),
    ]
    rows = [
        {
            "segment": segment,
            "file_id": chance.randrange(1, 46),
            "style_folder": chance.choice(["모던", "모던", "temp"]),
            "style": chance.choice(styles),
            "category": chance.choice(categories),
            "material": chance.choice(materials),
            "detail": chance.choice(["단추", "포켓", "니트"]),
        }
        for segment, categories, count in item_groups
        for _ in range(count)
    ]
    for column in ("style_folder", "style", "category", "material", "detail"):
        rows += [{**rows[0], column: value} for value in (None, "", "-1")]
    rows.append({**rows[1], "file_id": None})
    rows = [
        {"item_id": item_id, **row}
        for item_id, row in zip(chance.sample(range(-5, 2000), len(rows)), rows)
    ]
    return rows + rows[:7]


def _annotation(
    labels=None,
    rectangles=None,
    polygons=None,
    size=(30, 24),
    created="2024-03-10 02:30:00",
):
    description = {"라벨링": labels, "렉트좌표": rectangles, "폴리곤좌표": polygons}
    document = {
        "이미지 정보": size
        and {
            "이미지 높이": size[0],
            "이미지 너비": size[1],
            "이미지 파일명": "made-up.jpg",
        },
        "데이터셋 정보": {
            "파일 생성일자": created,
            "데이터셋 상세설명": {
                key: value for key, value in description.items() if value
            },
        },
    }
    return {key: value for key, value in document.items() if value}


def _annotations(chance):
    def make_garment():
        points = [
            [chance.randrange(-3, 27), chance.randrange(-3, 33)]
            for _ in range(chance.choice([2, 3, 4, 7, 12]))
        ]
        coordinate_fields = [
            (f"{axis}좌표{index}", value + 0.5)
            for index, point in enumerate(points, 1)
            for axis, value in zip("XY", point)
        ]
        polygon = chance.choice(
            [
                {"좌표": points},
                dict(
                    chance.sample(
                        coordinate_fields, len(coordinate_fields) - chance.randrange(2)
                    )
                ),
            ]
        )
        rectangle = {
            "X좌표": chance.uniform(-4, 12),
            "Y좌표": chance.uniform(-4, 12),
            "가로": chance.randrange(6, 25),
            "세로": chance.randrange(20),
        }
        label = {
            "카테고리": "티셔츠",
            "소재": chance.choice([[], ["우븐"], ["저지", "헤어 니트"]]),
            "디테일": chance.choice([[], ["단추", "포켓"]]),
        }
        return chance.choice([label, label, {"색상": "블랙"}]), rectangle, polygon

    documents = []
    for _ in range(32):
        slots = {
            slot: make_garment() if chance.random() < 0.7 else ({}, {}, {})
            for slot in ("아우터", "하의", "원피스", "상의")
        }
        labels, rectangles, polygons = (
            {slot: [parts[index]] for slot, parts in slots.items()}
            for index in range(3)
        )
        documents.append(
            _annotation(
                {"스타일": [{"스타일": "모던"}], **labels}, rectangles, polygons
            )
        )
    square = [{"좌표": [[0, 0], [10, 0], [10, 10], [0, 10]]}]
    box = [{"X좌표": 0, "Y좌표": 0, "가로": 9, "세로": 20}]
    documents += [
        _annotation(
            {"상의": [{"핏": None}]},
            {"상의": box},
            {"상의": square},
            size=(100, 100),
            created="2023-02-30 10:00:00",
        ),
        _annotation(
            {"상의": [{"핏": "루즈"}], "하의": [{}, {"카테고리": "팬츠"}]},
            {"상의": box},
            {"상의": square, "하의": square},
            size=None,
        ),
        _annotation(
            {
                "상의": {"카테고리": "셔츠"},
                "하의": ["팬츠"],
                "아우터": [],
                "원피스": [{"핏": "노멀"}, 7],
            },
            None,
            {"원피스": [{"비고": 1}]},
        ),
        _annotation(
            {"하의": [{"카테고리": 'say "hi" now'}]},
            {"하의": box},
            {"하의": square},
            size=(0, 24),
            created="2024-3-1 1:2:3",
        ),
        {},
    ]
    texts = [
        json.dumps(document, ensure_ascii=index % 3 == 0, indent=index % 2 or None)
        for index, document in enumerate(documents)
    ]
    texts[1] = "\N{BYTE ORDER MARK}" + texts[1]
    texts += [
        None,
        "",
        texts[0][:-9],
        texts[0] + " and more",
        f"[{texts[0]}]",
        "{'single': 1}",
    ]
    return [
        {"file_id": index, "style_folder": ("모던", "모던 ")[index % 2], "doc": text}
        for index, text in enumerate(texts, 1)
    ]


def _forms():
    def format_garment(style, texture, category="티셔츠"):
        return f"{{style={style}, detail=단추, category={category}, texture={texture}}}"

    fields = [
        format_garment("모던", "우븐"),
        format_garment("모던", "우븐"),
        format_garment("모던, 캐주얼", "저지", "팬츠"),
        format_garment(" 트래디셔널 ,,힙합,힙합", "울/캐시미어"),
        format_garment("", "니트 니트", ""),
        format_garment("없는말", "삼베", "긴팔 셔츠"),
        format_garment("힙합,모던", f"{LONG_MATERIAL} 저지"),
        format_garment("캐주얼", "실3 실4"),
        format_garment("모던", "모던"),
        format_garment("모던", ""),
        format_garment("모던, texture=x", "a, texture=b}\nc"),
        format_garment("모던", "우븐") + "\n",
        "{style=모던, detail=단추",
        None,
    ]
    for gender in ("{gender=여성}", "{gender=남성}"):
        for top, bottom in zip(fields, fields[2:] + fields[:2]):
            yield "outfit", None, {"gender": gender, "top": top, "bottom": bottom}
    yield "outfit", None, {"top": fields[0]}

    encoded = base64.encodebytes(png(9, 7, 3)).decode()
    uploads = [
        encoded,
        encoded.replace("\n", "\r\n"),
        base64.b64encode(jpeg(3, 2)).decode(),
        "aGk=",
        "aGl=",
        "aGk",
        "a=Gk",
        "====",
        "\r\n",
        None,
    ]
    for image_id, image in zip(
        [201, 202, 203, 201, 204, 205, 299, None, 1, 2], uploads
    ):
        yield "photo", image_id, {"image": image}

    for email in [
        "nobody@example.invalid",
        "nobody@example.invalid",
        " Spaced@Example.Invalid ",
        "two\nlines",
        "",
        None,
    ]:
        yield "share", None, {"email": email}

    defaults = {
        "alcohol": "10.5",
        "volatile_acidity": "0.4",
        "citric_acid": "0.2",
        "sulphates": "0.6",
    }
    defaults |= {"density": "0.995", "residual_sugar": "4", "chlorides": "0.05"}
    for kind in ("red", "white"):
        for alcohol in [
            "11",
            " 9.5 ",
            "1.1e1",
            "0",
            "-1",
            ".5",
            " .5",
            "",
            None,
            "NaN",
            "1e999",
            "10d",
            "10,5",
            "7.",
            "1e9",
        ]:
            yield "wine", None, {**defaults, "wine": kind, "alcohol": alcohol}
        yield "wine", None, {
            **defaults,
            "wine": kind,
            "alcohol": "-1",
            "volatile_acidity": "x",
            "density": None,
        }
    yield "wine", None, {**defaults, "wine": "Red"}

    names = [
        "Abcde",
        "Abcde",
        " 가나다 ",
        "",
        " ",
        None,
        "a" * 20,
        "a" * 19 + "𠀀",
        "b" * 21 + "!",
        "e\N{COMBINING ACUTE ACCENT}",
        "Ⅷ²",
        "None",
    ]
    names += ["tab\there", "(-_-)┼", "🙂"]
    ages = [
        "30",
        "007",
        "0",
        "123456789",
        "1234567890",
        "99999999999",
        "-4",
        "+4",
        " 4 ",
        "４",
        "4\n",
        "",
        None,
        "2.5",
    ]
    for index, (name, age) in enumerate(
        [(name, "25") for name in names] + [("Fghij", age) for age in ages]
    ):
        image_id = [301, 302, 303, 304, 305, 399, None][index % 7]
        yield "signup", image_id, {"username": name, "age": age}
        yield "signup_old", image_id, {
            "firstname": name,
            "lastname": ["Klmno", ""][index % 2],
            "age": age,
        }
    for route in (
        "outfit",
        "photo",
        "share",
        "wine",
        "signup",
        "signup_old",
        "unknown",
    ):
        yield route, None, None


def _posts(chance):
    rows = [
        {
            "post_id": 3 * index,
            "ts": timestamp_at(chance.choice([0, 0, 1.25, 3600, 86_400])),
            "route": route,
            "image_id": image_id,
            "form": form,
        }
        for index, (route, image_id, form) in enumerate(_forms())
    ]
    return rows + rows[::9]


def _photos(chance):
    def make_photo(image_id, collection, height, width, extra_bytes=0):
        pixels = chance.randbytes(max(height * width * 3 + extra_bytes, 0))
        return {
            "image_id": image_id,
            "collection": collection,
            "stem": f"s{image_id}",
            "height": height,
            "width": width,
            "pixels": pixels,
        }

    stripes = bytes([0, 0, 0, 255, 255, 255]) * 128 * 3
    return [
        *(make_photo(file_id, "garment", 30, 24) for file_id in range(1, 24)),
        make_photo(24, "garment", 30, 24, extra_bytes=-1),
        make_photo(25, "garment", 5, 3),
        make_photo(26, "garment", 1, 1),
        {**make_photo(27, "garment", 3, 3), "height": None},
        make_photo(101, "car", 44, 40),
        make_photo(102, "car", 43, 70),
        make_photo(103, "car", -2, -2),
        {**make_photo(104, "car", 60, 50), "stem": "s101"},
        make_photo(301, "avatar", 128, 128),
        make_photo(302, "avatar", 1, 400),
        {**make_photo(303, "avatar", 3, 256), "pixels": stripes},
        {**make_photo(304, "avatar", 9, 9), "pixels": None},
        make_photo(305, "avatar", 200, 131),
    ]


def _detections(chance):
    rows = []
    for image_id in [*range(1, 42, 2), 24, 34, 36, 201, 202, 203, 204]:
        for det_idx in range(chance.randrange(2), chance.choice([2, 5, 14])):
            scale = 60 if image_id > 200 else 1
            x = scale * chance.uniform(0, 20)
            y = scale * chance.uniform(0, 14)
            outline = [
                {"x": chance.randrange(24), "y": chance.randrange(30)}
                for _ in range(chance.choice([0, 3, 5]))
            ]
            rows.append(
                {
                    "image_id": image_id,
                    "det_idx": det_idx,
                    "class_id": chance.choice([0, 0, 0, 1, 2, 7, 7, 9, 13, -1]),
                    "score": chance.choice([0.5, 0.7, 0.8, 0.9, 0.95, 0.95, 1.0]),
                    **dict(
                        zip(
                            ("x1", "y1", "x2", "y2"),
                            (
                                x,
                                y,
                                x + scale * chance.choice([0, 12, 12.5]),
                                y + scale * 3.7,
                            ),
                        )
                    ),
                    "outline": chance.choice([outline, outline, None]),
                    "mask": chance.choice(
                        [bytes(chance.choices([0, 1, 255], k=720))] * 3 + [b"\1", None]
                    ),
                }
            )
    # Two tops equidistant from the image centre, and a bottom centred exactly on the threshold.
    for det_idx, (class_id, x, y) in enumerate(
        [(0, 1020, 300), (1, 900, 300), (7, 960, 600)]
    ):
        corners = {"x1": x - 10.0, "y1": y - 10.0, "x2": x + 11.9, "y2": y + 11.9}
        rows.append(
            {
                "image_id": 205,
                "det_idx": det_idx,
                "class_id": class_id,
                "score": 0.8,
                **corners,
            }
        )
    return rows + rows[::11]


def _files():
    def make_xml(objects, size="<size><width>200</width><height>100</height></size>"):
        return f"<annotation>{size}{objects}</annotation>\n"

    car = (
        "<object><name>car &amp; van</name>"
        "<bndbox><xmin>10</xmin><ymin>5.5</ymin><xmax>250</xmax><ymax>40</ymax></bndbox></object>"
    )
    item = {
        "id": 1,
        "file_path": "7",
        "file_style_path": "모던",
        "스타일": "모던",
        "카테고리": "셔츠",
        "소재": "우븐",
        "디테일": "-1",
    }
    records = [
        item,
        dict(reversed(item.items())),
        {**item, "디테일": None, "extra": [1]},
        {},
        {**item, "id": "1"},
        {**item, "id": 1.0},
    ]
    records += [
        {**item, "id": 2**70},
        {**item, "소재": 5},
        {**item, "소재": ["우븐"]},
        [item],
        None,
    ]
    clothes = {
        "item1": {"category_name": "vest"},
        "item10": {"category_name": "vest"},
        "an item": {"category_name": "skirt"},
    }
    clothes |= {
        "item2": {"category_name": "Vest"},
        "item3": {},
        "items": 4,
        "other": {"category_name": "vest"},
    }
    files = {
        "README": "no folder",
        "notes/.hidden": "",
        "notes/archive.tar.GZ": "x",
        "catalog/flat/a.csv": "소재 스타일 카테고리 file_path\r\n"
        "\"['니트', '헤어 니트']\" 모던 \"긴팔 셔츠\" 1\r\n\r\n[] 모던 셔츠 2\n-1 -1  3\n"
        '우븐 "모던 " 셔츠 4\n[\'a 모던 셔츠 5\ntoo few\n a b c d',
        "catalog/flat/b.csv": "file_path 스타일 카테고리 소재 비고\n4 \"모던 \" 셔츠 ['우븐'] x\n6 모던 셔츠 [''] \n",
        "catalog/flat/c.csv": "file_path 스타일\n8 모던\n",
        "catalog/flat/empty.csv": "",
        "catalog/flat/deeper/d.csv": "file_path\n9\n",
        "catalog/female/a.jsonl": "\n".join(json.dumps(record) for record in records)
        + '\n\n{"id": 2} x\n{"id": 3\n \n',
        "catalog/male/a.jsonl": (
            json.dumps(item, ensure_ascii=False) + '\r\n{"소재": "우'
        ).encode()[:-1],
        "clothes/annos/1.json": json.dumps(clothes),
        "clothes/annos/2.json": json.dumps(clothes)[:-1],
        "clothes/annos/3.json": json.dumps([clothes]),
        "clothes/annos/4.json": "{}",
        "cars/a/images/train/s101.jpg": jpeg(4, 4),
        "cars/a/images/train/s101.copy.jpg": png(2, 2, 3),
        "cars/a/images/train/.s101.jpg": "",
        "cars/a/images/train/s102.JPG": jpeg(4, 4),
        "cars/a/images/valid/s102.jpg": jpeg(4, 4)[:5],
        "cars/a/images/test/s103.jpg": "",
        "cars/a/labels/train/s101.txt": "0 0.5 0.5 0.2 0.4\n\n1 0 1 1 1\r\n2 .02 2e-2 +0.1 0.1\n"
        "0 0.5 0.5 0 0.1\n-1 0.5 0.5 0.1 0.1\n"
        "0.0 0.5 0.5 0.1 0.1\n0 0.5 0.5 0.1\n0 0.5 0.5 0.1 0.1 \n0 NaN 0.5 0.1 0.1\n0 1.5 0.5 0.1 0.1",
        "cars/a/labels/train/s101.xml.txt": "0 0.5 0.5 0.2 0.4\n",
        "cars/b/labels/valid/s102.txt": "3 0.9 0.1 0.3 0.3\n",
        "cars/b/labels/valid/old/s102.txt": "3 0.9 0.1 0.3 0.3\n",
        "cars/b/labels/s103.xml.xml.txt": "",
        "cars/b/labels/valid/s103.txt": "0 0.5 0.5 0.1 0.1",
        "cars/b/labels/valid/classes.txt": "car\n",
        "cars/b/labels/valid/.DS_Store": b"\0\xff",
        "cars/a/xml/1.xml": '<?xml version="1.0"?>\n<!-- note -->'
        + make_xml(
            car + car + "<object/><object><bndbox><xmin>x</xmin></bndbox></object>"
        ),
        "cars/a/xml/2.xml": make_xml(
            car, size="<size><width>0</width><height>9</height></size>"
        ),
        "cars/a/xml/3.xml": make_xml(f"<group>{car}</group>{car}", size=""),
        "cars/a/xml/4.xml": make_xml(car)[:-5],
        "cars/a/xml/5.xml": make_xml(car) + "junk",
        "cars/a/xml/6.xml": make_xml(car) * 2,
        "cars/a/xml/7.xml": "<annotation/>",
        "cars/a/xml/8.xml": "",
        "objects/train/cat/a.png": png(5, 3, 3),
        "objects/train/cat/twin.jpg": png(5, 3, 3),
        "objects/train/cat/grey.png": png(4, 6, 1),
        "objects/train/Cat/alpha": png(3, 2, 4),
        "objects/valid/dog/a.jpg": jpeg(7, 5),
        "objects/valid/dog/cut.jpg": jpeg(7, 5)[:-2],
        "objects/valid/dog/cut.png": png(5, 3, 3)[:-12],
        "objects/valid/dog/hollow.png": png(5, 3, 3)[:45] + png(5, 3, 3)[-12:],
        "objects/valid/dog/empty.png": "",
        "objects/valid/stray.png": png(2, 2, 3),
        "wine/red/a.csv": '"pH";"Citric Acid";colour;quality\n3.1;0.5;dark;6\n;;;\n\n'
        "3,1;0.5;dark;6\n3.1;0.5;dark;6.0\n3.1;0.5\n1e400;1;x;5",
        "wine/rosé/b.csv": "alcohol,density\r\n9.5,.99\r\n9.5, 1\r\n9.5,1,\r\n",
        "wine/white/blank.csv": "\nalcohol\n9\n",
        "logs/a.log": "style ['모던', '힙합'] can't\n['니트'] ['단추'] '' '힙합, 모던' 'unknown'\r\n"
        "'포켓' '포켓' '-1' '단추",
        "logs/b.log": "nothing quoted",
        "users/a.txt": "1, Abc Def, 30, static/thumbs/\n\n2, None, 7, None\r\n2, None, 7,  \n5,  , 9, a.png\n"
        "x, A, 1, b\n6, A, B, 1, c\n77, , -3, ",
        "users/b.tsv": "id\tuser_id\tusername\tage\timage_path\n9\t123456\tGhi\t41\t/thumbs/g.png\n"
        "12\t654321\tGhi\t5\tNone\n13\t1\tA\t\tb\n",
    }
    encoded = {
        path: content.encode() if isinstance(content, str) else content
        for path, content in files.items()
    }
    return [
        {"path": path, "modified": timestamp_at(index), "content": content}
        for index, (path, content) in enumerate(encoded.items())
    ]


def _messages(chance):
    def make_tracks_payload():
        boxes = [
            [
                chance.choice([0, 100, 100, 400]),
                0,
                500,
                chance.choice([300, 309, 310, 400]),
            ]
            for _ in range(chance.randrange(4))
        ]
        return json.dumps(
            [
                {"id": chance.choice([1, 1, 2, 3]), "bndbox": box, "note": {}}
                for box in boxes
            ]
        )

    valid_track = '{"id": 1, "bndbox": [1, 2, 3, 4]}'
    malformed_payloads = [
        None,
        "",
        "null",
        valid_track,
        f"[{valid_track}",
        f"[{valid_track}] x",
        f"[{valid_track}, null]",
        f"[{valid_track}, 5]",
        f"[{valid_track}]".replace('"', "'"),
    ]
    malformed_payloads += [
        f"[{valid_track}]".replace(*replacement)
        for replacement in [
            (": 1", ': "1"'),
            (": 1", ": 1.0"),
            (", 4", ""),
            ("4", "4, 5"),
            ("4", "null"),
            ("4", "4.5"),
        ]
    ]
    contents = [
        {"topic": "face_inquiry", "payload": payload}
        for payload in [make_tracks_payload() for _ in range(45)] + malformed_payloads
    ]
    contents += [
        {"topic": topic, "payload": f"[{valid_track}]"}
        for topic in ("ping", "Face_Inquiry")
    ]
    contents += [
        {
            "topic": chance.choice(["style", "texture", "detail"]),
            "image_id": chance.choice([201, 202, 203, 204, 205, 206, None]),
            "slot": chance.choice(["top", "top", "bottom", None]),
            "payload": chance.choice(["모던", " 우븐 ", "단추", "", None]),
        }
        for _ in range(170)
    ]
    rows = []
    for msg_id, content in zip(chance.sample(range(1000), len(contents)), contents):
        sent_seconds = chance.randrange(1, 12) * 25
        received = timestamp_at(sent_seconds + chance.choice([0, 0, 25, 9000]))
        rows.append(
            {
                "msg_id": msg_id,
                "camera_id": chance.choice([1, 1, 2]),
                "ts": timestamp_at(sent_seconds),
                "received": received,
                **content,
            }
        )
    return rows + rows[::10]


def _frames(chance):
    def make_face():
        x = chance.choice([-20, 30, 90, 240, 500])
        y = chance.choice([-5, 100, 478, 479, 700])
        side = chance.choice([-7, 49, 50, 50, 81])
        top_class = chance.choice([2, 4, 5, 7, 10, 13])
        shift = chance.choice([0, 900])
        logits = [
            shift
            + (
                2.0
                if index == top_class
                else chance.choice([0.0, -0.0, 1.0, -3.5] * 8 + [2.0])
            )
            for index in range(14)
        ]
        return {
            "x1": x,
            "y1": y,
            "x2": x + side,
            "y2": y + abs(side),
            "logits": logits,
            "staff_logits": [0.5, chance.choice([0.0, 0.5, 1.0])],
        }

    rows = []
    for frame_id in chance.sample(range(5000), 330):
        capture_seconds = chance.randrange(14) * 25 + chance.choice(
            [0, 0.005, 0.011111, 0.011112, 0.02, 0.022224, 0.04, 9]
        )
        rows.append(
            {
                "frame_id": frame_id,
                "camera_id": chance.choice([1, 1, 1, 2, 3]),
                "ts": timestamp_at(capture_seconds),
                "received": timestamp_at(
                    capture_seconds + chance.choice([0, 0, 0, 0.01, 9000])
                ),
                "faces": chance.choice(
                    [[make_face() for _ in range(chance.randrange(5))]] * 9 + [None]
                ),
                **chance.choice(
                    [{}] * 12
                    + [
                        {"height": h, "width": w, "pixels": chance.randbytes(n)}
                        for h, w, n in [(1, 1, 3), (9, 14, 378), (2, 2, 5)]
                    ]
                ),
            }
        )
    return rows + rows[::8]


def _wine(chance):
    rows = []
    for kind in ["red"] * 75 + ["white"] * 40:
        alcohol = round(chance.gauss(10, 1), 1)
        sugar = round(chance.expovariate(0.3), 1)
        row = {
            "kind": kind,
            "alcohol": alcohol,
            "volatile_acidity": chance.choice([0.2, 0.3, 0.3, 0.4, 0.4, 0.55]),
            # Red wines have a constant feature; white wines have two collinear features.
            "citric_acid": 0.1 if kind == "red" else None,
            "sulphates": round(chance.uniform(0.3, 0.9), 2),
            "density": round(chance.gauss(0.995, 0.002), 5),
            "residual_sugar": sugar,
            "chlorides": sugar / 64,
            "ph": round(chance.gauss(3.2, 0.1), 2),
            "quality": round(alcohol / 2 + chance.gauss(0.6, 0.6)),
        }
        edge_cases = [
            {"alcohol": NAN},
            {"alcohol": INFINITY},
            {"ph": -INFINITY},
            {"ph": None},
            {"quality": None},
            {"sulphates": 40.0},
        ]
        rows.append({**row, **chance.choice(edge_cases + [{}] * 30)})
    rows += [*rows[:8], {**rows[9], "ph": NAN}, {**rows[9], "ph": None}]
    return [
        {"sample_id": sample_id, **row}
        for sample_id, row in zip(chance.sample(range(900), len(rows)), rows)
    ]


def _steps(chance):
    def make_step(run_id, epoch, phase, step, loss, labels=None):
        logits = labels and [
            [chance.choice([0.0, 1.0, 2.5]) + (run_id - 1) * 400 for _ in range(10)]
            for _ in labels
        ]
        offset_seconds = (
            epoch * 900
            + (phase == "valid") * 700
            + step * 0.1234567
            - chance.choice([0] * 9 + [5000])
        )
        row = {
            "run_id": run_id,
            "epoch": epoch,
            "phase": phase,
            "step": step,
            "ts": timestamp_at(offset_seconds),
            "batch_size": 1 + step % 3,
        }
        return {**row, "loss": loss, "labels": labels, "logits": logits}

    loss_curves = {
        1: [5, 4, 4, *[6] * 7, 1, 1],
        2: [3, *[4] * 6, 3, NAN, *[5] * 6],
        # Each loss is within tolerance of the previous loss, but not of the minimum.
        3: [1 + 0.8e-9 * epoch for epoch in range(10)] + [2] * 7,
        4: [NAN, INFINITY, None],
    }
    rows = [
        make_step(
            run_id,
            2 * index,
            phase,
            step,
            loss if loss is None else float(loss),
            chance.choices([0, 1, 1, 9, 10, -1, None], k=3),
        )
        for run_id, curve in loss_curves.items()
        for index, loss in enumerate(curve)
        for phase, step in [("train", 0), ("valid", 0), ("valid", 2)]
    ]
    for step, logits in enumerate(
        [
            None,
            [None],
            [[0.0] * 9],
            [[NAN] * 10],
            [[None] + [0.0] * 9],
            [[-INFINITY] + [0.0] * 9],
            [],
        ]
    ):
        rows.append({**make_step(1, 99, "valid", step, None, [3]), "logits": logits})
    for epoch, base_loss in enumerate([2.0, 2.0, 1.0]):
        rows += [
            make_step(
                5,
                epoch,
                "train",
                step,
                NAN if step == 7 else base_loss / (1 + step // 2000),
            )
            for step in range(4200 if epoch == 0 else 2001)
        ]
    return rows + rows[:60:7]


def _pictures(chance):
    def make_image(label):
        return bytes(
            min(
                255,
                int(110 + 90 * math.sin((label + 1) * (offset // 128)))
                + chance.randrange(40),
            )
            for offset in range(3072)
        )

    samples = [(index % 10, make_image(index % 10)) for index in range(74)] + [
        (3, bytes([128]) * 3072)
    ]
    samples += [
        (None, make_image(1)),
        (-1, make_image(1)),
        (10, make_image(1)),
        (2, make_image(2)[:-1]),
        (2, None),
        (2, b""),
    ]
    ids = chance.sample(range(700), len(samples))
    return [
        {"picture_id": picture_id, "filename": "same.png", "label": label, "data": data}
        for picture_id, (label, data) in zip(ids, samples)
    ]


def _embeddings(chance):
    vectors = [[chance.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    vectors += [
        vectors[0],
        [0.0] * 64,
        [1.0] * 63,
        [NAN] + [1.0] * 63,
        [None] + [1.0] * 63,
        None,
    ]
    rows = [
        {"vec_id": index, "embedding": vector, "label": index % 2}
        for index, vector in enumerate(vectors)
    ]
    return [
        *rows,
        {**rows[1], "vec_id": 50, "label": None},
        {**rows[2], "vec_id": 51, "label": 7},
    ]


def make_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    users = [
        (1, None, "Abc Def", 30, "static/thumbs/"),
        (2, None, "None", 7, " "),
        (5, None, " ", 10, "a.png"),
        (9, "123456", "Ghi", 41, "/thumbs/g.png"),
        (12, "654320", "Ghi", 5, "None"),
        (20, None, None, None, None),
        (21, None, None, -1, ""),
        (30, None, "Ghi ", 999, "\t"),
    ]
    builders = {
        "garment_catalog": _catalog,
        "garment_annotations": _annotations,
        "form_posts": _posts,
        "photos": _photos,
        "detections": _detections,
        "broker_messages": _messages,
        "camera_frames": _frames,
        "wine_samples": _wine,
        "training_steps": _steps,
        "image_batches": _pictures,
        "embeddings": _embeddings,
    }
    return {
        **{name: build(random.Random(name)) for name, build in builders.items()},
        "dataset_files": _files(),
        "registered_users": [
            dict(zip(("id", "user_code", "username", "age", "image_path"), user))
            for user in users
        ],
    }

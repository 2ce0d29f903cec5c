"""Tests for parsing valid JSON and XML files that use uncommon features. All inputs are synthetic."""

from vitrine.session import temporary_settings
from vitrine.sources.annotations import parse_documents
from vitrine.sources.catalog_files import read_json_catalog
from vitrine.sources.label_files import read_clothing_annotations, read_xml_boxes
from vitrine.sources.tables import rows_to_dataframe


def create_files_df(spark, *contents):
    rows = [(str(index), text.encode()) for index, text in enumerate(contents)]
    return rows_to_dataframe(spark, rows, "path string, content binary")


def test_duplicate_json_key_uses_last_value(spark):
    text = '{"id": 2, "n": 0, "n": 0, "item1": {"category_name": "vest", "category_name": "skirt"}}'
    with temporary_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        files_df = create_files_df(spark, text)
        assert read_clothing_annotations(
            files_df, ["vest", "skirt"]
        ).first().entries == [("item1", "skirt")]
        assert not read_json_catalog(files_df).first().bad
        assert (
            parse_documents(rows_to_dataframe(spark, [(text,)], "doc string"))
            .first()
            .readable
        )


def test_doctype_allows_declarations_but_does_not_load_external_entities(
    spark, tmp_path
):
    (tmp_path / "outside.txt").write_text("car")
    internal_dtd = (
        """<!DOCTYPE a [<!ELEMENT a ANY> <!-- it's ] --> <!ATTLIST a b CDATA "]>">]>"""
    )
    xxe_dtd = (
        f'<!DOCTYPE a [<!ENTITY e SYSTEM "{(tmp_path / "outside.txt").as_uri()}">]>'
    )
    body = "<a><object><name>{}</name></object></a>"
    boxes_df = read_xml_boxes(
        create_files_df(
            spark, internal_dtd + body.format("car"), xxe_dtd + body.format("&e;")
        )
    )
    assert boxes_df.orderBy("path").select("name", "malformed").collect() == [
        ("car", False),
        (None, True),
    ]


def test_internal_entity_expansion_is_bounded(spark):
    def make_xml(declarations, name, attributes=""):
        return f"<!DOCTYPE a {declarations}><a{attributes}><object><name>{name}</name></object></a>"

    def make_nested_entities(depth, base_value):
        entities = (
            f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(depth)
        )
        return f'[<!ENTITY e0 "{base_value}">{"".join(entities)}]'

    expected = {
        make_xml('[<!ENTITY c "car">]', "&c;"): "car",
        make_xml(
            'SYSTEM "a.dtd" [<!ENTITY c "é&amp;"><!ENTITY d "&c;&c;">]',
            " &d;<![CDATA[&c;]]>&#13;",
        ): " é&é&&c;\r",
        make_xml(
            "[<!ENTITY % p \"<!ENTITY c 'van'>\"> %p;]", "&c;", ' xmlns="urn:a"'
        ): "van",
        '<!DOCTYPE a [<!ENTITY o "<object><name>bus</name></object>">]><a>&o;</a>': "bus",
        make_xml(make_nested_entities(3, "x"), "&e3;"): "x" * 1000,
        make_xml(make_nested_entities(12, "boom" * 50), "&e12;"): None,
        make_xml(make_nested_entities(12, ""), "&e12;"): None,
        make_xml(make_nested_entities(12, "boom"), "car", ' b="&e12;"'): None,
        make_xml('[<!ENTITY c "&c;">]', "&c;"): None,
        make_xml('SYSTEM "a.dtd" [<!ENTITY c "car">]', "&elsewhere;"): None,
    }
    boxes = sorted(
        read_xml_boxes(create_files_df(spark, *expected)).collect(),
        key=lambda box: int(box.path),
    )
    assert [(box.name, box.raw) for box in boxes] == [
        (name, None if name else text) for text, name in expected.items()
    ]

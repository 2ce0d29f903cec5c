"""Expansion of internal XML entities, which Spark's built-in reader does not support."""

from __future__ import annotations

from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, when

MAX_EXPANSION_CHARS = 1024 * 1024


def _expand_root_element(document: str, max_expansion: int) -> str | None:
    parts: list[str] = []
    remaining_chars = len(document) + max_expansion

    def write(part: str, size: int) -> None:
        nonlocal remaining_chars
        if (remaining_chars := remaining_chars - size) < 0:
            raise expat.ExpatError("the entities expand too far")
        parts.append(part)

    def write_start_tag(name: str, attributes: dict[str, str]) -> None:
        attrs_xml = "".join(
            f" {key}={quoteattr(value)}" for key, value in attributes.items()
        )
        write(
            f"<{name}{attrs_xml}>",
            len(name) + sum(len(key) + len(value) for key, value in attributes.items()),
        )

    def handle_skipped_entity(name: str, is_parameter_entity: bool) -> None:
        if not is_parameter_entity:
            raise expat.ExpatError(f"the entity {name} is declared elsewhere")

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = write_start_tag
    parser.EndElementHandler = lambda name: write(f"</{name}>", 0)
    parser.CharacterDataHandler = lambda text: write(
        escape(text, {"\r": "&#13;"}), len(text)
    )
    parser.SkippedEntityHandler = handle_skipped_entity
    # Never load external resources: skip DTDs and parameter entities (context is None), fail on general entities.
    parser.ExternalEntityRefHandler = lambda context, *source: context is None
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_ALWAYS)
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return "".join(parts)


def expand_entities(
    document: Column, max_expansion: int = MAX_EXPANSION_CHARS
) -> Column:
    """Return the root element with internal entities expanded, or the document unchanged if it declares no entities.

    The result is null if a document that declares entities is malformed, uses an external entity, or would grow by
    more than ``max_expansion`` characters. Only documents that declare entities are sent to the Python UDF.
    """

    @arrow_udf("string")
    def expand_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _expand_root_element(text, max_expansion)
                for text in batch.to_pylist()
            ],
            pa.string(),
        )

    has_entities = document.contains("<!ENTITY")
    return when(
        has_entities, expand_batch(when(has_entities, make_valid_utf8(document)))
    ).otherwise(document)

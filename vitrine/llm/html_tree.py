"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

TEXT = "#text"

# Tags grouped by parsing behaviour. Any element not listed as inline separates text blocks.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = "script style title textarea noscript iframe noembed noframes".split()
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | ({"|".join(_RAW_TEXT)})(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SPACES = re.compile(r" {2,}")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """An element or text block. A page's nodes are listed in document order, with parents before their children."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    """The element's class, id and role."""
    text: str = ""
    link_chars: int = 0


def normalise_space(text: str) -> str:
    """Collapse each run of HTML whitespace into a single space and trim the result."""
    for separator in "\t\n\v\f\r":
        text = text.replace(separator, " ")
    return (_SPACES.sub(" ", text) if "  " in text else text).strip()


def _decode_references(raw_text: str) -> str:
    """Decode HTML character references, truncating decimal references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed every code point.
    """
    return (
        html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _names_and_visibility(attributes: str) -> tuple[str, bool]:
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return (
        " ".join(values[name] for name in ("class", "id", "role") if name in values),
        not is_hidden,
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, "body")]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._skipped_tag = ""
        self._skipped: Counter[str] = Counter()

    def text(self, raw_text: str) -> None:
        if not self._skipped_tag:
            self._runs.append(_decode_references(raw_text))
            self._link_chars += self._in_link * len(self._runs[-1])

    def end_block(self) -> None:
        if self._runs and (text := normalise_space("".join(self._runs))):
            self.nodes.append(
                Node(
                    self._open[-1],
                    len(self._open),
                    TEXT,
                    "",
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._runs, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def start(self, tag: str, attributes: str) -> None:
        is_void = tag in _VOID or (tag == "svg" and attributes.endswith("/"))
        if self._skipped_tag:
            if not (
                tag == self._skipped_tag
                and tag in ("p", "li")
                and not self._skipped["ul"] + self._skipped["ol"]
            ):
                self._skipped[tag] += not is_void
                return
            self._skipped_tag = ""
        names, is_visible = (
            _names_and_visibility(attributes) if attributes else ("", True)
        )
        if not is_void and (tag in _SKIPPED_TAGS or not is_visible):
            self._skipped_tag, self._skipped = tag, Counter([tag])
        elif tag == "br":
            self._runs.append(" ")
        elif tag in _INLINE or tag in _SKIPPED_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        else:
            self.end_block()
            while (
                innermost := self.nodes[self._open[-1]].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            if not is_void:
                self.nodes.append(Node(self._open[-1], len(self._open), tag, names))
                self._open.append(len(self.nodes) - 1)
                self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._skipped_tag and self._skipped[tag]:
            self._skipped[tag] -= 1
            if not self._skipped[self._skipped_tag]:
                self._skipped_tag = ""
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self.end_block()
            self._skipped_tag, self._in_link = "", False
            while self._close_innermost() != tag:
                pass
        elif tag not in _INLINE and not self._skipped_tag:
            self.end_block()


def parse_page(page: str) -> list[Node]:
    """Parse a page into nodes under a single root, skipping scripts, styles, comments, controls and hidden elements."""
    builder = _TreeBuilder()
    parts = iter(_MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}")))
    builder.text(next(parts))
    for _, closing, tag, attributes, raw_text in zip(*[parts] * 5, strict=True):
        if tag and (tag := tag.lower()) not in ("html", "head", "body"):
            if closing:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        if raw_text:
            builder.text(raw_text)
    builder.end_block()
    return builder.nodes

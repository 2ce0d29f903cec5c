"""Per-node features for the content model, derived from markup, text and position in the page tree."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from vitrine.llm.frames import sizes_to_offsets
from vitrine.llm.html_tree import HEADINGS, TEXT, Node
from vitrine.llm.texts import repeat_indices
from vitrine.llm.tree_crf import Forest

_TAG_KINDS = {
    "text": [TEXT],
    "paragraph": ["p"],
    "headline": ["h1"],
    "heading": sorted(HEADINGS - {"h1"}),
    "list": ["ul", "ol", "dl", "li", "dt", "dd"],
    "table": ["table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"],
    "inset": ["blockquote", "pre", "figure", "figcaption"],
    "article": ["article", "main"],
    "header": ["header"],
    "furniture": ["nav", "aside", "footer", "form", "dialog", "menu", "search"],
    "other": [],
}
_KIND_OF_TAG = {
    tag: index for index, tags in enumerate(_TAG_KINDS.values()) for tag in tags
}

# Keywords in class, id and role attributes that usually indicate main content or boilerplate. Ambiguous keywords often
# indicate boilerplate but also appear on main content. Attribute values are tokenised into runs of letters.
_CONTENT_WORDS = "article content main story entry post body text prose"
_BOILERPLATE_WORDS = """
    ad advert advertisement advertising adsense sponsored banner nav navbar navigation menu breadcrumb pagination pager
    toolbar topbar masthead footer contentinfo copyright sidebar complementary comment commentlist reply replies respond
    disqus cookie consent gdpr popup modal newsletter signup login"""
_AMBIGUOUS_WORDS = """
    side aside foot meta tags rail alert cta sponsor promo legal widget related recommended recommendation popular
    trending teaser response discussion feedback notice notification overlay dialog subscribe subscription search share
    sharing social"""
_MASTHEAD_WORDS = "head header masthead"
_PROSE_CHARS = 50


class _NodeTable:
    """Columnar view of the nodes in a batch of pages, with the aggregates and masks used to build features."""

    def __init__(self, pages: Sequence[Sequence[Node]]) -> None:
        sizes = np.array([len(nodes) for nodes in pages])
        self.page = repeat_indices(sizes)
        self._roots = sizes_to_offsets(sizes)[:-1]
        parents, depths, tags, names, self.texts, link_chars = zip(
            *(node for nodes in pages for node in nodes), strict=True
        )
        self.root, self.index = self._roots[self.page], np.arange(len(self.page))
        self.parent = self.root + np.maximum(parents, 0)
        self.forest = Forest(
            np.where(self.index == self.root, -1, self.parent), np.array(depths)
        )
        self.kinds = np.eye(len(_TAG_KINDS), dtype=bool)[
            [_KIND_OF_TAG.get(tag, -1) for tag in tags]
        ]
        self.kind = dict(zip(_TAG_KINDS, self.kinds.T, strict=True))
        self.tags = np.array(tags, object)
        name_to_id = {name: name_id for name_id, name in enumerate(set(names))}
        self.names = np.array([name_to_id[name] for name in names])
        self._words = [re.findall("[a-z]+", name) for name in name_to_id]
        own_chars = np.array([len(text) for text in self.texts])
        self.own_plain = own_chars - link_chars
        self.chars, self.plain = map(
            self.forest.subtree_sums, (own_chars, self.own_plain)
        )
        self.blocks = self.forest.subtree_sums(self.kind["text"])

    def named(self, keywords: str) -> np.ndarray:
        """Flag elements whose class, id or role contains one of ``keywords``, or its plural, as a whole word."""
        variants = {word + suffix for word in keywords.split() for suffix in ("", "s")}
        return np.array(
            [not variants.isdisjoint(name_words) for name_words in self._words]
        )[self.names]

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.subtree_sums(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.path_sums(mask) > 0

    def beside(self, mask: np.ndarray) -> np.ndarray:
        """Flag nodes whose page contains a node in ``mask`` but whose own subtree does not."""
        contains_match = self.holds(mask)
        return contains_match[self.root] & ~contains_match

    def share(self, sums: np.ndarray) -> np.ndarray:
        return sums / np.maximum(sums[self.root], 1)

    def page_sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.page, values)[self.page]

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node of each page, provided its score is positive."""
        is_best = np.zeros(len(scores), bool)
        is_best[np.lexsort((-scores, self.page))[self._roots]] = True
        return is_best & (scores > 0)


class _Layout(NamedTuple):
    """Estimated location of a page's main text after excluding likely boilerplate regions."""

    prose: np.ndarray
    body: np.ndarray
    title: np.ndarray
    features: list[np.ndarray]


def _infer_layout(
    nodes: _NodeTable, in_boilerplate: np.ndarray, in_masthead: np.ndarray
) -> _Layout:
    """Locate the body (the element with the most prose in its own paragraphs) and title (the top-scoring heading)."""
    kind = nodes.kind
    parent = nodes.parent
    index = nodes.index
    depths = nodes.forest.depths
    eligible = ~in_boilerplate & ~in_masthead
    own_prose = (
        nodes.own_plain * eligible * np.where(nodes.chars >= _PROSE_CHARS, 1, 0.3)
    )
    prose = nodes.forest.subtree_sums(own_prose)
    container = np.where(
        (nodes.blocks[parent] > 1) | kind["article"][parent], parent, parent[parent]
    )
    body = nodes.best(np.bincount(container, own_prose, len(index)))
    # An article split by adverts continues in sibling containers with the same markup and substantial prose.
    body_index = nodes.page_sum(body * index).astype(int)
    matches_body = (
        (parent == parent[body_index])
        & (nodes.tags == nodes.tags[body_index])
        & (nodes.names == nodes.names[body_index])
    )
    continuation = (
        matches_body & (nodes.blocks > 1) & (prose > 0.15 * prose[body_index])
    )
    title_score = (
        kind["headline"] * (0.5 + 1.5 * eligible + nodes.within(kind["article"]))
        + kind["heading"] * eligible
    )
    title = nodes.best(title_score * ~in_boilerplate * (nodes.plain > 0))
    contains_title = nodes.holds(title)
    title_section = nodes.best(
        (contains_title & (prose > nodes.page_sum(title * prose))) * (depths + 1)
    )
    main_article = nodes.best(kind["article"] * (prose + 1e-3 * depths) * eligible)
    regions = [
        nodes.within(region)
        for region in (
            main_article,
            title_section & (index != nodes.root),
            body | continuation,
        )
    ]
    features = [
        *(region & eligible for region in regions),
        *map(nodes.beside, regions),
        *(
            body[container] & eligible,
            nodes.holds(body),
            contains_title,
            nodes.within(title),
        ),
        (index < nodes.page_sum(title * index)) & ~contains_title,
        nodes.within(continuation & ~body) & eligible,
    ]
    return _Layout(prose, body, title, features)


def _boilerplate_name_features(
    nodes: _NodeTable, tag_layout: _Layout, name_match: np.ndarray, is_card: np.ndarray
) -> np.ndarray:
    """Build per-element features that indicate whether a boilerplate keyword in a class, id or role is reliable."""
    title_index = nodes.page_sum(tag_layout.title * nodes.index)
    contains_body = nodes.holds(tag_layout.body)
    after_title = (
        (title_index > 0)
        & (nodes.index > title_index)
        & ~nodes.within(tag_layout.title)
    )
    contains_lead = nodes.holds(
        nodes.best(
            1.0
            * (after_title & nodes.kind["text"] & (tag_layout.prose >= _PROSE_CHARS))
        )
    )
    # Prose remaining in each element after excluding the title and all descendants with boilerplate names.
    remaining_prose = nodes.forest.subtree_sums(
        tag_layout.prose * nodes.kind["text"] * ~nodes.within(tag_layout.title),
        cut_off=name_match,
    )
    parent_sparsity, page_sparsity = (
        1 / (1 + remaining_prose[ancestor] / 10)
        for ancestor in (nodes.parent, nodes.root)
    )
    prose_sections = (nodes.tags == "section") & ~name_match & (remaining_prose > 0)
    return np.column_stack(
        [
            *(
                np.ones(len(remaining_prose)),
                nodes.named(_BOILERPLATE_WORDS),
                nodes.named(_CONTENT_WORDS),
                nodes.kind["article"],
            ),
            *(
                contains_body,
                contains_lead,
                nodes.holds(tag_layout.title),
                after_title,
                nodes.holds(is_card),
            ),
            *(
                parent_sparsity * after_title,
                parent_sparsity * contains_lead,
                page_sparsity * contains_body * (title_index > 0),
            ),
            (nodes.tags == "section")
            & (
                np.bincount(nodes.parent, prose_sections, len(remaining_prose))[
                    nodes.parent
                ]
                > 0
            ),
            nodes.share(tag_layout.prose),
            1 - nodes.plain / np.maximum(nodes.chars, 1),
            nodes.blocks == 1,
        ]
    )


def extract_page_features(pages: Sequence[Sequence[Node]]) -> tuple[Forest, np.ndarray]:
    """Return the pages as a single forest, along with a feature matrix with one row per node.

    Class, id and role names can mislead, so the layout is inferred both with and without them. The model weighs both.
    """
    nodes = _NodeTable(pages)
    kind = nodes.kind
    parent = nodes.parent
    blocks = nodes.blocks

    # Markup is uninformative on elements that wrap the whole page, such as a form or a layout named after its sidebar.
    wraps_page = (nodes.holds(kind["headline"]) & (nodes.share(nodes.plain) > 0.5)) | (
        nodes.share(nodes.chars) > 0.98
    )
    tag_match = kind["furniture"] & ~wraps_page
    name_match = nodes.named(_BOILERPLATE_WORDS + _AMBIGUOUS_WORDS) & ~wraps_page
    masthead = (kind["header"] | nodes.named(_MASTHEAD_WORDS)) & ~wraps_page
    in_article = nodes.within(kind["article"])
    in_tag_match, in_name_match, in_masthead = map(
        nodes.within, (tag_match, name_match, masthead & ~in_article)
    )
    tag_layout = _infer_layout(nodes, in_tag_match, in_masthead)
    name_layout = _infer_layout(nodes, in_tag_match | in_name_match, in_masthead)

    # A card is one of several small sibling containers with a few text blocks each, such as comments or teasers.
    card_candidate = (
        (kind["other"] | kind["list"] | kind["article"])
        & (blocks >= 2)
        & (blocks <= 4)
        & ~nodes.holds(tag_layout.title)
    )
    is_card = card_candidate & (
        np.bincount(parent, card_candidate, len(parent))[parent] >= 2
    )
    link_density = 1 - np.maximum(nodes.plain, 1) / np.maximum(nodes.chars, 1)
    has_content_name = nodes.named(_CONTENT_WORDS)
    common_features = np.column_stack(
        [
            *(
                tag_match,
                name_match,
                in_tag_match,
                in_masthead,
                nodes.within(masthead & in_article),
                has_content_name,
            ),
            *tag_layout.features,
            *name_layout.features,
            _boilerplate_name_features(nodes, tag_layout, name_match, is_card)[
                nodes.forest.nearest_marked(name_match)
            ]
            * in_name_match[:, None],
            nodes.within(is_card),
            link_density,
            link_density[parent[parent]],
            np.minimum(np.log1p(nodes.plain / np.maximum(blocks, 1)) / 5, 1.2),
        ]
    )
    is_text = kind["text"][:, None]
    in_boilerplate = in_tag_match | in_name_match | in_masthead
    ends_sentence = [text.endswith((".", "!", "?", "。")) for text in nodes.texts]
    text_features = [
        common_features,
        nodes.kinds[parent],
        has_content_name[parent],
        ends_sentence,
    ]
    is_mixed = nodes.holds(kind["text"] & in_boilerplate) & ~in_boilerplate
    element_features = [
        common_features,
        nodes.kinds,
        blocks == 0,
        blocks == 1,
        nodes.share(tag_layout.prose),
        is_mixed,
    ]
    return nodes.forest, np.hstack(
        [
            np.column_stack(text_features) * is_text,
            np.column_stack(element_features) * ~is_text,
        ]
    )

"""Parse HTML pages into block-level DOM trees and extract node features.

A node is a page root, a block element, or a *text block*: a run of visible text between two block tags.
A node's *cues* are a bitmask of the tag and attribute groups it matches.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import product
from typing import NamedTuple

import numpy as np

# HTML block elements, grouped by semantic role.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header hgroup",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "div section center",
}
# Keywords in classes, ids, roles, short labels and custom tags that indicate an element's purpose.
ATTRIBUTE_GROUPS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toc toolbar",
    "header": "byline header logo masthead meta topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement adverts banner promo promoted sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
}
# Words that carry no signal alone but often form compounds with the keywords above, as in "commentlist".
NEUTRAL_WORDS = "area bar block bottom box container item links list page section site slot top unit wrap wrapper"
# Patterns for leading headings that identify a container without an informative name.
HEADING_GROUPS = {
    "comments": r"(\d+ |reader )?(comments|replies)( \(\d+\))?|\d+ (comment|reply|responses?)|leave a (comment|reply)",
    "sidebar": r"(more|popular|recent|related) (articles|posts|stories)|share this",
    "advert": r"advertisements?|sponsored( content| links)?",
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big body code em font head html i s small strike strong tt u".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag closes implicitly. Every block tag also closes an open paragraph.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_TAG_CUES = {
    tag: 1 << bit
    for bit, tags in enumerate(TAG_GROUPS.values())
    for tag in tags.split()
}
_WORD_CUES = {
    word: 1 << bit
    for bit, words in enumerate(ATTRIBUTE_GROUPS.values(), len(TAG_GROUPS))
    for word in words.split()
}
_NAME_PARTS = dict.fromkeys(["", *NEUTRAL_WORDS.split()], 0) | _WORD_CUES
_COMPOUND_CUES = {
    a + b: _NAME_PARTS[a] | _NAME_PARTS[b] for a, b in product(_NAME_PARTS, repeat=2)
} | _WORD_CUES
_GROUP_CUES = {
    group: 1 << bit for bit, group in enumerate(ATTRIBUTE_GROUPS, len(TAG_GROUPS))
}
_N_CUES = len(TAG_GROUPS) + len(ATTRIBUTE_GROUPS)
_CONTENT_CUES = _TAG_CUES["article"] | _TAG_CUES["main"] | _WORD_CUES["content"]
_BOILERPLATE_TAGS = ("nav", "header", "footer", "aside", "form")
_BOILERPLATE_CUES = (
    sum({*_WORD_CUES.values(), *map(_TAG_CUES.get, _BOILERPLATE_TAGS)}) & ~_CONTENT_CUES
)
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "tag-social" or "has-comments" describe a topic or state, not the element's role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic)-(?!cloud|list)\S+"
)
_BOILERPLATE_HEADING = re.compile(
    "|".join(f"(?P<{group}>{pattern})" for group, pattern in HEADING_GROUPS.items()),
    re.IGNORECASE,
)
_LABEL_WORDS = 2
_UNFINISHED_MARKUP = re.compile("<[A-Za-z/!?]")
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """A node of a forest stored in document order. Only text blocks have text, and only page roots have parent -1."""

    parent: int
    cues: int = 0
    text: str = ""
    link_chars: int = 0


def parse_pages(pages: list[str]) -> list[Node]:
    """Parse HTML pages into one flat list of nodes in page order. Accepts any string, including malformed markup."""
    nodes: list[Node] = []
    for page in pages:
        parser = _BlockParser(nodes)
        parser.feed(_LONG_REFERENCE.sub(r"&#\1", page))
        parser.close()
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """Compute one feature row per node from its subtree, tag, attributes, ancestors and siblings."""
    parents, cues, texts, link_chars = zip(*nodes, strict=True)
    tree, cues, link_chars = (
        _Forest(np.array(parents)),
        np.array(cues),
        np.array(link_chars),
    )
    text_lengths = np.fromiter(map(len, texts), np.int64)
    is_text = text_lengths > 0
    subtree_size = tree.stops - tree.numbers
    depth = tree.above(np.ones(len(nodes)))
    chars = tree.below(text_lengths)
    link_density = _safe_divide(tree.below(link_chars), chars)
    page_share = _safe_divide(chars, chars[tree.pages])
    n_titles, n_articles, n_mains = (
        tree.below(cues & _TAG_CUES[tag] > 0) for tag in ("h1", "article", "main")
    )

    # An element that wraps <main> or titled content is layout rather than boilerplate, regardless of its name.
    is_content = (cues & _CONTENT_CUES > 0) & (
        (cues & _BOILERPLATE_CUES == 0) | (n_articles * n_titles + n_mains > 0)
    )
    wraps_main_content = tree.below(is_content & (n_titles > 0)) + n_mains > 0
    boilerplate_depth = tree.above((cues & _BOILERPLATE_CUES > 0) & ~wraps_main_content)
    content_depth = tree.above(is_content & (boilerplate_depth == 0))
    content_chars = tree.below(
        text_lengths * (content_depth > 0) * (boilerplate_depth == 0)
    )
    prose_chars = tree.below((text_lengths - link_chars) * (boilerplate_depth == 0))
    is_main_article = (
        (cues & _TAG_CUES["article"] > 0) & (n_titles > 0) & (boilerplate_depth == 0)
    )
    outside_main_article = (tree.below(is_main_article)[tree.pages] > 0) & (
        tree.below(is_main_article) + tree.above(is_main_article) == 0
    )

    density_features = [
        is_text,
        chars,
        tree.below(is_text),
        _safe_divide(chars, subtree_size),
        link_density,
        page_share,
    ]
    content_features = [
        n_titles,
        n_articles,
        wraps_main_content,
        outside_main_article,
        content_chars > 0,
        prose_chars > 0,
    ]
    element_cues = np.where(is_text, cues[tree.parents], cues)
    cue_features = [element_cues >> bit & 1 for bit in range(_N_CUES)]
    ancestor_features = [
        depth,
        boilerplate_depth,
        content_depth,
        *(tree.above(cues >> bit & 1) > 0 for bit in range(_N_CUES)),
    ]
    n_siblings = np.bincount(tree.parents[~tree.is_page], minlength=len(nodes))[
        tree.parents
    ]
    context_features = [
        n_siblings,
        _safe_divide(chars, chars[tree.parents]),
        _safe_divide(chars[tree.parents], n_siblings),
    ]
    context_features += [
        link_density[tree.parents],
        page_share[tree.parents],
        depth - tree.above(n_titles > 0),
    ]
    page_features = [
        _safe_divide(tree.numbers - tree.pages, subtree_size[tree.pages]),
        _safe_divide(prose_chars, prose_chars[tree.pages]),
    ]
    page_features += [content_chars[tree.pages] > 0]
    return np.array(
        [
            *density_features,
            *content_features,
            *cue_features,
            *ancestor_features,
            *context_features,
            *page_features,
        ],
        np.float32,
    ).T


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _Forest:
    """Subtree and ancestor sums over a forest in document order. Node ``i``'s subtree is the slice ``i:stops[i]``."""

    def __init__(self, parents: np.ndarray) -> None:
        self.numbers = np.arange(len(parents))
        self.is_page = parents < 0
        self.parents = np.where(self.is_page, self.numbers, parents)
        self.pages = np.maximum.accumulate(self.numbers * self.is_page)
        stops = list(range(1, len(parents) + 1))
        for node, parent in zip(
            reversed(range(len(parents))), reversed(self.parents.tolist()), strict=True
        ):
            if stops[node] > stops[parent]:
                stops[parent] = stops[node]
        self.stops = np.array(stops)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.stops] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.stops, values, len(values) + 1)[:-1])


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element and its nearest enclosing block, which may be the element itself."""

    tag: str
    block: int
    block_tag: str
    is_invisible: bool


class _BlockParser(HTMLParser):
    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self._nodes = nodes
        self._stack = [_OpenElement("", len(nodes), "", False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        nodes.append(Node(-1))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORMATTING_TAGS:
            return
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)
            return
        cues, is_hidden = _read_attributes(attrs)
        # Treat a custom element as a <div> if its name contains a known keyword, and as inline otherwise.
        custom_tag_cues = _name_cues(tag) if "-" in tag else 0
        tag_cues = (
            custom_tag_cues | _TAG_CUES["div"]
            if custom_tag_cues
            else _TAG_CUES.get(tag, 0)
        )
        is_hidden = is_hidden or (
            tag in ("ins", "span") and cues & _GROUP_CUES["advert"] > 0
        )
        if tag in _TAG_CUES:
            tags_to_close = ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ()))
            while self._stack[-1].block_tag in tags_to_close:
                self.handle_endtag(self._stack[-1].block_tag)
        _, block, block_tag, is_invisible = self._stack[-1]
        is_invisible = is_invisible or is_hidden or tag in _INVISIBLE_TAGS
        if tag_cues and not is_invisible:
            self._end_text()
            self._nodes.append(Node(block, cues | tag_cues))
            block = len(self._nodes) - 1
        self._stack.append(
            _OpenElement(
                tag,
                block,
                tag if tag_cues or tag in _INVISIBLE_TAGS else block_tag,
                is_invisible,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in ("hr", "p") and not self._stack[-1].is_invisible:
            self._end_text()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            if self._stack[-1].block != self._stack[-2].block:
                self._end_text()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_invisible:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the inherited method raises an error on most of them."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing the page, discarding any unterminated trailing tag or comment."""
        if not _UNFINISHED_MARKUP.match(self.rawdata):
            super().close()
        self._end_text()

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._name_box_by_heading(text)
            self._nodes.append(
                Node(self._stack[-1].block, 0, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _name_box_by_heading(self, text: str) -> None:
        """Add the matching cue to a container if ``text`` is its leading heading and indicates boilerplate."""
        block = self._stack[-1].block
        heading = self._nodes[block]
        if heading.cues & _TAG_CUES["h2"] and heading.parent == block - 1:
            container = self._nodes[heading.parent]
            if container.cues & _TAG_CUES["div"] and (
                match := _BOILERPLATE_HEADING.fullmatch(text.rstrip(":"))
            ):
                self._nodes[heading.parent] = container._replace(
                    cues=container.cues | _GROUP_CUES[match.lastgroup]
                )


def _name_cues(name: str) -> int:
    cues = 0
    for word in _ATTRIBUTE_WORD.findall(_DESCRIPTIVE_NAME.sub("", name)):
        cues |= _COMPOUND_CUES.get(word.lower(), 0)
    return cues


def _read_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the cue bitmask for an element's attributes and whether they hide the element."""
    cues, is_hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            cues |= _name_cues(value or "")
        elif name == "aria-label" and value and len(value.split()) <= _LABEL_WORDS:
            cues |= _name_cues(value)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            is_hidden = True
    return cues, is_hidden

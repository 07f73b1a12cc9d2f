"""Parse an HTML page into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noframes|noscript|script|style|textarea|title"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tags, classes, ids, roles and labels that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer form gdpr header legal login masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popular popup promo recommended "
    "related replies reply respond responses search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar trending widget ©".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post prose story".split())

# An unclosed construct matches to the end of the page, so nothing is scanned twice.
_TOKEN = re.compile(
    rf"""<(?:
        (?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises when parsing an int with thousands of digits; no valid code point needs even nine.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{9,};?")


@dataclass(slots=True)
class Node:
    """An element or a text block (``#text``). Parents are stored before their children.

    ``cue`` is ``furniture`` (boilerplate), ``article`` or empty, based on the tag and attributes.
    """

    tag: str
    parent: int
    depth: int
    cue: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse_page(html: str) -> list[Node]:
    """Return nodes in document order, root first. Malformed HTML is repaired much as in a browser."""
    builder, offset = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > offset:
            builder.add_text(html[offset : token.start()])
        offset = token.end()
        _, closing, tag, attributes = token.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An open element and the index of the node that its text is attached to."""

    tag: str
    node: int
    unseen: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("#root", -1, 0)]
        self._stack, self._open = [_OpenElement("#root", 0, False)], Counter()
        self._pieces: list[str] = []
        self._link_chars, self._after_break = 0, False

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            return self._break_line()
        if tag == "a":
            self.close("a")
        cue, is_hidden = _classify_tag(tag, attributes)
        # An inline element gets its own node if it is marked as boilerplate and starts its block.
        is_node = tag in _BLOCK_TAGS or (cue == "furniture" and not self._pieces)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._block().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        self._block().controls += tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            return
        _, node_index, is_parent_hidden = self._stack[-1]
        if is_node:
            self.nodes.append(Node(tag, node_index, self._block().depth + 1, cue))
            node_index = len(self.nodes) - 1
        self._stack.append(
            _OpenElement(
                tag, node_index, is_parent_hidden or is_hidden or tag in _IGNORED_TAGS
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in HEADING_TAGS and self._block().tag in HEADING_TAGS:
            tag = self._block().tag
        while self._open[tag]:
            if self._stack[-1].node != self._stack[-2].node:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1].unseen:
            return
        text = (
            unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        if visible_chars := len(text.strip()):
            self._link_chars += visible_chars if self._open["a"] else 0
            self._after_break = False
        if visible_chars or self._pieces:
            self._pieces.append(text)

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            parent = self._stack[-1].node
            depth = self._block().depth + 1
            self.nodes.append(Node("#text", parent, depth, "", text, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and end the block on a second consecutive one."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def _block(self) -> Node:
        return self.nodes[self._stack[-1].node]


def _classify_tag(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's cue (see :class:`Node`) and whether it is hidden."""
    keywords, is_hidden = [tag], False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        match name.lower():
            case "class" | "id" | "role" | "itemprop":
                keywords += map(
                    str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", value))
                )
            case "hidden":
                is_hidden = True
            case "style" if _HIDDEN_STYLE.search(value):
                is_hidden = True
    if not BOILERPLATE_WORDS.isdisjoint(keywords):
        return "furniture", is_hidden
    return ("" if _ARTICLE_WORDS.isdisjoint(keywords) else "article"), is_hidden

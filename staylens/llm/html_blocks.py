"""Parse an HTML page into text blocks and subtree hashes, dropping boilerplate based on markup.

The parser makes a single linear pass and tolerates malformed HTML: unclosed elements are closed
with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import xxhash

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form iframe menu nav noscript object select svg
    template video""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar signup social
    sponsor sponsored subscribe toolbar topbar""".split()
)
# A name such as "has-sidebar" or "tag-social" describes the page, not the element.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*))?""")
# Decimal character references too long to be a code point, which Python would fail to convert.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_ELSEWHERE, _IN_MAIN, _IN_ARTICLE = range(3)


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    return any(
        words[0] not in _LAYOUT_WORDS
        and not _BOILERPLATE_WORDS.isdisjoint((words[0], words[-1]))
        for name in names
        if (words := re.findall("[a-z]+", name))
    )


@dataclass
class _Element:
    tag: str
    zone: int = _ELSEWHERE
    is_chrome: bool = False
    in_link: bool = False
    block_depth: int = 0
    first_block: int = 0
    content: list[bytes] = field(default_factory=list)


class _PageState:
    """Parser state: the stack of open elements and the blocks and subtrees collected so far."""

    def __init__(self, trusted: tuple[str, ...]):
        self.trusted = trusted
        self.open = [_Element("")]
        self.depths_of = defaultdict(list)
        self.runs, self.link_chars = [], 0
        self.blocks, self.subtrees = [], []

    def _block(self) -> _Element:
        return self.open[self.open[-1].block_depth]

    def add_text(self, text: str) -> None:
        if text and not self.open[-1].is_chrome:
            self.runs.append(html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            self.link_chars += len(text.strip()) * self.open[-1].in_link

    def end_block(self) -> None:
        text = " ".join("".join(self.runs).split())
        block = self._block()
        is_menu = block.zone != _IN_ARTICLE and 2 * self.link_chars > len(text)
        if text and not is_menu:
            self.blocks.append((block.zone, text))
            block.content.append(text.encode())
        self.runs, self.link_chars = [], 0

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            if self.open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            element = self.open.pop()
            self.depths_of[element.tag].pop()
            if element.content:
                digest = xxhash.xxh3_64_digest(
                    b"\0".join([element.tag.encode(), *element.content])
                )
                self._block().content.append(digest)
                subtree_hash = int.from_bytes(digest, signed=True)
                self.subtrees.append(
                    (subtree_hash, element.first_block, len(self.blocks) - 1)
                )

    def start(self, tag: str, markup: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while self._block().tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close_from(self.open[-1].block_depth)
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or markup.rstrip("/") != markup
            and markup[-2:-1] in " \"'"
        ):
            return
        parent = self.open[-1]
        attributes = {
            key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(markup.lower())
        }
        is_main = tag == "main" or attributes.get("role") == "main"
        is_boilerplate = not (is_main or tag in ("html", "body")) and (
            (parent.is_chrome and tag not in self.trusted)
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and parent.zone != _IN_ARTICLE)
            or _has_boilerplate_attributes(attributes)
        )
        zone = _IN_ARTICLE if tag == "article" else max(parent.zone, _IN_MAIN * is_main)
        block_depth = len(self.open) if is_block else parent.block_depth
        in_link = parent.in_link or "href" in attributes
        self.depths_of[tag].append(len(self.open))
        self.open.append(
            _Element(tag, zone, is_boilerplate, in_link, block_depth, len(self.blocks))
        )

    def end(self, tag: str) -> None:
        """Handle an end tag. Misnested formatting, as in ``<b><p></b>``, leaves the block open."""
        if depths := self.depths_of[tag]:
            can_contain_blocks = (
                tag in _BLOCK_TAGS or tag == "a" or self.open[depths[-1]].is_chrome
            )
            if can_contain_blocks or depths[-1] > self.open[-1].block_depth:
                self.close_from(depths[-1])


def _parse_markup(markup: str, trusted: tuple[str, ...] = ()) -> _PageState:
    """Parse HTML, keeping elements with a ``trusted`` tag even when nested in boilerplate."""
    state, position = _PageState(trusted), 0
    for token in _MARKUP.finditer(markup):
        state.add_text(markup[position : token.start()])
        position = token.end()
        if token["end"]:
            state.end(token["tag"].lower())
        elif token["tag"]:
            state.start(token["tag"].lower(), token["attributes"])
    state.add_text(markup[position:])
    state.close_from(1)
    state.end_block()
    return state


def read_page(markup: str) -> tuple[list[str | None], list[tuple[int, int, int]]]:
    """Return the text blocks in document order and ``(hash, first block, last block)`` per subtree.

    A subtree's hash covers its tag, its text and its children's hashes, but no attributes. If the
    page has text in an ``article`` (or, failing that, in ``main``), all other blocks are ``None``.
    An article nested in boilerplate, such as an unclosed menu, is used as a fallback when the page
    has no other text.
    """
    state = _parse_markup(markup)
    if not state.blocks:
        state = _parse_markup(markup, trusted=("article",))
    content_zone = max((zone for zone, _ in state.blocks), default=_ELSEWHERE)
    return [
        text if zone == content_zone else None for zone, text in state.blocks
    ], state.subtrees

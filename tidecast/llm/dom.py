"""Parse an HTML page into a tree of block-level elements and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
LAYOUT_TAGS = frozenset("article center div form main table tbody td tr".split())
_LISTING_TAGS = frozenset("dl ol table ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address caption dd details dl dt fieldset figcaption figure header hgroup li ol section "
    "summary tfoot th thead ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_INLINE_TAGS = frozenset("a b em font i ins label small span strong".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional in HTML).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Tokens in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Tokens that only describe layout, like the suffixes in "ad-slot" or "related-posts".
_LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form inner item "
    "items left link links list media panel posts right section slot stories text top unit widget "
    "wrap wrapper".split()
)
# Prefixes of names that describe a property, as in "has-sidebar" or "tag-social".
_MODIFIER_NAMES = frozenset("category has is no tag topic with without".split())
_HINT_ATTRIBUTES = frozenset("class hidden id role style".split())


class BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = 0
    HINTED = 1
    DECLARED = 2
    HIDDEN = 3


@dataclass(eq=False)
class Element:
    """A DOM element. Elements with the same ``path`` across a site share a style tree node."""

    tag: str
    label: str
    path: int
    parent: Element | None
    suspicion: BoilerplateLevel = BoilerplateLevel.NONE
    # The nearest enclosing article, or the element itself if it is an article.
    article: Element | None = None
    # Path of the nearest enclosing table or list, ignoring those that only lay out its article.
    listing: int | None = None
    children: list[Element] = field(default_factory=list)
    n_labelled: dict[str, int] = field(default_factory=dict)

    @property
    def style(self) -> str:
        """The element's presentation style: the labels of its children, in order."""
        return " ".join(child.label for child in self.children)


class Block(NamedTuple):
    """Text between block-level tags, with its word count and link character count."""

    element: Element
    text: str
    n_words: int
    n_linked: int


class Page(NamedTuple):
    """A page's elements (parents first) and text blocks, in document order."""

    elements: list[Element]
    blocks: list[Block]


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str | None, site_hash: int = 0) -> Page:
    """Parse any text as HTML, repairing unbalanced tags. ``site_hash`` is the root path."""
    builder = _PageBuilder(site_hash)
    # Browsers treat a marked section as a comment, but the standard library parser may reject it.
    builder.feed((html or "").replace("<![", "<!x["))
    builder.close()
    builder.end_block()
    return Page(builder.elements, builder.blocks)


def _tokenize_attributes(attrs: dict[str, str | None]) -> list[list[str]]:
    """Split each class name, the id and the role into lowercase tokens."""
    attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    return [re.findall("[a-z]+", name) for name in attr_text.lower().split()]


def _classify_boilerplate(attrs: dict[str, str | None]) -> BoilerplateLevel:
    """Return the boilerplate level indicated by an element's attributes.

    A boilerplate token gives ``DECLARED`` if it is the last non-layout token of a name, and
    ``HINTED`` otherwise.
    """
    if _HINT_ATTRIBUTES.isdisjoint(attrs):
        return BoilerplateLevel.NONE
    if "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(
        " ", ""
    ):
        return BoilerplateLevel.HIDDEN
    level = BoilerplateLevel.NONE
    for tokens in _tokenize_attributes(attrs):
        if (
            not _BOILERPLATE_NAMES.isdisjoint(tokens)
            and tokens[0] not in _MODIFIER_NAMES
        ):
            last_token = next(
                token for token in reversed(tokens) if token not in _LAYOUT_NAMES
            )
            level = max(
                level,
                (
                    BoilerplateLevel.DECLARED
                    if last_token in _BOILERPLATE_NAMES
                    else BoilerplateLevel.HINTED
                ),
            )
    return level


class _PageBuilder(HTMLParser):
    def __init__(self, site_hash: int) -> None:
        super().__init__()
        self.elements = [Element("body", "body", site_hash, None)]
        self.blocks = []
        self._current = self.elements[0]
        self._n_open = defaultdict(int)
        self._pieces = []
        self._n_linked = 0
        self._in_link = False
        self._unseen: list[str] = []
        # Stack of open inline tags, starting at a boilerplate tag. Cleared when the block closes.
        self._muted: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            self._unseen.append(tag)
        elif self._unseen:
            return
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _INLINE_TAGS:
            if tag == "a":
                self._in_link = "href" in dict(attrs)
            # Skip the check inside <pre>: in highlighted code, a "comment" class marks content.
            should_classify = attrs and not self._n_open["pre"]
            if self._muted or (
                should_classify
                and _classify_boilerplate(dict(attrs)) >= BoilerplateLevel.DECLARED
            ):
                self._muted.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag in self._unseen:
                while self._unseen.pop() != tag:
                    pass
        elif self._n_open[tag]:
            self.end_block()
            while self._leave().tag != tag:
                pass
        else:
            self._in_link &= tag != "a"
            while tag in self._muted and self._muted.pop() != tag:
                pass

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused here."""
        return end

    def handle_data(self, data: str) -> None:
        if not (self._unseen or self._muted):
            self._pieces.append(data)
            self._n_linked += len(data.strip()) * self._in_link

    def end_block(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current, " ".join(words), len(words), self._n_linked)
            )
        self._pieces, self._n_linked = [], 0

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._current
        attr_tokens = (
            sorted(
                {token for tokens in _tokenize_attributes(attrs) for token in tokens}
            )
            if attrs
            else []
        )
        label = ".".join([tag, *attr_tokens])
        # The first few sibling containers with the same label get distinct paths, since their roles
        # differ. The rest are treated as list items and share a path.
        parent.n_labelled[label] = parent.n_labelled.get(label, 0) + (
            tag in LAYOUT_TAGS
        )
        path = stable_hash(f"{label} {min(parent.n_labelled[label], 6)}", parent.path)

        element = Element(tag, label, path, parent)
        element.article = element if tag == "article" else parent.article
        if tag != "article":
            element.listing = path if tag in _LISTING_TAGS else parent.listing
        is_site_header = "header" in (tag, *attr_tokens) and not (
            parent.article or self._n_open["main"]
        )
        if tag in _BOILERPLATE_TAGS or is_site_header or self._muted:
            element.suspicion = BoilerplateLevel.DECLARED
        if attrs:
            element.suspicion = max(element.suspicion, _classify_boilerplate(attrs))
        parent.children.append(element)
        self.elements.append(element)
        self._current, self._muted = element, []
        self._n_open[tag] += 1

    def _leave(self) -> Element:
        closed_element, self._current = self._current, self._current.parent
        self._n_open[closed_element.tag] -= 1
        self._in_link, self._muted = False, []
        return closed_element

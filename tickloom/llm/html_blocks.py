"""Segment HTML into text blocks annotated with their position in the page structure."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template textarea"
    " title video".split()
)
# Tags, ARIA roles and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related replies reply share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
MAIN_NAMES = frozenset("content main".split())
# Container ID of top-level blocks.
ROOT_CONTAINER = 0
# Minimum length of non-link text for an element to count as an article wrapper.
MIN_WRAPPED_LENGTH = 200

# Open elements that each start tag implicitly closes, unless another block element is in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes describe a layout or topic rather than the element itself.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to be main content."""

    UNSEEN = 0
    BOILERPLATE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(frozen=True)
class Block:
    """Text between block boundaries.

    Sibling blocks share a `container` ID. `outer` is the ID of that container's parent container.
    """

    text: str
    link_density: float
    zone: Zone
    container: int
    outer: int
    tag: str


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Some sites wrap the whole page in a form or in a class like `sidebar-layout`. These pages are
    parsed a second time without treating the wrapper elements as boilerplate.
    """
    # Browsers parse marked sections as comments and close an unterminated comment at end of input.
    html = html.replace("<![", "<! [").removeprefix("\ufeff")
    html += "-->" * (html.rfind("<!--") > html.rfind("-->"))
    segmenter = _Segmenter().read(html)
    if wrappers := segmenter.wrappers():
        segmenter = _Segmenter(wrappers).read(html)
    return segmenter.blocks


class _Element(NamedTuple):
    number: int = 0
    tag: str = ""
    zone: Zone = Zone.UNMARKED
    in_link: bool = False
    container: int = ROOT_CONTAINER
    outer: int = ROOT_CONTAINER
    block_tag: str = ""
    in_title_area: bool = False


class _Segmenter(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, wrappers: Set[int] = frozenset()) -> None:
        super().__init__()
        self.blocks = []
        self._open = [_Element()]
        self._n_open = Counter()
        self._n_elements = 0
        self._parts = []
        self._linked_parts = []
        self._owner = None
        # Candidate wrappers (forms, boilerplate names): element ID -> [start, end) block range.
        self._suspects: dict[int, list[int]] = {}
        self._wrappers = wrappers

    def read(self, html: str) -> "_Segmenter":
        self.feed(html)
        self.close()
        return self

    def wrappers(self) -> set[int]:
        """Return the IDs of candidate wrappers that contain an `h1` and most of the non-link text.

        The result is empty if the page already has main content or an `h1` outside boilerplate.
        """
        content_blocks = (block for block in self.blocks if block.zone >= Zone.UNMARKED)
        if any(
            block.zone >= Zone.MAIN or block.tag == "h1" for block in content_blocks
        ):
            return set()
        cum_length = [
            0,
            *accumulate(len(b.text) * (1 - b.link_density) for b in self.blocks),
        ]
        cum_h1 = [0, *accumulate(int(block.tag == "h1") for block in self.blocks)]
        min_length = max(cum_length[-1] / 2, MIN_WRAPPED_LENGTH)
        return {
            element_id
            for element_id, (start, end) in self._suspects.items()
            if cum_h1[end] > cum_h1[start]
            and cum_length[end] - cum_length[start] >= min_length
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self._open[-1].zone != Zone.UNSEEN:
            self._end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br" and self._parts[-1:] == ["\r"]:
            self._end_block()
        elif tag == "br":
            self._parts.append("\r")
        elif tag not in VOID_TAGS:
            self._open.append(
                self._describe(tag, {name: value or "" for name, value in attrs})
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.tag in BLOCK_TAGS and element.zone != Zone.UNSEEN:
                self._end_block()
            if element.number in self._suspects:
                self._suspects[element.number][1] = len(self.blocks)
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone == Zone.UNSEEN or (
            data.isspace() and self._parts[-1:] in ([], ["\r"])
        ):
            return
        self._owner = self._owner or element
        self._parts.append(" " if data.isspace() else data)
        if element.in_link:
            self._linked_parts.append(data)

    def close(self) -> None:
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_length = len(" ".join(" ".join(self._linked_parts).split()))
            owner = self._owner
            density = min(link_length / len(text), 1)
            self.blocks.append(
                Block(
                    text,
                    density,
                    owner.zone,
                    owner.container,
                    owner.outer,
                    owner.block_tag,
                )
            )
        self._parts, self._linked_parts, self._owner = [], [], None

    def _describe(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_block = tag in BLOCK_TAGS
        # Ignore page-level and syntax-highlighting classes, which do not identify a page region.
        use_tokens = attrs and tag not in ("html", "body") and parent.block_tag != "pre"
        effective_tag = tag
        tokens = _extract_name_tokens(attrs) if use_tokens else set()
        element_id = self._n_elements = self._n_elements + 1
        if element_id in self._wrappers:
            effective_tag = "div" if tag == "form" else tag
            tokens = tokens - BOILERPLATE_NAMES
        elif tag == "form" or tokens & BOILERPLATE_NAMES:
            self._suspects[element_id] = [len(self.blocks), -1]
        # In an article's header, keep the title but treat metadata such as bylines as boilerplate.
        is_title_area = parent.zone >= Zone.MAIN and (
            tag == "header" or "header" in tokens
        )
        zone = (
            parent.zone
            if is_title_area
            else _classify_zone(effective_tag, attrs, tokens, parent.zone)
        )
        if parent.in_title_area and tag in ("address", "p", "time", "ul"):
            zone = min(zone, Zone.BOILERPLATE)
        if not is_block and zone != parent.zone:
            zone = Zone.UNSEEN if zone <= Zone.BOILERPLATE else parent.zone

        container, outer = parent.container, parent.outer
        if zone != parent.zone or tag in ("div", "td"):
            container, outer = element_id, container
        in_link = parent.in_link or (tag == "a" and "href" in attrs)
        block_tag = tag if is_block else parent.block_tag
        in_title_area = parent.in_title_area or is_title_area
        return _Element(
            element_id, tag, zone, in_link, container, outer, block_tag, in_title_area
        )


def _extract_name_tokens(attrs: dict[str, str]) -> set[str]:
    names = _MODIFIER_PATTERN.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "itemprop"))
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}


def _classify_zone(
    tag: str, attrs: dict[str, str], tokens: set[str], parent_zone: Zone
) -> Zone:
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    role = attrs.get("role")
    if parent_zone == Zone.UNSEEN or tag in NON_CONTENT_TAGS or is_hidden:
        return Zone.UNSEEN
    if tag == "main" or role == "main":
        return max(parent_zone, Zone.MAIN)
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or tokens & BOILERPLATE_NAMES
    )
    if parent_zone == Zone.BOILERPLATE or is_boilerplate:
        return Zone.BOILERPLATE
    if tag == "article" or tokens & ARTICLE_NAMES:
        return Zone.ARTICLE
    return max(parent_zone, Zone.MAIN) if tokens & MAIN_NAMES else parent_zone

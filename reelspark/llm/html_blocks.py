"""Parse a web page into blocks of visible text, each with its containing element."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags start a new text block, void tags have no content, and the content of ignored tags is never extracted.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Optional end tags: start tag -> (open tags it implicitly closes, scope boundaries that prevent closing them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `role` is its ARIA role or microdata property."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    id: str = ""
    role: str = ""

    @property
    def names(self) -> str:
        return f"{self.classes} {self.id}".strip()


class Block(NamedTuple):
    element: Element
    text: str
    linked: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    block_depth: int
    is_link: bool
    is_unread: bool


class _BlockParser(HTMLParser):
    """HTML parser that recovers from missing, unmatched and misnested end tags as browsers do.

    Open depths are indexed by tag, so recovery never scans the stack, however many tags a page leaves unclosed.
    """

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks = []
        self._stack = [_OpenTag("body", self.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts, self._linked = [], 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._stack[-1].element, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._depths[closed_tag].pop()

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element with a tag in `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_predecessor(self, tag: str) -> None:
        element = self._stack[-1].element
        if (
            element.tag == "p"
            or element.tag in HEADING_TAGS
            and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close(element.tag)
        if tag in _IMPLIED_END_TAGS:
            open_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if open_depth > scope_depth:
                self._close(self._stack[open_depth].tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        starts_block = (
            tag in _BLOCK_TAGS or tag in ("br", "hr")
        ) and not self._is_in_unread_inline()
        if starts_block:
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        if starts_block:
            self._close_predecessor(tag)
        attributes = {name: value or "" for name, value in attrs}
        depth = len(self._stack)
        _, element, block_depth, is_link, is_ignored = self._stack[-1]
        if starts_block:
            role = attributes.get("role") or attributes.get("itemprop", "")
            element = Element(
                tag,
                element,
                attributes.get("class", ""),
                attributes.get("id", ""),
                role,
            )
            self.elements.append(element)
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        is_link = is_link or tag == "a" and "href" in attributes
        is_ignored = is_ignored or is_hidden or tag in _IGNORED_TAGS
        self._stack.append(
            _OpenTag(
                tag,
                element,
                depth if tag in _BLOCK_TAGS else block_depth,
                is_link,
                is_ignored,
            )
        )
        self._depths[tag].append(depth)

    def _is_in_unread_inline(self) -> bool:
        """Return whether an ignored tag, such as a button, is open. Blocks inside it do not split surrounding text."""
        return self._stack[-1].is_unread and any(
            self._depths[tag] for tag in _IGNORED_TAGS
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching open tag. An inline end tag cannot close a block that was opened inside it."""
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or depths[-1] > self._stack[-1].block_depth
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unread:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._stack[-1].is_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's block elements and text blocks in document order. `linked` counts characters inside links.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks

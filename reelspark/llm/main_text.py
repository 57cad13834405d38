"""Main text extraction from web pages using tag-path ratios.

See Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", CIKM 2013. An article's paragraphs share a tag path that
concentrates text and punctuation in a few containers. Menus and comments spread little text across many containers.

1. Aggregate: count non-link characters, punctuation marks and containers per path.
2. Fuse: score each path by the geometric mean of its characters, characters per container and marks per container.
3. Smooth: propagate scores to neighboring paths, decaying at container boundaries, so that headings, lists and
   quotations benefit from the surrounding paragraphs.
4. Threshold: keep the blocks whose path reaches a given fraction of the best score.

Explicit semantic markup and detected comment threads override the statistics.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelspark.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment commentlist
    comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination paywall popup promo recommended related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes with these prefixes describe the layout or the topic, not the element.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_PUNCTUATION = ".,;:!?。，、！？"

# Tags that structure prose, as opposed to page layout.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot thead tr ul".split()
)
_CELL_TAGS = frozenset(["td", "th"])
# Score multipliers for leaving a container, entering one, and being outside the detected article.
_LEAVING = 0.25
_ENTERING = 0.5
_OUTSIDE_ARTICLE = 0.25
_MIN_REPEATED_SIBLINGS = 3
_SIGNATURE_CHARACTERS = 80


@dataclass(eq=False, slots=True)
class TagPath:
    tag: str
    parent: "TagPath | None"
    in_article: bool
    characters: int = 0
    linked: int = 0
    marks: int = 0
    holders: set[Element] = field(default_factory=set)
    score: float = 0.0
    smoothed: float = 0.0

    def containers(self) -> int:
        """Count the distinct containers of this path's text. Each list item counts as its own container."""
        return len(
            self.holders
            if self.tag == "li"
            else {element.parent for element in self.holders}
        )

    def is_paragraph(self) -> bool:
        """Return whether the path ends in a prose tag, or in non-cell sibling elements that each contain text."""
        return (
            self.tag in _PROSE_TAGS
            or self.tag not in _CELL_TAGS
            and len(self.holders) > self.containers()
        )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.role in ("main", "articleBody")


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements marked as boilerplate, including their descendants.

    Markers are ignored on a wrapper around most of the page's text, and on the article's own header.
    """
    char_counts = Counter()
    with_title = {block.element for block in blocks if block.element.tag == "h1"}
    for block in blocks:
        char_counts[block.element] += (len(block.text) - block.linked) * (
            block.element not in with_title
        )
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element in with_title or element.tag == "main":
            with_title.add(element.parent)

    boilerplate, in_article = set(), set()
    for element in elements:
        if _is_article(element) or element.parent in in_article:
            in_article.add(element)
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names))
        }
        if element.tag == "header" or "header" in words:
            is_marked = element not in in_article and words.isdisjoint(
                ["article", "entry", "post", "story"]
            )
        else:
            is_marked = element.tag in _BOILERPLATE_TAGS
        is_marked = (
            is_marked
            or element.role in _BOILERPLATE_ROLES
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_wrapper = (
            element in with_title
            and 2 * char_counts[element] > char_counts[elements[0]]
        )
        if (
            element.parent in boilerplate
            or is_marked
            and not (is_wrapper and element.tag not in ("header", "nav"))
        ):
            boilerplate.add(element)
    return boilerplate


def _template_signatures(elements: list[Element]) -> dict[Element, tuple]:
    """Map each element to its template signature: parent, tag, class and id names without digits, and child tags."""
    child_tags = defaultdict(set)
    for element in elements:
        child_tags[element.parent].add(element.tag)
    return {
        element: (
            element.parent,
            element.tag,
            _DIGITS.sub("", element.names),
            frozenset(child_tags.get(element, ())),
        )
        for element in elements
    }


def _find_user_comments(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return user comments and their descendants: siblings that share a template and start with an author link.

    A thread that contains the page's first paragraph is treated as main content and is not returned.
    """
    first_block = {}
    block_counts = Counter(block.element for block in blocks)
    for i, block in enumerate(blocks):
        first_block.setdefault(block.element, i)
    for element in reversed(elements[1:]):
        if element in first_block:
            first_block[element.parent] = min(
                first_block.get(element.parent, len(blocks)), first_block[element]
            )
            block_counts[element.parent] += block_counts[element]
    tags = [block.element.tag for block in blocks]
    title_idx = tags.index("h1") if "h1" in tags else 0
    body_start = [*tags, "p"].index("p", title_idx)

    def starts_with_author_link(element: Element) -> bool:
        node, text, link_chars = blocks[first_block[element]]
        is_label = (
            len(text) <= _SIGNATURE_CHARACTERS
            and node.tag not in _PROSE_TAGS
            and node.tag not in _CELL_TAGS
        )
        return is_label and link_chars > 0

    candidates = [
        element
        for element in first_block
        if block_counts[element] > 1 and starts_with_author_link(element)
    ]
    if len(candidates) < 2:
        return set()
    templates = _template_signatures(elements)
    counts = Counter(templates[element] for element in candidates)
    exempt = {
        templates[element]
        for element in candidates
        if first_block[element] <= body_start
    }
    comments = {
        element
        for element in candidates
        if counts[templates[element]] > 1 and templates[element] not in exempt
    }
    for element in elements:
        if element.parent in comments:
            comments.add(element)
    return comments


def build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, TagPath]:
    """Map each element to its tag path. Each path segment is a tag qualified by its class and id.

    Digits in names distinguish layout columns, but are ignored for repeated siblings. A non-repeated element without a
    class or id gets a unique segment if it is at the top level or has multiple children.
    """
    root = elements[0]
    templates = _template_signatures(elements)
    child_counts = Counter(
        [
            *(element.parent for element in elements),
            *(block.element for block in blocks),
        ]
    )
    template_counts = Counter(templates.values())

    def get_qualifier(element: Element) -> object:
        *_, normalized_names, child_tags = templates[element]
        is_repeated = template_counts[templates[element]] >= _MIN_REPEATED_SIBLINGS
        if element.names:
            return normalized_names, (
                _DIGITS.sub("", element.classes)
                if is_repeated
                else element.classes or element.id
            )
        if is_repeated and len(child_tags) > 1:
            return child_tags
        return element if element.parent is root or child_counts[element] > 1 else None

    paths = {root: TagPath(root.tag, None, False)}
    path_cache = {}
    for element in elements[1:]:
        parent = paths[element.parent]
        key = (
            parent,
            element.tag,
            None if element.tag in _PROSE_TAGS else get_qualifier(element),
            _is_article(element),
        )
        if key not in path_cache:
            path_cache[key] = TagPath(
                element.tag, parent, parent.in_article or _is_article(element)
            )
        paths[element] = path_cache[key]
    return paths


def _find_titled_article_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return the paths in `article` elements that contain a title or, as a fallback, the first paragraph after it."""
    article_by_path: dict[TagPath | None, TagPath | None] = {None: None}
    for path in paths:
        article_by_path[path] = article_by_path[path.parent] or (
            path if path.tag == "article" else None
        )
    titles = [
        path
        for path in paths
        if path.tag == "h1" and path.in_article and path.characters
    ]
    articles = {article_by_path[path] for path in titles} - {None}
    if titles and not articles:
        paragraphs = (
            path
            for path in paths[paths.index(titles[0]) :]
            if path.tag == "p" and path.characters
        )
        articles = {article_by_path[next(paragraphs, None)]} - {None}
    return {path for path in paths if article_by_path[path] in articles}


def _compute_path_weights(paths: list[TagPath]) -> tuple[dict[TagPath, float], float]:
    """Return weights for paths in the marked-up article (or else the title's container), and a default for the rest."""
    article_paths = {path for path in paths if path.in_article and path.characters}
    if article_paths:
        titled = _find_titled_article_paths(paths)
        untitled_weight = (
            _OUTSIDE_ARTICLE**2
            if any(path.characters for path in titled if path.tag != "h1")
            else 1
        )
        weights = {
            path: 1 if path in titled else untitled_weight for path in article_paths
        }
        return weights, (
            0 if {path.tag for path in article_paths} > {"h1"} else _OUTSIDE_ARTICLE
        )
    titled = {path.parent for path in paths if path.tag == "h1" and path.characters}
    for path in paths:
        if path.parent in titled:
            titled.add(path)
    return dict.fromkeys(titled, 1), (
        _OUTSIDE_ARTICLE
        if any(path.marks for path in titled if path.tag != "h1")
        else 1
    )


def _fuse_path_features(paths: list[TagPath]) -> None:
    weights, default_weight = _compute_path_weights(paths)
    for path in paths:
        if path.holders:
            containers = path.containers()
            fused = (
                path.characters
                * (path.characters / containers)
                * (1 + path.marks / containers)
            ) ** (1 / 3)
            path.score = path.smoothed = fused * weights.get(path, default_weight)


def _smooth_path_scores(paths: list[TagPath]) -> None:
    """Propagate decayed scores through the path tree, keeping each path's maximum. Parents must precede children."""
    for path in reversed(paths[1:]):
        skip_decay = (
            path.is_paragraph()
            or path.tag != "article"
            and path.parent.tag == "article"
        )
        path.parent.smoothed = max(
            path.parent.smoothed, path.smoothed * (1 if skip_decay else _LEAVING)
        )
    for path in paths[1:]:
        skip_decay = path.tag in _PROSE_TAGS or path.tag in _CELL_TAGS
        path.smoothed = max(
            path.smoothed, path.parent.smoothed * (1 if skip_decay else _ENTERING)
        )


def _drop_orphan_headings(
    content: list[Block], elements: list[Element], all_blocks: list[Block]
) -> list[Block]:
    """Drop headings of containers whose body text was all filtered out, such as link lists or comment threads.

    Leading headings and `h1` titles are always kept.
    """

    def find_text_containers(blocks: list[Block]) -> set[Element]:
        containers = {
            block.element for block in blocks if block.element.tag not in HEADING_TAGS
        }
        for element in reversed(elements[1:]):
            if element in containers:
                containers.add(element.parent)
        return containers

    emptied = {
        el
        for el in find_text_containers(all_blocks) - find_text_containers(content)
        if el.tag != "header"
    }
    body_start = next(
        (i for i, block in enumerate(content) if block.element.tag not in HEADING_TAGS),
        len(content),
    )
    body = [
        block
        for block in content[body_start:]
        if block.element.tag == "h1" or block.element.parent not in emptied
    ]
    return content[:body_start] + body


def extract_content_blocks(html: str, threshold: float = 0.4) -> list[str]:
    """Return the text blocks of the page's main content, in document order."""
    elements, all_blocks = parse_blocks(html)
    excluded = _find_boilerplate(elements, all_blocks) | _find_user_comments(
        elements, all_blocks
    )
    path_by_element = build_tag_paths(elements, all_blocks)
    blocks = [block for block in all_blocks if block.element not in excluded]
    for element, text, link_chars in blocks:
        path = path_by_element[element]
        path.characters += len(text) - link_chars
        path.linked += link_chars
        path.marks += sum(map(text.count, _PUNCTUATION))
        path.holders.add(element)
    paths = list(dict.fromkeys(path_by_element.values()))
    _fuse_path_features(paths)
    _smooth_path_scores(paths)
    cutoff = threshold * max(path.score for path in paths)
    # The title is often just outside the paragraphs' container, so lower the cutoff for the best-scoring title.
    title_cutoff = min(
        cutoff,
        max(
            [
                cutoff * _LEAVING,
                *(p.smoothed for p in paths if p.tag == "h1" and p.holders),
            ]
        ),
    )

    def is_content(block: Block) -> bool:
        path = path_by_element[block.element]
        if path.tag == "h1":
            return path.smoothed >= title_cutoff
        if (
            path.linked > path.characters
            or path.tag != "p"
            and 2 * block.linked > len(block.text)
        ):
            return False
        # Treat bare text in a layout element as a byline or label, unless it scores highly or is among the paragraphs.
        is_prose = (path.tag in _PROSE_TAGS or path.tag in _CELL_TAGS) and (
            path.parent.tag != "header" or path.tag in HEADING_TAGS
        )
        return (
            path.smoothed if is_prose else max(path.score, path.smoothed * _ENTERING)
        ) >= cutoff

    content = [block for block in blocks if cutoff and is_content(block)]
    return [
        block.text for block in _drop_orphan_headings(content, elements, all_blocks)
    ]


def extract_main_text(html: Column | str, threshold: float = 0.4) -> Column:
    """Extract a page's main content as newline-separated blocks. `threshold` is a fraction of the best path's score.

    Null, empty or boilerplate-only pages yield an empty string. Plain text is treated as one block, and malformed HTML
    is repaired. Tied paths are all kept. Rows are processed independently, so no shuffle is needed.
    """

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                "\n".join(extract_content_blocks(page.as_py() or "", threshold))
                for page in pages
            ),
            pa.string(),
        )

    return extract_articles(html)

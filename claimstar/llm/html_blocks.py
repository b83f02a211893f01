"""Parse a web page into text blocks and compute numeric features for each block and its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

FEATURES = (
    "region",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "heading",
    "sentence",
)

# Tag categories: void elements, inline elements, elements never rendered as text, boilerplate,
# and containers that may hold the main content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "address aside dialog fieldset footer header label menu".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    **{tag: (tag,) for tag in ("a", "li", "option", "p")},
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "aria-label", "itemprop")
# Names such as "comments-open" describe page state rather than the element's role.
_STATE_NAME = re.compile(
    r"(?<!\S)\S+[-_](?:open|closed|enabled|disabled|allowed)(?!\S)"
)
# Attribute keywords that indicate boilerplate, unless they describe a layout or a topic.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag-)(?<!category-)"
    r"(?:(?:ads?|alert|banner|bio|byline|complementary|contentinfo|copyright|cta|"
    r"dialog|disqus|foot|gdpr|header|legal|login|masthead|menu|meta|modal|nav|overlay|pager|popup|rail|repl(?:y|ies)|"
    r"respond|search|share|sharing|side|signup|social|tags|toolbar|topbar)(?![a-z])|advert|breadcrumb|comment(?!ary)|"
    r"consent|cookie|disclaimer|discussion|footer|navbar|navigation|newsletter|notice|pagination|promo|recommend|"
    r"related|sidebar|sponsor|subscri|widget|ad(?:box|sby|sense|slot|unit))"
)
_ARTICLE_NAME = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
# Matches the heading of a comment section.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+|reader|user) (?:comments?|repl(?:y|ies)|responses?)|comments(?: \(\d+\))?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"advertisements?|sponsored(?: content| links?)?", re.IGNORECASE
)
_SENTENCE_END = re.compile(r"""[.!?。！？]["'”’»)]?$""")
_ALPHANUMERIC = re.compile(r"\w")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# Minimum word count for a block to be treated as prose rather than a label.
_LONG_BLOCK_WORDS = 12


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    names: str = ""
    named_furniture: bool = False
    named_article: bool = False
    declares_main: bool = False
    unseen: bool = False
    linked: bool = False
    # Computed after parsing.
    words: int = 0
    headed_articles: int = 0
    holds_heading: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    holds_margin: bool = False
    furniture: bool = False
    article: _Element | None = None
    in_main: bool = False
    container: _Element | None = None

    @property
    def is_header(self) -> bool:
        """Whether this is a header, by tag or name, that matches no other boilerplate keyword."""
        other_names = self.names.replace("header", "")
        return (
            self.tag == "header" or other_names != self.names
        ) and not _BOILERPLATE_NAME.search(other_names)

    @property
    def is_margin(self) -> bool:
        """Whether this is a sidebar or navigation element."""
        return self.tag in ("aside", "nav") or (
            self.tag in _CONTAINER_TAGS and "sidebar" in self.names
        )


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element
    inline_furniture: bool

    @property
    def furniture(self) -> bool:
        return self.inline_furniture or self.element.furniture


class _PageParser(HTMLParser):
    """Parses possibly malformed HTML into text ``blocks`` and ``elements``, both in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("body", None)]
        self.blocks: list[_Block] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        # The nearest block-level element for each open element.
        self._boxes = self.elements[:]
        self._pieces = []
        self._linked_words = 0
        self._furniture_words = 0
        # HTMLParser may raise on marked sections, so treat them as comments like browsers do.
        self.feed(html.replace("<![", "<!_["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_block()
            if self._boxes[-1].tag == "p" and not self._open[-1].unseen:
                self.handle_endtag("p")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if end_tag in (self._open[-1].tag, self._boxes[-1].tag):
                self.handle_endtag(end_tag)
        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        element = _Element(tag, parent, declares_main=tag in ("article", "main"))
        element.unseen = parent.unseen or tag in _IGNORED_TAGS
        element.linked = parent.linked or (
            tag == "a"
            and "href" in attr_map
            and not self._is_own_link(attr_map["href"])
        )
        if attr_map:
            element.unseen |= "hidden" in attr_map or bool(
                _HIDDEN_STYLE.search(attr_map.get("style", ""))
            )
            element.declares_main |= (
                attr_map.get("role") in ("article", "main")
                or attr_map.get("itemprop") == "articleBody"
            )
            names = " ".join(
                attr_map[name] for name in _NAMING_ATTRIBUTES if name in attr_map
            )
            # Inside code blocks, names such as "comment" are just syntax highlighting classes.
            if names and not (self._open_tags["pre"] or self._open_tags["code"]):
                element.names = _STATE_NAME.sub(
                    "", _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
                )
                element.named_furniture = bool(
                    _BOILERPLATE_NAME.search(element.names)
                ) and not _is_anchor(tag, attr_map)
                element.named_article = bool(_ARTICLE_NAME.search(element.names))
            element.named_furniture |= attr_map.get("aria-hidden") == "true"
        element.named_furniture |= parent.named_furniture and parent.tag in _INLINE_TAGS
        self.elements.append(element)
        self._open.append(element)
        self._boxes.append(
            self._boxes[-1] if tag in _INLINE_TAGS or element.unseen else element
        )
        self._open_tags[tag] += 1

    def _is_own_link(self, href: str) -> bool:
        """Return whether the link being opened is a heading's permalink to its own section or article."""
        block_tag = self._boxes[-1].tag
        return (block_tag in _HEADING_LEVELS and href.startswith("#")) or (
            block_tag == "h1" and self._open_tags["article"] > 0
        )

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS and tag != "br":
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1] is self._boxes[-1]:
                self._end_block()
            self._boxes.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if element.linked:
                self._linked_words += len(data.split())
            if element.named_furniture and element.tag in _INLINE_TAGS:
                self._furniture_words += len(data.split())

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            n_linked = self._linked_words
            # Separators between menu links, such as pipes and dots, do not count as words.
            link_density = (
                n_linked
                / max(sum(map(bool, map(_ALPHANUMERIC.search, words))), n_linked)
                if n_linked
                else 0.0
            )
            text = " ".join(words)
            is_boilerplate = self._furniture_words >= len(words) or bool(
                _ADVERT_LABEL.fullmatch(text)
            )
            self.blocks.append(
                _Block(text, len(words), link_density, self._boxes[-1], is_boilerplate)
            )
        self._pieces, self._linked_words, self._furniture_words = [], 0, 0


def _is_anchor(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is a heading with only an id, assumed to be an anchor generated from its text."""
    return tag in _HEADING_LEVELS and attributes.keys() == {"id"}


def extract_block_features(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and the ``FEATURES`` of each block of a page.

    ``region`` is 1 inside the main content element, and -1 outside it or in boilerplate (elements marked up as
    menus, comments, etc.). If the page has no main content element, it is 1 from the headline to the last long
    block and 0 elsewhere. ``heading`` is the heading level. ``sentence`` is 1 if the block ends with sentence
    punctuation and has non-link words. Boilerplate blocks are skipped when looking up neighbours.
    """
    page = _PageParser(html)
    _mark_boilerplate(page)
    stats = [
        (0.0, 0),
        *(
            (block.link_density, block.words)
            for block in page.blocks
            if not block.furniture
        ),
        (0.0, 0),
    ]
    features, stats_idx = [], 0
    for block, region in zip(page.blocks, _classify_regions(page), strict=True):
        previous = stats[stats_idx]
        stats_idx += not block.furniture
        current = (-1 if block.furniture else region, block.link_density, block.words)
        is_sentence = (
            block.link_density < 1 and _SENTENCE_END.search(block.text[-2:]) is not None
        )
        features.append(
            (
                *current,
                *previous,
                *stats[stats_idx + 1],
                _HEADING_LEVELS.get(block.element.tag, 0),
                int(is_sentence),
            )
        )
    return [block.text for block in page.blocks], features


def _classify_regions(page: _PageParser) -> list[int]:
    main = _find_main_element(page)
    if main.parent is None:
        candidates = [
            (i, block)
            for i, block in enumerate(page.blocks)
            if not block.furniture and block.link_density < 1
        ]
        long_indices = [
            i
            for i, block in candidates
            if block.words >= _LONG_BLOCK_WORDS and block.element.container is main
        ]
        prose_indices = long_indices or [
            i for i, _ in candidates if len(candidates) == len(page.blocks)
        ]
        first = next(
            (i for i, block in candidates if block.element.tag == "h1"),
            min(prose_indices, default=len(page.blocks)),
        )
        last = max([first, *prose_indices])
        return [int(first <= i <= last) for i in range(len(page.blocks))]

    main_elements = {main}
    # A section without its own headline is only part of the article, so include its sibling sections.
    include_siblings = main.tag == "section" and not main.holds_headline
    for element in page.elements:
        if element.parent in main_elements or (
            include_siblings
            and element.tag == "section"
            and element.parent is main.parent
        ):
            main_elements.add(element)
    return [
        (
            1
            if block.element in main_elements
            or (block.element.tag == "h1" and not main.holds_headline)
            else -1
        )
        for block in page.blocks
    ]


def _mark_boilerplate(page: _PageParser) -> None:
    _mark_comment_sections(page)
    _aggregate_subtree_stats(page)
    _propagate_ancestor_context(page)
    if not any(
        block.words * (1 - block.link_density) >= _LONG_BLOCK_WORDS
        and not block.furniture
        for block in page.blocks
    ):
        # No prose remains, so treat a form or "sidebar-left" that contains its own sidebar or nav as a page wrapper.
        for element in page.elements:
            element.holds_main |= element.holds_margin and (
                element.tag == "form" or "sidebar" in element.names
            )
        _propagate_ancestor_context(page)


def _mark_comment_sections(page: _PageParser) -> None:
    """Mark as boilerplate the element that starts with a comments heading, or else the heading and later siblings."""
    first_children = {
        element
        for previous, element in pairwise(page.elements)
        if element.parent is previous
    }
    last_of_type = {(element.parent, element.tag): element for element in page.elements}
    comment_headings, comment_parents = set(), set()
    for block in page.blocks:
        heading = block.element
        if heading.tag in _HEADING_LEVELS and _COMMENTS_HEADING.fullmatch(block.text):
            if heading in first_children:
                heading.parent.named_furniture = True
            # A bare "Comments" heading followed by another heading of the same level is part of the article.
            elif (
                block.words > 1 or last_of_type[heading.parent, heading.tag] is heading
            ):
                comment_headings.add(heading)
    for element in page.elements:
        if element in comment_headings and element.tag != "h1":
            comment_parents.add(element.parent)
        element.named_furniture |= element.parent in comment_parents


def _aggregate_subtree_stats(page: _PageParser) -> None:
    """Aggregate word counts and content flags bottom-up over each element's subtree."""
    for block in page.blocks:
        element = block.element
        element.words += block.words
        element.holds_heading |= (
            element.tag in _HEADING_LEVELS and block.link_density < 1
        )
        element.holds_headline |= element.tag == "h1" and block.link_density < 1
    body = page.elements[0]
    has_single_headline = sum(element.holds_headline for element in page.elements) == 1
    for element in reversed(page.elements[1:]):
        parent = element.parent
        element.headed_articles = element.headed_articles or int(
            element.declares_main and element.holds_headline
        )
        # Teasers and comments are also marked up as articles, but never contain the page's only headline.
        element.holds_main |= element.tag == "main" or (
            element.headed_articles > 0 and has_single_headline
        )
        element.holds_main |= element.declares_main and not {
            "main",
            "article-body",
        }.isdisjoint(element.names.split())
        parent.words += element.words
        parent.headed_articles += element.headed_articles
        parent.holds_main |= element.holds_main
        parent.holds_margin |= element.holds_margin or element.is_margin
        parent.holds_heading |= element.holds_heading
        # A heading in the top-level header is the site name, not the article headline.
        parent.holds_headline |= element.holds_headline and not (
            parent is body and element.tag == "header"
        )


def _propagate_ancestor_context(page: _PageParser) -> None:
    """Propagate the boilerplate and main content flags and the enclosing article and container top-down."""
    body = page.elements[0]
    body.container = body
    for element in page.elements[1:]:
        parent = element.parent
        has_most_content = (
            2 * element.words > body.words
            and element.headed_articles == body.headed_articles
        )
        is_page_wrapper = element.holds_main or (
            element.holds_headline and has_most_content
        )
        has_title = element.holds_headline or (
            element.holds_heading and element.is_header
        )
        is_article_header = has_title and (
            parent.in_main or parent.named_article or element.named_article
        )
        is_reply = (
            element.tag == "article"
            and parent.article is not None
            and parent.article.holds_headline
        )
        # A form may enclose the whole page, and so may a nav whose end tag is missing.
        excluded_by_tag = element.tag in _BOILERPLATE_TAGS or is_reply
        excluded_by_name = (
            element.named_furniture or element.tag in ("form", "nav")
        ) and not is_page_wrapper
        element.furniture = parent.furniture or (
            (excluded_by_tag or excluded_by_name) and not is_article_header
        )
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        element.in_main = parent.in_main or element.declares_main
        element.container = (
            element if element.tag in _CONTAINER_TAGS else parent.container
        )


def _find_main_element(page: _PageParser) -> _Element:
    """Return the container with the most direct prose, weighted by headline proximity, or its enclosing article."""
    body = page.elements[0]
    word_counts = Counter()
    headline_ancestors = set()
    for block in page.blocks:
        element, container = block.element, block.element.container
        if block.furniture or block.link_density == 1:
            continue
        n_words = (
            1
            if element.tag in _HEADING_LEVELS
            else block.words * (1 - block.link_density)
        )
        word_counts[container] += n_words
        if (
            container is element
            and container is not body
            and container.parent.container is not body
        ):
            # A container with bare text may be just one paragraph of its parent.
            word_counts[container.parent.container] += 0.75 * n_words
        if element.tag == "h1":
            while element is not body and element not in headline_ancestors:
                headline_ancestors.add(element)
                element = element.parent

    def score_container(element: _Element) -> float:
        boost = (
            32
            if element in headline_ancestors
            else 8 if headline_ancestors & {element.parent, element.article} else 1
        )
        return word_counts[element] * boost * (32 if element.in_main else 1)

    best = max(word_counts, key=score_container, default=body)
    ancestor = best.article or best
    while ancestor is not body and not (
        ancestor.declares_main or ancestor in headline_ancestors
    ):
        ancestor = ancestor.parent
    return best if ancestor is body else ancestor

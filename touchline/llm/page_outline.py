"""Build a page's element tree and assign each element to a zone.

An element's tag and name tokens give it a zone hint (``claim``). Hints are unreliable: a page-wide wrapper
may be named ``content-sidebar-wrap``, and an article may have no name. They are therefore validated against
each element's content. Malformed markup is parsed roughly as browsers do, and every step takes linear time.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# In order: article; main column; boilerplate such as menus and ads; boilerplate nested in content;
# unclassified; and unclassified on a page that has an article or a main column.
ZONES = ("article", "main", "furniture", "insert", "plain", "outside")
ARTICLE, MAIN, FURNITURE, INSERT, PLAIN, OUTSIDE = ZONES

# Minimum word count of paragraph-length text.
LONG_TEXT = 15

_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Blog platforms add a class for each category or tag of a post, which says nothing about the layout.
_TOPIC_CLASS = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]*")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:\s*=|\s*$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)

_TAGS_BY_BLOCK_TYPE = {
    "paragraph": "p blockquote pre figcaption",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "ul ol li dl dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "box": "html head body div section article main nav aside header footer form fieldset figure center hr address "
    "details summary dialog menu hgroup",
}
BLOCK_TYPES = {
    tag: block_type
    for block_type, tags in _TAGS_BY_BLOCK_TYPE.items()
    for tag in tags.split()
}
_PAGE_TAGS = frozenset(("", "html", "body"))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select noscript template iframe svg object".split()
)
# Tags that may wrap the page's content even when hinted as boilerplate.
_WRAPPER_TAGS = frozenset("div section form table td".split())
_HEADING_PRIORITY = {"h1": 2, "h2": 1}

# Tokens found in class names, ids and roles.
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
_NAVIGATION_NAMES = frozenset(("nav", "navbar", "navigation", "menu"))
_BOILERPLATE_NAMES = _NAVIGATION_NAMES.union(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner breadcrumb
    breadcrumbs pagination pager masthead topbar toolbar footer foot contentinfo copyright sidebar side aside
    complementary widget related recommended share social newsletter subscribe signup cookie cookies consent gdpr
    notice popup modal dialog alertdialog comment comments replies reply respond responses disqus""".split()
)
_LAYOUT_NAMES = frozenset(("has", "with", "no"))

# Headings of the sections that follow an article, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"\s*+(?:(?:\d++ |readers?'? )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d++\))?"
    r"|\d++ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)):?\s*+",
    re.IGNORECASE,
)

# A form with over _FORM_WORDS words is a page wrapper. At least _MENU_LINKS links with no prose indicate a menu.
_FORM_WORDS = 100
_MENU_LINKS = 3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its content statistics, excluding nested boilerplate. ``form`` is its block type."""

    tag: str
    parent: "Element | None" = None
    form: str = "box"
    names: frozenset[str] = frozenset()
    claim: str | None = None
    in_content: bool = False
    zone: str = PLAIN
    prose_words: int = 0
    links: int = 0
    prominence: int = 0
    holds_landmark: bool = False
    holds_menu: bool = False

    def ancestors(self) -> Iterator["Element"]:
        """Yield this element's ancestors, innermost first."""
        element = self
        while element := element.parent:
            yield element

    @property
    def has_headline(self) -> bool:
        """Whether this element is or contains an ``h1``."""
        return self.prominence == _HEADING_PRIORITY["h1"]


def _extract_name_tokens(attributes: str) -> frozenset[str]:
    values = _TOPIC_CLASS.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
    return frozenset(map(str.lower, _NAME_PARTS.findall(values)))


def _infer_zone_hint(
    tag: str, name_tokens: frozenset[str], in_content: bool
) -> str | None:
    is_page_header = (
        not in_content
        and (tag == "header" or "header" in name_tokens)
        and not name_tokens & _CONTENT_NAMES
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or (name_tokens & _BOILERPLATE_NAMES and not name_tokens & _LAYOUT_NAMES)
    ):
        return FURNITURE
    if tag == "article" or name_tokens & _ARTICLE_NAMES:
        return ARTICLE
    return MAIN if tag == "main" or name_tokens & _CONTENT_NAMES else None


def _wraps_content(element: Element) -> bool:
    if element.tag == "form" and element.prose_words > _FORM_WORDS:
        return True
    is_titled_text = element.has_headline and element.prose_words >= LONG_TEXT
    return element.holds_landmark or (
        is_titled_text
        and element.tag in _WRAPPER_TAGS
        and "header" not in element.names
    )


def _aggregate_to_parents(elements: list[Element]) -> None:
    """Roll up each element's content statistics into its parent, skipping confirmed boilerplate."""
    for element in reversed(elements[1:]):
        parent = element.parent
        element.holds_landmark |= element.tag == "main" or (
            element.tag == "article" and element.has_headline
        )
        if element.claim == FURNITURE:
            if not _wraps_content(element):
                parent.holds_menu |= element.tag == "nav" or bool(
                    element.names & _NAVIGATION_NAMES
                )
                continue
            element.claim = {"main": MAIN, "article": ARTICLE}.get(element.tag)
        parent.prose_words += element.prose_words
        parent.links += element.links
        parent.prominence = max(parent.prominence, element.prominence)
        parent.holds_landmark |= element.holds_landmark
        parent.holds_menu |= element.holds_menu or (
            element.links >= _MENU_LINKS and not element.prose_words
        )


def _propagate_zones(elements: list[Element]) -> None:
    for element in elements[1:]:
        parent_zone = element.parent.zone
        if element.claim is None or parent_zone in (FURNITURE, INSERT):
            element.zone = parent_zone
        elif element.claim == FURNITURE:
            element.zone = FURNITURE if parent_zone == PLAIN else INSERT
        else:
            element.zone = ARTICLE if parent_zone == ARTICLE else element.claim


def _find_main_article(elements: list[Element]) -> Element | None:
    """Return the longest ``article`` with an ``h1``, or else the smallest element with the top heading and most prose.

    Return None if the fallback element also contains a menu, since its heading is then the site name.
    """
    root, *candidates = (
        element for element in elements if element.zone not in (FURNITURE, INSERT)
    )
    if titled_articles := [
        element
        for element in candidates
        if element.tag == "article" and element.has_headline and element.prose_words
    ]:
        return max(titled_articles, key=lambda element: element.prose_words)
    containers = [
        element
        for element in candidates
        if element.prominence == root.prominence
        and 2 * element.prose_words > root.prose_words
    ]
    if not containers or not root.prominence:
        return None

    article = containers[-1]
    later_sections = (
        element
        for element in candidates[candidates.index(article) + 1 :]
        if element.prose_words >= LONG_TEXT
    )
    if any(
        (section.parent, section.tag, section.names)
        == (article.parent, article.tag, article.names)
        for section in later_sections
    ):
        article = article.parent
    article = next(
        (
            element
            for element in (article, *article.ancestors())
            if element.tag == "article"
        ),
        article,
    )
    return None if article.tag in _PAGE_TAGS or article.holds_menu else article


class OutlineBuilder:
    """Builds an element tree from tags and text in document order, then assigns each element a zone."""

    def __init__(self):
        self.innermost = Element("")
        self._elements = [self.innermost]
        self._depths = Counter()

    @property
    def in_link(self) -> bool:
        """Whether an ``a`` element is currently open."""
        return self._depths["a"] > 0

    def close(self, tag: str) -> Element:
        """Close the element and its open descendants, and return it. An unmatched tag returns the innermost element."""
        closed = None
        while self._depths[tag] and (closed is None or closed.tag != tag):
            closed, self.innermost = self.innermost, self.innermost.parent
            self._depths[closed.tag] -= 1
        return closed or self.innermost

    def open(self, tag: str, attributes: str) -> Element:
        """Open and return a new element, first closing any elements that cannot contain it."""
        if tag in BLOCK_TYPES:
            self.close("p")
        if (
            tag in _IMPLICITLY_CLOSED_TAGS and self.innermost.tag == tag
        ) or self.innermost.tag == f"under {tag}":
            self.close(self.innermost.tag)
        if tag == "article":
            # Some sites wrap the whole page in a form, and some never close their nav element.
            self.close("form")
            self.close("nav")
        parent = self.innermost
        element = Element(
            tag, parent, BLOCK_TYPES.get(tag, parent.form), links=int(tag == "a")
        )
        if attributes and tag not in _PAGE_TAGS:
            element.names = _extract_name_tokens(attributes)
        is_hidden = attributes and _HIDDEN.search(attributes)
        element.claim = (
            FURNITURE
            if is_hidden
            else _infer_zone_hint(tag, element.names, parent.in_content)
        )
        element.in_content = (
            parent.in_content
            or element.claim in (ARTICLE, MAIN)
            or tag in ("article", "main")
        )
        element.prominence = _HEADING_PRIORITY.get(tag, 0)
        self._elements.append(element)
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self.innermost = element
            self._depths[tag] += 1
        return element

    def add_text(self, text: str, word_count: int) -> Element:
        """Count the text towards the innermost element and return that element.

        A heading such as "3 comments" starts a boilerplate section that runs to the next heading of the same level.
        """
        element = self.innermost
        if (
            BLOCK_TYPES.get(element.tag) == "heading"
            and element.tag != "h1"
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            self._depths[element.tag] -= 1
            element.tag, element.form, element.claim = (
                f"under {element.tag}",
                "box",
                FURNITURE,
            )
            self._depths[element.tag] += 1
        elif element.form != "heading" and not self.in_link:
            element.prose_words += word_count
        return element

    def assign_zones(self) -> None:
        """Set each element's ``zone``. The main article gets ``ARTICLE``, and its ancestors are treated as wrappers."""
        _aggregate_to_parents(self._elements)
        _propagate_zones(self._elements)
        if main_article := _find_main_article(self._elements):
            articles = [
                element
                for element in self._elements
                if element.claim == ARTICLE
                and element.tag == main_article.tag == "article"
            ]
            for element in (*articles, *main_article.ancestors()):
                element.claim = None
            main_article.claim = ARTICLE
            _propagate_zones(self._elements)

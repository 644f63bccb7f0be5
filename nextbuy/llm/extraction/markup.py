"""Parse HTML into a sequence of tags and text runs, tolerating malformed markup such as unclosed tags.

Also uses the page's markup to detect boilerplate (``Element.is_furniture``) and to identify the
article element.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements that start a new line, split into text structure and page layout.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 br hr pre blockquote address ul ol li dl dt dd figure figcaption section hgroup "
    "details summary caption thead tbody tfoot tr".split()
)
LAYOUT_BLOCKS = frozenset(
    "html body div main article header footer nav aside form fieldset dialog center table td th".split()
)
BLOCKS = TEXT_BLOCKS | LAYOUT_BLOCKS

_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}

# Boilerplate indicators: element names, words and stems in a class, id or role, and leading headings.
_BOILERPLATE_ELEMENTS = frozenset(
    "nav aside header footer form dialog menu button select svg template audio video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "topbar toolbar pagination pager masthead hdr foot ftr contentinfo copyright disclaimer side aside rail "
    "complementary related recommended trending share sharing social subscribe signup login search notice consent "
    "gdpr popup modal dialog alert ad ads adbox adslot promo reply replies respond responses discussion".split()
)
_BOILERPLATE_STEMS = re.compile(
    r"nav\b|\bnav(?:bar|igation|links)|menu|breadcrumb|header|footer|sidebar|widget|newsletter|cookie|banner|advert"
    r"|sponsor|comment(?!ar)"
)
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?|leave a (?:comment|reply)|advertisement"
    r"|related (?:articles|posts|stories)"
)
# Article indicators by rank: 3 is certain, 2 is likely, and 1 only marks the enclosing page section.
_ARTICLE_ELEMENTS = {"article": 3, "main": 1}
_ARTICLE_WORDS = {
    "article": 2,
    "post": 2,
    "entry": 2,
    "story": 2,
    "content": 1,
    "main": 1,
}
_MIN_ARTICLE_SHARE = 0.4
_MIN_WRAPPER_SHARE = 0.6
_MIN_WORDS_UNDER_TITLE = 30

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STATE_NAME = re.compile(r"(?<![a-zA-Z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with totals over its subtree. ``is_stray`` flags a layout block with paragraph siblings."""

    name: str
    parent: "Element | None" = None
    is_furniture: bool = False
    article_rank: int = 0
    is_link: bool = False
    is_stray: bool = False
    opened_at: int = 0
    n_words: int = 0
    n_content_words: int = 0
    n_link_words: int = 0
    n_links: int = 0
    holds_blocks: bool = False
    holds_title: bool = False
    holds_prose: bool = False


# An element paired with one of its text runs, or with None for its start or end tag.
Token = tuple[Element, str | None]


def parse(page: str) -> tuple[list[Token], list[Element]]:
    """Parse a page into tokens and elements, both in document order. Scripts, styles and comments are skipped."""
    root = Element("html")
    current, tokens, elements, open_counts = root, [], [root], Counter()
    cursor = last_text_index = 0

    def close_element(name: str | None) -> None:
        nonlocal current
        while current is not root:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            tokens.append((closed, None))
            if closed.name == name:
                return

    def add_text(raw: str) -> None:
        nonlocal last_text_index
        text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        if words := text.split():
            is_leading_heading = (
                current.name in _SUBHEADINGS
                and current.parent.opened_at > last_text_index
            )
            if is_leading_heading and _BOILERPLATE_HEADING.fullmatch(
                " ".join(words).lower()
            ):
                current.parent.is_furniture = True
            current.n_words, last_text_index = current.n_words + len(words), len(tokens)
        tokens.append((current, text))

    for match in _MARKUP.finditer(page):
        if match.start() > cursor:
            add_text(page[cursor : match.start()])
        cursor, name = match.end(), (match[3] or "").lower()
        if match[2] and open_counts[name]:
            close_element(name)
        elif name and not match[2]:
            if name in BLOCKS and name != "br" and open_counts["p"]:
                close_element("p")
            if current.name in _IMPLIED_END_TAGS.get(name, ()):
                close_element(current.name)
            elements.append(element := _build_element(name, match[4], current))
            tokens.append((element, None))
            element.opened_at = len(tokens)
            if name not in _VOID_ELEMENTS and not (
                match[4].endswith("/") and name not in BLOCKS and name != "a"
            ):
                current = element
                open_counts[name] += 1
    add_text(page[cursor:])
    close_element(None)
    _classify_elements(elements)
    return tokens, elements


def find_article_elements(elements: list[Element]) -> set[Element]:
    """Return the highest-ranked article candidate and its siblings of equal rank, except other ``<article>`` tags.

    A candidate must contain enough of the page's content words, or be an ``<article>`` with a title.
    """
    min_words = max(1, _MIN_ARTICLE_SHARE * elements[0].n_content_words)
    marked = [e for e in elements if e.article_rank and not e.is_furniture]
    candidates = [
        e
        for e in marked
        if e.n_content_words >= min_words or (e.holds_title and e.name == "article")
    ]
    if not candidates:
        return set()
    best = max(
        candidates, key=lambda e: (e.article_rank, e.holds_title, e.n_content_words)
    )
    siblings = (e for e in marked if e.parent is best.parent and e.name != "article")
    return {best, *(e for e in siblings if e.article_rank == best.article_rank)}


def _build_element(name: str, attribute_text: str, parent: Element) -> Element:
    is_link = name == "a" or parent.is_link
    element = Element(
        name,
        parent,
        name in _BOILERPLATE_ELEMENTS,
        _ARTICLE_ELEMENTS.get(name, 0),
        is_link,
    )
    if attribute_text and name not in ("html", "body"):
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attribute_text)
        }
        # Ignore heading and anchor ids: they are derived from the text and do not indicate the element's purpose.
        is_anchor = name in ("h1", "span", "a") or name in _SUBHEADINGS
        hint_keys = (
            ("class", "role") if is_anchor else ("class", "id", "role", "itemprop")
        )
        hint_text = _STATE_NAME.sub(
            "", " ".join(attributes.get(key, "") for key in hint_keys)
        )
        words = [word.lower() for word in _NAME_PART.findall(hint_text)]
        has_boilerplate_hint = (
            not _BOILERPLATE_WORDS.isdisjoint(words)
            or _BOILERPLATE_STEMS.search(" ".join(words)) is not None
        )
        is_hidden = (
            "hidden" in attributes
            or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
        )
        element.is_furniture |= has_boilerplate_hint or is_hidden
        if name in LAYOUT_BLOCKS or name == "section":
            element.article_rank = max(
                [element.article_rank, *(_ARTICLE_WORDS.get(word, 0) for word in words)]
            )
    return element


def _classify_elements(elements: list[Element]) -> None:
    """Aggregate counts bottom-up, clear false positives, detect unmarked menus, and propagate flags to descendants."""
    for element in elements:
        element.n_content_words = element.n_words
        element.n_link_words = element.n_words * element.is_link
    for element in elements[:0:-1]:
        parent = element.parent
        parent.n_words += element.n_words
        parent.n_link_words += element.n_link_words
        parent.n_links += element.n_links + (element.name == "a")
        parent.holds_blocks |= element.holds_blocks or element.name in BLOCKS
        parent.holds_title |= element.holds_title or element.name == "h1"
        parent.holds_prose |= element.holds_prose or (
            element.name == "p" and element.n_words > element.n_link_words
        )

    paragraph_parents = {element.parent for element in elements if element.name == "p"}
    for element in elements[1:]:
        parent = element.parent
        is_layout_among_paragraphs = (
            element.name in LAYOUT_BLOCKS and parent in paragraph_parents
        )
        element.is_stray = (
            is_layout_among_paragraphs if element.name in BLOCKS else parent.is_stray
        )
        is_marked_boilerplate = (
            element.is_furniture
            and not _is_boilerplate_false_positive(element, elements[0])
        )
        element.is_furniture = (
            is_marked_boilerplate or parent.is_furniture or _is_menu(element)
        )
    for element in elements[:0:-1]:
        if not element.is_furniture:
            element.parent.n_content_words += element.n_content_words


def _is_boilerplate_false_positive(element: Element, root: Element) -> bool:
    """Return whether an element flagged as boilerplate is actually the article, its heading, or its wrapper."""
    n_plain_words, n_page_words = (e.n_words - e.n_link_words for e in (element, root))
    is_page_wrapper = n_plain_words >= max(
        _MIN_WORDS_UNDER_TITLE, _MIN_WRAPPER_SHARE * n_page_words
    )
    is_article_part = (
        element.name in _ARTICLE_ELEMENTS or element.parent.article_rank > 1
    )
    return element.holds_title and (is_page_wrapper or is_article_part)


def _is_menu(element: Element) -> bool:
    is_mostly_links = element.n_links > max(1, element.n_words - element.n_link_words)
    has_text = element.name == "p" or element.holds_prose or element.holds_title
    return is_mostly_links and element.name in BLOCKS and not has_text

"""Strip HTML markup, producing one line of text per block and blank lines between containers.

Scripts, styles and HTML comments are removed, along with boilerplate: elements whose tag, role,
class or id identifies them as a menu, header, footer, sidebar, notice, ad, form or user comment.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag categories.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes template iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote address figure figcaption "
    "caption summary thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main table td center details header footer nav aside menu form "
    "fieldset dialog".split()
)
_PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())
_PARAGRAPH_CLOSING_TAGS = (_PARAGRAPH_TAGS | _CONTAINER_TAGS) - {"br"}
_SIBLING_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())

# Boilerplate is detected by tag, by ARIA role, and by keywords in the class or id.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog button select label svg canvas video audio object".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert "
    "alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header "
    "masthead footer copyright sidebar aside widget related recommended trending share sharing "
    "social notice cookie cookies consent gdpr disclaimer banner popup modal newsletter subscribe "
    "signup login ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored "
    "promo comment comments reply replies respond disqus".split()
)
_ARTICLE_CLASS = re.compile(
    r"(?<!\S)(?:article|entry|post|story)[-_]+(?:body|content|text)(?!\S)"
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, declaration or tag, including one truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z) | [!?][^>]*+>?
    | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

# Lines at or above this link density may be navigation and are down-weighted.
_LINK_DENSITY_THRESHOLD = 0.75


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. ``chars``, ``has_headline`` and ``has_main`` include its descendants."""

    tag: str
    parent: "Element | None" = None
    css_class: str = ""
    is_article: bool = False
    is_furniture: bool = False
    named_as: frozenset[str] = frozenset()
    has_headline: bool = False
    has_main: bool = False
    chars: int = 0
    stripped: bool = False
    only_headline: bool = False

    def __post_init__(self):
        parent = self.parent
        is_container = not parent or self.tag in _CONTAINER_TAGS or self.is_article
        self.container = self if is_container else parent.container
        self.block = (
            self if is_container or self.tag in _PARAGRAPH_TAGS else parent.block
        )
        self.kind = parent, self.tag, self.css_class
        self.in_link = self.tag == "a" or bool(parent and parent.in_link)
        self.in_article = self.is_article or bool(parent and parent.in_article)


class Line(NamedTuple):
    """The text of a block, or a blank line where there was only markup.

    ``weight`` is the number of characters that count towards text density.
    """

    text: str
    block: Element
    weight: int = 0

    @property
    def is_headline(self) -> bool:
        return bool(self.text) and self.block.tag == "h1"


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return the page's lines and its non-boilerplate elements, with parents before children."""
    elements, content = _parse(page)
    _mark_boilerplate(elements)
    return list(_iter_lines(content)), [
        element for element in elements if not element.stripped
    ]


def _tokenize(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", "", text), ("open", tag, attributes) and ("close", tag, "") in page order."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            yield "text", "", page[pos : match.start()]
        pos = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if tag in ("", "html", "head", "body"):
            continue
        if closing:
            yield "close", tag, ""
        elif (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            yield "open", tag, attributes
            yield "close", tag, ""
        elif tag in _RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
        else:
            yield "open", tag, attributes
    yield "text", "", page[pos:]


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    css_class = attrs.get("class", "")
    names = _MODIFIER_CLASS.sub("", f"{css_class} {attrs.get('id', '')}")
    boilerplate_words = _BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD.findall(names))
    )
    if _ARTICLE_CLASS.search(names):
        boilerplate_words = frozenset()
    is_main = "main" in (tag, role)
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return Element(
        tag,
        parent,
        css_class,
        is_article=is_main or "article" in (tag, role),
        is_furniture=is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        named_as=boilerplate_words | {"form"} if tag == "form" else boilerplate_words,
        has_headline=tag == "h1",
        has_main=is_main,
    )


def _parse(page: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """Return all elements and (element, text) pairs in page order. None marks a block boundary."""
    current = Element("body")
    elements, content, open_tags = [current], [], Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_tags[tag]:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.block is closed:
                content.append((closed, None))
            if closed.tag == tag:
                return

    for token_type, tag, value in _tokenize(page):
        if token_type == "text":
            text = html.unescape(_OVERLONG_CHAR_REF.sub("�", value))
            current.chars += len(text.strip())
            content.append((current, text))
        elif token_type == "close":
            close_tag(tag)
        else:
            if current.block.tag == "p" and tag in _PARAGRAPH_CLOSING_TAGS:
                close_tag("p")
            if tag in _SIBLING_CLOSED_TAGS and tag in (current.tag, current.block.tag):
                close_tag(tag)
            current = _build_element(tag, value, current)
            elements.append(current)
            open_tags[tag] += 1
            if current.block is current:
                content.append((current, None))
    return elements, [*content, (elements[0], None)]


def _mark_boilerplate(elements: list[Element]) -> None:
    """Mark boilerplate subtrees for removal, except article wrappers with misleading names."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
        element.parent.has_main |= element.has_main or (
            element.is_article and element.has_headline
        )
    for element in descendants:
        contains_article = element.has_headline and (
            element.is_article or 2 * element.chars > root.chars
        )
        is_boilerplate = element.is_furniture or (
            bool(element.named_as) and not contains_article
        )
        is_article_header = element.in_article and "header" in (
            element.tag,
            *element.named_as,
        )
        element.only_headline = element.parent.only_headline or (
            is_boilerplate and is_article_header
        )
        element.stripped = element.parent.stripped or (
            is_boilerplate and not element.has_main and not is_article_header
        )


def _iter_lines(content: list[tuple[Element, str | None]]) -> Iterator[Line]:
    fragments: list[tuple[Element, str]] = []
    for element, text in content:
        if text is not None:
            if not element.stripped and (
                not element.only_headline or element.block.tag == "h1"
            ):
                fragments.append((element, text))
            continue
        if line := " ".join("".join(text for _, text in fragments).split()):
            block = fragments[0][0].block
            yield Line(line, block, _line_weight(line, block, fragments))
        fragments = []
        if element.container is element and not element.stripped:
            yield Line("", element)


def _line_weight(
    line: str, block: Element, fragments: list[tuple[Element, str]]
) -> int:
    """Return the line's length, or its non-link alphanumeric count if it is mostly links.

    Text that is explicitly marked up as article content always has a positive weight.
    """
    link_chars = sum(
        sum(map(str.isalnum, text)) for element, text in fragments if element.in_link
    )
    if not link_chars or block.tag == "h1":
        return len(line)
    alnum_chars = sum(map(str.isalnum, line))
    if link_chars < _LINK_DENSITY_THRESHOLD * alnum_chars:
        return len(line)
    is_article_text = block.container.tag == "article" or (
        block.in_article and block.tag in _PROSE_TAGS
    )
    return max(alnum_chars - link_chars, int(is_article_text))

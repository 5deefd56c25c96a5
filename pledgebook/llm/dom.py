"""Parse an HTML page into a tree of block elements and their text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Prose block elements, which are merged with similar elements instead of being numbered.
PROSE_TAGS = frozenset(
    """p h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption caption
    tr""".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot td th".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog search".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "article main section div center address details summary fieldset".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTROL_TAGS = frozenset("button select svg canvas object video audio".split())

# ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """navigation banner contentinfo complementary dialog alert search nav navbar menu breadcrumb
    breadcrumbs pagination masthead header footer sidebar notice cookie cookies consent newsletter
    subscribe popup modal ad ads advert adverts advertisement sponsor sponsored promo share social
    related comment comments""".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]) .*? (?:</\1\s*+>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
        | [!?/][^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MODIFIER = re.compile(r"(?:has|no|with|without|tag|category)[-_]")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Role(IntEnum):
    """An element's content role according to its markup. ``FURNITURE`` means boilerplate."""

    FURNITURE = -1
    UNDECLARED = 0
    ARTICLE = 1


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``label`` is its tag, classes and id, without digits."""

    tag: str
    label: str
    role: Role
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    # Subtree statistics: text length, link count, link text length, and presence of an h1 or main.
    chars: int = 0
    links: int = 0
    link_chars: int = 0
    holds_title: bool = False

    @property
    def is_link_list(self) -> bool:
        """Whether the subtree has multiple links and little else beyond separators or a caption."""
        non_link_chars = self.chars - self.link_chars
        return (
            self.links > 1
            and not self.holds_title
            and non_link_chars <= min(self.chars / 4, 60)
        )


class Block(NamedTuple):
    """Text between block boundaries, with whitespace normalized and HTML entities decoded."""

    element: Element
    text: str


@lru_cache(maxsize=4096)
def _get_label_and_role(tag: str, markup: str) -> tuple[str, Role]:
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(markup.lower())
    }
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    names = sorted(set(re.sub(r"\d+", "", class_and_id).split()))
    label = " ".join([tag, *names])
    aria_role = attrs.get("role", "")
    words = re.findall(
        "[a-z]+", " ".join(name for name in names if not _MODIFIER.match(name))
    )
    if (
        tag in BOILERPLATE_TAGS | CONTROL_TAGS
        or BOILERPLATE_KEYWORDS.intersection([*words, aria_role])
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return label, Role.FURNITURE
    return label, (
        Role.ARTICLE if {tag, aria_role} & {"article", "main"} else Role.UNDECLARED
    )


class Page:
    """A parsed page, with ``elements`` in pre-order and text ``blocks`` in reading order."""

    def __init__(self, html: str):
        self.elements = [Element("", "", Role.UNDECLARED, None)]
        self.blocks: list[Block] = []
        self._open = [("", self.elements[0])]
        self._open_depths: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        # The inline tag whose text is being skipped, and its nesting depth.
        self._muted_tag, self._muted_depth = "", 0
        self._is_in_link = False

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._text.append(parts[0])
        for closing, tag, markup, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._tag(tag.lower(), bool(closing), markup)
            if text and not self._muted_depth:
                self._text.append(text)
                if self._is_in_link:
                    self._open[-1][1].link_chars += len(text.strip())
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.links += element.links
            element.parent.link_chars += element.link_chars
            element.parent.holds_title |= element.holds_title or element.tag in (
                "h1",
                "main",
            )

    def roles(self) -> dict[Element, Role]:
        """Infer the role of each element's direct text from the markup.

        All descendants inherit the boilerplate role; only plain prose inherits the article role.
        If a page declares articles, everything outside them is boilerplate, and an article
        containing the title takes precedence over the others.
        """
        roles = {self.elements[0]: Role.UNDECLARED}
        for element in self.elements[1:]:
            role = self._own_role(element)
            parent_role = roles[element.parent]
            is_plain = element.label == element.tag and element.tag != "div"
            if parent_role is Role.FURNITURE or role is Role.UNDECLARED and is_plain:
                role = parent_role
            if role is Role.UNDECLARED and element.is_link_list:
                role = Role.FURNITURE
            roles[element] = role

        articles = [
            e for e in self.elements if roles[e] is e.role is Role.ARTICLE and e.chars
        ]
        main_content = {
            e for e in articles if e.tag == "article" and e.holds_title
        } or set(articles)
        for element in self.elements if main_content else ():
            if element.parent in main_content:
                main_content.add(element)
            elif element not in main_content:
                roles[element] = Role.FURNITURE
        return roles

    def _own_role(self, element: Element) -> Role:
        """Return the declared role, except that headlines and page wrappers are not boilerplate."""
        root = self.elements[0]
        if element.role is not Role.FURNITURE or not element.holds_title:
            return element.role
        is_headline = "header" in element.label and element.parent is not root
        is_wrapper = element.tag != "header" and 2 * element.chars > root.chars
        return Role.UNDECLARED if is_headline or is_wrapper else Role.FURNITURE

    def _tag(self, tag: str, is_closing: bool, markup: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._muted_depth, self._is_in_link = 0, False
            if is_closing:
                self._close(tag)
            else:
                self._start(tag, markup)
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or markup.endswith(('"/', " /"))
        ):
            return
        elif self._muted_depth:
            if tag == self._muted_tag:
                self._muted_depth += -1 if is_closing else 1
        elif not is_closing and _get_label_and_role(tag, markup)[1] is Role.FURNITURE:
            if not self._open_depths["pre"]:
                self._muted_tag, self._muted_depth = tag, 1
        elif tag == "a":
            self._is_in_link = not is_closing and "href" in markup.lower()
            self._open[-1][1].links += self._is_in_link

    def _start(self, tag: str, markup: str) -> None:
        self._close("p")
        if tag in _IMPLIED_END_TAGS:
            end_tags, scope_tags = _IMPLIED_END_TAGS[tag]
            depths = (
                depth
                for name in end_tags | scope_tags
                for depth in self._open_depths[name][-1:]
            )
            innermost, _ = self._open[max(depths, default=0)]
            if innermost in end_tags:
                self._close(innermost)
        parent = self._open[-1][1]
        element = Element(tag, *_get_label_and_role(tag, markup), parent)
        parent.children.append(element)
        self.elements.append(element)
        self._open_depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def _close(self, tag: str) -> None:
        while self._open_depths[tag]:
            closed_tag, _ = self._open.pop()
            self._open_depths[closed_tag].pop()
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(map(_unescape_html, self._text)).split())
            self._text.clear()
            if text:
                element = self._open[-1][1]
                element.chars += len(text)
                self.blocks.append(Block(element, text))


def _unescape_html(text: str) -> str:
    """Decode HTML entities, first truncating overlong numeric references to avoid overflow."""
    return unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text

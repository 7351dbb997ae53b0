"""Parse a web page into site style tree nodes and the text blocks they contain.

A node is a layout container. Paragraphs, headings and inline markup are too fine-grained to
compare across pages, so their text is assigned to the enclosing container.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import batched
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements grouped by their role in the HTML standard. All other elements are treated as inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote".split())
GROUPING_TAGS = set(
    "ul ol dl table caption thead tbody tfoot tr th td figure figcaption".split()
)
LAYOUT_TAGS = set(
    "div section article main header footer nav aside menu form fieldset dialog address center "
    "details summary hgroup".split()
)
BLOCK_TAGS = PROSE_TAGS | GROUPING_TAGS | LAYOUT_TAGS
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags and ARIA roles that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select label svg template object video audio "
    "canvas".split()
)
BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alert".split()
)
# Class and id tokens that suggest boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer masthead menu nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 256

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Node(NamedTuple):
    """A layout node. ``key`` hashes its path in the site; ``style`` hashes its child sequence."""

    key: int
    parent: int
    in_article: bool
    style: int


class TextBlock(NamedTuple):
    """The text between block boundaries, with the number of characters inside links."""

    node: int
    text: str
    link_chars: int


class _Tag(NamedTuple):
    name: str
    label: str = ""
    silent: bool = False
    suspect: bool = False
    article: bool = False


@dataclass(slots=True)
class _Element:
    tag: _Tag
    children: list["_Element | str"] = field(default_factory=list)
    n_chars: int = 0
    has_story: bool = False


class Page:
    """A parsed page, with its ``nodes`` in pre-order and its text ``blocks`` in document order."""

    def __init__(self, site: str, html: str) -> None:
        self.nodes: list[Node] = []
        self.blocks: list[TextBlock] = []
        self._text: list[str] = []
        self._link_chars = 0
        body = _parse_html(html)
        self._n_chars = body.n_chars
        self._add_node(body, digest(site), -1, False)

    def _add_node(
        self, element: _Element, key: int, parent: int, in_article: bool
    ) -> None:
        index, label_counts = len(self.nodes), Counter()
        in_article = (
            in_article
            or element.tag.article
            or parent >= 0
            and _has_child_tag(element, "h1")
        )
        self.nodes.append(Node(key, parent, in_article, 0))
        self._read(element, index, label_counts, in_link=False, in_prose=in_article)
        self._end_block(index)
        self.nodes[index] = Node(
            key, parent, in_article, digest(str(list(label_counts.items())))
        )

    def _read(
        self,
        element: _Element,
        node: int,
        label_counts: Counter,
        in_link: bool,
        in_prose: bool,
    ) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._text.append(child)
                self._link_chars += in_link * len(child)
            elif child.tag.name in ("br", "hr"):
                self._end_block(node)
            elif child.tag.name not in BLOCK_TAGS:
                if not self._is_silent(child, node):
                    self._read(
                        child,
                        node,
                        label_counts,
                        in_link or child.tag.name == "a",
                        in_prose,
                    )
            else:
                self._end_block(node)
                in_prose = in_prose or child.tag.name == "p"
                if not self._is_silent(child, node):
                    self._read_block(child, node, label_counts, in_link, in_prose)

    def _read_block(
        self,
        element: _Element,
        node: int,
        label_counts: Counter,
        in_link: bool,
        in_prose: bool,
    ) -> None:
        name, label = element.tag.name, element.tag.label
        is_plain_text = (
            node > 0
            and not label
            and (name in PROSE_TAGS or in_prose and name in GROUPING_TAGS)
        )
        if is_plain_text or in_link:
            self._read(element, node, label_counts, in_link, in_prose)
            self._end_block(node)
        else:
            label_counts[name, label] += 1
            parent = self.nodes[node]
            key = digest(f"{parent.key} {name} {label} {label_counts[name, label]}")
            self._add_node(element, key, node, parent.in_article)

    def _is_silent(self, element: _Element, node: int) -> bool:
        """Return whether to skip an element. Likely boilerplate wrapping main content is kept."""
        tag = element.tag
        likely_boilerplate = (
            tag.suspect or tag.name == "header" and not self.nodes[node].in_article
        )
        wraps_main_content = element.has_story and 2 * element.n_chars > self._n_chars
        return tag.silent or likely_boilerplate and not wraps_main_content

    def _end_block(self, node: int) -> None:
        if self._text:
            if text := " ".join("".join(map(_decode_entities, self._text)).split()):
                self.blocks.append(
                    TextBlock(node, text, min(self._link_chars, len(text)))
                )
            self._text, self._link_chars = [], 0


def digest(text: str) -> int:
    """Return a 63-bit hash that fits in a ``bigint``."""
    return xxh3_64_intdigest(text.encode()) >> 1


def _parse_html(html: str) -> _Element:
    """Parse HTML into a tree, handling missing and unmatched end tags much as a browser would."""
    stack = [_Element(_Tag("body"))]
    open_counts = Counter()

    def close_from(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            open_counts[element.tag.name] -= 1
            if not element.tag.silent:
                stack[-1].n_chars += element.n_chars
                stack[-1].has_story |= element.has_story

    def close_nearest(tag_names: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag.name in tag_names:
                return close_from(depth)
            if stack[depth].tag.name in boundary_tags:
                return None

    for _, slash, name, attributes, text in batched(
        [None] * 4 + _MARKUP.split(html), 5
    ):
        name = name and name.lower()
        if slash and open_counts[name]:
            close_nearest(
                {name},
                set() if name in BLOCK_TAGS or name in BOILERPLATE_TAGS else BLOCK_TAGS,
            )
        elif name and not slash and name not in ("html", "head", "body"):
            if open_counts["p"] and name in BLOCK_TAGS:
                close_nearest({"p"}, BLOCK_TAGS)
            for _ in IMPLIED_END_TAGS.get(name, ()):
                close_nearest(IMPLIED_END_TAGS[name], BLOCK_TAGS)
            element = _Element(
                _parse_tag(name, attributes), has_story=name in ("h1", "main")
            )
            stack[-1].children.append(element)
            is_self_closing = (
                name in VOID_TAGS
                or attributes.endswith("/")
                and name not in BLOCK_TAGS
                and name != "a"
            )
            if not is_self_closing and len(stack) < MAX_DEPTH:
                stack.append(element)
                open_counts[name] += 1
        if text:
            stack[-1].children.append(text)
            stack[-1].n_chars += len(text)
    close_from(1)
    return stack[0]


@lru_cache(maxsize=256)
def _parse_tag(name: str, attributes: str) -> _Tag:
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore digits: they are usually page-specific and would give each page a different path.
    tokens = re.findall(
        "[A-Z]?[a-z]+|[A-Z]+", f"{values.get('id', '')} {values.get('class', '')}"
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _Tag(
        name,
        label=" ".join(tokens),
        silent=is_hidden
        or name in BOILERPLATE_TAGS
        or values.get("role") in BOILERPLATE_ROLES,
        suspect=name == "form"
        or not BOILERPLATE_NAMES.isdisjoint(map(str.lower, tokens)),
        article=name == "article" or values.get("itemprop") == "articleBody",
    )


def _has_child_tag(element: _Element, name: str) -> bool:
    return any(
        not isinstance(child, str) and child.tag.name == name
        for child in element.children
    )


def _decode_entities(text: str) -> str:
    # Truncate numeric references: no code point has eight digits, and Python rejects huge integers.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )

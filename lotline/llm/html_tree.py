"""A lenient HTML tree builder that infers omitted tags and never fails on malformed input."""

import re
from collections.abc import Collection
from html import unescape
from itertools import pairwise

# Element categories, based on the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption", "colgroup"}

# As in the standard, a formatting element stays open if it contains more than this many open blocks at its end tag.
_MAX_ADOPTION_BLOCKS = 8

_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_HEAD_CONTENT = frozenset("base link meta noscript script style template title".split())
_FORMATTING = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_FOREIGN = frozenset(("svg", "math"))
_TABLE_SCOPE = frozenset(("table", "template"))
_SCOPE = _TABLE_SCOPE | CELLS | {"caption", "object", "button"}
_LIST_SCOPE = _SCOPE | {"ol", "ul", "menu", "dl"}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "table": ({"table"}, CELLS | {"caption", "template"}),
    "tr": (TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_SCOPE)),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (TABLE_PARTS, _TABLE_SCOPE)),
}

# Matches a tag, comment or declaration without backtracking, even if truncated at the end of the input.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with its tag, raw attribute text, children (elements and strings) and CSS properties."""

    __slots__ = ("tag", "source", "children", "style")

    def __init__(self, tag: str, source: str = ""):
        self.tag = tag
        self.source = source
        self.children = []
        self.style = {}

    def attributes(self) -> dict[str, str]:
        """Return attributes keyed by lowercase name, keeping the first occurrence of any duplicate."""
        return {
            name.lower(): "".join(value_groups)
            for name, *value_groups in reversed(_ATTRIBUTE.findall(self.source))
        }


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse HTML and return the root element, whose only child is the body, and the page's stylesheets."""
    document = {tag: Element(tag) for tag in _DOCUMENT_TAGS}
    document["html"].children.append(document["body"])
    stack = _OpenElements(document["body"])
    stylesheets = []
    pos = 0
    html = (
        html.removeprefix("﻿")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            stack.top.children.append(_decode_entities(html[pos : match.start()]))
        pos = match.end()
        is_end_tag, tag, source = match.groups()
        if not tag:
            continue
        if (tag := tag.lower()) in document:
            document[tag].source = document[tag].source or source
            stack.in_head &= tag != "body"
            continue
        if is_end_tag:
            stack.end(tag)
            continue
        element = stack.start(tag, source)
        if tag in RAW_TEXT_TAGS and stack.top is element:
            content = html[pos : (pos := _RAW_TEXT_END[tag].search(html, pos).start())]
            element.children.append(
                _decode_entities(content) if tag == "textarea" else content
            )
            if tag == "style" and not stack.innermost(("template",)):
                stylesheets.append(element)
    stack.top.children.append(_decode_entities(html[pos:]))
    return document["html"], stylesheets


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text


class _OpenElements:
    """The stack of open elements. Depths are indexed by tag so lookups avoid scanning the stack."""

    def __init__(self, body: Element):
        self.top = body
        self._stack = [body]
        self._block_depths = []
        self._depths: dict[str, list[int]] = {}
        self.in_head = True

    def innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > depth:
                depth = depths[-1]
        return depth

    def start(self, tag: str, source: str) -> Element:
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
            if tag in CELLS and (self.top.tag == "table" or self.top.tag in ROW_GROUPS):
                self.start("tr", "")
        element = Element(tag, source)
        # Exclude head elements from the tree so they do not become siblings of body content.
        if self.in_head and self.top.tag == "body":
            self.in_head = tag in _HEAD_CONTENT and not "".join(
                self.top.children
            ).strip(" \t\n\f")
            self.top.children = [] if self.in_head else [*self.top.children, element]
        else:
            self.top.children.append(element)
        is_self_closing = source.endswith("/") and (
            tag in _FOREIGN or self.innermost(_FOREIGN)
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._push(element)
        return element

    def end(self, tag: str) -> None:
        if self.top.tag == tag:
            self._pop()
        elif tag in TABLE_PARTS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "template":
            self._close((tag,), ())
        else:
            was_open = self._close(
                HEADINGS if tag in HEADINGS else (tag,),
                _LIST_SCOPE if tag == "li" else _SCOPE,
            )
            if not was_open and tag in ("p", "br"):
                self.in_head = False
                self.top.children.append(Element(tag))

    def _push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._stack))
        if element.tag in BLOCKS:
            self._block_depths.append(len(self._stack))
        self._stack.append(element)
        self.top = element

    def _pop(self) -> None:
        self._depths[self.top.tag].pop()
        if self._stack.pop().tag in BLOCKS:
            self._block_depths.pop()
        self.top = self._stack[-1]

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost element matching ``tags`` and its descendants, unless a ``scope`` boundary intervenes."""
        depth = self.innermost(tags)
        if not depth or depth < len(self._stack) - 1 and depth < self.innermost(scope):
            return False
        is_formatting = self._stack[depth].tag in _FORMATTING
        block_depths = self._block_depths
        if (
            is_formatting
            and len(block_depths) > _MAX_ADOPTION_BLOCKS
            and block_depths[-_MAX_ADOPTION_BLOCKS - 1] > depth
        ):
            return False
        closed_elements = self._stack[depth:]
        for _ in closed_elements:
            self._pop()
        if is_formatting:
            self._reopen_blocks(closed_elements)
        return True

    def _reopen_blocks(self, closed_elements: list[Element]) -> None:
        """Reopen blocks closed by a misnested formatting end tag: ``<b><p>x</b>y`` becomes ``<p><b>x</b>y``."""
        formatting = closed_elements[0]
        for siblings, block in [
            (parent.children, child)
            for parent, child in pairwise(closed_elements)
            if child.tag in BLOCKS
        ]:
            self.top.children.append(siblings.pop())
            self._push(block)
            copy = Element(formatting.tag, formatting.source)
            copy.children, block.children = block.children, [copy]

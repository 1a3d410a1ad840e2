"""Extract the visible text of web pages, laid out as in a text browser."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase

from pyspark.sql import DataFrame

from lotline.llm.arrays import stream_rows
from lotline.llm.frames import as_id, as_text
from lotline.llm.html_media import Viewport
from lotline.llm.html_style import apply_styles
from lotline.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse,
)

# Default browser rendering, unless overridden by the page.
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title"
    " video".split()
)
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "blockquote dl figure hr listing menu ol p pre table ul xmp".split()
)
PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
LIST_TAGS = frozenset(("menu", "ol", "ul"))
INDENTED_TAGS = frozenset(("blockquote", "dd"))

CELL_GAP = "  "

_LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}
_DEFAULT_DISPLAYS = {
    **dict.fromkeys(_LINE_BREAKING_TAGS, "block"),
    **dict.fromkeys(ROW_GROUPS | {"colgroup"}, "rows"),
    **dict.fromkeys(CELLS, "cell"),
    "li": "list-item",
    "table": "table",
    "tr": "row",
}
_TABLE_DISPLAYS = ("rows", "row", "cell")
_WHITESPACE_RE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")

# The Roman numerals of each decimal place, thousands first.
_ROMAN_PLACES = [
    " m mm mmm".split(" "),
    " c cc ccc cd d dc dcc dccc cm".split(" "),
    " x xx xxx xl l lx lxx lxxx xc".split(" "),
    " i ii iii iv v vi vii viii ix".split(" "),
]

# A render task is a generator that yields subtasks, each of which must finish before it resumes.
_RenderTask = Iterator["_Work"]


@dataclass(frozen=True)
class LayoutConfig:
    """The ``viewport`` used to evaluate stylesheets, plus alignment limits. The limits never truncate text.

    Cells and rows wider than ``aligned_cell`` and ``aligned_row`` characters are written in full, but others are
    not padded to match them, and indentation is capped at ``aligned_row``. A cell spans at most ``column_span``
    columns. In tables nested inside more than ``aligned_nesting`` others, each cell starts a new line instead.
    """

    viewport: Viewport = Viewport()
    aligned_cell: int = 60
    aligned_row: int = 400
    column_span: int = 100
    aligned_nesting: int = 32


def extract_text(
    pages_df: DataFrame, config: LayoutConfig = LayoutConfig()
) -> DataFrame:
    """Apply ``render`` to each row's ``html`` and return ``page_id`` and ``text``, one row per input row.

    Null or empty HTML produces an empty string. Null IDs and duplicate rows are preserved.
    No shuffle is required. Long pages are not truncated, other columns are ignored, and empty input returns
    no rows.
    """

    def render_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((page_id, render(html, config)) for page_id, html in rows)

    return stream_rows(
        pages_df.select(as_id("page_id"), as_text("html")),
        render_rows,
        "page_id long, text string",
    )


def render(html: str, config: LayoutConfig = LayoutConfig()) -> str:
    """Return all visible text of a page, including menus and footers.

    Blocks start a new line, and paragraphs are separated by a blank line. List items get a bullet or number
    and a hanging indent, and table cells are aligned in columns. The output excludes scripts, metadata,
    closed dialogs and details, and content hidden by attributes, inline styles or embedded stylesheets.
    Elements may be nested to any depth.
    """
    root, stylesheets = parse(html)
    apply_styles(root, stylesheets, config.viewport)
    root_box = _Box(config)
    stack = [root_box.add(root.children[0].children)]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)
    return "\n".join(root_box.text_lines())


class _Box:
    """A line buffer for one block, filled in document order. Also tracks inherited state.

    Each entry in ``lines`` is a string, or a ``(marker, lines)`` pair for content with a hanging indent.
    """

    def __init__(
        self,
        config: LayoutConfig,
        visible: bool = True,
        verbatim: bool = False,
        tables: int = 0,
    ):
        self.layout = config
        self.visible = visible
        self.verbatim = verbatim
        self.tables = tables
        self.lines = []
        self.pieces = []
        self.wants_gap = False
        self.in_list = False
        self.number = None
        self.step = 1
        self.numerals = None

    def inner(self) -> "_Box":
        return _Box(self.layout, self.visible, self.verbatim, self.tables)

    def finished(self) -> list:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def text_lines(self) -> list[str]:
        """Return the final lines with markers and indentation applied."""
        lines = []
        stack = [(iter(self.finished()), 0)]
        prefix = ""
        while stack:
            entries, indent = stack[-1]
            prefix = prefix or " " * indent
            for entry in entries:
                if not isinstance(entry, str):
                    prefix += entry[0]
                    stack.append(
                        (
                            iter(entry[1]),
                            min(indent + len(entry[0]), self.layout.aligned_row),
                        )
                    )
                    break
                lines.append(entry and prefix + entry)
                prefix = " " * indent
            else:
                prefix = ""
                stack.pop()
        return lines

    def add(self, nodes: list, parent_display: str = "block") -> _RenderTask:
        """Render sibling nodes. Consecutive table parts form a table even without an enclosing table element."""
        table_parts = []
        for node in nodes:
            display = (
                None
                if isinstance(node, str)
                else _resolve_display(node, parent_display)
            )
            if (
                display in _TABLE_DISPLAYS
                and self.tables <= self.layout.aligned_nesting
            ):
                table_parts.append(node)
            elif display != "none" and not (
                table_parts and display is None and not node.strip(" \t\n\f")
            ):
                if table_parts:
                    yield self.table(table_parts)
                    table_parts = []
                if display is None:
                    self.write(node)
                else:
                    yield self.element(node, display)
        if table_parts:
            yield self.table(table_parts)

    def inherit(self, node: Element) -> tuple[bool, bool]:
        """Apply an element's inheritable properties and return the previous ``(visible, verbatim)`` state."""
        saved_state = (self.visible, self.verbatim)
        style = node.style
        self.verbatim |= node.tag in PREFORMATTED_TAGS
        if "white-space" in style:
            self.verbatim = style["white-space"] == "pre"
        if "visibility" in style:
            self.visible = style["visibility"] == "visible"
        return saved_state

    def element(self, node: Element, display: str) -> _RenderTask:
        tag = node.tag
        saved_state = self.inherit(node)
        children = node.children
        if tag == "details" and "open" not in node.attributes():
            children = _children_by_tag(node, "summary")[:1]
        if tag == "br":
            self.end_line(even_empty=True)
        elif display in ("inline", "inline-block", "contents"):
            # Blocks styled as inline are visually separated by margins, so pad them to keep their words apart.
            yield self.add(
                (
                    [" ", *children, " "]
                    if tag in _LINE_BREAKING_TAGS and display != "contents"
                    else children
                ),
                display,
            )
        else:
            needs_blank_line = tag in PARAGRAPH_TAGS and not (
                tag in LIST_TAGS and self.in_list
            )
            self.end_block(needs_blank_line)
            if display == "list-item":
                yield self.hanging(self.next_marker(node), children, in_list=True)
            elif tag in LIST_TAGS:
                yield self.whole_list(node, display)
            elif (
                tag == display == "table" and self.tables <= self.layout.aligned_nesting
            ):
                yield self.table(children)
            elif tag in INDENTED_TAGS:
                yield self.hanging("  ", children)
            else:
                yield self.add(children, display)
            self.end_block(needs_blank_line)
        self.visible, self.verbatim = saved_state

    def whole_list(self, node: Element, display: str) -> _RenderTask:
        saved_numbering, self.number = (self.number, self.step, self.numerals), None
        if node.tag == "ol":
            attributes = node.attributes()
            self.step, self.numerals = (
                -1 if "reversed" in attributes else 1
            ), attributes.get("type")
            self.number = _get_int_attribute(
                node, "start", 1 if self.step > 0 else len(_children_by_tag(node, "li"))
            )
        yield self.add(node.children, display)
        self.number, self.step, self.numerals = saved_numbering

    def next_marker(self, item: Element) -> str:
        if self.number is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{_format_list_number(number, self.numerals)}. "

    def hanging(self, marker: str, nodes: list, in_list: bool = False) -> _RenderTask:
        box = self.inner()
        box.in_list = in_list
        yield box.add(nodes)
        if box.finished():
            self.put([(marker, box.lines)])

    def table(self, table_parts: list) -> _RenderTask:
        rows = [[]]
        yield self.gather_rows(table_parts, rows)
        self.end_line()
        self.put(_format_table(list(filter(None, rows)), self.layout))

    def gather_rows(self, nodes: list, rows: list[list]) -> _RenderTask:
        """Append each cell and its lines to the last row. Content outside cells is written before the table."""
        for node in nodes:
            if isinstance(node, str):
                self.write(node)
            elif (
                (display := _resolve_display(node, "block"))
                in (*_TABLE_DISPLAYS, "contents")
                or node.tag == "form"
                and display != "none"
            ):
                saved_state = self.inherit(node)
                if display == "cell":
                    box = self.inner()
                    box.tables += 1
                    yield box.add(node.children)
                    rows[-1].append((node, box.text_lines()))
                else:
                    rows += [[]] if display in _TABLE_DISPLAYS else []
                    yield self.gather_rows(node.children, rows)
                    rows += [[]] if display in _TABLE_DISPLAYS else []
                self.visible, self.verbatim = saved_state
            elif display != "none":
                yield self.element(node, display)

    def write(self, text: str) -> None:
        if not self.visible:
            text = " "
        elif self.verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.pieces.append(line)
                self.end_line(even_empty=True)
            self.pieces += [text] if text else []
            return
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _WHITESPACE_RE.sub(" ", text)
        if not self.pieces or self.pieces[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.pieces.append(text)

    def end_line(self, even_empty: bool = False) -> None:
        if self.pieces or even_empty:
            line = (
                "".join(self.pieces).replace("\xa0", " ").replace("\xad", "").rstrip()
            )
            self.pieces = []
            if line or even_empty and self.lines and not self.wants_gap:
                self.put([line])

    def end_block(self, needs_blank_line: bool) -> None:
        self.end_line()
        self.wants_gap |= needs_blank_line

    def put(self, lines: list[str]) -> None:
        if lines:
            if self.wants_gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines += lines
            self.wants_gap = False


def _resolve_display(node: Element, parent_display: str) -> str:
    """Return an element's effective display type. Flex and grid items are treated as blocks."""
    display = (
        "none"
        if node.tag in NON_RENDERED_TAGS
        else node.style.get("display") or _DEFAULT_DISPLAYS.get(node.tag, "inline")
    )
    if display == "inherit":
        return parent_display
    return (
        "block"
        if parent_display == "container"
        and display in ("inline", "inline-block", *_TABLE_DISPLAYS)
        else display
    )


def _format_table(
    rows: list[list[tuple[Element, list[str]]]], config: LayoutConfig
) -> list[str]:
    """Format a table as aligned lines. Cells skip columns occupied by a ``rowspan`` from an earlier row."""
    table_lines, rowspan_ends, span_widths = [], {}, {}
    for row_index, row in enumerate(rows):
        column, row_lines = 0, []
        for cell, cell_lines in row:
            while (
                column < config.aligned_row and rowspan_ends.get(column, 0) > row_index
            ):
                column += 1
            span = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), config.column_span
            )
            rowspan_ends |= dict.fromkeys(
                range(column, column + span),
                row_index + _get_int_attribute(cell, "rowspan", 1),
            )
            if cell_lines:
                width = min(
                    max(map(_display_width, cell_lines)), config.aligned_cell
                ) + len(CELL_GAP)
                span_widths[span, column] = max(
                    span_widths.get((span, column), 0), width
                )
            row_lines += [[] for _ in range(len(cell_lines) - len(row_lines))]
            for line, text in zip(row_lines, cell_lines):
                line += [(column, text)] if text else []
            column += span
        table_lines += row_lines

    column_widths = [0] * max(
        (span + column for span, column in span_widths), default=0
    )
    for (span, column), width in sorted(span_widths.items()):
        column_widths[column + span - 1] += max(
            width - sum(column_widths[column : column + span]), 0
        )
    column_offsets = [
        min(offset, config.aligned_row)
        for offset in accumulate(column_widths, initial=0)
    ]
    return [_pad_cells(line, column_offsets) for line in table_lines]


def _pad_cells(cells: list[tuple[int, str]], column_offsets: list[int]) -> str:
    parts, line_width = [], 0
    for column, text in cells:
        padding = max(
            column_offsets[column] - line_width, len(CELL_GAP) if parts else 0
        )
        parts += [" " * padding, text]
        line_width += padding + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the width of ``text`` in terminal columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _children_by_tag(node: Element, tag: str) -> list[Element]:
    return [
        child
        for child in node.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _get_int_attribute(node: Element, name: str, default: int) -> int:
    match = node.source and re.match(
        r"\s*(-?[0-9]{1,9})", node.attributes().get(name, "")
    )
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a number as letters or Roman numerals according to the list's ``type``, falling back to digits."""
    if list_type in ("i", "I") and 0 < number < 4000:
        text = "".join(
            numerals[int(digit)]
            for numerals, digit in zip(_ROMAN_PLACES, f"{number:04}")
        )
    elif list_type in ("a", "A") and number > 0:
        quotient, letter_index = divmod(number - 1, len(ascii_lowercase))
        text = (
            _format_list_number(quotient, list_type) if quotient else ""
        ) + ascii_lowercase[letter_index]
    else:
        return str(number)
    return text.upper() if list_type.isupper() else text

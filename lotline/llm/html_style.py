"""The subset of the CSS cascade that affects visible text: ``display``, ``visibility`` and ``white-space``.

Styles are computed for a screen with no user interaction. A rule with an unsupported selector condition is
applied if it shows elements and skipped if it hides them, so unsupported conditions never drop text.
"""

import re
from collections.abc import Iterator

from lotline.llm.html_media import Viewport, is_supported
from lotline.llm.html_selectors import (
    CHILD,
    DESCENDANT,
    LATER,
    NEXT,
    START_STATE,
    SelectorAutomaton,
    Siblings,
    SelectorSubject,
)
from lotline.llm.html_tree import Element

# Each property's values, grouped by their effect on text. Browsers ignore any other value.
_PROPERTY_VALUE_GROUPS = {
    "display": {
        "none": "none, table-column, table-column-group",
        "contents": "contents",
        "inline": "inline, inline flow, initial, unset, ruby, ruby-text",
        "inline-block": "inline-block, inline-flex, inline-grid, inline flex, inline grid, inline flow-root",
        "block": "block, block flow, flow-root, block flow-root, table-caption",
        "container": "flex, grid, block flex, block grid, -webkit-box, -webkit-flex",
        "list-item": "list-item",
        "table": "table, inline-table",
        "rows": "table-row-group, table-header-group, table-footer-group",
        "row": "table-row",
        "cell": "table-cell",
        "inherit": "inherit",
        None: "revert, revert-layer",
    },
    "visibility": {
        "visible": "visible, initial",
        "hidden": "hidden, collapse",
        None: "inherit, unset, revert",
    },
    "white-space": {
        "pre": "pre, pre-wrap, pre-line, break-spaces",
        "normal": "normal, nowrap, initial",
        None: "inherit, unset, revert",
    },
}
_NORMALIZED_VALUES = {
    (name, value): normalized
    for name, groups in _PROPERTY_VALUE_GROUPS.items()
    for normalized, values in groups.items()
    for value in values.split(", ")
}

_STRING_PATTERN = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
_COMMENT_RE = re.compile(rf"({_STRING_PATTERN})|/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE_RE = re.compile(
    rf"""((?:[^{{}}"']++|{_STRING_PATTERN}|["'])*+)([{{}}]|\Z)"""
)
_DECLARATION_RE = re.compile(
    rf"(?:^|;)\s*+({'|'.join(_PROPERTY_VALUE_GROUPS)})\s*+:([^;!]*+)(!\s*+important)?"
)
_AT_RULE_RE = re.compile(r"@([\w-]*+)(.*)", re.DOTALL)
_STYLE_HINT_RE = re.compile(r"style|hidden|open", re.IGNORECASE)

# Maps each property to the priority and normalized value of its highest-priority declaration so far.
_Cascade = dict[str, tuple[tuple, str | None]]


def apply_styles(
    root: Element, stylesheets: list[Element], viewport: Viewport = Viewport()
) -> None:
    """Set ``style`` on every element, skipping the descendants of hidden elements.

    Precedence, lowest to highest: the ``hidden`` attribute, layered rules, unlayered rules by specificity and then
    source order, the ``style`` attribute, and ``!important`` declarations.
    """
    automaton, rules = _compile_stylesheets(stylesheets, viewport)
    ancestor_states = {START_STATE}

    def enter_level(elements: list[Element], states: set[int]) -> tuple:
        added_states = states - ancestor_states
        ancestor_states.update(added_states)
        return (
            Siblings(elements),
            enumerate(elements),
            {DESCENDANT: ancestor_states, CHILD: states, NEXT: (), LATER: set()},
            added_states,
        )

    stack = [enter_level([root], set())]
    while stack:
        siblings, remaining, active_states, added_states = stack[-1]
        for index, node in remaining:
            attributes = (
                node.attributes()
                if node.source and (rules or _STYLE_HINT_RE.search(node.source))
                else {}
            )
            states, cascade = set(), {}
            if (
                "hidden" in attributes
                or node.tag == "dialog"
                and "open" not in attributes
            ):
                cascade["display"] = (), "none"
            if rules:
                states = active_states[NEXT] = automaton.advance(
                    SelectorSubject(siblings, index, attributes), active_states
                )
                active_states[LATER] |= states
                for name, declaration in (
                    item for state in states for item in rules.get(state, {}).items()
                ):
                    _update_cascade(cascade, name, *declaration)
            if "style" in attributes:
                for position, (name, value, is_important) in enumerate(
                    _parse_declarations(attributes["style"])
                ):
                    _update_cascade(
                        cascade, name, (is_important, True, position), value
                    )
            if cascade:
                node.style = {
                    name: value for name, (_, value) in cascade.items() if value
                }
            # Assume a script will reveal a hidden html or body element.
            is_displayed = node.style.get("display") != "none" or node.tag in (
                "html",
                "body",
            )
            if is_displayed and (
                children := [
                    child for child in node.children if not isinstance(child, str)
                ]
            ):
                stack.append(enter_level(children, states))
                break
        else:
            ancestor_states -= added_states
            stack.pop()


def _update_cascade(
    cascade: _Cascade, name: str, priority: tuple, value: str | None
) -> None:
    if name not in cascade or cascade[name][0] <= priority:
        cascade[name] = priority, value


def _compile_stylesheets(
    stylesheets: list[Element], viewport: Viewport
) -> tuple[SelectorAutomaton, dict[int, _Cascade]]:
    """Compile stylesheets into a selector automaton and a mapping of its final states to declarations."""
    automaton, rules = SelectorAutomaton(), {}
    for position, (selectors, body, is_layered) in enumerate(
        _iter_rule_blocks(stylesheets, viewport)
    ):
        if declarations := _parse_declarations(body):
            hides_content = any(
                value in ("none", "hidden") for _, value, _ in declarations
            )
            for state, specificity in automaton.add(
                selectors, in_doubt=not hides_content
            ):
                for name, value, is_important in declarations:
                    priority = (
                        is_important,
                        False,
                        is_layered == is_important,
                        specificity,
                        position,
                    )
                    _update_cascade(rules.setdefault(state, {}), name, priority, value)
    return automaton, rules


def _iter_rule_blocks(
    stylesheets: list[Element], viewport: Viewport
) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declarations, is_layered)`` for each block whose enclosing conditions are met."""
    evaluators = {
        "media": viewport.matches,
        "container": viewport.matches,
        "supports": is_supported,
        "layer": lambda _: True,
    }
    for stylesheet in stylesheets:
        stack = [
            ("", viewport.matches(stylesheet.attributes().get("media", "")), False)
        ]
        for text, brace in _UP_TO_BRACE_RE.findall(
            _COMMENT_RE.sub(r"\1", stylesheet.children[0])
        ):
            prelude, is_active, is_layered = stack[-1]
            if brace == "{":
                prelude = text.rpartition(";")[2].strip()
                keyword, condition = (
                    at_rule.groups()
                    if (at_rule := _AT_RULE_RE.match(prelude.lower()))
                    else ("", "")
                )
                is_active = (
                    is_active
                    and keyword in evaluators
                    and evaluators[keyword](condition)
                )
                stack.append((prelude, is_active, is_layered or keyword == "layer"))
            elif len(stack) > 1:
                stack.pop()
                if stack[-1][1]:
                    yield prelude, text, is_layered


def _parse_declarations(text: str) -> list[tuple[str, str | None, bool]]:
    """Return ``(name, normalized, is_important)`` for each property's last valid normal and important declarations."""
    declarations = [
        (name, " ".join(value.split()), bool(flag))
        for name, value, flag in _DECLARATION_RE.findall(text.lower())
    ]
    last_values = {
        (name, is_important): _NORMALIZED_VALUES[name, value]
        for name, value, is_important in declarations
        if (name, value) in _NORMALIZED_VALUES
    }
    return [
        (name, normalized, is_important)
        for (name, is_important), normalized in last_values.items()
    ]

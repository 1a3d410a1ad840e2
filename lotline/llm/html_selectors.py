"""CSS selector matching for all rules in a single top-down traversal of a page.

A page's selectors compile into one automaton, where selectors with a common prefix share states. An element is tested
only against the compound selectors indexed under its traits, and each match transitions from the states reached by its
ancestors, parent or preceding siblings. Cost therefore scales with the number of matches, not rules times elements.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from functools import cached_property
from typing import NamedTuple

from lotline.llm.html_tree import Element

DESCENDANT = " "
CHILD = ">"
NEXT = "+"
LATER = "~"
START_STATE = 0

_NAME_PATTERN = r"(?:[\w-]|\\[0-9a-fA-F]{1,6} ?|\\.)++"
_BRACKETS_PATTERN = r"""\[(?:[^\]\["']++|"[^"]*+"|'[^']*+')*+\]"""
_ARGUMENTS_PATTERN = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_SIMPLE_SELECTOR_RE = re.compile(
    rf"\*|[.#]?{_NAME_PATTERN}|{_BRACKETS_PATTERN}|::?{_NAME_PATTERN}(?:{_ARGUMENTS_PATTERN})?"
)
_SELECTOR_STEP_RE = re.compile(
    rf"\s*+([>+~]?)\s*+((?:{_SIMPLE_SELECTOR_RE.pattern})++)"
)
_SELECTOR_LIST_ITEM_RE = re.compile(
    rf"(?:[^,(\[\\]++|{_BRACKETS_PATTERN}|{_ARGUMENTS_PATTERN}|\\.|[^,])++"
)
_ESCAPE_RE = re.compile(r"\\(?:([0-9a-fA-F]{1,6}) ?|(.))")
_ATTRIBUTE_RE = re.compile(
    rf"""\[\s*+({_NAME_PATTERN})\s*+(?:([~|^$*]?=)\s*+(?:"([^"]*)"|'([^']*)'|({_NAME_PATTERN}))\s*+([is]?)\s*+)?\]"""
)
_NTH_FORMULA_RE = re.compile(r"(?:([+-]?)(\d{0,9})(n))?([+-]?\d{1,9})?")

_ID, _CLASS, _TYPE = 1 << 40, 1 << 20, 1

_ATTRIBUTE_OPERATORS: dict[str, Callable[[str, str], bool]] = {
    "=": str.__eq__,
    "~=": lambda value, word: word in value.split(),
    "|=": lambda value, prefix: f"{value}-".startswith(f"{prefix}-"),
    "^=": lambda value, prefix: prefix != "" and value.startswith(prefix),
    "$=": lambda value, suffix: suffix != "" and value.endswith(suffix),
    "*=": lambda value, substring: substring != "" and substring in value,
}

# Pseudo-classes that expand to other selectors.
_SHORTHANDS = {
    **{f"first-{suffix}": f":nth-{suffix}(1)" for suffix in ("child", "of-type")},
    **{f"last-{suffix}": f":nth-last-{suffix}(1)" for suffix in ("child", "of-type")},
    **{
        f"only-{suffix}": f":first-{suffix}:last-{suffix}"
        for suffix in ("child", "of-type")
    },
    **{state: f"[{state}]" for state in ("checked", "disabled", "open", "required")},
    "any-link": "a[href]",
    "link": "a[href]",
    "root": "html",
}
# Pseudo-classes that require user interaction, and pseudo-elements that allow the legacy single-colon syntax.
_NEVER_MATCHING_PSEUDOS = frozenset(
    "active after before first-letter first-line focus focus-visible focus-within fullscreen hover modal popover-open"
    " target visited".split()
)


class Siblings:
    """The child elements of one parent."""

    def __init__(self, elements: list[Element]):
        self.elements = elements

    def position(self, index: int, of_type: bool, from_end: bool) -> int:
        """Return an element's 1-based position among all siblings, or among those with the same tag."""
        position, total = (
            self._among_tag[index] if of_type else (index + 1, len(self.elements))
        )
        return total - position + 1 if from_end else position

    @cached_property
    def _among_tag(self) -> list[tuple[int, int]]:
        tag_counts, positions = Counter(), []
        for element in self.elements:
            tag_counts[element.tag] += 1
            positions.append(tag_counts[element.tag])
        return [
            (position, tag_counts[element.tag])
            for position, element in zip(positions, self.elements)
        ]


class SelectorSubject:
    """An element prepared for selector matching. ``traits`` holds its lookup keys, such as 'p' or '.menu'."""

    def __init__(self, siblings: Siblings, index: int, attributes: dict[str, str]):
        self.siblings = siblings
        self.index = index
        self.attributes = attributes
        self.traits = {
            "*",
            siblings.elements[index].tag,
            f"#{attributes.get('id', '')}",
            f":{index + 1}",
        }
        self.traits.update(f".{name}" for name in attributes.get("class", "").split())
        self.traits.update(
            trait
            for name, value in attributes.items()
            for trait in (f"[{name}", f"[{name}={value}")
        )


class _CompoundSelector(NamedTuple):
    """Conditions on a single element: the required ``traits`` and any additional predicates in ``tests``."""

    traits: frozenset[str] = frozenset()
    tests: tuple[Callable[[SelectorSubject], bool], ...] = ()
    specificity: int = _CLASS

    def fits(self, subject: SelectorSubject) -> bool:
        return self.traits <= subject.traits and all(
            predicate(subject) for predicate in self.tests
        )


class SelectorAutomaton:
    """A state machine that matches many selectors at once. Add all selectors before the first call to ``advance``."""

    def __init__(self):
        self._compounds: dict[
            tuple[str, bool], tuple[_CompoundSelector, dict[str, dict[int, int]]]
        ] = {}
        self._states = START_STATE

    def add(self, selectors: str, in_doubt: bool) -> list[tuple[int, int]]:
        """Add a selector list and return the final state and specificity of each well-formed selector.

        ``in_doubt`` is the match result to assume for unsupported conditions, such as ``:has``.
        """
        final_states = []
        for selector in map(str.strip, _SELECTOR_LIST_ITEM_RE.findall(selectors)):
            state, specificity, pos = START_STATE, 0, 0
            while step := _SELECTOR_STEP_RE.match(selector, pos):
                if (key := (step[2], in_doubt)) not in self._compounds:
                    self._compounds[key] = _parse_compound_selector(*key), {}
                compound, transitions = self._compounds[key]
                self._states += 1
                state = transitions.setdefault(step[1] or DESCENDANT, {}).setdefault(
                    state, self._states
                )
                specificity = specificity + compound.specificity
                pos = step.end()
            final_states += [(state, specificity)] if 0 < pos == len(selector) else []
        return final_states

    def advance(
        self, subject: SelectorSubject, active_states: Mapping[str, Collection[int]]
    ) -> set[int]:
        """Return the states an element reaches, given the active source states for each combinator."""
        states = set()
        for trait in subject.traits & self._by_trait.keys():
            for compound, transitions in self._by_trait[trait]:
                for combinator, targets in (
                    transitions.items() if compound.fits(subject) else ()
                ):
                    smaller, larger = sorted(
                        (targets, active_states[combinator]), key=len
                    )
                    states.update(
                        targets[state] for state in smaller if state in larger
                    )
        return states

    @cached_property
    def _by_trait(self) -> dict[str, list]:
        """Index each compound selector by its least frequently used trait."""
        trait_counts = Counter(
            trait
            for compound, _ in self._compounds.values()
            for trait in compound.traits
        )
        index = {}
        for entry in self._compounds.values():
            index.setdefault(
                min(entry[0].traits, key=trait_counts.get, default="*"), []
            ).append(entry)
        return index


def _parse_compound_selector(text: str, in_doubt: bool) -> _CompoundSelector:
    traits, tests, specificities = zip(
        *[
            _parse_simple_selector(part, in_doubt)
            for part in _SIMPLE_SELECTOR_RE.findall(text)
        ]
    )
    return _CompoundSelector(
        frozenset().union(*traits),
        tuple(test for group in tests for test in group),
        sum(specificities),
    )


def _parse_simple_selector(text: str, in_doubt: bool) -> _CompoundSelector:
    if text == "*":
        return _CompoundSelector(specificity=0)
    if text[0] == ":":
        name, _, arguments = text[1:].partition("(")
        return _parse_pseudo_class(name.lower(), arguments[:-1].strip(), in_doubt)
    if text[0] == "[":
        return _parse_attribute_selector(text)
    trait = _unescape(text if text[0] in ".#" else text.lower())
    return _CompoundSelector(
        frozenset([trait]), specificity={"#": _ID, ".": _CLASS}.get(text[0], _TYPE)
    )


def _parse_attribute_selector(text: str) -> _CompoundSelector:
    if not (match := _ATTRIBUTE_RE.fullmatch(text)):
        return _constant_selector(False)
    name, operator, *value_groups, flag = match.groups("")
    name, expected, normalize = (
        name.lower(),
        _unescape("".join(value_groups)),
        str.lower if flag == "i" else str,
    )
    if operator in ("", "=") and flag != "i":
        return _CompoundSelector(frozenset([f"[{name}{operator}{expected}"]))
    return _CompoundSelector(
        frozenset([f"[{name}"]),
        (
            lambda subject: _ATTRIBUTE_OPERATORS[operator](
                normalize(subject.attributes[name]), normalize(expected)
            ),
        ),
    )


def _parse_pseudo_class(name: str, arguments: str, in_doubt: bool) -> _CompoundSelector:
    if name in _SHORTHANDS:
        return _parse_compound_selector(_SHORTHANDS[name], in_doubt)._replace(
            specificity=_CLASS
        )
    if name in _NEVER_MATCHING_PSEUDOS or name.startswith((":", "-")):
        return _constant_selector(False)
    if name == "empty":
        return _CompoundSelector(
            tests=(
                lambda subject: not any(
                    subject.siblings.elements[subject.index].children
                ),
            )
        )
    if name in ("is", "where", "not"):
        is_negated = name == "not"
        steps = [
            _SELECTOR_STEP_RE.fullmatch(part.strip())
            for part in _SELECTOR_LIST_ITEM_RE.findall(arguments)
        ]
        fallback = in_doubt != is_negated
        options = [
            (
                _parse_compound_selector(step[2], fallback)
                if step
                else _constant_selector(fallback)
            )
            for step in steps
        ]
        specificity = (
            0
            if name == "where"
            else max((option.specificity for option in options), default=0)
        )
        return _CompoundSelector(
            tests=(
                lambda subject: any(option.fits(subject) for option in options)
                != is_negated,
            ),
            specificity=specificity,
        )
    formula = _NTH_FORMULA_RE.fullmatch(
        {"odd": "2n+1", "even": "2n"}.get(
            text := "".join(arguments.lower().split()), text
        )
    )
    if not (formula and re.fullmatch("nth-(last-)?(child|of-type)", name)):
        return _constant_selector(in_doubt)
    sign, digits, has_step, offset = formula.groups("")
    step, offset = int(sign + (digits or "1")) if has_step else 0, int(offset or 0)
    if name == "nth-child" and not step:
        return _CompoundSelector(frozenset([f":{offset}"]))

    def is_nth(subject: SelectorSubject) -> bool:
        delta = (
            subject.siblings.position(
                subject.index, name.endswith("type"), "last" in name
            )
            - offset
        )
        return delta == 0 or delta * step > 0 and delta % step == 0

    return _CompoundSelector(tests=(is_nth,))


def _constant_selector(result: bool) -> _CompoundSelector:
    return _CompoundSelector(tests=(lambda _: result,))


def _unescape(name: str) -> str:
    return _ESCAPE_RE.sub(
        lambda match: match[2] or chr(min(int(match[1], 16), 0x10FFFF)), name
    )

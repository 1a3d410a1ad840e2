"""Evaluate ``@media`` and ``@supports`` conditions for a desktop browser with a given viewport."""

import operator
import re
from collections.abc import Callable
from typing import NamedTuple

# Media features of a desktop browser with its default settings.
_DESKTOP_MEDIA_FEATURES = {
    "any-hover": "hover",
    "any-pointer": "fine",
    "display-mode": "browser",
    "forced-colors": "none",
    "hover": "hover",
    "pointer": "fine",
    "prefers-color-scheme": "light",
    "prefers-contrast": "no-preference",
    "prefers-reduced-motion": "no-preference",
    "scripting": "enabled",
}
# Conversion factors from CSS length units to pixels.
_PIXELS_PER_UNIT = {
    "": 1,
    "px": 1,
    "em": 16,
    "rem": 16,
    "pt": 96 / 72,
    "in": 96,
    "cm": 96 / 2.54,
    "mm": 96 / 25.4,
}

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
_LENGTH_RE = re.compile(rf"(\d++(?:\.\d*+)?|\.\d++)({'|'.join(_PIXELS_PER_UNIT)})")
_OTHER_VENDOR_PREFIX_RE = re.compile(r"(?<![\w-])-(?:moz|ms|o)-")
_YES, _NO = "\1", "\2"


class Viewport(NamedTuple):
    """The viewport size, in CSS pixels."""

    width: int = 1280
    height: int = 800

    def matches(self, queries: str) -> bool:
        """Return whether a media query list matches this viewport. An empty list always matches."""
        return not queries.strip() or any(
            _evaluate_condition(query, self._has)
            for query in queries.lower().split(",")
        )

    def _has(self, feature: str) -> bool:
        name, colon, value = map(str.strip, feature.partition(":"))
        media_features = _DESKTOP_MEDIA_FEATURES | {
            "orientation": "landscape" if self.width > self.height else "portrait"
        }
        if name in media_features:
            return (
                value == media_features[name]
                if colon
                else media_features[name] not in ("none", "no-preference")
            )
        if colon:
            op = {"min-": ">=", "max-": "<="}.get(name[:4])
            feature = f"{name[4:]}{op}{value}" if op else f"{name}={value}"
        tokens = re.split(r"([<>]=?|=)", feature)
        sizes = [
            self._size(token.strip().removeprefix("device-")) for token in tokens[::2]
        ]
        results = (
            _COMPARISONS[op](*operands)
            for op, *operands in zip(tokens[1::2], sizes, sizes[1:])
        )
        return None not in sizes and all(results)

    def _size(self, text: str) -> float | None:
        length_match = _LENGTH_RE.fullmatch(text)
        return (
            float(length_match[1]) * _PIXELS_PER_UNIT[length_match[2]]
            if length_match
            else self._asdict().get(text)
        )


def is_supported(condition: str) -> bool:
    """Evaluate a feature query, assuming that everything except other browsers' vendor prefixes is supported."""
    return _evaluate_condition(
        condition.lower(), lambda feature: not _OTHER_VENDOR_PREFIX_RE.search(feature)
    )


def _evaluate_condition(condition: str, matches_feature: Callable[[str], bool]) -> bool:
    """Evaluate a condition by replacing each parenthesised group with its truth value, innermost first."""
    stack = [[]]
    for token in re.split(r"([()])", condition):
        if token == "(":
            stack.append([])
        elif token == ")" and len(stack) > 1:
            expr = "".join(stack.pop())
            is_match = (
                _evaluate_boolean_terms(expr)
                if _YES in expr or _NO in expr
                else matches_feature(expr)
            )
            stack[-1].append(f" {_YES if is_match else _NO} ")
        else:
            stack[-1].append(token)
    return len(stack) == 1 and _evaluate_boolean_terms("".join(stack[0]))


def _evaluate_boolean_terms(expr: str) -> bool:
    tokens = expr.split()
    terms = [
        token in (_YES, "all", "screen")
        for token in tokens
        if token not in ("and", "not", "only", "or", "selector")
    ]
    return (any if "or" in tokens or ":" in expr else all)(terms) != ("not" in tokens)

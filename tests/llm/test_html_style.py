"""Test CSS handling on synthetic pages against a brute-force renderer that checks every rule on every element."""

import random
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count

import pytest

from lotline.llm.html_media import Viewport, is_supported
from lotline.llm.html_text import LayoutConfig, render

TAGS = {"div": "block", "section": "block", "span": "inline", "q": "inline"}
VALUES = {
    "display": ["none", "block", "inline", "contents"],
    "visibility": ["hidden", "visible"],
}
CONDITIONS = {
    "": True,
    "@media print": False,
    "@media (min-width:99999px)": False,
    "@supports (display:grid)": True,
}


@dataclass(eq=False)
class Node:
    tag: str
    classes: list[str]
    parent: "Node | None"
    inline: list[tuple] = field(default_factory=list)
    children: list = field(default_factory=list)

    def siblings(self) -> list["Node"]:
        return (
            [child for child in self.parent.children if isinstance(child, Node)]
            if self.parent
            else [self]
        )

    def before(self) -> list["Node"]:
        return self.siblings()[: self.siblings().index(self)]

    def ancestors(self) -> list["Node"]:
        return [self.parent, *self.parent.ancestors()] if self.parent else []


# Components of a compound selector, each with the specificity of a class selector.
QUALIFIERS: dict[str, Callable[[Node], bool]] = {
    ".a": lambda node: "a" in node.classes,
    ".b": lambda node: "b" in node.classes,
    '[class^="c"]': lambda node: node.classes[:1] == ["c"],
    ":not(.a, .c)": lambda node: not {"a", "c"} & set(node.classes),
    ":is(.b, :last-child)": lambda node: "b" in node.classes
    or node is node.siblings()[-1],
    ":nth-child(2)": lambda node: len(node.before()) == 1,
    ":nth-child(odd)": lambda node: len(node.before()) % 2 == 0,
    ":nth-last-child(-n + 2)": lambda node: node in node.siblings()[-2:],
    ":first-of-type": lambda node: node.tag
    not in [sibling.tag for sibling in node.before()],
    ":not(:hover)": lambda node: True,
}
COMBINATORS = {
    " ": Node.ancestors,
    ">": lambda node: node.ancestors()[:1],
    "~": Node.before,
    "+": lambda node: node.before()[-1:],
}


def matches_selector(steps: list[tuple], node: Node) -> bool:
    *prefix, (combinator, tag, qualifiers) = steps
    if tag not in ("*", node.tag) or not all(
        QUALIFIERS[qualifier](node) for qualifier in qualifiers
    ):
        return False
    return not prefix or any(
        matches_selector(prefix, candidate)
        for candidate in COMBINATORS[combinator](node)
    )


def reference_visible_text(
    node: Node | str, rules: list[tuple], is_visible: bool = True
) -> str:
    if isinstance(node, str):
        return node if is_visible else " "
    cascade = [
        ((is_important, 9), name, value) for name, value, is_important in node.inline
    ]
    for position, (condition, steps, (name, value, is_important)) in enumerate(rules):
        if CONDITIONS[condition] and matches_selector(steps, node):
            specificity = sum(len(step[2]) for step in steps), sum(
                step[1] != "*" for step in steps
            )
            cascade.append(((is_important, *specificity, position), name, value))
    style = {"display": TAGS[node.tag]} | {
        name: value for _, name, value in sorted(cascade)
    }
    is_visible = (
        style["visibility"] == "visible" if "visibility" in style else is_visible
    )
    text = "".join(
        reference_visible_text(child, rules, is_visible) for child in node.children
    )
    return {"none": "", "block": f"\n{text}\n"}.get(style["display"], text)


def random_page(rng: random.Random) -> tuple[str, str]:
    """Return a random HTML page and its expected visible text."""

    def generate_declaration() -> tuple:
        name = rng.choice(["display", *VALUES])
        return name, rng.choice(VALUES[name]), rng.random() < 0.15

    def add_children(parent: Node, depth: int) -> None:
        for _ in range(rng.randint(1, 3) if depth else 0):
            node = Node(
                rng.choice(list(TAGS)),
                rng.sample("abc", rng.randint(0, 2)),
                parent,
                [generate_declaration()] * (rng.random() < 0.1),
            )
            node.children.append(f" w{next(word_ids)} ")
            parent.children += [node, f" w{next(word_ids)} "]
            add_children(node, depth - 1)

    def format_declaration(name: str, value: str, is_important: bool) -> str:
        return f"{name}: {value}{' !important' * is_important}"

    def to_html(node: Node | str) -> str:
        if isinstance(node, str):
            return node
        attributes = f"class='{' '.join(node.classes)}' style='{''.join(format_declaration(*decl) for decl in node.inline)}'"
        return f"<{node.tag} {attributes}>{''.join(map(to_html, node.children))}</{node.tag}>"

    def generate_step() -> tuple:
        return (
            rng.choice(list(COMBINATORS)),
            rng.choice(["*", "*", *TAGS]),
            rng.sample(list(QUALIFIERS), rng.choice([0, 1, 1, 2])),
        )

    word_ids = count()
    root = Node("html", [], None)
    stylesheet = ""
    root.children.append(body := Node("body", [], root))
    add_children(body, 3)
    conditions = rng.choices(list(CONDITIONS), [6, 1, 1, 2], k=8)
    rules = [
        (
            condition,
            [generate_step() for _ in range(rng.randint(1, 3))],
            generate_declaration(),
        )
        for condition in conditions
    ]
    for condition, steps, declaration in rules:
        rule = (
            "".join(
                combinator + tag + "".join(qualifiers)
                for combinator, tag, qualifiers in steps
            )[1:]
            + f"{{{format_declaration(*declaration)}}}"
        )
        stylesheet += f"{condition}{{{rule}}}" if condition else rule
    content, body.children = body.children, [*body.children, Node("style", [], body)]
    return f"{''.join(map(to_html, content))}<style>{stylesheet}</style>", "".join(
        reference_visible_text(node, rules) for node in content
    )


def test_random_pages_match_reference_renderer():
    def tokenize_lines(text: str) -> list[list[str]]:
        return [line.split() for line in text.split("\n") if line.split()]

    rng = random.Random(1)
    for _ in range(1500):
        html, expected = random_page(rng)
        assert tokenize_lines(render(html)) == tokenize_lines(expected), html


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        ("", True),
        ("only screen and (min-width: 48em) and (max-width:1280px)", True),
        ("screen and (min-width: 1281px), print", False),
        ("not print", True),
        ("not all and (min-device-width: 640px)", False),
        ("(400px <= width < 1280px)", False),
        ("((width > 9000px) or (orientation: landscape)) and (hover)", True),
        ("(prefers-color-scheme: dark)", False),
        ("(unknown-feature: 1)", False),
        ("((((", False),
    ],
)
def test_media_queries(query, holds):
    assert Viewport().matches(query) == holds


def test_feature_queries():
    assert is_supported(
        "(display: grid) and (width: calc(1px + 2px))"
    ) and is_supported("selector(:has(a))")
    assert not is_supported("not (display: flex)") and not is_supported(
        "(-ms-ime-align: auto)"
    )


def test_viewport_is_configurable():
    stylesheet = "@media (max-width: 600px){b{display:none}} @media (width > 600px){i{display:none}}"
    page = f"<style>{stylesheet}</style><b>wide</b><i>narrow</i>"
    assert (render(page), render(page, LayoutConfig(Viewport(390, 844)))) == (
        "wide",
        "narrow",
    )


@pytest.mark.parametrize(
    ("rule", "unit"),
    [
        (".c{0} p", "<div class=c{0}><p>a</p>x</div>"),
        ("div .c{0}", "<div><p class=c{0}>a</p>x</div>"),
        (".c{0} > .d{0}.e", "<div class=c{0}><p class='e d{0}'>a</p>x"),
        (".c{0} ~ #d{0}", "<i class=c{0}>x</i><b id=d{0}>a</b>"),
        ("p", "<p>a</p>x"),
    ],
)
def test_many_rules_and_elements_render_within_time_limit(rule, unit):
    stylesheet, body = (
        "".join(map(template.format, range(10_000)))
        for template in (rule + "{{display:none}}", unit)
    )
    start_time = time.thread_time()
    text = render(f"<style>{stylesheet}</style>{body}")
    assert (text.count("x"), text.count("a")) == (
        10_000,
        0,
    ) and time.thread_time() - start_time < 10

"""Sequential in-memory reference model for converting features to an OSM graph."""

import math
from collections import defaultdict

from lotline.functions.geometry import KNOWN_KINDS
from tests.support.projection_model import to_degrees
from tests.support.shapes import get_pieces


def quantize_position(position, digits: int) -> tuple[int, int]:
    return tuple(
        int(math.copysign(math.floor(abs(value) * 10**digits + 0.5), value))
        for value in position
    )


def format_tags(tags) -> str:
    return "|".join(f"{key}={value}" for key, value in sorted(dict(tags).items()))


def default_tags(attrs) -> dict:
    return {pair["k"]: (pair["v"] or "").strip() for pair in attrs}


def is_usable(geom) -> bool:
    return bool(geom and geom["kind"] in KNOWN_KINDS and geom["pieces"])


def build_element_trees(geom: dict) -> list[tuple]:
    """Convert a geometry to nested ``(kind, content, fixed tags)`` tuples."""

    def build_way_or_relation(polygons):
        ways = [
            ("inner" if i else "outer", ("way", ring, {}))
            for rings in polygons
            for i, ring in enumerate(rings)
        ]
        return (
            ways[0][1]
            if len(ways) == 1
            else ("relation", ways, {"type": "multipolygon"})
        )

    pieces = get_pieces(geom)
    kinds = [piece["kind"] for piece in geom["pieces"]]
    parts = [
        ("node", rings[0][0], {}) if kind == "Point" else build_way_or_relation([rings])
        for kind, rings in zip(kinds, pieces)
    ]
    if geom["kind"] in ("MultiPoint", "GeometryCollection"):
        return [("relation", [("member", part) for part in parts], {})]
    return [build_way_or_relation(pieces)] if geom["kind"] == "MultiPolygon" else parts


class GraphModel:
    """Reference OSM graph built from ordered ``(key, geom, tags)`` features.

    Exposes ``elements`` by ID, the ``last_id`` allocated, and ``top_level`` element IDs by feature key.
    """

    def __init__(self, features, start_id: int = 0):
        self.elements = {}
        self.last_id = start_id
        self.top_level = defaultdict(list)
        self._by_cell, self._by_position = {}, {}
        for feature_key, geom, tags in features:
            for tree in (
                build_element_trees(to_degrees(geom)) if is_usable(geom) else ()
            ):
                self.top_level[feature_key].append(self._add(tree, feature_key))
                self.elements[self.top_level[feature_key][-1]]["tags"] = tags | tree[2]

    def rows(self) -> list[tuple]:
        """Return the ID, kind, longitude, latitude, member count and tags of each element."""
        return [
            (
                element_id,
                e["kind"],
                *e.get("position", (None, None)),
                len(e["members"]),
                format_tags(e["tags"]),
            )
            for element_id, e in self.elements.items()
        ]

    def tagged(self) -> list[tuple]:
        """Return the kind, member count, west and south bounds, and tags of each tagged element."""

        def get_southwest_corner(element: dict) -> tuple:
            member_corners = (
                get_southwest_corner(self.elements[ref])
                for _, ref, _ in element["members"]
            )
            return element.get("position") or tuple(map(min, zip(*member_corners)))

        return [
            (e["kind"], len(e["members"]), *get_southwest_corner(e), e["tags"])
            for e in self.elements.values()
            if e["tags"]
        ]

    def positions(self, element_id: int) -> list[tuple]:
        """Recursively collect the positions of an element's nodes."""
        element = self.elements[element_id]
        return (
            [element["position"]]
            if "position" in element
            else [p for _, ref, _ in element["members"] for p in self.positions(ref)]
        )

    def counts(self) -> tuple:
        kinds = [element["kind"] for element in self.elements.values()]
        return tuple(map(kinds.count, ("node", "way", "relation")))

    def _add(self, tree: tuple, feature_key) -> int:
        kind, content, tags = tree
        element_id = self.last_id = self.last_id - 1
        element = {"kind": kind, "feature": feature_key, "tags": tags, "members": []}
        if kind == "node":
            element_id = self._by_position.setdefault(
                quantize_position(content, 9), element_id
            )
            element["position"] = tuple(
                value / 10**9 for value in quantize_position(content, 9)
            )
        elif kind == "relation":
            element["members"] = [
                (child[0], self._add(child, feature_key), role)
                for role, child in content
            ]
        else:
            refs = [self._vertex(p, feature_key) for p in content]
            element["members"] = [
                ("node", ref, "")
                for i, ref in enumerate(refs)
                if refs[i - 1 : i] != [ref]
            ]
        self.elements.setdefault(element_id, element)
        return element_id

    def _vertex(self, position, feature_key) -> int:
        cell = quantize_position(position, 7)
        return self._by_cell.get(cell) or self._by_cell.setdefault(
            cell, self._add(("node", position, {}), feature_key)
        )

"""In-memory reference implementations of street naming, polygon assembly and the end-to-end import."""

import re
from collections import Counter, defaultdict
from itertools import groupby

from lotline.functions.rules import EXCLUDED_SOURCES
from lotline.functions.tags import ADDRESS_FIELDS
from tests.support.compare import read_table_rows
from tests.support.layer_model import LayerModel, intersects
from tests.support.planar_model import (
    intersecting_box_pairs,
    merge_edge_chains,
    covers,
    douglas_peucker,
    is_on_boundary,
)
from tests.support.projection_model import (
    degrees_to_mercator,
    to_degrees,
    to_web_mercator,
)
from tests.support.shapes import bounds, polygon, get_rings


def rule_set(data_dir: str, name: str) -> dict[str, dict]:
    rules = defaultdict(dict)
    for row in read_table_rows(data_dir, "tag_rules"):
        if row["rule_set"] == name:
            rules[row["rule_kind"]][row["source_text"]] = row["target_text"]
    return rules


def format_street_name(
    rules, direction: str, name: str, street_type: str, suffix_direction: str = ""
) -> str:
    remaining, normalized = (
        re.sub(
            r"(\S)(\S*)\s*", lambda m: f"{m[1].upper()}{m[2].lower()} ", name
        ).strip(),
        "",
    )
    while remaining:
        prefix = max(
            (text for text in rules["name_fix"] if remaining.startswith(text)),
            key=len,
            default=remaining[0],
        )
        normalized, remaining = (
            normalized + rules["name_fix"].get(prefix, prefix),
            remaining[len(prefix) :],
        )
    words = [
        rules["direction"].get(direction),
        normalized,
        rules["street_type"].get(street_type),
        rules["direction"].get(suffix_direction),
    ]
    return " ".join(filter(None, words))


def assemble_areas(jts, elements: dict) -> dict[tuple, list]:
    """Assemble the polygons of each OSM area. ``elements`` maps ``(kind, id)`` to ``(lon, lat, members, tags)``."""
    node_coords = {
        key[1]: degrees_to_mercator(*e[:2])
        for key, e in elements.items()
        if key[0] == "node" and None not in e[:2]
    }
    ways = {
        key[1]: [ref for ref, _ in groupby(m[1] for m in e[2])]
        for key, e in elements.items()
        if key[0] == "way"
    }
    ways = {
        way_id: refs
        for way_id, refs in ways.items()
        if refs and all(ref in node_coords for ref in refs)
    }
    areas = {}
    for (kind, osm_id), (_, _, members, tags) in elements.items():
        if kind == "relation" and tags.get("type") == "multipolygon":
            parts = [
                ways.get(ref)
                for ref in {
                    ref for member_kind, ref, _ in members if member_kind == "way"
                }
            ]
        else:
            parts = (
                [ways.get(osm_id)]
                if kind == "way" and tags.keys() & {"building", "landuse", "leisure"}
                else []
            )
        if None in parts or set(
            Counter(part[i] for part in parts for i in (0, -1)).values()
        ) != {2}:
            continue
        rings = []
        while parts:
            ring = parts.pop()
            while ring[0] != ring[-1]:
                parts.remove(
                    part := next(
                        part for part in parts if ring[-1] in (part[0], part[-1])
                    )
                )
                ring = ring + (part if part[0] == ring[-1] else part[::-1])[1:]
            rings.append([node_coords[ref] for ref in ring])
        if min(map(len, rings)) >= 4:
            shapes = (
                [jts.shape([[ring]]) for ring in rings] if len(rings) > 1 else [None]
            )
            enclosing = [
                [
                    r
                    for r, other in zip(rings, shapes)
                    if other is not shape and other.covers(shape)
                ]
                for shape in shapes
            ]
            areas[kind, osm_id] = [
                [shell]
                + [
                    ring
                    for ring, outer in zip(rings, enclosing)
                    if shell in outer and len(outer) == len(ancestors) + 1
                ]
                for shell, ancestors in zip(rings, enclosing)
                if len(ancestors) % 2 == 0
            ]
    return areas


def reference_import_rows(
    jts, footprints: list, addresses: list[dict], mapped: list[dict], rules
) -> list[tuple]:
    """Return the rows an import should export: dataset, kind, building, house number, street, postcode, west, south.

    Addresses that pass the filter and have a point are updated in place with their ``dataset`` and the indices of
    the ``mapped`` buildings they intersect.
    """
    raw = LayerModel(jts, dict(enumerate(footprints)))
    simplified = {
        tuple(chain): douglas_peucker(chain, 0.001)
        for chain in merge_edge_chains(raw.edges)
    }
    line_counts = Counter(frozenset(line) for line in simplified.values())
    faces = jts.faces(
        [
            line if line_counts[frozenset(line)] == 1 else chain
            for chain, line in simplified.items()
        ]
    )
    faces = [
        face
        for face, owners in zip(faces, raw.owners_at(list(map(jts.inner_point, faces))))
        if owners
    ]
    cleaned = LayerModel(jts, {i: polygon(*face) for i, face in enumerate(faces)})
    existing = LayerModel(
        jts, {i: row["geom"] for i, row in enumerate(mapped) if row["building"]}
    )
    projected = LayerModel(
        jts, {i: to_web_mercator(geom) for i, geom in cleaned.geoms.items()}
    )
    candidate_pairs = intersecting_box_pairs(projected.boxes, existing.boxes)
    conflicting = {
        i
        for i, j in candidate_pairs
        if intersects(projected.geoms[i], existing.geoms[existing.keys[j]])
    }

    valid_addresses = [
        row
        for row in addresses
        if passes_address_filter(row) and get_rings(row["geom"])
    ]
    face_matches = _find_intersecting(cleaned, [row["geom"] for row in valid_addresses])
    building_matches = _find_intersecting(
        existing, [to_web_mercator(row["geom"]) for row in valid_addresses]
    )
    addresses_by_face = defaultdict(dict)
    for row, matched_faces in zip(valid_addresses, face_matches):
        for face in matched_faces - conflicting:
            addresses_by_face[face].setdefault(
                (*get_rings(row["geom"])[0], *map(row.get, ADDRESS_FIELDS)), row
            )
    attached = {
        face: next(iter(rows.values()))
        for face, rows in addresses_by_face.items()
        if len(rows) == 1
    }
    shared = {
        id(row) for rows in addresses_by_face.values() for row in rows.values()
    } - set(map(id, attached.values()))

    results = {}
    for row, matched_faces, matched_buildings in zip(
        valid_addresses, face_matches, building_matches
    ):
        if matched_faces - conflicting:
            dataset = "shared_addresses" if id(row) in shared else None
        elif any(mapped[i]["housenumber"] for i in matched_buildings):
            dataset = None
        else:
            dataset = (
                "for_existing" if matched_faces or matched_buildings else "empty_lot"
            )
        row.update(dataset=dataset, mapped=matched_buildings)
        results[dataset, *get_rings(row["geom"])[0]] = (
            dataset,
            "node",
            None,
            *get_address_tags(row, rules),
            *_southwest_corner(row["geom"]),
        )
    for i, geom in cleaned.geoms.items():
        dataset = "conflicting_buildings" if i in conflicting else "new_buildings"
        kind = "relation" if len(faces[i]) > 1 else "way"
        results[i] = (
            dataset,
            kind,
            "yes",
            *get_address_tags(attached.get(i, {}), rules),
            *_southwest_corner(geom),
        )
    return [row for row in results.values() if row[0] and any(row[2:6])]


def passes_address_filter(row: dict) -> bool:
    is_complete = None not in (
        row["addrpt_src"],
        row["full_addr"],
        row["addr_numbe"],
        row["st_name"],
    )
    return (
        is_complete
        and row["addrpt_src"] not in EXCLUDED_SOURCES
        and row["full_addr"] != "0"
        and row["addr_unit"] is None
    )


def _find_intersecting(layer: LayerModel, geoms: list[dict]) -> list[set]:
    points = [get_rings(geom)[0][0] for geom in geoms]
    matches = [set() for _ in geoms]
    for i, j in intersecting_box_pairs([(*p, *p) for p in points], layer.boxes):
        shape = layer.geoms[layer.keys[j]]
        if is_on_boundary(shape, points[i]) or covers(shape, points[i]):
            matches[i].add(layer.keys[j])
    return matches


def get_address_tags(row: dict, rules) -> tuple:
    number, fraction, direction, name, street_type, postcode = (
        str(row.get(field) or "").strip() for field in ADDRESS_FIELDS
    )
    street = format_street_name(rules, direction, name, street_type) if name else None
    return f"{number} {fraction}".strip() if number else None, street, postcode or None


def _southwest_corner(geom: dict) -> tuple:
    return bounds(get_rings(to_degrees(geom))[0])[:2]

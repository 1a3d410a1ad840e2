"""In-memory reference model of a footprint layer, using exact noding for edges and JTS for faces and unions."""

from collections import defaultdict
from functools import cache, cached_property

from tests.support.planar_model import (
    intersecting_box_pairs,
    covers,
    exact_noded_edges,
    is_on_boundary,
)
from tests.support.shapes import bounds, polygon, get_rings


class LayerModel:
    def __init__(self, jts, geoms: dict):
        self.jts = jts
        self.geoms = {key: geom for key, geom in geoms.items() if get_rings(geom)}
        self.keys = list(self.geoms)
        self.boxes = [
            bounds(p for ring in get_rings(geom) for p in ring)
            for geom in self.geoms.values()
        ]
        self.region = cache(lambda key: jts.shape(jts.even_odd_region(self.geoms[key])))

    @cached_property
    def edges(self) -> dict:
        return exact_noded_edges(
            (key, get_rings(geom)) for key, geom in self.geoms.items()
        )

    @cached_property
    def faces(self) -> list[tuple[list, set]]:
        """The bounded faces, each paired with the keys of the footprints that cover it."""
        faces = self.jts.faces(self.edges)
        return list(zip(faces, self.owners_at(list(map(self.jts.inner_point, faces)))))

    @cached_property
    def contacts(self) -> dict:
        return self.overlaps(self)

    def covered_faces(self) -> list:
        return [face for face, owners in self.faces if owners]

    def owners_at(self, points) -> list[set]:
        """Return the keys of the geometries covering each point. Points must not lie on a boundary."""
        owners = [set() for _ in points]
        for i, j in intersecting_box_pairs([(*p, *p) for p in points], self.boxes):
            if covers(self.geoms[self.keys[j]], points[i]):
                owners[i].add(self.keys[j])
        return owners

    def union(self) -> list[tuple[list, set]]:
        """Return each polygon of the union with the keys of the footprints that contribute area to it."""
        dissolved = self.jts.unite(self.covered_faces())
        source_keys = defaultdict(set)
        parts = LayerModel(
            self.jts, {i: polygon(*rings) for i, rings in enumerate(dissolved)}
        )
        for (_, owners), part_ids in zip(
            self.faces,
            parts.owners_at([self.jts.inner_point(f) for f, _ in self.faces]),
        ):
            for part_id in part_ids:
                source_keys[part_id] |= owners
        return [(rings, source_keys[i]) for i, rings in enumerate(dissolved)]

    def overlaps(self, other: "LayerModel") -> dict:
        """Return the intersection area of each intersecting pair. In a self-join, each pair appears once."""
        pairs = [
            (self.keys[i], other.keys[j])
            for i, j in intersecting_box_pairs(self.boxes, other.boxes)
        ]
        pairs = [
            (a, b)
            for a, b in pairs
            if (other is not self or a < b)
            and intersects(self.geoms[a], other.geoms[b])
        ]
        return {
            (a, b): self.region(a).intersection(other.region(b)).getArea()
            for a, b in pairs
        }


def intersects(left: dict, right: dict) -> bool:
    """Return whether two geometries intersect.

    They do if their noded boundaries share a vertex, or a ring of one starts inside or on the boundary of the other.
    """
    vertex_owners = defaultdict(set)
    for edge, edge_owners in exact_noded_edges(
        [(0, get_rings(left)), (1, get_rings(right))]
    ).items():
        vertex_owners[edge[0]] |= edge_owners
        vertex_owners[edge[1]] |= edge_owners
    ring_starts_covered = (
        covers(a, ring[0]) or is_on_boundary(a, ring[0])
        for a, b in ((left, right), (right, left))
        for ring in get_rings(b)
    )
    return {0, 1} in vertex_owners.values() or any(ring_starts_covered)

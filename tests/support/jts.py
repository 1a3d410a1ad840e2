"""Wrapper around the JTS Topology Suite bundled with Spark, used as an independent test oracle for geometry."""

import ast
import math
import re
from itertools import pairwise

from tests.support.planar_model import covers, exact_noded_edges
from tests.support.shapes import bounds, get_pieces, get_rings


def ring_area(ring) -> float:
    x0, y0 = ring[0]
    return (
        abs(
            math.fsum(
                (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
                for a, b in pairwise(ring)
            )
        )
        / 2
    )


def line_length(points) -> float:
    return math.fsum(math.dist(a, b) for a, b in pairwise(points))


def describe(rings) -> tuple:
    """Return the hole count, area and bounding box of a polygon."""
    return (
        len(rings) - 1,
        ring_area(rings[0]) - sum(map(ring_area, rings[1:])),
        *bounds(rings[0]),
    )


class Jts:
    def __init__(self, spark):
        package = spark.sparkContext._jvm.org.locationtech.jts
        self._reader = package.io.WKTReader()
        self._writer = package.io.WKTWriter()
        self._polygonizer = package.operation.polygonize.Polygonizer
        self._union = package.operation.overlayng.OverlayNGRobust.union

    def shape(self, polygons):
        """Build a JTS multipolygon from lists of rings."""
        return self._reader.read(
            "MULTIPOLYGON "
            + (_format_wkt_coordinates(polygons) if polygons else "EMPTY")
        )

    def polygons(self, shape) -> list:
        """Extract the polygons of a JTS geometry as lists of rings."""
        text = re.sub(r"(-?[\d.]+) (-?[\d.]+)", r"<\1, \2>", self._writer.write(shape))
        matches = re.findall(r"\(\(<.*?>\)\)", text)
        polygons = [
            ast.literal_eval(match.translate(str.maketrans("()<>", "[]()")))
            for match in matches
        ]
        return [
            [[(float(x), float(y)) for x, y in ring] for ring in rings]
            for rings in polygons
        ]

    def faces(self, noded_lines) -> list:
        polygonizer = self._polygonizer()
        if noded_lines:
            polygonizer.add(
                self._reader.read(
                    "MULTILINESTRING "
                    + _format_wkt_coordinates([list(line) for line in noded_lines])
                )
            )
        return self.polygons(polygonizer.getGeometry())

    def inner_point(self, rings) -> tuple:
        point = self.shape([rings]).getInteriorPoint()
        return point.getX(), point.getY()

    def unite(self, polygons) -> list:
        return self.polygons(self._union(self.shape(polygons))) if polygons else []

    def is_valid(self, geom: dict) -> bool:
        return self.shape(get_pieces(geom)).isValid()

    def even_odd_region(self, geom: dict | None) -> list:
        if self.is_valid(geom):
            return get_pieces(geom)
        faces = self.faces(exact_noded_edges([(0, get_rings(geom))]))
        return self.unite(
            [face for face in faces if covers(geom, self.inner_point(face))]
        )

    def even_depth_region(self, geom: dict) -> list:
        faces = self.faces(exact_noded_edges([(0, get_rings(geom))]))
        shells = [self.shape([face[:1]]) for face in faces]
        return self.unite(
            [
                face
                for face, shell in zip(faces, shells)
                if sum(other.covers(shell) for other in shells) % 2
            ]
        )


def _format_wkt_coordinates(coords) -> str:
    if isinstance(coords, tuple):
        return f"{coords[0]!r} {coords[1]!r}"
    return f"({', '.join(map(_format_wkt_coordinates, coords))})"

"""Schema, constructors, accessors and measurement functions for geometry columns.

A geometry is an array of pieces, a piece is an array of rings, and a ring is an array of vertices. A point
is a single one-vertex ring and a line is a single open ring. A polygon stores its closed exterior ring
first, followed by its holes. Native nested arrays keep coordinates accessible to Catalyst and Parquet.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.columns import bind, record, total

VERTEX_TYPE = "struct<x:double,y:double>"
RING_TYPE = f"array<{VERTEX_TYPE}>"
RINGS_TYPE = f"array<{RING_TYPE}>"
PIECES_TYPE = f"array<struct<kind:string,rings:{RINGS_TYPE}>>"
GEOMETRY_TYPE = f"struct<kind:string,srid:int,pieces:{PIECES_TYPE}>"

POLYGON_KINDS = ["Polygon", "MultiPolygon"]
LINE_KINDS = ["LineString", "MultiLineString"]
COLLECTION_KINDS = ["MultiPoint", "GeometryCollection"]
KNOWN_KINDS = ["Point", *LINE_KINDS, *POLYGON_KINDS, *COLLECTION_KINDS]

BBOX_COLUMNS = ["xmin", "ymin", "xmax", "ymax"]
SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]

# Minimum fraction of the polygon's area that an interior point's scanline interval must represent.
_MIN_CLEARANCE = 1e-6


def vertex(x: Column, y: Column) -> Column:
    """Build a vertex struct; ``x`` is easting or longitude."""
    return record(x=x, y=y)


def single_piece_geometry(kind: str, piece_rings: Column, srid: int | None) -> Column:
    """Build a Point, LineString or Polygon from the given rings."""
    piece = record(kind=F.lit(kind), rings=piece_rings)
    return record(kind=F.lit(kind), srid=F.lit(srid).cast("int"), pieces=F.array(piece))


def point(x: Column, y: Column, srid: int | None) -> Column:
    """Build a Point, or return null if either coordinate is null."""
    return F.when(
        x.isNotNull() & y.isNotNull(),
        single_piece_geometry("Point", F.array(F.array(vertex(x, y))), srid),
    )


def has_geometry(geom: Column) -> Column:
    """Check whether the geometry is non-null and non-empty."""
    return F.coalesce(F.size(geom["pieces"]) > 0, F.lit(False))


def rings(geom: Column) -> Column:
    """Return the rings of all pieces in stored order."""
    return F.flatten(geom["pieces"]["rings"])


def vertices(geom: Column) -> Column:
    """Return all stored vertices, including closing and duplicate vertices."""
    return F.flatten(rings(geom))


def position(geom: Column) -> Column:
    """Return the first vertex (a point's position), or null if there are no vertices."""
    return F.get(F.get(F.get(geom["pieces"], 0)["rings"], 0), 0)


def coordinates(geom: Column) -> dict[str, Column]:
    """Return the ``x`` and ``y`` columns of the first vertex."""
    first_vertex = position(geom)
    return {"x": first_vertex["x"], "y": first_vertex["y"]}


def bounding_box(points: Column) -> dict[str, Column]:
    """Return the bounding box columns for an array of vertices; all are null if the array is empty."""
    xs, ys = points["x"], points["y"]
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def segment_bbox(margin: float = 0.0) -> dict[str, Column]:
    """Return the bounding box of the segment in columns ``x1, y1, x2, y2``, expanded by ``margin``."""
    return {
        "xmin": F.least("x1", "x2") - margin,
        "ymin": F.least("y1", "y2") - margin,
        "xmax": F.greatest("x1", "x2") + margin,
        "ymax": F.greatest("y1", "y2") + margin,
    }


def segments(ring: Column) -> Column:
    """Split a ring into ``(x1, y1, x2, y2)`` segments. A single vertex yields one zero-length segment."""
    size = F.size(ring)
    starts = F.slice(ring, 1, F.greatest(size - 1, F.lit(1)))
    ends = F.slice(ring, F.when(size > 1, 2).otherwise(1), size)
    return F.zip_with(
        starts, ends, lambda a, b: record(x1=a["x"], y1=a["y"], x2=b["x"], y2=b["y"])
    )


def ring_length(ring: Column) -> Column:
    """Compute the planar length of a ring or line."""

    def segment_length(segment: Column) -> Column:
        dx = segment["x2"] - segment["x1"]
        dy = segment["y2"] - segment["y1"]
        return F.sqrt(dx * dx + dy * dy)

    return total(segments(ring), segment_length)


def signed_area(ring: Column) -> Column:
    """Compute a closed ring's signed area with the shoelace formula; counter-clockwise is positive.

    The area is computed relative to the first vertex to avoid precision loss far from the origin.
    """
    vertex_indices = F.sequence(F.lit(1), F.greatest(F.size(ring) - 2, F.lit(1)))
    return (
        total(
            vertex_indices,
            lambda i: (ring[i]["x"] - ring[0]["x"])
            * (F.get(ring, i + 1)["y"] - ring[i - 1]["y"]),
        )
        / 2
    )


def piece_area(piece_rings: Column) -> Column:
    """Compute the area of the exterior ring minus the area of its holes."""
    return total(
        F.transform(
            piece_rings,
            lambda ring, i: F.abs(signed_area(ring)) * F.when(i == 0, 1).otherwise(-1),
        )
    )


def area(geom: Column) -> Column:
    """Compute the total planar area of all polygon pieces."""
    return total(
        geom["pieces"],
        lambda p: F.when(p["kind"] == "Polygon", piece_area(p["rings"])).otherwise(0.0),
    )


def length(geom: Column) -> Column:
    """Compute the total planar length of all lines and rings; for a polygon, the perimeter including holes."""
    return total(rings(geom), ring_length)


def piece_count(geom: Column) -> Column:
    """Return the number of pieces, or null for a null geometry."""
    return F.array_size(geom["pieces"])


def hole_count(geom: Column) -> Column:
    """Return the number of holes across all pieces, or null for a null geometry."""
    return F.array_size(rings(geom)) - piece_count(geom)


def vertex_count(geom: Column) -> Column:
    """Return the number of stored vertices, or null for a null geometry."""
    return F.array_size(vertices(geom))


def normalize_ring_start(ring: Column) -> Column:
    """Rotate a closed ring to start at its minimum vertex, so equal rings have the same representation."""

    def rotate(start: Column) -> Column:
        return F.concat(
            F.slice(ring, start, F.size(ring) - start), F.slice(ring, 1, start)
        )

    return bind(F.array_position(ring, F.array_min(ring)).cast("int"), rotate)


def interior_point(piece_rings: Column) -> Column:
    """Find a representative point inside a valid polygon, away from its boundary.

    Split the polygon into horizontal bands at its vertices and return the midpoint of an interior scanline
    interval in one band. The tallest band almost always has enough clearance. If it contains only a thin
    spike, fall back to searching all bands for the interval with the largest width times band height.
    """

    def find_band_candidate(band: Column) -> Column:
        y = band["middle"]
        edges = F.flatten(F.transform(piece_rings, segments))
        crossing_edges = F.filter(edges, lambda s: (s["y1"] > y) != (s["y2"] > y))
        xs = F.transform(
            crossing_edges,
            lambda s: s["x1"]
            + (y - s["y1"]) / (s["y2"] - s["y1"]) * (s["x2"] - s["x1"]),
        )
        widest_gap = F.array_max(_gaps(xs, every=2))
        return bind(
            widest_gap,
            lambda gap: record(
                room=gap["width"] * band["width"], point=vertex(gap["middle"], y)
            ),
        )

    def search_bands(bands: Column) -> Column:
        def accept_or_fall_back(candidate: Column) -> Column:
            has_clearance = candidate["room"] > _MIN_CLEARANCE * piece_area(piece_rings)
            return F.when(has_clearance, candidate).otherwise(
                F.array_max(F.transform(bands, find_band_candidate))
            )

        return bind(find_band_candidate(F.array_max(bands)), accept_or_fall_back)[
            "point"
        ]

    return bind(_gaps(F.flatten(piece_rings)["y"], every=1), search_bands)


def _gaps(values: Column, every: int) -> Column:
    """Return the ``width`` and ``middle`` of the gaps between consecutive sorted values, with stride ``every``."""

    def compute_gaps(sorted_values: Column) -> Column:
        def build_gap(i: Column) -> Column:
            low = F.get(sorted_values, i)
            high = F.get(sorted_values, i + 1)
            return record(width=high - low, middle=(low + high) / 2)

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(sorted_values) - 2, F.lit(0)), F.lit(every)
            ),
            build_gap,
        )

    return bind(F.sort_array(values), compute_gaps)


def line_as_wkt(line: Column) -> Column:
    """Serialize a line as well-known text (WKT) that round-trips to the same coordinates."""
    coord_strings = F.transform(
        line,
        lambda p: F.concat_ws(
            " ", format_plain_decimal(p["x"]), format_plain_decimal(p["y"])
        ),
    )
    return F.concat(
        F.lit("LINESTRING ("), F.array_join(coord_strings, ", "), F.lit(")")
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal string, without scientific notation."""
    text = number.cast("string")
    fixed_point = F.regexp_replace(
        F.format_string("%.30f", number), r"(\.\d+?)0+$", "$1"
    )
    has_exponent = (number != 0) & ((F.abs(number) < 1e-3) | (F.abs(number) >= 1e7))
    return F.when(has_exponent, fixed_point).otherwise(text)

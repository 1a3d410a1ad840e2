"""Faces: polygonizing planar linework and dissolving polygons."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from lotline.functions import geometry as G
from lotline.functions.columns import compute_once, hash_key, record
from lotline.functions.segments import Segment
from lotline.kernels.arrays import (
    factorize_keys,
    nest,
    sizes_to_offsets,
    sizes_to_parent_indices,
    vertices_to_points,
    unnest,
)
from lotline.kernels.batches import make_batch_udf
from lotline.kernels.contraction import rebatch_by_key
from lotline.kernels.interiors import tallest_band_points
from lotline.kernels.linework import enclosed_faces, united_polygons
from lotline.kernels.loops import next_ccw_rays, split_into_simple_loops
from lotline.operators.noding import (
    edges_to_lines,
    build_edges_by_joins,
    explode_line_segments,
)
from lotline.operators.patches import solve_patches
from lotline.operators.paths import join_fragments, partition_spatially
from lotline.operators.slabs import checkpoint_shapes, shape_count
from lotline.operators.spatial_join import points_in_shapes
from lotline.runtime import checkpoint

PATCH_FACES_SCHEMA = f"rings {G.RINGS_TYPE}, is_island boolean, is_final boolean"

_LOOPS_TYPE = f"array<struct<ring: {G.RING_TYPE}, is_shell: boolean>>"

# Minimum clearance of the tallest band, as a fraction of the face's bounding box. Well above what ``interior_point`` requires.
_MIN_CLEARANCE = 1e-5


def polygonize(
    lines: DataFrame,
    srid: int | None,
    group_cols: Sequence[str] = (),
    left_only: bool = False,
) -> DataFrame:
    """Build every bounded face of distinct, noded lines as a valid Polygon ``geom`` with a ``face`` key.

    Shells are oriented counter-clockwise and holes clockwise. Rings nested inside a face become its holes.
    With ``left_only``, only the faces on the left of the lines are built.
    """
    return _assemble_polygons(
        _build_boundaries(
            join_fragments(_build_half_edges(lines, group_cols, left_only)), group_cols
        ),
        srid,
        group_cols,
    )


def polygonize_patches(
    solved: DataFrame,
    lines: DataFrame | None,
    srid: int | None,
    group_cols: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Polygonize a layer given as the faces and islands of ``solved`` patches, plus any remaining ``lines``.

    A face enclosed by several shapes together can contain other patches, which become its holes.
    """
    is_face = ~F.col("is_island")
    rings = F.col("rings")
    boundaries = solved.filter("NOT is_final").select(
        *group_cols,
        face_columns(srid, group_cols)[0],
        F.when(
            is_face, G.single_piece_geometry("Polygon", F.slice(rings, 1, 1), None)
        ).alias("geom"),
        F.when(is_face, F.slice(rings, 2, F.size(rings)))
        .otherwise(rings)
        .alias("holes"),
        *passthrough_cols,
    )
    if lines is not None:
        line_boundaries = _build_boundaries(
            join_fragments(_build_half_edges(lines, group_cols, left_only=False)),
            group_cols,
        )
        boundaries = boundaries.unionByName(line_boundaries, allowMissingColumns=True)
    final_faces = solved.filter("is_final").select(
        *group_cols, *face_columns(srid, group_cols), *passthrough_cols
    )
    return final_faces.union(
        _assemble_polygons(boundaries, srid, group_cols, passthrough_cols)
    )


def face_columns(srid: int | None, group_cols: Sequence[str] = ()) -> list[Column]:
    """Build the ``face`` key and ``geom`` columns from a row's ``rings``, matching the output of ``polygonize``."""
    first_edge = F.slice(F.get("rings", 0), 1, 2)
    return [
        hash_key(first_edge, *group_cols).alias("face"),
        G.single_piece_geometry("Polygon", F.col("rings"), srid).alias("geom"),
    ]


def polygonize_outlines(
    features: DataFrame, srid: int | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the bounded faces of the planar subdivision formed by the rings of all features."""
    solved, unsolved = solve_patches(
        features.select(*group_cols, "geom"),
        enclosed_faces,
        PATCH_FACES_SCHEMA,
        group_cols,
    )
    lines = (
        None
        if unsolved is None
        else edges_to_lines(build_edges_by_joins(unsolved, group_cols))
    )
    return checkpoint_shapes(polygonize_patches(solved, lines, srid, group_cols))


def match_faces_to_features(
    faces: DataFrame, features: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each ``face`` from ``polygonize_outlines``, as an interior point ``x, y``, to the features that cover it.

    No outline crosses a face, so testing one point per face is sufficient.
    """
    points = to_interior_points(faces.select(*group_cols, "face", "geom"))
    return points_in_shapes(points, features, group_cols, shape_count(faces)).drop(
        "on_outline"
    )


def to_interior_points(polygons: DataFrame) -> DataFrame:
    """Replace ``geom`` with the ``x`` and ``y`` of its ``interior_point``. Only slivers need a per-row search."""
    interior_point_udf = make_batch_udf(
        partial(tallest_band_points, least_room=_MIN_CLEARANCE),
        G.VERTEX_TYPE,
        "inner_points",
    )
    rings = G.rings(F.col("geom"))
    with_points = polygons.select("*", compute_once(_inner=interior_point_udf(rings)))
    return with_points.select(
        "*", F.inline(F.array(F.coalesce("_inner", G.interior_point(rings))))
    ).drop("geom", "_inner")


def merge_adjacent_faces(
    faces: DataFrame, srid: int | None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge faces of one ``polygonize`` result that share an edge. Faces that only touch at points stay separate."""
    segments = explode_line_segments(
        faces.select(*group_cols, F.explode(G.rings(F.col("geom"))).alias("points")),
        with_direction=True,
    )
    # An edge shared by two faces is traversed once in each direction, so it cancels out.
    edges = (
        segments.groupBy(*G.SEGMENT_COLUMNS, *group_cols)
        .agg(F.sum("direction").alias("direction"))
        .filter("direction != 0")
    )
    outline = edges_to_lines(edges).withColumn(
        "points", F.expr("IF(direction > 0, points, reverse(points))")
    )
    return polygonize(outline, srid, group_cols, left_only=True)


def dissolve(
    features: DataFrame, srid: int | None, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Compute the union of all feature interiors, each defined by the even-odd rule.

    Returns the polygons of the union, each with a connected interior and a ``face`` key, and a table
    that maps each key to the attribute columns of the features that contribute area to it.
    """
    attribute_cols = features.drop(*group_cols, "geom").columns
    # The constant keeps the struct from being empty.
    packed = features.select(
        *group_cols,
        "geom",
        F.struct(F.lit(0).alias("_filler"), *attribute_cols).alias("source"),
    )
    schema = DataType.fromDDL(f"rings {G.RINGS_TYPE}").add(
        "sources", ArrayType(packed.schema["source"].dataType)
    )
    solved, unsolved = solve_patches(packed, united_polygons, schema, group_cols)
    solved = solved.select(*group_cols, *face_columns(srid, group_cols), "sources")
    dissolved = solved.drop("sources")
    sources = solved.select(
        *group_cols, F.inline(F.array_distinct("sources")), "face"
    ).drop("_filler")
    if unsolved is not None:
        unsolved = checkpoint_shapes(
            unsolved.select(*group_cols, "source.*", "geom").drop("_filler")
        )
        dissolved, sources = map(
            DataFrame.unionByName,
            (dissolved, sources),
            _dissolve_by_joins(unsolved, srid, group_cols),
        )
    return checkpoint_shapes(dissolved), sources


def _dissolve_by_joins(
    features: DataFrame, srid: int | None, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    faces = checkpoint_shapes(
        polygonize(
            edges_to_lines(build_edges_by_joins(features, group_cols)), srid, group_cols
        )
    )
    face_matches = checkpoint(match_faces_to_features(faces, features, group_cols))
    dissolved = checkpoint_shapes(
        merge_adjacent_faces(
            faces.join(face_matches.select("face").distinct(), "face", "left_semi"),
            srid,
            group_cols,
        )
    )
    return (
        dissolved,
        points_in_shapes(face_matches.drop("face"), dissolved, group_cols)
        .drop("x", "y", "on_outline")
        .distinct(),
    )


def _assemble_polygons(
    boundaries: DataFrame,
    srid: int | None,
    group_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a polygon for each boundary that has a shell."""
    boundaries = checkpoint_shapes(boundaries)
    shells = boundaries.filter("geom IS NOT NULL")
    islands = boundaries.filter("geom IS NULL")

    # A boundary without a shell is the exterior of connected linework, so it is a hole in the narrowest enclosing shell.
    bbox = G.bounding_box(G.vertices(F.col("geom")))
    outlines = shells.select(
        *group_cols, "face", (bbox["xmax"] - bbox["xmin"]).alias("width"), "geom"
    )
    island_points = islands.select(
        *group_cols,
        F.col("face").alias("island"),
        F.inline(F.slice(F.get("holes", 0), 1, 1)),
    )
    enclosed = points_in_shapes(
        island_points, outlines, group_cols, shape_count(boundaries), exact=True
    ).filter("NOT on_outline")
    parents = enclosed.groupBy("island").agg(F.min_by("face", "width").alias("face"))
    island_holes = parents.join(
        islands.select(F.col("face").alias("island"), "holes"), "island"
    )
    island_holes = island_holes.groupBy("face").agg(
        F.flatten(F.collect_list("holes")).alias("adopted")
    )

    holes = F.sort_array(F.coalesce(F.concat("holes", "adopted"), "holes"))
    polygon = G.single_piece_geometry(
        "Polygon", F.concat(G.rings(F.col("geom")), holes), srid
    )
    return shells.join(island_holes, "face", "left").select(
        *group_cols, "face", polygon.alias("geom"), *passthrough_cols
    )


def _build_half_edges(
    lines: DataFrame, group_cols: Sequence[str], left_only: bool
) -> DataFrame:
    """Build both half-edges of each line, and link each to its predecessor along the face on its left."""
    points = F.col("points")
    forward_key = F.col("ahead")
    reverse_key = F.col("back")
    keys = compute_once(
        ahead=hash_key(points[0], points[1], *group_cols),
        back=hash_key(F.element_at(points, -1), F.element_at(points, -2), *group_cols),
    )
    directions = F.array(
        record(points=points, tail=forward_key, twin=reverse_key, wanted=F.lit(True)),
        record(
            points=F.reverse(points),
            tail=reverse_key,
            twin=forward_key,
            wanted=F.lit(not left_only),
        ),
    )
    half_edges = lines.select(*group_cols, "points", keys).select(
        *group_cols, F.inline(directions)
    )
    half_edges = partition_spatially(
        half_edges.selectExpr("*", "points[0].x AS x", "points[0].y AS y")
    )

    fragments = half_edges.sortWithinPartitions("tile", "spot").select(
        *group_cols,
        F.col("twin").alias("head"),
        "tail",
        F.slice(points, 1, F.size(points) - 1).alias("points"),
        points[1].alias("target"),
        F.xxhash64(F.lit(0), *group_cols).alias("plane"),
        "spot",
        "wanted",
    )
    temp_cols = ["target", "plane", "spot", "wanted"]

    def link_half_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "spot"):
            origins = vertices_to_points(pc.list_element(batch["points"], 0))
            node_ids, _ = factorize_keys(batch["plane"].to_numpy(), origins)
            heads = batch["head"].take(
                next_ccw_rays(node_ids, origins, vertices_to_points(batch["target"]))
            )
            yield batch.set_column(len(group_cols), "head", heads).filter(
                batch["wanted"]
            ).drop_columns(temp_cols)

    return fragments.mapInArrow(
        link_half_edges, fragments.drop(*temp_cols).schema.toNullable()
    )


def _split_walks(walks: pa.Array) -> pa.Array:
    vertices, walk_sizes = unnest(walks)
    vertex_indices, loop_sizes, is_shell = split_into_simple_loops(
        vertices_to_points(vertices), walk_sizes
    )
    offsets = sizes_to_offsets(loop_sizes)
    rings = nest(
        vertices.take(
            np.insert(vertex_indices, offsets[1:], vertex_indices[offsets[:-1]])
        ),
        loop_sizes + 1,
    )
    loops_per_walk = np.bincount(
        sizes_to_parent_indices(walk_sizes)[vertex_indices[offsets[:-1]]],
        minlength=len(walk_sizes),
    )
    return nest(
        pa.StructArray.from_arrays([rings, is_shell], ["ring", "is_shell"]),
        loops_per_walk,
    )


def _build_boundaries(walks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split closed walks into simple rings: at most one shell, as ``geom``, and any number of ``holes``."""
    # Walks start at their minimum vertex, where the turn direction gives the orientation of a simple ring.
    first_segment = Segment("points[0].x", "points[0].y", "points[1].x", "points[1].y")
    turn_sql = first_segment.sure_side(
        "element_at(points, -2).x", "element_at(points, -2).y"
    )
    has_repeated_vertex = (
        "size(array_distinct(transform(points, p -> xxhash64(p)))) < size(points) - 1"
    )
    ambiguous_walk = F.expr(
        f"IF(turn = 0 OR {has_repeated_vertex}, slice(points, 2, size(points)), NULL)"
    )
    walks = walks.withColumn("turn", F.expr(turn_sql)).select(
        "*", compute_once(unclear=ambiguous_walk)
    )
    single_loop = F.array(record(ring=F.col("points"), is_shell=F.col("turn") > 0))
    walks = walks.select(
        *group_cols,
        compute_once(
            loops=F.coalesce(
                make_batch_udf(_split_walks, _LOOPS_TYPE)("unclear"), single_loop
            )
        ),
    )

    shell = F.expr("get(filter(loops, loop -> loop.is_shell).ring, 0)")
    holes = F.expr("filter(loops, loop -> NOT loop.is_shell).ring")
    first_edge = F.slice(F.coalesce("shell", F.get("holes", 0)), 1, 2)
    rings = walks.select(*group_cols, compute_once(shell=shell, holes=holes)).filter(
        first_edge.isNotNull()
    )
    outline = F.when(
        F.col("shell").isNotNull(),
        G.single_piece_geometry("Polygon", F.array("shell"), None),
    )
    return rings.select(
        *group_cols,
        hash_key(first_edge, *group_cols).alias("face"),
        outline.alias("geom"),
        "holes",
    )

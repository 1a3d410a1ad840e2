"""Match addresses to streets by distance and by fuzzy name matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions import geometry as G
from lotline.functions.segments import Segment
from lotline.operators.grid import Boxes, box_join

# Distances within this tolerance are treated as equal.
DISTANCE_TIE_TOLERANCE = 1e-6

# Names longer than this have too many deletion variants, and are matched on substrings instead.
_LONG_NAME_THRESHOLD = 48


def nearest_line(
    points: DataFrame, lines: DataFrame, radius: float, on: Sequence[str] = ()
) -> DataFrame:
    """Find the nearest line ``(line_gid, geom)`` within ``radius`` of each point ``(gid, x, y)``, and its ``distance``.

    Only lines with equal ``on`` keys are considered. Ties are broken by the lowest ``line_gid``, so
    segments are deduplicated to their lowest gid before the join.
    """
    rings = lines.select(
        "line_gid", *on, F.explode(G.rings(F.col("geom"))).alias("ring")
    )
    segments = rings.select("line_gid", *on, F.inline(G.segments(F.col("ring"))))
    segments = (
        segments.groupBy(*on, *G.SEGMENT_COLUMNS)
        .agg(F.min("line_gid").alias("line_gid"))
        .withColumns(G.segment_bbox(radius))
    )

    distance = F.expr(Segment().distance_to("x", "y"))
    candidates = box_join(
        Boxes.of_points(points.select("gid", "x", "y", *on)),
        Boxes.checkpoint(segments),
        on,
    )
    within_radius = (
        candidates.filter(distance <= radius)
        .groupBy("gid", "line_gid")
        .agg(F.min(distance).alias("distance"))
    )
    nearest = within_radius.withColumn(
        "least", F.min("distance").over(Window.partitionBy("gid"))
    )
    nearest = nearest.filter(
        F.col("distance") <= F.col("least") + DISTANCE_TIE_TOLERANCE
    )
    return nearest.groupBy("gid").agg(
        F.min("line_gid").alias("line_gid"),
        F.min_by("distance", "line_gid").alias("distance"),
    )


def similar_names(
    names: DataFrame, candidates: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return all ``name`` and ``candidate`` pairs within ``max_edits``, with their Levenshtein distance as ``edits``.

    Both blocking strategies are equi-joins with no false negatives. Similar short names share a variant with at
    most ``max_edits`` characters deleted. A long name split into ``max_edits + 1`` substrings has at least
    one that the edits leave intact, though possibly shifted (Li et al., "Pass-Join", VLDB 2011).
    """
    name = F.col("name")
    candidate = F.col("candidate")
    is_short = F.length(name) <= _LONG_NAME_THRESHOLD
    name_keys = F.when(is_short, _deletion_keys(name, max_edits)).otherwise(
        _substring_keys(name, max_edits, 0)
    )
    length = F.length(candidate)
    empty_keys = F.array().cast("array<bigint>")
    candidate_keys = F.concat(
        F.when(
            length <= _LONG_NAME_THRESHOLD + max_edits,
            _deletion_keys(candidate, max_edits),
        ).otherwise(empty_keys),
        F.when(
            length > _LONG_NAME_THRESHOLD - max_edits,
            _substring_keys(candidate, max_edits, max_edits),
        ).otherwise(empty_keys),
    )
    left = (
        names.select("name")
        .distinct()
        .select("name", F.explode(F.array_distinct(name_keys)).alias("key"))
    )
    right = (
        candidates.select("candidate")
        .distinct()
        .select("candidate", F.explode(F.array_distinct(candidate_keys)).alias("key"))
    )
    pairs = left.join(right.hint("merge"), "key").select("name", "candidate").distinct()
    return pairs.withColumn("edits", F.levenshtein(name, candidate, max_edits)).filter(
        F.col("edits") >= 0
    )


def _deletion_keys(text: Column, max_deletions: int) -> Column:
    """Hash every variant of ``text`` with up to ``max_deletions`` characters deleted."""

    def hash_variants(
        variant: Column, start_pos: Column, remaining_deletions: int
    ) -> Column:
        current_key = F.array(F.xxhash64(variant))
        if not remaining_deletions:
            return current_key

        def hash_with_deletion(pos: Column) -> Column:
            return hash_variants(
                F.overlay(variant, F.lit(""), pos, F.lit(1)),
                pos,
                remaining_deletions - 1,
            )

        child_keys = F.flatten(
            F.transform(F.sequence(start_pos, F.length(variant)), hash_with_deletion)
        )
        return F.when(
            start_pos <= F.length(variant), F.concat(current_key, child_keys)
        ).otherwise(current_key)

    return hash_variants(text, F.lit(1), max_deletions)


def _substring_keys(text: Column, max_edits: int, max_offset: int) -> Column:
    """Hash the substrings of ``text``, varying the total length and substring positions by up to ``max_offset``."""
    num_parts = max_edits + 1
    offsets = F.sequence(F.lit(-max_offset), F.lit(max_offset))

    def build_keys_for_length(length_delta: Column) -> Column:
        length = F.length(text) + length_delta
        width = F.floor(length / num_parts).cast("int")

        def build_keys_for_shift(shift: Column) -> Column:
            return F.array(
                *[
                    F.xxhash64(
                        length, F.lit(i), F.substr(text, i * width + shift + 1, width)
                    )
                    for i in range(num_parts)
                ]
            )

        return F.flatten(F.transform(offsets, build_keys_for_shift))

    return F.flatten(F.transform(offsets, build_keys_for_length))

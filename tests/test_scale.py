"""Tests that force the code paths for large or skewed data on small inputs and check query plans."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotline import runtime
from lotline.functions.geometry import RING_TYPE
from lotline.functions.rules import TagRules
from lotline.functions.tags import address_tags
from lotline.operators.components import connected_components, propagate_labels
from lotline.operators.conflation import Conflation
from lotline.operators.grid import Boxes, box_join
from lotline.operators.numbering import number_rows
from lotline.operators.paths import SPATIAL_KEY, join_fragments, partition_spatially
from lotline.operators.skew import (
    filter_first_equals_last,
    broadcast_if_small,
    lookup,
    first_or_last_per_group,
    with_group_aggregates,
)
from lotline.operators.spatial_join import points_in_shapes, spatial_join
from lotline.operators.streets import similar_names
from lotline.operators.tiles import quadtree_tiles
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.planar_model import groups
from tests.support.shapes import address, box, make_footprints_df, make_df, polygon


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def eager_to_split(spark):
    """Return a session with a 4 KB AQE skew threshold and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def test_connected_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(-5000, 5000), 400)
    edges = [
        *pairwise(nodes[:250]),
        *[(nodes[250], leaf) for leaf in nodes[250:380]],
        *zip(nodes[380::2], nodes[381::2]),
    ]
    labels = dict(
        collect_rows(
            connected_components(
                make_df(spark, "src long, dst long", edges * 2), links_per_task=60
            )
        )
    )
    assert {
        node: {other for other in nodes if labels[other] == labels[node]}
        for node in nodes
    } == groups(nodes, edges)


@pytest.mark.parametrize("links_per_task", [4, 1000])
def test_propagate_labels_follows_directed_edges_through_cycles(spark, links_per_task):
    edges = make_df(
        spark,
        "src long, dst long",
        [(0, 1), (1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (5, 5)],
    )
    seeds = make_df(spark, "node long, label string", [(2, "a"), (5, "b"), (9, "c")])
    expected = [(1, "a"), (2, "a"), (3, "a"), (4, "a"), (4, "b"), (5, "b"), (9, "c")]
    assert_same_rows(propagate_labels(seeds, edges, links_per_task), expected)


def test_join_fragments_across_partitions(spark):
    rng, fragments = random.Random(2), []
    for y, keys in enumerate([[None, *range(1, 40), None], [*range(100, 140), 100]]):
        for x, endpoints in enumerate(pairwise(key and bytes([key]) for key in keys)):
            direction = rng.choice([1, -1])
            fragments.append(
                (*endpoints[::direction], [(x, y), (x + 0.5, y)][::direction])
            )
    df = make_df(
        spark,
        f"head binary, tail binary, points {RING_TYPE}",
        rng.sample(fragments, len(fragments)),
    )
    paths = [
        [p["x"] for p in points]
        for points, _ in collect_rows(join_fragments(df, fragments_per_task=12))
    ]
    expected_xs = [x / 2 for x in range(80)]
    assert sorted(min(path, path[::-1]) for path in paths) == [
        expected_xs,
        [*expected_xs, 0],
    ]


def test_window_over_spatial_key_reuses_range_partitioning(spark):
    points = partition_spatially(
        spark.range(100).selectExpr("id * 1d AS x", "-id * 1d AS y")
    )
    plan = get_final_plan(
        points.withColumn("degree", F.count("*").over(Window.partitionBy(SPATIAL_KEY)))
    )
    assert "rangepartitioning(tile" in plan and "hashpartitioning" not in plan


def test_serial_ids_are_contiguous_across_partitions(eager_to_split):
    df = eager_to_split.range(20_000).selectExpr("(id * 7919) % 20000 AS value")
    numbered_df, total = number_rows(df, ["value"], first=5)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert total == numbered_df.filter("serial_id = value + 5").count() == 20_000
    assert number_rows(df.limit(0), ["value"]).total == 0


def test_skewed_group_is_split_across_partitions(eager_to_split):
    df = eager_to_split.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    totals_df = with_group_aggregates(
        df, ["key"], ["id"], size=F.count("*")
    ).withColumn("task", F.spark_partition_id())
    result = collect_rows(totals_df.select("key", "size", "task"))
    assert Counter(size for _, size, _ in result) == {10_000: 10_000, 1: 20_000}
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in result if key == 0
            ).values()
        )
        < 5_000
    )


def test_aqe_splits_skewed_join_keys_and_grid_cells(eager_to_split):
    df = eager_to_split.range(40_000).selectExpr(
        "xxhash64(id) AS payload", "IF(id % 20 = 0, id, 1) * 1d AS x", "1d AS y"
    )
    assert "skew=true" in get_final_plan(lookup(df, df.groupBy("x").count(), ["x"]))
    assert "skew=true" in get_final_plan(
        points_in_shapes(
            df, make_footprints_df(eager_to_split, polygon(box(0, 0, 2, 2)))
        )
    )


def test_duplicate_geometries_do_not_cause_join_explosion(spark):
    duplicates_df = make_footprints_df(spark, *[polygon(box(0, 0, 9, 9))] * 3000)
    addresses = make_df(
        spark, "raw_addresses", [address(gid, 1, 1) for gid in range(3000)]
    )
    conflation = Conflation.of(
        duplicates_df, addresses, make_df(spark, "mapped_polygons", [])
    )
    assert conflation.hits.count() == 3000
    assert collect_rows(
        conflation.buildings(duplicates_df).groupBy("addresses").count()
    ) == [(3000, 3000)]


def test_checkpoint_with_count_recounts_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(runtime, "OBSERVATION_TIMEOUT_SECONDS", 0)
    assert runtime.checkpoint_with_count(spark.range(10), "id < 3")[1] == 3


def test_broadcast_if_small_respects_max_rows(eager_to_split):
    df = eager_to_split.range(100)
    lookup_df = eager_to_split.range(10)
    assert "BroadcastHashJoin" in get_final_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_final_plan(
        df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_spatial_join_and_tagging_avoid_python_udfs_and_nested_loop_joins(spark):
    shapes = make_footprints_df(spark, polygon(box(0, 0, 2, 2)))
    tagged_df = (
        make_df(spark, "raw_addresses", [address(1, 1, 1)])
        .repartition(2)
        .withColumns(address_tags(TagRules()))
    )
    plan = get_final_plan(spatial_join(tagged_df, shapes, "gid", "gid", "left_semi"))
    assert "SortMergeJoin" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_first_equals_last_only_for_single_row_groups(spark):
    df = make_df(
        spark,
        "building int, gid int, fraction string",
        [(1, 5, "a"), (1, 3, None), (2, 9, None)],
    )
    assert_same_rows(
        first_or_last_per_group(df, ["building"], ["gid"], last=True),
        [(1, 5, "a"), (2, 9, None)],
    )
    assert_same_rows(
        filter_first_equals_last(df, ["building"], ["gid"]), [(2, 9, None)]
    )


def test_similar_names_matches_brute_force_for_any_name_length(spark):
    rng = random.Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", "é", "b"])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    words = [
        "".join(rng.choices("ab東 ", k=size))
        for size in (1, 2, 5, 20, 46, 47, 48, 49, 50, 51, 120)
    ]
    names, candidates = (
        make_df(
            spark, f"{column} string", [(add_typos(word),) for word in words * 12]
        ).distinct()
        for column in ("name", "candidate")
    )
    all_pairs = names.crossJoin(candidates).withColumn(
        "edits", F.levenshtein("name", "candidate")
    )
    assert_same_rows(similar_names(names, candidates), all_pairs.filter("edits <= 2"))


def test_quadtree_tiles_split_until_within_capacity_or_at_minimum_size(spark):
    points = make_df(
        spark,
        "x double, y double",
        [(-0.5, -16.0)] * 4 + [(-40.0, -1.0), (0.0, 0.0), (9e5, 5.0)],
    )
    expected = [(-16, -16, 16, 4), (-64, -32, 32, 1), (0, 0, 1 << 20, 2)]
    assert_same_rows(
        quadtree_tiles(points, capacity=2, largest=1 << 20, smallest=16), expected
    )


def test_box_join_splits_skewed_cell_of_distinct_boxes_with_default_config(spark):
    # One cell holds many thin boxes, each intersecting only itself and its neighbours; a few others lie far away.
    df = spark.range(12_050).selectExpr(
        "id", "IF(id < 12000, 1, id * 999) * 1d AS xmin", "id / 8192 AS ymin"
    )
    boxes = Boxes.checkpoint(
        df.selectExpr("*", "xmin + 10 AS xmax", "ymin + 1 / 8192 AS ymax")
    )
    pairs = collect_rows(
        box_join(boxes, boxes)
        .filter("a.id <= b.id")
        .selectExpr("a.id", "b.id", "spark_partition_id()")
    )
    assert sorted(pair[:2] for pair in pairs) == sorted(
        [(n, n) for n in range(12_050)] + list(pairwise(range(12_000)))
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 3
    )

"""Tests for geometry validation and repair. Each operator runs once on a single DataFrame of all cases."""

import math
import random
from functools import partial

import pyarrow as pa
import pytest

from lotline.functions.validity import doubtful_line, doubtful_polygon
from lotline.kernels.outlines import Outlines
from lotline.operators.repair import (
    flag_invalid,
    make_valid,
    repair_lines,
    repair_polygons,
    count_unrepairable_kinds,
    extract_valid_parts,
)
from lotline.runtime import run_concurrently
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.jts import describe
from tests.support.planar_model import even_odd_area
from tests.support.shapes import (
    box,
    closed_ring,
    make_footprints_df,
    near_degenerate_polygon,
    line,
    multiline,
    multipolygon,
    get_pieces,
    point,
    polygon,
    get_rings,
    turned,
)

BOW_TIE = closed_ring((0, 0), (10, 10), (10, 0), (0, 10))
SQUARE = box(0, 0, 10, 10)
COMB = closed_ring(
    *[(x, y) for n in range(2000) for x, y in ((n, 50), (n + 0.5, 1))],
    (2000, 0),
    (0, 0),
)

VALID = [
    polygon(closed_ring((0, 0), (5, 0), (5, 0), (10, 0), (10, 10))),
    polygon(SQUARE[::-1], closed_ring((0, 5), (5, 3), (5, 7))),
    multipolygon([SQUARE, box(2, 2, 8, 8)], [box(4, 4, 6, 6)]),
    multipolygon([SQUARE], [box(10, 10, 20, 20)]),
    polygon(),
    polygon(COMB),
]

# Invalid geometries, with the expected (hole count, area) of each piece from repair_polygons and make_valid (even-odd).
INVALID = [
    (polygon(BOW_TIE), [(0, 25), (0, 25)], [(0, 25), (0, 25)]),
    (
        polygon(closed_ring((0, 0), (10, 0), (15, 0), (10, 0), (10, 10), (0, 10))),
        [(0, 100)],
        [(0, 100)],
    ),
    (
        polygon(
            closed_ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0), (2, 4), (4, 2))
        ),
        [(1, 94)],
        [(1, 94)],
    ),
    (polygon(closed_ring((0, 0), (5, 5), (9, 9))), [], []),
    (polygon([(1, 1)] * 4), [], []),
    (polygon(SQUARE[:-1] + SQUARE), [(0, 100)], []),
    (polygon(SQUARE, box(20, 0, 22, 2)), [(0, 4), (0, 100)], [(0, 4), (0, 100)]),
    (polygon(SQUARE, box(8, 4, 12, 6)), [(0, 104)], [(0, 4), (0, 96)]),
    (
        polygon(SQUARE, closed_ring((0, 5), (5, 4), (10, 5), (5, 6))),
        [(0, 100)],
        [(0, 45), (0, 45)],
    ),
    (multipolygon([SQUARE], [box(5, 5, 15, 15)]), [(0, 175)], [(0, 175)]),
    (multipolygon([SQUARE], [box(4, 4, 6, 6)]), [(1, 96)], [(0, 100)]),
    (polygon(SQUARE, SQUARE), [(0, 100)], []),
]

# Lines, with the expected vertex count of each piece after splitting.
LINES = [
    (line((0, 0), (1, 1), (1, 1), (2, 2)), [3]),
    (line((0, 0), (1, 1), (3, 0)), [3]),
    (line(*BOW_TIE[:-1]), [2, 2, 4]),
    (multiline([(0, 0), (2, 2)], [(0, 2), (2, 0)]), [2, 2, 2, 2]),
    (multiline([(0, 0), (1, 0)], [(1, 0), (2, 0)]), [2, 2]),
    (line((0, 0), (4, 0), (2, 0)), [2, 2]),
    (line(*SQUARE), [5]),
    (line((3, 3), (3, 3)), []),
]


def random_grid_shapes(count: int) -> list[dict]:
    """Generate random grid geometries whose intersections have integer coordinates, so results compare exactly."""
    rng, step = random.Random(1), 144403552893600

    def random_vertex() -> tuple:
        return rng.randint(0, 4) * step, rng.randint(0, 4) * step

    def random_ring() -> list:
        return (
            closed_ring(*[random_vertex() for _ in range(rng.randint(3, 6))])
            if rng.random() < 0.5
            else box(*random_vertex(), *random_vertex())
        )

    return [
        multipolygon(
            *[
                [random_ring() for _ in range(rng.choice([1, 1, 2, 3]))]
                for _ in range(rng.choice([1, 1, 2]))
            ]
        )
        for _ in range(count)
    ]


def random_rotated_rings(count: int) -> list[dict]:
    """Generate random rotated rings whose spikes, touch points and intersections carry rounding error."""
    rng = random.Random(2)
    rings = [
        closed_ring((20, 30), (50, 40), (0, 0), (50, 50), (20, 20)),
        closed_ring((10, 10), (50, 40), (10, 30), (30, 30), (40, 40)),
    ]
    shapes = [turned(polygon(ring)) for ring in rings]
    while len(shapes) < count:
        ring = closed_ring(
            *[
                (10 * rng.randint(0, 5), 10 * rng.randint(0, 5))
                for _ in range(rng.randint(4, 7))
            ]
        )
        shapes.append(
            turned(polygon(ring), 200 * len(shapes), digits=rng.choice([3, 20]))
        )
    return shapes


GROUPS = {
    "valid": VALID,
    "invalid": [geom for geom, _, _ in INVALID],
    "grid": random_grid_shapes(300),
    "rotated": random_rotated_rings(3000),
}


def applied(spark, operator, geoms) -> list[dict]:
    return (
        operator(make_footprints_df(spark, *geoms)).toArrow().sort_by("gid").to_pylist()
    )


@pytest.fixture(scope="module")
def outcomes(spark):
    """Map each group name to a list of ``(geometry, validity flag, repaired row, even-odd geometry)`` tuples."""
    geoms = [geom for group in GROUPS.values() for geom in group]
    jobs = [
        partial(applied, spark, operator, geoms)
        for operator in (flag_invalid, repair_polygons, make_valid)
    ]
    rows = (
        (geom, validity_row["valid"], repaired_row, even_odd_row["geom"])
        for geom, validity_row, repaired_row, even_odd_row in zip(
            geoms, *run_concurrently(spark, jobs), strict=True
        )
    )
    return {name: [next(rows) for _ in group] for name, group in GROUPS.items()}


def holes_and_areas(geom) -> list[tuple]:
    return sorted(describe(rings)[:2] for rings in get_pieces(geom))


def test_valid_geometries_are_unchanged(outcomes):
    for geom, valid, row, even_odd in outcomes["valid"]:
        assert (valid, row["repaired"], row["geom"], even_odd) == (
            True,
            False,
            geom,
            geom,
        )


@pytest.mark.parametrize("case", range(len(INVALID)))
def test_invalid_geometries_are_flagged_and_repaired(outcomes, case):
    _, valid, row, even_odd = outcomes["invalid"][case]
    assert (valid, row["repaired"]) == (False, True)
    assert (holes_and_areas(row["geom"]), holes_and_areas(even_odd)) == INVALID[case][
        1:
    ]


def test_validation_and_repair_match_jts_on_random_geometries(outcomes, jts):
    for geom, valid, row, even_odd in outcomes["grid"]:
        assert valid == jts.is_valid(geom)
        for result, oracle in (
            ()
            if valid
            else ((row["geom"], jts.even_depth_region), (even_odd, jts.even_odd_region))
        ):
            assert jts.is_valid(result)
            assert_same_rows(
                map(describe, get_pieces(result)), map(describe, oracle(geom))
            )


def test_repaired_rotated_rings_are_valid_and_preserve_even_odd_area(outcomes, jts):
    areas = [
        sum(area for _, area in holes_and_areas(even_odd))
        for *_, even_odd in outcomes["rotated"]
    ]
    assert areas[:2] == pytest.approx([250, 200])
    assert areas == pytest.approx(
        [even_odd_area(*get_pieces(geom)) for geom in GROUPS["rotated"]], abs=1e-5
    )
    for geom, valid, row, even_odd in outcomes["rotated"]:
        assert (
            jts.is_valid(geom),
            jts.is_valid(row["geom"]),
            jts.is_valid(even_odd),
        ) == (valid, True, True)


def test_make_valid_preserves_even_odd_area_of_rotated_multi_ring_geometries(spark):
    rng = random.Random(4)

    def random_ring() -> list:
        return closed_ring(
            *[
                (10 * rng.randint(0, 5), 10 * rng.randint(0, 5))
                for _ in range(rng.randint(3, 5))
            ]
        )

    unrotated = [
        multipolygon(
            *[
                [random_ring() for _ in range(count)]
                for count in rng.choice([[2], [2], [1, 1], [2, 1]])
            ]
        )
        for _ in range(500)
    ]
    rotated = [
        turned(geom, rng.uniform(0, 1e6), angle / 10)
        for geom in unrotated
        for angle in range(20)
    ]
    results = [
        row["geom"]
        for row in applied(spark, make_valid, [near_degenerate_polygon(), *rotated])
    ]
    expected = [
        area for geom in unrotated for area in [even_odd_area(*get_pieces(geom))] * 20
    ]
    areas = [sum(area for _, area in holes_and_areas(geom)) for geom in results]
    assert areas == pytest.approx([4280 / 11, *expected], abs=1e-5)
    assert (
        flag_invalid(make_footprints_df(spark, *results)).filter("NOT valid").count()
        == 0
    )


def test_repair_preserves_partitioning_and_is_lazy(spark, tmp_path):
    make_footprints_df(spark, polygon(BOW_TIE)).write.parquet(str(tmp_path / "shapes"))
    df = spark.read.parquet(str(tmp_path / "shapes"))
    for operator in (flag_invalid, repair_polygons, make_valid, repair_lines):
        plan = operator(df)._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count("FileScan"),
            plan.count("Exchange"),
            plan.count("ExistingRDD"),
        ) == (1, 0, 0)
        assert operator(
            spark.readStream.schema(df.schema).parquet(str(tmp_path / "shapes"))
        ).isStreaming


def test_repair_polygons_is_idempotent(spark, outcomes):
    results = [
        geom
        for group in outcomes.values()
        for _, _, row, even_odd in group
        for geom in (row["geom"], even_odd)
    ]
    assert (
        repair_polygons(make_footprints_df(spark, *results)).filter("repaired").count()
        == 0
    )


def test_repair_lines_splits_at_self_intersections_and_is_idempotent(spark):
    open_rings = [line(*get_rings(geom)[0][:-1]) for geom in GROUPS["rotated"]]
    repaired = [
        row["geom"]
        for row in applied(
            spark, repair_lines, [geom for geom, _ in LINES] + open_rings
        )
    ]
    assert [sorted(map(len, get_rings(geom))) for geom in repaired[: len(LINES)]] == [
        sizes for _, sizes in LINES
    ]
    assert [row["geom"] for row in applied(spark, repair_lines, repaired)] == repaired


def test_trivially_valid_geometries_of_any_size_pass_validity_precheck(spark):
    circle = closed_ring(
        *[
            (math.cos(n * math.tau / 2000), math.sin(n * math.tau / 2000))
            for n in range(2000)
        ]
    )
    trivially_valid = [
        polygon(SQUARE),
        polygon(circle[::-1]),
        line((0, 0), (1, 1)),
        point(1, 1),
        polygon(),
        None,
    ]
    pentagram = closed_ring(*[circle[n * 800 % 2000] for n in range(5)])
    df = make_footprints_df(
        spark, *trivially_valid, polygon(pentagram), line((0, 0), (2, 0), (1, 0))
    )
    assert_same_rows(
        df.filter(f"{doubtful_polygon('geom')} OR {doubtful_line('geom')}").select(
            "gid"
        ),
        [(7,), (8,)],
    )


def test_small_polygons_with_non_touching_rings_pass_validity_precheck(spark):
    horseshoe = closed_ring(
        (0, 0),
        (30, 0),
        (30, 0),
        (30, 30),
        (20, 30),
        (20, 10),
        (10, 10),
        (10, 30),
        (0, 30),
        (0, 9),
    )
    non_touching = [
        polygon(horseshoe),
        polygon(SQUARE, box(1, 1, 2, 2), box(3, 1, 4, 2)),
        VALID[2],
    ]
    needs_check = [
        VALID[1],
        VALID[3],
        *GROUPS["invalid"],
        polygon(SQUARE, [(1, 1)] * 4),
    ]
    df = make_footprints_df(
        spark,
        *non_touching,
        *map(turned, non_touching),
        *needs_check,
        *map(turned, needs_check),
    )
    assert_same_rows(
        df.filter(f"NOT {doubtful_polygon('geom')}").select("gid"),
        [(n,) for n in range(1, 7)],
    )


def test_validity_precheck_matches_jts_for_non_touching_rings(spark, jts):
    rng = random.Random(3)
    rings = [
        box(x - half, -half, x + half, half) for x in (0, 20) for half in (1, 2, 3)
    ] + [box(-9, -9, 29, 9)]
    shapes = []
    for _ in range(300):
        unused_rings = iter(rng.sample(rings, len(rings)))
        pieces = [
            [next(unused_rings) for _ in range(rng.choice([1, 1, 2, 3]))]
            for _ in range(rng.randint(1, 2))
        ]
        shapes.append(turned(multipolygon(*pieces)))
    precheck_df = (
        make_footprints_df(spark, *shapes)
        .orderBy("gid")
        .selectExpr(f"NOT {doubtful_polygon('geom')}")
    )
    assert collect_rows(precheck_df) == [(jts.is_valid(geom),) for geom in shapes]


def test_extract_valid_parts_returns_one_part_per_distinct_piece(spark):
    parts = extract_valid_parts(make_footprints_df(spark, VALID[2], VALID[2])).collect()
    assert len(parts) == len({bytes(row.part) for row in parts}) == 2


@pytest.mark.parametrize(
    "step",
    [
        Outlines.defects,
        Outlines.even_depth_polygons,
        Outlines.even_odd_polygons,
        Outlines.split_lines,
    ],
)
def test_batch_results_match_single_geometry_results(step):
    geoms = [
        *GROUPS["invalid"],
        *VALID[:-1],
        multipolygon([], [[]]),
        *GROUPS["grid"][:30],
    ]
    shapes = pa.array([[piece["rings"] for piece in geom["pieces"]] for geom in geoms])
    individual_results = [
        step(Outlines(shapes[n : n + 1]))[0].as_py() for n in range(len(shapes))
    ]
    assert step(Outlines(shapes)).to_pylist() == individual_results


def test_null_and_point_geometries_pass_through_unchanged(spark):
    df = make_footprints_df(spark, None, point(1, 1))
    assert collect_rows(repair_lines(make_valid(df))) == collect_rows(df)
    assert collect_rows(count_unrepairable_kinds(df)) == [("Point", 1)]
    assert [row.valid for row in flag_invalid(df).collect()] == [None, True]

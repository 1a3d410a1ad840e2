"""Tests for per-source mixing targets and randomized rounding of copy counts."""

from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F

from lotline.llm.frames import uniform
from lotline.llm.mixing import (
    MixConfig,
    mix_sources,
    weights_by_source,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpus import make_documents_df, runs_python, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, checkpointed):
    sizes = {"B": 10, "a": 1000, "é": 400, None: 190}
    docs = make_documents_df(
        spark,
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    plan = plan_mix(docs, MixConfig(round_robin_weights(3, 1, 2), volume=1.5))
    assert_same_rows(
        plan.select("source", "target"),
        [("B", 20.0), ("a", 1200.0), ("é", 800.0), (None, 380.0)],
    )
    assert not any(map(runs_python, [plan, *checkpointed]))


def test_skewed_sources_meet_targets_without_bias_regardless_of_partitioning(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(1 + id % 3 * 20)) AS text",
        "IF(id < 6000, 'hot', 'other') AS source",
    )
    config = MixConfig(
        weights_by_source({"hot": 6, "other": 17}), volume=23 / 30, fan_in=8
    )
    plan, repartitioned_plan = (
        collect_rows(
            plan_mix(df, config)
            .select("doc_id", "source", "size", "copies")
            .orderBy("doc_id")
        )
        for df in (docs, docs.repartition(7))
    )
    assert plan == repartitioned_plan
    for source, rate in (("hot", 0.3), ("other", 1.7)):
        source_rows = [
            (size, copies) for _, name, size, copies in plan if name == source
        ]
        assert (
            abs(sum(size * (copies - rate) for size, copies in source_rows)) <= 41 / 2
        )
        assert {copies for _, copies in source_rows} == {int(rate), int(rate) + 1}
        for doc_size in (1, 21, 41):
            copy_counts = [copies for size, copies in source_rows if size == doc_size]
            assert sum(copy_counts) / len(copy_counts) == pytest.approx(rate, abs=0.04)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, " ", None, None),
        (None, "no id", None, None),
        (4, "said twice", "aa", "web"),
        (4, "said twice", "aa", "web"),
        (5, "long " * 300_000, "aa", "web"),
        (6, "no weight", "aa", "spam"),
        (7, "", "aa", "silent"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    mixed_df = mix_sources(
        docs,
        MixConfig(
            weights_by_source({None: 1, "web": 1, "silent": 1, "spam": -1}),
            volume=9,
            max_copies=3,
        ),
    )
    assert mixed_df.dtypes == docs.dtypes
    actual = Counter(
        collect_rows(mixed_df.select("doc_id", F.length("text"), "copies"))
    )
    assert actual == {
        (None, 5, "copies"): 3,
        (4, 10, "copies"): 6,
        (5, 1_500_000, "copies"): 3,
    }


def test_rejects_invalid_config():
    for kwargs in ({"volume": -1}, {"max_copies": 1.5}, {"fan_in": 1}):
        with pytest.raises(ValueError):
            MixConfig(weights_by_source({}), **kwargs)


def test_pivotal_sampling_tree_matches_sequential_reference(spark):
    config = MixConfig(round_robin_weights(1), volume=1.375, fan_in=3)
    plan = plan_mix(
        make_documents_df(spark, [(n, "w " * (1 + n * 7 % 23)) for n in range(40)]),
        config,
    ).cache()
    keys = plan.select("row_key")
    pairs = keys.crossJoin(keys.toDF("other")).withColumn(
        "draw", uniform(F.lit(config.seed), "row_key", "other")
    )
    draws = {(left, right): draw for left, right, draw in collect_rows(pairs)}
    candidates = collect_rows(
        plan.select(
            F.pmod(F.xxhash64(F.lit(config.seed), "row_key"), 14), "size", "row_key"
        )
    )
    sizes = {key: size for _, size, key in candidates}
    mass = {key: 0.375 * size for key, size in sizes.items()}

    def round_pair(left: bytes, right: bytes) -> bytes:
        """Round one document's mass to zero or its full size, preserving expected mass, and return the other's key."""
        total_mass = mass[left] + mass[right]
        lower = max(total_mass - sizes[right], 0)
        upper = min(total_mass, sizes[left])
        recipient, donor = (
            (left, right)
            if draws[left, right] * (upper - lower) < mass[left] - lower
            else (right, left)
        )
        mass[recipient] = min(total_mass, sizes[recipient])
        mass[donor] = total_mass - mass[recipient]
        return donor if mass[recipient] == sizes[recipient] else recipient

    while len(candidates) > 1:
        keys_by_node = defaultdict(list)
        for node, _, key in sorted(candidates, reverse=True):
            keys_by_node[node].append(key)
        candidates = [
            (node // 3, sizes[key], key)
            for node, node_keys in keys_by_node.items()
            for key in [reduce(round_pair, node_keys)]
        ]
    assert dict(collect_rows(plan.select("row_key", "copies"))) == {
        key: 1 + (2 * mass[key] >= size) for key, size in sizes.items()
    }

"""Tests for jump consistent hashing, slot assignment and shard-partitioned output."""

from collections import Counter

import numpy as np
import pytest

from lotline.llm.arrays import splitmix64_mix
from lotline.llm.sharding import (
    assign_shards,
    jump_hash,
    plan_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import make_documents_df, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows

KEYS = splitmix64_mix(np.arange(40_000, dtype=np.uint64))


def reference_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 2**31 - 1])
def test_vectorized_jump_hash_matches_published_algorithm(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_shard(key, shards) for key in KEYS[:500].tolist()
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert np.bincount(before) == pytest.approx(1000, rel=0.12)
    assert set(after[before != after]) == {40}
    assert (before != after).mean() == pytest.approx(1 / 41, rel=0.1)


def test_slots_are_contiguous_and_deterministic_with_edge_case_rows_and_hot_key(spark):
    rows = [(n, "x", None, "hot" if n % 2 else str(n)) for n in range(400)]
    rows += [
        (None, None, None, None),
        (None, "", None, None),
        (7, "x" * 10**6, None, "hot"),
        rows[7],
        rows[7],
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    columns = ["shard", "slot", "row.source", "row.doc_id", "md5(row.text)"]
    assignments, repartitioned_assignments = (
        collect_rows(assign_shards(df, 5, key="source").selectExpr(*columns))
        for df in (docs, docs.repartition(7))
    )
    assert_same_rows(assignments, repartitioned_assignments)
    sizes = Counter(row[0] for row in assignments)
    assert sizes.total() == len(rows)
    assert {row[:2] for row in assignments} == {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert len({row[0] for row in assignments if row[2] == "hot"}) == 1


def test_resharding_moves_exactly_the_planned_rows(spark, tmp_path):
    docs = make_documents_df(spark, [(n, "x") for n in range(200)])
    write_shards(docs, str(tmp_path / "three"), 3)
    write_shards(spark.read.parquet(str(tmp_path / "three")), str(tmp_path / "four"), 4)
    new_shard_df = spark.read.parquet(str(tmp_path / "four" / "shard=3"))
    assert new_shard_df.count() > 0
    assert_same_rows(new_shard_df, plan_shard_moves(docs, 3, 4).select("row.*"))
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)

"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document by every coordinate-value pair in its signature, and drop those with too few
   shared pairs to reach the collision threshold. Keep the rest only in their rarest posting lists: any
   pair that reaches the threshold must share a list in this prefix (Chaudhuri, Ganti and Kaushik, 2006),
   so long lists need not be merged (Li, Lu and Lu, 2008).
3. Assign each document a leader, the most representative document in its lists. Split each leader's
   group into bounded-size blocks, then count collisions and verify matches within each block. This
   resolves a group of duplicates in linear time.
4. Resolve exactly the lists that still span multiple blocks and components. Most of their members only
   share a long passage and are pruned by an exact bound on their full shingle sets. For the rest, join
   blocks pairwise. Blocks from the same component are never paired.

Tasks return only the edges that merge components, never all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.arrays import Ragged, map_batches
from lotline.llm.frames import (
    as_id,
    as_text,
    null_safe_join,
    pack_rows,
    materialize,
    materialize_with_join_hint,
    unpack_rows,
    uniform,
)
from lotline.llm.minhash import (
    SimilarityConfig,
    merge_similar_texts,
    compute_set_digests,
    build_shingle_sets,
    compute_signatures,
)
from lotline.operators.components import connected_components, relabel
from lotline.operators.skew import with_group_aggregates

BLOCK_SHINGLES = 500_000

# Fixed overhead added to each document's shingle count. Limits the number of short documents per block.
_DOCUMENT_WEIGHT = 400
# Fractions of a block: the sample replicated to every block of its group, and the threshold for a large block component.
_ANCHOR_SHARE = 1 / 16
_LARGE_SHARE = 1 / 16
_BATCH_BYTES = 1 << 19
_DOC_VERSION_KEY = ["doc_id", "text_hash"]
_BLOCK_COMPONENT_KEY = ["block", "component"]


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id),
    ``kept`` (whether the document has that id), ``n_rows`` and ``text_hash``. Word comparison is
    case-insensitive for ASCII only. Null or blank texts have no shingles and never match.

    The ``n_rows`` rows that share an id count as one document, using the text with the most shingles and
    breaking ties by highest ``text_hash``. Rows with a null id cannot form edges, so each is returned as
    kept with no component. ``block_shingles`` bounds the work per task and does not affect the result.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(as_id("doc_id"), as_text("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    sketches_df = materialize(_compute_sketches(texts_df, config))
    best_version = F.max(F.struct("n_shingles", "text_hash", "digest")).alias("version")
    best_versions_df = (
        sketches_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(best_version, F.count("*").alias("n_rows"))
    )
    unique_docs_df = materialize(
        best_versions_df.select("doc_id", "version.*", "n_rows")
    )
    first_doc = F.min(F.struct(*_DOC_VERSION_KEY)).alias("first")
    canonical_df = materialize(
        unique_docs_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )

    members = _assign_leaders(
        _compute_prefixes(
            sketches_df.join(canonical_df.hint("merge"), _DOC_VERSION_KEY, "left_semi"),
            config,
        )
    )
    components_df = _find_components(members, texts_df, config, block_shingles)
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("least"))
    components_df = null_safe_join(
        components_df, min_ids_df.hint("merge"), ["component"]
    ).selectExpr("node", "least AS component")
    canonical_df = relabel(
        canonical_df.selectExpr("digest", "doc_id AS component_id"),
        "component_id",
        components_df,
    )

    null_id_df = sketches_df.filter("doc_id IS NULL").selectExpr(
        "doc_id", "n_shingles", "text_hash", "1L AS n_rows"
    )
    result_df = null_safe_join(
        unique_docs_df, canonical_df.hint("merge"), ["digest"], "left"
    ).unionByName(null_id_df, allowMissingColumns=True)
    result_df = result_df.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return result_df.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "n_rows",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` with ``find_near_duplicates``, keeping one row per component and all rows with a null id.

    If several rows share the kept id and text, keep the one whose other columns sort first as a string.
    """
    components_df = find_near_duplicates(docs, config)
    duplicates_df = materialize_with_join_hint(
        components_df.filter("NOT kept OR n_rows > 1").select(*_DOC_VERSION_KEY, "kept")
    )
    packed_df = pack_rows(
        docs, as_id("doc_id"), F.xxhash64(as_text("text")).alias("text_hash")
    )
    unique_df = unpack_rows(packed_df.join(duplicates_df, "doc_id", "left_anti"))
    if duplicates_df.filter("kept").isEmpty():
        return unique_df
    duplicates_by_id = packed_df.join(
        duplicates_df.filter("kept"), _DOC_VERSION_KEY, "left_semi"
    ).groupBy("doc_id")
    return unique_df.union(
        unpack_rows(
            duplicates_by_id.agg(
                F.min_by("row", F.col("row").cast("string")).alias("row")
            )
        )
    )


def _compute_sketches(texts_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        values = (
            compute_signatures(shingle_sets, config.coordinates).view(np.int64).ravel()
        )
        signatures = pa.ListArray.from_arrays(
            np.arange(batch.num_rows + 1) * config.coordinates, values
        )
        return [
            batch["doc_id"],
            batch["text_hash"],
            shingle_sets.sizes,
            compute_set_digests(shingle_sets),
            signatures,
        ]

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, signature array<long>"
    return map_batches(texts_df, sketch_batch, schema, _BATCH_BYTES)


def _compute_prefixes(sketches_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return documents with enough shared coordinates to match, each with a ``prefix`` of its rarest posting lists.

    ``typical`` is the total length of a document's shared lists, a measure of how representative it is.
    """
    postings_df = sketches_df.select("doc_id", F.posexplode("signature")).selectExpr(
        "doc_id", "xxhash64(pos, col) AS list"
    )
    shared_lists_df = materialize(
        postings_df.groupBy("list").count().filter("count > 1")
    )
    sorted_lists = F.sort_array(F.collect_set(F.struct("count", "list"))).alias("lists")
    slack = F.size("lists") - config.min_collisions
    candidates_df = (
        postings_df.join(shared_lists_df.hint("merge"), "list")
        .groupBy("doc_id")
        .agg(sorted_lists)
        .filter(slack >= 0)
    )
    prefixes_df = candidates_df.select(
        "doc_id",
        F.slice("lists.list", 1, slack + 1).alias("prefix"),
        F.expr("aggregate(lists.count, 0L, (total, count) -> total + count)").alias(
            "typical"
        ),
    )
    weights_df = sketches_df.select(
        *_DOC_VERSION_KEY, (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    ).distinct()
    return materialize(prefixes_df.join(weights_df.hint("merge"), "doc_id"))


def _assign_leaders(candidates_df: DataFrame) -> DataFrame:
    """Add each document's ``leader``: the document with the highest ``typical`` score in any of its prefix lists."""
    postings_df = candidates_df.select(
        "doc_id", "typical", F.explode("prefix").alias("list")
    )
    list_heads_df = postings_df.groupBy("list").agg(
        F.max(F.struct("typical", "doc_id")).alias("head"), F.count("*").alias("count")
    )
    joined_df = null_safe_join(
        postings_df, list_heads_df.filter("count > 1").hint("merge"), ["list"]
    )
    leaders_df = joined_df.groupBy("doc_id").agg(
        F.max("head")["doc_id"].alias("leader")
    )
    return materialize(
        candidates_df.drop("typical").join(leaders_df.hint("merge"), "doc_id")
    )


def _find_components(
    members: DataFrame,
    texts_df: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the ``node`` to ``component`` mapping for members with at least one match."""
    member_texts_df = texts_df.join(
        materialize_with_join_hint(members.select(_DOC_VERSION_KEY)),
        _DOC_VERSION_KEY,
        "left_semi",
    )
    texts_df = materialize(member_texts_df.select("doc_id", "text").distinct())
    members = materialize(_assign_blocks(members, block_shingles))
    first_pass_df = connected_components(
        _find_component_links(
            _build_leader_tiles(members, block_shingles), texts_df, config
        )
    )

    members = relabel(
        members.withColumn("component", F.col("doc_id")), "component", first_pass_df
    )
    unresolved_df = materialize(_find_unresolved_members(members).drop("prefix"))
    if unresolved_df.isEmpty():
        return first_pass_df
    block_components_df = materialize(
        _find_unresolved_members(
            _with_exact_prefixes(
                _aggregate_block_components(unresolved_df, texts_df, config), config
            )
        )
    )
    if block_components_df.isEmpty():
        return first_pass_df
    tiles_df = unresolved_df.join(
        _block_pair_tiles(block_components_df, block_shingles).hint("merge"),
        _BLOCK_COMPONENT_KEY,
    )
    second_pass_df = connected_components(
        _find_component_links(tiles_df, texts_df, config)
    )
    return materialize(
        relabel(first_pass_df, "component", second_pass_df)
        .union(second_pass_df)
        .distinct()
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each leader's group into ``parts`` blocks, based on its ``total`` weight."""
    with_totals_df = with_group_aggregates(
        members, ["leader"], ["doc_id"], total=F.sum("weight")
    )
    with_block_counts_df = with_totals_df.withColumn(
        "parts", F.ceil(F.col("total") / block_shingles)
    )
    return with_block_counts_df.withColumn(
        "block", F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "parts"))
    )


def _build_leader_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build one ``tile`` per block, replicating the leader and a small sample across a group's blocks to connect them."""
    is_anchor = (
        uniform(F.lit("anchor"), "doc_id") * F.col("total")
        < _ANCHOR_SHARE * block_shingles
    )
    leaders_df = members.select(
        F.col("leader").alias("doc_id"), F.col("block").alias("tile")
    )
    anchors_df = members.filter(is_anchor).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    replicated_df = leaders_df.union(
        anchors_df.select("doc_id", F.xxhash64("leader", "part"))
    )
    return (
        replicated_df.union(members.select("doc_id", "block"))
        .distinct()
        .withColumn("component", F.col("doc_id"))
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of posting lists that span multiple components and blocks, keeping only those lists in ``prefix``."""
    postings_df = members.select(
        "doc_id", "weight", *_BLOCK_COMPONENT_KEY, F.explode("prefix").alias("list")
    )
    spanning_lists_df = (
        postings_df.groupBy("list")
        .agg(
            (_has_multiple_values("component") & _has_multiple_values("block")).alias(
                "spans"
            )
        )
        .filter("spans")
    )
    unresolved_df = null_safe_join(
        postings_df, spanning_lists_df.hint("merge"), ["list"], "left_semi"
    )
    return unresolved_df.groupBy("doc_id", "weight", *_BLOCK_COMPONENT_KEY).agg(
        F.collect_list("list").alias("prefix")
    )


def _has_multiple_values(name: str) -> Column:
    return F.min(name) != F.max(name)


def _aggregate_block_components(
    members: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Aggregate members by block and component into the union of their ``shingles`` and minimum set size (``least``)."""

    def aggregate_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        shingle_sets = build_shingle_sets(
            block["text"].combine_chunks(), config.shingle_words
        )
        component_starts = np.unique(block["component"], return_index=True)[1]
        unions, _ = Ragged(
            shingle_sets.values.view(np.int64),
            shingle_sets.offsets[[*component_starts, -1]],
        ).tally()
        return pa.table(
            {
                name: block[name].take(component_starts)
                for name in ("doc_id", *_BLOCK_COMPONENT_KEY)
            }
            | {
                "weight": np.add.reduceat(block["weight"], component_starts),
                "least": np.minimum.reduceat(shingle_sets.sizes, component_starts),
            }
            | {"shingles": pa.ListArray.from_arrays(unions.offsets, unions.values)}
        )

    schema = "doc_id long, block long, component long, weight long, least long, shingles array<long>"
    return materialize(
        members.join(texts_df.hint("merge"), "doc_id")
        .groupBy("block")
        .applyInArrow(aggregate_block, schema)
    )


def _with_exact_prefixes(
    block_components_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add a ``prefix`` to each block component: the shingles that could be the rarest in a cross-component match.

    A shingle qualifies only if it and the more frequent ones can supply the required overlap with the
    smallest document containing it (positional filtering; Xiao, Wang, Lin and Yu, 2008).
    """
    component_columns = ["doc_id", "weight", "least", *_BLOCK_COMPONENT_KEY]
    percent = config.percent
    postings_df = block_components_df.select(
        "doc_id", "least", "component", F.explode("shingles").alias("list")
    )
    aggregates = (
        F.count("*").alias("count"),
        F.min("least").alias("partner"),
        _has_multiple_values("component").alias("spans"),
    )
    shared_lists_df = materialize(
        postings_df.groupBy("list").agg(*aggregates).filter("spans")
    )
    sorted_lists = F.sort_array(
        F.collect_list(F.struct("count", "list", "partner"))
    ).alias("lists")
    ranked_df = (
        postings_df.join(shared_lists_df.hint("merge"), "list")
        .groupBy("doc_id")
        .agg(sorted_lists)
    )
    overlap_predicate = f"100L * (size(lists) - at) >= {percent} * (least + greatest(one.partner - (size(lists) - at), 0))"
    ranked_df = ranked_df.join(
        block_components_df.select(component_columns).hint("merge"), "doc_id"
    )
    return materialize(
        ranked_df.selectExpr(
            *component_columns,
            f"filter(lists, (one, at) -> {overlap_predicate}).list AS prefix",
        )
    )


def _block_pair_tiles(block_components_df: DataFrame, block_shingles: int) -> DataFrame:
    """Pack block components into new blocks, and assign a ``tile`` to each pair of blocks sharing a posting list.

    A large block component gets its own block and is never paired with others from the same component.
    Small ones are packed together by leader.
    """
    is_large = F.col("weight") >= _LARGE_SHARE * block_shingles
    with_leaders_df = _assign_leaders(
        block_components_df.withColumn("typical", F.col("weight"))
    )
    large_df = with_leaders_df.filter(is_large).selectExpr(
        *_BLOCK_COMPONENT_KEY,
        "prefix",
        "component AS core",
        "xxhash64(doc_id, -1) AS pack",
    )
    small_df = _assign_blocks(
        with_leaders_df.filter(~is_large).withColumnRenamed("block", "home"),
        block_shingles,
    )
    packed_df = materialize(
        large_df.union(
            small_df.selectExpr("home", "component", "prefix", "NULL", "block")
        )
    )

    # Pair on distinct ``core`` values before expanding to blocks, to avoid self-joining a huge component.
    postings_df = materialize(
        packed_df.select("core", "pack", F.explode("prefix").alias("list")).distinct()
    ).hint("merge")
    other_postings_df = postings_df.selectExpr(
        "list", "core AS other_core", "pack AS other"
    )
    other_cores_df = other_postings_df.drop("other").distinct().hint("merge")
    partial_pairs_df = null_safe_join(postings_df, other_cores_df, ["list"]).filter(
        "core IS NULL OR core < other_core"
    )
    pairs_df = null_safe_join(
        partial_pairs_df, other_postings_df, ["list", "other_core"]
    ).filter("other_core IS NOT NULL OR pack <= other")
    tile_blocks_df = (
        pairs_df.select("pack", "other")
        .distinct()
        .selectExpr(
            "xxhash64(pack, other) AS tile",
            "explode(array_distinct(array(pack, other))) AS pack",
        )
    )
    return packed_df.join(tile_blocks_df.hint("merge"), "pack").select(
        *_BLOCK_COMPONENT_KEY, "tile"
    )


def _find_component_links(
    tiles_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Run a similarity join within each ``tile`` and return the edges between the components it merges."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = merge_similar_texts(
            tile["text"].combine_chunks(), old_labels, config
        )
        src, first_indices = np.unique(old_labels, return_index=True)
        is_merged = src != new_labels[first_indices]
        return pa.table(
            {"src": src[is_merged], "dst": new_labels[first_indices][is_merged]}
        )

    tile_texts_df = tiles_df.join(texts_df.hint("merge"), "doc_id").select(
        "tile", "component", "text"
    )
    return tile_texts_df.groupBy("tile").applyInArrow(
        find_tile_edges, "src long, dst long"
    )

"""Mix sources to target weights with pivotal sampling (Deville and Tillé, 1998), using only built-in functions.

Each document has an expected copy count of ``target / source_size``. The integer part is always taken.
Fractional parts are rounded pairwise: two documents pool their fractional mass, measured in words, and
it is randomly shifted to one of them until that one has a full copy or the other has none. Each step
preserves the total and each document's expectation. The undecided document carries over to the next step.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.columns import bind, record
from lotline.llm.frames import (
    as_id,
    as_text,
    null_safe_join,
    pack_rows,
    materialize,
    materialize_with_join_hint,
    row_key,
    unpack_rows,
    uniform,
    words,
)
from lotline.operators.numbering import number_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size`` in words.
Weights = Callable[[DataFrame], DataFrame]

_ROW_KEY_COLUMNS = ("doc_id", "source", "text")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_copies`` copies per document."""

    weights: Weights
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        if (
            self.volume < 0
            or self.max_copies < 1
            or self.max_copies % 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "volume must not be negative, max_copies a positive integer, and fan_in at least 2"
            )


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Assign weights by source name. The key None matches the null source."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default)))
        )

    return add_weights


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in code-point order, with null last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = number_rows(
            sources_df, [F.asc_nulls_last("source")], "rank", first=0, save=materialize
        ).rows
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("rank")

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``row_key``, ``size`` in words, ``source_size``,
    the source's ``target``, ``copies`` and ``taken`` words. Each source is within half a document of its
    target, because its last undecided fraction is rounded to the nearest integer.

    Null sources and ids are treated as ordinary values. Documents without words get no copies. Duplicate rows
    are sampled as one larger document and share its copy count. Sources with a null or non-positive weight are
    excluded. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    source = F.col("source").cast("string")
    word_count = F.size(words(as_text("text"))).cast("long")
    doc_sizes_df = materialize(
        docs.select(
            as_id("doc_id"),
            source,
            row_key(*_ROW_KEY_COLUMNS),
            word_count.alias("size"),
        )
    )
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources_df = materialize(config.weights(totals_df))
    targets_df = sources_df.select(
        "source",
        "source_size",
        "source_rows",
        _target_word_count(sources_df, config).alias("target"),
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    plan_df = null_safe_join(
        doc_sizes_df, materialize_with_join_hint(targets_df), ["source"]
    ).withColumn("owed", expected_copies)

    rounded_up_df = _select_rows_to_round_up(
        plan_df, sources_df.agg(F.max("source_rows")).first()[0] or 0, config
    ).withColumn("won", F.lit(1))
    plan_df = plan_df.join(rounded_up_df.hint("merge"), "row_key", "left")
    copies = (F.floor("owed") + F.zeroifnull("won")).cast("int")
    sampled_words = (copies * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "source",
        "row_key",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``. Copies keep the original id."""
    copies_df = (
        plan_mix(docs, config)
        .filter("copies > 0")
        .select("row_key", "copies")
        .distinct()
    )
    sampled_df = pack_rows(docs, row_key(*_ROW_KEY_COLUMNS)).join(
        materialize_with_join_hint(copies_df), "row_key"
    )
    return unpack_rows(
        sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _target_word_count(sources_df: DataFrame, config: MixConfig) -> Column:
    """Compute per-source word targets by water-filling: redistribute any excess until no more sources reach capacity."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * config.max_copies
    scale, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (scale * weight < capacity)
        total_words, capped_words, uncapped_weight, num_uncapped = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when((weight > 0) & ~is_uncapped, capacity).otherwise(0)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return F.least(scale * weight, capacity.cast("double"))
        scale = max(
            scale, (config.volume * total_words - capped_words) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _select_rows_to_round_up(
    plan_df: DataFrame, max_source_rows: int, config: MixConfig
) -> DataFrame:
    """Return the ``row_key`` of each document whose fractional copy count is rounded up.

    Runs a tree reduction per source with about ``fan_in`` candidates per node. Each node resolves all but one,
    which passes to its parent. This spreads hot sources across tasks and shrinks each level ``fan_in`` times.
    """
    fractional_df = plan_df.filter(F.col("owed") % 1 > 0)
    sampling_units_df = fractional_df.groupBy(
        "source", "source_rows", "owed", "row_key"
    ).agg(F.sum("size").alias("size"))
    candidates_df = sampling_units_df.select(
        "source",
        F.pmod(
            F.xxhash64(F.lit(config.seed), "row_key"),
            F.ceil(F.col("source_rows") / config.fan_in),
        ).alias("node"),
        record(
            size=F.col("size"),
            key=F.col("row_key"),
            mass=F.col("owed") % 1 * F.col("size"),
        ).alias("open"),
    )
    selected_dfs, level_width = [], max_source_rows
    while not selected_dfs or level_width > 1:
        # Sort largest first: pairing similar sizes can resolve either document, so a small one can be left for last.
        nodes_df = candidates_df.groupBy("source", "node").agg(
            F.sort_array(F.collect_list("open"), asc=False).alias("field")
        )
        resolved_df = materialize(
            nodes_df.select(
                "source",
                "node",
                _pivotal_sample(F.col("field"), config.seed).alias("result"),
            )
        )
        selected_dfs.append(
            resolved_df.select(F.explode("result.won").alias("row_key"))
        )
        candidates_df = resolved_df.select(
            "source", F.expr(f"node div {config.fan_in}").alias("node"), "result.open"
        )
        level_width = -(-level_width // config.fan_in)
    return reduce(
        DataFrame.union,
        [
            *selected_dfs,
            candidates_df.filter("2 * open.mass >= open.size").select("open.key"),
        ],
    )


def _pivotal_sample(candidates: Column, seed: int) -> Column:
    """Sample an array of ``(size, key, mass)``, returning the selected keys (``won``) and the undecided entry (``open``)."""

    def pivotal_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["open"]
        total_mass = pivot["mass"] + candidate["mass"]
        min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
        max_mass = F.least(total_mass, pivot["size"])
        pivot_gains_mass = (
            min_mass
            + uniform(F.lit(seed), pivot["key"], candidate["key"])
            * (max_mass - min_mass)
            < pivot["mass"]
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            recipient_selected = record(
                open=donor.withField("mass", total_mass - recipient["size"]),
                won=F.array_append(acc["won"], recipient["key"]),
            )
            donor_rejected = record(
                open=recipient.withField("mass", total_mass), won=acc["won"]
            )
            return F.when(
                total_mass >= recipient["size"], recipient_selected
            ).otherwise(donor_rejected)

        return bind(
            F.when(pivot_gains_mass, F.array(pivot, candidate)).otherwise(
                F.array(candidate, pivot)
            ),
            transfer_mass,
        )

    initial_state = record(open=candidates[0], won=F.array().cast("array<binary>"))
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )

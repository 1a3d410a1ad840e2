"""Hard negative mining for retrieval models: find rows with a different label that score almost as high as a positive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import as_id, materialize
from lotline.llm.vectors import quantize
from lotline.llm.vertical_scan import (
    SCORE_BOUND,
    BLOCK_ROWS,
    PROBES_PER_GROUP,
    top_k_in_windows,
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score: easier ones add
    little training signal, and harder ones are likely mislabelled. Each vector component ``x`` is quantized to
    ``floor(scale * x)``. ``block_rows`` bounds task memory and, together with ``group_anchors``, task runtime.
    Neither affects the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: float = 256
    block_rows: int = BLOCK_ROWS
    group_anchors: int = PROBES_PER_GROUP

    def __post_init__(self):
        if min(self.positives, self.negatives, self.block_rows, self.group_anchors) < 1:
            raise ValueError(
                "positives, negatives, block_rows and group_anchors must be at least 1"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets by exact search over a DataFrame of ``vec_id``, ``embedding`` and integer ``label``.

    Rows are ranked by descending inner product with the anchor, with ties broken by smallest id. An anchor's
    positives are the top-ranked other rows with the same label. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows are dropped if the id, label or embedding is null, or any component is null or non-finite. Rows are
    deduplicated by id, keeping the minimum by label and vector. Shorter or empty vectors are zero-padded.
    Anchors without positives, positives with no negatives in their score window, and empty input produce no
    rows. Other columns are only used by ``is_anchor``.
    """
    passthrough_columns = (
        as_id("vec_id"),
        as_id("label"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_df = quantize(
        embeddings.dropna(subset=["vec_id", "label"]),
        config.scale,
        *passthrough_columns,
    )
    min_row = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    vectors_df = materialize(
        valid_df.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")
    )
    anchors_df = vectors_df.filter("is_anchor").withColumnRenamed("vec_id", "probe_id")
    tile_shape = config.block_rows, config.group_anchors

    unbounded_windows_df = anchors_df.selectExpr(
        "probe_id",
        "0L AS window_id",
        f"{-SCORE_BOUND}L AS low",
        f"{SCORE_BOUND}L AS high",
    )
    positives_df = top_k_in_windows(
        vectors_df,
        anchors_df,
        unbounded_windows_df,
        config.positives,
        True,
        *tile_shape,
    )
    score_windows_df = positives_df.selectExpr(
        "probe_id",
        "vec_id AS window_id",
        "score AS positive_score",
        f"bigint(ceil(score * 0.01BD * {config.low_percent:d})) AS low",
        f"bigint(floor(score * 0.01BD * {config.high_percent:d})) AS high",
    )
    negatives_df = top_k_in_windows(
        vectors_df, anchors_df, score_windows_df, config.negatives, False, *tile_shape
    )
    return negatives_df.join(
        score_windows_df.hint("merge"), ["probe_id", "window_id"]
    ).selectExpr(
        "probe_id AS anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )

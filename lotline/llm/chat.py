"""Chat formatting for logs that hold a conversation once per exchange. Built-in functions only.

Such snapshots are prefixes of the finished conversation. Rolling hashes of each conversation's first
turns find them by an anti-join, and only the maximal conversations are rendered. Where their ids are
measured to be few enough for a broadcast, the texts of the snapshots are never shuffled.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotline.functions.columns import record
from lotline.llm.frames import as_id, as_text, materialize, materialize_with_join_hint


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``before_role``, the role, ``before_text``, the text, ``after_text``, ``separator``.

    The defaults give ChatML. A model is to learn the text and ``after_text`` of the ``trained_roles``.
    Where a role or text holds one of the ``reserved`` markers, a space is put after the marker's first
    character, so that it cannot pose as the start or end of a turn.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)


UNKNOWN_ROLE = "unknown"


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with: ``conv_id``, ``n_turns`` and ``n_copies``.

    Conversations are compared by the roles and texts of their turns; turn numbers only give the order.
    Of ``n_copies`` equal conversations, the one with the least id stays.

    Turns without ``conv_id`` belong to no conversation and are left out. Repeated rows count once. A null
    text is empty and a null role is ``UNKNOWN_ROLE``. Turns without a number come last, and turns with
    equal numbers are ordered by role and then by the MD5 digest of their text. Long texts are used whole,
    other columns are ignored, and an empty table gives no rows.
    """
    placed = (
        _clean_turns(turns)
        .drop("text")
        .distinct()
        .withColumn("n_turns", F.row_number().over(_turn_order_window()))
    )
    # Each turn is hashed with its position, so the running XOR depends on the order. Two lanes give 128 bits.
    lanes = [
        F.bit_xor(F.xxhash64(F.lit(lane), "n_turns", "role", "digest")).over(
            _cumulative_turn_window()
        )
        for lane in (1, 2)
    ]
    is_whole = F.lead("n_turns").over(_turn_order_window()).isNull().alias("is_whole")
    prefixes = materialize(
        placed.select(
            "conv_id",
            "n_turns",
            lanes[0].alias("high"),
            lanes[1].alias("low"),
            is_whole,
        )
    )

    key = ["n_turns", "high", "low"]
    wholes = prefixes.filter("is_whole").groupBy(*key)
    different = wholes.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    continued = prefixes.filter("NOT is_whole").select(*key).distinct()
    return different.join(continued.hint("merge"), key, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """The ``maximal_conversations``, each with its rendered ``text`` and its ``trained_spans``.

    A span gives the code points from ``start`` to before ``end``, counted from 0, for a loss mask.
    One conversation becomes one row, and has to fit in it.
    """
    repeats = F.struct("turn", "role", "digest").eqNullSafe(
        F.lag(F.struct("turn", "role", "digest")).over(_turn_order_window())
    )
    kept = _clean_turns(turns).join(
        materialize_with_join_hint(drop_prefix_conversations(turns)), "conv_id"
    )
    kept = kept.withColumn("repeats", repeats).filter("NOT repeats")

    head = F.concat(
        F.lit(template.before_role),
        _escape_template_markers("role", template),
        F.lit(template.before_text),
    )
    body = F.concat(
        _escape_template_markers("text", template), F.lit(template.after_text)
    )
    written = kept.withColumn("body", body).withColumn(
        "piece", F.concat(head, "body", F.lit(template.separator))
    )
    written = written.withColumn(
        "end",
        F.sum(F.length("piece")).over(_cumulative_turn_window())
        - len(template.separator),
    )

    span = record(start=F.col("end") - F.length("body"), end=F.col("end"))
    return written.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("end", "piece")))["piece"]
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("trained_spans"),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role")
    known = turns.select(as_id("conv_id"), as_id("turn"), role, as_text("text")).filter(
        "conv_id IS NOT NULL"
    )
    return known.withColumn("digest", F.unhex(F.md5("text")))


def _turn_order_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "digest"
    )


def _cumulative_turn_window() -> WindowSpec:
    return _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _escape_template_markers(name: str, template: ChatTemplate) -> Column:
    if not template.reserved:
        return F.col(name)
    openings = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in template.reserved
    )
    return F.regexp_replace(name, openings, "$0 ")

"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

Built-in functions only. Texts are read once and never shuffled; the estimates work on a few numbers
per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.frames import (
    WORD_PATTERN,
    as_id,
    as_text,
    null_safe_join,
    pack_rows,
    materialize,
    materialize_with_join_hint,
    row_key,
    unpack_rows,
    words,
)
from lotline.llm.robust import (
    quantize_point,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)

SYMBOL = r"[#*$%&|<>]"
NON_LETTER = r"[^\p{L}\x20\p{M}\x09-\x0D]"
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# The coordinates by which documents are compared, each with the spread that is harmless in any prose.
# A source in which no text ever repeats a line must not lose one that does so once.
FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_non_letters / word_chars)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.2,
}

_ROW_KEY_COLUMNS = ("doc_id", "lang", "source", "text")


@dataclass(frozen=True)
class QualityRules:
    """The limits of the filter.

    ``false_alarm_rate`` is the share of a normal population that would be rejected as outliers.

    A few documents cannot say what is normal. So the estimate of each language and source is shrunk towards
    that of its language, and that towards the one of all documents. An estimate from n different documents
    has the weight ``n**2 / (n**2 + half_trust**2)``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-5
    half_trust: float = 20


def compute_text_statistics(rows: DataFrame, *carried: Column) -> DataFrame:
    """The ``carried`` columns, and the ``STATISTICS`` of ``text``; all are 0 for a null or blank one.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines that have a word, and
    ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words`` counts the words that lie
    in a three-word window that the text holds more than once.
    """
    texts = rows.select(*carried, as_text("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = texts.withColumns({"words": words("text"), "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_non_letters": F.regexp_count("text", F.lit(NON_LETTER)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeats, w -> sequence(w.at, w.at + 2)))))"
        ),
    }
    named = [counts[name].cast("long").alias(name) for name in STATISTICS]
    return _with_repeated_trigrams(split).select(*texts.columns[:-1], *named)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per input row: ``doc_id``, ``row_key``, the ``STATISTICS``, ``base_failed``, ``distance``, ``kept``.

    A text has ``base_failed`` if it is too short or too repetitive; null and blank texts always have.
    The others get their Mahalanobis ``distance`` from the minimum-covariance-determinant estimate of
    their language and source, and are ``kept`` unless it is too large.

    Null is a language, a source and an id like any other. Documents with equal statistics count once in an
    estimate, so a pile of copies cannot become the norm. Repeated rows get the same verdict. Long texts are
    used whole, other columns are ignored, and an empty table gives no rows.
    """
    scopes = F.array(
        _scope_key("lang", "source"), _scope_key("lang"), _scope_key()
    ).alias("scopes")
    rows = materialize(
        compute_text_statistics(
            docs, as_id("doc_id"), row_key(*_ROW_KEY_COLUMNS), scopes
        )
    )
    too_short = F.col("n_words") < max(rules.min_words, 1)
    failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    point = quantize_point(
        *[F.expr(formula) / spread for formula, spread in FEATURE_SCALES.items()]
    )
    rows = rows.withColumns(
        {
            "base_failed": failed,
            "point": F.when(~failed, point),
            "own": F.col("scopes")[0],
        }
    )

    models = _fit_scope_models(rows.filter(~F.col("base_failed")), rules.half_trust)
    distance = squared_distance(len(FEATURE_SCALES))
    is_outlier = distance > chi_square_quantile(
        1 - rules.false_alarm_rate, len(FEATURE_SCALES)
    )
    kept = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return null_safe_join(
        rows, materialize_with_join_hint(models), ["own"], "left"
    ).select(
        "doc_id",
        "row_key",
        *STATISTICS,
        "base_failed",
        F.sqrt(distance).alias("distance"),
        kept.alias("kept"),
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    rejected = materialize_with_join_hint(
        evaluate_quality(docs, rules)
        .filter(~F.col("kept"))
        .select("row_key")
        .distinct()
    )
    return unpack_rows(
        pack_rows(docs, row_key(*_ROW_KEY_COLUMNS)).join(
            rejected, "row_key", "left_anti"
        )
    )


def _scope_key(*names: str) -> Column:
    """A key for the documents that agree in the named columns."""
    return F.xxhash64(
        F.lit(len(names)),
        *[part for name in names for part in (F.isnull(name), F.col(name))],
    )


def _fit_scope_models(rows: DataFrame, half_trust: float) -> DataFrame:
    """For each document's ``own`` scope, the estimates of all its ``scopes`` blended from the broadest inwards."""
    different = materialize(
        rows.select("own", "scopes", "n_words", "word_chars", "point").distinct()
    )
    members = different.select(
        "own", "point", F.posexplode("scopes").alias("breadth", "group")
    )
    parts = materialize(members.groupBy("own", "breadth", "group").count())
    weights = parts.groupBy("group").agg(
        (1 / (1 + F.pow(half_trust / F.sum("count"), 2))).alias("weight")
    )
    models = materialize_with_join_hint(
        null_safe_join(
            fit_mcd(members, len(FEATURE_SCALES)), weights.hint("merge"), ["group"]
        )
    )
    levels = F.sort_array(
        F.collect_list(F.struct("breadth", "weight", "center", "precision")), asc=False
    ).alias("levels")
    blend = """aggregate(levels, levels[0].{0}, (wider, level) ->
        zip_with(wider, level.{0}, (prior, own) -> prior + level.weight * (own - prior))) AS {0}"""
    nested = null_safe_join(parts, models, ["group"]).groupBy("own").agg(levels)
    return nested.selectExpr("own", blend.format("center"), blend.format("precision"))


def _with_repeated_trigrams(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: the three-word windows of ``words`` that occur twice or more, each ``at`` its position.

    Windows are first sorted as longs, with a hash above the position. Only those whose hash recurs
    are then built, sorted and compared as text.
    """
    three = "words[at], words[at + 1], words[at + 2]"
    hashed = f"transform(sequence(0, size(words) - 3), at -> shiftleft(xxhash64({three}), 32) | at)"
    steps = {
        "keys": f"sort_array(if(size(words) < 3, array(), {hashed}))",
        "suspects": """transform(
            filter(keys, (key, i) -> (key ^ get(keys, i - 1)) >> 32 = 0 OR (key ^ get(keys, i + 1)) >> 32 = 0),
            key -> int(key & 2147483647))""",
        "windows": f"sort_array(transform(suspects, at -> struct(concat_ws(' ', {three}) AS text, at AS at)))",
        "repeats": "filter(windows, (w, i) -> w.text = get(windows, i - 1).text OR w.text = get(windows, i + 1).text)",
    }
    for name, step in steps.items():
        rows = rows.withColumn(name, F.expr(step))
    return rows

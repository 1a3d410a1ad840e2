"""Minimum-covariance-determinant estimates for many groups at once. Built-in functions only.

The estimate is the mean and covariance of the half of a group's points whose covariance has the least
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from fixed starts.
The identity is added to every covariance, much as by Boudt, Rousseeuw, Vanduffel and Verdonck (2020),
since a coordinate may be constant in most of a group. So scale each coordinate to make 1 the smallest
spread that is worth telling apart.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.frames import null_safe_join, materialize, materialize_with_join_hint

SUPPORT_FRACTION = 0.5
REWEIGHTING_QUANTILE = 0.975

_TOLERANCE = 0.01
_BINS_PER_LOG_UNIT = 128
_GRID = 64


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the power series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    terms = range(int(2 * half) + 50)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The inverse of ``chi_square_cdf``."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < probability
            else (low, middle)
        )
    return high


def quantize_point(*coordinates: Column) -> Column:
    """A point on a fine binary grid. There, sums are exact in any order, and a median needs few counters."""
    return F.array(*[F.rint(coordinate * _GRID) / _GRID for coordinate in coordinates])


def squared_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of ``point`` from ``center`` under ``precision``."""
    terms = [
        f"{1 if i == j else 2} * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        f" * precision[{i * dimensions + j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    return F.expr(f"abs({' + '.join(terms)})")


def fit_mcd(points: DataFrame, dimensions: int) -> DataFrame:
    """For each ``group`` of points ``as_point``, its ``center`` and its inverse covariance ``precision``, row by row.

    All points take part in every step, and each step is one pre-aggregated pass, however large a group
    is. Steps go on until no group's determinant falls any more. A last one takes back all points that
    are not outliers, which makes the estimate more efficient.
    """
    points = materialize(points.select("group", "point"))
    models = materialize_with_join_hint(_starts(points, dimensions))
    while not models.filter(F.col("gain") > _TOLERANCE).isEmpty():
        models = materialize_with_join_hint(
            _run_concentration_step(points, models, dimensions)
        )

    best = F.min_by(
        F.struct("center", "precision"), F.struct("log_det", "start")
    ).alias("best")
    raw = materialize_with_join_hint(
        models.groupBy("group").agg(best).select("group", "best.*")
    )
    near = squared_distance(dimensions) <= chi_square_quantile(
        REWEIGHTING_QUANTILE, dimensions
    )
    sums = (
        null_safe_join(points, raw, ["group"])
        .filter(near)
        .groupBy("group")
        .agg(*_moment_sums(dimensions))
    )
    return _estimate_parameters(sums, dimensions, REWEIGHTING_QUANTILE).select(
        "group", "center", "precision"
    )


def _starts(points: DataFrame, dimensions: int) -> DataFrame:
    """Two first guesses per group: a ball around the median of each coordinate, and the classical estimate."""
    medians = F.array(*[F.median(F.col("point")[i]) for i in range(dimensions)]).alias(
        "medians"
    )
    classical = _estimate_parameters(
        points.groupBy("group").agg(medians, *_moment_sums(dimensions)), dimensions, 1.0
    )
    ball = F.lit(
        [float(i == j) for i, j in product(range(dimensions), repeat=2)]
    ).alias("precision")
    guesses = F.array(
        F.struct(F.col("medians").alias("center"), ball),
        F.struct("center", "precision"),
    )
    starts = classical.select("group", F.posexplode(guesses).alias("start", "guess"))
    return starts.select(
        "group",
        "start",
        "guess.*",
        F.lit(math.inf).alias("log_det"),
        F.lit(math.inf).alias("gain"),
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, dimensions: int
) -> DataFrame:
    """Estimate each model anew from the half of its group that is nearest to it.

    Points are summed in thin rings of distance, so no group is sorted. The ring in which the half ends
    counts in part. ``log_det`` is the least so far, and ``gain`` is how much this step lowered it.
    """
    model = ["group", "start", "previous"]
    ring = F.floor(F.log1p(squared_distance(dimensions)) * _BINS_PER_LOG_UNIT).alias(
        "ring"
    )
    scored = null_safe_join(
        points, models.withColumnRenamed("log_det", "previous"), ["group"]
    )
    rings = scored.groupBy(*model, ring).agg(*_moment_sums(dimensions))

    whole = Window.partitionBy(*model)
    wanted = F.floor(F.sum("n").over(whole) * SUPPORT_FRACTION) + 1
    nearer = F.sum("n").over(whole.orderBy("ring")) - F.col("n")
    shares = rings.withColumn(
        "share", F.least((wanted - nearer) / F.col("n"), F.lit(1.0))
    ).filter("share > 0")
    sums = shares.groupBy(*model).agg(
        *[
            F.expr(f"sum(share * {name}) AS {name}")
            for name in _moment_expressions(dimensions)
        ]
    )
    return _estimate_parameters(sums, dimensions, SUPPORT_FRACTION).selectExpr(
        "group",
        "start",
        "center",
        "precision",
        "least(previous, log_det) AS log_det",
        "previous - log_det AS gain",
    )


def _moment_expressions(dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    firsts = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return (
        {"n": "1D"}
        | firsts
        | {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    )


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(dimensions).items()
    ]


def _estimate_parameters(
    sums: DataFrame, dimensions: int, central_share: float
) -> DataFrame:
    """Add ``center``, ``precision`` and ``log_det`` to the moments of the central share of a group.

    The covariance is widened to what the whole of a normal distribution would have. Sweeping it on each
    diagonal entry in turn leaves its negated inverse, and the pivots multiply to its determinant.
    """
    widening = 1.0
    if central_share < 1:
        widening = central_share / chi_square_cdf(
            chi_square_quantile(central_share, dimensions), dimensions + 2
        )
    covariance = ", ".join(
        f"{widening}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
        for i, j in product(range(dimensions), repeat=2)
    )
    row = f"int(at div {dimensions})"
    column = f"at % {dimensions}"
    pivot = f"state.matrix[k * {dimensions + 1}]"
    swept = f"""
        aggregate(
            sequence(0, {dimensions - 1}),
            named_struct('matrix', array({covariance}), 'log_det', 0D),
            (state, k) -> named_struct(
                'matrix', transform(state.matrix, (entry, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN entry / {pivot}
                    ELSE entry - state.matrix[{row} * {dimensions} + k] * state.matrix[k * {dimensions} + {column}]
                        / {pivot}
                END),
                'log_det', state.log_det + ln({pivot})))"""
    return sums.withColumn("swept", F.expr(swept)).withColumns(
        {
            "center": F.array(*[F.expr(f"sum_{i} / n") for i in range(dimensions)]),
            "precision": F.expr("transform(swept.matrix, entry -> -entry)"),
            "log_det": F.col("swept.log_det"),
        }
    )

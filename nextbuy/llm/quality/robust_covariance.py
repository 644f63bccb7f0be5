"""Per-group minimum covariance determinant (MCD) estimation using only built-in Spark functions.

A group's estimate is the mean and covariance of the fixed-size subset of its rows whose covariance has the
smallest determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999),
starting from the coordinate-wise median: select the rows nearest to the current estimate, then refit.

Each step is one aggregation over all rows. Instead of sorting a group by distance, it sums the moments per
narrow distance bucket and selects the nearest buckets, weighting the last one fractionally. Sums are aggregated
map-side, so groups can be of any size; estimates stay in a DataFrame, so there can be any number of groups.

Text statistics are often constant over most of a group, which would make the covariance singular.
A floor is therefore added to each variance, as in the regularised estimator of Boudt et al. (2020).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.operators.skew import lookup_join
from nextbuy.sources.workspace import materialize, materialize_with_cleanup

_MAX_STEPS = 30
_LOG_DETERMINANT_TOLERANCE = 0.05
_BANDS_PER_DOUBLING = 16
_MEDIAN_STEPS_PER_FLOOR = 8


def robust_estimates(
    df: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Estimate the ``centre`` and Cholesky ``factor`` per ``group`` from a materialized DataFrame of vectors ``x``.

    ``std_floors`` holds the minimum standard deviation of each feature. ``support_fraction`` is the fraction of
    a group used for the estimate; the rest may be arbitrary outliers. ``factor`` is the lower triangle in
    row-major order.
    """
    n_features = len(std_floors)

    def run_concentration_steps() -> DataFrame:
        estimates = materialize(_initialise_from_medians(df, std_floors), "estimates")
        for _ in range(_MAX_STEPS):
            unconverged_df = lookup_join(
                df, estimates.filter("NOT settled"), ["group"], "inner"
            )
            updated_estimates = _moments_to_estimates(
                _compute_support_moments(unconverged_df, n_features, support_fraction),
                std_floors,
                _consistency_factor(n_features, support_fraction),
            )
            estimates = materialize(
                estimates.filter("settled")
                .unionByName(updated_estimates)
                .hint("rebalance"),
                "estimates",
            )
            if estimates.filter("NOT settled").count() == 0:
                break
        return estimates.select("group", "centre", "factor")

    return materialize_with_cleanup(run_concentration_steps, "robust-estimates")


def with_squared_mahalanobis(df: DataFrame, n_features: int) -> DataFrame:
    """Add the ``squared_distance`` (Mahalanobis) of ``x`` from ``centre``, by forward substitution in ``factor``."""
    for i in range(n_features):
        solved_terms = "".join(f" - factor[{_place(i, j)}] * _z{j}" for j in range(i))
        df = df.withColumn(
            f"_z{i}",
            F.expr(f"(x[{i}] - centre[{i}]{solved_terms}) / factor[{_place(i, i)}]"),
        )
    whitened_cols = [f"_z{i}" for i in range(n_features)]
    return df.withColumn(
        "squared_distance", F.expr(" + ".join(f"{z} * {z}" for z in whitened_cols))
    ).drop(*whitened_cols)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 200.0 + 2 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    powers = (dof / 2 + k for k in range(400))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(n_features: int, support_fraction: float) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support_fraction``."""
    return support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )


def _place(i: int, j: int) -> int:
    return i * (i + 1) // 2 + j


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _initialise_from_medians(df: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    # Quantise first, so that the exact median buffers one count per grid point rather than every value in the group.
    steps = [floor / _MEDIAN_STEPS_PER_FLOOR for floor in std_floors]
    medians = [
        F.median(F.rint(F.col("x")[i] / step)) * step for i, step in enumerate(steps)
    ]
    factor = F.lit(
        [
            float(std_floors[i]) if i == j else 0.0
            for i, j in _lower_triangle_indices(len(std_floors))
        ]
    )
    centres = df.groupBy("group").agg(F.array(*medians).alias("centre"))
    return centres.withColumns(
        {"factor": factor, "log_determinant": F.lit(math.inf), "settled": F.lit(False)}
    )


def _compute_support_moments(
    df: DataFrame, n_features: int, support_fraction: float
) -> DataFrame:
    """Compute each group's first and second moments over the ``support_fraction`` of rows nearest its centre."""
    terms = {f"m{i}": f"x[{i}]" for i in range(n_features)} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _lower_triangle_indices(n_features)
    }
    bucket = F.floor(F.log2(1 + F.col("squared_distance")) * _BANDS_PER_DOUBLING).alias(
        "band"
    )
    bucket_sums = (
        with_squared_mahalanobis(df, n_features)
        .groupBy("group", bucket)
        .agg(
            F.count("*").alias("n"),
            F.max("log_determinant").alias("before"),
            *[F.expr(f"sum({term}) AS {name}") for name, term in terms.items()],
        )
    )
    n_support = F.expr(
        f"ceil({support_fraction}D * sum(n) OVER (PARTITION BY `group`))"
    )
    n_preceding = F.expr("sum(n) OVER (PARTITION BY `group` ORDER BY band) - n")
    support_buckets = bucket_sums.withColumn(
        "share", F.least((n_support - n_preceding) / F.col("n"), F.lit(1.0))
    ).filter("share > 0")
    means = [
        F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms
    ]
    return support_buckets.groupBy("group").agg(F.max("before").alias("before"), *means)


def _moments_to_estimates(
    moments: DataFrame, std_floors: Sequence[float], consistency: float
) -> DataFrame:
    """Convert moments to estimates, building the Cholesky factor one column at a time."""
    n_features = len(std_floors)

    def build_residual_sql(i: int, j: int) -> str:
        return f"{consistency}D * (m{i}_{j} - m{i} * m{j})" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )

    for j, floor in enumerate(std_floors):
        diagonal = f"sqrt({build_residual_sql(j, j)} + {floor**2:.17f}D)"
        below_diagonal = {
            f"l{i}_{j}": F.expr(f"({build_residual_sql(i, j)}) / {diagonal}")
            for i in range(j + 1, n_features)
        }
        moments = moments.withColumns({f"l{j}_{j}": F.expr(diagonal), **below_diagonal})
    log_determinant: Column = 2 * F.expr(
        " + ".join(f"ln(l{i}_{i})" for i in range(n_features))
    )
    return moments.select(
        "group",
        F.array(*[f"m{i}" for i in range(n_features)]).alias("centre"),
        F.array(*[f"l{i}_{j}" for i, j in _lower_triangle_indices(n_features)]).alias(
            "factor"
        ),
        log_determinant.alias("log_determinant"),
        (F.col("before") - log_determinant < _LOG_DETERMINANT_TOLERANCE).alias(
            "settled"
        ),
    )

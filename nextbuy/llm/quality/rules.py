"""Document filtering with heuristic rules and outlier detection per language and source.

A document fails the heuristic rules if it is too short or too repetitive. Each remaining document is
represented by a vector of transformed statistics, and rejected if its Mahalanobis distance from the
minimum covariance determinant estimate for its language and source exceeds a threshold. That estimate is robust
to the outliers being detected. Length is not a feature, so long documents are not penalised.

Small groups give unreliable estimates, so a small source falls back to the baseline for its language,
and a small language to that of the whole corpus. Only built-in Spark functions are used.

Edge cases: null and empty texts have no words and fail the heuristic rules. Long texts are never
truncated. A null language or source is treated as a distinct value. Duplicate rows are all counted and get the
same result, regardless of id. Other columns are neither read nor changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.corpus import document_key, join_findings
from nextbuy.llm.quality.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    with_squared_mahalanobis,
)
from nextbuy.llm.quality.text_statistics import COUNTS, with_counts
from nextbuy.operators.skew import lookup_join, repartition_for_parallelism
from nextbuy.sources.workspace import materialize

# Maps each statistic to its standard deviation floor: the variation expected in ordinary prose, even if a group
# has zero variance.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(dup_line_chars / (word_chars + n_words))": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the heuristic rules and outlier detection.

    Estimates are fitted on the ``support`` fraction of a group of at least ``min_group_size`` documents. A
    document is an outlier if the tail probability of its distance under a normal model is below ``tail``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    tail: float = 1e-6
    min_group_size: int = 50

    def __post_init__(self):
        if self.min_words < 1 or not 0.5 <= self.support < 1 or not 0 < self.tail < 1:
            raise ValueError(
                "min_words must be positive, support in [0.5, 1) and tail in (0, 1)"
            )


DEFAULT_RULES = QualityRules()


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and ``distance`` for each input row.

    ``base_failed`` flags documents that fail the heuristic rules; their distance is null.
    """
    return _compute_quality_flags(docs, rules).select(
        "key.doc_id", *COUNTS, "base_failed", "kept", "distance"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass the quality checks, preserving all columns."""
    rejected_keys = materialize(
        _compute_quality_flags(docs, rules).filter("NOT kept").select("key").distinct(),
        "rejected",
    )
    return join_findings(
        docs, document_key("lang", "source"), rejected_keys, "anti"
    ).select("row.*")


def _compute_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    origin = F.struct(
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
    )
    counts = with_counts(
        repartition_for_parallelism(docs),
        document_key("lang", "source"),
        origin.alias("origin"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    features_df = (
        materialize(counts, "text-counts")
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "x", F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS)))
        )
    )
    baselines = _fit_group_baselines(
        features_df.filter("NOT base_failed").select("origin", "x"), rules
    )
    scored_df = with_squared_mahalanobis(
        lookup_join(features_df, baselines, ["origin"], "left"), len(STATISTICS)
    )
    is_inlier = F.col("squared_distance") <= chi_square_quantile(
        1 - rules.tail, len(STATISTICS)
    )
    return scored_df.withColumns(
        {
            "kept": ~F.col("base_failed") & is_inlier,
            "distance": F.sqrt("squared_distance"),
        }
    )


def _fit_group_baselines(vectors: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit each ``origin``'s ``centre`` and ``factor`` on its most specific group that has enough documents."""
    group_hierarchy = F.array(
        *[
            F.struct(
                F.lit(level).alias("level"),
                F.xxhash64(F.to_json(F.struct(*key_cols))).alias("name"),
            )
            for level, key_cols in enumerate([["origin"], ["origin.lang"], [F.lit(0)]])
        ]
    )
    origins = materialize(
        vectors.groupBy("origin")
        .count()
        .withColumn("group", F.explode(group_hierarchy)),
        "origins",
    )
    group_sizes = origins.groupBy("group").agg(F.sum("count").alias("size"))
    eligible_groups = group_sizes.filter(
        (F.col("size") >= rules.min_group_size) | (F.col("group.level") == 2)
    )
    candidates = lookup_join(origins, eligible_groups, ["group"], "semi")
    baseline_groups = materialize(
        candidates.groupBy("origin").agg(F.min("group").alias("group")),
        "judging-groups",
    )

    group_members = materialize(
        lookup_join(
            origins, baseline_groups.select("group").distinct(), ["group"], "semi"
        ),
        "group-members",
    )
    group_vectors = materialize(
        lookup_join(vectors, group_members, ["origin"], "inner").select("group", "x"),
        "group-vectors",
    )
    estimates = robust_estimates(
        group_vectors, list(STATISTICS.values()), rules.support
    )
    return materialize(
        lookup_join(baseline_groups, estimates, ["group"], "inner").drop("group"),
        "standards",
    )

"""Next-brand prediction from a customer's purchase counts, smoothed towards global transition probabilities.

For a customer with n previous purchases, n(b) of them of brand b and the latest of brand a:

    score(b) = (n(b) + HABIT_PRIOR * P(b | a)) / (n + HABIT_PRIOR)
    P(b | a) = (transitions from a to b + TRANSITION_PRIOR * share of b) / (transitions from a + TRANSITION_PRIOR)

The model consists of the brand share and transition count tables. Brands the customer never bought are ranked
by P(b | a) alone, so the customer's own brands plus the top successors of a always contain the exact top k.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.functions.numeric import total
from nextbuy.operators.ordered import COPIES, nearest_non_null, sum_over
from nextbuy.operators.purchases import prepare_ordered_lines
from nextbuy.operators.skew import broadcast_if_small, lookup_join
from nextbuy.operators.transitions import explode_transitions
from nextbuy.sources.outputs import publish_json, publish_table

HABIT_PRIOR = 2.0
TRANSITION_PRIOR = 50.0


@dataclass(frozen=True)
class BrandModel:
    """Brand ``shares`` (brand, share, n_leaving) and transition counts in ``steps`` (from_brand, brand, n_steps)."""

    shares: DataFrame
    steps: DataFrame

    def save(self, folder: str) -> "BrandModel":
        """Publish the model to ``folder`` and return a copy backed by the saved tables."""
        priors = {"habit_prior": HABIT_PRIOR, "step_prior": TRANSITION_PRIOR}
        publish_json(self.shares.sparkSession, priors, f"{folder}/settings.json")
        return BrandModel(
            publish_table(self.shares, f"{folder}/shares"),
            publish_table(self.steps, f"{folder}/steps"),
        )


def build_training_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build the purchase lines for training, holding out each repeat customer's last purchase.

    ``n_learn`` is the number of the line's copies available for training. ``next_brand`` is the brand of
    the next line, or null if there is none or it is held out.
    """
    ordering, lines = prepare_ordered_lines(purchases, products)
    lines = ordering.annotate(
        lines,
        n_later=sum_over(COPIES, "after"),
        next_brand=nearest_non_null("brand", "after"),
        n_purchases=sum_over(COPIES, "overall"),
    )
    is_holdout = (F.col("n_later") == 0) & (F.col("n_purchases") > 1)
    return lines.select(
        "user_id",
        "brand",
        "n_later",
        is_holdout.alias("is_held_back"),
        (F.col(COPIES) - is_holdout.cast("int")).alias("n_learn"),
        F.when(F.col("n_later") > 1, F.col("next_brand")).alias("next_brand"),
    )


def fit_brand_model(lines: DataFrame) -> BrandModel:
    """Compute brand shares and transition counts from the output of ``build_training_lines``."""
    train_lines = lines.filter(F.col("n_learn") > 0)
    n_outgoing = F.col("n_learn") - F.isnull("next_brand").cast("int")
    brand_counts = train_lines.groupBy("brand").agg(
        F.sum("n_learn").alias("n"), F.sum(n_outgoing).alias("n_leaving")
    )
    share = F.col("n") / train_lines.agg(total("n_learn")).scalar()
    transitions = train_lines.select(
        F.col("brand").alias("from_brand"),
        explode_transitions(F.col("next_brand"), F.col("n_learn")),
    )
    transitions = (
        transitions.dropna()
        .groupBy("from_brand", F.col("to_brand").alias("brand"))
        .agg(F.sum("n").alias("n_steps"))
    )
    return BrandModel(
        brand_counts.select("brand", share.alias("share"), "n_leaving"), transitions
    )


def _transition_probability() -> Column:
    return (F.coalesce("n_steps", F.lit(0)) + TRANSITION_PRIOR * F.col("share")) / (
        F.col("n_leaving") + TRANSITION_PRIOR
    )


def _join_brand_model(candidates: DataFrame, model: BrandModel) -> DataFrame:
    with_share = candidates.join(
        broadcast_if_small(model.shares.select("brand", "share")), "brand"
    )
    return lookup_join(with_share, model.steps, ["from_brand", "brand"], "left")


def _get_top_successors(model: BrandModel, n_brands: int) -> DataFrame:
    """Return the most likely next brands per ``from_brand``. Only observed successors and top sellers can qualify."""
    top_brands = [
        row.brand
        for row in model.shares.orderBy(F.desc("share"), "brand").head(n_brands)
    ]
    observed = model.steps.groupBy("from_brand").agg(
        F.collect_list("brand").alias("seen")
    )
    source_brands = model.shares.select(
        F.col("brand").alias("from_brand"), "n_leaving"
    ).join(observed, "from_brand", "left")
    fallback = F.lit(top_brands).cast("array<string>")
    candidate_brands = F.array_union(F.coalesce("seen", fallback), fallback)
    candidates = source_brands.select(
        "from_brand", "n_leaving", F.explode(candidate_brands).alias("brand")
    )
    ranked = F.sort_array(
        F.collect_list(F.struct((-_transition_probability()).alias("rank"), "brand"))
    )
    by_source_brand = _join_brand_model(candidates, model).groupBy(
        "from_brand", "n_leaving"
    )
    return by_source_brand.agg(
        F.slice(ranked["brand"], 1, n_brands).alias("successors")
    )


def recommend(lines: DataFrame, model: BrandModel, n_brands: int) -> DataFrame:
    """Return the top ``n_brands`` brands for each customer with a held-out purchase, along with its ``actual_brand``."""
    is_train = F.col("n_learn") > 0
    customer_brands = lines.groupBy("user_id", "brand").agg(
        F.sum("n_learn").alias("n_learn"),
        F.min(F.when(is_train, F.col("n_later"))).alias("n_later"),
        F.bool_or("is_held_back").alias("is_held_back"),
    )
    customers = customer_brands.groupBy("user_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(is_train, F.struct("brand", "n_learn")))
        ).alias("habits"),
        F.sum("n_learn").alias("n_bought"),
        F.min_by("brand", "n_later").alias("from_brand"),
        F.max(F.when(F.col("is_held_back"), F.col("brand"))).alias("actual_brand"),
    )
    successors = broadcast_if_small(_get_top_successors(model, n_brands))
    candidates = (
        customers.filter(F.isnotnull("actual_brand"))
        .join(successors, "from_brand")
        .withColumn(
            "brand", F.explode(F.array_union(F.map_keys("habits"), "successors"))
        )
        .withColumn("n_own", F.coalesce(F.try_element_at("habits", "brand"), F.lit(0)))
        .drop("habits", "successors")
    )
    score = (F.col("n_own") + HABIT_PRIOR * _transition_probability()) / (
        F.col("n_bought") + HABIT_PRIOR
    )
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "brand")
    )
    ranked = (
        _join_brand_model(candidates, model)
        .withColumn("score", score)
        .withColumn("position", position)
    )
    return ranked.filter(F.col("position") <= n_brands).select(
        "user_id", "position", "brand", "score", "actual_brand"
    )

"""Kaplan-Meier estimate of the time to a customer's next purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.sources.workspace import materialize


def compute_return_curve(purchases: DataFrame) -> DataFrame:
    """Estimate the ``probability`` of another visit within ``days``, separately for ``first`` and ``repeat`` visits.

    A visit is a day on which a customer made a purchase. An interval with no next visit is right-censored
    (``is_open``): it stays in the risk set until the last day of the data, but doesn't count as a return.
    A customer has at most one visit per day, so both windows are bounded by the number of calendar days.
    """
    visits = materialize(
        purchases.select("user_id", F.to_date("purchased_at").alias("day")).distinct(),
        "visits",
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    next_day = F.lead("day").over(user_window)
    last_day = visits.agg(F.max("day")).scalar()
    intervals = visits.select(
        F.when(F.row_number().over(user_window) == 1, "first")
        .otherwise("repeat")
        .alias("kind"),
        F.datediff(F.coalesce(next_day, last_day), "day").alias("days"),
        next_day.isNull().alias("is_open"),
    )
    counts = intervals.groupBy("kind", "days").agg(
        F.count_if(~F.col("is_open")).alias("n_completed"),
        F.count_if("is_open").alias("n_open"),
    )
    kind_window = Window.partitionBy("kind")
    n_at_risk = F.sum(F.col("n_completed") + F.col("n_open")).over(
        kind_window.orderBy(F.desc("days"))
    )
    survival_probability = F.product(
        1 - F.col("n_completed") / F.col("n_waiting")
    ).over(kind_window.orderBy("days"))
    event_table = counts.select(
        "kind", "days", n_at_risk.alias("n_waiting"), "n_completed", "n_open"
    )
    return event_table.withColumn("probability", 1 - survival_probability)

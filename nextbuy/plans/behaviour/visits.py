"""Jobs that analyse the time between customer visits."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators.waiting_times import compute_return_curve
from nextbuy.plans.shop import ShopDataset
from nextbuy.sources.workspace import materialize_with_cleanup


def time_to_next_purchase(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cumulative repurchase probability by days elapsed, for first and repeat visits.

    This shows how long an offer must run and how long labels take to become available. Customers who
    have not returned yet are treated as right-censored.
    """
    return materialize_with_cleanup(
        lambda: compute_return_curve(ShopDataset(spark, source).purchases),
        "return-curve",
    )

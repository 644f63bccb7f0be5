"""Build per-customer purchase histories and labelled training examples.

Histories have two representations. A *sequence* lists every purchase in order and is the format
stored in the dataset files. A *bag* holds the same tokens deduplicated, so its size is bounded by
the catalogue regardless of purchase volume. Models only use token presence and treat both alike,
so jobs that train or score directly from order lines use bags.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from nextbuy.config import HISTORY_COLUMNS, PROFILE_COLUMNS, SEPARATOR
from nextbuy.functions.numeric import integer_divide
from nextbuy.functions.text import last_token, repeat_token, drop_last_token
from nextbuy.operators.ordered import COPIES, SLICE, sum_over
from nextbuy.operators.purchases import (
    PURCHASE_ORDER,
    join_products_with_defaults,
    deduplicate_profiles,
    order_purchases_by_customer,
    is_target,
    join_products,
    join_profiles,
)
from nextbuy.operators.skew import find_skewed_keys, key_hash_in
from nextbuy.sources.workspace import materialize

# Spark limits a row to 2 GB; leave headroom for the other columns.
MAX_HISTORY_BYTES = 2_000_000_000

_SUMMARY_AGGREGATES = {"n_purchases": F.sum, "first_at": F.min, "last_at": F.max}


def build_sequences(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per customer with ``n_purchases``, ``first_at``, ``last_at`` and the three sequences."""
    return _aggregate_sequences(purchases, products).select(
        "user_id", *_SUMMARY_AGGREGATES, *HISTORY_COLUMNS
    )


def build_sequence_segments(
    purchases: DataFrame, products: DataFrame, length: int
) -> DataFrame:
    """Split the sequences into rows of at most ``length`` purchases, numbered by ``segment`` from 1."""
    lines = purchases.select("user_id", "product_id", *PURCHASE_ORDER)
    groups = order_purchases_by_customer(lines)
    numbered = groups.unfold_copies(
        groups.annotate(groups.fold_copies(lines), earlier=sum_over(COPIES, "before")),
        "copy",
    )
    segment = integer_divide(F.col("earlier") + F.col("copy"), F.lit(length)) + 1
    runs = _aggregate_sorted_runs(
        numbered.withColumns({"segment": segment, COPIES: F.lit(1)}),
        products,
        ["user_id", "segment"],
    )
    return _concat_run_values(runs).select(
        "user_id", "segment", *_SUMMARY_AGGREGATES, *HISTORY_COLUMNS
    )


def labelled_examples(
    purchases: DataFrame,
    users: DataFrame,
    products: DataFrame,
    target_brands: Sequence[str],
) -> DataFrame:
    """Build one example per repeat customer and profile, labelled by the last purchased brand.

    Earlier purchases become the features. The result is equivalent to joining ``users`` to every line
    first, where a duplicate ``users`` row duplicates each purchase, but joining after the aggregation
    shuffles far less data.
    """
    return extract_label_from_history(
        _aggregate_sequences(purchases, products, deduplicate_profiles(users)),
        target_brands,
    )


def compact_examples(
    purchases: DataFrame,
    users: DataFrame,
    products: DataFrame,
    target_brands: Sequence[str],
) -> DataFrame:
    """Build ``labelled_examples`` with each history's tokens deduplicated and sorted by code point."""
    examples = extract_label_from_history(
        build_bags_with_last_purchase(purchases, users, products), target_brands
    )
    distinct_tokens = {
        name: F.sort_array(F.array_distinct(F.split(name, SEPARATOR)))
        for name in HISTORY_COLUMNS
    }
    return examples.withColumns(
        {
            name: F.array_join(tokens, SEPARATOR)
            for name, tokens in distinct_tokens.items()
        }
    )


def _aggregate_sequences(
    purchases: DataFrame, products: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Aggregate sequences per customer, or per customer and profile if ``profiles`` is given.

    A single aggregation sorts each *run* of purchases and converts it to a string. A non-skewed customer
    has one run. A skewed account has many, so its final task only concatenates their partial histories.
    """
    lines = purchases.select("user_id", "product_id", *PURCHASE_ORDER)
    groups = order_purchases_by_customer(lines)
    lines = groups.fold_copies(lines)
    if not groups.has_heavy_groups:
        return _concat_run_values(
            _aggregate_sorted_runs(lines, products, ["user_id"]), profiles
        )

    runs = _aggregate_sorted_runs(groups.with_slice(lines), products, groups.task_key)
    partials = materialize(
        _concat_run_values(
            runs, None if profiles is None else groups.in_every_slice(profiles)
        ),
        "history-pieces",
    )
    skewed_partials = partials.filter(groups.is_heavy).groupBy(
        *partials.drop(SLICE, *_SUMMARY_AGGREGATES, *HISTORY_COLUMNS).columns
    )
    _validate_history_size(skewed_partials)
    sorted_partials = {
        name: F.sort_array(F.collect_list(F.struct(SLICE, name)))[name]
        for name in HISTORY_COLUMNS
    }
    skewed_histories = skewed_partials.agg(
        *[agg_func(name).alias(name) for name, agg_func in _SUMMARY_AGGREGATES.items()],
        *[
            F.array_join(texts, SEPARATOR).alias(name)
            for name, texts in sorted_partials.items()
        ],
    )
    return partials.filter(~groups.is_heavy).drop(SLICE).unionByName(skewed_histories)


def _validate_history_size(grouped_partials: GroupedData) -> None:
    sizes = grouped_partials.agg(
        F.sum(
            sum(F.octet_length(name).cast("bigint") for name in HISTORY_COLUMNS)
        ).alias("n_bytes")
    )
    if account := sizes.filter(F.col("n_bytes") > MAX_HISTORY_BYTES).first():
        raise ValueError(
            f"the history of account {account.user_id} has {account.n_bytes:,} bytes, more than Spark allows in one "
            "row; compact_training_dataset and purchase_sequence_segments keep every row bounded"
        )


def _aggregate_sorted_runs(
    lines: DataFrame, products: DataFrame, key: Sequence[str]
) -> DataFrame:
    # collect_list gives no map-side reduction, so shuffle the narrow rows before joining product attributes.
    enriched = join_products_with_defaults(lines.repartition(*key), products)
    values = [
        repeat_token(F.col(name), F.col(COPIES)).alias(name) for name in HISTORY_COLUMNS
    ]
    return enriched.groupBy(*key).agg(
        F.sum(COPIES).alias("n_purchases"),
        F.min("purchased_at").alias("first_at"),
        F.max("purchased_at").alias("last_at"),
        F.sort_array(F.collect_list(F.struct(*PURCHASE_ORDER, *values))).alias("run"),
    )


def _concat_run_values(runs: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """Concatenate each run's values.

    If ``profiles`` is given, emit one row per run and profile, repeating each value once per ``users`` row.
    """
    repeat_count = F.lit(1) if profiles is None else F.col("profile_rows")

    def concat_values(values: Column) -> Column:
        repeated_values = F.transform(
            values, lambda value: repeat_token(value, repeat_count)
        )
        return F.array_join(
            F.when(repeat_count == 1, values).otherwise(repeated_values), SEPARATOR
        )

    df = runs if profiles is None else join_profiles(runs, profiles)
    return df.withColumns(
        {name: concat_values(F.col("run")[name]) for name in HISTORY_COLUMNS}
    ).drop("run")


def extract_label_from_history(
    customers: DataFrame, target_brands: Sequence[str]
) -> DataFrame:
    """Split repeat customers' histories into features and a label. Histories must end with the last purchase."""
    return customers.filter(F.col("n_purchases") * F.col("user_rows") > 1).select(
        "user_id",
        *PROFILE_COLUMNS,
        *[drop_last_token(name).alias(name) for name in HISTORY_COLUMNS],
        is_target(last_token("brand"), target_brands).alias("target"),
    )


def build_bags(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per customer with the three bags of all their purchases. Supports streaming input."""
    distinct_values = [
        F.array_join(F.collect_set(name), SEPARATOR).alias(name)
        for name in HISTORY_COLUMNS
    ]
    return (
        join_products_with_defaults(purchases, products)
        .groupBy("user_id")
        .agg(*distinct_values)
    )


def _aggregate_by_customer_product(lines: DataFrame) -> DataFrame:
    """Return the ``latest`` purchase and the purchase count ``n`` per customer and product."""
    return lines.groupBy("user_id", "product_id").agg(
        F.max("latest").alias("latest"), F.sum("n").alias("n")
    )


def build_bags_with_last_purchase(
    purchases: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Build bags of prior purchases per customer and profile, with the last purchase appended.

    The rows can be scored directly or converted to training examples with ``extract_label_from_history``.
    """
    # Map all unknown products to null, so the catalogue size bounds the distinct products per customer.
    with_known_id = join_products(
        purchases, products.select("id", F.col("id").alias("known_id"))
    )
    lines = with_known_id.select(
        "user_id",
        F.col("known_id").alias("product_id"),
        F.struct(*PURCHASE_ORDER).alias("latest"),
        F.lit(1).alias("n"),
    )
    # Pre-aggregating before the shuffle by customer only shrinks skewed accounts, so only those are shuffled twice.
    if skewed_keys := find_skewed_keys(purchases, ["user_id"]):
        is_skewed = key_hash_in(["user_id"], skewed_keys)
        lines = lines.filter(~is_skewed).unionByName(
            _aggregate_by_customer_product(lines.filter(is_skewed))
        )
    enriched = join_products_with_defaults(
        _aggregate_by_customer_product(lines.repartition("user_id")), products
    )
    customers = enriched.groupBy("user_id").agg(
        F.sum("n").alias("n_purchases"),
        F.sort_array(F.collect_list(F.struct("latest", "n", *HISTORY_COLUMNS))).alias(
            "kinds"
        ),
    )
    last_product = F.element_at("kinds", -1)
    prior_products = F.slice(
        "kinds", 1, F.size("kinds") - (last_product["n"] == 1).cast("int")
    )
    distinct_values = [
        F.array_distinct(prior_products[name]).alias(name) for name in HISTORY_COLUMNS
    ]
    customers = customers.select(
        "user_id", "n_purchases", last_product.alias("last"), *distinct_values
    )

    def format_history(name: str) -> Column:
        # A duplicate ``users`` row duplicates the last purchase, so it also counts as a prior purchase.
        last_value = F.col("last")[name]
        bag = F.when(
            F.col("profile_rows") > 1, F.array_union(name, F.array(last_value))
        ).otherwise(F.col(name))
        return F.concat_ws(SEPARATOR, F.sort_array(bag), last_value).alias(name)

    with_profiles = join_profiles(customers, deduplicate_profiles(users))
    return with_profiles.select(
        "user_id",
        "n_purchases",
        "user_rows",
        *PROFILE_COLUMNS,
        *map(format_history, HISTORY_COLUMNS),
    )

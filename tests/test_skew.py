"""Test that skewed keys are distributed across tasks without changing results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from nextbuy.operators.ordered import (
    COPIES,
    SLICE,
    OrderedGroups,
    max_over,
    nearest_non_null,
    sum_over,
)
from nextbuy.operators.skew import (
    MAX_SLICE_ROWS,
    broadcast_if_small,
    lookup_join,
    many_to_many_join,
)
from nextbuy.sources.tables import read_table
from nextbuy.sources.workspace import create_local_dataframe, materialize
from tests.comparing import group_rows_by, collect_rows
from tests.shops import session_settings

N_ROWS = 3_000


@pytest.fixture
def events(spark):
    """Return events a few microseconds apart, with about a third under one key and a sixth under a null key."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["heavy", "heavy", None, *[f"light {rng.randrange(500)}"] * 3]),
            datetime(2024, 1, 1) + timedelta(microseconds=rng.randrange(5)),
            event_id,
            rng.choice([None, None, rng.randrange(100)]),
        )
        for event_id in rng.sample(range(N_ROWS), N_ROWS)
    ]
    return create_local_dataframe(
        spark, rows, "name string, at timestamp_ntz, id bigint, value bigint"
    )


def test_window_aggregates_match_full_group_scan(events, as_if_large):
    ordered_groups = OrderedGroups(events, ["name"], ["at", "id"])
    assert ordered_groups.has_heavy_groups
    annotated_df = ordered_groups.annotate(
        events,
        sum_before=sum_over("value", "before"),
        sum_after=sum_over("value", "after"),
        sum_overall=sum_over("value", "overall"),
        max_before=max_over("value", "before"),
        previous=nearest_non_null("value", "before"),
        next=nearest_non_null("value", "after"),
    )
    actual = collect_rows(annotated_df)
    assert len(actual) == N_ROWS
    for group in group_rows_by(actual, "name").values():
        group.sort(key=lambda row: (row["at"], row["id"]))
        for index, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:index] if other["value"] is not None
            ]
            following = [
                other["value"]
                for other in group[index + 1 :]
                if other["value"] is not None
            ]
            assert (row["sum_before"], row["sum_after"]) == (
                sum(preceding),
                sum(following),
            )
            assert row["sum_overall"] == sum(preceding) + (row["value"] or 0) + sum(
                following
            )
            assert row["max_before"] == max(preceding, default=None)
            assert (row["previous"], row["next"]) == (
                [None, *preceding][-1],
                [*following, None][0],
            )


def test_only_skewed_groups_are_split_into_small_slices(events, as_if_large):
    sliced_rows = collect_rows(
        OrderedGroups(events, ["name"], ["at", "id"]).with_slice(events)
    )
    assert (
        max(Counter((row["name"], row[SLICE]) for row in sliced_rows).values())
        < N_ROWS / 15
    )
    assert {
        row[SLICE] for row in sliced_rows if row["name"] not in ("heavy", None)
    } == {0}


def test_small_table_is_not_sliced(events):
    assert not OrderedGroups(events, ["name"], ["at", "id"]).has_heavy_groups


def test_duplicate_rows_are_collapsed_and_fully_restored(spark, as_if_large):
    df = spark.range(200_000).select(
        F.lit("a").alias("name"), F.least("id", F.lit(9)).alias("id")
    )
    ordered_groups = OrderedGroups(df, ["name"], ["id"])
    collapsed_df = ordered_groups.fold_copies(df)
    assert {
        row["id"]: row[COPIES] for row in collect_rows(collapsed_df)
    } == dict.fromkeys(range(9), 1) | {9: 199_991}
    restored_df = ordered_groups.unfold_copies(
        ordered_groups.with_slice(collapsed_df), "copy"
    ).filter("id = 9")
    assert sorted(restored_df.toArrow()["copy"].to_pylist()) == list(range(199_991))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, as_if_large, how):
    lookup_rows = [
        ("heavy", 1),
        ("heavy", 2),
        (None, 3),
        *[(f"light {n}", n) for n in range(0, 500, 2)],
    ]
    lookup_df = create_local_dataframe(spark, lookup_rows, "name string, partner int")
    salted_df = lookup_join(events, lookup_df, ["name"], how)
    assert Counter(salted_df.collect()) == Counter(
        events.join(lookup_df, "name", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_skew_on_both_sides_matches_unsalted_join(
    spark, events, as_if_large, how
):
    rare_key = events.filter(F.col("name").startswith("light")).first().name
    right_rows = (
        [(rare_key, 0)] * 300
        + [("heavy", n) for n in range(40)]
        + [(None, 1)] * 100
        + [("unmatched", 2)] * 100
    )
    right_df = create_local_dataframe(spark, right_rows, "name string, partner int")
    salted_df = many_to_many_join(events, right_df, ["name"], how)
    assert Counter(salted_df.collect()) == Counter(
        events.join(right_df, "name", how).collect()
    )


def test_partition_assignment_is_deterministic_on_recomputation(
    spark, events, as_if_large
):
    """Check that lost shuffle output is recomputed with the same partitioning as the surviving output."""
    events_df = materialize(events.repartition(3), "events")
    lookup_df = create_local_dataframe(
        spark, [("heavy", 1)], "name string, partner int"
    )
    ordered_groups = OrderedGroups(events_df, ["name"], ["at", "id"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for shuffled_df in (
            lookup_join(events_df, lookup_df, ["name"], "left"),
            ordered_groups.annotate(events_df, n=sum_over("id", "before")),
        ):
            first_run, second_run = (
                dict(_collect_partition_ids(shuffled_df)) for _ in range(2)
            )
            assert (
                first_run == second_run
                and max(Counter(first_run.values()).values()) < N_ROWS / 3
            )


def _collect_partition_ids(df) -> list[tuple[int, int]]:
    return [
        (row["id"], row["partition"])
        for row in collect_rows(df.withColumn("partition", F.spark_partition_id()))
    ]


def test_broadcasts_only_tables_of_known_size_below_threshold(spark, awkward_shop):
    products_df = read_table(spark, awkward_shop, "products")
    unknown_size_df = spark.range(3)
    assert broadcast_if_small(products_df) is not products_df
    assert broadcast_if_small(unknown_size_df) is unknown_size_df
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert broadcast_if_small(products_df) is products_df


def test_max_slice_rows_limits_slice_size(spark):
    df = spark.range(64_000).withColumn("name", F.lit("heavy"))
    with session_settings(spark, {MAX_SLICE_ROWS[0]: "200"}):
        slice_sizes_df = (
            OrderedGroups(df, ["name"], ["id"]).with_slice(df).groupBy(SLICE).count()
        )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 400

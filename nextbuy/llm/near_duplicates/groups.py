"""Group near-duplicate documents and deduplicate to one document per group.

Documents are linked if their SimHash fingerprints differ in at most ``max_distance`` bits. A group
is a connected component of these links. Documents with identical fingerprints are collapsed before
any comparison, so exact duplicates add no comparison cost.

Edge cases: null and empty texts have fingerprint 0 and so form one group. Texts are never truncated.
A null ``doc_id`` sorts last. Rows that share an id are fingerprinted independently, and identical
rows are treated like any other duplicates. Other columns are neither read nor changed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.corpus import document_key, join_findings
from nextbuy.llm.near_duplicates.components import connected_components
from nextbuy.llm.near_duplicates.fingerprints import simhash
from nextbuy.llm.near_duplicates.links import TILE_SIZE, find_spanning_edges
from nextbuy.operators.skew import lookup_join, repartition_for_parallelism
from nextbuy.sources.workspace import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching settings. ``tile_size`` only affects how skewed buckets are split across tasks."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = TILE_SIZE

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.tile_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "shingle_words and tile_size must be positive, and max_distance from 0 to 63"
            )


DEFAULT_SIMHASH = SimHashSettings()


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    ``component_id`` is the smallest id in the row's group, and ``component_size`` is the group's row count.
    """
    fingerprints = _fingerprint_documents(docs, settings)
    return lookup_join(
        fingerprints,
        _find_duplicate_fingerprints(fingerprints, settings),
        ["fingerprint"],
        "left",
    ).select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("leader", "key")["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each group, preserving all columns."""

    def find_duplicate_keys() -> DataFrame:
        fingerprints = _fingerprint_documents(docs, settings)
        group_members = lookup_join(
            fingerprints,
            _find_duplicate_fingerprints(fingerprints, settings),
            ["fingerprint"],
            "inner",
        )
        key_counts = group_members.groupBy(
            "key", (F.col("key") == F.col("leader")).alias("leads")
        ).count()
        return key_counts.filter("NOT leads OR count > 1").drop("count")

    duplicate_keys = materialize_with_cleanup(find_duplicate_keys, "near-duplicates")
    deduplicated = join_findings(docs, document_key(), duplicate_keys, "anti")
    repeated_canonical_keys = duplicate_keys.filter("leads")
    if repeated_canonical_keys.count():
        deduplicated = deduplicated.union(
            join_findings(
                docs, document_key(), repeated_canonical_keys, "semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _fingerprint_documents(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint = simhash(F.col("text"), settings.shingle_words).alias("fingerprint")
    return materialize(
        repartition_for_parallelism(docs).select(document_key(), fingerprint),
        "fingerprints",
    )


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the fingerprints in multi-row groups, each with its group's minimum key (``leader``) and ``size``."""

    def build_groups() -> DataFrame:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("n_rows")
        )
        distinct = materialize(distinct, "distinct-fingerprints")
        roots = connected_components(
            find_spanning_edges(distinct, settings.max_distance, settings.tile_size)
        )
        with_roots = lookup_join(
            distinct,
            roots.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
            "left",
        )
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
            "rooted-fingerprints",
        )
        groups = with_roots.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("n_rows").alias("size")
        )
        return lookup_join(
            with_roots, groups.filter("size > 1"), ["root"], "inner"
        ).select("fingerprint", "leader", "size")

    return materialize_with_cleanup(build_groups, "shared-fingerprints")

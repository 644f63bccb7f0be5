"""Join selected paths with their message texts and format one conversation per path.

Texts make up nearly all of the data, so for non-skewed trees they are shuffled only once: they are
co-partitioned with the tree's paths and formatted in the same task. A tree too large for one task is
partitioned by message instead, and only the texts on its selected paths are shuffled again, by path.
Both strategies produce the same rows.

Edge cases: a null tree id is treated as a separate tree. Duplicate texts are used once per path
position that references them. Texts that are not on any path are dropped. Other columns are not read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.chat.reply_trees import content_id
from nextbuy.llm.chat.template import format_paths
from nextbuy.operators.skew import find_skewed_keys, key_hash_in, shuffle_hash_join


def format_branches(
    paths: DataFrame,
    texts: DataFrame,
    target_role: str = "assistant",
    learn_end_marker: bool = False,
) -> DataFrame:
    """Join the output of ``select_best_paths`` with its ``(tree_id, role, text)`` rows and apply ``format_paths``."""
    skewed_trees = find_skewed_keys(texts, ["tree_id"]) | find_skewed_keys(
        paths, ["tree_id"]
    )
    is_skewed = key_hash_in(["tree_id"], skewed_trees)
    texts = texts.select("tree_id", content_id(), "role", "text")
    non_skewed_df = _join_texts_by_tree(
        paths.filter(~is_skewed), texts.filter(~is_skewed)
    )
    formatted_df = format_paths(non_skewed_df, target_role, learn_end_marker)
    if not skewed_trees:
        return formatted_df
    skewed_df = _join_texts_by_message(paths.filter(is_skewed), texts.filter(is_skewed))
    return formatted_df.union(format_paths(skewed_df, target_role, learn_end_marker))


def _join_texts_by_tree(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts with a union and window, which keeps the partitioning by tree; a join would force a reshuffle."""
    contents = texts.select(
        "tree_id", "content_id", F.struct("role", "text").alias("content")
    )
    union_df = paths.unionByName(contents, allowMissingColumns=True).repartition(
        "tree_id"
    )
    content = F.first("content", ignorenulls=True).over(
        Window.partitionBy("tree_id", "content_id")
    )
    return (
        union_df.withColumn("content", content)
        .filter(F.isnotnull("position"))
        .select(*paths.columns, "content.*")
    )


def _join_texts_by_message(paths: DataFrame, texts: DataFrame) -> DataFrame:
    join_key = F.struct("tree_id", "content_id").alias("message")
    contents = texts.select(join_key, "role", "text").dropDuplicates(["message"])
    return shuffle_hash_join(
        paths.select("*", join_key), contents, ["message"], "inner"
    )

"""Select the best root-to-leaf paths in reply trees using iterative self-joins (pointer doubling).

Every message starts with a pointer to its parent. Each self-join replaces a pointer with its target's
pointer and accumulates depth and score, so depth ``d`` takes ``log2(d)`` joins. Leaves are then ranked
by branch score. Only the selected branches are enumerated, by following the pointers stored in each
iteration. Texts are excluded from these joins; ``conversations`` attaches them at the end.

No step collects a whole tree or all replies to a message in one task, so tree sizes can be heavily skewed.
A message is joined only as often as its own tree requires, so a few deep trees don't slow down the others.

Edge cases: a message with a null or missing parent is a root. Messages in or below a cycle have no root and
appear on no path. Null scores are excluded from the mean, and unscored branches rank last. Ties go to the
deeper branch, then the smaller leaf id. Rows are deduplicated by tree and message id, keeping the maximum.
A null tree id is treated as a separate tree, and a null message id as a leaf. Other columns are not read.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.operators.ordered import OrderedGroups, sum_over
from nextbuy.operators.skew import lookup_join
from nextbuy.sources.workspace import materialize, materialize_with_cleanup


def content_id() -> Column:
    """Return a hash that identifies a message's ``role`` and ``text`` within its tree."""
    return F.xxhash64(F.isnull("role"), "role", F.isnull("text"), "text").alias(
        "content_id"
    )


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear conversations ``(tree_id, turn, role, text)`` to trees, with the previous turn as the parent.

    All rows are kept. They are ordered by turn (nulls last), then by role and ``content_id``.
    """
    df = turns.select(
        "tree_id", F.isnull("turn").alias("lacks_turn"), "turn", "role", content_id()
    )
    numbered_df = OrderedGroups(df, ["tree_id"], df.columns[1:]).annotate(
        df, message_id=sum_over(F.lit(1), "before")
    )
    parent_id = F.when(F.col("message_id") > 0, F.col("message_id") - 1).alias(
        "parent_id"
    )
    return numbered_df.select(
        "tree_id", "message_id", parent_id, F.lit(0.0).alias("score"), "content_id"
    )


def select_best_paths(
    messages: DataFrame, branches_per_tree: int | None = 1
) -> DataFrame:
    """Return one row per message on each selected path. ``branches_per_tree=None`` selects all paths.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``score`` and ``content_id``. The result has
    ``tree_id``, ``leaf_id``, ``branch_score`` (the mean score on the path), ``position`` (0 at the root)
    and ``content_id``.
    """

    def enumerate_paths() -> DataFrame:
        nodes = materialize(_build_nodes(messages), "messages")
        iterations = _run_pointer_doubling(nodes)
        leaves = materialize(
            _select_best_leaves(
                nodes, _get_rooted_nodes(iterations), branches_per_tree
            ),
            "chosen-leaves",
        )
        path_nodes = lookup_join(
            _expand_ancestors(leaves, iterations),
            nodes.select("node", "content_id"),
            ["node"],
            "inner",
        )
        return path_nodes.selectExpr(
            "leaf.tree_id",
            "leaf.id AS leaf_id",
            "branch_score",
            "position",
            "content_id",
        )

    return materialize_with_cleanup(enumerate_paths, "paths")


def _build_nodes(messages: DataFrame) -> DataFrame:
    def build_node_key(id_column: str) -> Column:
        return F.struct(
            "tree_id",
            F.col(id_column).cast(messages.schema["message_id"].dataType).alias("id"),
        )

    parent = F.when(F.isnotnull("parent_id"), build_node_key("parent_id")).alias(
        "parent"
    )
    content = F.struct(
        parent, F.col("score").cast("double").alias("score"), "content_id"
    )
    deduped_df = messages.groupBy("tree_id", "message_id").agg(
        F.max(content).alias("content")
    )
    return deduped_df.select(build_node_key("message_id").alias("node"), "content.*")


def _run_pointer_doubling(nodes: DataFrame) -> list[DataFrame]:
    """Return, for each iteration ``k``, each active node's sums over ``2**k`` nodes upward and next ancestor ``up``.

    Every new pointer is copied from an existing one. Among nodes that converged in earlier iterations, only
    those just ``reached`` can therefore be targets again, so the rest are excluded from the join.
    """
    sums = {
        "depth": F.lit(1),
        "n_scored": F.isnotnull("score").cast("int"),
        "total": F.coalesce("score", F.lit(0.0)),
    }
    initial_df = nodes.select(
        "node",
        F.col("parent").alias("up"),
        *[value.alias(name) for name, value in sums.items()],
    )
    iterations = [initial_df]
    targets = initial_df
    prev_n_active = None
    # In a forest at least one node converges per iteration, so no progress means only cycles remain.
    while (
        n_active := (active_df := iterations[-1].filter(F.isnotnull("up"))).count()
    ) not in (0, prev_n_active):
        ancestors = targets.select(
            F.col("node").alias("up"), F.struct(*initial_df.columns).alias("above")
        )
        updated_sums = [
            (F.col(name) + F.coalesce(F.col("above")[name], F.lit(0))).alias(name)
            for name in sums
        ]
        reached = F.when(F.isnull("above.up"), F.col("above")).alias("reached")
        pointers = lookup_join(active_df, ancestors, ["up"], "left").select(
            "node", "above.up", *updated_sums, reached
        )
        pointers = materialize(pointers, "pointers")
        iterations.append(pointers.drop("reached"))
        targets = iterations[-1].union(
            pointers.filter(F.isnotnull("reached")).select("reached.*").distinct()
        )
        prev_n_active = n_active
    return iterations


def _get_rooted_nodes(iterations: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, iterations).filter(F.isnull("up"))


def _select_best_leaves(
    nodes: DataFrame, rooted_nodes: DataFrame, branches_per_tree: int | None
) -> DataFrame:
    parents = nodes.select(F.col("parent").alias("node")).dropna().distinct()
    leaves = rooted_nodes.join(parents, "node", "anti").withColumn(
        "branch_score", F.try_divide("total", "n_scored")
    )
    if branches_per_tree is not None:
        # Spark applies this limit in each task before the shuffle, so even a huge tree shuffles few rows.
        rank_window = Window.partitionBy("node.tree_id").orderBy(
            F.desc("branch_score"), F.desc("depth"), "node.id"
        )
        leaves = leaves.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= branches_per_tree
        )
    return leaves.select(
        F.col("node").alias("leaf"),
        "branch_score",
        "node",
        (F.col("depth") - 1).alias("position"),
    )


def _expand_ancestors(leaves: DataFrame, iterations: list[DataFrame]) -> DataFrame:
    """Add each leaf's ancestors. Taking the longest pointer jumps first doubles the known path nodes per join.

    Each leaf is introduced at the longest jump that its depth allows.
    """
    path_nodes = leaves.limit(0)
    for level, pointers in reversed(list(enumerate(iterations[:-1]))):
        path_nodes = path_nodes.union(
            leaves.filter(F.shiftright("position", level) == 1)
        )
        ancestor = F.struct(
            F.col("up").alias("node"), (F.col("position") - 2**level).alias("position")
        )
        joined_df = lookup_join(
            path_nodes, pointers.select("node", "up").dropna(), ["node"], "left"
        )
        expanded_df = joined_df.select(
            "leaf",
            "branch_score",
            F.inline(F.array(F.struct("node", "position"), ancestor)),
        )
        path_nodes = materialize(expanded_df.filter("position >= 0"), "path-members")
    return path_nodes.union(leaves.filter("position = 0"))

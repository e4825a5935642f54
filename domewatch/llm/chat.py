"""Convert reply trees to formatted conversations using only DataFrame operations.

A message is a row of ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domewatch.llm.chat_template import TURN_END, escape, turn_header
from domewatch.operators.skew import skew_join
from domewatch.workspace import Materializer, truncate_lineage, scratch_tables

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_KEY = ["tree_id", "leaf_id"]


def turns_to_trees(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(turn_window).alias("message_id"),
        "role",
        "text",
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0))
    return numbered.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one row per path.

    Paths are ranked by the mean of their non-null scores; unscored paths rank last. Ties go to the
    longer path, then to the smaller leaf id. Each row has ``tree_id``, ``leaf_id``, ``rank``,
    ``score``, ``n_turns``, the formatted ``text`` and ``loss_spans``: the zero-based ``start`` and
    the ``length``, in code points, of each text whose role is in ``loss_roles``.

    A message whose parent is null or unknown is a root. Messages with a null tree or message id,
    and those whose ancestors form a cycle, are dropped. Rows with the same ids are deduplicated,
    keeping the highest score. A null role or text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and empty input gives empty output. A tree may be of any
    size, but each path must fit in a single string.
    """
    payload = F.struct(
        F.col("score").try_cast("decimal(28,9)"), "parent_id", "role", "text"
    )
    deduplicated = (
        messages.dropna(subset=_MESSAGE_KEY)
        .groupBy(_MESSAGE_KEY)
        .agg(F.max(payload).alias("best"))
    )
    nodes = truncate_lineage(
        deduplicated.select(*_MESSAGE_KEY, "best.*").toDF(
            *_MESSAGE_KEY, "score", "parent_id", "role", "text"
        )
    )
    with scratch_tables(messages.sparkSession) as materialize:
        paths = root_to_leaf_paths(nodes, materialize)
        top_paths = truncate_lineage(
            paths.join(_select_top_branches(paths, nodes, branches), _BRANCH_KEY)
        )
    turns = skew_join(
        top_paths, nodes.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY
    )
    return _format_branches(turns, loss_roles)


def root_to_leaf_paths(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``(tree_id, leaf_id, message_id, height)`` for each leaf and each of its ancestors.

    Uses pointer jumping: one self-join per iteration doubles both the resolved part of each path
    and the length of the jumps from a message to an ancestor. The iteration count is logarithmic in
    the depth, and only ids are shuffled. Jumps are rows with a null height. If an iteration
    eliminates no jumps, the remaining ones lead into cycles.
    """
    ids = nodes.select(_MESSAGE_KEY)
    parent_edges = nodes.filter(F.col("parent_id").isNotNull()).select(
        "tree_id",
        F.col("message_id").alias("leaf_id"),
        F.col("parent_id").alias("message_id"),
        F.lit(None).cast("long").alias("height"),
    )
    jumps = materialize(skew_join(parent_edges, ids, _MESSAGE_KEY, "left_semi"))
    leaves = ids.join(jumps.select(_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "left_anti")
    paths = materialize(
        leaves.withColumns({"leaf_id": F.col("message_id"), "height": F.lit(0)})
    )

    jump_length, prev_n_jumps = 1, 0
    while (n_jumps := jumps.count()) not in (0, prev_n_jumps):
        ancestors = jumps.select(*_BRANCH_KEY, "message_id").toDF(
            *_MESSAGE_KEY, "ancestor"
        )
        advanced = materialize(
            skew_join(paths.unionByName(jumps), ancestors, _MESSAGE_KEY).select(
                *_BRANCH_KEY,
                F.col("ancestor").alias("message_id"),
                (F.col("height") + jump_length).alias("height"),
            )
        )
        paths = paths.unionByName(advanced.filter("height IS NOT NULL"))
        jumps = advanced.filter("height IS NULL")
        jump_length = 2 * jump_length
        prev_n_jumps = n_jumps
    return (
        paths.join(jumps.select(_BRANCH_KEY), _BRANCH_KEY, "left_anti")
        if n_jumps
        else paths
    )


def _select_top_branches(
    paths: DataFrame, nodes: DataFrame, branches: int
) -> DataFrame:
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("n_turns"), "leaf_id"
    )
    return (
        skew_join(paths, nodes.select(*_MESSAGE_KEY, "score"), _MESSAGE_KEY)
        .groupBy(_BRANCH_KEY)
        .agg(F.avg("score").alias("score"), F.count("*").alias("n_turns"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= branches)
    )


def _format_branches(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    header = turn_header(F.coalesce("role", F.lit("")))
    body = escape(F.coalesce("text", F.lit("")))
    turn_length = F.length("header") + F.length("body") + len(TURN_END)
    running_window = Window.partitionBy(_BRANCH_KEY).orderBy(F.desc("height"))
    turn = F.struct(
        (
            F.sum(turn_length).over(running_window) - F.length("body") - len(TURN_END)
        ).alias("start"),
        F.length("body").cast("long").alias("length"),
        F.col("role").isin(*loss_roles).alias("has_loss"),
        F.concat("header", "body", F.lit(TURN_END)).alias("text"),
    )
    loss_turns = F.filter("turns", lambda t: t["has_loss"])
    spans = F.transform(loss_turns, lambda t: t.dropFields("has_loss", "text"))
    return (
        turns.withColumns({"header": header, "body": body})
        .withColumn("turn", turn)
        .groupBy(
            *_BRANCH_KEY,
            "rank",
            F.col("score").cast("double").alias("score"),
            "n_turns",
        )
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumns({"text": F.array_join("turns.text", ""), "loss_spans": spans})
        .drop("turns")
    )

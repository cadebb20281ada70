"""Select conversations from reply trees using pointer-jumping self-joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from paystrata.llm.columns import text_or_empty
from paystrata.operators.frames import keep_max_per_key, union_all
from paystrata.storage.files import materialize, temporary_folder


def turns_to_replies(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages that each reply to the previous one.

    No rows are dropped. Null turns sort last, and ties are broken by role and text. A message is identified by its
    ``conv_id``, which may be null, and its position in the conversation.
    """
    order_by = [asc_nulls_last("turn"), asc_nulls_last("role"), text_or_empty()]
    position = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_by))
        .alias("place")
    )
    previous_id = struct("conv_id", (col("place") - 1).alias("place"))
    return turns.select("conv_id", "role", "text", position).select(
        struct("conv_id", "place").alias("message_id"),
        when(col("place") > 1, previous_id).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def _initial_paths(nodes: DataFrame) -> DataFrame:
    """Build a one-node path per message, with its ``top`` node, ``length``, ``total`` score and parent (``above``)."""
    parents = nodes.select(
        col("message_id").alias("parent_id"), col("message_id").alias("above")
    )
    replies = nodes.filter(col("parent_id").isNotNull()).join(
        parents, "parent_id", "left"
    )
    linked = replies.unionByName(
        nodes.filter(col("parent_id").isNull()), allowMissingColumns=True
    )
    path_cols = (
        col("message_id").alias("top"),
        lit(1).cast("bigint").alias("length"),
        col("score").alias("total"),
    )
    return linked.select("message_id", "above", *path_cols)


def _resolve_ancestors(
    nodes: DataFrame, temp_dir: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the paths that reach a root, and jump tables with each message's 2^k-th ancestor for k = 0, 1, ...

    Each iteration joins a path to its ancestor's path and carries forward only the resolved paths it referenced, so
    a deep thread does not force shallow ones to be reprocessed. If an iteration resolves no new path, the remaining
    paths lead into cycles.
    """
    paths = materialize(_initial_paths(nodes).withColumn("is_new", lit(True)), temp_dir)
    rooted = []
    jump_tables = []
    while True:
        active = paths.filter(col("above").isNotNull())
        resolved = paths.filter(col("above").isNull())
        rooted.append(resolved.filter("is_new"))
        if not all(
            paths.agg(
                count("above"), count_if(col("above").isNull() & col("is_new"))
            ).first()
        ):
            return union_all(rooted), jump_tables
        jump_tables.append(active.select("message_id", "above"))
        joined = active.alias("low").join(
            paths.alias("high"), col("low.above") == col("high.message_id")
        )
        sums = [
            (col(f"low.{name}") + col(f"high.{name}")).alias(name)
            for name in ("length", "total")
        ]
        extended = joined.select(
            "low.message_id", "high.above", "high.top", *sums, "low.is_new"
        )
        referenced = resolved.join(
            active.select(col("above").alias("message_id")).distinct(),
            "message_id",
            "left_semi",
        )
        paths = materialize(
            extended.unionByName(referenced.withColumn("is_new", lit(False))), temp_dir
        )


def _best_leaves(rooted: DataFrame, nodes: DataFrame, branches: int) -> DataFrame:
    leaves = rooted.join(
        nodes.select(col("parent_id").alias("message_id")).distinct(),
        "message_id",
        "left_anti",
    )
    scored = leaves.select(
        col("top").alias("root_id"),
        col("message_id").alias("leaf_id"),
        (col("total") / col("length")).alias("branch_score"),
        "length",
    )
    rank = row_number().over(
        Window.partitionBy("root_id").orderBy(desc("branch_score"), "leaf_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= branches)


def _paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its path to the root. Heights have unique binary expansions, so no node is repeated."""
    branch_cols = ["root_id", "leaf_id", "rank", "branch_score"]
    max_power = length(F.bin(col("length") - 1)) - 1
    start_nodes = leaves.withColumns(
        {"message_id": col("leaf_id"), "height": lit(0).cast("bigint")}
    )
    path_nodes = start_nodes.filter(lit(not jump_tables))
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("above").alias("message_id"), (col("height") + 2**power).alias("height")
        )
        joined = union_all([path_nodes, start_nodes.filter(max_power == power)]).join(
            jump_table, "message_id", "left"
        )
        path_nodes = joined.select(
            *branch_cols, inline(array(struct("message_id", "height"), ancestor))
        )
        path_nodes = path_nodes.filter(col("message_id").isNotNull())
    return path_nodes


def best_branches(
    messages: DataFrame, scratch_dir: str, branches: int = 1
) -> DataFrame:
    """Return the top ``branches`` root-to-leaf paths of each tree, ranked by mean message score.

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are ignored. The
    result has ``root_id``, ``leaf_id``, a 1-based ``rank``, ``branch_score`` and ``turns`` (the roles and texts in
    root-to-leaf order). Ties go to the smaller leaf id.

    A message whose parent is null or unknown is a root. Null roles and texts are treated as empty, and null or
    non-finite scores as 0. Rows are deduplicated by id, keeping the greatest by score, parent, role and text.
    Messages with a null id and those on or below a cycle are excluded. Empty input produces an empty result.

    A tree of depth d takes about 2 log d joins on narrow rows. Text is joined last, and only for the selected paths.
    """
    score = col("score").cast("double")
    cleaned = messages.filter(col("message_id").isNotNull()).select(
        "message_id",
        "parent_id",
        when(F.abs(score) < float("inf"), score).otherwise(0.0).alias("score"),
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    nodes = materialize(
        keep_max_per_key(
            cleaned, ["message_id"], ["score", "parent_id", "role", "text"]
        ),
        scratch_dir,
    )
    with temporary_folder(messages.sparkSession, scratch_dir) as temp_dir:
        rooted, jump_tables = _resolve_ancestors(nodes, temp_dir)
        leaves = materialize(_best_leaves(rooted, nodes, branches), temp_dir)
        path_nodes = materialize(_paths(leaves, jump_tables), scratch_dir)
    sorted_turns = sort_array(
        collect_list(struct("height", struct("role", "text").alias("turn"))), asc=False
    )
    paths = path_nodes.join(nodes, "message_id").groupBy(
        "root_id", "leaf_id", "rank", "branch_score"
    )
    return paths.agg(sorted_turns["turn"].alias("turns"))

"""Blocking for set similarity joins: group sets into comparison blocks by the keys that similar sets must share.

Blocks overlap. Merging them into connected components would be simpler, but in a large corpus near-duplicates and
shared passages chain into one huge block in which most pairs have nothing in common.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
)

from paystrata.operators.hot_keys import find_hot_keys
from paystrata.operators.lookups import LookupTable
from paystrata.storage.files import materialize


def _with_key_stats(postings: DataFrame) -> DataFrame:
    """Add each key's posting count as ``holders`` and its minimum ``list_id`` as ``anchor``.

    Postings are shuffled once. Hot keys are bounded in number, so their stats are broadcast to avoid shuffling
    their postings.
    """
    aggs = {"holders": count("*"), "anchor": F.min("list_id")}
    window_aggs = {
        name: agg.over(Window.partitionBy("key")) for name, agg in aggs.items()
    }
    hot_keys = find_hot_keys(postings, ["key"])
    if hot_keys is None:
        return postings.withColumns(window_aggs)
    hot_postings = postings.filter(hot_keys.is_hot)
    hot_stats = hot_postings.groupBy("key").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    return (
        postings.filter(~hot_keys.is_hot)
        .withColumns(window_aggs)
        .unionByName(hot_postings.join(broadcast(hot_stats), "key"))
    )


def _link_to_anchors(key_lists: DataFrame) -> DataFrame:
    """Link each set to the anchors of its shared keys, so that any two similar sets have an anchor in common.

    Each list drops its ``spare`` most frequent keys, so shared boilerplate alone does not link documents.
    """
    shared = _with_key_stats(
        key_lists.select("list_id", explode("keys").alias("key"))
    ).filter(col("holders") > 1)
    most_frequent_first = sort_array(
        collect_list(struct("holders", "key", "anchor")), asc=False
    )
    anchors_by_list = shared.groupBy("list_id").agg(
        most_frequent_first["anchor"].alias("anchors")
    )
    required_anchors = array_distinct(
        F.slice("anchors", col("spare") + 1, size("anchors"))
    )
    return (
        anchors_by_list.join(key_lists, "list_id")
        .select("digest", explode(required_anchors).alias("anchor"))
        .distinct()
    )


def _drop_singleton_groups(
    members: DataFrame, group_col: str, work_dir: str
) -> DataFrame:
    """Add each group's size as ``sets`` and drop groups with a single member."""
    sizes = (
        members.groupBy(group_col).agg(count("*").alias("sets")).filter(col("sets") > 1)
    )
    return LookupTable(sizes, group_col, work_dir).attach_to(members)


def assign_blocks(key_lists: DataFrame, work_dir: str) -> DataFrame:
    """Return the ``blocks`` of each ``digest`` with a candidate match, as size (``sets``) and id, largest first.

    ``key_lists`` has one row per list of blocking keys: ``list_id``, ``keys``, ``spare`` and the set's ``digest``.

    Sets that share an anchor always share a block. Each set votes for its largest anchor (``home``), and an anchor is
    reassigned to the block chosen by a majority of its sets. The anchors of a near-duplicate cluster therefore merge
    into one block, while a chain produces many small blocks.
    """
    links = _drop_singleton_groups(
        materialize(_link_to_anchors(key_lists), work_dir), "anchor", work_dir
    )
    largest_anchor = F.max(struct("sets", "anchor")).over(Window.partitionBy("digest"))[
        "anchor"
    ]
    votes = (
        links.withColumn("home", largest_anchor)
        .groupBy("anchor", "sets", "home")
        .count()
    )
    reassignments = votes.filter(
        (2 * col("count") > col("sets")) & (col("home") != col("anchor"))
    )
    reassigned = LookupTable(
        reassignments.select("anchor", "home"), "anchor", work_dir
    ).attach_to(links, "left")
    members = materialize(
        reassigned.select(
            "digest", coalesce("home", "anchor").alias("block")
        ).distinct(),
        work_dir,
    )
    largest_first = sort_array(collect_list(struct("sets", "block")), asc=False)
    return (
        _drop_singleton_groups(members, "block", work_dir)
        .groupBy("digest")
        .agg(largest_first.alias("blocks"))
    )

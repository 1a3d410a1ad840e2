"""Connectivity in graphs that are too large for one task."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.kernels.contraction import coalesce_batches, local_components, local_reach
from lotline.operators.skew import lookup
from lotline.runtime import checkpoint, checkpoint_with_count, task_count_for_rows

LINKS_PER_TASK = 1_000_000

_STEPS_PER_CHECKPOINT = 4


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected links ``(src, dst)`` to the representative node of its ``component``.

    Each iteration finds the connected components within each partition and contracts them to single
    nodes. Representatives are chosen by a hash that is reseeded every iteration, so even a single long
    chain shrinks by a constant factor each time (Boegeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    links, num_links = checkpoint_with_count(_normalize_undirected_links(links))
    for seed in count():
        num_tasks = task_count_for_rows(links.sparkSession, num_links, links_per_task)
        ranked = links.withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("src", "dst")
            }
        )
        partitioned_links = (
            ranked.repartitionByRange(num_tasks, "src", "dst")
            if num_tasks > 1
            else ranked.coalesce(1)
        )
        labels = partitioned_links.mapInArrow(
            lambda batches: map(
                local_components, coalesce_batches(batches, links_per_task)
            ),
            "node long, component long",
        )
        if num_tasks == 1:
            mappings.append(checkpoint(labels))
            break
        representative = F.min_by(
            "component", F.xxhash64(F.lit(seed), "component")
        ).alias("component")
        mappings.append(checkpoint(labels.groupBy("node").agg(representative)))
        links, num_links = checkpoint_with_count(
            _normalize_undirected_links(
                relabel(relabel(links, "src", mappings[-1]), "dst", mappings[-1])
            )
        )
    return reduce(
        lambda acc, mapping: relabel(mapping, "component", acc), reversed(mappings)
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs. Isolated nodes keep their own ID."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, labels, [column])
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def propagate_labels(
    seeds: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``(node, label)`` seeds and every pair reachable from them along directed links ``(src, dst)``.

    Runs a breadth-first search in which each task fully traverses its own partition of the links.
    Cycles are safe because only unvisited pairs are expanded.
    """
    links, num_links = checkpoint_with_count(links.select("src", "dst").distinct())
    if not num_links:
        return seeds
    num_tasks = task_count_for_rows(links.sparkSession, num_links, links_per_task)
    partitioned_links = links.withColumn(
        "share", F.pmod(F.xxhash64("src", "dst"), num_tasks)
    )
    node_partitions = partitioned_links.select(
        F.col("src").alias("node"), F.col("share").alias("entrance")
    ).distinct()
    visited = frontier = seeds = checkpoint(seeds.select("node", "label"))
    for step in count(1):
        grouped_frontier = frontier.join(node_partitions, "node").groupBy("entrance")
        reached = grouped_frontier.cogroup(
            partitioned_links.groupBy("share")
        ).applyInArrow(local_reach, seeds.schema)
        frontier, frontier_size = checkpoint_with_count(
            reached.distinct().join(visited, ["node", "label"], "left_anti")
        )
        visited = visited.union(frontier)
        if num_tasks == 1 or not frontier_size:
            return visited
        if step % _STEPS_PER_CHECKPOINT == 0:
            visited = checkpoint(visited.hint("rebalance"))


def _normalize_undirected_links(links: DataFrame) -> DataFrame:
    ordered = links.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return ordered.filter(F.col("src") != F.col("dst")).distinct()

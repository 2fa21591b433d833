"""Connected components by star contraction (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014).

The paper's small-star step is replaced by a per-partition union-find, which contracts the graph at least as much.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.batches import map_rows
from spotwatt.llm.frames import stored
from spotwatt.operators.frames import join_dimension
from spotwatt.runtime import rows_per_task

_STAR_EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``links`` should be a materialised edge list of integer pairs.
    """
    n_partitions = max(math.ceil(links.count() / rows_per_task(links.sparkSession)), 1)
    stars_df = stored(
        map_rows(links.repartition(n_partitions), _union_find, _STAR_EDGE_SCHEMA),
        "stars",
    )
    while not _are_disjoint(stars_df):
        min_roots_df = stars_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_stars_df = join_dimension(
            stars_df, min_roots_df, ["root"], "left"
        ).select("node", F.coalesce("lowest", "root"))
        stars_df = stored(
            map_rows(
                large_stars_df.repartition(n_partitions, "node"),
                _union_find,
                _STAR_EDGE_SCHEMA,
            ),
            "stars",
        )
    return stars_df


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every leaf node has exactly one root and is not itself a root."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, true, root, false) as (node, is_leaf)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) and count(*) > 1 as tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _union_find(links: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent_node = parent[node]
            parent[node] = parent.get(parent_node, parent_node)
            node = parent[node]
        return node

    for edge in links:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    return ((node, find_root(node)) for node in list(parent))

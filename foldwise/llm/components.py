"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, every task contracts its local edges, so few iterations are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.kernels.hamming import contract
from foldwise.operators.partitioning import join_lookup_table
from foldwise.sources.workspace import materialize, measure

LINK_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns and is undirected. Edges are partitioned round-robin and
    neighbours are only ever aggregated, so node degree is not limited.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        pending = measure(edges)
        partitioned = pending.rows.repartition(
            max(pending.n_rows // links_per_task + 1, parallelism)
        )
        edges = materialize(partitioned.mapInArrow(contract, LINK_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    symmetric = edges.union(edges.select("root", "node"))
    node_stats = symmetric.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("n")
    )
    return (
        node_stats.filter((F.col("least") < F.col("node")) & (F.col("n") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = measure(_min_root_per_node(edges).withColumnRenamed("node", "root"))
    joined = join_lookup_table(edges, min_roots, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = measure(_min_root_per_node(edges))
    joined = join_lookup_table(edges, min_roots, ["node"]).filter(
        F.col("root") != F.col("least")
    )
    return (
        joined.select("root", "least")
        .union(min_roots.rows)
        .toDF("node", "root")
        .distinct()
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))

"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from axlewatch.llm.frames import skew_aware_join
from axlewatch.runtime import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. Every step is materialized, so losing an executor requires
    recomputing at most one step.
    """
    edges = _orient_edges(edge_list.toDF("node", "other"))
    while True:
        edges = materialize(edges)
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbour_stats = materialize(_aggregate_neighbours(symmetric_edges))
        is_leaf = col("least") < col("node")
        n_edges, n_unconverged = neighbour_stats.agg(
            F.sum("n_rows"), count_if(is_leaf & (col("n_rows") > 1))
        ).first()
        if not n_unconverged:
            return neighbour_stats.where(is_leaf).select(
                "node", col("least").alias("root")
            )

        large_star = skew_aware_join(
            symmetric_edges.where("other > node"), neighbour_stats, "node", n_edges
        )
        edges = materialize(
            large_star.select("other", least("least", "node"))
            .toDF("node", "other")
            .distinct()
        )
        small_star = skew_aware_join(
            edges, _aggregate_neighbours(edges), "node", n_edges
        )
        source_node = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        edges = _orient_edges(
            small_star.select(source_node, "least").toDF("node", "other")
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.where("node != other").select(*endpoints).distinct()


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("n_rows")
    )

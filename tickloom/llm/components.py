"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tickloom.operators.skew import lookup_join
from tickloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` has the columns `node` and `root`. Edges are undirected and may be duplicated; those
    with a null endpoint are ignored. The root of a component has no output row of its own.

    Each iteration attaches a node and its smaller neighbours to their minimum, then applies pointer
    jumping to halve long chains. The edge count never grows. High-degree nodes only go through
    map-side aggregations and joins that adaptive query execution can split, and every iteration
    is materialized to shared storage.
    """
    edges = edges.filter(col("node") != col("root")).select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
        is_reparented = col("root") != col("least")
        parent_edges = lookup_join(edges, min_neighbours, ["node"]).select(
            when(is_reparented, col("root")).otherwise(col("node")).alias("child"),
            col("least").alias("node"),
            is_reparented.alias("rehung"),
        )
        progress = Observation()
        n_changed = count_if(col("rehung") | col("least").isNotNull())
        edges = materialize(
            lookup_join(parent_edges, min_neighbours, ["node"], "left")
            .observe(progress, n_changed.alias("moved"))
            .select(col("child").alias("node"), coalesce("least", "node").alias("root"))
        )
        if edges.isEmpty() or not progress.get["moved"]:
            return edges.distinct()


def with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of `node_col` as `output_col`. An isolated node is its own root."""
    roots = components.select(col("node").alias(node_col), "root")
    joined = df.join(roots, node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")

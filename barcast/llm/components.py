"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from barcast.llm.tables import join_lookup, materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Edges are (`node`, `parent`) rows with `node > parent`. Every iteration is materialized, and the iteration count
    is logarithmic in the length of the longest chain. Edges are grouped only by their larger endpoint to avoid
    skew: the many edges into the hub of a large component never end up in a single task.
    """
    while True:
        min_parents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        shortcut_edges = join_lookup(
            edges, materialize(min_parents, "parents"), ["parent"], "node"
        ).select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            col("grandparent").isNotNull().alias("moved"),
        )
        distinct_edges = shortcut_edges.groupBy("node", "parent").agg(
            F.max("moved").alias("moved")
        )
        with_min_parent = distinct_edges.withColumn(
            "least", F.min("parent").over(Window.partitionBy("node"))
        )
        # Small-star step: keep each node's smallest parent and reattach its other parents to that one.
        is_reparented = col("parent") != col("least")
        edges = materialize(
            with_min_parent.select(
                when(is_reparented, col("parent")).otherwise(col("node")).alias("node"),
                col("least").alias("parent"),
                (col("moved") | is_reparented).alias("moved"),
            ),
            "links",
        )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select("node", col("parent").alias("root"))

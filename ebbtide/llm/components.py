"""Connected components using the alternating star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ebbtide.llm.grouping import materialize_ids


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce materialized ``(doc_id, label)`` edges, ``label < doc_id``, to one star per component.

    Returns one row per node, except for each component's smallest node, which is the ``label``.
    Each iteration takes a node's smallest label as its parent, then links the node and its other
    labels to its grandparent, or to the parent if there is none. This pointer jumping halves long
    chains. Labels are computed by aggregation and the joins read materialized tables, so Spark can
    split the skewed partition of a high-degree node.
    """
    while True:
        parents = materialize_ids(
            edges.groupBy("doc_id").agg(F.min("label").alias("parent"))
        )
        with_ancestors = edges.join(parents, "doc_id").join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        is_parent = col("label") == col("parent")
        updated = with_ancestors.select(
            when(is_parent, col("doc_id")).otherwise(col("label")).alias("doc_id"),
            coalesce("grandparent", "parent").alias("label"),
            (~is_parent | col("grandparent").isNotNull()).alias("moved"),
        )
        edges = materialize_ids(
            updated.groupBy("doc_id", "label").agg(F.max("moved").alias("moved"))
        )
        if not edges.where("moved").count():
            return edges.drop("moved")

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.frames import LookupTable, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with a representative of its component as `label`. Ignore self-loops.

    Each iteration labels every node with whichever of itself and its neighbours has the smallest hash, then
    merges nodes that share a label. This removes a constant fraction of the nodes, even on a long chain, and
    never increases the edge count. Each iteration is materialized to limit recomputation after executor loss.
    """
    contractions: list[LookupTable] = []
    edges_df = _deduplicate_edges(edges_df)
    while not edges_df.isEmpty():
        contraction = LookupTable.of(
            _compute_contraction_labels(edges_df, seed=len(contractions))
        )
        for endpoint in ("a", "b"):
            endpoint_lookup = contraction.reshaped(
                contraction.rows.toDF(endpoint, f"new_{endpoint}")
            )
            edges_df = endpoint_lookup.join_to(edges_df, [endpoint])
        edges_df = _deduplicate_edges(
            edges_df.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )
        contractions.append(contraction)

    if not contractions:
        return edges_df.toDF("node", "label")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined_df = labels.reshaped(labels.rows.toDF("label", "later")).join_to(
            contraction.rows, ["label"], "left"
        )
        labels = contraction.reshaped(
            materialize(
                joined_df.select("node", F.coalesce("later", "label").alias("label"))
            )
        )
    return labels.rows


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.distinct())


def _compute_contraction_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("name")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("name", hash_node("name")).alias("label")
    )

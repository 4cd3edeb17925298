"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from orderscope.llm.stored import store
from orderscope.operators.joins import find_hot_keys, salted_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every endpoint of the `(node, other)` edges.

    Each component is labelled with one of its node ids. Every iteration replaces each node with the
    highest-priority node among itself and its neighbours, until no edges remain. A star centred on
    its smallest node takes one iteration and a chain takes logarithmically many. No component has
    to fit in a single task.
    """
    edges = store(edges.select("node", "other"))
    parent_mappings = []
    while not parent_mappings or not edges.isEmpty():
        parents = store(_select_parent_nodes(edges, len(parent_mappings)))
        parent_mappings.append(parents)
        contracted = _relabel(edges, parents, "node", "other")
        edges = store(
            contracted.filter(col("node") != col("other"))
            .select(greatest("node", "other"), least("node", "other"))
            .toDF("node", "other")
            .distinct()
        )
    labels = parent_mappings.pop()
    while parent_mappings:
        previous_parents = parent_mappings.pop().withColumnRenamed("parent", "other")
        labels = store(
            _relabel(previous_parents, labels, "other").withColumnRenamed(
                "other", "parent"
            )
        )
    return labels.withColumnRenamed("parent", "component")


def _select_parent_nodes(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        # Each ordering lasts two iterations: one centres a star on its highest-priority node, and
        # the next collapses it. Later orderings are hashed because a chain of ascending ids would
        # otherwise contract slowly.
        seed = iteration // 2
        return xxhash64(node_col, lit(seed)) if seed else col(node_col)

    candidate = when(priority("node") < priority("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        explode(array("node", "other")).alias("end"), candidate.alias("first")
    )
    parents = endpoints.groupBy("end").agg(min_by("first", priority("first")))
    return parents.toDF("node", "parent")


def _relabel(edges: DataFrame, parents: DataFrame, *endpoint_cols: str) -> DataFrame:
    """Replace `endpoint_cols` of the materialised edges with their parents, salting hot keys."""
    relabelled = edges
    for endpoint in endpoint_cols:
        opposite_endpoint = "other" if endpoint == "node" else "node"
        hot_keys = find_hot_keys(edges, endpoint)
        parent_lookup = parents.withColumnRenamed("node", endpoint)
        joined = salted_lookup(
            relabelled,
            parent_lookup,
            endpoint,
            "left",
            spread_by=opposite_endpoint,
            hot=hot_keys,
        )
        relabelled = joined.withColumnRenamed("parent", f"{endpoint}_parent")
    replacements = {
        endpoint: coalesce(f"{endpoint}_parent", endpoint) for endpoint in endpoint_cols
    }
    return relabelled.withColumns(replacements).select("node", "other")

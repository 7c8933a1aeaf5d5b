"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, long paths shrink geometrically, and this implementation builds no adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from threadlens.operators.joins import lookup, salted_lookup
from threadlens.operators.skew import HotKeys, hot_keys
from threadlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum ID among each node and its neighbours, and flag star roots and leaves."""
    endpoints = array(
        struct(col("high").alias("node"), lit(True).alias("looks_down")),
        struct(col("low").alias("node"), lit(False).alias("looks_down")),
    )
    in_star = (count_if("looks_down") == 0) | (count("*") == 1)
    return (
        edges.select(inline(endpoints), "low")
        .groupBy("node")
        .agg(F.min("low").alias("least"), in_star.alias("in_star"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_ids = nodes.select(col("node").alias("low"), "least")
    return (
        salted_lookup(edges, min_ids, ["low"], "left")
        .select("high", "least")
        .toDF("high", "low")
    )


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_ids = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup(edges, min_ids, ["high"], "left", hot_nodes)
    return joined.select(new_high, "least").toDF("high", "low")


def connected_components(links: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, labelled by its minimum node ID.

    If the result is only needed temporarily, pass a scratch directory as ``output_dir``.
    """
    edges = links.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    with scratch_folder(links.sparkSession) as scratch:
        while True:
            edges = materialize(edges.distinct(), scratch)
            nodes, metrics = materialize_with_metrics(
                _neighbourhoods(edges), scratch, unsettled=count_if(~col("in_star"))
            )
            if not metrics["unsettled"]:
                components = nodes.select("node", col("least").alias("component"))
                return materialize(components, output_dir)
            edges = _small_star(
                _large_star(edges, nodes).distinct(), hot_keys(edges, ["high"])
            )

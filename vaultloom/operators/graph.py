"""Graph algorithms that traverse links to any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits executor loss to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultloom.functions.rows import all_not_null
from vaultloom.operators.relational import lookup_join, union_by_name
from vaultloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its smallest reachable node, as ``component``.

    The smallest node of each component is omitted. This is the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with each node's
    neighbours aggregated instead of collected into a list.
    """
    src, dst = edges.columns
    pairs = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
    pairs = materialize(
        pairs.filter("node != lower").distinct().withColumn("moved", F.lit(True)),
        "edges",
    )
    while not pairs.filter("moved").isEmpty():
        pairs = materialize(_small_star(_large_star(pairs)), "edges")
    return pairs.select("node", F.col("lower").alias("component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = lookup_join(edges, min_neighbours, ["lower"])
    return joined.selectExpr(
        "node", "coalesce(least, lower) AS lower", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    rewired = lookup_join(
        edges, _find_min_neighbours(edges), ["node"], "inner"
    ).selectExpr(
        "if(lower = least, node, lower) AS node",
        "least AS lower",
        "moved OR lower != least AS moved",
    )
    return rewired.groupBy("node", "lower").agg(F.bool_or("moved").alias("moved"))


def components_by_shared_values(
    rows: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Label each key with the smallest key connected to it through equal ``values``, as ``component``.

    Rows with a null in any of the values create no edges. Each value is first mapped to its smallest
    key, so only keys that bridge two such representatives take part in the iterations.
    """
    min_keys = (
        rows.filter(all_not_null(values))
        .groupBy(*values)
        .agg(F.min(key).alias("holder"))
    )
    edges = lookup_join(rows.select(key, *values), min_keys, values).select(
        key, F.coalesce("holder", key).alias("holder")
    )
    edges = materialize(edges.distinct(), "holders")
    representatives = edges.groupBy(key).agg(
        F.min("holder").alias("node"), F.count("*").alias("holders")
    )
    bridges = lookup_join(
        edges, representatives.filter("holders > 1"), [key], "inner"
    ).select("holder", "node")
    return lookup_join(representatives, connected_components(bridges), ["node"]).select(
        key, F.coalesce("component", "node").alias("component")
    )


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` pointers from each ``node`` to its root. Requires one pointer per node and no self-loops.

    A path ends at a node without a pointer, which is the ``root``, or on entering a cycle, whose
    smallest node is then the root. ``hops`` counts the pointers followed.
    """
    paths, has_cycles = _run_pointer_jumping(pointers)
    acyclic_paths = paths.filter("ended").selectExpr(
        "node", "target AS root", "hops", "false AS ends_in_cycle"
    )
    if not has_cycles:
        return acyclic_paths
    cyclic_paths = paths.filter("NOT ended")
    cycle_nodes = cyclic_paths.join(
        cyclic_paths.select(F.col("target").alias("node")).distinct(), "node"
    )
    cycle_nodes = materialize(
        cycle_nodes.selectExpr(
            "node", "least AS root", "0L AS hops", "true AS ends_in_cycle"
        ),
        "cycles",
    )
    entry_paths, _ = _run_pointer_jumping(
        pointers.join(cyclic_paths, "node", "left_semi").join(
            cycle_nodes, "node", "left_anti"
        )
    )
    cycle_roots = cycle_nodes.selectExpr("node AS target", "root", "ends_in_cycle")
    return union_by_name(
        acyclic_paths,
        cycle_nodes,
        lookup_join(entry_paths, cycle_roots, ["target"], "inner").select(
            *acyclic_paths.columns
        ),
    )


def _run_pointer_jumping(pointers: DataFrame) -> tuple[DataFrame, bool]:
    """Double each path's length until it terminates or cycles. Return the paths and whether any cycle exists.

    Cyclic paths have converged when an iteration terminates no path, lowers no path's ``least`` node
    and leaves the distinct target count unchanged. Those targets are then exactly the nodes on cycles.
    """
    paths = materialize(
        pointers.selectExpr(
            "node", "target", "1L AS hops", "node AS least", "false AS ended"
        ),
        "walks",
    )
    prev_target_count = None
    while True:
        next_paths = paths.select(
            F.col("node").alias("target"), F.struct(*paths.columns).alias("next")
        )
        doubled = lookup_join(paths, next_paths, ["target"]).selectExpr(
            "node",
            "coalesce(next.target, target) AS target",
            "hops + coalesce(next.hops, 0) AS hops",
            "least(least, next.least) AS least",
            "coalesce(next.ended, true) AS ended",
            "NOT ended AND (coalesce(next.ended, true) OR next.least < least) AS progressed",
        )
        materialized = materialize(doubled, "walks")
        paths = materialized.drop("progressed")
        target_count, progressed = materialized.selectExpr(
            "count(DISTINCT target) FILTER (WHERE NOT ended)", "bool_or(progressed)"
        ).first()
        if target_count == 0 or (target_count == prev_target_count and not progressed):
            return paths, target_count > 0
        prev_target_count = target_count

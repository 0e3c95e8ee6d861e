"""Rigs: connected components of cubes that share needed cameras."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.completion import current_requests, requirements
from tessera.operators.dealing import by_frame
from tessera.session import checkpoint_root

#: A camera needed by more than this many distinct cubes is a hub and links nothing.
DEFAULT_HUB = 100


def cube_links(requests: DataFrame, hub: int = DEFAULT_HUB) -> tuple[DataFrame, DataFrame]:
    """(cubes with a current request, undirected star edges between linked cubes).

    Cubes sharing a non-hub camera at one frame are linked; each such
    (ts, cam_id) group contributes a star from its smallest cube to the
    others, never all pairs.  Requests are dealt by frame, so a task holds a
    bounded number of needs and they are not sent on.
    """
    need = by_frame(requests, lambda dealt: requirements(current_requests(dealt)).select("ts", "cube_id", "cam_id"))
    hubs = (need.select("cam_id", "cube_id").distinct().groupBy("cam_id")
            .agg(F.count(F.lit(1)).alias("_cubes")).filter(F.col("_cubes") > hub)
            .select("cam_id"))
    anchor = F.min("cube_id").over(Window.partitionBy("ts", "cam_id"))
    edges = (need.join(F.broadcast(hubs), "cam_id", "left_anti")
             .select(F.col("cube_id").alias("a"), anchor.alias("b")))
    return requests.select("cube_id").distinct(), edges


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sums of an edge table (one row reaches the driver)."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        F.sum(F.hash("b", "a").cast("bigint"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (columns ``a`` and ``b``).

    ``root`` is the smallest node of the component.  Each round first links
    the larger neighbours of every node to its smallest neighbour, then the
    smaller ones, which keeps connectivity and never adds edges.  It runs
    until the edge table stops changing, a logarithmic number of rounds, with
    no cap.  Every round is checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint(eager=True))
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.join(low, "a").filter(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        links = (smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .filter(F.col("a") != F.col("b")).distinct().checkpoint(eager=True))
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(roots.select("node", F.col("node").alias("root"))))


def rig_components(requests: DataFrame, hub: int = DEFAULT_HUB) -> DataFrame:
    """cube_id, component (smallest cube id in its rig), size (cubes in the rig)."""
    cubes, edges = cube_links(requests, hub)
    roots = component_roots(edges).withColumnRenamed("node", "cube_id")
    labels = (cubes.join(roots, "cube_id", "left")
              .select("cube_id", F.coalesce("root", "cube_id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "component").select("cube_id", "component", "size")

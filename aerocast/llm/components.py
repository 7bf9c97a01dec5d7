"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from aerocast.llm.scratch import Scratch


def _followed(roots: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, root`` with each chain of roots followed to its end; every pass doubles the distance."""
    step = 0
    roots = scratch.write(roots, f"{name}-0")
    while True:
        further = roots.select(F.col("node").alias("via"), F.col("root").alias("next"))
        step += 1
        moved = scratch.write(roots.join(further, roots.root == further.via).select(
            "node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, root`` of every node in ``links`` (columns ``a, b``); the root is the component's smallest node.

    Each round points every node at its smallest neighbour, follows these chains to
    their ends and goes on with the links between different ends.  A link within a
    group that has met is thus read once, however large the group.  Hot nodes are
    summed up before the shuffle, and no component is gathered in one place.
    """
    between = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    links = scratch.write(links.where("a != b").select(*between("a", "b")).distinct(), f"{name}-links0")
    roots, level = None, 0
    while True:
        lower = F.array(F.struct(F.col("b").alias("node"), F.col("a").alias("root")), F.struct(F.col("a").alias("node"), F.col("a").alias("root")))
        near = _followed(links.select(F.explode(lower).alias("m")).groupBy("m.node").agg(F.min("m.root").alias("root")), scratch, f"{name}-{level}")
        side = lambda s: near.select(F.col("node").alias(s), F.col("root").alias(f"{s}_root"))
        apart = links.join(side("a"), "a").join(side("b"), "b").where("a_root != b_root").select(*between("a_root", "b_root")).distinct()
        level += 1
        links = scratch.write(apart, f"{name}-links{level}")
        scratch.drop(f"{name}-links{level - 1}")
        if roots is None:
            roots = near
        else:
            end = near.select(F.col("node").alias("via"), F.col("root").alias("end"))
            roots = scratch.write(roots.join(end, roots.root == end.via, "left").select("node", F.coalesce("end", "root").alias("root")), f"{name}-{level}-roots")
        if links.isEmpty():
            scratch.drop(f"{name}-links{level}")
            return roots

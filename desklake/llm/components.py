"""Connected components of a link table, by alternating star contraction.

Each step replaces links by links to smaller neighbours, first towards larger nodes, then towards
smaller ones, until every node links straight to the smallest node of its component. The number of
steps grows with the logarithm of the longest chain. Links stay in distributed tables throughout; a
node with very many links is split by the skew-tolerant join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from desklake.llm.stored import Stored, join_hot


def _fingerprint(links: DataFrame) -> tuple:
    mixed = F.xxhash64("hi", "lo")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftrightunsigned(mixed, 24)), F.bit_xor(mixed)).first())


def _towards_smaller(links: DataFrame) -> DataFrame:
    """One contraction over links ``hi > lo``: larger neighbours first, then smaller ones."""
    both = (links.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
            .unionByName(links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    large = join_hot(both.where("v > u"), least, ["u"]).select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    low = large.groupBy("hi").agg(F.min("lo").alias("m"))
    onward = join_hot(large, low, ["hi"]).where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return onward.unionByName(low.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(links: DataFrame, tables: Stored) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches, itself included) of every node in the
    two columns of ``links``. Loops, repeated links and NULL ends are ignored; nodes without a link to
    another node do not appear."""
    a, b = (F.col(c) for c in links.columns[:2])
    now = tables.keep(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    mark = _fingerprint(now)
    while mark[0]:
        then = tables.keep(_towards_smaller(now))
        seen, mark = mark, _fingerprint(then)
        tables.drop(now)
        now = then
        if seen == mark:
            break
    roots = now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)

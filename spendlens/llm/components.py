"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import stored


def _links(a, b) -> list:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id in
    the links ``a``-``b``, apart from the smallest ids themselves.

    Alternates two steps until nothing changes: every id's larger neighbours
    are tied to its smallest neighbour, then its smaller ones are. The number
    of rounds grows with the logarithm of the graph's size. Smallest
    neighbours are stored before they are joined, so that adaptive execution
    can split the join on an id with very many links.
    """
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    now = stored(links.filter(a != b).select(*_links(a, b)).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before or not state[0]:
            return now.select(a.alias("id"), b.alias("component_id"))
        before = state
        both = now.union(now.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low"))
                        .select("a", F.least(a, low).alias("low")), "lowest")
        large = stored(both.filter(b > a).join(lowest, "a")
                       .select(b.alias("a"), low.alias("b")).distinct(), "links")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(a.alias("a"), low.alias("b")), F.struct(b.alias("a"), low.alias("b"))))
            .alias("link")).select("link.*").filter(a != b)
        now = stored(small.distinct(), "links")

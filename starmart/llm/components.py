"""Connected components of a graph of links that may have hubs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import discard, store


#: Ids that one union-find holds, which bounds a task's memory.
HELD = 500_000


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over about ``HELD`` ids at once: each id with the smallest id it is joined to."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while root.setdefault(top, top) != top:
            top = root[top]
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    def stars() -> pd.DataFrame:
        pairs = [(x, find(x)) for x in root]
        return pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if len(root) >= HELD:
            yield stars()
            root.clear()
    yield stars()


def _settled(stars: DataFrame) -> bool:
    """Whether each id has one smaller id, which has none itself."""
    ends = stars.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(stars.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def _with_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``least``, the smallest b of each a; sums up in each task, so hubs are cheap."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """One row (id, component) per linked id; ``component`` is the smallest id reachable.

    ``links`` has columns a and b, ids in any order. Union-find joins the links that lie in
    one task, which is all of them if they are few. What it leaves is turned into stars over all
    partitions: alternately each id passes its smallest neighbour on to its larger and to its
    smaller neighbours, until each id has one neighbour that is smaller. Every step is a minimum
    by key and a join that Spark can split at a hub.
    """
    links = links.select("a", "b").where("a <> b")
    tasks = 2 * links.count() // HELD + 1
    stars, path = store(links.coalesce(tasks).mapInPandas(_forest, "a long, b long").distinct(), "links")
    while not _settled(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _with_least(large)
        joined = small.select("a", F.col("least").alias("b")).union(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        old, (stars, path) = (stars, path), store(joined.distinct(), "links")
        discard(*old)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))

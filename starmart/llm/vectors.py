"""Near-duplicate vectors by an exact metric range join.

Cosine similarity of at least ``c`` means that unit vectors lie within ``sqrt(2 - 2c)`` of
each other. Pivots deal the vectors of a label into cells, each vector to its nearest pivot.
By the triangle inequality a vector within that distance of one in another cell is no
farther from that cell's border, so only vectors near a border also visit the cells behind
it, and every cell is joined on its own. Large cells are dealt into blocks, and a task
compares one pair of blocks: what it holds is bounded, and no pair is left out.

Equal vectors are one vector with a count from the start. A task returns a number of links
and one joining link per vector, never the pairs of a dense group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.storage import stored

BLOCK = 2_000  # vectors in a block
CELL = 20_000  # vectors for each pivot, up to MAX_PIVOTS
MAX_PIVOTS = 256


def unit(vector: np.ndarray) -> np.ndarray:
    """The vector at length 1, in double precision."""
    vector = np.asarray(vector, np.float64)
    vector = vector / np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def _cells(rows: DataFrame, pivots: list[np.ndarray], reach: float) -> DataFrame:
    """Each vector in its own cell (``home``) and in the later cells whose border is within ``reach``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for size, part in batch.groupby(batch["embedding"].map(len)):
                at = [n for n, p in enumerate(pivots) if len(p) == size]
                units = np.stack([unit(v) for v in part["embedding"]])
                part = part.assign(embedding=list(units), size=size)
                if not at:
                    found.append(part.assign(cell=-1, home=True))
                    continue
                own = np.stack([pivots[n] for n in at])
                near = units @ own.T
                home = near.argmax(axis=1)
                found.append(part.assign(cell=np.array(at)[home], home=True))
                # A pair is joined in the later of its two cells.
                apart = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))[home]
                border = near[np.arange(len(part)), home][:, None] - near
                visits = (border <= reach * apart + 1e-9) & (np.arange(len(at)) > home[:, None])
                row, cell = np.nonzero(visits)
                found.append(part.iloc[row].assign(cell=np.array(at)[cell], home=False))
            if found:
                yield pd.concat(found)[["id", "label", "n", "embedding", "size", "cell", "home"]]

    return rows.mapInPandas(
        run, "id long, label string, n long, embedding array<double>, size int, cell int, home boolean"
    )


def _linked(own: pd.DataFrame, other: pd.DataFrame | None, least: float) -> pd.DataFrame:
    """For each vector its links (copies counted) and the smallest id it is joined to in this task."""
    every = own if other is None else pd.concat([own, other], ignore_index=True)
    ids, n, home = (every[c].to_numpy() for c in ("id", "n", "home"))
    units = np.stack(every["embedding"].to_numpy())
    links = np.zeros((len(every), len(every)), bool)
    cut = len(own)
    if other is None:
        links[:] = units @ units.T >= least
        np.fill_diagonal(links, False)
    else:
        links[:cut, cut:] = units[:cut] @ units[cut:].T >= least
        links[cut:, :cut] = links[:cut, cut:].T
    links &= home[:, None] | home  # two visitors meet elsewhere
    root = np.full(len(every), -1)
    for start in np.argsort(ids):
        if root[start] >= 0 or not links[start].any():
            continue
        front = np.array([start])
        while len(front):
            root[front] = start
            front = np.flatnonzero(links[front].any(axis=0) & (root < 0))
    linked = root >= 0
    return pd.DataFrame({"id": ids[linked], "links": (links @ n)[linked], "root": ids[root[linked]]})


def group_near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vector.

    Only vectors with equal labels link, at a cosine of ``least`` or more. Vectors that are
    NULL, empty, zero, or hold NULL, NaN or infinite numbers, and those without a label or
    id, link with nothing; vectors of different lengths do not link either.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = sound & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    named = rows.withColumn("key", F.when(valid, F.sha2(F.concat_ws(",", "label", F.col("embedding").cast("array<string>")), 256)))
    named = stored(named, "vectors")
    copies = named.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
    distinct = copies.join(
        named.select(F.col("vec_id").alias("id"), "key", "label", "embedding"), ["key", "id"]
    ).dropDuplicates(["id"])
    distinct = stored(distinct.select("id", "label", "n", "embedding"), "distinct-vectors")
    wanted = min(MAX_PIVOTS, math.ceil(distinct.count() / CELL))
    chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(wanted).select("embedding").collect()
    pivots = [unit(r["embedding"]) for r in chosen]
    cells = stored(_cells(distinct, pivots, math.sqrt(max(2 - 2 * least, 0))), "cells")
    place = ["label", "size", "cell"]
    blocks = cells.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = cells.join(blocks, place).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    grid = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")
    )

    def join_blocks(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        i, j = key[-2:]
        if i == j:
            return _linked(part, None, least)
        first = part["own"] == i
        if first.all() or not first.any():
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        return _linked(part[first], part[~first], least)

    found = stored(grid.groupBy(*place, "i", "j").applyInPandas(join_blocks, "id long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    told = copies.join(counts, "id", "left").join(groups, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return named.join(told, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )

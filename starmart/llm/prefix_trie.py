"""The trie of conversations that begin with the same turns.

A conversation becomes a key: for each turn 16 bytes that name its role and text, and 8 for
the size of the text. Equal keys are one sequence. Spark sorts the sequences over all tasks,
and sorted neighbours share the longest beginnings: the number of turns they share is the
depth of the edge between them. Each part joins its sequences by union-find over these edges
from the deepest up, and every join gives a branching node. Runs of nodes without a branch
are one step until they are written.

A node that lies in two parts is a beginning of both a part's last and the next one's first
sequence. Each part contracts what hangs below such nodes to sums, so only one path per
border is left; these paths are merged and get their totals in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.operators.joins import broadcast_if_small

#: Bytes of a key for each turn.
TURN = 24
#: Turns that one part holds, about.
PART_TURNS = 500_000

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    "saved_tokens long, ends_sha256 string"
)
NOTHING = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row (conv_id, key) per conversation, with turns in order; a NULL turn comes first.

    Equal turn numbers are ordered by what the turns hold. NULL roles and texts are empty.
    Only the turns' keys are exchanged, not their texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary"), 256), 1, 32)
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0")
    rows = turns.select("conv_id", F.struct("turn", F.concat(name, size).alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    keys = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["key"])
    return rows.groupBy("conv_id").agg(F.unhex(F.concat_ws("", keys)).alias("key"))


def _digests(copies: DataFrame) -> DataFrame:
    """One row (key, ends) per key: SHA-256 of its conv_ids in order, joined by commas.

    The ids of a key are sorted over all tasks and joined to runs, and one task reads the few
    runs of a key one after the other, so no task holds a key's ids.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.to_pandas()
            found = part.groupby((part["key"] != part["key"].shift()).cumsum(), sort=False)
            told = found.agg(key=("key", "first"), first=("conv_id", "first"), ids=("conv_id", lambda x: ",".join(map(str, x))))
            yield pa.RecordBatch.from_pandas(told, preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None

        def told(key: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends": [state.hexdigest()]})

        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == last:
                    state.update(b",")
                elif last is not None:
                    yield told(last)
                if key != last:
                    last, state = key, hashlib.sha256()
                state.update(ids.encode())
        if last is not None:
            yield told(last)

    ordered = copies.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    joined = ordered.mapInArrow(runs, "key binary, first long, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends string")


def _shared(a: bytes, b: bytes) -> int:
    """The number of turns that two keys begin with alike."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    x, y = (np.frombuffer(k, np.uint8, size) for k in (a, b))
    return int((x != y).argmax()) // TURN


class _Forest:
    """The nodes of one part's sorted sequences, branching ones and ends of sequences only."""

    def __init__(self, keys: list[bytes]) -> None:
        n = len(keys)
        self.depth = [len(k) // TURN for k in keys]
        self.first, self.last = list(range(n)), list(range(n))
        self.parent = [-1] * n
        top = list(range(n))  # of each tree's root in the union-find: its topmost node
        root = list(range(n))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        edges = np.array([_shared(a, b) for a, b in zip(keys, keys[1:])], np.int64)
        for right in (np.argsort(-edges, kind="stable") + 1).tolist():
            depth = int(edges[right - 1])
            a, b = find(right - 1), find(right)
            node = top[a]
            if self.depth[node] > depth:
                node = self._add(depth, self.first[node])
                self.parent[top[a]] = node
            self.parent[top[b]] = node
            self.last[node] = self.last[top[b]]
            root[b] = a
            top[a] = node
        if self.depth[top[find(0)]]:
            under = top[find(0)]
            self.parent[under] = self._add(0, 0)
            self.last[-1] = n - 1

    def _add(self, depth: int, first: int) -> int:
        self.depth.append(depth)
        self.first.append(first)
        self.last.append(first)
        self.parent.append(-1)
        return len(self.depth) - 1


def _part_nodes(part: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one part; those that other parts may hold too have a ``node`` name and sums so far.

    A complete node below such a node has the other's name as ``above``.
    """
    part = part.sort_values("key", ignore_index=True)
    keys, count = part["key"].tolist(), np.append(0, np.cumsum(part["n"].to_numpy()))
    left, right = (int(part[c].iloc[0]) for c in ("left", "right"))
    forest, ids, ends = _Forest(keys), part["id"].to_numpy(), part["ends"].tolist()
    children, leaves, saved, least = ([0] * len(forest.depth) for _ in range(4))
    below = [[] for _ in forest.depth]
    for node, parent in enumerate(forest.parent):
        if parent >= 0:
            below[parent].append(node)
    order = np.argsort(-np.array(forest.depth), kind="stable").tolist()
    for node in order:
        least[node] = min([least[c] for c in below[node]] + ([int(ids[node])] if node < len(keys) else []))
    starts, stops = _names(keys[0], left), _names(keys[-1], right)

    def name(node: int, at: int) -> bytes | None:
        """The name of the node at a depth on a tree node's run, if other parts may hold it."""
        if forest.first[node] == 0 and at < len(starts) or at == 0:
            return starts[at]
        return stops[at] if forest.last[node] == len(keys) - 1 and at < len(stops) else None

    rows: list[tuple] = []
    for node in order:
        depth, first, parent = forest.depth[node], forest.first[node], forest.parent[node]
        top = forest.depth[parent] + 1 if parent >= 0 else 0
        n = int(count[forest.last[node] + 1] - count[first])
        end = ends[node] if node < len(keys) else NOTHING
        n_children, n_leaves, total = children[node], leaves[node], saved[node]
        if not n_children and not name(node, depth):
            n_leaves = 1
        for at in range(depth, top - 1, -1):
            size = int.from_bytes(keys[first][at * TURN - 8 : at * TURN], "big") if at else 0
            own, above = name(node, at), name(node if at > top else parent, at - 1) if at else None
            if own:
                rows.append((least[node], at, None, n, n_children, n_leaves, total, end, own, above, size))
                n_children = n_leaves = total = 0
            else:
                total += (n - 1) * size
                up = least[node if at > top else parent]
                rows.append((least[node], at, up, n, n_children, n_leaves, total, end, None, above, size))
                n_children = 1
            end = NOTHING
        if parent >= 0 and not own:
            children[parent] += 1
            leaves[parent] += n_leaves
            saved[parent] += total
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return pd.DataFrame(rows, columns=[*names, "node", "above", "size"]).astype({"parent_conv_id": "Int64"})


def _names(key: bytes, depth: int) -> list[bytes]:
    """A name for each beginning of a key, up to a depth."""
    state, found = hashlib.blake2b(digest_size=16), []
    for at in range(depth + 1):
        found.append(state.digest())
        state.update(key[at * TURN : (at + 1) * TURN])
    return found


def _finish(paths: pd.DataFrame) -> pd.DataFrame:
    """Totals of the nodes on the borders between parts, each of which is one row."""
    paths = paths.sort_values("depth", ascending=False, ignore_index=True)
    at = {name: row for row, name in enumerate(paths["node"])}
    above = [at.get(name, -1) for name in paths["above"]]
    children, leaves, saved = (paths[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    own = ((paths["n_convs"] - 1) * paths["size"]).tolist()
    for row, up in enumerate(above):
        leaves[row] += not children[row]
        saved[row] += own[row]
        if up >= 0:
            children[up] += 1
            leaves[up] += leaves[row]
            saved[up] += saved[row]
    ids = paths["conv_id"].tolist()
    parents = pd.array([None if up < 0 else ids[up] for up in above], "Int64")
    return paths.assign(parent_conv_id=parents, n_children=children, n_leaves=leaves, saved_tokens=saved)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) to whole ones.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids,
    those of conversations without turns. Each row is a node of the trie:

    - conv_id: the smallest member, where members are the conversations that begin so
    - depth: the number of turns; parent_conv_id: the conv_id of the node one turn up
    - n_convs: members; n_children: nodes one turn down; n_leaves: nodes without children from here down
    - saved_tokens: bytes of text that need not be processed again if every turn from here down
      is processed once for all its members
    - ends_sha256: SHA-256 of the conv_ids that end here, in order and joined by commas

    Without conversations there are no nodes. Rows without a conv_id are left out. Repeated
    turns count as often as they occur. A conversation's key must fit into a row: it takes
    24 bytes a turn, whatever the size of its texts.
    """
    turns = turns.where("conv_id is not null")
    keyed = stored(sequences(turns, conversations), "conversation-keys")
    groups = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("id"))
    groups = stored(groups, "sequences")
    copied = groups.where("n > 1").select("key")
    ends = stored(_digests(keyed.join(copied, "key", "left_semi")), "ends")
    alone = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    told = groups.join(ends, "key", "left").withColumn("ends", F.coalesce("ends", alone))
    amount = groups.agg(F.sum(F.octet_length("key") + TURN)).first()[0] or 0
    shuffles = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffles, amount // (TURN * PART_TURNS) + 1)
    dealt = told.repartitionByRange(parts, "key").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "sorted-sequences")
    borders, before = [], None
    edges = dealt.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part")
    for part, low, high in edges.toLocalIterator():  # a row per part
        shared = 0 if before is None else _shared(before, low)
        if borders:
            borders[-1][2] = shared
        borders.append([part, shared, 0])
        before = high
    sides = turns.sparkSession.createDataFrame(borders, "part int, left int, right int")
    schema = NODE + ", node binary, above binary, size long"
    nodes = stored(dealt.join(F.broadcast(sides), "part").groupBy("part").applyInPandas(_part_nodes, schema), "nodes")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    end = F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256")
    paths = nodes.where("node is not null").groupBy("node", "above", "depth", "size").agg(F.min("conv_id").alias("conv_id"), *totals, end)
    top = stored(paths.groupBy().applyInPandas(_finish, schema), "shared-nodes")
    names = broadcast_if_small(top.select(F.col("node").alias("above"), F.col("conv_id").alias("up")))
    hanging = nodes.where("node is null and above is not null").join(names, "above")
    columns = [c.split()[0] for c in NODE.split(",")]
    return (
        nodes.where("node is null and above is null")
        .select(columns)
        .union(hanging.withColumn("parent_conv_id", F.col("up")).select(columns))
        .union(top.select(columns))
    )


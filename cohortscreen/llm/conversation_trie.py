"""The tree of conversations that begin alike, to see what a shared cache of their beginnings would save.

Conversations are sorted by their turns and dealt to shards by range, so that those that begin alike
lie side by side. Each shard numbers its turns and grows a ternary search tree over the numbers: a node
branches to smaller and larger turns at the same depth, and to the turns that follow. Inserting the
middle conversation of every range first keeps it balanced. One pass back over the nodes adds up members,
leaves and savings. Beginnings that reach over a shard's borders are in several trees, and merge last.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.llm.staging import staged

KEY = 32  # characters that stand for a turn: the hash of its role and text
ROOT = hashlib.md5(b"").hexdigest()
TURNS_PER_SHARD = 200_000

NODES = "node string, parent string, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, shared boolean"


class TurnTree:
    """A ternary search tree over turn numbers, its nodes in lists; node 0 is the empty beginning."""

    def __init__(self):
        self.turn, self.parent = [-1], [-1]
        self.smaller, self.larger, self.first = [0], [0], [0]  # 0: none

    def _branch(self, links: list[int], at: int, turn: int, parent: int) -> int:
        if not links[at]:
            links[at] = len(self.turn)
            self.turn.append(turn)
            self.parent.append(parent)
            for empty in (self.smaller, self.larger, self.first):
                empty.append(0)
        return links[at]

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes of the conversation's beginnings, from the empty one to the whole."""
        path = [0]
        for turn in turns:
            parent = path[-1]
            at = self._branch(self.first, parent, turn, parent)
            while turn != self.turn[at]:
                at = self._branch(self.smaller if turn < self.turn[at] else self.larger, at, turn, parent)
            path.append(at)
        return path


def _middle_first(n: int) -> Iterator[int]:
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _common_turns(a: str, b: str | None) -> int:
    """How many turns two conversations share at their beginnings; -1 without a second one."""
    if b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * KEY] == b[: middle * KEY] else (low, middle - 1)
    return low


def shard_nodes(shard: pd.DataFrame, before: str | None, after: str | None) -> pd.DataFrame:
    """The nodes of one shard's distinct conversations; ``before`` and ``after`` are its neighbours' nearest ones.

    A beginning that ``before`` has too was a new node there. Here it only adds members, so that sums
    over all shards count each node once. ``shared`` marks nodes that may be in other shards.
    """
    shard = shard.sort_values("path", ignore_index=True)
    paths = [[p[i : i + KEY] for i in range(0, len(p), KEY)] for p in shard["path"]]
    number = {turn: i for i, turn in enumerate(sorted({turn for p in paths for turn in p}))}
    tree, nodes = TurnTree(), [[]] * len(paths)
    for i in _middle_first(len(paths)):
        nodes[i] = tree.insert([number[turn] for turn in paths[i]])

    size = len(tree.turn)
    members, smallest, children, leaves, saved, length = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for path, n, conv, chars in zip(nodes, shard["n"], shard["conv_id"], shard["n_chars"]):
        members[path[-1]] += n
        smallest[path[-1]] = conv
        for node, c in zip(path[1:], chars):
            length[node] = c

    known, follows = _common_turns(shard["path"].iat[0], before), _common_turns(shard["path"].iat[-1], after)
    old = set(nodes[0][: known + 1])
    shared = old | set(nodes[-1][: follows + 1])
    continued = nodes[-1][-1] if follows == len(paths[-1]) else None  # it ends here but goes on in the next shard
    ids, depth, running = [ROOT] * size, [0] * size, [hashlib.md5()] * size
    turns = list(number)
    for node in range(1, size):  # parents come before their children
        parent = tree.parent[node]
        running[node] = running[parent].copy()
        running[node].update(turns[tree.turn[node]].encode())
        ids[node], depth[node] = running[node].hexdigest(), depth[parent] + 1
    for node in reversed(range(size)):
        new = node not in old
        leaves[node] += not tree.first[node] and node != continued
        saved[node] += (members[node] - new) * length[node]
        if node:
            parent = tree.parent[node]
            members[parent] += members[node]
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            children[parent] += new
            if smallest[parent] is None or smallest[node] < smallest[parent]:
                smallest[parent] = smallest[node]
    parents = [None] + [ids[p] for p in tree.parent[1:]]
    marks = [node in shared for node in range(size)]
    columns = (ids, parents, depth, smallest, members, children, leaves, saved, marks)
    return pd.DataFrame(dict(zip([c.split()[0] for c in NODES.split(", ")], columns)))


def _ends(conversations: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids in numeric order, joined by commas.

    Ids are joined in blocks first; the task that hashes a node only passes over the blocks.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hashed = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"]):
                if node != current:
                    if current is not None:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = node, hashlib.sha256(ids.encode())
                else:
                    hashed.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, hashed.hexdigest())], columns=["node", "ends_sha256"])

    blocks = conversations.groupBy(F.md5("path").alias("node"), F.floor(F.col("conv_id") / 65536).alias("_block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = blocks.repartition("node").sortWithinPartitions("node", "_block").select("node", "ids")
    return ordered.mapInPandas(digest, "node string, ends_sha256 string")


def beginnings(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct beginning of conversations: its members, and what its subtree would save.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, a missing one
    first, and equal numbers by role and text. A null role or text counts as empty, repeated rows as
    turns of their own; turns that name no conversation belong to none. ``conversations`` may name in
    ``conv_id`` further ones without turns. They only belong to the root, the empty beginning, which is
    there unless there is no conversation at all.

    ``conv_id`` is the smallest member and names the beginning together with ``depth``. A cache keeps a
    shared turn once, so ``saved_tokens`` adds up ``(n_convs - 1)`` times the code points of each last
    text. ``ends_sha256`` covers the ids of the members that end there. A conversation's hashes, 32 bytes
    a turn, and a shard of about ``turns_per_shard`` turns must fit a task.
    """
    plain = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = turns.filter("conv_id is not null").select("conv_id", "turn", plain("role"), plain("text"))
    key = F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text"))
    turn = F.struct(F.row_number().over(order).alias("at"), key.alias("key"), F.char_length("text").cast("bigint").alias("n_chars"))
    said = said.select("conv_id", turn.alias("_turn"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("bigint")).distinct(), allowMissingColumns=True)
    in_order = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    paths = staged(
        in_order.select("conv_id", F.array_join("_turns.key", "").alias("path"), F.col("_turns.n_chars").alias("n_chars")),
        "conversation-paths",
    )

    distinct = paths.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.any_value("n_chars").alias("n_chars")
    )
    n_turns = paths.agg(F.sum(F.size("n_chars"))).first()[0] or 0
    sharded = distinct.repartitionByRange(math.ceil((n_turns + 1) / turns_per_shard), "path")
    sharded = staged(sharded.withColumn("_shard", F.spark_partition_id()), "conversation-shards")
    # One row for each shard.
    beside = Window.orderBy("_shard")
    edges = sharded.groupBy("_shard").agg(F.min("path").alias("_low"), F.max("path").alias("_high")).select(
        "_shard", F.lag("_high").over(beside).alias("before"), F.lead("_low").over(beside).alias("after")
    )

    def grow(shard: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        before, after = (None if pd.isna(edge[c].iat[0]) else edge[c].iat[0] for c in ("before", "after"))
        return shard_nodes(shard, before, after)

    nodes = staged(sharded.groupBy("_shard").cogroup(edges.groupBy("_shard")).applyInPandas(grow, NODES), "conversation-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.filter("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    whole = nodes.filter("not shared").drop("shared").unionByName(merged)

    parents = whole.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        whole.join(parents, "parent", "left").join(_ends(paths), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", none).alias("ends_sha256"))
    )

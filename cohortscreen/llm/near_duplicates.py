"""Near duplicates by the Jaccard similarity of word n-grams, with a prefix-tree join.

All n-gram sets are put in one global order, by how many documents hold an n-gram. Two similar sets
share at least one of their rarest n-grams, so sets without a common one never meet. The others meet
in a trie with the most frequent n-grams first: near copies share long paths there, and the overlap
of a set with a path is counted once for all sets below it. Branches are left out where the n-grams
that remain can't make up the similarity, or where all sets are linked with the probe already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.llm.blocks import BLOCK_BYTES, NO_KEY, Block, RollingHash, mixed, read_counts, to_blocks, with_counts
from cohortscreen.llm.components import connected_components
from cohortscreen.llm.staging import frees_memory, staged

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, one text after another, and where each text begins.

    Words are told apart by ASCII white space and compared with A-Z in lower case. A text of fewer
    words than ``words`` has one n-gram of all its words, and one without words has none.
    """
    data = _LOWER[block.data]
    space = _SPACE[data]
    edges = np.diff(np.concatenate([[True], space]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    word = RollingHash(data).of(starts, ends)
    first = np.searchsorted(starts, block.starts)  # the first word of each text
    owner = np.repeat(np.arange(len(block.keys)), np.diff(first))
    step = np.uint64(0xD6E8FEB86659FD93)
    runs = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * step + word[k : k + len(runs)]
    whole = owner[: len(runs)] == owner[words - 1 :] if len(runs) else np.zeros(0, bool)
    runs, of = mixed(runs[whole]), owner[: len(whole)][whole]
    short = [(i, a, b) for i, (a, b) in enumerate(zip(first, first[1:])) if 0 < b - a < words]
    if short:
        made = [int.from_bytes(hashlib.blake2b(word[a:b].tobytes(), digest_size=8).digest(), "little") for _, a, b in short]
        runs, of = np.append(runs, np.array(made, np.uint64)), np.append(of, [i for i, _, _ in short])
    order = np.lexsort((runs, of))
    runs, of = runs[order], of[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
    return runs[new], np.searchsorted(of[new], np.arange(len(block.keys) + 1))


def _alike(common: int, x: int, y: int, percent: int) -> bool:
    return 100 * common >= percent * (x + y - common)


class _Node:
    """A stretch of n-grams that all sets below share; ``depth`` counts those up to its end."""

    __slots__ = ("path", "bag", "depth", "kids", "ends", "low", "high", "member", "split")

    def __init__(self, path: list[int], depth: int, size: int, member: int):
        self.path, self.bag, self.depth = path, frozenset(path), depth
        self.kids: dict[int, _Node] = {}
        self.ends: list[int] = []
        self.low = self.high = size
        self.member, self.split = member, False


class SetTrie:
    """Sets in global order, joined one by one with those before; ``links`` connects similar sets."""

    def __init__(self, percent: int):
        self.percent, self.root, self.parent = percent, _Node([], 0, 0, 0), []
        self.links: list[tuple[int, int]] = []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, items: list[int]) -> None:
        """Link a set with each group of similar ones before it, and store it."""
        me, size, own = len(self.parent), len(items), frozenset(items)
        self.parent.append(me)
        todo = [(kid, 0) for kid in self.root.kids.values()]
        while todo:
            node, common = todo.pop()
            if not node.split and self.find(node.member) == self.find(me):
                continue
            common += len(node.bag & own)
            best = min(max(node.depth + size - common, node.low), node.high)  # the size that would suit best
            if not _alike(common + min(size - common, best - node.depth), size, best, self.percent):
                continue
            for other in node.ends:
                if self.find(other) != self.find(me) and _alike(common, size, node.depth, self.percent):
                    self.parent[self.find(other)] = self.find(me)
                    self.links.append((other, me))
            todo += [(kid, common) for kid in node.kids.values()]
        self._store(items, me)

    def _store(self, items: list[int], me: int) -> None:
        node, at, size = self.root, 0, len(items)
        while True:
            if node is not self.root:
                node.low, node.high = min(node.low, size), max(node.high, size)
                node.split = node.split or self.find(node.member) != self.find(me)
            if at == size:
                node.ends.append(me)
                return
            kid = node.kids.get(items[at])
            if kid is None:
                leaf = node.kids[items[at]] = _Node(items[at:], size, size, me)
                leaf.ends.append(me)
                return
            same = 0
            while same < len(kid.path) and at + same < size and kid.path[same] == items[at + same]:
                same += 1
            if same < len(kid.path):  # cut the stretch in two
                upper = _Node(kid.path[:same], at + same, kid.low, kid.member)
                upper.high, upper.split = kid.high, kid.split
                kid.path = kid.path[same:]
                kid.bag = frozenset(kid.path)
                upper.kids[kid.path[0]] = kid
                node.kids[items[at]] = kid = upper
            node, at = kid, at + same


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = 5,
    percent: int = 80,
    part_sets: int = 4000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each document, the size of its n-gram set and its ``component_id``.

    Documents link when their sets' intersection is at least ``percent`` of their union; the component
    is the smallest key that links lead to, the document's own included. Equal sets are compared once.
    Documents without words link with nothing. Candidates that hang together are joined in one trie,
    or in tries for all pairs of parts of ``part_sets`` sets where they are more, so no link is lost
    and no task holds more than two parts. Keys are whole numbers, a null key counting as
    the smallest; repeated rows come back repeated.
    """
    blocks = to_blocks(documents, key, text, block_bytes)

    def identity(items: np.ndarray) -> int:
        return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)

    @frees_memory
    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per document, with its set and rare n-grams if others hold some of these."""
        for batch in batches:
            for keys, starts, data, counts in zip(batch["keys"], batch["starts"], batch["data"], batch["counts"]):
                block = Block.unpack(keys, starts, data)
                items, first = shingles(block, words)
                held, seen, rows = read_counts(items, counts), set(), []
                for doc, a, b in zip(block.keys.tolist(), first, first[1:]):
                    n, own, packed, rare = int(b - a), None, None, None
                    if n:
                        own = identity(items[a:b])
                        if own not in seen:
                            seen.add(own)
                            order = np.lexsort((items[a:b], held[a:b]))
                            prefix = order[: n - -(-percent * n // 100) + 1]
                            prefix = prefix[held[a:b][prefix] > 1]
                            if len(prefix):
                                rare = items[a:b][prefix].view(np.int64)
                                packed = items[a:b][order[::-1]].tobytes()
                    rows.append((doc, n, own, packed, rare))
                found = pd.DataFrame(rows, columns=["key", "n", "own", "items", "rare"])
                found["own"] = pd.array([r[2] for r in rows], "Int64")  # floats would cut the names of sets short
                yield found

    sets = with_counts(blocks, lambda block: shingles(block, words)[0])
    sets = staged(
        sets.select("keys", "starts", "data", "counts").mapInPandas(
            candidates, "key bigint, n bigint, own bigint, items binary, rare array<bigint>"
        ),
        "near-duplicate-sets",
    )
    held = sets.filter(F.col("rare").isNotNull())
    rare = held.select("own", F.explode("rare").alias("gram")).distinct()
    hubs = rare.groupBy("gram").agg(F.min("own").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    meeting = rare.join(hubs, "gram").select(F.col("own").alias("a"), F.col("hub").alias("b"))
    groups = staged(connected_components(meeting), "near-duplicate-candidates")

    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / part_sets).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = groups.join(parts, "component").withColumn("p", part).withColumn("q", other)
    dealt = dealt.select("node", "component", F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"))
    single = held.select(F.col("own").alias("node"), "items").join(groups, "node", "left_semi")
    single = single.groupBy("node").agg(F.first("items").alias("items"))

    @frees_memory
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        trie = SetTrie(percent)
        for items in rows["items"]:
            trie.add(np.frombuffer(items, np.uint64).tolist())
        nodes = rows["node"].tolist()
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in trie.links], columns=["a", "b"])

    links = dealt.join(single, "node").groupBy("component", "p", "q").applyInPandas(join, "a bigint, b bigint")
    linked = connected_components(staged(links, "near-duplicate-links"))
    own = sets.filter("own is not null").groupBy("own").agg(F.min("key").alias("first"))
    own = staged(own.join(linked.withColumnRenamed("node", "own"), "own", "left").withColumn(
        "component", F.coalesce("component", "own")
    ), "near-duplicate-members")
    least = own.groupBy("component").agg(F.min("first").alias("component_id"))
    named = own.join(least, "component").select("own", "component_id")
    return sets.select("key", "n", "own").join(named, "own", "left").select(
        F.nullif("key", F.lit(NO_KEY)).alias(key),
        F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "key"), F.lit(NO_KEY)).alias("component_id"),
    )

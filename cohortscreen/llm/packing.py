"""Packing documents into training sequences that all show the same mixture of sources.

The documents of each source queue up, and in every sequence each queue may send tokens in proportion to
its source's share of the whole. Fractions of a token that it could not send carry over to the next
sequence (deficit round-robin). Documents are cut where a queue's turn ends. What a queue has earned up
to any sequence follows from its share alone, so every task can place its own documents, and the
tokens themselves are never shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.llm.staging import frees_memory, source_key, staged

BATCH_ROWS = 256  # documents that a task holds as Python objects at a time
ENDING = re.compile(r"(.*[^\W\d_])([!#$%&()*+,\-./:;<=>?@\[\\\]^{|}~]+)", re.DOTALL)
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(f"[{LETTERS}]+")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return Tokenizer.from_file(path)


class _Words(dict):
    """The packed token ids of each word seen, for tokenizers that drop white space.

    Such a tokenizer treats the words of a text one by one, and letters apart from the punctuation
    behind them, so each form is tokenized once. Lower-case Latin letters need no preparation, and if the
    tokenizer keeps a run of them whole, its model gets such words directly.
    """

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        tokenizer = _tokenizer(path)
        self.encode, self.model, self.limit = tokenizer.encode, tokenizer.model, limit
        self.symbols, self.direct = {}, False
        if tokenizer.pre_tokenizer:  # it may write each byte as a character of its own
            self.symbols = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LETTERS}
            self.direct = self.model_ids(LETTERS) == self.ids(LETTERS)

    def ids(self, text: str) -> bytes:
        return np.array(self.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def model_ids(self, word: str) -> bytes:
        found = [token.id for token in self.model.tokenize(word if word.isascii() else word.translate(self.symbols))]
        return pack_ids(f"<{len(found)}I", *found)

    def __missing__(self, word: str) -> bytes:
        if len(word) > 100 or "<|" in word:
            return self.ids(word)
        limit = self.limit
        if self.direct and PLAIN.fullmatch(word):
            found = self.model_ids(word)
        elif ending := ENDING.fullmatch(word):
            found = self[ending[1].lower() if ending[1].isascii() else ending[1]] + self[ending[2]]
            limit //= 2  # put together quickly, so plain words get the rest of the room
        elif word.isascii() and word != word.lower():
            found = self[word.lower()]
        else:
            found = self.ids(word)
        if len(self) < limit:  # frequent words come early
            self[word] = found
        return found


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


@lru_cache(maxsize=1)
def _words(path: str) -> _Words:
    return _Words(path)


def word_tokenizer(path: str, end_id: int) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian 32-bit numbers, with ``end_id`` last.

    For tokenizer files that lower-case texts and drop white space.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(text: str) -> bytes:
        words = _words(path)
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" "))) + end

    return encode


class Turns:
    """Which places of which sequences belong to the tokens of each queue.

    The first ``j`` queues together own ``earned(j, s)`` tokens of the first ``s`` sequences: their share,
    rounded down. So shares add up exactly, and a queue is never off by more than a token.
    """

    def __init__(self, totals: list[int], length: int):
        self.length, self.total = length, sum(totals)
        self.ends = [0, *accumulate(totals)]

    def earned(self, queues: int, sequences: int) -> int:
        return min(sequences * self.length, self.total) * self.ends[queues] // self.total

    def sent(self, queue: int, sequences: int) -> int:
        return self.earned(queue + 1, sequences) - self.earned(queue, sequences)

    def pieces(self, queue: int, at: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut ``n`` tokens from place ``at`` of a queue into ``(start, size, sequence, offset)``."""
        sequence = at * self.total // ((self.ends[queue + 1] - self.ends[queue]) * self.length)
        while self.sent(queue, sequence) > at:
            sequence -= 1
        start = 0
        while start < n:
            end = self.sent(queue, sequence + 1)
            if end > at + start:
                size = min(end - at, n) - start
                before = self.earned(queue, sequence + 1) - self.earned(queue, sequence)
                yield start, size, sequence, before + at + start - self.sent(queue, sequence)
                start += size
            sequence += 1


def _large_sources(texts: DataFrame, share: float) -> list[str]:
    """The sources that hold ``share`` of all text or more, so at most ``1 / share`` of them."""
    sizes = staged(texts.groupBy("_source").agg(F.sum(F.octet_length("_text") + 1).alias("_size")), "packing-sources")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    return sorted(r[0] for r in sizes.filter(F.col("_size") >= share * total).select("_source").collect())


def pack(
    documents: DataFrame,
    encode: Callable[[str], bytes],
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    length: int = 4096,
    least: int = 64,
) -> DataFrame:
    """The pieces that documents are cut into, each with its place in a sequence and its ``ids``.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's. Every sequence holds
    each source in proportion to its share of all tokens, to within two tokens; only the last sequence may
    be shorter than ``length``. Sources too small for ``least`` bytes of a sequence share a queue and follow
    each other there in the order of the table. A null text counts as empty, a missing source as a source of
    its own; repeated rows are packed as often as they come.
    """
    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"), source_key(source).alias("_source"))
    large = _large_sources(texts, least / length)
    queue = F.array_position(F.array(*map(F.lit, large)), F.col("_source")) if large else F.lit(0)

    @frees_memory
    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sent = TaskContext.get().partitionId(), [0] * (len(large) + 1)
        for batch in _in_parts(batches):
            ids, counts, before = [], [], []
            for t, q in zip(batch["_text"], batch["_queue"].to_pylist()):
                own = np.frombuffer(encode(t.as_py()), "<u4")
                counts.append(len(own))
                before.append(sent[q])
                sent[q] += len(own)
                ids.append(own.astype("<u2" if own.max(initial=0) < 1 << 16 else "<u4").tobytes())
            columns = {key: batch[key], "_queue": batch["_queue"], "_task": pa.array([task] * len(ids), pa.int32())}
            columns |= {"_before": pa.array(before, pa.int64()), "doc_tokens": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns | {"_ids": pa.array(ids, pa.binary())})

    rows = texts.select(key, "_text", queue.cast("int").alias("_queue")).mapInArrow(
        tokenized, f"`{key}` {kind}, _queue int, _task int, _before bigint, doc_tokens bigint, _ids binary"
    )
    rows = staged(rows, "packing-tokens")

    # One row for each task and queue tells where the task's documents stand in the queue.
    sums = staged(rows.groupBy("_queue", "_task").agg(F.sum("doc_tokens").alias("_n")), "packing-queues")
    totals = {r[0]: r[1] for r in sums.groupBy("_queue").agg(F.sum("_n")).collect()}
    own = [q for q, n in sorted(totals.items()) if q and n * length >= 2 * sum(totals.values())]
    turns = Turns([sum(n for q, n in totals.items() if q not in own), *(totals[q] for q in own)], length)
    place = F.array_position(F.array(*map(F.lit, own)), F.col("_queue")) if own else F.lit(0)
    earlier = Window.partitionBy("_place").orderBy("_task", "_queue").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_place", place.cast("int"))
    starts = starts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")

    pieces = pa.schema([
        (name, pa.binary() if name == "ids" else pa.int64())
        for name in ("row", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    ])

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cached in (_words, _tokenizer):  # Spark keeps its Python workers, and all texts are tokenized by now
            cached.cache_clear()
        for batch in _in_parts(batches):
            found = []
            places = zip(*(batch[c].to_pylist() for c in ("_ids", "doc_tokens", "_place", "_at")))
            for row, (ids, n, queue, at) in enumerate(places):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4").astype("<u4").tobytes()
                for start, size, sequence, offset in turns.pieces(queue, at, n):
                    found.append((row, start, size, ids[4 * start : 4 * (start + size)], n, sequence, offset))
            if found:
                row, *rest = (pa.array(c, f.type) for c, f in zip(zip(*found), pieces))
                yield pa.RecordBatch.from_arrays([batch[key].take(row), *rest], [key, *pieces.names[1:]])

    placed = rows.filter("doc_tokens > 0").join(starts, ["_queue", "_task"])
    return placed.select(key, "_ids", "doc_tokens", "_place", (F.col("_start") + F.col("_before")).alias("_at")).mapInArrow(
        cut,
        f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )

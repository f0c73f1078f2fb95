"""Texts in packed blocks, for operators that treat millions of hashes a task as arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.llm.staging import frees_memory, staged

BLOCK_BYTES = 1 << 20
NO_KEY = -(1 << 63)


class Block(NamedTuple):
    """Documents in order of their keys, with their texts joined: text ``i`` is ``data[starts[i]:starts[i + 1] - 1]``."""

    keys: np.ndarray
    starts: np.ndarray
    data: np.ndarray  # bytes, with a line feed after each text

    @classmethod
    def unpack(cls, keys: bytes, starts: bytes, data: bytes) -> Block:
        raw = zstandard.ZstdDecompressor().decompress(data)
        return cls(np.frombuffer(keys, np.int64), np.frombuffer(starts, np.int64), np.frombuffer(raw, np.uint8))


def to_blocks(documents: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A staged table of blocks of about ``block_bytes`` of text each; a longer text is a block of its own.

    The keys are whole numbers; a null key is carried as ``NO_KEY``. A null text is an empty one.
    """

    @frees_memory
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys: list[int] = []
        texts: list[bytes] = []
        size = 0

        def block() -> pd.DataFrame:
            order = np.argsort(keys, kind="stable")
            own = [texts[i] for i in order]
            starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in own])]).astype(np.int64)
            data = zstandard.ZstdCompressor(level=3).compress(b"\n".join(own) + b"\n")
            return pd.DataFrame({"keys": [np.array(keys, np.int64)[order].tobytes()], "starts": [starts.tobytes()], "data": [data]})

        for batch in batches:
            for k, t in zip(batch["k"], batch["t"]):
                raw = (t or "").encode()
                if keys and size + len(raw) > block_bytes:
                    yield block()
                    keys, texts, size = [], [], 0
                keys.append(k)
                texts.append(raw)
                size += len(raw)
        if keys:
            yield block()

    rows = documents.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("k"), F.col(text).alias("t"))
    rows = rows.mapInPandas(packed, "keys binary, starts binary, data binary")
    return staged(rows.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def bucket_bits(blocks: DataFrame) -> int:
    """How many first bits of a hash name its bucket, so that a bucket's share doesn't grow with the input."""
    return max(4, math.ceil(math.log2(max(1, blocks.count()) / 16 + 1)))


def with_counts(blocks: DataFrame, hashes_of: Callable[[Block], np.ndarray]) -> DataFrame:
    """Add ``counts``: how often each of a block's hashes occurs in all blocks, up to 255.

    ``hashes_of`` gives a block's 64-bit hashes; ``read_counts`` then lines the counts up with them.
    Blocks send each distinct hash once, with its own count, to the bucket of its first bits. So a
    hash that is everywhere costs no more than one that is once in every block. There is a row for
    each block and bucket.
    """
    bits = bucket_bits(blocks)

    @frees_memory
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b, *packed in zip(batch["block"], batch["keys"], batch["starts"], batch["data"]):
                found, n = np.unique(hashes_of(Block.unpack(*packed)), return_counts=True)
                cuts = np.searchsorted(found, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                low = (found << np.uint64(bits) >> np.uint64(32)).astype("<u4")
                n = np.minimum(n, 255).astype(np.uint8)
                rows = [(b, i, h.tobytes(), c.tobytes()) for i, (h, c) in enumerate(zip(np.split(low, cuts), np.split(n, cuts)))]
                yield pd.DataFrame(rows, columns=["block", "bucket", "hashes", "counts"])

    @frees_memory
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(rows["hashes"]), "<u4")
        counts = np.frombuffer(b"".join(rows["counts"]), np.uint8)
        _, place = np.unique(hashes, return_inverse=True)
        total = np.minimum(np.bincount(place, counts), 255).astype(np.uint8)[place] if len(hashes) else counts
        ends = np.cumsum([len(h) // 4 for h in rows["hashes"]])[:-1]
        packer = zstandard.ZstdCompressor(level=1)
        out = [packer.compress(x.tobytes()) for x in np.split(total, ends)]
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "counts": out})

    sent = blocks.mapInPandas(send, "block bigint, bucket int, hashes binary, counts binary")
    counted = sent.groupBy("bucket").applyInPandas(add, "block bigint, bucket int, counts binary")
    by_block = counted.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("c"))
    return blocks.join(by_block.select("block", F.col("c.counts").alias("counts")), "block")


def read_counts(hashes: np.ndarray, counts: list[bytes]) -> np.ndarray:
    """The count of each of a block's hashes, from its column ``counts``."""
    total = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, counts)), np.uint8)
    return total[np.unique(hashes, return_inverse=True)[1]]


# --- hashes of parts of a text -------------------------------------------------------------------

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class RollingHash:
    """Hashes of any slices of an array of bytes, equal for equal slices wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])
        powers[1:] = pow(_BASE, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

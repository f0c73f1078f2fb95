"""Removing repeated passages: every byte within a string of 100 bytes that also starts earlier.

This is what a suffix array of the whole corpus would show, built only where texts can repeat. Every
window of ``length`` bytes is named by the least of the hashes in it, so equal windows have equal
anchors. Suffixes that begin at an anchor found nowhere else are left out. The rest are sorted within
their block of texts and sent as runs, front-coded: each suffix as the number of bytes it shares with
the one before, and the rest. A loser tree merges the runs and knows from these numbers most of what
it would otherwise compare again. Suffixes with one anchor come out together, and their windows are
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscreen.llm.blocks import BLOCK_BYTES, NO_KEY, Block, RollingHash, bucket_bits, mixed, read_counts, to_blocks, with_counts
from cohortscreen.llm.staging import frees_memory

RUN = ["shared", "lengths", "rests", "left_lengths", "lefts", "places"]  # the columns of a sorted run
GRAM = 40  # bytes of an anchor; a window has ``length - GRAM + 1`` of them


class Stretches(NamedTuple):
    """Neighbouring windows with one anchor: they start from ``first`` to ``last``."""

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray  # the anchor's hash, mixed anew: anchors are least hashes, so their own first bits are nearly all 0
    repeated: np.ndarray  # whether an earlier stretch of the block has the same bytes


def stretches(block: Block, length: int) -> Stretches:
    """All windows of a block's texts, by anchor."""
    size = len(block.data)
    sizes = np.diff(block.starts) - 1
    if size < length or sizes.max(initial=0) < length:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(bool))
    rolling = RollingHash(block.data)
    at = np.arange(size - GRAM + 1)
    grams = rolling.of(at, at + GRAM)
    least, span, width = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    inside = np.zeros(size + 1, np.int8)  # where windows lie in one text
    long = sizes >= length
    inside[block.starts[:-1][long]] += 1
    inside[block.starts[:-1][long] + sizes[long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside)[: len(least)])
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    first, last, anchor = starts[begin], starts[np.append(begin[1:], len(starts)) - 1], anchors[begin]
    whole = rolling.of(first, last + length)
    repeated = np.ones(len(first), bool)
    repeated[np.unique(whole, return_index=True)[1]] = False
    return Stretches(anchor, first, last, mixed(grams[anchor]), repeated)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes are equal, given that ``known`` are."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known : known + 32], b[known : known + 32]
        if x != y:
            n = min(len(x), len(y))
            return known + n - ((int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")).bit_length() + 7) // 8
        known += 32
    return end


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted suffixes as shared lengths, own lengths and own bytes."""
    shared, before = [], b""
    for s in suffixes:
        shared.append(shared_prefix(before, s))
        before = s
    rests = [s[n:] for s, n in zip(suffixes, shared)]
    return np.array(shared, "<u2").tobytes(), np.array([len(r) for r in rests], "<u2").tobytes(), b"".join(rests)


def decoded(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Each suffix of a front-coded run, with the length it shares with the one before."""
    at, suffix = 0, b""
    for n, own in zip(np.frombuffer(shared, "<u2").tolist(), np.frombuffer(lengths, "<u2").tolist()):
        suffix = suffix[:n] + rests[at : at + own]
        at += own
        yield n, suffix


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: each suffix with the length it shares with the last, and its run.

    A loser tree whose entries hold the length shared with the last winner on their path. The longer
    one comes first without a look at the bytes; only with equal lengths are the bytes behind compared.
    """
    width = 1
    while width < len(runs):
        width *= 2
    heads: list[bytes | None] = [None] * width
    known = [0] * width

    def advance(run: int) -> None:
        item = next(runs[run], None) if run < len(runs) else None
        known[run], heads[run] = item if item else (-1, None)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        n = shared_prefix(x, y, known[a])
        if n == len(x) or (n < len(y) and x[n] < y[n]):
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    for run in range(width):
        advance(run)
    losers, level = [0] * width, list(range(width))
    node = width
    while len(level) > 1:
        node //= 2
        games = [play(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[node : 2 * node] = [b for _, b in games]
        level = [a for a, _ in games]
    best = level[0]
    while heads[best] is not None:
        yield known[best], heads[best], best
        advance(best)
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _slices(joined: bytes, lengths: list[int]) -> Iterator[bytes]:
    at = 0
    for n in lengths:
        yield joined[at : at + n]
        at += n


def _covered(group: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Block, first and last start of the windows that an earlier member of the group has too.

    A member is its place in the corpus (key, block, first start), its bytes, and where its anchor lies
    in them. Equal windows lie alike around the anchor, so one distance is compared at a time, and a
    large group needs memory for one window of each member only.
    """
    group.sort()
    seen, fresh = set(), []
    for member in group:
        _, block, first, own, _ = member
        if own in seen:
            yield block, first, first + len(own) - length
        else:
            seen.add(own)
            fresh.append(member)
    if len(fresh) < 2:
        return
    found = [0] * len(fresh)
    for distance in range(max(m[4] for m in fresh) + 1):
        windows: set[bytes] = set()
        for k, (_, _, _, own, anchor) in enumerate(fresh):
            i = anchor - distance
            if 0 <= i <= len(own) - length:
                window = own[i : i + length]
                if window in windows:
                    found[k] |= 1 << i
                else:
                    windows.add(window)
    for (_, block, first, _, _), bits in zip(fresh, found):
        while bits:
            begin = (bits & -bits).bit_length() - 1
            run = bits >> begin
            count = (~run & (run + 1)).bit_length() - 1
            yield block, first + begin, first + begin + count - 1
            bits &= ~(((1 << count) - 1) << begin)


def remove_repeats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 100,
    block_bytes: int = BLOCK_BYTES,
    as_text: bool = False,
) -> DataFrame:
    """For each document, the bytes ``kept`` of its text, and ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document with a
    smaller key, or before in the same one. Strings don't reach over the end of a text; all are judged as
    the texts came in. Texts shorter than ``length`` stay whole, a null text is an empty one, and of repeated
    rows the first stays. Keys are whole numbers, a null key counting as the smallest. ``length`` is at least 2 * GRAM.
    With ``as_text``, ``kept`` is a text, without characters that a removed passage has cut apart.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    blocks = to_blocks(documents, key, text, block_bytes)
    bits = bucket_bits(blocks)

    @frees_memory
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for b, keys, starts, data, counts in zip(*(batch[c] for c in ("block", "keys", "starts", "data", "counts"))):
                block = Block.unpack(keys, starts, data)
                s = stretches(block, length)
                raw = block.data.tobytes()
                use = np.flatnonzero((read_counts(s.gram, counts) > 1) & ~s.repeated) if len(s.gram) else []
                buckets: dict[int, list] = {}
                docs = block.keys[np.searchsorted(block.starts, s.first[use], "right") - 1] if len(use) else []
                for bucket, anchor, first, last, doc in zip(
                    *(x.tolist() for x in (s.gram[use] >> np.uint64(64 - bits), s.anchor[use], s.first[use], s.last[use], docs))
                ) if len(use) else ():
                    buckets.setdefault(bucket, []).append((raw[anchor : last + length], raw[first:anchor], doc, first))
                rows = []
                for bucket, run in buckets.items():
                    run.sort()
                    shared, lengths, rests = front_coded([r[0] for r in run])
                    lefts = np.array([len(r[1]) for r in run], "<u2").tobytes()
                    places = np.array([r[2:] for r in run], "<i8").tobytes()
                    parts = (shared, lengths, rests, lefts, b"".join(r[1] for r in run), places)
                    rows.append((b, bucket, *map(packer.compress, parts)))
                if rows:
                    yield pd.DataFrame(rows, columns=["block", "bucket", *RUN])

    @frees_memory
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        runs, lefts, places = [], [], []
        for shared, lengths, rests, sizes, before, place in zip(*(rows[c] for c in RUN)):
            runs.append(decoded(unpack(shared), unpack(lengths), unpack(rests)))
            lefts.append(_slices(unpack(before), np.frombuffer(unpack(sizes), "<u2").tolist()))
            places.append(map(tuple, np.frombuffer(unpack(place), "<i8").reshape(-1, 2).tolist()))
        numbers, group = rows["block"].tolist(), []
        found: dict[int, list] = {}

        def close() -> None:
            if len(group) > 1:
                for block, first, last in _covered(group, length):
                    found.setdefault(block, []).append((first, last))
            group.clear()

        for shared, suffix, run in merged(runs):
            if shared < GRAM:
                close()
            doc, first = next(places[run])
            left = next(lefts[run])
            group.append((doc, numbers[run], first, left + suffix, len(left)))
        close()
        out = [(b, np.array(x, "<i8").tobytes()) for b, x in found.items()]
        return pd.DataFrame(out, columns=["block", "covered"])

    @frees_memory
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, starts, data, covered in zip(batch["keys"], batch["starts"], batch["data"], batch["covered"]):
                block = Block.unpack(keys, starts, data)
                s = stretches(block, length)
                found = np.frombuffer(b"".join(covered if covered is not None else []), "<i8").reshape(-1, 2)
                first = np.concatenate([s.first[s.repeated], found[:, 0]])
                last = np.concatenate([s.last[s.repeated], found[:, 1]])
                size = len(block.data)
                gone = np.bincount(first, minlength=size + 1) - np.bincount(last + length, minlength=size + 1)
                gone = np.cumsum(gone)[:size] > 0
                rows = []
                for doc, a, b in zip(block.keys.tolist(), block.starts.tolist(), (block.starts[1:] - 1).tolist()):
                    own = gone[a:b]
                    spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                    kept = block.data[a:b][~own].tobytes()
                    rows.append((doc, kept.decode(errors="ignore") if as_text else kept, b - a, int(own.sum()), spans))
                yield pd.DataFrame(rows, columns=["key", "kept", "n_bytes", "n_removed", "n_spans"])

    counted = with_counts(blocks, lambda block: stretches(block, length).gram)
    runs = counted.mapInPandas(send, "block bigint, bucket int, " + ", ".join(f"{c} binary" for c in RUN))
    covered = runs.groupBy("bucket").applyInPandas(merge, "block bigint, covered binary")
    covered = covered.groupBy("block").agg(F.collect_list("covered").alias("covered"))
    left = blocks.join(covered, "block", "left").select("keys", "starts", "data", "covered").mapInPandas(
        cut, f"key bigint, kept {'string' if as_text else 'binary'}, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
    return left.select(
        F.nullif("key", F.lit(NO_KEY)).cast(documents.schema[key].dataType).alias(key),
        "kept", "n_bytes", "n_removed", "n_spans",
    )

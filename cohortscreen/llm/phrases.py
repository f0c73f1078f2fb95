"""Set phrases: words that stand together far more often than their own frequencies explain.

Only the longest window that begins at each word is counted, padded where its piece of text ends.
``ROLLUP`` over the window's words then sums these counts into those of all shorter phrases, since each
occurrence of a phrase begins exactly one window.

Most windows begin with words that are too rare together for any frequent phrase. A first pass counts
pairs of words in a table of hash slots of fixed size, a second one the longer runs whose pairs are all
frequent, and a window ends where its slot is too rare. Runs of words that share a slot only keep a window
longer than needed, so the counts of frequent phrases stay exact.

So nearly every window is a frequent phrase itself, and each task that counts windows sends a row for each
one it meets. There are as many such tasks as cores, not as parts of the input: else the rows would grow
with both the parts and the frequent phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.llm.blocks import mixed
from cohortscreen.llm.staging import frees_memory, staged

CHUNK_BYTES = 8 << 20  # text that a task holds as separate words at a time
MOST_COUNTS = 500_000  # counts of one language that a task holds before it sends them
MOST_RUNS = 2_000_000  # runs of words that a task holds before it packs their counts
SLOT_BITS = 27
SLICE = 1 << 16  # slots in a row of a slot table
LONGEST = 5

_CAPITALS = bytes(range(65, 91))
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(_CAPITALS + _PIECE_ENDS + b"\t", _CAPITALS.lower() + b"." * len(_PIECE_ENDS) + b" ")


class _Counts(dict):
    """A task's counts of phrases of one language, whose words are numbered as they appear; 0 ends a piece."""

    def __init__(self, lang: str, width: int):
        super().__init__({b".": 0})
        self.lang, self.hashes = lang, [0]
        self.phrases, self.n = [np.zeros(0, np.int64)] * width, np.zeros(0, np.int64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(crc32(word, crc32(self.lang.encode())))
        return number

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The texts as word numbers, 0 where a piece ends, and each word's hash."""
        words = b".".join([*texts, b""]).translate(_FOLD).replace(b".", b" . ").split()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return ids, np.array(self.hashes, np.uint64)[ids]

    def add(self, phrases: list[np.ndarray]) -> None:
        """Count phrases given as one array for each place in them."""
        columns = [np.concatenate(c) for c in zip(self.phrases, phrases)]
        n = np.concatenate([self.n, np.ones(len(phrases[0]), np.int64)])
        code = columns[0]
        for column in columns[1:]:
            code = np.unique(code * len(self) + column, return_inverse=True)[1]
        _, first, place = np.unique(code, return_index=True, return_inverse=True)
        self.phrases, self.n = [c[first] for c in columns], np.bincount(place, n, len(first)).astype(np.int64)

    def forget_other_words(self) -> None:
        """Keep only the words of counted phrases, numbered anew."""
        used = np.unique(np.concatenate([[0], *self.phrases]))
        words, hashes = list(self), self.hashes
        self.clear()
        self.update((words[i], number) for number, i in enumerate(used.tolist()))
        self.hashes = [hashes[i] for i in used.tolist()]
        self.phrases = [np.searchsorted(used, c) for c in self.phrases]

    def batches(self) -> Iterator[list[pa.Array]]:
        """The language, the words and the count of all phrases, some at a time."""
        words = pa.array(list(self), pa.binary()).cast(pa.string())
        for at in range(0, len(self.n), 100_000):
            part = [c[at : at + 100_000] for c in self.phrases]
            texts = [words.take(pa.array(c, mask=c == 0)) for c in part]
            yield [pa.array([self.lang] * len(part[0]), pa.string()), *texts, pa.array(self.n[at : at + 100_000])]


def _slots(ids: np.ndarray, hashes: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """The slot of the run of ``size`` words at each start, -1 where a piece ends within it."""
    half = np.uint64(32)
    code, whole = hashes[starts], ids[starts] > 0
    for k in range(1, size):
        code = mixed((code << half | code >> half) ^ hashes[starts + k])
        whole = whole & (ids[starts + k] > 0)
    return np.where(whole, (code >> np.uint64(64 - SLOT_BITS)).astype(np.int64), -1)


def _marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set; never for -1."""
    return (slots >= 0) & (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def _counted(batches: Iterator[pa.RecordBatch], width: int, phrases_of: Callable) -> Iterator[list[pa.Array]]:
    """Count what ``phrases_of(ids, hashes)`` finds in chunks of texts, once for each distinct phrase of a task."""
    counts, waiting, size = {}, defaultdict(list), 0

    def count_waiting() -> Iterator[list[pa.Array]]:
        for lang, texts in waiting.items():
            own = counts.setdefault(lang, _Counts(lang, width))
            own.add(phrases_of(*own.read(texts)))
            if len(own.n) > MOST_COUNTS:
                yield from counts.pop(lang).batches()
            elif len(own) > max(MOST_COUNTS // 5, 2 * len(own.n)):
                own.forget_other_words()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            waiting[lang.as_py()].append(text.as_py())
            size += len(text.as_py())
            if size >= CHUNK_BYTES:
                yield from count_waiting()
                waiting, size = defaultdict(list), 0
    yield from count_waiting()
    for own in counts.values():
        yield from own.batches()


def _count_runs(texts: DataFrame, enough: int, frequent_pairs: Broadcast | None = None) -> DataFrame:
    """Rows of ``slice, runs``: a task's counts of word pairs by slot, and of ``lang, phrase, n``: those of its words.

    With ``frequent_pairs``, runs of 3 to 5 words made of such pairs are counted instead, and no words.
    """
    top = min(enough, 255)
    names = ["lang", "phrase", "n", "slice", "runs"]

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, waiting, full = zstandard.ZstdCompressor(level=1).compress, [], []

        def pack_waiting() -> None:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            n = np.minimum(n, top).astype(np.uint8)
            first = np.flatnonzero(np.diff(found // SLICE, prepend=-1))
            for slots, counts in zip(np.split(found, first[1:]), np.split(n, first[1:])) if len(found) else ():
                part = np.zeros(SLICE, np.uint8)
                part[slots % SLICE] = counts
                full.append((int(slots[0]) // SLICE, pack(part.tobytes())))

        def words(ids: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
            slots = _slots(ids, hashes, 2, np.arange(len(ids) - 1))
            if frequent_pairs:
                joined, runs = _marked(frequent_pairs.value, slots), []
                starts = np.flatnonzero(joined)
                for size in range(3, LONGEST + 1):  # a word is never last, since each text ends a piece
                    starts = starts[joined[starts + size - 2]]
                    runs.append(_slots(ids, hashes, size, starts))
                slots = np.concatenate(runs)
            waiting.append(slots[slots >= 0].astype(np.int32))
            if sum(map(len, waiting)) >= MOST_RUNS:
                pack_waiting()
            return [ids[:0] if frequent_pairs else ids[ids > 0]]

        for columns in _counted(batches, 1, words):
            none = pa.nulls(len(columns[0]))
            yield pa.RecordBatch.from_arrays([*columns, none.cast(pa.int32()), none.cast(pa.binary())], names)
        if waiting:
            pack_waiting()
        none = pa.nulls(len(full))
        columns = [none.cast(pa.string()), none.cast(pa.string()), none.cast(pa.int64())]
        columns += [pa.array([i for i, _ in full], pa.int32()), pa.array([p for _, p in full], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names)

    return staged(texts.mapInArrow(count, "lang string, phrase string, n bigint, slice int, runs binary"), "phrase-runs")


def _frequent_slots(counted: DataFrame, enough: int) -> Broadcast:
    """For every slot whether its runs of words occur ``enough`` times together: 2 ** SLOT_BITS bits at any input size."""
    top = min(enough, 255)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, at, total = zstandard.ZstdDecompressor().decompress, None, np.zeros(SLICE, np.uint8)
        for batch in batches:
            for i, packed in zip(batch["slice"], batch["runs"]):
                if i != at and at is not None:
                    yield pd.DataFrame({"slice": [at], "bits": [np.packbits(total >= top).tobytes()]})
                    total[:] = 0
                at = i
                total = np.minimum(total.astype(np.uint16) + np.frombuffer(unpack(packed), np.uint8), top).astype(np.uint8)
        if at is not None:
            yield pd.DataFrame({"slice": [at], "bits": [np.packbits(total >= top).tobytes()]})

    slices = counted.filter("slice is not null").select("slice", "runs").repartition("slice").sortWithinPartitions("slice")
    bits = np.zeros(((1 << SLOT_BITS) // SLICE, SLICE // 8), np.uint8)
    for row in slices.mapInPandas(add, "slice int, bits binary").toLocalIterator():
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return counted.sparkSession.sparkContext.broadcast(bits.ravel())


def _longest_windows(texts: DataFrame, frequent_pairs: Broadcast, frequent_runs: Broadcast) -> DataFrame:
    """How often each longest window occurs in a task: its words in ``w1`` to ``w5``, null beyond its end."""
    columns = [f"w{k + 1}" for k in range(LONGEST)]

    def windows(ids: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
        starts = np.flatnonzero(_marked(frequent_pairs.value, _slots(ids, hashes, 2, np.arange(len(ids) - 1))))
        parts, longer = [ids[starts], ids[starts + 1]], np.arange(len(starts))
        for size in range(3, LONGEST + 1):
            longer = longer[_marked(frequent_runs.value, _slots(ids, hashes, size, starts[longer]))]
            parts.append(np.zeros(len(starts), np.int64))
            parts[-1][longer] = ids[starts[longer] + size - 1]
        return parts

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _counted(batches, LONGEST, windows):
            yield pa.RecordBatch.from_arrays(found, ["lang", *columns, "n"])

    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    return texts.mapInArrow(count, f"lang string, {', '.join(f'{c} string' for c in columns)}, n bigint")


def _part(words: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def frequent_phrases(documents: DataFrame, min_count: int = 100, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 5 words that occur ``min_count`` times, as ``lang, phrase, f``, and all words per ``lang`` as ``n``."""
    texts = documents.select(
        F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )
    counted = _count_runs(texts, min_count)
    words = counted.filter("slice is null").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    totals = counted.filter("slice is null").groupBy("lang").agg(F.sum("n").alias("n"))

    columns = [f"w{k + 1}" for k in range(LONGEST)]
    pairs = _frequent_slots(counted, min_count)
    runs = _frequent_slots(_count_runs(texts, min_count, pairs), min_count)
    summed = _longest_windows(texts, pairs, runs).rollup("lang", *columns).agg(
        F.grouping_id().alias("_summed"), F.sum("n").alias("f")
    )
    # With k words left in the grouping, a row whose k-th word is null repeats a shorter window.
    last = F.coalesce(*[F.when(F.col("_summed") == (1 << (LONGEST - k)) - 1, F.col(f"w{k}").isNotNull()) for k in range(2, LONGEST + 1)])
    phrases = summed.filter(last).select("lang", F.concat_ws(" ", *columns).alias("phrase"), "f")
    return staged(phrases.unionByName(words).filter(F.col("f") >= min_count), "phrases"), totals


def collocations(
    documents: DataFrame,
    min_count: int = 100,
    cover_percent: int = 100,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    A-Z are lower-cased, and phrases of 2 to 5 words don't cross ``.,;:!?`` or a line's end. ``a`` is the
    phrase's count, ``l`` and ``r`` those of its two parts at the cut that explains it best, and ``n``
    the language's words; ``score`` is ``1000 * a * n / (l * r)``, rounded down. A phrase inside a longer
    one that occurs ``cover_percent`` of its times or more is left out. Equal scores are ranked by
    ``a``, then by the phrase's bytes. A null text has no words, a null language is ``und``, and repeated
    rows count as often as they come.
    """
    counts, totals = frequent_phrases(documents, min_count, text, lang)
    phrases = counts.filter(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("f").alias("a"))
    phrases = phrases.withColumn("_words", F.split("phrase", " ")).withColumn("_size", F.size("_words"))

    inner = phrases.select("lang", "a", "_words", "_size", F.explode(F.sequence(F.lit(2), F.col("_size"))).alias("_length"))
    inner = inner.filter("_length < _size").withColumn("_start", F.explode(F.expr("sequence(1, _size - _length + 1)")))
    inner = inner.groupBy("lang", _part("_words", F.col("_start"), F.col("_length")).alias("phrase")).agg(F.max("a").alias("_longer"))
    covered = F.coalesce(100 * F.col("_longer") >= cover_percent * F.col("a"), F.lit(False))
    kept = phrases.join(inner, ["lang", "phrase"], "left").filter(~covered)

    cuts = kept.withColumn("_cut", F.explode(F.expr("sequence(1, _size - 1)")))
    cuts = cuts.withColumn("_left", _part("_words", 1, F.col("_cut"))).withColumn(
        "_right", _part("_words", F.col("_cut") + 1, F.col("_size"))
    )
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("f").alias("r"))
    cuts = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_best"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

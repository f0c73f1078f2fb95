"""Phrase mining against counting every phrase of a small made-up table one by one."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from cohortscreen.llm import phrases

WORDS = ["ka", "Lo", "mi", "né", "PU", "É", "x1", "\x1cz"]


def made_up_documents():
    draw = random.Random(5)
    rows = []
    for i in range(120):
        words = draw.choices(WORDS, [8, 5, 4, 3, 2, 1, 1, 1], k=draw.randint(0, 60))
        for at in range(0, len(words), 9):
            words.insert(at, "set phrase of five words" if i % 3 else "half set phrase")
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r"]) for w in words)
        rows.append((i, text, (None, "en", "en", "und")[i % 4], 1))
    return rows + [(500, None, "en", 1), (501, "", "fr", 1), (502, " . ", "fr", 1), (503, "lone " * 3000, "fr", 1), rows[1], rows[1]]


def counted_one_by_one(rows, min_count, cover_percent, top):
    f, n = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    covered = set()
    for (lang, *words), a in found.items():
        inner = [(lang, *words[i : i + k]) for k in range(2, len(words)) for i in range(len(words) - k + 1)]
        covered |= {p for p in inner if 100 * a >= cover_percent * f[p]}
    ranked = {}
    for p, a in found.items():
        if p in covered:
            continue
        lang, words = p[0], p[1:]
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, own in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)
    }


@pytest.mark.parametrize("min_count, cover_percent, top, chunk", [(3, 100, 2000, 8 << 20), (20, 80, 7, 900), (300, 100, 50, 8 << 20)])
def test_phrases_equal_counting_one_by_one(spark, monkeypatch, min_count, cover_percent, top, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(phrases, "MOST_COUNTS", chunk // 100)
    monkeypatch.setattr(phrases, "MOST_RUNS", chunk // 4)
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").repartition(3)
    found = phrases.collocations(documents, min_count, cover_percent, top)
    assert {tuple(r) for r in found.collect()} == counted_one_by_one(rows, min_count, cover_percent, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_counting_a_small_task_takes_little_memory():
    """A task's memory follows its own words, not the number of slots."""
    taken = []

    class Texts:
        """Stands in for a table: runs the task at once and notes its peak."""

        def mapInArrow(self, count, schema):
            batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [b"a few made up words " * 50]})
            tracemalloc.start()
            rows = sum(b.num_rows for b in count(iter([batch])))
            taken.extend([tracemalloc.get_traced_memory()[1], rows])
            tracemalloc.stop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "staged", lambda table, name: table)
        phrases._count_runs(Texts(), 100)
    assert taken[0] < 16 << 20 and taken[1] == 5 + 5  # five words and the slots of five pairs


def test_rows_of_windows_follow_the_frequent_phrases_not_the_parts_of_the_table(spark):
    # Made-up texts: all triples of four words are frequent, longer runs are not.
    draw = random.Random(1)
    rows = [(" ".join(draw.choices("abcd", k=100)), "en") for _ in range(200)]
    texts = spark.createDataFrame(rows, "text string, lang string").repartition(64)
    texts = texts.selectExpr("lang", "cast(text as binary) as text")
    pairs = phrases._frequent_slots(phrases._count_runs(texts, 200), 200)
    runs = phrases._frequent_slots(phrases._count_runs(texts, 200, pairs), 200)
    windows = phrases._longest_windows(texts, pairs, runs)
    assert windows.count() <= spark.sparkContext.defaultParallelism * (4**2 + 4**3)
    assert windows.agg({"n": "sum"}).first()[0] == 200 * 99

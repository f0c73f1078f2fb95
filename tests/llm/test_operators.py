"""Each corpus operator against a plain version of the same rule, on small made-up tables."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from cohortscreen.llm import chat, mixing, near_duplicates, packing, quality_ranking, quality_rules
from cohortscreen.llm import repeated_passages, sharding, url_filter, vector_search

SCHEMA = "doc_id long, text string, source string, rate string"  # ``rate`` clashes with a name used inside
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("ban", "der", "fin", "gol", "hus", "É")]


def made_up_texts(n=60, seed=3):
    """Random texts with exact and near copies, shared passages, and odd rows."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(30, 150))) for _ in range(n)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", texts[2] + "\n" + texts[3], texts[4][5:]]
    return texts + [None, "", " \n", "one two", "one two", "x" * 5000, "the the " * 400]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, (None, "a", "b", "c", "a")[i % 5], "r") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(documents):
    for r in quality_rules.judge(documents).join(documents.select("doc_id", "text"), "doc_id").collect():
        words = words_of(r.text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_mix_meets_targets(documents):
    rows = mixing.mix(documents).collect()
    assert rows and sorted(rows) == sorted(mixing.mix(documents).collect())
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in {(r.source_size, r.target) for r in rows}:
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == source)
        assert taken == pytest.approx(source[1], abs=45)  # half a document


def test_shards_are_gapless_and_even(documents):
    rows = sharding.shard_documents(documents, 4).collect()
    by_shard = {s: [r for r in rows if r.shard == s] for s in range(4)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert max(sizes) - min(sizes) < 2 * max(r["size"] for r in rows)


def test_equal_texts_share_a_shard(spark):
    """Made-up texts, with one group of copies larger than a shard and others of a third of one."""
    draw = random.Random(6)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(5, 60))) for _ in range(3000)]
    texts += ["all over " * 10] * 2500 + ["here " * 20] * 300 + ["there " * 15] * 400 + [None, "", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.shard_documents(df, 8).collect()
    sizes, shards_of = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        shards_of.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert {t for t, s in shards_of.items() if len(s) > 1} == {"all over " * 10}
    mean = sum(sizes.values()) / 8
    assert len(sizes) == 8 and max(abs(n - mean) for n in sizes.values()) < 0.03 * mean


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    values = np.round(draw.normal(size=(700, 8)), 1).tolist() + [[0.5] * 8] * 300
    odd = [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8)]
    vectors = spark.createDataFrame(list(enumerate(values)) + odd, "vec_id long, embedding array<float>")
    found = vector_search.most_similar(vectors, vectors.filter("vec_id % 100 = 0"), block_rows=256).collect()
    whole = np.floor(np.array(values, np.float32).astype(float) * 1024)
    expected = []
    for q in range(0, 1000, 100):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(1000) if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == expected


def test_packing_keeps_every_token(documents):
    encode = lambda t: np.array([len(w) for w in t.split()] + [0], "<u4").tobytes()
    rows = packing.pack(documents, encode, length=64).collect()
    for r in documents.collect():
        own = sorted((p.start, bytes(p.ids)) for p in rows if p.doc_id == r.doc_id)
        assert b"".join(ids for _, ids in own) == encode(r.text or "")
    sequences = {}
    for p in sorted(rows, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert sum(n != 64 for n in sequences.values()) <= 1


@pytest.mark.parametrize("least", [1, 20])
def test_every_sequence_shows_the_same_mixture(documents, least):
    encode = lambda t: np.ones(len(t.split()) + 1, "<u4").tobytes()
    sources = {r.doc_id: r.source for r in documents.collect()}
    rows = packing.pack(documents, encode, length=100, least=least).collect()
    total, held = sum(r.length for r in rows), {}
    for r in rows:
        held.setdefault(sources[r.doc_id], {}).setdefault(r.sequence_id, []).append(r.length)
    for source, own in held.items():
        share = 100 * sum(map(sum, own.values())) / total
        if share >= 2 * least:
            assert all(abs(sum(own.get(s, [0])) - share) < 2 for s in range(total // 100)), source


def test_word_tokenizer_equals_the_tokenizer(spark, data_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encode = Tokenizer.from_file(path), packing.word_tokenizer(path, end_id=2)
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    for text in [*texts, "", " \n\t a\r\nB ", "İSTANBUL don't <|end|> x_y!? É", "a" * 3000, "e\u0301 \u00a0 1,000.50"]:
        assert list(np.frombuffer(encode(text), "<u4")) == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_plain_words_go_directly_to_the_model():
    words = packing._Words(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    forms = ["thonering", "straßenwörter", "éçôle", "ÿ", "don't", "naïve,", "łódź"]
    whole, prepared = words.encode, []
    words.encode = lambda text, **options: prepared.append(text) or whole(text, **options)
    for form in forms:
        assert list(np.frombuffer(words[form], "<u4")) == whole(form, add_special_tokens=False).ids
    assert prepared == ["don't", ",", "łódź"]


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_repeats_equal_a_set_of_all_windows(documents, block_bytes):
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(documents, block_bytes=block_bytes).collect()}
    seen = set()
    for doc in sorted(documents.collect()):
        raw = (doc.text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        assert bytes(found[doc.doc_id].kept) == bytes(b for b, g in zip(raw, gone) if not g)


def test_kept_text_has_no_halves_of_characters(spark):
    passage = " ".join(random.Random(1).choices(WORDS, k=40))
    df = spark.createDataFrame([(1, passage + "é"), (2, "x" + passage + "ã!")], "doc_id long, text string")  # é and ã share a byte
    assert {r.doc_id: r.kept for r in repeated_passages.remove_repeats(df, as_text=True).collect()} == {1: passage + "é", 2: "x!"}
    assert bytes(repeated_passages.remove_repeats(df).filter("doc_id = 2").first().kept) == b"x\xa3!"


@pytest.mark.parametrize("part_sets", [3, 4000])
def test_near_duplicates_equal_all_pairs(documents, part_sets):
    rows = near_duplicates.near_duplicate_groups(documents, part_sets=part_sets, block_bytes=2000).collect()
    sets = {}
    for d in documents.collect():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        sets[d.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_chat_reads_back_what_it_formats(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "#### \\</turn>"), (2, 0, None, None), (2, None, "a: b", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert rows[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert (rows[1].valid_order, rows[2].valid_order, rows[2].n_turns) == (True, False, 2)


def test_longest_url_rule_wins():
    trie = url_filter.build_trie([("allow", "org", "/"), ("block", "site.org", "/en/1"), ("block", "org", "/")])
    judge = lambda url: url_filter.longest_match(trie, *url_filter.split_url(url))
    assert judge("http://A.Site.ORG/en/17?x") == ("block", "site.org/en/1")
    assert judge("http://site.org/fr") == ("block", "org/")
    assert judge("http://site.org") is None and judge(None) is None


def test_ranking_predicts_held_out_labels(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(w + "!!" * (i % 2) for w in draw.choices(WORDS, k=60)), 1 - i % 2) for i in range(400)]
    df = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, quality int")
    scored = quality_ranking.score_documents(df.select("doc_id", "text"), df.filter("doc_id < 200"))
    right = [r.predicted == 1 - r.doc_id % 2 for r in scored.filter("doc_id >= 200 and doc_id < 400").collect()]
    assert sum(right) / len(right) > 0.95


@pytest.mark.parametrize("good, poor, least", [(7, 3, 1), (3, 7, 1), (4, 4, 100), (1, 1, 1)])
def test_ranking_learns_from_every_labelled_document(spark, good, poor, least):
    n = good + poor
    rows = [(i, int(i < good), [float(i == j) for j in range(n)]) for i in range(n)]
    examples = spark.createDataFrame(rows, "doc_id long, _label int, features array<float>")
    pairs = quality_ranking.preference_pairs(examples, {1: good, 0: poor}, "doc_id", least).collect()
    assert len(pairs) == max(good, poor, least)
    seen = set()
    for p in pairs:
        first, second = list(p.features).index(1.0), list(p.features).index(-1.0)
        assert (first < good) != (second < good) and p.label == (first < good)
        seen |= {first, second}
    assert seen == set(range(n))


def test_ranking_tells_two_labelled_documents_apart(spark):
    documents = spark.createDataFrame([(1, "calm words in a row"), (2, "!!! $$$ !!!")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert {r.doc_id: r.predicted for r in quality_ranking.score_documents(documents, labels).collect()} == {1: 1, 2: 0}


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, None)], [(99, 0)]])
def test_ranking_with_nothing_to_prefer(documents, spark, labels):
    scored = quality_ranking.score_documents(documents, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(scored) == documents.count() and {(r.score, r.predicted) for r in scored} == {(0.5, 1)}


def test_empty_tables(documents):
    none = documents.filter("false")
    for operator in (quality_rules.judge, mixing.mix, repeated_passages.remove_repeats, near_duplicates.near_duplicate_groups):
        assert operator(none).count() == 0
    assert sharding.shard_documents(none, 3).count() == 0
    assert packing.pack(none, str.encode).count() == 0


def test_packing_skips_documents_without_tokens(documents):
    assert packing.pack(documents.filter("text is null or text = ''"), str.encode).count() == 0

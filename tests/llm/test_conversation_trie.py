"""The tree of conversation beginnings against listing every beginning of a small made-up table."""

import hashlib
import random

import pytest

from cohortscreen.llm import conversation_trie


def made_up_turns():
    """Made-up chats, some equal, some continuing others, and one with many turns."""
    draw = random.Random(4)
    chats = [[draw.choice(["hi", "no", "yes", "hü"]) for _ in range(draw.randint(1, 6))] for _ in range(60)]
    chats += [["hi"], ["hi"], ["hi", "hi"], ["z"] * 700, ["z"] * 699 + ["end"]]
    rows = [(i, t, "user", text, "x") for i, chat in enumerate(chats) for t, text in enumerate(chat)]
    rows += [(90, None, None, None, "x"), (90, 1, "user", "b", "x"), (90, 1, "user", "a", "x"), (90, 1, "user", "a", "x")]
    draw.shuffle(rows)
    return rows


def listed(rows, without_turns):
    chats = {c: [] for c in without_turns}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    nodes = {}
    for conv, chat in chats.items():
        for d in range(len(chat) + 1):
            nodes.setdefault(tuple(chat[:d]), []).append(conv)
    children = {n: 0 for n in nodes}
    for n in nodes:
        if n:
            children[n[:-1]] += 1
    leaves, saved = {n: 0 for n in nodes}, {n: 0 for n in nodes}
    for n, members in nodes.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(members) - 1) * len(n[-1][1]) if n else 0
    out = set()
    for n, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(chats[c]) == len(n))
        parent = min(nodes[n[:-1]]) if n else None
        out.add((min(members), len(n), parent, len(members), children[n], leaves[n], saved[n], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("turns_per_shard", [40, 200_000])
def test_beginnings_equal_a_list_of_all(spark, turns_per_shard):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    silent = spark.createDataFrame([(-5,), (3,), (70000,)], "conv_id long")
    found = conversation_trie.beginnings(turns, silent, turns_per_shard).collect()
    assert {tuple(r) for r in found} == listed(rows, [-5, 70000]) and len(found) == len(listed(rows, [-5, 70000]))


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.beginnings(none).count() == 0
    root = conversation_trie.beginnings(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(7, 0, None, 1, 0, 1, 0)]

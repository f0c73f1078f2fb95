"""Chat formatting: conversations as text segments that say where a model is trained.

A template names, for each role, its label and whether its text counts in the loss. A small state
machine checks the order of turns. Control strings within a text are broken up by a backslash, so
a text can't forge a turn, and the formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = {
    "open": "### ",
    "after_label": ": ",
    "close": "</turn>",
    "between": "\n",
    "labels": {"system": "System", "user": "User", "assistant": "Assistant"},
    "trained": ["assistant"],
    "follows": {None: ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]},
}

SEGMENTS = "conv_id bigint, segment bigint, text string, loss boolean, in_order boolean"


def escape(text: str) -> str:
    """Double each backslash, and put one into each control string."""
    text = text.replace("\\", "\\\\")
    return re.sub(r"#(?=##)", r"#\\", text).replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def header(role: str) -> str:
    """The opening of a turn; a role without a label stands as it is, after an equals sign."""
    label = TEMPLATE["labels"].get(role) or "=" + escape(role).replace(":", "\\:")
    return TEMPLATE["open"] + label + TEMPLATE["after_label"]


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    start, end = TEMPLATE["open"], TEMPLATE["close"] + TEMPLATE["between"]
    found = re.match(r"((?:[^\\:]|\\.)*): ", formatted[len(start) :], re.DOTALL)
    if not (formatted.startswith(start) and found and formatted.endswith(end)):
        raise ValueError("not a formatted turn")
    roles = {label: role for role, label in TEMPLATE["labels"].items()}
    label, text = found[1], formatted[len(start) + found.end() : -len(end)]
    return roles[label] if label in roles else unescape(label[1:]), unescape(text)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Three segments for each turn of a sorted partition: opening, text, end."""
    current, last, number = object(), None, 0
    for batch in batches:
        rows = []
        for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
            if conv != current:
                current, last, number = conv, None, 0
            in_order = role in TEMPLATE["follows"].get(last, [])
            last = role
            for part, loss in (
                (header(role), False),
                (escape(text), role in TEMPLATE["trained"]),
                (TEMPLATE["close"] + TEMPLATE["between"], False),
            ):
                rows.append((conv, number, part, loss, in_order))
                number += 1
        yield pd.DataFrame(rows, columns=["conv_id", "segment", "text", "loss", "in_order"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """The text segments of each conversation, in order, within one partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by number, a missing
    number last, and equal numbers by role and text. A null role or text counts as empty; turns that name no conversation are left out. Turns out
    of order are kept and marked. Conversations stream through a task turn by turn, so a very long
    one needs no more memory than its longest turns.
    """
    plain = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    return (
        turns.filter("conv_id is not null")
        .select("conv_id", "turn", plain("role"), plain("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .select("conv_id", "role", "text")
        .mapInPandas(_segments, SEGMENTS)
    )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid_order"]
    state: dict | None = None
    digest = lambda s: (s["conv"], s["turns"], s["all"].hexdigest(), s["loss_chars"], s["loss"].hexdigest(), s["chars"], s["valid"])
    end = TEMPLATE["close"] + TEMPLATE["between"]
    for batch in batches:
        done = []
        for conv, text, loss, in_order in zip(batch["conv_id"], batch["text"], batch["loss"], batch["in_order"]):
            if state is None or conv != state["conv"]:
                if state:
                    done.append(digest(state))
                state = {"conv": conv, "turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0, "valid": True, "open": []}
            state["chars"] += len(text)
            state["valid"] &= bool(in_order)
            state["open"].append(text)
            if loss:
                trained = unescape(text)
                state["loss"].update(trained.encode())
                state["loss_chars"] += len(trained)
            if text == end:
                role, said = read_turn("".join(state["open"]))
                state["all"].update(f"{role}\n{said}\n".encode())
                state["turns"] += 1
                state["open"] = []
        if done:
            yield pd.DataFrame(done, columns=names)
    if state:
        yield pd.DataFrame([digest(state)], columns=names)


def read_back(segments: DataFrame) -> DataFrame:
    """One row per conversation, read from its formatted segments, to compare with the input.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the trained texts, both as
    they were before formatting. ``segments`` must come in order, as ``format_conversations`` gives it.
    """
    return segments.mapInPandas(
        _digests,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, valid_order boolean",
    )

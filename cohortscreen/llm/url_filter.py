"""URL filter: allow and block rules for hosts and path prefixes, the longest match deciding.

The rules form a trie over reversed host labels and then path segments, so a URL is judged in one
walk down its own labels and segments, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, str]  # verdict, host, path


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: host labels from the last to the first, then under ``None`` the path segments.

    A rule's last segment may be cut anywhere, so it stands under ``("starts",)`` as a prefix of the
    segment that follows. A block rule wins over an equal allow rule.
    """
    root: dict = {}
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, it can't {verdict!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        node = node.setdefault(None, {})
        *segments, last = path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        starts = node.setdefault(("starts",), {})
        if starts.get(last, ("allow",))[0] == "allow":
            starts[last] = (verdict, host.lower() + path)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Verdict and text of the longest rule that fits, or None."""
    best, segments, node = None, path.split("/"), trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        at = node.get(None)
        for segment in segments:
            if at is None:
                break
            for start, rule in at.get(("starts",), {}).items():
                if segment.startswith(start) and (best is None or len(rule[1]) > len(best[1])):
                    best = rule
            at = at.get(segment)
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row, replacing columns of these names.

    A rule fits its host and all subdomains where the path starts with the rule's. Rows that no rule
    fits, a null URL among them, get ``default`` and a null ``rule``. The rules come from the caller's
    memory, and each executor gets them once.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for host, path in map(split_url, urls):
                verdict, rule = longest_match(trie.value, host, path) or (default, None)
                rows.append((host, path, rule, verdict))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    names = ["host", "path", "rule", "verdict"]
    judged_pages = pages.withColumn("_judged", judged(F.col(url)))
    kept = [c for c in pages.columns if c not in names]
    return judged_pages.select(*kept, *[F.col(f"_judged.{n}").alias(n) for n in names])

"""Quality rules that judge a document by its own text and by the host it comes from.

Every document is measured and checked against simple rules. The failures are then counted
per host, and each host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to the hosts themselves, so that a host with few documents isn't judged by chance.
All documents of a host whose shrunk rate is too high are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscreen.llm.staging import WHITE_SPACE, WORD, source_key, staged

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _hashed_runs(words: str, length: int) -> Column:
    """The hash and start of every run of ``length`` words, sorted by hash."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - length),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(length)]).alias("h"), i.alias("i")),
    )
    return F.when(F.size(words) >= length, F.sort_array(runs))


def _repeated_starts(runs: str) -> Column:
    """The starts, in order, of runs that occur twice or more."""
    twice = F.filter(
        runs,
        lambda r, i: F.coalesce(
            (F.get(runs, i + 1)["h"] == r["h"]) | ((i > 0) & (F.get(runs, F.greatest(i - 1, F.lit(0)))["h"] == r["h"])),
            (i > 0) & (F.get(runs, F.greatest(i - 1, F.lit(0)))["h"] == r["h"]),
        ),
    )
    return F.sort_array(F.transform(twice, lambda r: r["i"]))


def _covered(starts: str, length: int) -> Column:
    """How many positions lie in the runs of ``length`` that begin at ``starts``."""
    own = F.transform(
        starts, lambda s, i: F.least(F.lit(length), F.coalesce(F.get(starts, i + 1) - s, F.lit(length)))
    )
    return F.coalesce(F.aggregate(own, F.lit(0).cast("bigint"), lambda a, n: a + n), F.lit(0).cast("bigint"))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words within runs of three words
    that occur twice or more. A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return (
        documents.withColumn("_words", F.array_remove(F.split(body, WHITE_SPACE), ""))
        .withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)))
        .withColumn("_runs", _hashed_runs("_words", 3))
        .withColumn("_repeats", _repeated_starts("_runs"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _covered("_repeats", 3))
        .drop("_words", "_lines", "_runs", "_repeats")
    )


def host_verdicts(judged: DataFrame, max_failure_rate: float) -> DataFrame:
    """Failure counts per ``host``, the rate shrunk by the fitted prior, and whether it is accepted.

    The prior beta(a, b) has the mean of all documents and the variance between hosts that chance
    alone doesn't explain (method of moments). Where chance explains all of it, every host gets
    the common rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("host_documents"), F.sum(F.col("base_failed").cast("long")).alias("host_failures")
    )
    n, failures = F.col("host_documents"), F.col("host_failures")
    totals = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum(n).alias("n"),
        (F.sum(failures) / F.sum(n)).alias("mean"),
        (F.sum(failures * failures / n) / F.sum(n)).alias("square"),
    ).first()
    mean = totals["mean"] or 0.0
    chance = mean * (1 - mean) * totals["hosts"] / max(1, totals["n"] or 0)
    between = max((totals["square"] or 0.0) - mean * mean - chance, 1e-9)
    strength = max(mean * (1 - mean) / between - 1, 0.0)
    rate = (failures + F.lit(mean * strength)) / (n + F.lit(strength))
    return hosts.withColumn("host_failure_rate", rate).withColumn(
        "host_accepted", F.col("host").isNull() | (rate <= F.lit(max_failure_rate))
    )


def judge(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_failure_rate: float = 0.75,
) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and the verdict ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them in repeated runs. One that passes is kept unless its host's
    shrunk failure rate is above ``max_host_failure_rate``. Documents without a host are judged by
    their text alone. Repeated rows are judged one by one; an empty table gives no rows.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    slim = documents.select(F.col(key), F.col(text).alias("_text"), F.col(host).alias("host"))
    judged = measure(slim, "_text").select(key, "host", *MEASURES, failed.alias("base_failed"))
    judged = staged(judged, "quality-measures")
    verdicts = host_verdicts(judged, max_host_failure_rate).withColumn("_host", source_key("host")).drop("host")
    return (
        judged.withColumn("_host", source_key("host"))
        .join(verdicts, "_host")
        .select(
            key,
            *MEASURES,
            "base_failed",
            (~F.col("base_failed") & F.col("host_accepted")).alias("kept"),
            "host",
            "host_documents",
            "host_failures",
            "host_failure_rate",
        )
    )

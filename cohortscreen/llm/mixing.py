"""Mixing sources to target sizes by entropy balancing.

Each source has a target number of words. Its documents get rates that differ as little as
possible, in relative entropy, from taking every document once, while the rates times the sizes
add up to the target and no rate exceeds a limit. Such rates are ``min(limit, exp(a * size))``;
the tilt ``a`` of each source is the root of a convex dual, found for all sources at once by
Newton steps over a count of documents by source and size. The rates are then rounded to whole
copies, so that each source's words come out at its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.llm.staging import WORD, source_key, staged

STEPS = 4096  # a rounding threshold is first chosen on a grid of so many steps


def source_targets(sources: DataFrame, weights: list[int], max_copies: int) -> DataFrame:
    """Add each source's ``target``, from columns ``_source`` and ``source_size``.

    Sources in order get the weights in turn and share the total size by weight. A target stops
    at ``max_copies`` times its source's size, and the excess is shared among the others again.
    Sharing until none is above equals one water level: the target is ``level * weight`` or the
    cap, whichever is less.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("_source")) - 1, F.lit(len(weights)))
    capped = F.lit(max_copies) * F.col("source_size")
    ranked = (
        sources.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("_cap", capped.cast("double"))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    )
    order = Window.orderBy("_full_at", "_source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - sum_before("_cap")) / (
        F.sum("_weight").over(everything) - sum_before("_weight")
    )
    ranked = ranked.withColumn("_level", level)
    reached = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_source", "_level")))
    return ranked.withColumn("_level", reached.over(everything)["_level"]).select(
        "_source", "source_size", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), "_cap")).alias("target")
    )


def _tilted(tilt: Column, size: Column, scale: Column, limit: int) -> Column:
    """The rate of a document: the exponential of its tilted size, at most ``limit``."""
    return F.when(size > 0, F.least(F.lit(float(limit)), F.exp(F.least(tilt * size / scale, F.lit(50.0))))).otherwise(1.0)


def fit_tilts(counts: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-6) -> DataFrame:
    """Solve the dual of every source: add ``tilt`` and ``scale`` to ``targets``.

    ``counts`` holds the documents ``n`` by ``_source`` and ``size``. A Newton step that leaves the
    interval known to hold the root is replaced by halving that interval. Sources whose target is
    their cap are solved at once: every document is taken ``max_copies`` times.
    """
    scale = counts.groupBy("_source").agg(
        F.greatest(F.sum(F.col("n") * F.col("size") * F.col("size")) / F.greatest(F.sum(F.col("n") * F.col("size")), F.lit(1)), F.lit(1.0)).alias("scale")
    )
    full = F.col("target") >= F.lit(max_copies * (1 - 1e-9)) * F.col("source_size")
    state = staged(
        targets.join(scale, "_source").select(
            "*",
            F.when(full, F.lit(float("inf"))).otherwise(0.0).alias("tilt"),
            F.lit(-1e6).alias("low"),
            F.lit(1e6).alias("high"),
            full.alias("solved"),
        ),
        "mixing-tilts",
    )
    for _ in range(100):
        if state.filter(~F.col("solved")).isEmpty():
            break
        rate = _tilted(F.col("tilt"), F.col("size"), F.col("scale"), max_copies)
        words = F.col("n") * rate * F.col("size")
        slope = F.when(rate < max_copies, words * F.col("size") / F.col("scale")).otherwise(0.0)
        sums = (
            counts.join(state.filter(~F.col("solved")).select("_source", "tilt", "scale"), "_source")
            .groupBy("_source")
            .agg(F.sum(words).alias("_words"), F.sum(slope).alias("_slope"))
        )
        above = F.col("_words") > F.col("target")
        low = F.when(above, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(above, F.col("tilt")).otherwise(F.col("high"))
        # The step is taken on the logarithm of the words, which is nearly linear in the tilt.
        step = F.col("tilt") + F.log(F.col("target") / F.col("_words")) * F.col("_words") / F.nullif("_slope", F.lit(0.0))
        halved = F.when(F.least(F.abs("low"), F.abs("high")) * 4 < F.greatest(F.abs("low"), F.abs("high")), F.when(F.abs("low") > F.abs("high"), F.least(F.col("high") * 2, F.col("high") - 1)).otherwise(F.greatest(F.col("low") * 2, F.col("low") + 1))).otherwise((F.col("low") + F.col("high")) / 2)
        near = (F.abs(F.col("_words") - F.col("target")) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") < 1e-12)
        state = staged(
            state.join(sums, "_source", "left")
            .withColumn("low", F.when(F.col("solved"), F.col("low")).otherwise(low))
            .withColumn("high", F.when(F.col("solved"), F.col("high")).otherwise(high))
            .withColumn("solved", F.col("solved") | near)
            .withColumn(
                "tilt",
                F.when(F.col("solved"), F.col("tilt"))
                .when((step > F.col("low")) & (step < F.col("high")), step)
                .otherwise(halved),
            )
            .drop("_words", "_slope"),
            "mixing-tilts",
        )
    return state.select("_source", "source_size", "target", "tilt", "scale")


def _round_to_target(rated: DataFrame, max_copies: int) -> DataFrame:
    """Whole ``copies`` per document, from its ``rate``, that meet each source's target.

    A document's fraction is rounded up if a hash of its key falls below it. What a source then
    lacks or has too much is settled by moving its rounding threshold, and at last by the one
    document whose size is nearest to the rest.
    """
    draw = F.pmod(F.xxhash64("_key", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    rated = rated.withColumn("_mark", F.col("rate") + draw).withColumn(
        "copies", F.least(F.floor("_mark"), F.lit(max_copies)).cast("long")
    )
    rated = staged(
        rated.withColumn("_mark", F.col("_mark") - F.floor("_mark")), "mixing-copies"
    )
    rest = lambda df: staged(
        df.groupBy("_source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_rest")),
        "mixing-rest",
    )
    movable = lambda up: (F.col("size") > 0) & F.when(up, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)
    step = lambda up: F.floor(F.when(up, 1 - F.col("_mark")).otherwise(F.col("_mark")) * STEPS)
    steps = [
        rated.filter(movable(F.lit(up))).groupBy("_source", step(F.lit(up)).alias("_step"), F.lit(up).alias("_up"))
        .agg(F.sum("size").alias("_words"))
        for up in (True, False)
    ]
    missing, up = rest(rated), F.col("_rest") > 0
    reach = Window.partitionBy("_source").orderBy("_step")
    last = (
        staged(steps[0].unionByName(steps[1]), "mixing-steps")
        .join(missing, "_source")
        .filter(F.col("_up") == up)
        .withColumn("_reached", F.sum("_words").over(reach))
        .groupBy("_source", "_rest")
        .agg(F.coalesce(F.max(F.when(F.col("_reached") <= F.abs("_rest"), F.col("_step"))), F.lit(-1)).alias("_last"))
    )
    moves = movable(up) & (step(up) <= F.col("_last"))
    change = F.when(moves, F.when(up, 1).otherwise(-1)).otherwise(0)
    settled = (
        rated.join(staged(last, "mixing-rest"), "_source", "left")
        .withColumn("copies", F.col("copies") + change)
        .drop("_last", "_rest")
    )
    for _ in range(3):
        settled = staged(settled, "mixing-copies")
        open_ = settled.join(rest(settled), "_source")
        nearest = (
            open_.filter(movable(up) & (F.abs(F.abs("_rest") - F.col("size")) < F.abs("_rest")))
            .groupBy("_source")
            .agg(F.min(F.struct(F.abs(F.abs("_rest") - F.col("size")).alias("d"), F.col("_key").alias("k"))).alias("_pick"))
            .select("_source", F.col("_pick.k").alias("_picked"))
        )
        nearest = staged(nearest, "mixing-nearest")
        one = F.when(F.col("_key") == F.col("_picked"), F.when(up, 1).otherwise(-1)).otherwise(0)
        settled = open_.join(nearest, "_source", "left").withColumn("copies", F.col("copies") + one).drop("_rest", "_picked")
    return settled


def mix(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    max_copies: int = 3,
) -> DataFrame:
    """One row per document: how many ``copies`` the mix takes, and the words that makes.

    ``size`` is the number of words of the text, 0 for a null text; documents without words are
    taken once and add nothing. Documents without a source form a source of their own, the last
    in order. Repeated rows are rated alike. The same table always gives the same mix.
    """
    sized = staged(
        documents.select(
            F.col(key).alias("_key"),
            source_key(source).alias("_source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing-sizes",
    )
    counts = staged(sized.groupBy("_source", "size").agg(F.count("*").alias("n")), "mixing-counts")
    sources = counts.groupBy("_source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    tilts = fit_tilts(counts, source_targets(sources, list(weights), max_copies), max_copies)
    rated = sized.join(tilts, "_source").withColumn(
        "rate", _tilted(F.col("tilt"), F.col("size"), F.col("scale"), max_copies)
    )
    return _round_to_target(rated.drop("tilt", "scale"), max_copies).select(
        F.col("_key").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "rate",
    )

"""Sharding by a k-d tree over document metadata.

The documents are split again and again at the weighted median of whichever metadata dimension
is widest, until there are as many leaves as shards, all of nearly the same size. Documents alike
in length and script so lie together. Equal texts have equal metadata and stay in one shard, unless
a group of them is too large for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.llm.staging import running_total, staged

BITS, DIGIT = 63, 16  # a split value is found digit by digit, from counts of bounded size


def _by_node(values: dict[int, object], kind: str) -> Column:
    """The value of a row's node; there are never more nodes than shards."""
    out = F.lit(None).cast(kind)
    for node, value in values.items():
        out = F.when(F.col("_node") == node, F.lit(value).cast(kind)).otherwise(out)
    return out


def _weighted_cuts(rows: DataFrame, wanted: dict[int, float]) -> dict[int, tuple[int, int, int]]:
    """For each node, the least ``_rank`` at which the running ``_size`` reaches the wanted size.

    Gives that rank, the size below it and the size at it. The rank is found from the highest bits
    down: each pass sums sizes by the next digit among the rows that agree so far.
    """
    prefix, below, at = dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0)
    for shift in range(BITS - 1 - (BITS - 1) % DIGIT, -1, -DIGIT):
        high = F.shiftright("_rank", shift)
        sums = (
            rows.filter(F.shiftright(high, DIGIT) == _by_node(prefix, "bigint"))
            .groupBy("_node", high.alias("_digit"))
            .agg(F.sum("_size").alias("_at"))
            .withColumn("_to", F.sum("_at").over(Window.partitionBy("_node").orderBy("_digit")))
        )
        need = _by_node({k: wanted[k] - below[k] for k in wanted}, "double")
        last = F.max("_digit").over(Window.partitionBy("_node"))
        first = (
            sums.withColumn("_last", last)
            .filter((F.col("_to") >= need) | (F.col("_digit") == F.col("_last")))
            .groupBy("_node")
            .agg(F.min(F.struct("_digit", "_to", "_at")).alias("m"))
            .select("_node", "m.*")
        )
        for r in first.collect():  # one row per node
            prefix[r["_node"]], at[r["_node"]] = r["_digit"], r["_at"]
            below[r["_node"]] += r["_to"] - r["_at"]
    return {k: (prefix[k], below[k], at[k]) for k in wanted}


def split(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard``, 0 to ``shards - 1``, to ``rows``.

    ``rows`` has the ``dimensions``, whole numbers from 0 up to 2**31 - 1; ``_group``, a number of
    that range that equal texts share; ``_spread``, one that tells documents apart; and ``_size``.
    It is read many times: pass a staged table. Equal texts go to one side of a split together; only
    those that are too many for a whole shard are split, by ``_spread``.
    """
    extents = rows.agg(F.sum("_size").alias("size"), *[F.max(d).alias(d) for d in dimensions]).first()
    if extents["size"] is None:
        return rows.withColumn("shard", F.lit(0))
    tie = extents["size"] / shards
    leaves, node = {0: (0, shards)}, F.lit(0)
    while open_ := {k: v for k, v in leaves.items() if v[1] - v[0] > 1}:
        at = rows.withColumn("_node", node).filter(F.col("_node").isin(list(open_)))
        widths = at.groupBy("_node").agg(
            F.sum("_size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]
        )
        widest, wanted = {}, {}
        for r in widths.collect():  # one row per node
            low, high = open_[r["_node"]]
            widest[r["_node"]] = max(dimensions, key=lambda d: r[d] / max(1, extents[d]))
            wanted[r["_node"]] = r["size"] * ((high - low) // 2) / (high - low)
        for k in set(open_) - set(widest):
            leaves[k] = (open_[k][0], open_[k][0] + 1)
        dimension = F.lit(0).cast("bigint")
        for d in dimensions:
            if chosen := [k for k, v in widest.items() if v == d]:
                dimension = F.when(F.col("_node").isin(chosen), F.col(d).cast("bigint")).otherwise(dimension)
        rank = F.shiftleft(dimension, 31).bitwiseOR(F.col("_group"))
        cuts = _weighted_cuts(at.withColumn("_rank", rank), wanted) if widest else {}
        heavy = {k: wanted[k] - below for k, (_, below, own) in cuts.items() if own > tie}
        ties = {}
        if heavy:
            tied = at.withColumn("_rank", rank).filter(F.col("_rank") == _by_node({k: cuts[k][0] for k in heavy}, "bigint"))
            ties = _weighted_cuts(tied.withColumn("_rank", F.col("_spread")), heavy)
        side = F.lit(False)
        for k, (cut, below, own) in cuts.items():
            if k in ties:
                right = (rank > cut) | ((rank == cut) & (F.col("_spread") > ties[k][0]))
            else:
                right = rank > cut if wanted[k] - below > own / 2 else rank >= cut
            side = F.when(F.col("_node") == k, right).otherwise(side)
        rows = rows.withColumn("_node", node).withColumn("_right", side)
        grown, new = F.col("_node"), {k: v for k, v in leaves.items() if k not in cuts}
        for k in cuts:
            low, high = open_[k]
            middle = low + (high - low) // 2
            new |= {low: (low, middle), middle: (middle, high)}
            grown = F.when((F.col("_node") == k) & F.col("_right"), F.lit(middle)).otherwise(grown)
        rows = staged(rows.withColumn("_node", grown).drop("_right"), "sharding-nodes")
        leaves, node = new, F.col("_node")
    return rows.withColumn("shard", node.cast("int")).drop("_node")


def even_out(rows: DataFrame, shards: int, small: float = 0.01) -> DataFrame:
    """Move groups of equal texts from shards above the mean size to those below it.

    Splits that keep equal texts together leave shards uneven. Only groups of up to ``small`` of a shard
    move, each as a whole, as many as a shard has above the mean.
    """
    groups = staged(rows.groupBy("shard", "_group").agg(F.sum("_size").alias("_n")), "sharding-groups")
    sizes = {r[0]: r[1] for r in groups.groupBy("shard").agg(F.sum("_n")).collect()}  # one row per shard
    mean = sum(sizes.values()) / shards
    movable = groups.filter(F.col("_n") <= small * mean)
    can_move = {r[0]: r[1] for r in movable.groupBy("shard").agg(F.sum("_n")).collect()}
    surplus = {k: min(n - mean, can_move.get(k, 0)) for k, n in sizes.items() if n > mean}
    if not surplus:
        return rows

    per_shard = lambda values: F.coalesce(*[F.when(F.col("shard") == k, F.lit(v)) for k, v in values.items()])
    leaving = running_total(movable.filter(F.col("shard").isin(list(surplus))), ["shard"], "_group", F.col("_n"), "_before")
    leaving = leaving.filter(F.col("_before") + F.col("_n") <= per_shard(surplus)).select("shard", "_group", "_n", F.lit(0).alias("_all"))
    leaving = running_total(staged(leaving, "sharding-leaving"), ["_all"], "_group", F.col("_n"), "_before")
    room, target = 0.0, F.lit(None).cast("int")
    for k in range(shards):
        if sizes.get(k, 0) < mean:
            room += mean - sizes.get(k, 0)
            target = F.coalesce(target, F.when(F.col("_before") + F.col("_n") / 2 <= room, F.lit(k)))
    moves = leaving.select("shard", "_group", target.alias("_to"))
    return rows.join(moves, ["shard", "_group"], "left").withColumn("shard", F.coalesce("_to", "shard")).drop("_to")


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its ``shard`` and its gapless ``slot`` there, from 0.

    ``size`` is the bytes of the text plus 8 for the row; shards are of nearly equal size. A null text
    counts as empty. Repeated rows each get a slot. The metadata dimensions are the length and the
    share of bytes beyond one per character, which tells scripts and languages apart.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(body).cast("long") + 8
    wide = (size - 8 - F.char_length(body)) * (1 << 20) / F.greatest(size - 8, F.lit(1))
    rows = documents.select(
        F.col(key),
        size.alias("_size"),
        F.crc32(body).alias("text_crc32"),
        F.least(size, F.lit((1 << 31) - 1)).alias("_length"),
        wide.cast("bigint").alias("_script"),
        F.shiftright(F.crc32(body), 1).alias("_group"),
        F.pmod(F.xxhash64(key), F.lit((1 << 62) - 1)).alias("_spread"),
    )
    placed = split(staged(rows, "sharding-metadata"), ["_length", "_script"], shards)
    placed = staged(even_out(placed, shards), "sharding-placed")
    placed = placed.select(key, F.col("_size").alias("size"), "text_crc32", "shard")
    return running_total(placed, ["shard"], key, F.lit(1).cast("bigint"), "slot")

"""Exact search for the vectors with the highest inner products, with M-trees.

Vectors are cut into blocks, and each block becomes a tree of pages. A page holds routing vectors
with the radius of all that lies below them and their distance to the page's own routing vector.
A search opens the nearest page first. With the triangle inequality, the stored distances rule out
entries without computing theirs, and whole pages once they can't beat the k-th best.

An inner product isn't a distance. With one more component, ``sqrt(R**2 - |x|**2)``, every vector
gets the length R, and for a query with 0 there the nearest vector has the highest product.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscreen.llm.staging import staged

PAGE, FANOUT = 128, 32


def build_tree(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> dict:
    """The page for ``points[rows]`` under the routing vector ``centre``."""
    near = np.linalg.norm(points[rows] - centre, axis=1)
    if len(rows) <= PAGE:
        return {"rows": rows, "points": points[rows], "to_parent": near}
    count = min(FANOUT, math.ceil(len(rows) / PAGE))
    picked, gap = [int(near.argmin())], np.full(len(rows), np.inf)
    owner = np.zeros(len(rows), int)
    for k in range(count):  # each routing vector is the one farthest from those before
        away = np.linalg.norm(points[rows] - points[rows[picked[k]]], axis=1)
        closer = away < gap
        owner[closer], gap[closer] = k, away[closer]
        picked.append(int(gap.argmax()))
    if np.bincount(owner, minlength=count).max() > 0.9 * len(rows):  # copies, or nearly: any cut will do
        owner = np.arange(len(rows)) * count // len(rows)
    children, centres, radii = [], [], []
    for k in range(count):
        own = rows[owner == k]
        if len(own):
            c = points[rows[picked[k]]]
            children.append(build_tree(points, own, c))
            centres.append(c)
            radii.append(np.linalg.norm(points[own] - c, axis=1).max())
    centres = np.array(centres)
    return {
        "children": children,
        "points": centres,
        "radii": np.array(radii),
        "to_parent": np.linalg.norm(centres - centre, axis=1),
    }


def search_tree(tree: dict, ids: np.ndarray, values: np.ndarray, reach: float, query: np.ndarray, own: int, k: int):
    """The ``k`` best ``(score, -id)`` of a block for one query, leaving out the id ``own``."""
    best: list[tuple[int, int]] = []
    norm = float(query @ query)
    point = np.append(query, 0.0)
    slack = 1e-6 * (1 + math.sqrt(norm) + reach)  # for rounding
    limit, ties = np.inf, 0
    heap = [(0.0, ties, tree, float(np.linalg.norm(point)))]
    while heap:
        bound, _, page, to_centre = heapq.heappop(heap)
        if bound > limit:
            break
        radii = page.get("radii", 0.0)
        open_ = np.flatnonzero(np.abs(to_centre - page["to_parent"]) - radii <= limit)
        if not len(open_):
            continue
        if "rows" in page:
            rows = page["rows"][open_]
            for score, i in zip((values[rows] @ query).tolist(), ids[rows].tolist()):
                if i != own:
                    entry = (int(score), -i)
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                limit = math.sqrt(max(0.0, norm + reach * reach - 2 * best[0][0])) + slack
        else:
            away = np.linalg.norm(page["points"][open_] - point, axis=1)
            for e, d in zip(open_.tolist(), away.tolist()):
                if (least := max(0.0, d - radii[e])) <= limit:
                    ties += 1
                    heapq.heappush(heap, (least, ties, page["children"][e], d))
    return best


def _blocks(vectors: DataFrame, rows: int, name: str, with_tree: bool) -> DataFrame:
    """Vectors in blocks of at most ``rows``, each a row with its number and packed arrays."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def block() -> pd.DataFrame:
            own = pd.concat(waiting)
            width = max(map(len, own["v"]))
            values = np.zeros((len(own), width))
            for i, v in enumerate(own["v"]):
                values[i, : len(v)] = v
            out = {"ids": own["id"].to_numpy(), "values": values}
            if with_tree:
                squares = (values * values).sum(axis=1)
                last = np.sqrt(np.maximum(0.0, squares.max() - squares))
                points = np.column_stack([values, last])
                out |= {"reach": math.sqrt(squares.max()), "tree": build_tree(points, np.arange(len(own)), np.zeros(width + 1))}
            return pd.DataFrame({"packed": [pickle.dumps(out)]})

        for batch in batches:
            for start in range(0, len(batch), rows):
                piece = batch.iloc[start : start + rows]
                if waiting and sum(map(len, waiting)) + len(piece) > rows:
                    yield block()
                    waiting.clear()
                waiting.append(piece)
        if waiting:
            yield block()

    parts = max(1, math.ceil(vectors.count() / rows))
    dealt = vectors.repartition(parts, F.xxhash64("id"))
    out = dealt.mapInPandas(packed, "packed binary").withColumn("number", F.monotonically_increasing_id())
    return staged(out, name)


def most_similar(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """For each query, its ``k`` rows of ``vectors`` with the highest scores: ``rank`` from 1.

    The score is the inner product of the components as ``floor(scale * x)``; ties go to the smaller
    key, and a row with the query's own key is left out. Null vectors and those with a null or
    non-finite component take no part on either side, nor do rows without a key. Shorter vectors count as padded with 0. All
    blocks of queries meet all blocks of vectors. Products must stay below 2**53.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = lambda df: df.filter(finite & F.col(key).isNotNull()).select(F.col(key).alias("id"), whole.alias("v"))
    trees = _blocks(valid(vectors), block_rows, "search-trees", True)
    asked = _blocks(valid(queries), block_rows, "search-queries", False)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, ask in zip(batch["packed"], batch["asked"]):
                t, q, found = pickle.loads(tree), pickle.loads(ask), []
                width = t["values"].shape[1]
                for own, query in zip(q["ids"].tolist(), q["values"]):
                    fit = np.zeros(width)
                    fit[: min(width, len(query))] = query[:width]
                    for score, i in search_tree(t["tree"], t["ids"], t["values"], t["reach"], fit, own, k):
                        found.append((own, -i, score))
                yield pd.DataFrame(found, columns=["query_id", key, "score"])

    numbers = [r["number"] for r in asked.select("number").collect()]  # one for each block of queries
    pairs = trees.withColumn("ask", F.explode(F.array([F.lit(n) for n in numbers]).cast("array<bigint>"))).join(
        asked.select(F.col("number").alias("ask"), F.col("packed").alias("asked")), "ask"
    )
    pairs = pairs.repartition(max(1, min(10_000, trees.count() * len(numbers))), "ask", "number")
    found = pairs.mapInPandas(search, f"query_id bigint, {key} bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", key, "score")
    )

"""Exact top-k search by inner product with a ball tree per block of vectors.

A node of a tree covers its vectors with a ball; a query's product with any of them
is at most its product with the centre plus its norm times the radius.  Nodes are
visited by falling bound and skipped when the bound is under the query's kth score.
All queries first search one block; their kth scores then go along to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import bounded_batches, written

BLOCK, LEAF, QUERIES = 4096, 64, 512


class BallTree:
    """Balls over ``vectors``, halved along the line between two far points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        points = self.vectors[rows]
        centre = points.mean(0)
        away = ((points - centre) ** 2).sum(1)
        radius = float(np.sqrt(away.max()))
        if len(rows) <= LEAF:
            return centre, radius, rows, ()
        far = points[away.argmax()]
        other = points[((points - far) ** 2).sum(1).argmax()]
        order = np.argsort(points @ (far - other), kind="stable")
        half = len(rows) // 2
        return centre, radius, rows, (self._node(rows[order[:half]]), self._node(rows[order[half:]]))

    def search(self, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (rows, scores) of each query; ``least``: scores that k vectors elsewhere reach."""
        best_rows = np.zeros((len(queries), k), "i8")
        best = np.full((len(queries), k), -np.inf)
        norms = np.sqrt((queries**2).sum(1))

        def bound(node: tuple, active: np.ndarray) -> np.ndarray:
            # The slack covers rounding in centre, radius and product.
            return queries[active] @ node[0] + norms[active] * (node[1] * (1 + 1e-9) + 1e-9 * np.abs(node[0]).sum()) + 1e-9

        def visit(node: tuple, active: np.ndarray) -> None:
            active = active[bound(node, active) >= np.maximum(best[active, -1], least[active])]
            if not len(active):
                return
            if node[3]:
                for child in sorted(node[3], key=lambda c: -bound(c, active).mean()):
                    visit(child, active)
                return
            scores = queries[active] @ self.vectors[node[2]].T
            better = scores.max(1) >= np.maximum(best[active, -1], least[active])
            active, scores = active[better], scores[better]
            all_scores = np.hstack([best[active], scores])
            all_rows = np.hstack([best_rows[active], np.broadcast_to(node[2], scores.shape)])
            top = np.lexsort((self.ids[all_rows], -all_scores), axis=-1)[:, :k]
            best[active], best_rows[active] = (np.take_along_axis(x, top, 1) for x in (all_scores, all_rows))

        visit(self.root, np.arange(len(queries)))
        return best_rows, best


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` vectors of one length per row: ids and vectors as bytes."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
            ids, values = zip(*rows)
            return pd.DataFrame({"ids": [np.array(ids, "i8").tobytes()], "vectors": [np.array(values, "f8").tobytes()]})

        for batch in batches:
            for i, v in zip(batch["id"], batch["vector"]):
                rows = held.setdefault(len(v), [])
                rows.append((i, v))
                if len(rows) == size:
                    yield block(held.pop(len(v)))
        yield from map(block, held.values())

    # An array with a NULL or a non-finite component takes no part.
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    return vectors.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False))).mapInPandas(packed, "ids binary, vectors binary")


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for each query.

    Both inputs have ``id`` (long) and ``vector`` (array<double>).  A query's own row, one
    with its id and vector, is no candidate; other rows with its id are.  Ties go to the
    smaller id; with fewer than k candidates all are returned.  NULL ids, NULL or empty vectors and vectors with NULL or non-finite
    components take no part; vectors of different lengths don't meet.  A repeated row is
    a candidate each time, and a repeated query has its own k answers each time.  Empty inputs give no rows."""
    bounded_batches(vectors.sparkSession)
    trees = written(_blocks(vectors.select("id", "vector"), BLOCK), "vector-blocks")
    asked = written(_blocks(queries.select("id", "vector"), QUERIES).withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    wanted = k + 1  # one may be the query's own row

    def arrays(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        found = np.frombuffer(ids, "i8")
        return found, np.frombuffer(values, "f8").reshape(len(found), -1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, tree = None, None
        for batch in batches:
            for ids, values, q_ids, q_values, block, least in batch.itertuples(index=False):
                q, x = arrays(q_ids, q_values)
                if ids != last:
                    last, tree = ids, BallTree(*arrays(ids, values))
                if tree.vectors.shape[1] != x.shape[1]:
                    continue
                rows, scores = tree.search(x, wanted, np.frombuffer(least, "f8"))
                at, rank = np.nonzero(scores > -np.inf)
                rows = rows[at, rank]
                own = tree.ids[rows] == q[at]
                own[own] = (tree.vectors[rows[own]] == x[at[own]]).all(1)
                yield pd.DataFrame({"block": block, "at": at, "query_id": q[at], "vec_id": tree.ids[rows], "score": scores[at, rank], "own": own})

    def first_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, values, q_ids, q_values, block in batch.itertuples(index=False):
                (q, x), tree = arrays(q_ids, q_values), BallTree(*arrays(ids, values))
                least = np.full(len(q), -np.inf)
                if tree.vectors.shape[1] == x.shape[1]:
                    least = tree.search(x, wanted, least)[1][:, -1]
                yield pd.DataFrame({"q_ids": [q_ids], "q_vectors": [q_values], "block": [block], "least": [least.tobytes()]})

    blocks = asked.toDF("q_ids", "q_vectors", "block")
    # One block of at most BLOCK vectors goes to all queries.
    started = written(trees.limit(1).crossJoin(blocks).mapInPandas(first_scores, "q_ids binary, q_vectors binary, block long, least binary"), "query-blocks")
    # Whole blocks meet here, not rows: each vector must be bounded against each query.
    found = trees.crossJoin(started).mapInPandas(search, "block long, at long, query_id long, vec_id long, score double, own boolean")
    query = Window.partitionBy("block", "at")
    best = found.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= wanted)
    # Of copies of the query's row one is its own; those after it move up.
    own_rank = F.coalesce(F.min(F.when(F.col("own"), F.col("rank"))).over(query), F.lit(wanted + 1))
    others = best.withColumn("own_rank", own_rank).where("rank <> own_rank")
    rank = F.col("rank") - (F.col("rank") > F.col("own_rank")).cast("int")
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact top-k search by inner product with a table of pivot distances.

The distances from every vector to a set of pivots are computed once. By the
triangle inequality, the greatest difference between a query's and a
candidate's distances to a pivot is a lower bound of their own distance, and so
bounds their inner product from above. Candidates are evaluated in the order of
that bound until it falls below the k-th best score found, which is exact.

Queries and candidates are dealt to blocks and every pair of blocks is one unit
of work, so no task holds more than a block of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.common import map_batches
from sparkmart.session import checkpointed
from sparkmart.sources.tables import source_scan

#: Vectors that pivots are chosen from, and the number of pivots.
SAMPLED, PIVOTS = 1024, 32

#: Queries and candidates in a block, and candidates evaluated at once.
QUERY_BLOCK, BLOCK, AT_ONCE = 1024, 8192, 512


def _matrix(column: pa.ChunkedArray | pa.Array, kind) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Pivots far from each other: each is the vector farthest from those before."""
    if not len(sample):
        return sample
    chosen = [0]
    away = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def search_block(queries: dict, candidates: dict, k: int) -> tuple[list, list, list]:
    """The ``k`` best candidates of every query: query ids, candidate ids and
    scores. ``floor`` of a query is a score that its k-th best reaches at least."""
    found = [], [], []
    squares = candidates["square"]
    for qid, vector, square, away, floor in zip(queries["id"], queries["v"], queries["square"], queries["away"],
                                                queries["floor"], strict=True):
        apart = np.abs(candidates["away"] - away).max(1) * (1 - 1e-9) - 1e-6
        bound = (square + squares - np.maximum(apart, 0) ** 2) / 2
        open_ = np.flatnonzero((bound >= floor) & (candidates["id"] != qid))
        open_ = open_[np.argsort(-bound[open_], kind="stable")]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i in range(0, len(open_), AT_ONCE):
            if len(ids) == k and bound[open_[i]] < scores[-1]:
                break
            part = open_[i:i + AT_ONCE]
            ids = np.concatenate([ids, candidates["id"][part]])
            scores = np.concatenate([scores, candidates["v"][part] @ vector])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        found[0].extend([qid] * len(ids))
        found[1].extend(ids.tolist())
        found[2].extend(scores.tolist())
    return found


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id, score)``: for every row that ``is_query`` marks,
    the ``k`` other ids of greatest inner product, ties to the smaller id; all if
    there are fewer. ``vector_col`` holds arrays of longs whose products fit in
    a long. Rows with a null id, vector or element take no part; shorter vectors
    count as padded with zeros. A repeated id is no candidate for itself,
    and a repeated query row is answered once."""
    vector = F.col(vector_col)
    whole = F.col(id_col).isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    valid = vectors.where(F.coalesce(whole, F.lit(False)))
    total, width, asked = valid.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(0)),
                                    F.count_if(is_query)).first()
    padded = valid.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                          F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(max(width, 1)) - F.size(vector))).alias("v"))
    sample = padded.orderBy(F.xxhash64("id"), "id").limit(SAMPLED).select("id", "v").collect()
    sample_ids = np.array([r.id for r in sample], np.int64)
    sample_vectors = np.array([r.v for r in sample], np.int64).reshape(len(sample), max(width, 1))
    pivots = choose_pivots(sample_vectors.astype(float))

    def start():
        def convert(batch: pa.RecordBatch) -> dict:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            exact = _matrix(columns["v"], np.int64)
            v, asked = exact.astype(float), columns["is_query"].to_pylist()
            away = np.stack([np.linalg.norm(v - pivot, axis=1) for pivot in pivots], 1)
            floors = []
            for vid, own, ask in zip(columns["id"].to_pylist(), exact, asked, strict=True):
                scores = np.sort((sample_vectors @ own)[sample_ids != vid]) if ask else ()
                floors.append(int(scores[-k]) if len(scores) >= k else -(1 << 63))
            return columns | {"square": pa.array((v**2).sum(1)), "away": pa.array(list(away), pa.list_(pa.float64())),
                              "floor": pa.array(floors, pa.int64())}

        return convert

    table = checkpointed(map_batches(padded, start, "id long, is_query boolean, v array<long>, square double, "
                                                    "away array<double>, floor long"))
    n_blocks, n_query_blocks = max(1, -(-total // BLOCK)), max(1, -(-asked // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("id", "v"), F.lit(n_own).cast("long")).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    queries = dealt(table.where("is_query").dropDuplicates(["id", "v"]), "_q", n_query_blocks, "_b", n_blocks)
    candidates = dealt(table, "_b", n_blocks, "_q", n_query_blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        sides = [{"id": side["id"].to_numpy(), "v": _matrix(side["v"], np.int64), "square": side["square"].to_numpy(),
                  "away": _matrix(side["away"], float), "floor": side["floor"].to_numpy()} for side in (left, right)]
        ids, found, scores = search_block(*sides, k)
        return pa.table({"query_id": pa.array(ids, pa.int64()), "id": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.int64())})

    best = queries.groupBy("_q", "_b").cogroup(candidates.groupBy("_q", "_b")).applyInArrow(
        search, "query_id long, id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.
    Components are compared as whole multiples of 1/256, rounded down."""
    x = F.col("embedding")
    finite = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = (source_scan(spark, root, "embeddings").where(x.isNotNull()).where(finite)
               .select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * 256).cast("long")).alias("vector")))
    return top_k(vectors, F.col("vec_id") % 50 == 0)

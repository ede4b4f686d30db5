"""The vectors with the largest inner products, by the threshold algorithm.

For each dimension a block of vectors is listed in order of its component. The
lists are read from whichever end suits the query's sign. Every vector met is
scored in full. Once the best possible score of the vectors not yet met is below
the k-th best found, the rest of the block need not be read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.texts import saved, table

K = 20
SCALE = 64
#: Vectors in a block of candidates, and in a block of queries.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096


def whole_vectors(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` with components scaled and rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall(vec_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vec_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(F.col(vec_col).isNotNull() & finite)
    return rows.select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector"))


def blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Vectors packed into about ``rows`` a row, and the number of such blocks.

    Shorter vectors are filled up with zeros, which add nothing to a product.
    """
    n_blocks = -(-vectors.count() // rows) or 1

    def pack_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        lists = group["vector"].to_pylist()
        matrix = np.zeros((len(lists), max(map(len, lists))), np.int64)
        for i, values in enumerate(lists):
            matrix[i, : len(values)] = values
        ids = group["vec_id"].to_numpy().astype(np.int64)
        columns = [group["block"][:1].cast(pa.int64()), [ids.tobytes()], [matrix.tobytes()]]
        return pa.table(columns, names=[f"{name}_block", f"{name}_ids", f"{name}_matrix"])

    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    schema = f"{name}_block long, {name}_ids binary, {name}_matrix binary"
    return numbered.groupBy("block").applyInArrow(pack_block, schema), n_blocks


def best_of_block(
    ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, ids and scores of its ``k`` best vectors in a block.

    Equal scores go to the smaller id. A vector is no answer to its own id.
    """
    width = max(matrix.shape[1], queries.shape[1])
    matrix = np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    largest = float(np.abs(matrix).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
    if largest < 2**53:
        matrix, queries = matrix.astype(float), queries.astype(float)
    n = len(ids)
    order = np.argsort(matrix, axis=0, kind="stable")
    lists = np.take_along_axis(matrix, order, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    met, open_queries, depth = np.zeros(n, bool), np.arange(len(queries)), min(n, k)
    best = [(np.empty(0, np.int64), np.empty(0, matrix.dtype)) for _ in queries]
    while len(open_queries) and not met.all():
        now = np.zeros(n, bool)
        now[order[:depth]] = now[order[n - depth :]] = True
        new = np.flatnonzero(now & ~met)
        met |= now
        scores = queries[open_queries] @ matrix[new].T
        bar = np.partition(scores, -k, axis=1)[:, -k] if len(new) > k else None
        bound = up[open_queries] @ lists[n - depth] + down[open_queries] @ lists[depth - 1]
        still = np.ones(len(open_queries), bool)
        for i, query in enumerate(open_queries):
            good = new if bar is None else new[scores[i] >= bar[i]]
            found = scores[i] if bar is None else scores[i][scores[i] >= bar[i]]
            other = ids[good] != query_ids[query]
            if bar is not None and not other.all():
                good, found, other = new, scores[i], ids[new] != query_ids[query]
            all_ids = np.concatenate([best[query][0], ids[good][other]])
            all_scores = np.concatenate([best[query][1], found[other]])
            top = np.lexsort((all_ids, -all_scores))[:k]
            best[query] = all_ids[top], all_scores[top]
            still[i] = len(top) < k or all_scores[top[-1]] <= bound[i]
        open_queries, depth = open_queries[still], min(n, depth * 4)
    return best


def top_products(
    vectors: DataFrame, is_query: Column, k: int = K, id_col: str = "vec_id", vec_col: str = "embedding"
) -> DataFrame:
    """For each query its ``k`` best vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` picks the queries by ``vec_id``; all vectors are candidates but
    the query's own id. Fewer than ``k`` candidates give as many rows. Scores are
    exact sums of whole numbers. Repeated rows count each; an empty table gives
    no rows, and other columns are not read.
    """
    whole = saved(whole_vectors(vectors, id_col, vec_col))
    queries, n_queries = blocks(whole.where(is_query), QUERY_ROWS, "query")
    candidates, _ = blocks(whole, BLOCK_ROWS, "own")
    pairs = candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_queries - 1).cast("long")))
    ).join(queries, "query_block")

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("own_ids", "query_ids"))
                matrix = np.frombuffer(row["own_matrix"], np.int64).reshape(len(ids), -1)
                asked = np.frombuffer(row["query_matrix"], np.int64).reshape(len(query_ids), -1)
                best = best_of_block(ids, matrix, query_ids, asked, k)
                sizes = [len(found) for found, _ in best]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, sizes)),
                        pa.array(np.concatenate([found for found, _ in best])),
                        pa.array(np.concatenate([scores for _, scores in best]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)

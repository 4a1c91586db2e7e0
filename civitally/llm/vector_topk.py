"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, but scores are never stored or
sorted.  Tasks count them per query in a histogram, the counts are added up, and
the bucket that holds the k-th highest score is split again until it is one
score wide.  A last pass then emits only what reaches that score.  Queries are
taken in blocks of bounded size, which is all that is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.llm.store import written

BUCKETS = 1024
PACK = 2048  # vectors per packed row
QUERY_BLOCK = 8192
PACKED = "part long, size int, n int, ids binary, data binary, norm double"


def _pack(scale: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def row(size: int) -> pa.RecordBatch:
            ids, data = (np.concatenate(x) for x in zip(*held.pop(size)))
            values = [int(np.bitwise_xor.reduce(ids * 0x9E3779B1 + 1)), size, len(ids), ids.tobytes(), data.tobytes(), float(np.sqrt((data**2).sum(1).max()))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["part", "size", "n", "ids", "data", "norm"])

        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.float64()]
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = np.floor(lists.values.slice(lists.offsets[0].as_py(), int(sizes.sum())).to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            at, ids = np.cumsum(sizes) - sizes, batch.column("id").to_numpy()
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                data = flat[at[own][:, None] + np.arange(size)]
                for i in range(0, len(own), PACK):
                    held.setdefault(size, []).append((ids[own[i : i + PACK]], data[i : i + PACK]))
                    if sum(len(x) for x, _ in held[size]) >= PACK:
                        yield row(size)
        for size in list(held):
            yield row(size)

    return pack


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and their inner products; a query's own row is left out as the lowest value."""
    read = lambda side: (np.frombuffer(row[f"{side}ids"], np.int64), np.frombuffer(row[f"{side}data"]).reshape(-1, row["size"]))
    (query_ids, queries), (ids, vectors) = read("query_"), read("")
    if row["norm"] * row["query_norm"] < 2**53:
        scores = (queries @ vectors.T).astype(np.int64)  # whole numbers, exact in doubles
    else:
        exact = np.vectorize(int, otypes=[object])
        scores = np.clip(exact(queries) @ exact(vectors).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)
    scores[query_ids[:, None] == ids] = OWN
    return query_ids, ids, scores


OWN = np.iinfo(np.int64).min


def _histogram(k: int, low: dict[int, int], width: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, _, scores = _scores(row)
                begin = np.array([low[q] for q in query_ids.tolist()])[:, None]
                wide = np.array([width[q] for q in query_ids.tolist()])[:, None]
                if scores.shape[1] > k:  # scores below a task's own k-th highest can't be the k-th of all
                    begin_here = np.maximum(begin, np.partition(scores, -k, axis=1)[:, -k][:, None])
                else:
                    begin_here = begin
                query, at = np.nonzero((scores >= begin_here) & (scores != OWN))
                bucket = np.minimum((scores[query, at] - begin[query, 0]) // wide[query, 0], BUCKETS)  # the last one holds all above
                seen, n = np.unique(query * (BUCKETS + 1) + bucket, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[seen // (BUCKETS + 1)]), pa.array(seen % (BUCKETS + 1)), pa.array(n)], ["query_id", "bucket", "n"])

    return count


def _reaching(k: int, least: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids, scores = _scores(row)
                floor = np.array([least[q] for q in query_ids.tolist()])[:, None]
                query, at = np.nonzero((scores >= floor) & (scores != OWN))
                order = np.lexsort((ids[at], -scores[query, at], query))
                query, at = query[order], at[order]
                first = np.searchsorted(query, query)
                best = np.arange(len(query)) - first < k  # of many equal scores, only the smallest ids can win
                query, at = query[best], at[best]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(ids[at]), pa.array(scores[query, at])], ["query_id", "vec_id", "score"])

    return select


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Components become ``floor(scale * x)``, so scores are exact integers.  Equal
    scores go to the smaller id.  A query is not its own candidate: vectors with
    its id are left out.  Vectors that are null, or hold a null or non-finite
    component, and rows without an id take no part; vectors meet only those of
    their own length.  A query with fewer than ``k`` candidates returns them all.
    Repeated query rows count once; repeated candidates count each time.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & vector.isNotNull() & ~bad & (F.size(vector) > 0))

    packed = written(usable(vectors).mapInArrow(_pack(scale), PACKED), "top-k")
    asked = written(usable(queries).dropDuplicates(["id"]).mapInArrow(_pack(scale), PACKED), "top-k")
    norm = packed.agg(F.max("norm")).first()[0]
    found = None
    for block in _query_blocks(asked):
        here = asked.where(F.col("part").isin(block)).select("size", *[F.col(c).alias(f"query_{c}") for c in ("ids", "data", "norm")])
        pairs = packed.join(F.broadcast(here), "size").select("size", "ids", "data", "norm", "query_ids", "query_data", "query_norm")
        rows = here.select("query_ids", "query_norm").toLocalIterator()
        bound = {q: min(int(r["query_norm"] * norm) + 2, 2**62) for r in rows for q in np.frombuffer(r["query_ids"], np.int64).tolist()}
        low = {q: -b for q, b in bound.items()}
        width = {q: -(-2 * b // BUCKETS) for q, b in bound.items()}
        open_queries = True
        while open_queries:
            counts = pairs.mapInArrow(_histogram(k, low, width), "query_id long, bucket long, n long").groupBy("query_id", "bucket").agg(F.sum("n").alias("n"))
            from_top = Window.partitionBy("query_id").orderBy(F.desc("bucket"))
            ends = counts.withColumn("above", F.sum("n").over(from_top)).where(F.col("above") >= k).groupBy("query_id").agg(F.max("bucket").alias("bucket"))
            open_queries = False
            for query, bucket in ends.toLocalIterator():  # one row per query of the block
                low[query] += bucket * width[query]
                if width[query] > 1:
                    open_queries = True
                width[query] = -(-width[query] // BUCKETS)
        part = pairs.mapInArrow(_reaching(k, low), "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _query_blocks(asked: DataFrame) -> Iterator[list[int]]:
    """Keys of packed query rows, in blocks of about QUERY_BLOCK queries."""
    block, size = [], 0
    for part, n in asked.select("part", "n").toLocalIterator():
        if block and size + n > QUERY_BLOCK:
            yield block
            block, size = [], 0
        block.append(part)
        size += n
    if block:
        yield block

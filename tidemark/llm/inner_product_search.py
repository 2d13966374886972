"""Exact search for the largest inner products, in buckets of vectors of like length.

A vector of length p reaches at most q * p with a query of length q. So once a query has k
results, a bucket only matters if its longest vector could beat the worst of them. The cosine
that it would need there decides how the bucket is searched: a high one leaves few vectors whose
largest coordinates fit, a low one leaves the vectors that are long enough. What remains is
multiplied out, so the results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.scratch import saved

FOUND = StructType().add("query_id", "long").add("vec_id", "long").add("score", "long")

#: Local cosine from which a bucket is searched by coordinates instead of lengths.
STEEP = 0.9
#: Products up to this size are exact in double precision.
EXACT = 2.0**53


class Bucket:
    """Integer vectors of like length, the longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.lengths = ids, vectors, lengths
        self.order: np.ndarray | None = None

    def within(self, coordinate: int, least: float, most: float) -> np.ndarray:
        """Vectors whose unit vector has a coordinate between two values."""
        if self.order is None:  # sorted by every coordinate, when first needed
            units = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
            self.order = np.argsort(units, axis=0, kind="stable")
            self.sorted = np.take_along_axis(units, self.order, axis=0)
        column = self.sorted[:, coordinate]
        return self.order[np.searchsorted(column, least) : np.searchsorted(column, most, "right"), coordinate]


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, as far as they fit into 64 bits."""
    largest = np.abs(queries).max(initial=0.0) * np.abs(vectors).max(initial=0.0) * max(1, queries.shape[1])
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


class TopK:
    """The best k results of every query so far, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), np.iinfo(np.int64).min)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    @property
    def worst(self) -> np.ndarray:
        return self.scores[:, -1]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, skip: np.ndarray) -> None:
        """Take in scores of some queries (rows) with the vectors `ids`; a query's own id is skipped."""
        if len(ids) > self.k + 1:  # one more than k, for the query itself
            kth = np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1]
            bar = np.maximum(kth, self.worst[rows])
        else:
            bar = self.worst[rows]
        row, column = np.nonzero((scores >= bar[:, None]) & (ids[None, :] != skip[rows][:, None]))
        kept = np.unique(row)
        every_row = np.concatenate([row, np.repeat(kept, self.k)])
        every_score = np.concatenate([scores[row, column], self.scores[rows[kept]].ravel()])
        every_id = np.concatenate([ids[column], self.ids[rows[kept]].ravel()])
        order = np.lexsort((every_id, ~every_score, every_row))  # ~ turns the order of whole numbers round
        starts = np.searchsorted(every_row[order], kept)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[rows[kept]], self.ids[rows[kept]] = every_score[best], every_id[best]


def search(ids, queries, bucket_ids, vectors, k: int, size: int = 2048) -> TopK:
    """The best k of `vectors` for each of `queries`."""
    best = TopK(len(ids), k)
    of_query = np.linalg.norm(queries, axis=1)
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.lexsort((bucket_ids, -lengths))
    for start in range(0, len(order), size):
        part = order[start : start + size]
        bucket = Bucket(bucket_ids[part], vectors[part], lengths[part])
        reach = of_query * bucket.lengths[0]
        worst = best.worst.astype(float)
        # The cosine a vector of the bucket needs at least, with room for rounding.
        cosine = np.where(reach > 0, worst / np.maximum(reach, 1e-300), np.where(worst > 0, np.inf, -np.inf)) - 1e-9
        steep = np.flatnonzero((cosine >= STEEP) & (cosine <= 1))
        for q in steep:
            unit = queries[q] / of_query[q]
            top = int(np.abs(unit).argmax())
            room = np.sqrt(max(0.0, 1 - cosine[q] ** 2)) * np.sqrt(max(0.0, 1 - unit[top] ** 2)) + 1e-9
            # A unit vector at this cosine or a higher one has this coordinate between two bounds.
            low = -1.0 if -unit[top] >= cosine[q] else cosine[q] * unit[top] - room
            high = 1.0 if unit[top] >= cosine[q] else cosine[q] * unit[top] + room
            fit = bucket.within(top, low, high)
            if len(fit):
                one = np.array([q])
                best.add(one, products(queries[one], bucket.vectors[fit]), bucket.ids[fit], ids)
        flat = np.flatnonzero(cosine < STEEP)
        if len(flat):
            needed = np.where(of_query[flat] > 0, worst[flat] / np.maximum(of_query[flat], 1e-300), -np.inf)
            long_enough = int((bucket.lengths >= needed.min() * (1 - 1e-9)).sum()) if needed.min() > 0 else len(part)
            if long_enough:
                scores = products(queries[flat], bucket.vectors[:long_enough])
                best.add(flat, scores, bucket.ids[:long_enough], ids)
    return best


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors of a table; shorter vectors are filled up with zeros."""
    column = table.column("embedding").combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    vectors = np.zeros((len(sizes), sizes.max(initial=0)))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), vectors


def _few_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without repeats, and of equal vectors the k + 1 smallest ids: no other can be a result."""
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    group, number = same.ravel()[order], ids[order]
    first = np.r_[True, (group[1:] != group[:-1]) | (number[1:] != number[:-1])][: len(order)]
    order, group = order[first], group[first]
    starts = np.searchsorted(group, group)
    return order[np.arange(len(order)) - starts <= k]


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, block: int = 16384
) -> DataFrame:
    """The k vectors with the largest inner products for every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Components become floor(scale * component); a score is
    the whole number that the products of these add up to, which must fit into 64 bits. A query's
    own id is no result of its own. Ties go to the smaller vec_id. With fewer than k vectors, all
    are returned.

    Rows take no part if their id or embedding is null or the embedding holds a null or non-finite
    component. Vectors of different lengths are compared as if filled up with zeros. Of several
    different queries with one id the greatest counts; repeated rows count once.

    Vectors are dealt out by length into blocks of about `block` rows, queries into blocks of that
    size, and each pair of blocks is one group, so memory is bounded and no group grows with the data.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))

    def usable(frame: DataFrame) -> DataFrame:
        ids = frame.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
        return ids.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite).select("vec_id", whole.alias("embedding"))

    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    spark = vectors.sparkSession
    count = vectors.count()
    # As many blocks as there are tasks to run, and more if the blocks would grow too large.
    blocks = max(count // block + 1, min(spark.sparkContext.defaultParallelism, count // 1024 + 1))
    dealt = usable(vectors).withColumn("length", length).repartitionByRange(blocks, "length", "vec_id")
    dealt = saved(dealt.select("vec_id", "embedding", F.spark_partition_id().alias("block")), "vectors-by-length")
    asked = usable(queries).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    last = dealt.agg(F.max("block")).first()[0] or 0
    groups = queries.count() // block + 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = ([], [], [])
        if left.num_rows and right.num_rows:
            ids, wanted = _matrix(left)
            found_ids, found = _matrix(right)
            width = max(wanted.shape[1], found.shape[1])
            wanted, found = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (wanted, found))
            rows = _few_copies(found_ids, found, k)
            for start in range(0, len(ids), 2048):
                chosen = slice(start, start + 2048)
                top = search(ids[chosen], wanted[chosen], found_ids[rows], found[rows], k)
                real = top.ids != np.iinfo(np.int64).max
                columns[0].append(np.repeat(ids[chosen], k)[real.ravel()])
                columns[1].append(top.ids[real])
                columns[2].append(top.scores[real])
        arrays = [pa.array(np.concatenate(c) if c else np.array([], np.int64), pa.int64()) for c in columns]
        return pa.Table.from_arrays(arrays, names=FOUND.names)

    wanted = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    offered = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = (
        wanted.groupBy("part", "block")
        .cogroup(offered.groupBy("part", "block"))
        .applyInArrow(best, FOUND)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

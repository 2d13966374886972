"""Near-duplicate embeddings: tiled comparison in the order of principal components.

Vectors are turned so that their leading dimensions hold most of their length, sorted by the
first of them and cut into tiles. Tiles too far apart in the first dimension are not compared.
Within a pair of tiles the products of the leading dimensions are summed first; what the rest can
add is bounded by the lengths of the remaining parts, and the comparison stops when no pair can
reach the threshold any more. Turning keeps all cosines, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import component_ids
from tidemark.llm.scratch import saved

TILES = "tile long, part string, first double, last double, ids binary, vectors binary"
FOUND = "vec_id bigint, n_links bigint, nearest bigint"


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, those along which the sample's vectors are longest first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()


def linked(a: np.ndarray, b: np.ndarray, least: float, step: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a, rows of b and the matrix of links between them, for unit vectors in leading-first order.

    Rows without any possible partner are dropped after every group of dimensions.
    """
    rows, columns = np.arange(len(a)), np.arange(len(b))
    rest_a, rest_b = (np.sqrt(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]) for x in (a, b))
    product, done, size = np.zeros((len(a), len(b))), 0, a.shape[1]
    while done < size and len(rows) and len(columns):
        upto = min(size, done + step)
        product += a[rows, done:upto] @ b[columns, done:upto].T
        done, step = upto, 2 * step
        if done < size:
            possible = product + np.outer(rest_a[rows, done], rest_b[columns, done]) >= least - 1e-9
            in_rows, in_columns = possible.any(1), possible.any(0)
            product = product[in_rows][:, in_columns]
            rows, columns = rows[in_rows], columns[in_columns]
    return rows, columns, product


def local_components(links: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id connected with each row and each column by a matrix of links."""
    top = np.iinfo(np.int64).max
    of_rows, of_columns = row_ids.copy(), column_ids.copy()
    while True:
        rows = np.minimum(of_rows, np.where(links, of_columns[None, :], top).min(1, initial=top))
        columns = np.minimum(of_columns, np.where(links, rows[:, None], top).min(0, initial=top))
        if (rows == of_rows).all() and (columns == of_columns).all():
            return rows, columns
        of_rows, of_columns = rows, columns


def _unit_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of vec_id, part and vector; leaves out vectors that cannot have a direction."""
    vectors, valid = [], []
    for v in rows["embedding"]:
        v = np.array([] if v is None else v, float)
        length = np.linalg.norm(v / np.abs(v).max()) * np.abs(v).max() if len(v) and np.isfinite(v).all() and v.any() else 0.0
        valid.append(length > 0)
        vectors.append(v / length if length > 0 else None)
    return rows.assign(vector=pd.Series(vectors, index=rows.index, dtype=object))[np.array(valid, bool)]


def embedding_links(vectors: DataFrame, least: float = 0.98, tile: int = 1024, sample: int = 2000) -> DataFrame:
    """Links of every vector: (vec_id, n_links, component_id, kept).

    Takes vec_id, embedding and label. Two vectors are linked if their labels are equal and not
    null and the cosine of their embeddings, in double precision, is `least` or more. `n_links`
    counts the other vectors linked directly; `component_id` is the smallest vec_id that links
    reach, and a vector is kept if that is its own.

    Vectors that are null, empty or zero or hold a null or non-finite value link with nothing,
    and so do vectors of different lengths. Rows of one vec_id are one vector, the row of the
    smallest label and embedding. Rows without a vec_id form one row that links with nothing.

    The axes are fitted on about `sample` vectors; they affect the speed only. No pair of vectors
    leaves a task, only a count and the smallest connected id per vector and pair of tiles.
    """
    given = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label"), F.col("embedding")).alias("value")
    )
    one = saved(given.groupBy("vec_id").agg(F.min("value").alias("value")).select("vec_id", "value.*"), "vectors")
    part = F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string"))
    usable = one.where("vec_id is not null and label is not null and size(embedding) > 0")
    usable = usable.select("vec_id", part.alias("part"), "embedding")

    every = max(1, one.count() // sample)
    chosen = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("embedding").limit(2 * sample)
    seen = _unit_vectors(chosen.toPandas())["vector"].tolist()
    sizes = {len(v) for v in seen}
    axes = {size: principal_axes(np.array([v for v in seen if len(v) == size])) for size in sizes}

    @F.pandas_udf("first double, unit binary")
    def turn(embeddings: pd.Series) -> pd.DataFrame:
        found = _unit_vectors(pd.DataFrame({"embedding": embeddings}))
        units = [v @ axes[len(v)] if len(v) in axes else v for v in found["vector"]]
        table = pd.DataFrame({"first": [u[0] for u in units], "unit": [u.tobytes() for u in units]}, index=found.index)
        return table.reindex(embeddings.index).astype({"first": float, "unit": object}).where(lambda t: t.notna(), None)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows as tiles; a tile holds rows of one part."""
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def tiles(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number
            while held and (last or len(held) > tile or held[0][1] != held[-1][1]):
                size = next((k for k, row in enumerate(held[:tile]) if row[1] != held[0][1]), min(tile, len(held)))
                rows = held[:size]
                del held[:size]
                ids = np.array([r[0] for r in rows], np.int64).tobytes()
                row = (number, rows[0][1], rows[0][2], rows[-1][2], ids, b"".join(r[3] for r in rows))
                names = [field.split()[0] for field in TILES.split(", ")]
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))])
                number += 1

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append(row)
                if len(held) > tile:
                    yield from tiles(False)
        yield from tiles(True)

    turned = usable.withColumn("t", turn.asNondeterministic()("embedding")).select("vec_id", "part", "t.*")
    ordered = turned.where("unit is not null").repartitionByRange("part", "first").sortWithinPartitions("part", "first")
    tiles = saved(ordered.mapInArrow(cut, TILES), "tiles")

    # Unit vectors with this cosine are at most this far apart, in any one dimension too.
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    left, right = (tiles.select("part", *(F.col(c).alias(f"{c}_{s}") for c in ("tile", "first", "last"))) for s in "ab")
    near = (F.col("tile_a") <= F.col("tile_b")) & (F.col("first_b") <= F.col("last_a") + reach)
    pairs = left.join(right, "part").where(near & (F.col("first_a") <= F.col("last_b") + reach)).select("tile_a", "tile_b")
    content = [tiles.select(*(F.col(c).alias(f"{c}_{s}") for c in ("tile", "ids", "vectors"))) for s in "ab"]
    work = saved(pairs, "tile-pairs").join(content[0], "tile_a").join(content[1], "tile_b")
    work = work.select("tile_a", "tile_b", "ids_a", "vectors_a", "ids_b", "vectors_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tile_a, tile_b, ids_a, unit_a, ids_b, unit_b = (c[k].as_py() for c in batch.columns)
                ids = [np.frombuffer(x, np.int64) for x in (ids_a, ids_b)]
                a, b = (np.frombuffer(u).reshape(len(i), -1) for u, i in zip((unit_a, unit_b), ids, strict=True))
                rows, columns, product = linked(a, b, least)
                links = product >= least
                if tile_a == tile_b:
                    links &= rows[:, None] != columns[None, :]
                of_rows, of_columns = local_components(links, ids[0][rows], ids[1][columns])
                sides = [(ids[0][rows], links.sum(1), of_rows)]
                if tile_a != tile_b:
                    sides.append((ids[1][columns], links.sum(0), of_columns))
                for own, count, nearest in sides:
                    some = count > 0
                    arrays = [pa.array(x[some].astype(np.int64)) for x in (own, count, nearest)]
                    yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "n_links", "nearest"])

    found = saved(work.mapInArrow(compare, FOUND), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    classes = component_ids(found.select(F.col("vec_id").alias("a"), F.col("nearest").alias("b")))
    component = F.coalesce("component_id", "vec_id")
    return (
        one.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(classes.select(F.col("id").alias("vec_id"), F.col("component").alias("component_id")), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )

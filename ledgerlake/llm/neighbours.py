"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms, turns a vector; its hash
is the signed axis that it then lies nearest to. Each table joins two such hashes. A query looks
into the cells that it would fall into after a small turn, and what it finds there is ranked by
exact distance. A query that finds too few that way is compared with every vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import saved

TABLES = 10
PROBES = 128  # cells of a table that a query looks into
AXES = 4  # of the second hash
CHUNK = 50_000  # vectors of a cell that one task compares with the cell's queries


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, scaled to keep lengths; rows have a power of two
    elements."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def nearness(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """How near each unit vector, turned by the table's two rotations, lies to the signed axes."""
    size = 1 << max(3, (vectors.shape[1] - 1).bit_length())
    draw = np.random.default_rng([5, table])
    out = []
    for axes in (size, AXES):
        x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
        for _ in range(3):
            x = hadamard(x * draw.choice([-1.0, 1.0], size))
        out.append(np.concatenate([x[:, :axes], -x[:, :axes]], axis=1))
    return out[0], out[1]


def _usable(rows: DataFrame) -> DataFrame:
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.dropna().filter(finite & F.exists("vector", lambda x: x != 0))


def _cells(vectors: DataFrame, probes: int) -> DataFrame:
    """A row per vector, table and cell: the one that it falls into, or the ``probes`` that are
    nearest to it."""

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            for table in range(TABLES):
                first, second = nearness(unit, table)
                loss = ((first.max(1, keepdims=True) - first) ** 2)[:, :, None] + ((second.max(1, keepdims=True) - second) ** 2)[:, None]
                loss = loss.reshape(len(x), -1)
                cells = loss.argmin(1)[:, None] if probes == 1 else np.argpartition(loss, min(probes, loss.shape[1] - 1), axis=1)[:, :probes]
                rows = pa.array(np.repeat(np.arange(len(x)), cells.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((cells.ravel() + table * loss.shape[1]).astype(np.int32)), *[c.take(rows) for c in batch.columns]],
                    ["cell", "vec_id", "vector"],
                )

    return vectors.mapInArrow(place, "cell int, vec_id long, vector array<float>")


def _compared(stored: DataFrame, asked: DataFrame, chunks: int, k: int) -> DataFrame:
    """The ``k + 1`` vectors nearest to each asked one, by exact distance, among those stored in its
    cells. Each cell's vectors are compared in ``chunks`` tasks, which changes no result."""
    stored = stored.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
    asked = asked.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    both = stored.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))

    def rank(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        ids = group.column("vec_id").to_numpy()
        out = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        if asks.any() and not asks.all():
            x = group.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            order = np.argsort(ids[~asks], kind="stable")
            near, their = x[~asks][order], ids[~asks][order]
            for query, vector in zip(ids[asks], x[asks]):
                distance = np.sqrt(((near - vector) ** 2).sum(axis=1))
                best = np.argsort(distance, kind="stable")[: k + 1]
                for column, values in zip(out, (np.full(len(best), query), their[best], distance[best])):
                    column.append(values)
        return pa.table([np.concatenate(x) for x in out], ["asked", "vec_id", "score"])

    found = both.groupBy("cell", "chunk").applyInArrow(rank, "asked long, vec_id long, score double")
    return (
        found.distinct().withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy("score", "vec_id")))
        .filter(F.col("place") <= k + 1).drop("place")
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found of each query's vector among ``vectors``, without the query itself.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the Euclidean distance of the original vectors in double precision; ties go to the
    smaller id. Hashing sees directions only, so it suits vectors of similar length. Vectors
    that are null or zero, hold null or non-finite elements, or have fewer or more elements than
    most take no part. Rows with equal ids count once each as candidates. Other columns are ignored.

    Of equal vectors only the k + 1 smallest ids can be among anyone's nearest, and equal queries
    are searched for once, so that a very common vector burdens no cell.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    n, size = vectors.agg(F.count("*"), F.mode(F.size("vector"))).first()
    vectors, queries = (x.filter(F.size("vector") == (size or 0)) for x in (vectors, queries))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    distinct = queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")

    cells = 4 * AXES << max(3, ((size or 1) - 1).bit_length())
    found = _compared(_cells(vectors, 1), _cells(distinct, min(cells, PROBES)), 1 + (n or 0) // (CHUNK * cells), k)
    best = saved(found, "neighbours")
    enough = best.groupBy("asked").count().filter(F.col("count") > k).select(F.col("asked").alias("vec_id"))
    short = distinct.join(enough, "vec_id", "left_anti")
    if not short.isEmpty():
        one = F.lit(0).alias("cell")
        rest = _compared(vectors.select(one, "*"), short.select(one, "*"), 1 + (n or 0) // CHUNK, k)
        best = best.join(short.select(F.col("vec_id").alias("asked")), "asked", "left_anti").unionByName(rest)
    order = ["score", "vec_id"]
    same = queries.select(F.col("vec_id").alias("query_id"), "vector").join(distinct.withColumnRenamed("vec_id", "asked"), "vector")
    return (
        same.select("query_id", "asked").join(best, "asked").filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
        .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )

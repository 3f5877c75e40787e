"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns each unit vector; its bucket is the signed axis it lies
nearest to.  Several tables use different rotations.  A query looks into the
buckets of its nearest axes in each table, and every candidate there is ranked
by its exact inner product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.session import ensure_checkpoint_dir

#: Eight tables with 16 of 128 buckets each find 0.99 of the 20 nearest among
#: 10,000 random and clustered vectors of 64 dimensions.
TABLES = 8
PROBES = 16
#: Vectors of one bucket that a task compares at a time.
PART_ROWS = 8192
_QUERY_ROWS = 256

VECTORS = pa.schema({"id": pa.int64(), "vector": pa.binary()})
PLACED = pa.schema({"id": pa.int64(), "vector": pa.binary(), "bucket": pa.int32()})
FOUND = pa.schema({"id": pa.int64(), "near": pa.list_(pa.struct({"far": pa.float64(), "vec_id": pa.int64()}))})


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector, turned by the table's rotation, lies to each signed
    axis: columns are the axes, then the opposite axes."""
    n, dimension = vectors.shape
    width = 1 << (dimension - 1).bit_length()
    turned = np.zeros((n, width))
    turned[:, :dimension] = vectors
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * signs)
    return np.concatenate([turned, -turned], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _placer(tables: int, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each table and each of the ``probes`` nearest axes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"])
            for table in range(tables):
                scores = axis_scores(vectors, table)
                n_axes = scores.shape[1]
                nearest = np.argsort(-scores, axis=1, kind="stable")[:, :probes]
                row = np.repeat(np.arange(len(batch)), nearest.shape[1])
                for part in range(0, len(row), 4096):
                    rows = batch.take(pa.array(row[part:part + 4096]))
                    bucket = table * n_axes + nearest.ravel()[part:part + 4096]
                    yield pa.RecordBatch.from_arrays(
                        [rows["id"], rows["vector"], pa.array(bucket.astype(np.int32))], schema=PLACED)
    return place


def _nearest(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best of one part of a bucket for each query that looks into it."""
    def search(data: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(data) or not len(queries):
            return FOUND.empty_table()
        ids = np.asarray(data["id"])
        order = np.argsort(ids)
        ids, vectors = ids[order], _matrix(data["vector"])[order]
        rows = []
        for batch in queries.to_batches(max_chunksize=_QUERY_ROWS):
            sought = _matrix(batch["vector"])
            # Rounding keeps equal vectors equal, so that ties go to smaller ids.
            rough = np.round(sought @ vectors.T, 12)
            for i, query in enumerate(batch["id"].to_pylist()):
                best = np.argsort(-rough[i], kind="stable")[:k + 1]
                best = best[ids[best] != query][:k]
                exact = (vectors[best] * sought[i]).sum(axis=1)
                rows.append({"id": query, "near": [{"far": -s, "vec_id": v} for s, v in zip(exact.tolist(), ids[best].tolist())]})
        return pa.Table.from_pylist(rows, schema=FOUND)
    return search


def _search(data: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """For each query found anywhere, its ``near`` candidates, best first."""
    placed = data.mapInArrow(_placer(tables, 1), from_arrow_schema(PLACED)).checkpoint()
    # Large buckets are searched in parts; their queries go to every part.
    parts = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    placed = placed.join(F.broadcast(parts), "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .drop("parts")
    probing = queries.mapInArrow(_placer(tables, probes), from_arrow_schema(PLACED)) \
        .join(F.broadcast(parts), "bucket") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = placed.groupBy("bucket", "part").cogroup(probing.groupBy("bucket", "part")) \
        .applyInArrow(_nearest(k), from_arrow_schema(FOUND))
    # A query gets at most k candidates from each place it looked into, and each of them at
    # most once from every table.
    best = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k * tables)
    return found.groupBy("id").agg(F.slice(F.array_distinct(best), 1, k).alias("near"))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest
    inner product for each row that fulfils ``is_query``: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, ties to the smaller ``vec_id``.

    A vector that is null, zero, of another length than most, or that holds null
    or non-finite components takes no part; neither does one with a null id.
    Rows that share a ``vec_id`` count once, with the smallest vector.  Vectors
    are hashed by direction, so recall is best where norms are alike.  Queries
    for which the tables yield fewer than ``k`` rows are compared with all."""
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.filter("vec_id is not null and embedding is not null").filter(sound) \
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (length[0] if length else 0))
    packed = rows.groupBy(F.col("vec_id").alias("id")).agg(F.min("embedding").alias("vector")) \
        .mapInArrow(_pack, from_arrow_schema(VECTORS)).checkpoint()
    queries = packed.join(vectors.filter(is_query).select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi")

    found = _search(packed, queries, k, tables, probes).checkpoint()
    enough = min(k, packed.count() - 1)
    short = queries.join(found.filter(F.size("near") >= enough), "id", "left_anti")
    if enough > 0 and not short.isEmpty():
        every = 2 << (length[0] - 1).bit_length()
        found = found.filter(F.size("near") >= enough).unionByName(_search(packed, short, k, 1, every))
    return found.select(F.col("id").alias("query_id"), F.posexplode("near").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, dtype=np.float64).tobytes() for v in batch["vector"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(vectors, pa.binary())], schema=VECTORS)

"""Approximate nearest neighbours by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 64
PARTS = 4
RADIUS = 30
"""Codes that differ from the query's in at most this many bits are retrieved."""
SAMPLE_ROWS = 20_000
"""Vectors from which the rotation is learned, at most."""
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 512
_PART_BITS = BITS // PARTS
_BY_WEIGHT = np.argsort(np.bitwise_count(np.arange(1 << _PART_BITS, dtype=np.uint64)), kind="stable")
_WEIGHTS = np.bitwise_count(_BY_WEIGHT.astype(np.uint64))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles, its length as size) without vectors that are null, zero or not finite throughout."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.withColumn("size", F.size("embedding"))


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection onto BITS axes whose signs keep most of the vectors' angles.

    Principal directions are rotated so that the vectors lie close to the corners of a cube. Vectors with
    fewer dimensions than bits get several rotations.
    """
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd((sample - centre).T @ (sample - centre))
    axes = axes[:BITS].T
    flat, draw, parts = (sample - centre) @ axes, np.random.default_rng(0), []
    while sum(part.shape[1] for part in parts) < BITS:
        rotation, _ = np.linalg.qr(draw.normal(size=(axes.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ rotation))
            rotation = left @ right
        parts.append(axes @ rotation)
    return centre, np.concatenate(parts, axis=1)[:, :BITS]


def _codes(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    centre, projection = model
    signs = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - centre) @ projection > 0
    return np.packbits(signs, axis=1).view(np.uint64).ravel()


class _Index:
    """A block of codes, with a table from each substring's value to the rows that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> None:
        self.ids, self.vectors, self.codes = ids, vectors, _codes(vectors, model)
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.tables = []
        for values in self.codes.view(np.uint16).reshape(-1, PARTS).T:
            rows = np.argsort(values, kind="stable")
            self.tables.append((rows, np.searchsorted(values[rows], np.arange((1 << _PART_BITS) + 1))))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """All rows whose code differs in at most ``radius`` bits.

        Such a code cannot exceed every substring's share of the radius, when the shares sum to
        radius - PARTS + 1: so probing each table up to its share misses none.
        """
        budget = radius - PARTS + 1
        seen = np.zeros(len(self.ids), bool)
        for part, (rows, starts) in enumerate(self.tables):
            share = (budget + part) // PARTS
            probes = _BY_WEIGHT[: np.searchsorted(_WEIGHTS, share, "right")] ^ int(code >> np.uint64(part * _PART_BITS) & np.uint64(0xFFFF))
            low, n = starts[probes], starts[probes + 1] - starts[probes]
            low, n = low[n > 0], n[n > 0]
            seen[rows[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]

    def nearest(self, query_id: int, vector: np.ndarray, code: np.uint64, k: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest of the rows within the radius, or of more if those are too few."""
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k or radius >= BITS:
                break
            radius += PARTS
        score = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows][best], score[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, radius: int = RADIUS) -> DataFrame:
    """The k rows of ``vectors`` with the largest cosine to each of ``queries``, but for the query's own row.

    Both have vec_id and embedding. Vectors become 64-bit codes by a rotation learned from a sample of at
    most 20,000 rows; every row is indexed. Rows are dealt into blocks, each with its own tables of code
    substrings, and each block of queries meets every block of rows. Codes within the radius are ranked by
    the exact cosine in double precision; ties go to the smaller vec_id. Where fewer than k codes of a block
    are within the radius, it is widened.

    Returns query_id, rank (from 1), vec_id and score. Null, zero and non-finite vectors take no part. Vectors
    of different lengths have no cosine: each is compared with those of its own length. Equal rows count once.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    context = vectors.sparkSession.sparkContext
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    stacked = lambda column: column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
    by_size = {n: sample.filter(pc.equal(sample["size"], n)) for n in sample["size"].unique().to_pylist()}
    models = context.broadcast({n: learn_rotation(stacked(part["embedding"])) for n, part in by_size.items()})
    n_rows, n_queries = rows.count(), asked.count()
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS), max(1, -(-n_queries // BLOCK_QUERIES))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    right = asked.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))

    def search(own: pa.Table, other: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(own) and len(other):
            vectors, questions = stacked(own["embedding"]), stacked(other["embedding"])
            # A length too rare for the sample has a rotation for each of its blocks.
            model = models.value.get(vectors.shape[1]) or learn_rotation(vectors)
            index = _Index(own["vec_id"].to_numpy(), vectors, model)
            for query_id, vector, code in zip(other["vec_id"].to_pylist(), questions, _codes(questions, model), strict=True):
                ids, scores = index.nearest(query_id, vector, code, k, radius)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    keys = ["size", "row_block", "query_block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))

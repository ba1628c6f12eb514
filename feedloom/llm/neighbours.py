"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own centroids.
A pair of centroids is a cell; the index lists each cell's vectors. A query walks
the pairs from the best sum of inner products down, with a heap over the two sorted
lists of centroids, until the cells passed hold a given share of all vectors.
Those vectors are then ranked by their exact inner products.

Centroids and the share come from a sample of at most ``SAMPLE`` vectors: the
share is the smallest with which queries within the sample find ``RECALL`` of
their true neighbours. The index holds every vector. Cells lie together in blocks
of bounded size, and large cells are split over several; queries stream past the
blocks that they need.

Defined results: vectors that are NULL, zero, hold NULL or non-finite parts, or
differ in length from most others take no part; ties go to the smaller id; a query
with fewer candidates gets them all; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .store import stored

SAMPLE = 20_000
CENTROIDS = 32
ROUNDS = 12
RECALL = 0.96
TEST_QUERIES = 300
NEAREST = 20
BLOCK_VECTORS = 8192


@dataclass
class Index:
    """Centroids of both halves, entries per cell, the share to visit and each cell's blocks."""

    first: np.ndarray
    second: np.ndarray
    share: float
    sizes: np.ndarray | None = None
    blocks: list[list[int]] | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        h = self.first.shape[1]
        return _closest(vectors[:, :h], self.first) * len(self.second) + _closest(vectors[:, h:], self.second)

    def walk(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Cells in the order of their centroids' summed inner products, until they hold ``enough`` vectors."""
        h = self.first.shape[1]
        a, b = -(self.first @ query[:h]), -(self.second @ query[h:])
        i, j = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        a, b, i, j = a[i].tolist(), b[j].tolist(), i.tolist(), j.tolist()
        heap, seen, cells, width = [(a[0] + b[0], 0, 0)], 0, [], len(b)
        while heap and seen < enough:
            _, x, y = heapq.heappop(heap)
            cell = i[x] * width + j[y]
            if sizes[cell]:
                cells.append(cell)
                seen += sizes[cell]
            # Every pair is pushed once: along its row, and from the first column to the next row.
            if y + 1 < width:
                heapq.heappush(heap, (a[x] + b[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(a):
                heapq.heappush(heap, (a[x + 1] + b[0], x + 1, 0))
        return cells


def _closest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * x @ centroids.T, axis=1)


def _centroids(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    c = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(ROUNDS):
        own = _closest(x, c)
        sums = np.zeros_like(c)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=len(c))
        c = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], c)
    return c


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def train(sample: np.ndarray, recall: float = RECALL) -> Index:
    """Centroids from a sample, and the share of vectors to visit for the wanted recall within it."""
    rng = np.random.default_rng(5)
    h = sample.shape[1] // 2
    index = Index(_centroids(sample[:, :h], CENTROIDS, rng), _centroids(sample[:, h:], CENTROIDS, rng), 1.0)
    cells = index.cells(sample)
    sizes = np.bincount(cells, minlength=len(index.first) * len(index.second))
    tests = rng.choice(len(sample), min(TEST_QUERIES, len(sample)), replace=False)
    needed = []
    for q in tests:
        scores = sample @ sample[q]
        scores[q] = -np.inf
        order = index.walk(sample[q], sizes, np.inf)
        seen = np.zeros(len(sizes))
        seen[order] = np.cumsum(sizes[order])
        needed.append(seen[cells[_top(scores, np.arange(len(sample)), NEAREST)]])
    index.share = min(1.0, float(np.quantile(np.concatenate(needed), recall)) / len(sample))
    return index


def _usable(vectors: DataFrame) -> DataFrame:
    """Finite, non-zero vectors of the usual length."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(v.isNotNull() & F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
    usual = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size(v) == (usual.n if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    n = len(column)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1) if n else flat.reshape(0, 0)


def search(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The k nearest others of each query: query_id, rank, vec_id and score.

    ``vectors`` has the columns id and vector; queries are the rows for which
    ``is_query`` is true, candidates are all rows.
    """
    spark = vectors.sparkSession
    rows = stored(_usable(vectors.select(F.col("id").cast("long").alias("id"),
                                         F.col("vector").cast("array<double>").alias("vector"))), "vectors")
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    if len(sample) < 2 or len(sample[0]) < 2:
        if len(sample) < 2:
            return empty
    index = train(_matrix(sample.combine_chunks()))
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cells = shared.value.cells(_matrix(b.column("vector"))) if b.num_rows else np.zeros(0, np.int64)
            yield pa.record_batch([b.column("id"), b.column("vector"), pa.array(cells)], names=["id", "vector", "cell"])

    entries = stored(rows.mapInArrow(assign, "id long, vector array<double>, cell long"), "entries")
    sizes = np.zeros(len(index.first) * len(index.second), dtype=np.int64)
    for r in entries.groupBy("cell").count().collect():
        sizes[r.cell] = r["count"]
    index.sizes, index.blocks = sizes, _pack(sizes)
    shared = spark.sparkContext.broadcast(index)
    # A cell's rows are spread over its blocks by their ids.
    blocks = spark.createDataFrame([(c, b) for c, b in enumerate(index.blocks) if b], "cell long, blocks array<int>")
    placed = entries.join(F.broadcast(blocks), "cell").select(
        F.get("blocks", F.pmod(F.xxhash64("id"), F.size("blocks")).cast("int")).alias("block"), "id", "vector",
        F.expr("cast(null as array<int>)").alias("cells"), "cell")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        enough = own.share * own.sizes.sum()
        for b in batches:
            out = []
            for i, query in enumerate(_matrix(b.column("vector"))):
                wanted: dict[int, list[int]] = {}
                for cell in own.walk(query, own.sizes, enough):
                    for block in own.blocks[cell]:
                        wanted.setdefault(block, []).append(cell)
                out += [(i, block, cells) for block, cells in wanted.items()]
            take = pa.array([i for i, _, _ in out], pa.int64())
            yield pa.record_batch([
                pa.array([x for _, x, _ in out], pa.int32()), b.column("id").take(take), b.column("vector").take(take),
                pa.array([c for _, _, c in out], pa.list_(pa.int32())), pa.nulls(len(out), pa.int64())],
                names=["block", "id", "vector", "cells", "cell"])

    queries = rows.filter(is_query).mapInArrow(
        route, "block int, id long, vector array<double>, cells array<int>, cell long")
    passed = (placed.unionByName(queries).repartition("block")
                    .sortWithinPartitions("block", F.col("cells").isNotNull())
                    .mapInArrow(_rank_in_blocks(k), "query_id long, near array<struct<score:double,vec_id:long>>"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (passed.select("query_id", F.explode("near").alias("n")).select("query_id", "n.*")
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                  .select("query_id", "rank", "vec_id", "score"))


def _pack(sizes: np.ndarray) -> list[list[int]]:
    """Blocks for each cell: small cells share one, a large cell gets several."""
    blocks: list[list[int]] = []
    block, room = 0, BLOCK_VECTORS
    for n in sizes.tolist():
        if n > BLOCK_VECTORS:
            parts = -(-n // BLOCK_VECTORS)
            blocks.append(list(range(block + 1, block + 1 + parts)))
            block, room = block + 1 + parts, BLOCK_VECTORS
            continue
        if n > room:
            block, room = block + 1, BLOCK_VECTORS
        blocks.append([block] if n else [])
        room -= n
    return blocks


def _rank_in_blocks(k: int):
    """Hold a block's vectors and rank them for each query that streams past."""
    near = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ready = None, [], None
        for b in batches:
            numbers = b.column("block").to_numpy()
            entry = b.column("cells").is_null().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.concatenate(
                ([True], (numbers[1:] != numbers[:-1]) | (entry[1:] != entry[:-1]), [True]))) if len(numbers) else [0]
            for lo, hi in zip(edges[:-1], edges[1:]):
                part = b.slice(lo, hi - lo)
                if numbers[lo] != block:
                    block, held, ready = numbers[lo], [], None
                if entry[lo]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if ready is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    cells = table["cell"].to_numpy()
                    order = np.argsort(cells, kind="stable")
                    ready = (table["id"].to_numpy()[order], _matrix(table["vector"].combine_chunks())[order], cells[order])
                ids, vectors, cells = ready
                own, queries = part.column("id").to_numpy(), _matrix(part.column("vector"))
                out = []
                for at in range(0, len(own), 256):
                    rough = queries[at:at + 256] @ vectors.T
                    for i, scores in enumerate(rough, at):
                        wanted = np.isin(cells, part.column("cells")[i].values.to_numpy()) & (ids != own[i])
                        scores[~wanted] = -np.inf
                        found = np.flatnonzero(wanted)
                        if len(found) > k:
                            # Rounding in the matrix product must not decide ties.
                            found = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - 1e-9)
                        exact = (vectors[found] * queries[i]).sum(axis=1)
                        top = _top(exact, ids[found], k)
                        out.append([{"score": s, "vec_id": v} for s, v in zip(exact[top].tolist(), ids[found][top].tolist())])
                yield pa.record_batch([part.column("id"), pa.array(out, near)], names=["query_id", "near"])

    return rank


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    table = read_table(spark, base_dir, "embeddings")
    return search(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), F.col("id") % 20 == 0)

"""Approximate nearest neighbours with an inverted multi-index.

Both halves of each vector are quantised on their own, so two small sets of centroids
make a fine grid of cells. A query visits cells in order of summed distance to the two centroids,
which a heap yields without sorting the grid, until it has seen enough vectors. Those
are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.llm.shared import stored
from streamlake.llm.vectors import by_length, matrix, usable

#: Centroids per half, and the vectors they are fitted on at most, chosen by a hash of their ids.
CENTROIDS, MAX_SAMPLE = 64, 20_000
#: A query sees at least this share of all vectors, and this many. Data in clusters need far less.
SHARE, LEAST_SEEN = 0.5, 2_000
#: Vectors and queries that one task compares.
BLOCK, QUERIES = 16_384, 2_048


def _fit(vectors: DataFrame, centroids: int, max_sample: int) -> list[np.ndarray]:
    """Centroids of the first and the second half."""
    size = F.size("embedding")
    half = F.floor(size / 2).cast("int")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample)
    halves = {"one": F.slice("embedding", F.lit(1), half), "two": F.slice("embedding", half + 1, size - half)}
    rows = sample.select(*[array_to_vector(c.cast("array<double>")).alias(n) for n, c in halves.items()])
    rows = stored(rows, "index-sample").cache()
    fitted = [KMeans(k=centroids, featuresCol=n, seed=5, maxIter=15).fit(rows).clusterCenters() for n in halves]
    rows.unpersist()
    return [np.array(centres) for centres in fitted]


def _distances(vectors: np.ndarray, centres: list[np.ndarray]) -> list[np.ndarray]:
    """Squared distances of both halves to their centroids."""
    half = vectors.shape[1] // 2
    parts = vectors[:, :half], vectors[:, half:]
    return [(p**2).sum(1)[:, None] - 2 * p @ c.T + (c**2).sum(1) for p, c in zip(parts, centres, strict=True)]


def _cells_in_order(one: np.ndarray, two: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by rising summed distance: a pair enters the heap after its cheaper neighbour."""
    by_one, by_two = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
    near, far = one[by_one].tolist(), two[by_two].tolist()
    heap = [(near[0] + far[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(by_one[i]), int(by_two[j])
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each of ``queries`` its ``k`` nearest other ``vectors``.

    Both have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance in double precision;
    ties go to the smaller id. Candidates are the vectors of the cells visited; a row never finds its own id.
    Vectors without an id or a direction (see ``usable``) take no part, those of different lengths are not compared, and with no
    other vectors there are no rows.
    """
    asked = usable(queries.where("vec_id IS NOT NULL"))
    named = by_length(vectors.where("vec_id IS NOT NULL"))
    found = [_nearest(own, asked.where(F.size("embedding") == length), k, share) for length, own in named]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found)


def _nearest(vectors: DataFrame, queries: DataFrame, k: int, share: float) -> DataFrame:
    """``nearest`` among usable vectors of one length, of which there is at least one."""
    schema = "query_id long, vec_id long, score double"
    known = stored(vectors, "index-vectors")
    total = known.count()
    centres = _fit(known, CENTROIDS, MAX_SAMPLE)
    width = len(centres[1])
    enough = max(share * total, LEAST_SEEN, k + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = _distances(matrix(batch.column(1)), centres)
            cell = pa.array((one.argmin(1) * width + two.argmin(1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell], ["vec_id", "embedding", "cell"])

    entries = stored(known.mapInArrow(place, "vec_id long, embedding array<float>, cell int"), "index-entries")
    sizes = np.zeros(len(centres[0]) * width, np.int64)  # one number per cell of the grid
    for cell, count in entries.groupBy("cell").count().collect():
        sizes[cell] = count
    # Cells in order fill blocks of about BLOCK entries; a large cell is dealt to several.
    ends = np.cumsum(sizes)
    first_block, last_block = (ends - sizes) // BLOCK, np.maximum(ends - 1, ends - sizes) // BLOCK

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited, blocks, homes = [], [], []
            for one, two in zip(*_distances(matrix(batch.column(1)), centres), strict=True):
                seen, cells = 0, np.zeros(len(sizes), bool)
                homes.append(first_block[one.argmin() * width + two.argmin()])
                for i, j in _cells_in_order(one, two):
                    cells[i * width + j] = True
                    seen += sizes[i * width + j]
                    if seen >= enough:
                        break
                met = np.flatnonzero(cells & (sizes > 0))
                visited.append(np.packbits(cells).tobytes())
                blocks.append(sorted({b for cell in met for b in range(first_block[cell], last_block[cell] + 1)}))
            added = pa.array(visited, pa.binary()), pa.array(blocks, pa.list_(pa.int64())), pa.array(homes, pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], ["query_id", "query", "visited", "blocks", "home"])

    def rank(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            ids, cell, own = block["vec_id"].to_numpy(), block["cell"].to_numpy(), matrix(block["embedding"])
            for query_id, query, visited in zip(asked["query_id"].to_pylist(), matrix(asked["query"]), asked["visited"], strict=True):
                cells = np.unpackbits(np.frombuffer(visited.as_py(), np.uint8)).astype(bool)
                met = np.flatnonzero(cells[cell] & (ids != query_id))
                scores = np.sqrt(((own[met] - query) ** 2).sum(1))
                best = np.lexsort((ids[met], scores))[:k]
                found.append((np.full(len(best), query_id), ids[met][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    asked = stored(queries.mapInArrow(visit, "query_id long, query array<float>, visited binary, blocks array<long>, home long"), "index-queries")
    # Queries that start in one block visit much the same blocks, so they travel together, QUERIES at a time.
    crowds = asked.groupBy("home").agg(F.ceil(F.count("home") / QUERIES).alias("parts"))
    asked = asked.join(crowds, "home").withColumn("part", F.pmod(F.xxhash64("query_id"), "parts"))
    sent = asked.select("query_id", "query", "visited", "home", "part", F.explode("blocks").alias("block"))
    spans = [(cell, int(first_block[cell]), int(last_block[cell])) for cell in np.flatnonzero(sizes).tolist()]
    spans = vectors.sparkSession.createDataFrame(spans, "cell int, first long, last long")
    block = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1)
    held = entries.join(F.broadcast(spans), "cell").select("vec_id", "embedding", "cell", block.alias("block"))
    # A block goes only to the groups of queries that visit it.
    visits = sent.select(F.col("home").alias("from"), F.col("part").alias("nth"), F.col("block").alias("visited_block")).distinct()
    met = held.join(visits, F.col("block") == F.col("visited_block"))
    left, right = sent.groupBy("home", "part", "block"), met.groupBy("from", "nth", "visited_block")
    best = left.cogroup(right).applyInArrow(rank, schema)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

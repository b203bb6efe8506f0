"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold.

Vectors are compared tile by tile in coordinates ordered by variance (their principal
axes). A few leading coordinates hold most of a product. What the rest can add is at most the
product of the two remaining lengths, so most pairs are ruled out early. Tiles are
cut along the first axis, and tiles too far apart on it never meet.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.llm.shared import connected_components, stored
from streamlake.llm.vectors import by_length, has_direction, matrix

LEAST_COSINE = 0.9
#: Vectors per tile. A task holds two tiles.
TILE = 4096
# Coordinates after which hopeless pairs are dropped; rows compared and pairs checked at a time; allowance for rounding.
_STEPS, _ROWS, _EXACT, _SLACK = (12, 24), 256, 1 << 17, 1e-9


def _near_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float):
    """Index pairs of unit vectors with a cosine of at least ``least``, a few rows of ``left`` at a time."""
    turned, met, width = left @ axes, right @ axes, left.shape[1]
    ends = [*(step for step in _STEPS if step < width), width]
    for start in range(0, len(left), _ROWS):
        rows, done = turned[start : start + _ROWS], 0
        products = np.zeros((len(rows), len(met)))
        # All pairs together, until few enough are left to go on with those alone.
        for upto in ends:
            products += rows[:, done:upto] @ met[:, done:upto].T
            rest, done = np.outer(np.linalg.norm(rows[:, upto:], axis=1), np.linalg.norm(met[:, upto:], axis=1)), upto
            one, two = np.nonzero(products + rest >= least - _SLACK)
            if len(one) <= products.size // 50:
                break
        partial = products[one, two]
        for upto in ends[ends.index(done) + 1 :]:
            partial = partial + np.einsum("ij,ij->i", rows[one, done:upto], met[two, done:upto])
            rest = np.linalg.norm(rows[one, upto:], axis=1) * np.linalg.norm(met[two, upto:], axis=1)
            stay, done = partial + rest >= least - _SLACK, upto
            one, two, partial = one[stay], two[stay], partial[stay]
        for some in range(0, len(one), _EXACT):
            near, far = one[some : some + _EXACT] + start, two[some : some + _EXACT]
            exact = np.einsum("ij,ij->i", left[near], right[far]) >= least
            yield near[exact], far[exact]


def _compare_tiles(axes: np.ndarray, least: float):
    """For two tiles (or one with itself): each vector's links, and one link into its group here."""

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, tile = (group[c].to_numpy() for c in ("vec_id", "copies", "tile"))
        units = matrix(group["embedding"])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        low = np.flatnonzero(tile == tile.min())
        high = np.flatnonzero(tile == tile.max())
        single = group["one"][0].as_py() == group["two"][0].as_py()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for one, two in _near_pairs(units[low], units[high], axes, least) if single or len(low) + len(high) == len(ids) else ():
            one, two = low[one], high[two]
            if single:
                one, two = one[one != two], two[one != two]
            np.add.at(links, one, copies[two])
            if not single:
                np.add.at(links, two, copies[one])
            while (apart := root[one] != root[two]).any():
                one, two = one[apart], two[apart]
                np.minimum.at(root, np.maximum(root[one], root[two]), np.minimum(root[one], root[two]))
                while (root[root] != root).any():
                    root = root[root]
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "linked": ids[root[found]]})

    return compare


def link_copies(vectors: DataFrame, least: float = LEAST_COSINE, tile_size: int = TILE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors (vec_id, embedding, ...)``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more, and ``component_id`` is the
    smallest ``vec_id`` that links reach. Equal vectors are compared once and counted as often as they
    occur. Vectors without a direction (see ``has_direction``) link with nothing, and those of different lengths
    not with each other. Every row counts on its own, whether its id is repeated or null; a group
    without any id has a null ``component_id``.
    """
    alone = vectors.where(~has_direction()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return reduce(DataFrame.union, [_linked(own, least, tile_size) for _, own in by_length(vectors)], alone)


def _tiles_in_reach(tiles: DataFrame, reach: float) -> DataFrame:
    """``(tile, other)``, in both orders, for tiles no further apart than ``reach`` on the first axis."""
    spans = tiles.groupBy("tile").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    # Steps of that length along the axis: what is in reach of a tile is in its own steps or next to them.
    first, last = (F.floor(F.col(c) / reach) for c in ("low", "high"))
    own = spans.select("*", F.explode(F.sequence(first, last)).alias("step"))
    near = spans.select(
        F.col("tile").alias("other"), F.col("low").alias("lo"), F.col("high").alias("hi"), F.explode(F.sequence(first - 1, last + 1)).alias("step")
    )
    return own.join(near, "step").where((F.col("lo") - F.col("high") <= reach) & (F.col("low") - F.col("hi") <= reach)).select("tile", "other").distinct()


def _linked(vectors: DataFrame, least: float, tile_size: int) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of usable vectors of one length."""
    kinds = vectors.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("embedding").alias("copies"))
    kinds = stored(kinds.withColumn("kind", F.monotonically_increasing_id()), "vector-kinds")
    count = kinds.count()
    if count > 1:
        rows = kinds.withColumn("wide", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))))
        axes = PCA(k=len(kinds.first()["embedding"]), inputCol="wide", outputCol="turned").fit(rows).pc.toArray()
        length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        first = F.aggregate(
            F.zip_with("embedding", F.array(*map(F.lit, axes[:, 0].tolist())), lambda x, a: x * a), F.lit(0.0), lambda s, x: s + x
        )
        placed = kinds.withColumn("place", first / length)
        tiles = placed.repartitionByRange(count // tile_size + 1, "place").withColumn("tile", F.spark_partition_id())
        tiles = stored(tiles, "vector-tiles")
        # Two unit vectors with that cosine are no further apart than this, on any axis.
        pairs = _tiles_in_reach(tiles, float(np.sqrt(2 - 2 * least)) + _SLACK)
        met = tiles.join(pairs, "tile").select(
            F.col("kind").alias("vec_id"), "copies", "embedding", "tile",
            F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"),
        )
        schema = "vec_id long, links long, linked long"
        found = stored(met.groupBy("one", "two").applyInArrow(_compare_tiles(axes, least), schema), "vector-links")
        counted = found.groupBy(F.col("vec_id").alias("kind")).agg(F.sum("links").alias("links"))
        groups = connected_components(found.select("vec_id", "linked"))
        kinds = kinds.join(counted, "kind", "left").join(groups, F.col("kind") == F.col("node"), "left")
        kinds = kinds.withColumn("component", F.coalesce("component", "kind"))
        smallest = kinds.groupBy("component").agg(F.min("first").alias("component_id"))
        kinds = kinds.join(smallest, "component")
    else:
        kinds = kinds.withColumns({"links": F.lit(0), "component_id": F.col("first")})
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long")
    near = kinds.select(F.col("embedding").alias("same"), n_links.alias("n_links"), "component_id")
    return vectors.join(near, F.col("embedding") == F.col("same")).select("vec_id", "n_links", "component_id")

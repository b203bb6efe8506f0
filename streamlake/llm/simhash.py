"""Near-duplicate documents by SimHash fingerprints that differ in at most three bits.

Fingerprints meet at anchor points instead of being compared pair by pair. Two 64-bit
fingerprints at distance three or less agree in one 32-bit half up to a single bit. The
anchors of a half are the words of a Hamming code over 31 of its bits, with the last bit
free. Every half lies within one bit of an anchor (its covering radius), so if a
fingerprint goes to every anchor within radius plus one bits, at most 17 of them, each
linked pair shares an anchor. Only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.llm.shared import connected_components, stored

MAX_BITS = 3
#: Fingerprints compared together in one piece; larger anchors are cut into pairs of chunks.
CROWD = 4096

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _simhash(text: str | None, shingle: int) -> int:
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, last = ends - lengths, ends[min(shingle, len(words)) - 1 :]
    spans = zip(starts[: len(last)].tolist(), last.tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans), np.uint64, len(last))
    votes = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(), minlength=2048)
    ones = (votes.reshape(8, 256) @ _BITS).ravel() * 2 > len(last)
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text as a long.

    A-Z is lower-cased; words are runs without ASCII white space; every run of
    ``shingle`` words (a shorter text as a whole) votes with its XXH64. Null and wordless
    texts get 0. A bit is set if over half the votes have it.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def _anchor_masks() -> np.ndarray:
    """By syndrome, the bits to flip in a half to reach each anchor at two bits or fewer."""
    free, rows = 1 << 31, []
    for s in range(32):
        near = 1 << (s - 1) if s else 0
        pairs = [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 32) if i < i ^ s] if s else []
        rows.append(([near, near | free, *pairs] + [near] * 17)[:17])
    return np.array(rows, np.uint64)


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint once for every anchor that it visits."""
    masks = _anchor_masks()
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for side in (0, 1):
            half = prints >> np.uint64(32 * side) & np.uint64(0xFFFFFFFF)
            syndrome = np.zeros(len(half), np.int64)
            for place in range(1, 32):
                syndrome ^= place * (half >> np.uint64(place - 1) & np.uint64(1)).astype(np.int64)
            anchors = half[:, None] ^ masks[syndrome]
            new = np.ones(anchors.shape, bool)
            new[syndrome == 0, 2:] = False
            keys = (anchors | np.uint64(side << 32))[new].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.repeat(prints, new.sum(1)).view(np.int64))], ["anchor", "print"]
            )


def _forest(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``max_bits`` under equal, adjacent keys: fewer than rows."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    ends = np.append(starts[1:], len(key))
    end, root = np.repeat(ends, ends - starts), np.arange(len(key))
    live, step = root, 1
    while (live := live[live + step < end[live]]).size:
        near = live[np.bitwise_count(prints[live] ^ prints[live + step]) <= max_bits]
        while (near := near[root[near] != root[near + step]]).size:
            one, two = root[near], root[near + step]
            np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
            while (root[root] != root).any():
                root = root[root]
        step += 1
    linked = np.flatnonzero(root != np.arange(len(key)))
    return prints[linked], prints[root[linked]]


def _compare(max_bits: int, limit: int | None):
    """Links among the rows of each key (rows come sorted by key).

    A key with over ``limit`` rows is never held whole: its rows are handed back with the
    key in ``crowded``.
    """

    def rows(one: np.ndarray, two: np.ndarray, crowded: int | None = None) -> pa.RecordBatch:
        keys = pa.nulls(len(one), pa.int64()) if crowded is None else pa.array(np.full(len(one), crowded))
        return pa.RecordBatch.from_arrays(
            [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), keys], ["one", "two", "crowded"]
        )

    def links(key: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(key):
            large = np.repeat(*(lambda u: (u[1] > 64, u[1]))(np.unique(key, return_counts=True)))
            yield rows(*_forest(key[~large], prints[~large], max_bits)) if (~large).any() else rows(prints[:0], prints[:0])
            for k in np.unique(key[large]):
                own = slice(*np.searchsorted(key, [k, k + 1]))
                yield rows(*_forest(key[own], prints[own], max_bits))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints, over = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if over is not None:
                mine = np.searchsorted(key, over, "right")
                yield rows(prints[:mine], prints[:mine], over)
                key, prints = key[mine:], prints[mine:]
            if len(key):
                over, last = None, np.searchsorted(key, key[-1])
                yield from links(key[:last], prints[:last])
                key, prints = key[last:], prints[last:]
                if limit is not None and len(key) > limit:
                    over = int(key[-1])
                    yield rows(prints, prints, over)
                    key, prints = key[:0], prints[:0]
        yield from links(key, prints)

    return compare


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """``(one, two)``: links that connect all fingerprints at ``max_bits`` differing bits or fewer.

    ``prints`` has one long column of distinct values. The links are a forest per anchor,
    not all pairs: following them reaches exactly what all pairs would. An anchor with
    over ``crowd`` fingerprints is compared in chunks, each with each, in separate tasks.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover up to {MAX_BITS} differing bits")
    schema = "one long, two long, crowded long"

    def by_key(df: DataFrame, limit: int | None) -> DataFrame:
        return df.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(max_bits, limit), schema)

    found = stored(by_key(prints.mapInArrow(_visits, "anchor long, print long"), crowd), "simhash-links")
    crowded = found.where("crowded is not null").select(F.col("crowded").alias("anchor"), F.col("one").alias("print"))
    sizes = crowded.groupBy("anchor").agg(F.ceil(F.count("print") / (crowd // 2)).alias("chunks"))
    own = F.pmod(F.xxhash64("print"), F.col("chunks"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    pairs = crowded.join(sizes, "anchor").select("anchor", "print", own.alias("own"), met.alias("met"))
    tiles = pairs.select(F.xxhash64("anchor", F.least("own", "met"), F.greatest("own", "met")).alias("anchor"), "print")
    return found.where("crowded is null").select("one", "two").union(by_key(tiles, None).select("one", "two"))


def _firsts(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """``(print, component_id)``: the least value of ``first`` in the group that links of a fingerprint reach."""
    nodes = prints.groupBy("print").agg(F.min(first).alias("first"))
    groups = connected_components(link_fingerprints(nodes.select("print"), max_bits))
    named = nodes.join(groups, F.col("print") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(firsts, "component").select("print", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included.
    Equal fingerprints are one node, so any number of copies costs one comparison. Null
    texts count as empty, all empty texts link with each other, and repeated rows each
    get their row. A null ``doc_id`` joins its group but never names it.
    """
    prints = stored(docs.select("doc_id", simhash(F.col("text"), shingle).alias("print")), "simhash")
    by_print = _firsts(prints, F.col("doc_id"), max_bits)
    return prints.join(by_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each group, one row with the smallest id stays.

    Rows are told apart by all their columns, so different texts may share an id or have none.
    """
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in docs.columns])
    prints = stored(docs.select("doc_id", row.alias("row"), simhash(F.col("text"), shingle).alias("print")), "simhash")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = _firsts(prints, first, max_bits).select("component_id.row").distinct().withColumn("kept", F.lit(True))
    counts = prints.groupBy("row").agg(F.count("row").alias("rows"))
    marked = stored(counts.join(kept, "row", "left").where("kept is null or rows > 1").select(F.col("row").alias("marked_row"), "kept"), "simhash-copies")
    keyed = docs.select(F.struct("*").alias("document"), row.alias("marked_row"))
    single = keyed.join(marked, "marked_row", "left_anti")
    repeated = keyed.join(marked.where("kept"), "marked_row", "left_semi").dropDuplicates(["marked_row"])
    return single.select("document.*").union(repeated.select("document.*"))

"""Byte-level BPE: every distinct word of the corpus is encoded once, then put back in place.

A byte-level BPE merges only within the pieces that its split pattern cuts a text into.
Most pieces repeat, so the merging is done per distinct piece. Documents are dealt into
blocks; each block sends out the pieces it holds, without repeats; equal pieces meet,
are encoded once, and their ids go back to the blocks that asked. There every text takes
its ids in the order of its pieces. Decoding looks each id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the rank files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters per block. A task holds one block and the distinct pieces in it.
BLOCK_CHARS = 12_000_000

# Stands after every piece while texts travel.
_MARK = "\x1f"


def load_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: the bytes of each token and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def _java(pattern: str) -> str:
    return pattern.replace(r"[^\s", r"[^\p{IsWhite_Space}").replace(r"\s", r"\p{IsWhite_Space}").replace(r"\S", r"\P{IsWhite_Space}")


@lru_cache(4)
def _splitter(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


def _pieces(text: str, marked: bool, pattern: str) -> list[str]:
    if marked:
        return text[:-1].split(_MARK) if text else []
    return _splitter(pattern).findall(text)


def _distinct(texts: Iterable[list[str]]) -> set[str]:
    """The pieces of all texts without repeats, taken in text by text: a block has far more pieces than different ones."""
    found: set[str] = set()
    for pieces in texts:
        found.update(pieces)
    return found


def _pack(table: pa.Table) -> bytes:
    """A table as one compressed value, which takes far less room on its way than its rows would."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpack(column: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(value.as_buffer()).read_all() for value in column)


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: its text's token ids as little-endian 32-bit integers.

    No special tokens are recognised or added. Null and empty texts have no ids; repeated
    rows each get their own. Texts that hold the control character marking pieces on their way are
    split where they arrive.
    """
    text = F.coalesce("text", F.lit(""))
    blocks = (docs.select(F.sum(F.length(text))).first()[0] or 0) // block_chars + 1
    marked = ~F.contains(text, F.lit(_MARK))
    texts = docs.select(
        # Neighbours stay together, so that they pack well.
        F.pmod(F.xxhash64(F.floor(F.col("doc_id") / 256)), F.lit(blocks)).cast("int").alias("block"),
        "doc_id",
        F.when(marked, F.regexp_replace(text, _java(pattern), "$0" + _MARK)).otherwise(text).alias("text"),
        marked.alias("marked"),
    )
    narrow = "<u2" if max(ranks.values()) < 1 << 16 else "<u4"

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few documents at a time, so that a batch is never held several times over.
        for batch in (b.slice(start, 1024) for b in batches for start in range(0, len(b), 1024)):
            rows = pa.Table.from_batches([batch]).sort_by("block")
            numbers, starts = np.unique(rows["block"].to_numpy(), return_index=True)
            for number, start, end in zip(numbers, starts, [*starts[1:], len(rows)], strict=True):
                packed = _pack(rows.slice(start, end - start).drop_columns("block"))
                yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "packed": [packed]})
            pa.default_memory_pool().release_unused()

    def rows(texts: pa.Table) -> Iterator[list[str]]:
        for text, is_marked in zip(texts["text"], texts["marked"], strict=True):
            yield _pieces(text.as_py(), is_marked.as_py(), pattern)

    def distinct(block: pa.Table) -> pa.Table:
        """The pieces of a block without repeats, dealt by their own hash."""
        dealt: list[list[str]] = [[] for _ in range(blocks)]
        for piece in sorted(_distinct(rows(_unpack(block["packed"])))):
            dealt[crc32(piece.encode()) % blocks].append(piece)
        packed = [_pack(pa.table({"piece": pa.array(pieces, pa.string())})) for pieces in dealt]
        number = pa.array([block["block"][0].as_py()] * blocks, pa.int32())
        return pa.table({"part": pa.array(range(blocks), pa.int32()), "block": number, "packed": packed})

    def merge(part: pa.Table) -> pa.Table:
        """Each distinct piece encoded once, and its ids for every block that holds it."""
        # The split is done, so the encoder takes each string as one piece.
        encoder = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        asked = [pa.ipc.open_stream(value.as_buffer()).read_all()["piece"].to_pylist() for value in part["packed"]]
        ids = {piece: np.array(encoder.encode_ordinary(piece), narrow).tobytes() for piece in set().union(*asked)}
        known = [_pack(pa.table({"piece": pa.array(own, pa.string()), "ids": pa.array([ids[p] for p in own], pa.binary())})) for own in asked]
        return pa.table({"block": part["block"], "known": pa.array(known, pa.binary())})

    def assemble(block: pa.Table, known: pa.Table) -> pa.Table:
        """The ids of every text, in the order of its pieces."""
        texts, pieces = _unpack(block["packed"]), _unpack(known["known"])
        ids = dict(zip(pieces["piece"].to_pylist(), pieces["ids"].to_pylist(), strict=True))
        joined = [np.frombuffer(b"".join(map(ids.__getitem__, own)), narrow).astype("<u4").tobytes() for own in rows(texts)]
        return pa.table({"doc_id": texts["doc_id"], "ids": pa.array(joined, pa.binary())})

    bundles = texts.mapInArrow(bundle, "block int, packed binary")
    asked = bundles.groupBy("block").applyInArrow(distinct, "part int, block int, packed binary")
    known = asked.groupBy("part").applyInArrow(merge, "block int, known binary")
    ids = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
    return bundles.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(assemble, ids)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed ids stand for; null gives null."""

    @F.pandas_udf("binary")
    def text_bytes(packed: pd.Series) -> pd.Series:
        table = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            table[rank] = token
        return packed.map(lambda p: b"".join(table[np.frombuffer(p, "<u4")]), na_action="ignore")

    return text_bytes(ids)

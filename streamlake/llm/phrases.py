"""Collocations: phrases whose words stand together far more often than their parts apart.

Counting goes in three passes over the texts. The first counts the words and phrases of each hash bucket; as a
phrase is never more frequent than its bucket, those of buckets under the minimum leave. The second
reads the phrases that remain, if all their parts remain too. The third counts these candidates: they
form a double-array trie that every task gets, numpy moves all word positions
through it level by level, and the counts of all tasks are added up. More candidates than a trie may
hold are counted by their hashes instead, so three passes do for any corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.llm import double_array
from streamlake.llm.shared import stored
from streamlake.llm.word_arrays import Separators, Words, mixed, slices, words_of
from streamlake.operators.ranking import top_k

SEPARATORS = Separators(b" \t", b".,;:!?\n\x0b\x0c\r")
#: Most phrases of the trie. More phrases are counted by their hashes.
TRIE_PHRASES = 3_000_000
#: Counts that a task holds before it adds them up and passes them on, and phrases that it remembers having passed on.
HELD = 1_000_000
UNKNOWN = "und"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )


def _hashes(words: Words, langs: pa.Array) -> np.ndarray:
    """Hashes that tell equal words of different languages apart."""
    own = pd.util.hash_array(langs.to_numpy(zero_copy_only=False), categorize=True).astype(np.uint64)
    return mixed(own[words.rows], words.hashes())


def _longer(words: Words, hashes: np.ndarray, at: np.ndarray, value: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``length`` words that begin with those of one word less at words ``at``, and their hashes."""
    last = at + length - 1
    going = last < len(hashes)
    going[going] = words.follows[last[going]]
    return at[going], mixed(value[going], hashes[last[going]])


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One count for each key of several counts."""
    keys, times = map(np.concatenate, zip(*held, strict=True))
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[starts], np.add.reduceat(times, starts) if len(starts) else times


def _counted(texts: DataFrame, found: Callable[[Words, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """``(id, times)``: the sum of all counts that ``found`` gives for the words of some texts and their hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            keys, times = _added_up(held)
            return pa.RecordBatch.from_pydict({"id": keys.astype(np.int64), "times": times.astype(np.int64)})

        for part in slices(batches):
            words = words_of(part["text"], SEPARATORS)
            held.extend(found(words, _hashes(words, part["lang"])))
            if sum(len(keys) for keys, _ in held) > HELD:
                yield packed()
                held = []
        if held:
            yield packed()

    return texts.mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))


def _bucket_counts(texts: DataFrame, longest: int) -> DataFrame:
    """``(id, times)``: how many words and phrases fall into each bucket."""

    def found(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at, value = np.arange(len(hashes)), hashes
        for length in range(1, longest + 1):
            if length > 1:
                at, value = _longer(words, hashes, at, value, length)
            yield np.unique(_buckets(value), return_counts=True)

    return _counted(texts, found)


def _remaining(words: Words, hashes: np.ndarray, known: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the different phrases whose buckets, and those of all their parts, are among the sorted ``known``.

    They come as hashes, with the first word of one occurrence and the number of all.
    """
    at, value = np.arange(len(hashes)), hashes
    for length in range(1, longest + 1):
        if length > 1:
            # Without its first word, a phrase must remain too.
            remains = np.zeros(len(hashes) + 1, bool)
            remains[at] = True
            at, value = _longer(words, hashes, at, value, length)
            at, value = at[remains[at + 1]], value[remains[at + 1]]
        own, first, back, times = np.unique(value, return_index=True, return_inverse=True, return_counts=True)
        keys = _buckets(own)
        kept = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(own), bool)
        yield length, own[kept].view(np.int64), at[first[kept]], times[kept]
        at, value = at[kept[back]], value[kept[back]]


def _candidates(texts: DataFrame, shared: Broadcast, longest: int) -> DataFrame:
    """``(id, lang, text)`` of every phrase that remains, its hash being the id, and ``(lang, n)``, the words of each language."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        seen = np.zeros(0, np.int64)
        for part in slices(batches):
            words = words_of(part["text"], SEPARATORS)
            text, names = words.text.tobytes(), part["lang"].to_pylist()
            for lang, times in zip(names, np.bincount(words.rows, minlength=len(part)).tolist(), strict=True):
                totals[lang] = totals.get(lang, 0) + times
            # What has been forgotten is passed on again, so that a large task does not search ever more.
            seen = seen if len(seen) < HELD else seen[:0]
            for length, own, heads, _ in _remaining(words, _hashes(words, part["lang"]), shared.value, longest):
                new = ~np.isin(own, seen, assume_unique=True)
                own, heads = own[new], heads[new]
                seen = np.concatenate([seen, own])
                phrases = [text[a:b] for a, b in zip(words.starts[heads].tolist(), words.ends[heads + length - 1].tolist(), strict=True)]
                langs = [names[row] for row in words.rows[heads].tolist()]
                yield pa.RecordBatch.from_pydict(
                    {"id": own, "lang": pa.array(langs, pa.string()), "text": pa.array(phrases, pa.binary()), "n": pa.nulls(len(own), pa.int64())}
                )
        yield pa.RecordBatch.from_pydict(
            {
                "id": pa.nulls(len(totals), pa.int64()), "lang": pa.array(totals, pa.string()),
                "text": pa.nulls(len(totals), pa.binary()), "n": pa.array(totals.values(), pa.int64()),
            }
        )

    return texts.mapInArrow(read, "id long, lang string, text binary, n long").groupBy("id", "lang", "text").agg(F.sum("n").alias("n"))


def _hashed_counts(texts: DataFrame, shared: Broadcast, longest: int) -> DataFrame:
    """``(id, times)`` of every phrase that remains, added up by Spark however many there are."""

    def found(words: Words, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, own, _, times in _remaining(words, hashes, shared.value, longest):
            yield own, times

    return _counted(texts, found)


def _paths(phrases: DataFrame, longest: int) -> pa.Table:
    """``id`` of every phrase and the hashes of its words, 0 where it has fewer than ``longest``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part["text"], SEPARATORS)
            path = np.zeros((len(part), longest), np.uint64)
            place = np.arange(len(words.rows)) - np.searchsorted(words.rows, words.rows)
            path[words.rows, place] = _hashes(words, part["lang"])
            yield pa.RecordBatch.from_pydict({"id": part["id"]} | {f"w{i}": path[:, i].view(np.int64) for i in range(longest)})

    return phrases.mapInArrow(split, "id long, " + ", ".join(f"w{i} long" for i in range(longest))).toArrow()


def _trie_counts(texts: DataFrame, paths: pa.Table) -> DataFrame:
    """``(id, times)``: how often each phrase occurs in texts of its language."""
    ids, *columns = (column.to_numpy() for column in paths.columns)
    known = np.unique(np.concatenate([column[column != 0] for column in columns]).view(np.uint64))
    # A word's number takes as many bytes, and so levels of the trie, as the number of words needs.
    width = max(1, (len(known).bit_length() + 7) // 8)
    keys = np.zeros((len(ids), width * len(columns)), np.uint8)
    for i, column in enumerate(columns):
        number = np.searchsorted(known, column.view(np.uint64)).astype(">u4")
        keys[:, i * width : (i + 1) * width] = np.where(column[:, None] != 0, number.view(np.uint8).reshape(-1, 4)[:, 4 - width :], 0)
    lengths = width * sum((column != 0).astype(np.int64) for column in columns)
    shared = texts.sparkSession.sparkContext.broadcast((double_array.build(keys, lengths), known, ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known, ids = shared.value
        times = np.zeros(len(ids), np.int64)
        for part in slices(batches):
            words = words_of(part["text"], SEPARATORS)
            hashes = _hashes(words, part["lang"])
            number = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            number = np.where(known[number] == hashes, number, -1)
            at = np.flatnonzero(number >= 0)
            state = np.zeros(len(at), np.int32)
            while len(at):
                for byte in range(width - 1, -1, -1):
                    state = trie.step(state, number[at] >> 8 * byte & 255)
                    at, state = at[state >= 0], state[state >= 0]
                ended = trie.key[state]
                times += np.bincount(ended[ended >= 0], minlength=len(times))
                at, state = at[at + 1 < len(number)] + 1, state[at + 1 < len(number)]
                going = words.follows[at] & (number[at] >= 0)
                at, state = at[going], state[going]
        found = np.flatnonzero(times)
        yield pa.RecordBatch.from_pydict({"id": ids[found], "times": times[found]})

    return texts.mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))


def phrase_counts(docs: DataFrame, minimum: int = 10, longest: int = 3, trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, times)`` of all words and phrases with ``minimum`` occurrences, and ``(lang, n)``, the words per language.

    A null ``lang`` counts as ``und``, a null text as empty; repeated rows count each time, other columns are ignored.
    """
    spark, texts = docs.sparkSession, _texts(docs)
    frequent = stored(_bucket_counts(texts, longest).where(F.col("times") >= minimum).select(F.col("id").cast("int")), "phrase-buckets")
    buckets = spark.sparkContext.broadcast(np.sort(frequent.toArrow()["id"].to_numpy()))
    found = stored(_candidates(texts, buckets, longest), "phrases")
    totals, candidates = found.where("id IS NULL").select("lang", "n"), found.where("id IS NOT NULL")
    number = candidates.count()
    if not number:
        return spark.createDataFrame([], "lang string, phrase string, times long"), totals
    counted = _trie_counts(texts, _paths(candidates, longest)) if number <= trie_phrases else _hashed_counts(texts, buckets, longest)
    counted = stored(counted.where(F.col("times") >= minimum), "phrase-counts")
    return stored(candidates.join(counted, "id").select("lang", F.col("text").cast("string").alias("phrase"), "times"), "phrase-texts"), totals


def collocations(docs: DataFrame, minimum: int = 10, longest: int = 3, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the best ``top`` phrases of two words or more in each language.

    ``a``, ``l`` and ``r`` count the phrase, its first and its second part, cut where the score
    ``1000000 a a / (l r)`` is lowest. Phrases that mostly occur inside a longer one leave: those where
    one longer candidate has at least ``inside_percent`` of their occurrences. ``n`` counts all words.
    """
    counts, totals = phrase_counts(docs, minimum, longest)
    words = F.split("phrase", " ")
    counts = counts.withColumn("length", F.size(words))
    phrases = counts.where("length > 1").select("lang", "phrase", F.col("times").alias("a"), "length", words.alias("words"))

    cut = phrases.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, length), ' ')").alias("rest"),
    )
    parts = counts.select("lang", "phrase", "times")
    cut = cut.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals keep the products exact for up to 10^15 occurrences.
    cut = cut.withColumns({name: F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r")})
    cut = cut.withColumn("score", F.expr("(1000000BD * a * a) div (l * r)"))
    scored = cut.groupBy("lang", "phrase", F.col("a").cast("long").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "filter(flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1), "
        "i -> array_join(slice(words, i, m), ' ')))), p -> p != phrase)"
    )
    inside = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {inside_percent} * a"))
    best = top_k(kept.select("lang", "phrase", "a", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "cut.score"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top, "rank")
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

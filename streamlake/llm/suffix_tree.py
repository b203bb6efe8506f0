"""A probabilistic suffix tree over words: how likely a text is, each word judged by the longest context that helps.

Contexts of one and more words come from phrases with at least a share ``SHARE`` of all
training words, so at most ``1 / SHARE`` phrases of each length make up the tree whatever the corpus
holds. A context stays if its next words differ enough from those of the context one word
shorter. The counts of rarer words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlake.llm.shared import stored
from streamlake.llm.word_arrays import Separators, slices, words_of

SEPARATORS = Separators(b" \t\n\x0b\x0c\r")
SHARE = 1e-6
#: Taken off every count of a next word; the shorter context deals it out again.
DISCOUNT = 0.75
#: Stands for the end of a text among the hashes of words.
END = 0
_HELD = 1_000_000


class Level(NamedTuple):
    """Phrases of one length, sorted by ``keys``: the number of all but the last word, then that of the last.

    ``gain`` is the probability that a context itself gives its next word; as a context, a phrase leaves ``rest``
    to the next shorter one. Contexts that are not in the tree give 0 and leave 1. Single words have their
    count as ``gain``.
    """

    keys: np.ndarray
    gain: np.ndarray
    rest: np.ndarray


class Tree(NamedTuple):
    """``total`` training words, ``kinds`` of them different, all counts as ``(hash, times)``, and phrases by length."""

    counts: DataFrame
    total: int
    kinds: int
    levels: list[Level]


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, their places in the text, and each text's number of them."""
    words = words_of(part["text"], SEPARATORS)
    sizes = np.bincount(words.rows, minlength=len(part)) + 1
    hashes = np.full(int(sizes.sum()), END, np.int64)
    hashes[np.arange(len(words.rows)) + words.rows] = words.hashes().view(np.int64)
    return hashes, np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def _phrases(places: np.ndarray, hashes: np.ndarray, keys: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the number of the known phrase that ends at each word (or -1), and the key it was looked up by (or -1).

    One length more than ``keys`` has comes last, without numbers.
    """
    words = own = _place(keys[0], hashes)
    yield own, hashes
    for length in range(2, len(keys) + 2):
        key = np.full(len(words), -1, np.int64)
        # Both the phrase without its last word and that without its first must be known.
        fit = (own[1:] >= 0) & (own[:-1] >= 0) & (places[1:] >= length - 1)
        key[1:][fit] = own[:-1][fit] * len(keys[0]) + words[1:][fit]
        own = _place(keys[length - 1], key) if length <= len(keys) else key
        yield own, key


def _counted(texts: DataFrame, keys: list[np.ndarray]) -> DataFrame:
    """``(key, times)`` of words, or with ``keys`` of the phrases one word longer than those."""
    shared = texts.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            found, times = map(np.concatenate, zip(*held, strict=True))
            found, own = np.unique(found, return_inverse=True)
            return pa.RecordBatch.from_pydict({"key": found, "times": np.bincount(own, times, len(found)).astype(np.int64)})

        for part in slices(batches):
            found, places, _ = _tokens(part)
            if shared.value:
                *_, (found, _) = _phrases(places, found, shared.value)
                found = found[found >= 0]
            held.append(np.unique(found, return_counts=True))
            if sum(len(found) for found, _ in held) > _HELD:
                yield packed()
                held = []
        if held:
            yield packed()

    return texts.mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def _text(docs: DataFrame, *others: str) -> DataFrame:
    return docs.select(*others, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def learn(docs: DataFrame, longest: int = 2, share: float = SHARE, evidence: float = 0.5) -> Tree:
    """A tree with contexts of up to ``longest`` words, from all texts of ``docs``; null texts count as empty.

    A context stays if it makes its next words likelier, all together, by over ``evidence`` times the
    logarithm of the corpus size for each different one. So do the shorter contexts it ends with.
    """
    texts = _text(docs)
    counts = stored(_counted(texts, []), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("key")).first()
    least = max(3, total * share)

    def frequent(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = counted.where(F.col("times") >= least).toPandas().sort_values("key")
        return rows["key"].to_numpy(np.int64), rows["times"].to_numpy(np.float64)

    keys, times = map(list, zip(frequent(counts), strict=True))
    for _ in range(longest):
        key, known = frequent(_counted(texts, keys))
        keys.append(key)
        times.append(known)

    size = len(keys[0])
    likely, shorter = [(times[0] + 1) / (total + kinds + 1)], [np.zeros(size, np.int64)]
    gains, rests, stays = [np.zeros(size)], [], []
    for n in range(1, longest + 1):
        context, word = np.divmod(keys[n], max(size, 1))
        # The phrase without its first word.
        ending = word if n == 1 else _place(keys[n - 1], shorter[n - 1][context] * size + word)
        gain = (times[n] - DISCOUNT) / times[n - 1][context]
        rest = 1 - np.bincount(context, gain, len(keys[n - 1]))
        before = likely[n - 1][ending]
        own = times[n] / times[n - 1][context]
        kept = [np.bincount(context, p, len(keys[n - 1])) for p in (own, before)]
        other = [np.maximum(1 - p, 1e-12) for p in kept]
        distance = np.bincount(context, own * np.log(own / before), len(keys[n - 1])) + other[0] * np.log(other[0] / other[1])
        stays.append(times[n - 1] * distance > evidence * np.log(max(total, 2)) * np.maximum(np.bincount(context, minlength=len(keys[n - 1])), 1))
        likely.append(gain + rest[context] * before)
        shorter.append(ending)
        gains.append(gain)
        rests.append(rest)
    for n in range(longest - 1, 0, -1):
        stays[n - 1][shorter[n][stays[n]]] = True
    for n, stay in enumerate(stays):
        rests[n] = np.where(stay, rests[n], 1.0)
        gains[n + 1] = np.where(stay[keys[n + 1] // max(size, 1)], gains[n + 1], 0.0)
    gains[0] = times[0]
    return Tree(counts, total, kinds, [Level(*level) for level in zip(keys, gains, [*rests, np.ones(len(keys[-1]))], strict=True)])


def score(docs: DataFrame, tree: Tree) -> DataFrame:
    """All rows and columns of ``docs`` but ``text``, with the decimal logarithm of each text's probability as ``score``.

    Also ``n_tokens`` (words and the end), ``n_known`` (those seen in training) and ``base_score``, which ignores
    contexts. An empty or null text is its end alone. Repeated rows all stay. Columns with these names give way.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [name for name in docs.columns if name not in (*added, "text")]
    shared = docs.sparkSession.sparkContext.broadcast(tree.levels)
    room = tree.total + tree.kinds + 1

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for part in slices(batches):
            hashes, places, sizes = _tokens(part)
            rows = np.repeat(np.arange(len(part)), sizes)
            found = [own for _, (own, _) in zip(levels, _phrases(places, hashes, [level.keys for level in levels]), strict=False)]
            common = found[0] >= 0
            base = np.where(common, (levels[0].gain[found[0]] + 1) / room if len(levels[0].keys) else 1.0, 1.0)
            likely = base.copy()
            for context, own, level, longer in zip(found, found[1:], levels, levels[1:]):
                before = np.concatenate([[-1], context[:-1]])
                # A context ends within the text.
                inside = (before >= 0) & (places > 0)
                likely[inside] *= level.rest[before[inside]]
                likely[own >= 0] += longer.gain[own[own >= 0]]
            rare = np.bincount(rows[~common], minlength=len(part))
            wanted = pa.table({"row": rows[~common], "key": hashes[~common]}).group_by(["row", "key"]).aggregate([([], "count_all")]).sort_by("row")
            ends = np.searchsorted(wanted["row"].to_numpy(), np.arange(len(part) + 1)).astype(np.int32)
            uses = pa.StructArray.from_arrays([wanted[name].combine_chunks() for name in ("key", "count_all")], ["key", "uses"])
            columns = {
                "n_tokens": sizes,
                "n_known": sizes - rare,
                "base_score": np.bincount(rows, np.log10(base), len(part)),
                "score": np.bincount(rows, np.log10(likely), len(part)),
                "rare": pa.ListArray.from_arrays(pa.array(ends), uses),
            }
            yield pa.RecordBatch.from_arrays(
                [part["kept"], *(pa.array(value) for value in columns.values())], names=["kept", *columns]
            )

    texts = _text(docs.select("text", F.struct(F.lit(0).alias("none"), *[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(kept)]).alias("kept")), "kept")
    kind = texts.schema["kept"].dataType.simpleString()
    judged = texts.mapInArrow(judge, f"kept {kind}, n_tokens long, n_known long, base_score double, score double, rare array<struct<key: long, uses: long>>")
    judged = stored(judged.withColumn("row", F.monotonically_increasing_id()), "judged-texts")

    found = judged.select("row", F.inline("rare")).join(tree.counts, "key", "left")
    own = F.col("uses") * F.log10((F.coalesce("times", F.lit(0)) + 1) / F.lit(float(room)))
    seen = F.when(F.col("times").isNotNull(), F.col("uses")).otherwise(0)
    rare = found.groupBy("row").agg(F.sum(own).alias("rare_score"), F.sum(seen).alias("rare_known"))
    whole = judged.drop("rare").join(rare, "row", "left")
    return whole.select(
        *[F.col("kept")[f"c{i}"].alias(name) for i, name in enumerate(kept)],
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        *[(F.col(name) + F.coalesce("rare_score", F.lit(0.0))).alias(name) for name in added[2:]],
    )

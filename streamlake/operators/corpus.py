"""Corpus statistics: tokens, vocabulary, term-document and word-context matrices.

Words are NFC-normalised, lower-cased runs of letters with their combining marks.
Positions run across a document's lines (in line order), so windows span line breaks
but never documents. Matrices are sparse long tables ``(row, col, weight)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlake.functions.text import nfc, word_runs
from streamlake.operators.joins import bounded_broadcast, neighbours
from streamlake.operators.ranking import global_index, ordered_cumsum, top_k
from streamlake.session import cut_lineage

# Lines per block when numbering words across a document's lines.
LINE_BLOCK = 1024


def tokens(lines: DataFrame, doc: str = "doc_id", order: tuple[str, ...] = ("line_no", "line_id")) -> DataFrame:
    """``(doc_id, pos, word)``: every word with its position across the document's lines.

    A line's start position is the number of words in the lines before it. It is summed
    in two levels, within blocks of ``LINE_BLOCK`` line numbers and then over a
    document's block totals, so a document with very many lines is spread over tasks.
    """
    first = order[0]
    worded = lines.select(
        doc, *order, word_runs(nfc(F.col("value"))).alias("words"), F.floor(F.col(first) / LINE_BLOCK).alias("_blk")
    ).withColumn("_n", F.size("words"))
    in_block = Window.partitionBy(doc, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    worded = worded.withColumn("_in", F.coalesce(F.sum("_n").over(in_block), F.lit(0)))
    blocks = worded.groupBy(doc, "_blk").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(doc).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(doc, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    started = worded.join(offsets.hint("merge"), [doc, "_blk"]).withColumn("_start", F.col("_off") + F.col("_in"))
    return started.select(
        doc, F.posexplode("words").alias("_i", "word"), "_start"
    ).select(doc, (F.col("_start") + F.col("_i")).cast("int").alias("pos"), "word")


def vocabulary(toks: DataFrame, min_count: int = 5, max_size: int | None = None) -> DataFrame:
    """Words seen at least ``min_count`` times with their count and one-hot index.

    The index ranks by count descending, then word in code-point order. ``max_size``
    keeps only the most frequent words.
    """
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    if max_size is not None:
        counts = top_k(counts.withColumn("_all", F.lit(0)), ["_all"], [F.desc("count"), F.asc("word")], max_size).drop(
            "_all", "rank"
        )
    return global_index(counts, [F.desc("count"), F.asc("word")]).select("word", "count", "idx")


def term_document(toks: DataFrame) -> DataFrame:
    """Word-by-document counts."""
    return toks.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("count"))


def in_vocabulary(toks: DataFrame, vocab: DataFrame) -> DataFrame:
    return toks.join(bounded_broadcast(vocab.select("word")), "word", "left_semi")


def window_pairs(toks: DataFrame, c: int, both_directions: bool = True) -> DataFrame:
    """``(doc_id, pos, offset, center, context)`` for every two tokens at most ``c`` apart.

    Each unordered pair is formed once by a join on (doc_id, pos + d) for d in 1..c and
    mirrored, so the output holds both orders.
    """
    near = neighbours(toks, toks, "doc_id", "pos", list(range(1, c + 1)), ["word"])
    forward = near.select("doc_id", "pos", "offset", F.col("word").alias("center"), F.col("n_word").alias("context"))
    if not both_directions:
        return forward
    backward = near.select(
        "doc_id",
        (F.col("pos") + F.col("offset")).alias("pos"),
        (-F.col("offset")).alias("offset"),
        F.col("n_word").alias("center"),
        F.col("word").alias("context"),
    )
    return forward.unionByName(backward)


def cooccurrence(toks: DataFrame, vocab: DataFrame, c: int = 5) -> DataFrame:
    """Symmetric counts of vocabulary words within ``c`` positions (original positions)."""
    pairs = window_pairs(in_vocabulary(toks, vocab), c)
    return pairs.groupBy(F.col("center").alias("word"), F.col("context")).agg(F.count(F.lit(1)).alias("count"))


def damp_frequent(counts: DataFrame, vocab: DataFrame, cap: int = 100, stopwords: int = 20) -> DataFrame:
    """Cap counts at ``cap`` and drop pairs with one of the ``stopwords`` most frequent words."""
    stop = vocab.where(F.col("idx") < stopwords).select(F.col("word").alias("_stop"))
    stop = F.broadcast(stop)
    kept = counts.join(stop, counts["word"] == stop["_stop"], "left_anti").join(
        stop, counts["context"] == stop["_stop"], "left_anti"
    )
    return kept.select("word", "context", F.least(F.col("count"), F.lit(cap)).alias("weight"))


def ramped_cooccurrence(toks: DataFrame, vocab: DataFrame, c: int = 5, sigma: float = 2.0) -> DataFrame:
    """Pairs weighted by ``exp(-d^2 / (2 sigma^2))`` of their distance d."""
    pairs = window_pairs(in_vocabulary(toks, vocab), c)
    ramp = F.exp(-(F.col("offset") * F.col("offset")) / F.lit(2.0 * sigma * sigma))
    return pairs.groupBy(F.col("center").alias("word"), F.col("context")).agg(F.sum(ramp).alias("weight"))


def correlation_weights(counts: DataFrame) -> DataFrame:
    """Pearson correlation of each cell from row, column and grand totals; only positive cells stay."""
    rows = counts.groupBy("word").agg(F.sum("count").alias("r"))
    cols = counts.groupBy("context").agg(F.sum("count").alias("s"))
    total = counts.agg(F.sum("count")).scalar()
    t = total.cast("double")
    joined = counts.join(rows, "word").join(cols, "context")
    r, s, w = (F.col(x).cast("double") for x in ("r", "s", "count"))
    denom = F.sqrt(r * (t - r) * s * (t - s))
    corr = F.when(denom > 0, (t * w - r * s) / denom)
    return joined.select("word", "context", corr.alias("weight")).where(F.col("weight") > 0)


def skipgram_pairs(toks: DataFrame, c: int = 5) -> DataFrame:
    """Centre-context pairs with their offset, every word included."""
    return window_pairs(toks, c)


def unigram_ranges(vocab: DataFrame, power: float = 0.75) -> DataFrame:
    """``(word, first, past)``: word w owns a share count(w)^power / sum of count^power of whole numbers from 0.

    Weights are whole numbers of millionths, at least one, so the ranges join without gaps.
    The running sum follows index order and needs no single-task window.
    """
    weight = F.greatest(F.round(F.pow(F.col("count"), F.lit(power)) * 1_000_000).cast("long"), F.lit(1))
    cum = ordered_cumsum(vocab.select("word", "idx", weight.alias("w")), [F.asc("idx")], F.col("w"), "past")
    return cum.select("word", (F.col("past") - F.col("w")).alias("first"), "past")


def negative_samples(pairs: DataFrame, vocab: DataFrame, k: int = 5, seed: int = 1, slots: int = 1 << 20) -> DataFrame:
    """``k`` noise words per pair from the unigram distribution to the 3/4 power, fixed by ``seed``.

    A draw is a whole number, and its word the one whose range holds it. Numbers are cut into
    ``slots`` equal pieces, so draw and word meet by an equi-join on the piece; rare words share one.
    """
    ranges = cut_lineage(unigram_ranges(vocab))
    total = ranges.agg(F.max("past")).first()[0] or 1
    width = total // slots + 1
    piece = F.explode(F.sequence(F.floor(F.col("first") / width), F.floor((F.col("past") - 1) / width)))
    table = bounded_broadcast(ranges.select("word", "first", "past", piece.alias("slot")), 2 * slots)
    drawn = pairs.select("doc_id", "pos", "offset", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("sample"))
    number = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "pos", "offset", "sample"), F.lit(total).cast("long"))
    drawn = drawn.withColumn("number", number).withColumn("slot", F.floor(F.col("number") / width))
    joined = drawn.join(table, "slot").where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("past")))
    return joined.select("doc_id", "pos", "offset", F.col("sample").cast("int").alias("sample"), F.col("word").alias("noise"))


def sentences(toks: DataFrame) -> DataFrame:
    """Each document's words in order."""
    grouped = toks.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("s"))
    return grouped.select("doc_id", F.transform("s", lambda x: x["word"]).alias("words"))


def idf(toks: DataFrame) -> DataFrame:
    """``ln(N / df)`` per word, N the number of documents with a word."""
    n_docs = toks.select("doc_id").distinct().count()
    df_ = toks.groupBy("word").agg(F.count_distinct("doc_id").alias("df"))
    return df_.select("word", F.log(F.lit(float(n_docs)) / F.col("df")).alias("idf"))

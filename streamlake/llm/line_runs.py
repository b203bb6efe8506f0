"""Removing passages that documents share, by a suffix array over their lines.

Each text is a sequence of line ids, and each of its suffixes gets a rank in the order of
all suffixes of the corpus. Ranks start as the order of the first line alone. Prefix doubling
then ranks the first 2, 4, 8, ... lines by the pair of ranks at a suffix and at half the
length further on. Suffixes with one common prefix form an interval of that order; where
the prefix holds enough words, it is a repeated run: its first copy stays, later ones go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlake.llm.shared import WORD, stored

#: Words that a run must hold to be removed where it repeats.
MIN_WORDS = 50


def _ranked(keys: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``rank``, the place of each of the distinct ``keys`` in ``order``, from 1.

    Row ids of a range-sorted table hold the partition and the place in it; the partitions'
    sizes, one row each, give the offsets.
    """
    placed = stored(keys.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "suffix-order")
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("at").alias("size"), F.min("at").alias("start"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", (F.coalesce(F.sum("size").over(before), F.lit(0)) + 1 - F.col("start")).alias("shift"))
    return placed.join(offsets, part == F.col("part")).withColumn("rank", F.col("at") + F.col("shift")).select(*order, "rank")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, doc, at, line, words, ranks)``: lines that occur more than once.

    ``doc`` tells rows with equal ids apart, ``line`` is the line's number in the text and
    ``at`` its number without blank lines. No run can hold a line that occurs once, so those
    leave here.
    """
    lines = F.transform(F.split("text", "\n"), lambda text, line: F.struct(line.alias("line"), text.alias("text")))
    full = F.filter(lines, lambda x: x["text"].rlike(WORD))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(full).alias("at", "own"))
    prints = F.xxhash64("own.text").alias("print"), F.hash("own.text").alias("check")
    rows = rows.select("doc_id", "doc", "at", "own.line", *prints, F.regexp_count("own.text", F.lit(WORD)).alias("words"))
    rows = stored(rows, "lines")
    ids = rows.groupBy("print", "check").agg(F.count("at").alias("times")).where("times > 1").drop("times")
    ranked = rows.join(_ranked(ids, ["print", "check"]), ["print", "check"])
    ranked = ranked.select("doc_id", "doc", "at", "line", "words", F.array("rank").alias("ranks"))
    return ranked.dropDuplicates(["doc", "at"])


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, doc, first, size)``: shortest runs with ``min_words`` words from, or up to, each line.

    A longer repeated run is the union of such runs, and they repeat wherever it does.
    """
    to_here = F.sum("words").over(Window.partitionBy("doc").orderBy("at"))
    summed = lines.withColumn("end", to_here).withColumn("start", F.col("end") - F.col("words"))
    found = []
    for order, frame, first in (("start", (0, min_words - 1), "at"), ("end", (1 - min_words, 0), "at - size + 1")):
        near = Window.partitionBy("doc").orderBy(order).rangeBetween(*frame)
        run = summed.select(
            "doc_id", "doc", "at", F.count("at").over(near).cast("int").alias("size"), F.sum("words").over(near).alias("sum"),
            (F.max("at").over(near) - F.min("at").over(near) + 1).alias("span"),
        )
        found.append(run.where((F.col("sum") >= min_words) & (F.col("span") == F.col("size"))))
        found[-1] = found[-1].select("doc_id", "doc", F.expr(first).alias("first"), "size")
    return found[0].union(found[1]).distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, doc, first_line, last_line)``: later copies of runs of lines with ``min_words`` words.

    The first copy is the one with the smallest ``doc_id``, then the earliest in its text; it is never cut for
    a copy that overlaps it.
    Every line with a word counts at least one, so ``min_words`` bounds the lines to compare
    and with them the rounds of doubling.
    """
    lines = stored(_repeated_lines(docs), "repeated-lines")
    runs = stored(_runs(lines, min_words), "runs")
    longest, length = runs.agg(F.max("size")).first()[0] or 0, 1
    while 2 * length <= longest:
        ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(length, length)
        last = F.element_at("ranks", -1)
        pairs = lines.withColumn("one", last).withColumn("two", F.coalesce(F.max(last).over(ahead), F.lit(0)))
        order = _ranked(pairs.select("one", "two").distinct(), ["one", "two"])
        ranked = pairs.join(order, ["one", "two"]).withColumn("ranks", F.concat("ranks", F.array("rank")))
        lines, length = stored(ranked.select(lines.columns), "suffix-ranks"), 2 * length

    # Two ranks of half the run or more, from its start and up to its end, fix all its lines.
    level = F.floor(F.log2(F.col("size") + F.lit(0.5))).cast("int")
    asked = runs.withColumn("level", level).withColumn("second", F.expr("first + size - shiftleft(1, level)"))
    asked = asked.withColumn("last", F.col("first") + F.col("size") - 1)

    def at(place: str, *columns: Column) -> DataFrame:
        return lines.select("doc", F.col("at").alias(place), *columns)

    found = asked.join(at("first", F.col("ranks").alias("from"), F.col("line").alias("first_line")), ["doc", "first"])
    found = found.join(at("second", F.col("ranks").alias("upto")), ["doc", "second"])
    found = found.join(at("last", F.col("line").alias("last_line")), ["doc", "last"])
    ranks = [F.element_at(c, F.col("level") + 1).alias(c) for c in ("from", "upto")]
    found = stored(found.select("doc_id", "doc", "first", "first_line", "last_line", "size", *ranks), "run-ranks")
    place = F.struct("doc_id", "doc", "first", "last_line")
    firsts = found.groupBy("size", "from", "upto").agg(F.min(place).alias("kept"), F.count("doc").alias("copies"))
    later = found.join(firsts.where("copies > 1"), ["size", "from", "upto"]).where(~place.eqNullSafe(F.col("kept")))
    # Where a later copy overlaps the first one, as in a text that repeats itself, only what goes beyond it is cut.
    beyond = F.when(F.col("doc") == F.col("kept.doc"), F.greatest("first_line", F.col("kept.last_line") + 1)).otherwise(F.col("first_line"))
    return later.select("doc_id", "doc", beyond.alias("first_line"), "last_line")


def cut_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(document, removed_lines)``: each row of ``docs`` as a struct, with later copies of repeated runs cut out.

    ``n_chars`` follows the new text. Texts without such a copy stay as they are, null and empty
    ones included. A text of which nothing is left has no words: it repeats earlier documents whole.
    Repeated rows with one id and text count as one document and are cut alike.
    """
    runs = repeated_runs(docs, min_words).select("doc", F.explode(F.sequence("first_line", "last_line")).alias("line"))
    cuts = runs.groupBy("doc").agg(F.collect_set("line").alias("gone"))
    met = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("doc_id", "text").alias("doc")).join(cuts, "doc", "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda line: F.get(lines, line)), "\n")

    # The one-element array holds the split lines, so they are not split again for each line kept.
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n")), rest)[0])
    changed = met.withColumn("text", text).withColumn("removed_lines", F.coalesce(F.size("gone"), F.lit(0)))
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    return changed.select(F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars).alias("document"), "removed_lines")


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` as ``cut_runs`` leaves them, with ``removed_lines``, which replaces a column of that name."""
    own = [F.col("document")[name].alias(name) for name in docs.drop("removed_lines").columns]
    return cut_runs(docs, min_words).select(*own, "removed_lines")

"""Which licence each file is under: its own notice, or that of the nearest directory above it.

Word windows of every file are compared with licence notices, and whole licence files with full
licence texts, by the cosine of TF-IDF vectors. A notice in a licence file (LICENSE, COPYING and
the like) covers its whole directory, and a file without a notice of its own inherits from the
closest directory that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.notices import ANY_VERSION, HINTS, NAMES, SENTENCES, full_texts
from streamlake.llm.shared import stored

#: Least cosine of a window or file with a notice.
LEAST_COSINE = 0.75
_LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([-._].*)?$"
#: What a licence found in a file rests on, strongest first.
_HEADING, _TEXT, _NOTICE, _HINT = range(4)
#: Words of licence names that do not tell one licence from another.
_COMMON = ["license", "public", "general", "gnu", "creative", "commons", "software", "by", "free", "clause", "no"]
#: Ways to write a grant or a link, in lower case, that all come to "under" and the licence's name.
_MARKS = [
    (r"spdx-license-identifier\s*:", " under "),
    (r"(?m)^\W*licen[cs]e\W*[:=\n]", " under "),
    (r"creativecommons\.org/licenses/", " under cc "),
    (r"apache\.org/licenses/license-", " under apache "),
    (r"opensource\.org/licenses?/", " under "),
    (r"\([^()\d]{0,40}\)", " "),
    (r"(?<=\d)\.0(?!\.?\d)", ""),
]
#: The same for words with one space between them.
_PHRASES = [
    (r"\blicence", "license"),
    (r"\bnon commercial\b", "noncommercial"),
    (r"\bshare alike\b", "sharealike"),
    (r"\bno ?deriv\w*( works)?\b", "noderivatives"),
    (r"gplv\b", "gpl"),
    (r" as published by the free software foundation\b", ""),
    (r"\b(either )?(version|ver|v) (?=\d)", ""),
    (r"\bsubject to the (terms of the )?(?=mozilla)", "under "),
    (r"\bunder (the |a |an )?((terms|conditions|provisions)( and conditions)? of (the |a |an )?)?", "under "),
    (r"\bunder (\d\S*) of (the )?", "under $1 "),
]


def notices(spark: SparkSession) -> DataFrame:
    """Known notices as a table ``(license, notice, basis, named)``; ``named`` ones are a licence's name after "under"."""
    rows = [(name, f"under {notice}", _NOTICE, True) for name, notice in NAMES]
    rows += [(name, f"under {notice}", _HINT, True) for name, notice in ANY_VERSION]
    rows += [(name, notice, _NOTICE, False) for name, notice in SENTENCES] + [(name, notice, _HINT, False) for name, notice in HINTS]
    rows += [(name, notice, _TEXT, False) for name, notice in full_texts()]
    fields = ("license", "notice", "basis", "named")
    return spark.range(1).select(F.inline(F.array(*(F.struct(*(F.lit(v).alias(f) for f, v in zip(fields, row))) for row in rows))))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), F.lit(0))


def _plain_words(text: Column) -> Column:
    """The words of a text in order, with every way to grant a licence written alike."""
    text = F.lower(text)
    for pattern, plain in _MARKS:
        text = F.regexp_replace(text, pattern, plain)
    text = F.array_join(_words(text), " ")
    for pattern, plain in _PHRASES:
        text = F.regexp_replace(text, pattern, plain)
    return F.split(text, " ")


def own_licenses(files: DataFrame, templates: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(path, license, cosine)``: the best notice found anywhere in a file, for files with one.

    A notice is compared with the windows of its own length that start with its first word, wherever
    they stand in a line. The heading of a licence file counts as a notice. A word counts once per window
    and weighs the more the fewer files hold it. A window must have the same telling words as a
    name, such as "lesser" or a version, so that no licence is taken for its relative.
    Ties go to the notice that comes first, then to the longest.
    """
    known = stored(templates.withColumn("words", _plain_words(F.col("notice"))).withColumn("id", F.xxhash64("license", "notice")), "licence-notices")
    short = known.where(F.col("basis") != _TEXT)
    longest = short.agg(F.max(F.size("words"))).first()[0]
    firsts = [r[0] for r in short.select(F.col("words")[0]).distinct().collect()]
    telling = [r[0] for r in known.where("named").select(F.explode("words").alias("word")).distinct().where(~F.col("word").isin(_COMMON)).collect()]

    def told(words: Column) -> Column:
        return F.array_sort(F.array_intersect(words, F.array(*map(F.lit, telling))))

    is_licence = F.regexp_extract("path", r"(?s)([^/]*)$", 1).rlike(_LICENCE_FILE)
    may_have = is_licence | F.lower("text").rlike("licen[cs]|under|permission|software")
    heading = F.when(is_licence, F.concat(F.lit("under "), "text")).otherwise(F.col("text"))
    read = files.where(may_have).select("path", is_licence.alias("is_licence"), _plain_words(heading).alias("words"))
    read = stored(read.withColumn("file", F.expr("uuid()")), "licence-words")
    starts = F.transform("words", lambda word, at: F.when(word.isin(firsts), F.slice("words", at + 1, F.lit(longest))))
    near = read.select("file", "path", "is_licence", F.posexplode(F.filter(starts, lambda window: window.isNotNull())).alias("at", "near"))
    ours = short.select("id", "license", "basis", "named", F.size("words").alias("length"), F.col("words")[0].alias("first"), told(F.col("words")).alias("told"))
    met = near.join(F.broadcast(ours), F.col("near")[0] == F.col("first")).withColumn("window", F.array_distinct(F.expr("slice(near, 1, length)")))
    met = met.where(~F.col("named") | (told(F.col("window")) == F.col("told")))
    basis = F.when(F.col("is_licence") & (F.col("at") == 0) & (F.col("basis") == _NOTICE), _HEADING).otherwise(F.col("basis"))
    met = met.select("file", "path", "at", "id", "license", basis.alias("basis"), "length", "window")
    whole = read.where(F.col("is_licence") & F.array_contains("words", "license")).crossJoin(F.broadcast(known.where(F.col("basis") == _TEXT).select("id", "license", "basis")))
    whole = whole.select("file", "path", F.lit(0).alias("at"), "id", "license", "basis", F.size("words").alias("length"), F.array_distinct("words").alias("window"))
    pairs = stored(met.union(whole), "licence-windows")

    total = files.count()
    seen = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.count("word").alias("files"))
    asked = pairs.select(F.explode("window").alias("word")).union(known.select(F.explode("words"))).distinct()
    square = F.pow(F.log((F.lit(total) + 1) / (F.coalesce("files", F.lit(0)) + 1)) + 1, F.lit(2))
    weights = stored(asked.join(seen, "word", "left").select("word", square.alias("square")), "licence-weights")

    own = known.select("id", F.explode(F.array_distinct("words")).alias("word")).join(weights, "word")
    norms = own.groupBy("id").agg(F.sum("square").alias("norm"))
    keys = ["file", "path", "at", "id", "license", "basis", "length"]
    spread = pairs.select(*keys, F.explode("window").alias("word")).join(weights, "word")
    spread = spread.join(F.broadcast(own.select("id", "word", F.col("square").alias("shared"))), ["id", "word"], "left")
    sums = spread.groupBy(*keys).agg(F.sum("square").alias("size"), F.sum("shared").alias("shared")).join(F.broadcast(norms), "id")
    found = sums.withColumn("cosine", F.round(F.col("shared") / F.sqrt(F.col("size") * F.col("norm")), 9)).where(F.col("cosine") >= least)
    best = found.groupBy("path").agg(F.min(F.struct("basis", -F.col("cosine"), "at", -F.col("length"), "license", "cosine")).alias("best"))
    return best.select("path", "best.license", "best.cosine")


def _above(directory: Column) -> Column:
    """A directory and all above it, nearest first; the root is the empty string."""
    parts = F.split(directory, "/")
    return F.transform(F.sequence(F.size(parts), F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan(files: DataFrame, templates: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``(path, license, origin, licensed_by, cosine)`` for every path in ``files (path, text, ...)``.

    ``origin`` is ``notice`` for a file's own, ``inherited`` for one from ``licensed_by``, the nearest
    directory, or null where no licence is known. Null texts have no notice. Files sharing a path count as
    one; rows with a null path are left out, as nothing can be said about where they are.
    """
    placed = files.where("path is not null")
    own = stored(own_licenses(placed, templates, least), "own-licences")
    directory = F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1)
    covering = own.where(F.regexp_extract("path", r"(?s)([^/]*)$", 1).rlike(_LICENCE_FILE))
    covering = covering.groupBy(directory.alias("above")).agg(F.min(F.struct(-F.col("cosine"), "license", "cosine")).alias("best"))
    paths = placed.select("path").distinct().withColumn("directory", directory)
    asked = paths.select("directory").distinct().select("directory", F.posexplode(_above(F.col("directory"))).alias("steps", "above"))
    nearest = asked.join(covering, "above").groupBy("directory").agg(F.min(F.struct("steps", "above", "best")).alias("near"))
    found = paths.join(own, "path", "left").join(nearest, "directory", "left")
    noticed = F.col("license").isNotNull()
    return found.select(
        "path", F.coalesce("license", "near.best.license").alias("license"),
        F.when(noticed, "notice").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        F.when(~noticed, F.col("near.above")).alias("licensed_by"),
        F.coalesce("cosine", "near.best.cosine").alias("cosine"),
    )

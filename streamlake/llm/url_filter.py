"""URL filter: hand-written rules first, and a classifier for every URL that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.llm.shared import stored

#: Labelled URLs to learn from at most; which ones is decided by a hash of the URL.
MAX_LABELLED = 5_000
#: Length of the n-grams and slots they are hashed to, for host and path each.
GRAM, SLOTS = 3, 1 << 13


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def with_parts(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both are empty without ``://`` or a URL."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), letters, letters.lower())
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def match_rules(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct with ``rule`` and ``verdict``, or null."""
    if not rules:
        return F.lit(None).cast("struct<size:int,rule:string,host:string,path:string,verdict:string>")
    known = [(F.lit(len(r.host + r.path)), r.host + r.path, r.host, r.path, r.verdict) for r in rules]
    names = ("size", "rule", "host", "path", "verdict")
    table = F.array(*[F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(n) for n, v in zip(names, row, strict=True)]) for row in known])

    def fits(rule: Column) -> Column:
        own = F.endswith(F.concat(F.lit("."), F.col("host")), F.concat(F.lit("."), rule["host"]))
        return own & F.startswith(F.col("path"), rule["path"])

    return F.array_max(F.filter(table, fits))


def _letters(parts: DataFrame) -> DataFrame:
    # The marks at both ends make n-grams differ at the start, in the middle and at the end.
    return parts.withColumns({f"{c}_letters": F.split(F.concat(F.lit("^"), c, F.lit("$")), "") for c in ("host", "path")})


def fit(labelled: DataFrame) -> PipelineModel | None:
    """Learn from ``(url, verdict)`` rows, verdict being allow or block; None if there are no rows."""
    stages = []
    for part in ("host", "path"):
        stages.append(NGram(n=GRAM, inputCol=f"{part}_letters", outputCol=f"{part}_grams"))
        stages.append(HashingTF(numFeatures=SLOTS, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_flags"))
    stages.append(VectorAssembler(inputCols=["host_flags", "path_flags"], outputCol="features"))
    rows = with_parts(labelled.where("url is not null").select("url", (F.col("verdict") == "block").cast("double").alias("label")))
    rows = stored(rows, "labelled-urls")
    if rows.isEmpty():
        return None
    return Pipeline(stages=[*stages, LogisticRegression(maxIter=40, regParam=1e-3)]).fit(_letters(rows))


def judge(urls: DataFrame, rules: Sequence[Rule], model: PipelineModel | None) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` (0 to 1, the classifier's view).

    The longest fitting rule decides; otherwise the classifier does, from 0.5 on for block. Without
    a classifier, what no rule covers is allowed. Columns of those names in ``urls`` are replaced.
    """
    added = ("host", "path", "rule", "verdict", "block_score")
    row = F.struct(*[c for c in urls.columns if c not in added]).alias("row")
    found = with_parts(urls.select("url", row)).withColumn("fit", match_rules(rules))
    if model is None:
        scored = found.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_letters(found)).withColumn("block_score", vector_to_array("probability")[1])
    own = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("row.*", "host", "path", "fit.rule", F.coalesce("fit.verdict", own).alias("verdict"), "block_score")


def labelled_by_rules(urls: DataFrame, rules: Sequence[Rule], most: int = MAX_LABELLED) -> DataFrame:
    """``(url, verdict)`` for at most ``most`` different URLs that a rule covers: labels for the classifier."""
    known = with_parts(urls.select("url")).withColumn("fit", match_rules(rules)).where("fit is not null")
    return known.select("url", "fit.verdict").distinct().orderBy(F.xxhash64("url"), "url").limit(most)

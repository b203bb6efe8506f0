"""Document quality: a factorisation machine over hashed words, text structure and metadata.

The machine gives each feature a weight and a short vector, and each pair of features the
product of their vectors, so it learns which features matter together. Its pairwise sum
is half of (square of the summed vectors minus the summed squares), which makes a score
linear in the number of features.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlake.llm.shared import WORD, stored

#: Labelled documents to learn from at most; which ones is decided by a hash of their ids.
MAX_LABELLED = 20_000
#: Slots for hashed words and for structure features.
WORD_SLOTS, SHAPE_SLOTS = 1 << 12, 1 << 8
#: A document is kept from this score on.
KEEP_SCORE = 0.7

# Characters counted against the text's length: symbols, capitals, digits, line ends, sentence ends.
_CLASSES = {
    "symbols": r"[^\p{L}\p{M}\p{N}\p{IsWhite_Space}.,]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "lines": r"\n",
    "stops": r"[.!?]",
}


def _level(name: str, value: Column) -> Column:
    """A structure value as one feature: its step on a doubling scale, so ratios count and not sizes."""
    return F.concat(F.lit(f"{name}:"), F.floor(F.log2(value + F.lit(2.0**-10)) * 2))


def _features(docs: DataFrame) -> DataFrame:
    """Adds ``words`` (lower-case words) and ``shape`` (one feature per structure or metadata value)."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = docs.withColumn("words", F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    count = F.greatest(F.size("words"), F.lit(1))
    shape = [_level(name, F.regexp_count(text, F.lit(pattern)) / size) for name, pattern in _CLASSES.items()]
    shape += [
        _level("variety", F.size(F.array_distinct("words")) / count),
        _level("word size", size / count),
        _level("words", F.size("words")),
        F.coalesce(_level("declared size", F.col("n_chars") / size), F.lit("declared size: none")),
    ]
    return words.withColumn("shape", F.array(*shape))


def fit(labelled: DataFrame, seed: int = 7) -> PipelineModel | float:
    """Learn from ``(text, n_chars, quality)`` rows, where quality is 1 for good documents.

    Without both good and bad documents there is nothing to tell apart: the result is then the
    one score that all documents get, 0 if only bad ones are known and 1 otherwise.
    """
    stages = [
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_SLOTS),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
        HashingTF(inputCol="shape", outputCol="shape_flags", numFeatures=SHAPE_SLOTS, binary=True),
        VectorAssembler(inputCols=["word_shares", "shape_flags"], outputCol="features"),
    ]
    rows = _features(labelled).withColumn("label", F.col("quality").cast("double"))
    rows = stored(PipelineModel(stages).transform(rows).select("features", "label"), "quality-rows").cache()
    least, most = rows.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return 1.0 if most is None else most
    machine = FMClassifier(factorSize=4, maxIter=60, stepSize=0.05, regParam=1e-4, seed=seed).fit(rows)
    rows.unpersist()
    return PipelineModel([*stages, machine])


def score(docs: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher the likelier the document is good.

    Null and empty texts are scored by their structure and metadata alone, repeated rows each alike. A column
    named ``score`` is replaced.
    """
    if isinstance(model, float):
        return docs.withColumn("score", F.lit(model))
    found = model.transform(_features(docs.select("text", "n_chars", F.struct(*docs.drop("score").columns).alias("document"))))
    return found.select("document.*", vector_to_array("probability")[1].alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """Fit on at most ``max_labelled`` of the labelled documents outside the held-out quarter."""
    known = labels.where("quality is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)
    return fit(docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id"))

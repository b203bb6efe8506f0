"""From raw documents to token ids: filter by quality, cut shared passages and near-copies, mix, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm import bpe, line_runs, mixing, quality, simhash
from streamlake.llm.jobs import RANKS
from streamlake.llm.shared import WORD, stored
from streamlake.sources.files import scan_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones among them, accepts; repeated rows share their fate."""
    model = quality.learn(docs, scan_table(spark, f"{sf_dir}/labels.parquet"))
    rows = docs.select("text", "n_chars", F.struct("*").alias("document"))
    return quality.score(rows, model).where(F.col("score") >= quality.KEEP_SCORE).select("document.*")


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of repeated line runs go, and with them documents that hold nothing else; repeated rows are cut alike."""
    cut = line_runs.cut_runs(docs)
    return cut.where((F.col("removed_lines") == 0) | F.col("document.text").rlike(WORD)).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, repeated rows included, stays."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, which can be not at all; rows with one id are taken equally often."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded_sha256)``: every text as token ids, packed as 32-bit integers.

    The digest is that of the text which the ids decode to, to compare with the text's own.
    """
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    decoded = F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256")
    return bpe.encode(docs, ranks).select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", decoded)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_shared_passages),
    ("simhash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before it has stored."""
    docs = scan_table(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Named jobs over a folder of ``<table>.parquet`` files: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm import (
    bpe,
    embedding_copies,
    line_runs,
    mixing,
    multi_index,
    phrases,
    quality,
    simhash,
    suffix_tree,
    url_filter,
    whitening,
)
from streamlake.sources.files import scan_table, spread

#: The vocabulary that documents are encoded with, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs, quality.learn(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages of 50 words or more kept only where they occur first."""
    return line_runs.without_repeated_runs(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to."""
    ranks = bpe.load_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = bpe.encode(_table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


#: URLs to allow and to block whatever the classifier says.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; the rules also label the URLs that the classifier learns from."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.judge(pages, URL_RULES, model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, by Euclidean distance."""
    vectors = _table(spark, folder, "embeddings")
    return multi_index.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all vectors with a cosine of 0.9 or more; one vector of each group is kept."""
    linked = embedding_copies.link_copies(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four components of largest variance, scaled to unit variance.

    ``deviation`` is null where it does not fit a long.
    """
    whitened = whitening.whiten(_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return phrases.collocations(spread(_table(spark, folder, "documents").select("lang", "text")))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a suffix tree that has learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out")
    docs = spread(_table(spark, folder, "documents").select("doc_id", held_out, "text"))
    tree = suffix_tree.learn(docs.where(~F.col("held_out")))
    return suffix_tree.score(docs, tree).withColumn("train_tokens", F.lit(tree.total).cast("long"))

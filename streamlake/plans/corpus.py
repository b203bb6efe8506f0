"""Corpus statistics and word vectors over the ``text_lines`` documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.operators import corpus as cp
from streamlake.operators import vectors as vx
from streamlake.session import cut_lineage, use_utc, work_dir
from streamlake.plans.stored import stored_table
from streamlake.sources.files import spread
from streamlake.sources.tables import table, table_path

MIN_COUNT = 5
WINDOW = 5
SIGMA = 2.0
CAP = 100
STOPWORDS = 20
NOISE_WORDS = 5
NOISE_SEED = 1
SVD_RANK = 50
W2V_DIM = 100
GLOVE_DIM = 32

# DuckDB: the same words, positions, vocabulary and windows.
TOKENS_CTE = r"""
WITH lw AS (
  SELECT doc_id, line_no, line_id, regexp_extract_all(lower(nfc_normalize(value)), '\p{L}[\p{L}\p{M}]*') AS ws
  FROM text_lines),
ls AS (
  SELECT *, coalesce(sum(len(ws)) OVER (PARTITION BY doc_id ORDER BY line_no, line_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM lw),
toks AS (SELECT doc_id, CAST(start + generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM ls),
vocab AS (
  SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) - 1 AS INTEGER) AS idx
  FROM (SELECT word, count(*) AS count FROM toks GROUP BY word) WHERE count >= 5),
tv AS (SELECT t.* FROM toks t SEMI JOIN vocab v ON t.word = v.word),
pairs AS (
  SELECT a.doc_id, a.pos, b.pos - a.pos AS d, a.word, b.word AS context
  FROM tv a JOIN tv b ON a.doc_id = b.doc_id AND b.pos BETWEEN a.pos - 5 AND a.pos + 5 AND b.pos <> a.pos),
cooc AS (SELECT word, context, count(*) AS count FROM pairs GROUP BY ALL)
"""
VOCABULARY_INDEX_SQL = TOKENS_CTE + "SELECT word, count, idx FROM vocab"
TERM_DOCUMENT_COUNTS_SQL = TOKENS_CTE + "SELECT word, doc_id, count(*) AS count FROM toks GROUP BY ALL"
COOCCURRENCE_COUNTS_SQL = TOKENS_CTE + "SELECT * FROM cooc"
DAMPED_COOCCURRENCE_SQL = TOKENS_CTE + """
, stop AS (SELECT word FROM vocab WHERE idx < 20)
SELECT word, context, least(count, 100) AS weight FROM cooc
WHERE word NOT IN (SELECT word FROM stop) AND context NOT IN (SELECT word FROM stop)"""
RAMPED_COOCCURRENCE_SQL = TOKENS_CTE + "SELECT word, context, sum(exp(-(d * d) / 8.0)) AS weight FROM pairs GROUP BY ALL"
CORRELATION_WEIGHTS_SQL = TOKENS_CTE + """
, r AS (SELECT word, sum(count) AS r FROM cooc GROUP BY 1),
s AS (SELECT context, sum(count) AS s FROM cooc GROUP BY 1),
t AS (SELECT CAST(sum(count) AS DOUBLE) AS t FROM cooc),
c AS (SELECT cooc.word, cooc.context,
             (t * count - r * s) / sqrt(r * (t - r) * s * (t - s)) AS weight,
             r * (t - r) * s * (t - s) AS den
      FROM cooc JOIN r USING (word) JOIN s USING (context), t)
SELECT word, context, weight FROM c WHERE den > 0 AND weight > 0"""
SKIPGRAM_PAIRS_SQL = TOKENS_CTE + """
SELECT a.doc_id, a.pos, CAST(b.pos - a.pos AS INTEGER) AS "offset", a.word AS center, b.word AS context
FROM toks a JOIN toks b ON a.doc_id = b.doc_id AND b.pos BETWEEN a.pos - 5 AND a.pos + 5 AND b.pos <> a.pos"""


def corpus_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(doc_id, pos, word)`` of text_lines."""
    use_utc(spark)
    work_dir(spark)
    return cp.tokens(spread(table(spark, sf_dir, "text_lines")))


def _tokens_vocab(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    toks = corpus_tokens(spark, sf_dir)
    return toks, cp.vocabulary(toks, MIN_COUNT)


def vocabulary_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words seen at least five times with count and one-hot index."""
    return _tokens_vocab(spark, sf_dir)[1]


def term_document_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word-by-document counts, every word included."""
    return cp.term_document(corpus_tokens(spark, sf_dir))


def cooccurrence_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Symmetric counts of vocabulary words within five positions."""
    toks, vocab = _tokens_vocab(spark, sf_dir)
    return cp.cooccurrence(toks, vocab, WINDOW)


def damped_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts capped at 100, pairs with the 20 most frequent words removed."""
    toks, vocab = _tokens_vocab(spark, sf_dir)
    return cp.damp_frequent(cp.cooccurrence(toks, vocab, WINDOW), vocab, CAP, STOPWORDS)


def ramped_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs weighted by a Gaussian of their distance, sigma 2."""
    toks, vocab = _tokens_vocab(spark, sf_dir)
    return cp.ramped_cooccurrence(toks, vocab, WINDOW, SIGMA)


def correlation_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Positive Pearson correlations of the co-occurrence counts."""
    toks, vocab = _tokens_vocab(spark, sf_dir)
    # The counts feed the cells, both margins and the grand total: compute them once.
    return cp.correlation_weights(cut_lineage(cp.cooccurrence(toks, vocab, WINDOW)))


def skipgram_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Centre-context pairs with offsets -5..5 (not 0) within each document."""
    return cp.skipgram_pairs(corpus_tokens(spark, sf_dir), WINDOW)


def negative_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five noise words per vocabulary pair, drawn from unigram counts to the 3/4 power."""
    toks, vocab = _tokens_vocab(spark, sf_dir)
    pairs = cp.skipgram_pairs(cp.in_vocabulary(toks, vocab), WINDOW)
    return cp.negative_samples(pairs, vocab, NOISE_WORDS, NOISE_SEED)


def svd_word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank-50 SVD word vectors of the co-occurrence matrix."""
    toks, vocab = _tokens_vocab(spark, sf_dir)
    vocab = cut_lineage(vocab)
    return vx.svd_vectors(cp.cooccurrence(toks, vocab, WINDOW), vocab, SVD_RANK)


def word2vec_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Skip-gram vectors of 100 dimensions, window 5, min count 5."""
    return vx.word2vec_vectors(cp.sentences(corpus_tokens(spark, sf_dir)), W2V_DIM, WINDOW, MIN_COUNT)


def _glove(spark: SparkSession, sf_dir: str) -> DataFrame:
    """GloVe vectors of the corpus, stored and reused while text_lines is unchanged."""

    def build() -> DataFrame:
        toks, vocab = _tokens_vocab(spark, sf_dir)
        words, ctx = vx.glove_vectors(cp.cooccurrence(toks, vocab, WINDOW), dim=GLOVE_DIM)
        return words.select("word", "vector", "bias").join(
            ctx.select("word", F.col("vector").alias("context_vector"), F.col("bias").alias("context_bias")), "word"
        )

    return stored_table(spark, "glove_vectors", [table_path(sf_dir, "text_lines")], {"dim": GLOVE_DIM, "window": WINDOW}, build)


def glove_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """GloVe word and context vectors (weighted least squares on log counts), one row per word."""
    return _glove(spark, sf_dir)


def combined_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each word's GloVe input and output vectors added, and concatenated."""
    fitted = _glove(spark, sf_dir)
    words = fitted.select("word", "vector")
    ctx = fitted.select("word", F.col("context_vector").alias("vector"))
    added = vx.combine_vectors(words, ctx, "add").withColumnRenamed("vector", "sum_vector")
    joined = vx.combine_vectors(words, ctx, "concat").withColumnRenamed("vector", "concat_vector")
    return added.join(joined, "word")

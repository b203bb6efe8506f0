import collections
import math

import numpy as np
from pyspark.sql import functions as F

from streamlake.operators import corpus as cp

LINE_SCHEMA = "line_id long, doc_id long, line_no int, value string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_tokens_normalise_and_number_across_lines(spark):
    composed, decomposed = "caf\u00e9", "cafe\u0301"
    lines = _lines(spark, [(2, 1, 1, f"Hello, {decomposed}!"), (1, 1, 0, f"{composed.upper()} hello"), (3, 2, 0, "x1y")])
    toks = [(r.doc_id, r.pos, r.word) for r in cp.tokens(lines).orderBy("doc_id", "pos").collect()]
    assert toks == [(1, 0, composed), (1, 1, "hello"), (1, 2, "hello"), (1, 3, composed), (2, 0, "x"), (2, 1, "y")]


def test_cooccurrence_example(spark):
    lines = _lines(spark, [(1, 1, 0, "i like dog"), (2, 2, 0, "i like cat")])
    toks = cp.tokens(lines)
    vocab = cp.vocabulary(toks, 1)
    got = {(r.word, r.context): r["count"] for r in cp.cooccurrence(toks, vocab, 1).collect()}
    assert got == {("i", "like"): 2, ("like", "i"): 2, ("like", "dog"): 1, ("dog", "like"): 1, ("like", "cat"): 1, ("cat", "like"): 1}


def test_vocabulary_index_has_no_gaps(spark):
    words = " ".join(f"w{i % 37}" for i in range(2000)).replace("0", "o").replace("1", "l")
    lines = _lines(spark, [(1, 1, 0, words.replace("w", "z"))])
    vocab = cp.vocabulary(cp.tokens(lines), 1).collect()
    assert sorted(r.idx for r in vocab) == list(range(len(vocab)))
    ranked = sorted(vocab, key=lambda r: r.idx)
    assert all((a["count"], b.word) >= (b["count"], a.word) for a, b in zip(ranked, ranked[1:]))


def test_skipgram_pairs_count_and_symmetry(spark):
    lines = _lines(spark, [(1, 1, 0, " ".join(f"w{chr(97 + i % 26)}" for i in range(30)))])
    pairs = cp.skipgram_pairs(cp.tokens(lines), 5)
    n = 30
    expected = sum(min(5, p) + min(5, n - 1 - p) for p in range(n))
    assert pairs.count() == expected
    assert pairs.where(F.abs("offset") > 5).count() == 0


def test_negative_samples_follow_unigram_power(spark):
    text = " ".join(["aa"] * 400 + ["bb"] * 100 + ["cc"] * 25)
    toks = cp.tokens(_lines(spark, [(1, 1, 0, text)]))
    vocab = cp.vocabulary(toks, 1)
    pairs = cp.skipgram_pairs(toks, 5)
    noise = cp.negative_samples(pairs, vocab, 5, seed=3)
    assert noise.count() == 5 * pairs.count()
    drawn = collections.Counter(r.noise for r in noise.collect())
    weights = {"aa": 400 ** 0.75, "bb": 100 ** 0.75, "cc": 25 ** 0.75}
    total = sum(weights.values())
    for word, w in weights.items():
        expected = noise.count() * w / total
        assert abs(drawn[word] - expected) <= 5 * math.sqrt(expected)


def test_correlation_is_symmetric_and_positive(spark):
    lines = _lines(spark, [(i, i % 3, 0, "ab cd ef ab gh cd ab ef") for i in range(6)])
    toks = cp.tokens(lines)
    corr = cp.correlation_weights(cp.cooccurrence(toks, cp.vocabulary(toks, 1), 2)).collect()
    table = {(r.word, r.context): r.weight for r in corr}
    assert all(0 < w <= 1 for w in table.values())
    assert all(math.isclose(w, table[(b, a)]) for (a, b), w in table.items())


def test_words_and_their_pairs_are_never_broadcast(spark, scratch):
    lines = spark.createDataFrame([(1, 0, 1, "pen and ink and pen")], "doc_id long, line_no int, line_id long, value string")
    lines.write.parquet(f"{scratch}/lines")  # Spark knows the size of files.
    pairs = cp.window_pairs(cp.tokens(spark.read.parquet(f"{scratch}/lines")), 5)
    assert "Broadcast" not in pairs._jdf.queryExecution().sparkPlan().toString()
    assert pairs.count() == 20


def test_noise_words_are_drawn_without_python_workers(spark):
    toks = cp.tokens(_lines(spark, [(1, 1, 0, "pen ink pen ink pen")]))
    vocab = cp.vocabulary(toks, 1)
    drawn = cp.negative_samples(cp.skipgram_pairs(cp.in_vocabulary(toks, vocab), 2), vocab, 5)
    assert "Python" not in drawn._jdf.queryExecution().toString()
    assert drawn.count() == 5 * 14

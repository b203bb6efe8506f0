"""Collocations, whitening and text likelihoods against plain Python on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlake.llm import double_array, phrases, suffix_tree, whitening

WORDS = ["new", "york", "city", "the", "of", "Ärger", "to", "be", "x" * 40, "a"]


def made_up_texts():
    """Random words with odd blanks and marks, plus texts that hold nothing or only marks."""
    rng = random.Random(3)
    texts = []
    for n in range(240):
        words = rng.choices(WORDS, weights=[9, 9, 5, 9, 8, 3, 4, 4, 2, 6], k=rng.randrange(1, 40))
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " ; "]) for w in words)
        texts.append((n, "en" if n % 3 else None, text.upper() if n % 7 == 0 else text))
    texts += [(300, "en", None), (301, "en", ""), (302, None, " \t "), (303, "fr", "..;"), (304, "", "new york " * 300)]
    return texts + texts[:20]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_trie_holds_its_keys_and_no_others():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choices(b"abc \xff", k=rng.randrange(1, 9))) for _ in range(2000)}, key=hash)
    others = {bytes(rng.choices(b"abcd ", k=rng.randrange(1, 9))) for _ in range(2000)} - set(keys)
    rows = np.array([list(key.ljust(8, b"\0")) for key in keys], np.uint8)
    trie = double_array.build(rows, np.array(list(map(len, keys))))

    def found(key):
        state = np.zeros(1, np.int64)
        for value in key:
            state = trie.step(state, np.array([value]))
            if state[0] < 0:
                return -1
        return trie.key[state[0]]

    assert [found(key) for key in keys] == list(range(len(keys)))
    assert {found(key) for key in others} == {-1}


@pytest.mark.parametrize("trie_phrases", [phrases.TRIE_PHRASES, 20])
def test_phrase_counts_equal_those_of_plain_python(spark, trie_phrases):
    rows = made_up_texts()
    want = defaultdict(Counter)
    for _, lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                want[lang or ("" if lang == "" else "und")].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    counts, totals = phrases.phrase_counts(docs, trie_phrases=trie_phrases)
    assert {tuple(r) for r in counts.collect()} == {(lang, p, n) for lang, own in want.items() for p, n in own.items() if n >= 10}
    assert dict(totals.collect()) == {
        lang: sum(n for p, n in want[lang].items() if " " not in p) for lang in ("en", "und", "", "fr")
    }


def test_more_phrases_than_the_trie_holds_take_no_further_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(phrases, "_trie_counts", lambda *given: passes.append(given))
    docs = spark.createDataFrame([("en", "a b c")] * 10, "lang string, text string")
    counts, _ = phrases.phrase_counts(docs, trie_phrases=2)
    assert not passes and {(r.phrase, r.times) for r in counts.collect()} == {(p, 10) for p in ("a", "b", "c", "a b", "b c", "a b c")}


def test_phrases_inside_longer_ones_leave_and_the_lowest_cut_counts(spark):
    rows = [("en", "new york city. new york city, old")] * 10 + [("en", "new york; city")] * 5 + [("en", None)]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert [tuple(r) for r in got] == [("en", 1, "new york city", 20, 25, 25, 85, 640_000)]
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_whitening_equals_an_eigenvalue_solver(spark):
    rng = np.random.default_rng(5)
    found = rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + [5, 0, 0, -9, 0, 0]
    rows = [(i, v) for i, v in enumerate(found.tolist())] + [(1000, found[0].tolist()), (None, [0.0] * 6)]
    rows += [(2000 + i, v) for i, v in enumerate([None, [], [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("own"))
    got = whitening.whiten(vectors).toPandas()

    steps = np.floor(256 * np.vstack([found, np.zeros(6)])).astype(int)
    n, sums = len(steps), steps.sum(0)
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(got) == 4 * 302 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for component in range(1, 5):
        own = got[got["component"] == component].set_index("vec_id")
        want = (steps - sums / n) @ directions[:, -component] / math.sqrt(values[-component])
        assert np.allclose(np.abs(own["whitened"].loc[range(300)]), np.abs(want[:300]), atol=1e-9)
        assert own["whitened"].loc[0] == own["whitened"].loc[1000]
        assert math.isclose(own["explained"].iloc[0], values[-component] / values.sum(), rel_tol=1e-9)
    assert {r.vec_id: int(r.deviation) for r in got.itertuples()}[7] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[7], sums))


def test_whitening_of_other_lengths_and_of_too_few_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 1.0, 1.0]), (4, [1.0, 1.0, 1.0]), (5, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = whitening.whiten(vectors).collect()
    assert sorted((r.vec_id, r.component, r.n, int(r.deviation), round(abs(r.whitened), 9)) for r in got) == [(1, 1, 2, 65536, 1.0), (2, 1, 2, 65536, 1.0)]
    assert whitening.whiten(vectors.limit(0)).isEmpty()


def test_deviations_beyond_64_bits_stay_exact(spark):
    rows = [(i, [2.0**30 * i, 1.0]) for i in range(5)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    steps = [(256 * 2**30 * i, 256) for i in range(5)]
    sums = [sum(x) for x in zip(*steps)]
    assert {r.vec_id: int(r.deviation) for r in got} == {i: sum((5 * a - s) ** 2 for a, s in zip(x, sums)) for i, x in enumerate(steps)}


def test_token_counts_and_base_scores_equal_those_of_plain_python(spark):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, lang string, text string").withColumn("score", F.lit("own"))
    tree = suffix_tree.learn(docs.where("doc_id % 7 != 2"), share=0.02)
    words = {i: [*lower(text).split(), None] for i, _, text in made_up_texts()}
    counts = Counter(w for i, _, _ in made_up_texts() if i % 7 != 2 for w in words[i])
    assert (tree.total, tree.kinds) == (sum(counts.values()), len(counts))
    got = suffix_tree.score(docs, tree).collect()
    assert len(got) == len(made_up_texts())
    for row in got:
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (tree.total + tree.kinds + 1)) for w in own), rel_tol=1e-9)


def test_contexts_make_held_out_texts_likelier_and_probabilities_add_up(spark):
    rng = random.Random(2)
    after = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def text():
        words = [rng.choice("abcdefgh")]
        while len(words) < 30:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    tree = suffix_tree.learn(docs.where("doc_id < 250"))
    held_out = suffix_tree.score(docs.where("doc_id >= 250"), tree).collect()
    # One of two words follows, which takes log10(2) = 0.3 for each but the first word and the end.
    assert sum(r.score for r in held_out) > 50 * (30 * math.log10(0.5) - 4) > sum(r.base_score for r in held_out)

    words, pairs, _ = tree.levels
    dealt = np.bincount(pairs.keys // len(words.keys), pairs.gain, len(words.keys)) + words.rest
    assert (words.rest < 1).sum() == 8 and np.allclose(dealt, 1)


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    tree = suffix_tree.learn(docs.limit(0))
    assert sorted(r.n_tokens for r in suffix_tree.score(docs, tree).collect() if r.score == r.base_score == r.n_known == 0) == [1, 3]
    assert suffix_tree.score(docs.limit(0), tree).isEmpty()

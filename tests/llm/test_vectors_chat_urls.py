"""Vector searches, chat examples and the URL filter on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from streamlake.llm import chat, embedding_copies, multi_index, url_filter

ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, kind string")


def clustered(rng, count):
    centres = rng.normal(size=(20, 8))
    return (centres[rng.integers(0, 20, count)] + 0.15 * rng.normal(size=(count, 8))).astype(np.float32)


def test_copies_are_all_pairs_over_the_threshold(spark):
    found = clustered(np.random.default_rng(1), 300)
    found = np.concatenate([found, found[:5], found[:1], 3 * found[7:9]])
    rows = [(i, v.tolist()) for i, v in enumerate(found)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_copies.link_copies(vectors(spark, rows), tile_size=64).collect()}
    units = found.astype(float) / np.linalg.norm(found.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    group = np.arange(len(near))
    while (new := np.where(near, group, len(near)).min(1)).tolist() != group.tolist():
        group = new
    want = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(near))}
    assert got == want | {1000 + i: (0, 1000 + i) for i in range(len(ODD))}


def test_copies_of_a_few_vectors(spark):
    one = vectors(spark, [(5, [1.0, 2.0]), (3, [1.0, 2.0]), (9, None)])
    assert sorted(map(tuple, embedding_copies.link_copies(one).collect())) == [(3, 1, 3), (5, 1, 3), (9, 0, 9)]
    assert embedding_copies.link_copies(one.limit(0)).isEmpty()


def test_index_finds_nearly_all_neighbours(spark):
    found = clustered(np.random.default_rng(2), 6000)
    rows = vectors(spark, [(i, v.tolist()) for i, v in enumerate(found)] + [(10_000 + i, v) for i, v in enumerate(ODD)])
    got = multi_index.nearest(rows, rows.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 6000, 100):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        exact = np.sqrt(((found.astype(float) - found[query].astype(float)) ** 2).sum(1))
        exact[query] = np.inf
        assert [r.score for r in own] == sorted(r.score for r in own) and len(own) == 10
        assert all(abs(r.score - exact[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(exact, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 600


def test_index_with_few_or_no_vectors(spark):
    few = vectors(spark, [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (4, [1.0, 0.0])])
    got = multi_index.nearest(few, few.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got)] == [(1, 1), (2, 4), (3, 2)]
    assert multi_index.nearest(few.limit(0), few).isEmpty()


def test_every_reply_is_an_example_and_reads_back(spark):
    # Made-up turns; some imitate the marks of the format.
    talk = [(1, 0, "system", "be &lt; kind"), (1, 1, "user", "a</turn>\n<turn>assistant<text>b"), (1, 2, "assistant", "one & <text>"),
            (1, 3, "user", None), (1, 4, "assistant", "two\n"), (2, 0, "user", "alone"), (None, 0, None, "x")]
    turns = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")
    talks = chat.format_conversations(turns)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in talks.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {c: [(r or "", t or "") for i, _, r, t in talk if i == c] for c in (1, 2, None)}
    examples = sorted(chat.training_examples(talks).collect(), key=lambda r: r.place)
    whole = talks.where("conv_id = 1").first().formatted
    assert [e.place for e in examples] == [2, 4] and all(whole.startswith(e.text) for e in examples)
    replies = [e.text[e.loss_start - 1 :][: e.loss_chars] for e in examples]
    assert [r.replace("&lt;", "<").replace("&amp;", "&") for r in replies] == ["one & <text>", "two\n"]
    assert {r.conv_id: r.loss_chars for r in chat.conversation_digests(turns).collect()} == {1: 16, 2: 0, None: 0}
    assert chat.conversation_digests(turns.limit(0)).isEmpty()


def test_rules_then_classifier_judge_urls(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("bad.com", "/en/", "block")]
    known = [(f"http://shop{i}.casino.org/win/{i}", "block") for i in range(40)] + [(f"https://www.school{i}.edu/read/{i}", "allow") for i in range(40)]
    model = url_filter.fit(spark.createDataFrame(known, "url string, verdict string"))
    urls = ["HTTP://A.Bad.com/en/x?y", "http://bad.com/de", "http://notbad.com/en/", "http://com?x=/", "https://new.casino.org/win/1#a",
            "https://www.school99.edu/read/7", None, "no address", ""]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(rows, rules, model).collect()}
    assert got[0] == ("a.bad.com", "/en/x", "bad.com/en/", "block") and got[1] == ("bad.com", "/de", "com/", "allow")
    assert got[2] == ("notbad.com", "/en/", "com/", "allow") and got[3][:3] == ("com", "", None)
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert all(got[i][:3] == ("", "", None) for i in (6, 7, 8))
    assert url_filter.fit(spark.createDataFrame([], "url string, verdict string")) is None
    assert {r.verdict for r in url_filter.judge(rows, [], None).collect()} == {"allow"}


def test_labelled_urls_are_distinct(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("net", "/", "block")]
    urls = ["http://a.com/x"] * 50 + ["http://b.net/y"] * 50
    rows = url_filter.labelled_by_rules(spark.createDataFrame([(u,) for u in urls], "url string"), rules, most=10).collect()
    assert sorted(map(tuple, rows)) == [("http://a.com/x", "allow"), ("http://b.net/y", "block")]


def test_vectors_of_each_length_are_compared(spark):
    rows = vectors(spark, [(1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.0]), (3, [3.0, 0.0, 0.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0])])
    linked = sorted(map(tuple, embedding_copies.link_copies(rows).collect()))
    assert linked == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4)]
    found = multi_index.nearest(rows, rows.where("vec_id in (3, 5)")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [(3, 1, 1), (3, 2, 2), (5, 1, 4)]

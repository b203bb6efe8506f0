"""Tables whose own columns bear names that the operators use inside, and ids that repeat or are missing."""

from pyspark.sql import functions as F

import corpus_pipeline
from streamlake.llm import embedding_copies, line_runs, mixing, multi_index, quality, simhash

CLASHES = ["gone", "doc", "cut_doc", "removed_lines", "taken_id", "taken_copies", "col", "marked_row", "kept", "score", "document", "words", "features"]


def odd_documents(spark, texts):
    rows = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    return rows.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in CLASHES})


def test_columns_with_clashing_names_keep_their_values(spark, monkeypatch):
    # Made-up texts; the second repeats the first.
    texts = ["\n".join(f"line {i} of a text with some words" for i in range(12))] * 2 + ["another text", None, ""]
    docs = odd_documents(spark, texts)
    monkeypatch.setattr(quality, "learn", lambda docs, labels: quality.fit(labelled))
    labelled = spark.createDataFrame([("good words here", 15, 1), ("$$ ## !!", 8, 0)] * 5, "text string, n_chars long, quality int")
    monkeypatch.setattr(quality, "KEEP_SCORE", 0.0)
    monkeypatch.setattr(corpus_pipeline, "scan_table", lambda *_: None)
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.cut_shared_passages, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        rows = got.collect()
        assert rows and all(row[name] == f"{name} of {row.doc_id}" for row in rows for name in CLASHES), stage.__name__
    assert line_runs.without_repeated_runs(docs).columns.count("removed_lines") == 1
    assert quality.score(docs, 1.0).columns.count("score") == 1
    assert quality.score(docs, quality.fit(labelled)).columns.count("score") == 1


def test_a_text_that_repeats_itself_keeps_its_first_run(spark):
    # Made-up lines of ten words each, in turn: the first five hold 50 words.
    lines = [f"{name} two three four five six seven eight nine ten" for name in ("odd", "even")] * 30
    docs = odd_documents(spark, ["\n".join(lines), "own words"])
    got = {row.doc_id: row for row in line_runs.without_repeated_runs(docs).collect()}
    assert got[0].text == "\n".join(lines[:5]) and got[0].removed_lines == 55
    assert got[1].removed_lines == 0


def test_vectors_with_repeated_or_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (None, [0.01, 1.0]), (None, [-1.0, -1.0]), (None, None), (7, [0.02, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, embedding_copies.link_copies(vectors).collect()), key=str)
    want = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (7, 2, 1), (None, 2, 1), (None, 0, None), (None, 0, None)]
    assert got == sorted(want, key=str)
    near = multi_index.nearest(vectors, vectors.where("vec_id = 2 OR vec_id IS NULL")).collect()
    assert [(row.query_id, row.vec_id) for row in sorted(near)] == [(2, 1), (2, 7), (2, 1)]


def test_near_copies_of_a_table_with_clashing_names(spark):
    docs = odd_documents(spark, ["one two three four", "one two three four", "five six seven"])
    assert sorted(row.doc_id for row in simhash.keep_one_of_each(docs).collect()) == [0, 2]
    assert mixing.mixed_documents(docs.limit(0)).columns == docs.columns

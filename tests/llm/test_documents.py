"""Operators on documents, against brute force over small made-up texts."""

import hashlib
import os
import re
import weakref

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from streamlake.llm import bpe, licenses, line_runs, mixing, quality, simhash
from streamlake.llm.notices import full_texts
from streamlake.llm.shared import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print long, component string"
LOREM = "the quick brown fox jumps over a lazy dog while seven wizards box with jugs of quartz and ink".split()


def documents(spark, texts, source="s"):
    """Made-up documents, with columns whose names the operators also use inside."""
    rows = [(i, t, None, source, None if t is None else len(t), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words=120):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(LOREM)}{rng.integers(30)}" for _ in range(words))


def fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_connected_components_follow_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_fingerprints_are_votes_of_shingle_hashes(spark):
    texts = [None, "", " \t\n", "Word", "two words", "Über ÄB the A a", prose(1), "a b c " * 400, "\x0b\x1c x"]
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{fingerprint(t, 3):016x}" for i, t in enumerate(texts)}
    assert {r.component_id for r in got if r.doc_id < 3} == {0}


@pytest.mark.parametrize("crowd", [6, 4096])
def test_links_reach_what_all_pairs_would(spark, crowd):
    rng = np.random.default_rng(3)
    prints = {0, 2**64 - 1}
    for centre in rng.integers(0, 2**63, 12).tolist():
        for _ in range(25):
            prints.add(centre ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))}))
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for i, one in enumerate(prints):
        for two in prints[i + 1 :]:
            if (one ^ two).bit_count() <= 3:
                root[find(one)] = find(two)
    signed = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    found = dict(map(tuple, connected_components(simhash.link_fingerprints(signed, crowd=crowd)).collect()))
    groups = {}
    for p in prints:
        groups.setdefault(found.get(s := p - (p >> 63 << 64), s), set()).add(find(p))
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len({find(p) for p in prints})


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1), prose(2), prose(1), None, "", prose(1).upper()]
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3] and kept.columns[0:2] == ["doc_id", "text"]


def test_one_row_of_each_group_stays_when_ids_repeat_or_lack(spark):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(3)), (3, prose(3)), (None, prose(4)), (None, prose(4).upper()), (None, prose(1))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(1, prose(1)), (2, prose(2)), (3, prose(3)), (0, prose(4))])


def test_later_copies_of_long_runs_go(spark):
    shared = [f"{prose(s, 20)}" for s in range(4)]
    texts = [
        "\n".join(["own one", *shared, "end one"]),
        "\n".join(["own two", *shared[:3], "", "end two"]),  # 60 shared words
        "\n".join(["own three", *shared[:2], "end three"]),  # 40 shared words are too few
        "\n".join([shared[1], "", shared[2], shared[3]]),  # blank lines do not break a run
        None, "", "\n".join(shared + shared),
    ]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_runs.without_repeated_runs(documents(spark, texts)).collect()}
    assert got[0] == (texts[0], 0) and got[2] == (texts[2], 0) and got[4] == (None, 0) and got[5] == ("", 0)
    assert got[1] == ("own two\n\nend two", 3)
    assert got[3] == ("", 4) and got[6] == ("", 8)


def test_short_runs_are_found_at_every_offset(spark):
    lines = [f"w{i}" for i in range(90)]
    texts = ["\n".join(lines), "\n".join(["x", *lines[10:75], "y"]), "\n".join(["z", *lines[5:54]])]
    got = {r.doc_id: r.removed_lines for r in line_runs.without_repeated_runs(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 65, 2: 0}


def test_mix_fills_sources_to_their_weights(spark):
    docs = documents(spark, [prose(i, 5 + i % 40) for i in range(400)], "b")
    small = documents(spark, [prose(i, 10) for i in range(6)], None).withColumn("doc_id", F.col("doc_id") + 1000)
    empty = documents(spark, [None, ""], "a").withColumn("doc_id", F.col("doc_id") + 2000)
    rows = mixing.mix(docs.union(small).union(empty)).collect()
    total, own = sum(r.size for r in rows), {r.source_size: r.target for r in rows}
    assert own == {0: 0.0, 60: 180.0, total - 60: pytest.approx(total - 180)}
    assert sum(r.size * r.copies for r in rows) == pytest.approx(total, abs=5)
    assert max(r.copies for r in rows if r.size) == 3
    mixed = mixing.mixed_documents(docs.union(small))
    assert mixed.columns == docs.columns and mixed.where("source is null").count() == 18


def test_quality_is_learned_from_structure_and_words(spark):
    good = [prose(i, 60) for i in range(150)]
    bad = [" ".join(w + "%%%" for w in prose(i, 60).split()) for i in range(150, 250)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality")).where("doc_id < 250")
    scored = quality.score(docs, quality.learn(docs, labels)).withColumn("held_out", quality.held_out(F.col("doc_id")))
    rows = scored.collect()
    assert all((r.score >= 0.7) == (r.doc_id < 150) for r in rows if r.held_out and r.doc_id < 250)
    assert len(rows) == 252 and all(0 <= r.score <= 1 for r in rows)
    assert quality.learn(docs, labels.where("quality = 0")) == 0.0 and quality.learn(docs, labels.limit(0)) == 1.0


def test_distinct_pieces_are_gathered_one_text_at_a_time():
    class Pieces(list):
        """A list that weak references can watch."""

    watched, most = [], 0

    def texts():
        nonlocal most
        for n in range(5):
            own = Pieces(["same", f" other{n}"])
            watched.append(weakref.ref(own))
            most = max(most, sum(ref() is not None for ref in watched))
            yield own

    assert bpe._distinct(texts()) == {"same", *(f" other{n}" for n in range(5))}
    assert most <= 2


def test_bpe_equals_the_library_and_decodes_back(spark):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "   ", "it's 12  o'clock\n\n now", "naïve Ünï—çode 你好 🙂", "mark\x1f inside \x1f", "x" * 3000, "a  b c", prose(1), prose(1)]
    encoded = bpe.encode(documents(spark, texts), ranks, block_chars=500)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.text).decode()) for r in encoded.withColumn("text", bpe.decode(F.col("ids"), ranks)).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts)}


def test_pipeline_ids_decode_to_its_texts(spark):
    texts = ["plain words", "Über 日本 \n x"]
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode(spark, documents(spark, texts), "").collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Terms\nReleased under the MIT License."), ("a/b/x.txt", "nothing here"), ("a/b/c/COPYING.txt", "licensed under CC BY-NC 4.0"),
        ("a/b/c/d/y.txt", None), ("a/own.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"), ("z/w.txt", "the license of this"), (None, "x"), ("top.txt", ""),
    ]
    got = {r.path: (r.license, r.origin, r.licensed_by) for r in licenses.scan(spark.createDataFrame(files, "path string, text string"), licenses.notices(spark)).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "notice", None), "a/b/x.txt": ("MIT", "inherited", "a"), "a/b/c/COPYING.txt": ("CC-BY-NC-4.0", "notice", None),
        "a/b/c/d/y.txt": ("CC-BY-NC-4.0", "inherited", "a/b/c"), "a/own.txt": ("Apache-2.0", "notice", None), "z/w.txt": (None, None, None), "top.txt": (None, None, None),
    }


def licences_of(spark, texts):
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, text string")
    got = {r.path: r.license for r in licenses.scan(files, licenses.notices(spark)).collect()}
    return [got[str(i)] for i in range(len(texts))]


def test_licences_are_told_from_their_relatives(spark):
    told = {
        "This library is under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0",
        "distributed under the terms of version 3 of the GNU Affero General Public License": "AGPL-3.0",
        "under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License": "GPL-3.0",
        "Licensed under Creative Commons Attribution 4.0": "CC-BY-4.0",
        "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": "CC-BY-NC-SA-3.0",
        "https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA-4.0",
        "Licensed under the MIT License.": "MIT", "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "Released under the 3-Clause BSD License": "BSD-3-Clause",
        "## License\n\nISC": "ISC", "Unlike the MIT License, ours is short.": None, "Released under the GPL": "GPL-1.0-or-later",
    }
    assert dict(zip(told, licences_of(spark, list(told)))) == told


def test_notices_are_found_inside_lines_and_in_whole_licence_files(spark):
    # The copyright holder is made up for this test.
    permission = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    assert licences_of(spark, ["Copyright 2020 Jane Doe. Licensed under the Apache License, Version 2.0.", f"{permission}, including the rights to use, copy and sell."]) == ["Apache-2.0", "MIT"]
    texts = dict(full_texts())
    files = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [(f"{name}/cut/COPYING", text[len(text) // 20 :]) for name, text in texts.items()]
    got = {r.path: r.license for r in licenses.scan(spark.createDataFrame(files, "path string, text string"), licenses.notices(spark)).collect()}
    assert got == {path: path.split("/")[0] for path, _ in files}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [""]).limit(0)
    assert simhash.near_duplicates(none).isEmpty() and line_runs.without_repeated_runs(none).isEmpty()
    assert mixing.mixed_documents(none).isEmpty() and quality.score(none, 1.0).isEmpty()
    assert bpe.encode(none, {bytes([b]): b for b in range(256)}).isEmpty()
    assert licenses.scan(none.select(F.lit("p").alias("path"), "text"), licenses.notices(spark)).isEmpty()

import numpy as np
from streamlake.operators.joins import bounded_broadcast


def _brute_top(vecs, k):
    ids = sorted(vecs)
    out = {}
    for a in ids:
        va = np.asarray(vecs[a]) / np.linalg.norm(vecs[a])
        scored = []
        for b in ids:
            if b == a:
                continue
            vb = np.asarray(vecs[b]) / np.linalg.norm(vecs[b])
            scored.append((-float(va @ vb), b))
        out[a] = [b for _, b in sorted(scored)[:k]]
    return out


def made_up_documents(spark):
    """Random words, of which three have no vector: tokens, vectors, and the vectors at -2..2 of every token."""
    rng = np.random.default_rng(4)
    words = [[f"w{n}" for n in rng.integers(0, 12, size=size)] for size in (150, 1, 40)]
    vecs = {f"w{n}": rng.integers(-9, 9, size=3).astype(float) for n in range(9)}
    toks = spark.createDataFrame([(d, p, w) for d, own in enumerate(words) for p, w in enumerate(own)], "doc_id long, pos int, word string")
    vectors = spark.createDataFrame([(w, v.tolist()) for w, v in vecs.items()], "word string, vector array<double>")
    near = {(d, p, w): [vecs.get(own[q]) if 0 <= q < len(own) else None for q in range(p - 2, p + 3)] for d, own in enumerate(words) for p, w in enumerate(own)}
    return toks, vectors, near


def test_broadcast_only_below_both_bounds(spark):
    rows = spark.createDataFrame([("a", [1.0] * 50, [("x", 1)])] * 4, "word string, vector array<double>, more array<struct<k: string, n: int>>")

    def hinted(**bounds):
        return "broadcast" in bounded_broadcast(rows, **bounds)._jdf.queryExecution().logical().toString()

    assert hinted() and not hinted(max_rows=3) and not hinted(max_bytes=1000)

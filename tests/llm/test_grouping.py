"""Fingerprints, spelling variants and centroid clusters against brute force, on small rows made up for the tests."""

import hashlib
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordinal_forest.llm import centroids, lexicon_fingerprints, repeats, spelling

TEXTS = "doc_id long, text string, term string, known boolean, side string, other string"


def prints_of(spark, texts, **band):
    rows = spark.createDataFrame([(i, t, "x", None, "y", texts[i - 1]) for i, t in enumerate(texts)], TEXTS)
    lexicon = lexicon_fingerprints.fit_lexicon(rows, **band)
    found = lexicon_fingerprints.fingerprint_texts(rows, lexicon, ["text", "other"], ["doc_id"])
    like = lexicon_fingerprints.likeness("text_fingerprint", "other_fingerprint")
    return {r.doc_id: r for r in found.withColumn("like", like).collect()}


def test_fingerprints_follow_the_telling_words(spark):
    rng = np.random.default_rng(2)
    pages = [" ".join(f"w{i}" for i in rng.integers(0, 1500, 150)) for _ in range(40)]
    near = pages[0].split()
    near[70:80] = pages[1].split()[:10]
    texts = [pages[0], " ".join(near), pages[0].upper() + "!", *pages[1:], None, "", "?!", "!!", "one", pages[5] + " " * 5000]
    found = prints_of(spark, texts, most_idf=5.0)
    prints = {i: r.text_fingerprint for i, r in found.items()}
    assert len(found) == len(texts) and {len(p) for p in prints.values()} == {240}
    assert prints[0] == prints[2] and prints[len(texts) - 1] == prints[7], "case, punctuation and spaces do not count"
    assert set(prints[42]) == set(prints[43]) == {"0"} and prints[44] != prints[45] != prints[46]
    assert 0.4 < found[1].like < 0.99 and np.mean([found[i].like for i in range(4, 40)]) < 0.15
    assert found[43].like == 1.0, "empty texts are equal, null ones count as empty"


def test_words_outside_the_band_leave_the_fingerprint_alone(spark):
    rng = np.random.default_rng(7)
    pages = ["common " + " ".join(f"w{i}" for i in rng.integers(0, 200, 30)) for _ in range(60)]
    texts = [*pages, pages[0].replace("common", "unique")]
    prints = {i: r.text_fingerprint for i, r in prints_of(spark, texts, most_idf=3.5).items()}
    assert prints[0] == prints[60]
    assert len(set(prints.values())) == 60
    assert prints_of(spark, []) == {}


def slips(word, letters):
    cut = {word[:i] + word[i + 1:] for i in range(len(word))}
    return cut | {word[:i] + c + word[i + k:] for k in (0, 1) for i in range(len(word) + 1 - k) for c in letters} - {word}


def test_variants_match_brute_force(spark):
    rng = np.random.default_rng(4)
    words = {"".join(w) for w in product("abé", repeat=4)} | {"a", "ab", "", "stone", "stones", "stonez", "tsone", "zebra", "x" * 3000, "x" * 3001}
    counts = {w: int(2 ** rng.integers(0, 9)) for w in sorted(words)}
    form = {}
    for w in counts:
        near = [v for v in slips(w, "abész" + "x" * (len(w) > 9)) if v in counts]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = (best if best is not None and counts[best] >= 2 * counts[w] else None, len(near))

    def root(w):
        while form[w][0] is not None:
            w = form[w][0]
        return w

    rows = [(w, n, "clash") for w, n in counts.items() if w != "zebra"] + [("zebra", counts["zebra"] - 1, ""), ("zebra", 1, ""), (None, 5, ""), ("lost", None, "")]
    found = {tuple(r) for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()}
    assert found == {(w, form[w][0], root(w), n, form[w][1], counts.get(form[w][0])) for w, n in counts.items()}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def plain_clusters(rows, k, updates):
    kept = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in kept[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(updates):
        places = [j for _, j in assign()]
        for j in set(places):
            members = [v for (_, v), p in zip(kept, places) if p == j]
            centres[j] = [sum(x) // len(members) for x in zip(*members)]
    final = assign()
    spent = [sum(d for d, j in final if j == i) for i in range(len(centres))]
    named = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, j, d, spent[j], sum(spent), named[j]) for (i, _), (d, j) in zip(kept, final)), key=str)


@pytest.mark.parametrize("size", [0.5, 1e5])
def test_clusters_match_plain_integers(spark, size):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(5, 64)) * size
    rows = [(i, (base[i % 5] + rng.normal(size=64) * size / 3).tolist()) for i in range(90)]
    rows += [(7, rows[7][1]), (100, rows[3][1]), (101, rows[3][1]), (102, [0.0] * 64), (103, None), (104, [1.0] * 63), (105, [None] + [1.0] * 63),
             (106, [float("nan")] * 64), (107, [float("inf")] * 64), (None, rows[9][1])]
    table = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<double>, cluster int")
    found = centroids.cluster_vectors(table.repartition(3), updates=4)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_clusters(rows, 8, 4)


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(i, [float(i)] * 64) for i in range(3)], "vec_id long, embedding array<double>")
    assert {r.distance for r in centroids.cluster_vectors(table).collect()} == {0}
    assert centroids.cluster_vectors(table.where("vec_id > 5")).count() == 0
    assert centroids.cluster_vectors(table.select("vec_id", F.lit(None).cast("array<double>").alias("embedding"))).count() == 0


def test_search_gives_up_only_on_farther_centroids():
    rng = np.random.default_rng(1)
    x, c = rng.integers(-500, 500, (2000, 64)), rng.integers(-500, 500, (8, 64))
    c[3] = c[5] = x[0]  # equal centroids: the smaller number wins
    wanted = ((x[:, None] - c) ** 2).sum(axis=2)
    best, distance = centroids.nearest(x, c)
    assert (best == wanted.argmin(axis=1)).all() and (distance == wanted.min(axis=1)).all() and best[0] == 3
    signs = centroids.transform(np.eye(64, dtype=np.int64)).T
    assert ((np.diff(signs, axis=1) != 0).sum(axis=1) == np.arange(64)).all() and (signs @ signs.T == 64 * np.eye(64)).all()


def test_windows_are_hashed_in_small_pieces():
    """A group of many texts must not take memory for all its windows at once; the texts are made up."""
    draw = np.random.default_rng(3)
    texts = pa.chunked_array([[bytes(draw.integers(97, 123, 2000, np.uint8)).decode() for _ in range(2000)]])
    tracemalloc.start()
    try:
        assert sum(int(offsets[-1]) for _, offsets, *_ in repeats._chunks(texts, repeats.WINDOW)) == 2000 * 2000
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()

"""Corpus operators against brute force and known laws, on small rows made up for the tests."""

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordinal_forest.llm import ann, langid, mixing, ngram_join, packing, quality, repeats, topk, toxicity
from ordinal_forest.llm.components import connected_components
from ordinal_forest.llm.text import BYTE_CODES, SpanHasher

SCHEMA = "doc_id long, text string, lang string, home string, score string, label string"
ENGLISH = "the quick brown fox jumps over the lazy dog while rain falls on the old town"
GERMAN = "der schnelle braune fuchs springt über den faulen hund während regen auf die alte stadt fällt"


def words(rng, n, pool=400):
    return " ".join(f"w{i}" for i in rng.integers(0, pool, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, repeated and near-equal texts, one long text, and columns named like the operators' own."""
    rng = np.random.default_rng(5)
    base = words(rng, 120)
    edited = base.split()
    edited[60] = "changed"
    texts = [base, base, " ".join(edited), base.upper(), None, "", "  \t\n", "one", "one two", "a b a b " * 120, words(rng, 3000), "ü" * 150, "ü" * 150,
             "x" + base, *(words(rng, 80) for _ in range(20))]
    rows = [(i, t, "en", "h", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "one two", None, None, None, None)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(spark, odd_docs):
    window = 40
    rows = odd_docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = collections.Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    wanted = []
    for row, t in zip(rows, texts):
        gone = {j for i in range(len(t) - window + 1) if seen[t[i:i + window]] > 1 for j in range(i, i + window)}
        spans = sum(1 for j in gone if j - 1 not in gone)
        wanted.append((row.doc_id, len(t), len(gone), spans, bytes(b for j, b in enumerate(t) if j not in gone)))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(odd_docs, window).collect()]
    order = lambda x: (x[0] is None, x[0] or 0, x[4])
    assert sorted(found, key=order) == sorted(wanted, key=order)
    assert repeats.remove_repeats(empty(spark)).count() == 0


def equal_hashes(rng, window):
    """Two different windows of letters with one 64-bit hash, equal in their first three quarters; made up for the test.

    The hash is a sum over bytes, so candidates for eight pieces of the end are
    added up in pairs, keeping sums whose low bits vanish.
    """
    stock = rng.integers(97, 123, 40_000).astype(np.uint8)
    piece, cuts = window * 3 // 4, np.linspace(window * 3 // 4, window, 9).astype(int)
    best = int(np.argmin(SpanHasher(stock).rolling(piece)))  # the least hash of both windows, so they are compared
    first = np.concatenate([stock[best:best + piece], rng.integers(97, 123, window - piece).astype(np.uint8)])
    power = np.full(window, 0x9E3779B97F4A7C15, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    lists = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        text = rng.integers(97, 123, (1 << 18, b - a)).astype(np.uint8)
        lists.append(((BYTE_CODES[text] * power[a:b]).sum(axis=1, dtype=np.uint64), text))
    lists[0] = (lists[0][0] - (BYTE_CODES[first] * power)[piece:].sum(dtype=np.uint64), lists[0][1])
    for bits in (18, 36, 64):
        low, merged = np.uint64((1 << bits) - 1), []
        for (x, s), (y, t) in zip(lists[::2], lists[1::2]):
            order = np.argsort(y & low)
            ranked, wanted = (y & low)[order], (np.uint64(0) - x) & low
            begin, end = np.searchsorted(ranked, wanted), np.searchsorted(ranked, wanted, "right")
            left = np.repeat(np.arange(len(x)), end - begin)
            right = order[np.arange(len(left)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[left]]
            merged.append((x[left] + y[right], np.concatenate([s[left], t[right]], axis=1)))
        lists = merged
    return first.tobytes().decode(), (first[:piece].tobytes() + lists[0][1][0].tobytes()).decode()


def test_different_windows_with_one_hash_stay(spark):
    a, b = equal_hashes(np.random.default_rng(3), 200)
    ends = np.array([0, 200])
    assert a != b and len({int(SpanHasher(np.frombuffer(x.encode(), np.uint8))(ends[:1], ends[1:])[0]) for x in (a, b)}) == 1
    docs = spark.createDataFrame([(1, "0123456789" + a), (2, "9876543210" + b), (3, "copied" + a[::-1]), (4, "again " + a[::-1])], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 200, 4: 200}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 90), (1, 80)])
def test_similar_documents_match_brute_force(spark, odd_docs, size, percent):
    sets = {}
    for row in odd_docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(odd_docs.where("doc_id is not null"), size, percent).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature_and_have_close_profiles(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 11, 40, 75, 150, 151, 400, 3000] * 5:
        base = rng.integers(0, 1 << 62, size).astype(np.uint64)
        differ = int(2 * size * (100 - percent) / (100 + percent))
        lost = rng.integers(0, differ + 1)
        other = np.concatenate([base[lost:], rng.integers(0, 1 << 62, differ).astype(np.uint64)[:differ - lost]])
        common, union = size - lost, size + len(other) - (size - lost)
        if 100 * common < percent * union:
            continue
        grams, edges = np.concatenate([np.sort(base), np.sort(other)]), np.array([0, size, size + len(other)])
        signs, rows = ngram_join.signatures(grams, edges, percent / 100)
        assert set(signs[rows == 0]) & set(signs[rows == 1]), (size, differ)
        for bins in (ngram_join.BINS, ngram_join.FINE_BINS):
            assert len(set(ngram_join.close_profiles([x.tobytes() for x in ngram_join.profiles(grams, edges, bins)], (percent, 100)))) == 1


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_meet_when_signed_apart(percent):
    rng = np.random.default_rng(percent)
    for size in range(20, 400, 3):
        larger = np.sort(rng.integers(0, 1 << 62, size * 100 // percent).astype(np.uint64))
        smaller = np.sort(rng.choice(larger, size, replace=False))
        one, other = (set(ngram_join.signatures(x, np.array([0, len(x)]), percent / 100)[0]) for x in (smaller, larger))
        assert one & other, size


def test_near_duplicates_are_judged_by_text_not_by_id(spark):
    rng = np.random.default_rng(12)
    texts = [words(rng, 60, 9000) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[3]), (8, texts[4]), (8, texts[4]), (None, texts[4]), (9, None), (9, None), (9, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = collections.Counter((r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect())
    assert kept == collections.Counter([*rows[:3], rows[4], rows[5], *rows[8:]])


def test_documents_that_share_a_passage_are_not_similar(spark):
    rng = np.random.default_rng(8)
    passage = words(rng, 120, 9000)
    texts = [f"{words(rng, 60, 9000)} {passage} {words(rng, 60, 9000)}" for _ in range(300)]
    near = texts[7].split()
    near[100] = "changed"
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(near)])), "doc_id long, text string")
    moved = {r.doc_id: r.component_id for r in ngram_join.join_similar(docs, 5, 80).where("doc_id != component_id").collect()}
    assert moved == {300: 7}


def test_similar_documents_of_an_empty_table(spark):
    assert ngram_join.join_similar(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)], "x") for i in range(300)]
    rows += [(400 + i, rows[0][1], "x") for i in range(12)]
    rows += [rows[20], (900, None, "x"), (901, [float("nan")] * 8, "x"), (902, [1.0], "x"), (None, rows[1][1], "x"), (903, [0.0] * 8, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, query string"), {r[0]: np.array(r[1]) for r in rows[:312]}


def brute(found, k, zero=None):
    out = {}
    for q in found:
        if q % 20 == 0:
            scores = sorted((-float(found[q] @ found[v]), v) for v in found if v != q)
            out[q] = [v for _, v in scores[:k]]
    return out


def test_exact_search_matches_brute_force(spark):
    table, clean = vectors(spark)
    whole = {i: np.floor(256 * v).astype(np.int64) for i, v in clean.items()} | {903: np.zeros(8, np.int64)}
    rows = topk.search_exactly(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    found = collections.defaultdict(list)
    for r in rows:
        found[r.query_id].append(r.vec_id)
        assert r.score == int(whole[r.query_id] @ whole[r.vec_id])
    assert found == brute(whole, 5)
    assert topk.search_exactly(table.limit(0), F.lit(True)).count() == 0


def test_curves_find_most_neighbours(spark):
    table, clean = vectors(spark)
    found = collections.defaultdict(list)
    for r in ann.search_nearby(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    wanted = brute(clean, 20)
    assert set(found) == set(wanted)
    assert np.mean([len(set(found[q]) & set(wanted[q])) / 20 for q in wanted]) >= 0.9
    assert ann.search_nearby(table.limit(0), F.lit(True)).count() == 0


def test_small_tables_and_equal_vectors_lose_no_neighbour(spark):
    rng = np.random.default_rng(6)
    few = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=8)]) for i in range(10)], "vec_id long, embedding array<double>")
    assert ann.search_nearby(few, F.col("vec_id") == 0).count() == 9
    same = [float(x) for x in rng.normal(size=8)]
    rows = [(i, same if i % 3 == 0 else [float(x) for x in rng.normal(size=8) / 9]) for i in range(9000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id for r in ann.search_nearby(table, F.col("vec_id") == 6000).collect()}
    assert len(found & set(range(0, 60, 3))) >= 19


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = ann.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 9, 10]), np.array([10, 1, 4, 1, 3])
    cost = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(cost([a, b, 10]) for a in lengths for b in lengths)
    assert cost(packing.choose_boundaries(lengths, counts, 3)) == best


def test_batches_keep_every_row_within_budget(spark, odd_docs):
    rows = packing.pack_documents(odd_docs, buckets=4, token_budget=500).collect()
    assert len(rows) == odd_docs.count()
    sizes = collections.Counter((r.bucket, r.batch) for r in rows)
    assert all(sizes[r.bucket, r.batch] * r.padded_length <= 500 or sizes[r.bucket, r.batch] == 1 for r in rows)
    assert all(r.n_tokens <= r.padded_length for r in rows)
    assert packing.pack_documents(empty(spark)).count() == 0


def test_mixing_meets_targets(spark):
    docs = spark.createDataFrame([(i, GERMAN if i % 4 == 0 else ENGLISH, "de" if i % 4 == 0 else "en", "h", "s", None) for i in range(200)]
                                 + [(900, None, None, None, None, None)], SCHEMA)
    mixed = mixing.mix_to_targets(docs, docs, "lang", {"en": 1, "de": 1}, least_rate=1.0).toPandas()
    mass = (np.stack(mixed.membership) * (mixed.n_tokens * mixed.rate).to_numpy()[:, None]).sum(axis=0)
    assert len(mixed) == 201 and mixed.rate.min() >= 1 and mixed.copies.min() >= 1
    assert abs(mass[0] / mass.sum() - 0.5) < 0.01
    assert mixing.mix_to_targets(empty(spark), empty(spark), "lang", {"en": 1}).count() == 0


def test_languages(spark):
    docs = spark.createDataFrame([(i, t[i % 7:], lang, "h", "s", None) for i in range(60) for t, lang in [((ENGLISH, "en"), (GERMAN, "de"))[i % 2]]]
                                 + [(900, None, "en", None, None, None), (901, "12 ++ 34", "de", None, None, None)], SCHEMA)
    models = langid.fit_languages(docs.where("doc_id < 40"))
    found = {r.doc_id: r for r in langid.identify_languages(docs, models).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] and 0.5 < found[i].score <= 1 for i in range(60))
    assert found[900].lang_pred == found[901].lang_pred == langid.UNKNOWN and found[900].score == 0
    assert langid.identify_languages(docs, langid.fit_languages(empty(spark))).where("lang_pred != 'und'").count() == 0


def test_only_letters_tell_a_language(spark):
    texts = ["\u2014 \u2014", "\u201c\u2026\u201d", "\u2022 \u2022", "\U0001F600\u2764\ufe0f", "50 \u20ac", "\u0939\u093f\u0928\u094d\u0926\u0940", "\u4e2d\u6587"]
    models = langid.fit_languages(spark.createDataFrame([(1, ENGLISH, "en"), (2, GERMAN, "de")], "doc_id long, text string, lang string"))
    found = langid.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), models).collect()
    assert {r.doc_id for r in found if r.lang_pred == langid.UNKNOWN} == {0, 1, 2, 3, 4}
    hindi = np.frombuffer(texts[5].encode(), np.uint8)
    assert (langid.characters(hindi, np.array([0, len(hindi)]))[0] > 0).sum() == 6  # vowel signs belong to their letters


def test_character_probabilities_sum_to_one():
    code, row = langid.characters(np.frombuffer(ENGLISH.encode(), np.uint8), np.array([0, len(ENGLISH)]))
    grams, count = np.unique(langid.ngrams(code, row), return_counts=True)
    models = langid.kneser_ney(grams, count[:, None], ["en"])
    context = int(grams[5]) >> langid.CODE_BITS << langid.CODE_BITS
    total = np.exp(models.log_probability((context | np.arange(256)).astype(np.uint32)).astype(np.float64)).sum()
    assert abs(total - 1) < 0.02


def labelled(spark):
    rng = np.random.default_rng(8)
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = words(rng, 40) + (" awful" if bad else "") if i % 2 else words(rng, 40) + (" ### $$$" * 10 + " awful" if bad else "")
        rows.append((i, text, "en", "h", "s", None))
        labels.append((i, int(bad)))
    rows += [(900, None, None, None, None, None), (901, "", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*labels, (5, None)], "doc_id long, flag int")


def test_toxicity_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    machine = toxicity.fit_toxicity(docs, labels.where("doc_id < 300"), "flag")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, machine).collect()}
    assert len(found) == 402 and all((found[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and found[900] == found[901] < 0.3


def test_pairs_carry_weight_that_words_lack():
    """Made-up rule: either word alone is harmless, both together are not."""
    rng = np.random.default_rng(1)
    has = rng.random((3000, 2)) < 0.5
    terms, rows = np.concatenate([np.full(has[:, k].sum(), 10 + k) for k in (0, 1)]), np.concatenate([np.flatnonzero(has[:, k]) for k in (0, 1)])
    machine = toxicity.train_machine(terms, rows, has.all(axis=1).astype(float), steps=800)
    slots = machine.slot[[10, 11]]
    logit, _ = machine.logits(slots[[0, 1, 0, 1]], np.array([0, 1, 2, 2]), 3)
    assert logit[0] < 0 and logit[1] < 0 < logit[2]


def test_pairs_of_words_that_tell_nothing_alone():
    """Made-up rule: toxic if both words occur or neither does, among words that occur by chance."""
    has = np.random.default_rng(3).random((8000, 40)) < np.r_[0.5, 0.5, np.full(38, 0.2)]
    toxic = has[:, 0] == has[:, 1]
    rows, terms = np.nonzero(has)
    seen = rows < 6000
    assert set(toxicity.pair_terms(terms[seen], rows[seen], toxic[:6000].astype(float), block=16)) == {0, 1}
    machine = toxicity.train_machine(terms[seen], rows[seen], toxic[:6000].astype(float), steps=800)
    slots = machine.slot[terms[~seen]]
    logit, _ = machine.logits(slots[slots >= 0], rows[~seen][slots >= 0] - 6000, 2000)
    assert ((logit > 0) == toxic[6000:]).mean() > 0.99


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = quality.fit_quality(docs, labels.where("doc_id < 300").withColumn("flag", 1 - F.col("flag")), "flag")
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model, keep_rows=True).collect()}
    signs = [i for i in range(300, 400) if i % 4 == 0]
    assert np.mean([found[i] < 0.3 for i in signs]) > 0.9 and np.mean([found[i] >= 0.3 for i in range(301, 400, 2)]) > 0.9
    assert found[900] == found[901] == 0


def test_products_of_large_components_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 60)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = np.random.default_rng(11)
    found = rng.integers(-100_000, 100_000, (400, 64)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "vec_id long, embedding array<double>")
    rows = topk.search_exactly(table, F.col("vec_id") % 20 == 0).collect()
    whole = (found * 256).astype(np.int64)
    products = whole @ whole.T
    wanted = {(q, rank + 1, int(v), int(products[q, v])) for q in range(0, 400, 20)
              for rank, v in enumerate(sorted((i for i in range(400) if i != q), key=lambda i: (-products[q, i], i))[:5])}
    assert {tuple(r) for r in rows} == wanted


def test_unrelated_texts_share_no_first_digit():
    """Otherwise their windows would travel one by one, ever more of them as the corpus grows."""
    rng = np.random.default_rng(6)
    digits, runs = [], 0
    for _ in range(8):
        data = rng.integers(97, 123, 1 << 20).astype(np.uint8)
        found = repeats.window_runs(data, np.array([0, len(data)]), SpanHasher(data), 200)
        digits.append(np.unique(found.digit))
        runs += len(found.digit)
    assert runs > 200_000 and len(np.unique(np.concatenate(digits))) == sum(map(len, digits)) > 0.99 * runs


def test_large_groups_of_similar_texts_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 400)
    monkeypatch.setattr(ngram_join, "BLOCK_PROFILES", 6)
    monkeypatch.setattr(ngram_join, "BLOCK_FINE", 7)
    monkeypatch.setattr(ngram_join, "MOST_SENT", 0)
    rng = np.random.default_rng(13)
    texts, last = [], words(rng, 100, 9000).split()
    for i in range(60):  # a chain: neighbours are similar, its ends are not
        last[i * 7 % 100] = f"new{i}"
        texts += [" ".join(last), words(rng, 40, 9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.join_similar(docs, 1, 90).collect()}
    assert found == {i: i if i % 2 else 0 for i in range(120)}

"""I-Match fingerprints: texts that share their telling words share hashes.

Words that most documents hold say little, and very rare ones are often
misspelt or random. Only terms between two inverse document frequencies are
kept. A text's distinct kept terms are sorted and hashed once for each of
several random subsets of that lexicon. Dense subsets tell near copies apart,
sparse ones still agree when half of a text has changed.

Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.scratch import write_once
from ordinal_forest.llm.text import whole_text

#: Kept terms lie between these inverse document frequencies (natural logarithm): in a quarter to a thousandth of all texts.
LEAST_IDF, MOST_IDF = math.log(4), math.log(1000)
#: Random subsets of each density; the densities are 1/2, 1/4, ... Each draw reads as many bits of a term's hash as there are densities.
DRAWS, DENSITIES = 6, 10
#: A lexicon of up to so many terms (16 bytes each) is sent to every executor; a larger one is joined by shuffling.
MOST_SENT = 2_000_000
_DIGITS = 4


def terms_of(text: Column) -> Column:
    """Hashes of a text's distinct lower-cased words, which are cut at ASCII characters other than letters and digits.

    A text of such characters only is one term; an empty text has none.
    """
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7F]+")), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when((F.size(words) > 0) | (text == ""), hashes).otherwise(F.array(F.xxhash64(text)))


def fit_lexicon(docs: DataFrame, least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> DataFrame:
    """The terms of ``docs`` within the band of inverse document frequencies: one column, ``term``.

    All texts are counted. A term in a share s of the texts leaves room for at
    most (terms per text) / s others like it, so the lexicon stops growing when
    the corpus does not.
    """
    texts = docs.count()
    counts = docs.select(F.explode(terms_of(whole_text())).alias("term")).groupBy("term").count()
    return write_once(counts.where(F.col("count").between(texts * math.exp(-most_idf), texts * math.exp(-least_idf))).select("term"), "lexicon")


def _hashes(terms: Column, draw: int) -> Column:
    """One hash of sorted terms for each density of a draw; 0 where the subset holds none of them.

    Each draw has its own bits of the terms' hashes. Half of the terms stay from
    one density to the next, those whose next bit is 0.
    """
    none = F.array().cast("array<int>")

    def thin(state: Column, level: Column) -> Column:
        return F.struct(F.filter(state["terms"], lambda t: F.getbit(t, level) == 0).alias("terms"), F.array_append(state["hashes"], digest(state["terms"])).alias("hashes"))

    def digest(held: Column) -> Column:
        return F.when(F.size(held) > 0, F.pmod(F.xxhash64(held), F.lit(16 ** _DIGITS - 1)).cast("int") + 1).otherwise(F.lit(0))

    first = F.filter(terms, lambda t: F.getbit(t, F.lit(draw * DENSITIES)) == 0)
    rest = F.sequence(F.lit(draw * DENSITIES + 1), F.lit(draw * DENSITIES + DENSITIES - 1))
    return F.aggregate(rest, F.struct(first.alias("terms"), none.alias("hashes")), thin, lambda s: F.array_append(s["hashes"], digest(s["terms"])))


def _written(terms: str) -> Column:
    hashes = F.concat(*[_hashes(F.col(terms), draw) for draw in range(DRAWS)])
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), _DIGITS, "0"))), "")


def fingerprint_texts(rows: DataFrame, lexicon: DataFrame, texts: list[str], key: list[str]) -> DataFrame:
    """Fingerprints of the text columns ``texts``, each named ``{text}_fingerprint``, beside the columns ``key``.

    ``key`` tells rows apart; rows that agree in it are taken as one. It must
    not hold nulls. Null texts count as empty. A text without any lexicon term
    is hashed by all its terms, so short texts are still told apart; an empty
    text has only zeros. Equal texts have equal fingerprints. A text's distinct
    terms must fit in memory, 24 bytes each.
    """
    sides = F.array(*[F.struct(F.lit(i).alias("side"), terms_of(F.coalesce(F.col(t), F.lit(""))).alias("terms")) for i, t in enumerate(texts)])
    spread = rows.select(*key, F.explode(sides).alias("one")).select(*key, "one.side", F.explode_outer("one.terms").alias("term"))
    known = lexicon.select("term", F.lit(True).alias("known"))
    known = F.broadcast(known) if lexicon.count() <= MOST_SENT else known
    met = spread.join(known, "term", "left")
    kept = [F.collect_set(F.when((F.col("side") == i) & (F.col("known") | F.lit(not banded)), F.col("term"))).alias(f"{'kept' if banded else 'all'}{i}")
            for i in range(len(texts)) for banded in (True, False)]
    found = met.groupBy(*key).agg(*kept)
    ranked = found.select(*key, *[F.array_sort(F.when(F.size(f"kept{i}") > 0, F.col(f"kept{i}")).otherwise(F.col(f"all{i}"))).alias(f"terms{i}") for i in range(len(texts))])
    return ranked.select(*key, *[_written(f"terms{i}").alias(f"{t}_fingerprint") for i, t in enumerate(texts)])


def likeness(a: str, b: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; only equal fingerprints reach 1.

    Hashes count where the subset holds a term of either text. The share of
    equal ones is taken at each density and over all of them; the result is the
    mean of the best density's share and the overall one. At least half of the
    draws must hold a term at a density, or the missing ones count as different.
    """
    levels, draws = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (DENSITIES, DRAWS))
    none = F.lit(b"0" * _DIGITS)

    def count(level: Column, test) -> Column:
        def hold(draw: Column) -> Column:
            return test(*[F.substring(F.col(c).cast("binary"), (draw * DENSITIES + level) * _DIGITS + 1, F.lit(_DIGITS)) for c in (a, b)])
        return F.size(F.filter(draws, hold))

    def tally(state: Column, level: Column) -> Column:
        equal, held = count(level, lambda x, y: (x == y) & (x != none)), count(level, lambda x, y: (x != none) | (y != none))
        return F.array_append(state, F.struct(equal.alias("equal"), held.alias("held")))

    def mean(found: Column) -> Column:
        best = F.array_max(F.transform(found, lambda f: f["equal"] / F.greatest(f["held"], F.lit(DRAWS // 2))))
        equal, held = (F.aggregate(found, F.lit(0), lambda s, f: s + f[name]) for name in ("equal", "held"))
        return (best + equal / F.greatest(held, F.lit(1))) / 2

    tallies = F.aggregate(levels, F.array().cast("array<struct<equal:int,held:int>>"), tally, mean)
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(tallies)

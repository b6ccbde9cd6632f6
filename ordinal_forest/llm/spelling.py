"""Grouping spelling variants: words that one typing slip turns into each other.

The letters of a word form a multiset, a binary vector with one place for each
occurrence of a letter. A missing or extra letter changes one place of it, a
wrong letter two. So with the alphabet cut into parts, all parts but one or two
stay equal. Each word signs once for every choice of parts to leave out, and two
words one slip apart always share such a signature. A slip also leaves one half
of the word as it was; naming that half in the signature keeps anagrams apart.
Words that share a signature are then compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.scratch import write_once

#: Parts of the alphabet; letters are dealt to them by a hash.
PARTS = 5


def _part_contents(word: Column) -> Column:
    """The sorted letters of a word in each part of the alphabet."""
    letters = F.array_sort(F.split(word, ""))
    return F.array(*[F.array_join(F.filter(letters, lambda c: F.pmod(F.xxhash64(c), F.lit(PARTS)) == part), "") for part in range(PARTS)])


def signatures(word: Column, contents: Column) -> Column:
    """Hashes of which two words one slip apart share at least one.

    Words of equal length differ in at most two parts. Otherwise they differ in
    one; the longer word then signs with the length of the shorter.
    """
    n, signs = F.length(word), []

    def sign(left_out: tuple[int, ...], length: Column, shorter: int) -> None:
        rest = [contents[i] for i in range(PARTS) if i not in left_out]
        half = F.floor(length / 2).cast("int")
        for side, piece in enumerate((F.substring(word, F.lit(1), half), F.substring(word, n - (length - half) + 1, length - half))):
            signs.append(F.xxhash64(F.lit(str((left_out, side, shorter))), length, piece, *rest))

    for pair in combinations(range(PARTS), 2):
        sign(pair, n, 0)
    for part in range(PARTS):
        sign((part,), n, 1)
        sign((part,), n - 1, 1)
    return F.array_distinct(F.array(*signs))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of distinct words that differ by one inserted, deleted or replaced letter, in both directions."""
    parted = words.select("word", _part_contents(F.col("word")).alias("contents"))
    signed = write_once(parted.select("word", F.explode(signatures(F.col("word"), F.col("contents"))).alias("sign")), "signatures")
    a, b = signed.select("sign", F.col("word").alias("a")), signed.select("sign", F.col("word").alias("b"))
    met = a.join(b, (a["sign"] == b["sign"]) & (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
    return met.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("pair")).select("pair.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last word, ``root``, doubling the stride in each pass."""
    steps = write_once(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = write_once(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        steps = joined.drop("moved")
        if not joined.where("moved").limit(1).count():
            return steps


def group_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """Assign every word the form that it is likely a variant of.

    ``words`` holds each distinct ``word`` with its number of occurrences ``n``.
    A word's ``form`` is its most frequent near word (ties: the smaller in code
    point order) if that is at least ``ratio`` times as frequent, and null
    otherwise. ``ratio`` must exceed 1, so that forms end in a ``root``, the word
    itself where it has no form. Also returns ``n``, ``n_near`` (the number of
    near words) and ``form_n``. Null words, and words without a count, take no
    part; if a word comes in several rows, their counts are added up.
    """
    words = write_once(words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    enough = -F.col("best.order") >= F.col("n") * ratio
    formed = write_once(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                                F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n")), "forms")
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model over characters. The models
share sorted arrays of hashed n-grams, one row per n-gram and one column per
language, so a text is scored for all languages in one pass. The language with
the lowest cross-entropy per character wins; a text that fits its best language
worse than nearly all of that language's training texts is marked as rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.sampling import sample_per_class
from ordinal_forest.llm.text import row_sums, text_chunks, whole_text

ORDER = 4
CODE_BITS = 8
MARK = 1 << CODE_BITS
JUMP_BITS = 20
DISCOUNT = 0.75
UNKNOWN = "und"
#: Characters of evidence beyond which a longer text adds no certainty to the score.
FULL_EVIDENCE = 60.0
#: Share of each language's training texts that its own rejection limit turns away.
REJECTED_SHARE = 0.002


@cache
def _letter_codes() -> np.ndarray:
    """Code of each character: 1 to 255 by its lower-case form for letters, with ``MARK`` added for accents and vowel signs, 0 for all else."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(len(codes)):
        low = chr(point).lower()[0]
        if low.isalpha():
            codes[point] = 1 + ord(low) % 255
        elif unicodedata.category(low)[0] == "M":
            codes[point] = MARK + 1 + point % 255
    return codes


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter code and row of every character; runs of non-letters count once, as 0.

    A mark belongs to the letter before it, and without one it is no letter.
    """
    letters = _letter_codes()
    code = letters[data]
    (lead,) = np.nonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        a, b, c, d = (padded[lead + k].astype(np.uint32) for k in range(4))
        b, c, d = b & 63, c & 63, d & 63
        point = np.where(a < 0xE0, (a & 31) << 6 | b, np.where(a < 0xF0, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d))
        code[lead] = letters[np.minimum(point, len(letters) - 1)]
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    whole = (data & 0xC0) != 0x80
    code, row = code[whole], row[whole]
    (marks,) = np.nonzero(code > MARK)
    if len(marks):
        base = np.arange(len(code))
        base[marks] = 0
        base = np.maximum.accumulate(base)[marks]
        code[marks] = np.where((code[base] > 0) & (code[base] < MARK) & (row[base] == row[marks]), code[marks] - MARK, 0)
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (row[1:] != row[:-1])
    return code[keep], row[keep]


def ngrams(code: np.ndarray, row: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram ending at each character, packed in 32 bits; a text begins after blanks."""
    gram = code.copy()
    for back in range(1, order):
        gram[back:] |= np.where(row[back:] == row[:-back], code[:-back] << np.uint32(CODE_BITS * back), np.uint32(0))
    return gram


@dataclass
class CharacterModels:
    """Sorted n-grams of each order with their log probability in every language."""

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    limits: np.ndarray
    jump: np.ndarray

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last character, per language.

        A table of slots leads straight to most n-grams' places in the sorted
        array; only those it misses are searched for.
        """
        place = self.jump[_slot(grams)]
        (missed,) = np.nonzero(self.keys[-1][place] != grams)
        out = self.logp[-1][place]
        out[missed] = self._at(grams[missed], len(self.keys) - 1)
        return out

    def _at(self, grams: np.ndarray, level: int) -> np.ndarray:
        place, found = _find(self.keys[level], grams)
        out = self.logp[level][place]
        if not found.all():
            rest = grams[~found]
            if level == 0:
                out[~found] = self.backoff[0][0] - np.log(1 << CODE_BITS)
            else:
                lower = self._at(rest & np.uint32((1 << CODE_BITS * level) - 1), level - 1)
                place, known = _find(self.contexts[level], rest >> np.uint32(CODE_BITS))
                out[~found] = lower + np.where(known[:, None], self.backoff[level][place], 0.0)
        return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - JUMP_BITS)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def kneser_ney(grams: np.ndarray, counts: np.ndarray, languages: list[str], order: int = ORDER) -> CharacterModels:
    """Interpolated Kneser-Ney models from n-gram counts (one column per language).

    Lower orders count the distinct characters before an n-gram instead of its
    occurrences. The lowest order is smoothed with a uniform distribution.
    """
    levels = [(grams, counts.astype(np.float64))]
    for level in range(order - 2, -1, -1):
        upper, count = levels[0]
        keys, place = np.unique(upper & np.uint32((1 << CODE_BITS * (level + 1)) - 1), return_inverse=True)
        levels.insert(0, (keys, row_sums((count > 0).astype(np.float64), place, len(keys))))
    models = CharacterModels(languages, [], [], [], [], np.full(len(languages), np.inf), np.zeros(1 << JUMP_BITS, np.int32))
    for level, (keys, count) in enumerate(levels):
        contexts, place = np.unique(keys >> np.uint32(CODE_BITS), return_inverse=True)
        total = row_sums(count, place, len(contexts))
        types = row_sums((count > 0).astype(np.float64), place, len(contexts))
        gamma = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
        if level:
            lower = np.exp(models.logp[-1][_find(models.keys[-1], keys & np.uint32((1 << CODE_BITS * level) - 1))[0]])
        else:
            lower = np.full(count.shape, 1.0 / (1 << CODE_BITS))
        own = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[place]
        models.keys.append(keys)
        models.logp.append(np.log(own + gamma[place] * lower).astype(np.float32))
        models.contexts.append(contexts)
        models.backoff.append(np.log(gamma).astype(np.float32))
    models.jump[_slot(models.keys[-1])] = np.arange(len(models.keys[-1]), dtype=np.int32)
    return models


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        codes = np.asarray(names.indices, np.uint64)
        for first, offsets, data in text_chunks(batch.column("text")):
            code, row = characters(data, offsets)
            keys, n = np.unique(ngrams(code, row) | codes[first + row] << np.uint64(32), return_counts=True)
            yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(keys >> np.uint64(32))), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                                             ["lang", "gram", "n"])


def _text_scores(models: CharacterModels, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cross-entropy per character and language, characters, and letters of each row."""
    code, row = characters(data, offsets)
    n = len(offsets) - 1
    length = np.bincount(row, minlength=n)
    entropy, full = np.zeros((n, len(models.languages))), np.flatnonzero(length)
    if len(full):
        begin = np.cumsum(length)[full] - length[full]
        entropy[full] = -np.add.reduceat(models.log_probability(ngrams(code, row)), begin, axis=0, dtype=np.float64) / length[full][:, None]
    return entropy, length, np.bincount(row, code > 0, n)


def fit_languages(docs: DataFrame, lang: str = "lang", key: str = "doc_id", per_language: int = 2_000) -> CharacterModels | None:
    """Fit one model per language on at most about ``per_language`` labelled documents each.

    Rows without a language are left out. Returns None if no row has one.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(lang).cast("string").alias("lang"), whole_text())
    sample, shares = sample_per_class(rows, "lang", "doc_id", per_language)
    names = sorted(shares)
    counted = (sample.select("lang", "text").mapInArrow(_count_ngrams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if not len(counted):
        return None
    grams, place = np.unique(counted["gram"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(grams), len(names)))
    counts[place, [names.index(x) for x in counted["lang"]]] = counted["n"]
    models = kneser_ney(grams, counts, names)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def fit_of_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([names.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for first, offsets, data in text_chunks(batch.column("text")):
                entropy, length, _ = _text_scores(shared.value, data, offsets)
                mine = own[first:first + len(length)]
                yield pa.RecordBatch.from_pydict({"lang": mine, "h": entropy[np.arange(len(mine)), mine].astype(np.float64)})

    limits = (sample.select("lang", "text").mapInArrow(fit_of_own, "lang long, h double")
              .groupBy("lang").agg(F.percentile_approx("h", 1 - REJECTED_SHARE).alias("h")).collect())
    for row in limits:
        models.limits[row["lang"]] = row["h"]
    return models


def identify_languages(docs: DataFrame, models: CharacterModels | None, key: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` (nats per character) and ``rejected``.

    ``score`` (0 to 1) is the winner's share of the probability, taking at most
    60 characters of evidence. Texts that are null, empty or without letters get
    ``und``, score 0 and no cross-entropy, as does every text without a model.
    Ties go to the first language in alphabetical order. Each repeated row gets
    its own result; other columns take no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for first, offsets, data in text_chunks(batch.column("text")):
                n = len(offsets) - 1
                known = np.zeros(n, bool)
                lang, share, least, worse = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n), np.zeros(n, bool)
                if models is not None:
                    entropy, length, letters = _text_scores(models, data, offsets)
                    known = letters > 0
                    best = entropy.argmin(axis=1)
                    least = entropy[np.arange(n), best]
                    lang = np.where(known, np.array(models.languages, object)[best], UNKNOWN)
                    weight = np.exp(-(entropy - least[:, None]) * np.minimum(length, FULL_EVIDENCE)[:, None])
                    share = np.where(known, 1 / weight.sum(axis=1), 0.0)
                    worse = least > models.limits[best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(lang, pa.string()), pa.array(share.astype(np.float64)),
                     pa.array(least.astype(np.float64), mask=~known), pa.array(worse | ~known)],
                    ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), whole_text()).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean")

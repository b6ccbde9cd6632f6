"""Removing passages that occur more than once anywhere in a corpus.

A suffix array would show every repeated passage as neighbouring suffixes that
agree in their first ``window`` bytes. Only that depth matters here, so suffixes
are grouped digit by digit, most significant first, and a group of one is left
at once:

1. The first digit of a suffix is the smallest hash among the short strings in
   its window. Neighbouring suffixes mostly share it, so runs of suffixes move
   as one.
2. The second digit is the text under the whole run. Runs that agree in it are
   repeated in full.
3. Only where runs agree in the first digit but not in the second, or where a
   run loops, are their single windows compared, by a 64-bit hash. Those found
   repeated are compared again by a second, independent hash.

The groups that remain are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordinal_forest.llm.exchange import ANSWERS, answer_packets, beside, bucket_order, deal_documents, packets, read_answers
from ordinal_forest.llm.text import BYTE_CODES, SpanHasher, mix, text_chunks
from ordinal_forest.llm.vectors import unpack

WINDOW = 200
#: Bytes of text whose windows are hashed at once; each takes some 70 bytes of memory meanwhile.
CHUNK_BYTES = 1 << 18
REPEATED, MIXED = 1, 2
#: Byte codes of the hash in each comparison of single windows, by its round; round 1 compares runs.
WINDOW_CODES = {2: BYTE_CODES, 3: mix(BYTE_CODES ^ np.uint64(0x5851F42D4C957F2D))}


@dataclass
class Runs:
    """Runs of neighbouring windows with one first digit: their first and last window, and both digits.

    ``loops`` marks runs in which the first digit's string occurs twice, as in
    periodic text: such a run may repeat windows within itself.
    """

    first: np.ndarray
    last: np.ndarray
    digit: np.ndarray
    text: np.ndarray
    loops: np.ndarray


def _slide(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``span`` neighbours, by doubling the reach."""
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def window_runs(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher, window: int) -> Runs:
    """Cut every text's windows into runs that share their smallest hash."""
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
    piece = max(1, window * 3 // 4)
    strings, span = hasher.rolling(piece), window - piece + 1
    least = _slide(strings, span, np.minimum)
    inside = np.zeros(len(least) + 1, np.int8)
    fits = np.diff(offsets) >= window
    np.add.at(inside, offsets[:-1][fits], 1)
    np.add.at(inside, offsets[1:][fits] - window + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = inside.copy()
    ends[:-1] &= (least[1:] != least[:-1]) | ~inside[1:]
    last = np.flatnonzero(ends)
    edge = np.zeros(span - 1, np.uint64)
    (chosen,) = np.nonzero(_slide(np.concatenate([edge, least, edge]), span, np.maximum) == strings)
    begin, size = np.searchsorted(chosen, first), np.searchsorted(chosen, last + span)
    size -= begin
    run = np.repeat(np.arange(len(first)), size)
    near = chosen[np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size) + begin[run]]
    loops = np.bincount(run, strings[near] == least[first][run], len(first)) >= 2
    return Runs(first, last, least[first], hasher(first, last + window), loops)


def _chunks(texts: pa.ChunkedArray, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, SpanHasher, Runs]]:
    for first, offsets, data in text_chunks(texts.combine_chunks(), CHUNK_BYTES):
        hasher = SpanHasher(data)
        yield first, offsets, data, hasher, window_runs(data, offsets, hasher, window)


def _windows(runs: Runs, picked: np.ndarray) -> np.ndarray:
    """Starts of all windows in the picked runs."""
    first, size = runs.first[picked], runs.last[picked] - runs.first[picked] + 1
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _counts(keys: list[np.ndarray], dtype: type = np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, dtype), *keys]), return_index=True, return_counts=True)


def remove_repeats(docs: DataFrame, window: int = WINDOW, whole_characters: bool = False, key: str = "doc_id") -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are read as UTF-8, null as empty; matches may overlap or lie in one
    text but never cross texts, and are judged on the input. Returns one row
    per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (the remaining bytes joined) and ``row`` (a struct
    of the document's other columns). Texts shorter than the window stay whole.
    Each repeated row counts as a text of its own, so its copies remove each
    other. ``whole_characters`` also removes what is left of a cut character.
    """
    homes, buckets = deal_documents(docs, key)
    row_type = homes.schema["row"].dataType.simpleString()

    def run_keys(part: pa.Table) -> pa.Table:
        runs = [x[-1] for x in _chunks(part.column("text"), window)]
        text, at, count = _counts([r.text for r in runs])
        digit = np.concatenate([np.zeros(0, np.uint64), *(r.digit for r in runs)])[at]
        order, edges = bucket_order(digit, buckets)
        return packets(part.column("home")[0].as_py(), order, edges, digit=digit, text=text, n=np.minimum(count, 2).astype(np.uint8))

    def judge_runs(part: pa.Table) -> pa.Table:
        part = part.sort_by("home")
        digit, text, n = unpack(part.column("digit"), np.uint64), unpack(part.column("text"), np.uint64), unpack(part.column("n"), np.uint8)
        _, at, which = np.unique(text, return_index=True, return_inverse=True)
        repeated = np.bincount(which, n) >= 2
        _, group, variants = np.unique(digit[at], return_inverse=True, return_counts=True)
        state = (repeated * REPEATED + (variants[group] >= 2) * MIXED).astype(np.uint8)
        answer = state[which]
        others = np.ones(len(answer), bool)
        others[at] = False
        answer[others & ((answer & REPEATED) > 0)] = REPEATED  # one group speaks for all copies of a run
        return answer_packets(part, np.array([len(x) for x in part.column("n").to_pylist()]), answer, 1)

    def run_states(part: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, list]:
        found = list(_chunks(part.column("text"), window))
        text, at, _ = _counts([x[-1].text for x in found])
        digit = np.concatenate([np.zeros(0, np.uint64), *(x[-1].digit for x in found)])[at]
        return text, read_answers(answers, 1, bucket_order(digit, buckets)[0], np.uint8), found

    def single_windows(part: pa.Table, answers: pa.Table, turn: int) -> tuple[list, list[np.ndarray], list[np.ndarray]]:
        """Chunks, the states of their runs, and the single windows that all comparisons before round ``turn`` found repeated."""
        text, state, found = run_states(part, answers)
        states, starts = [], []
        for *_, runs in found:
            mine = state[np.searchsorted(text, runs.text)]
            states.append(np.where((mine == 0) & runs.loops, np.uint8(MIXED), mine))
            starts.append(_windows(runs, (states[-1] & MIXED) > 0))
        for earlier in range(2, turn):
            hashes = window_hashes(found, starts, earlier)
            keys, _, _ = _counts(hashes)
            twice = read_answers(answers, earlier, bucket_order(keys, buckets)[0], np.uint8).astype(bool)
            starts = [at[twice[np.searchsorted(keys, own)]] if len(at) else at for at, own in zip(starts, hashes)]
        return found, states, starts

    def window_hashes(found: list, starts: list[np.ndarray], turn: int) -> list[np.ndarray]:
        hashers = (hasher if turn == 2 or not len(at) else SpanHasher(data, WINDOW_CODES[turn]) for (_, _, data, hasher, _), at in zip(found, starts))
        return [hasher(at, at + window) for hasher, at in zip(hashers, starts)]

    def compare_windows(answers: DataFrame, turn: int) -> DataFrame:
        def window_keys(part: pa.Table, answers: pa.Table) -> pa.Table:
            if not len(part):
                return packets(0, np.zeros(0, np.int64), np.zeros(buckets + 1, np.int64), keys=np.zeros(0), again=np.zeros(0))
            found, _, starts = single_windows(part, answers, turn)
            keys, _, count = _counts(window_hashes(found, starts, turn))
            return packets(part.column("home")[0].as_py(), *bucket_order(keys, buckets), keys=keys, again=count > 1)

        def judge_windows(part: pa.Table) -> pa.Table:
            keys, again = unpack(part.column("keys"), np.uint64), unpack(part.column("again"), bool)
            order = np.argsort(keys, kind="stable")
            ranked, twice = keys[order], again[order]
            twice[1:] |= ranked[1:] == ranked[:-1]
            twice[:-1] |= ranked[1:] == ranked[:-1]
            answer = np.empty(len(keys), np.uint8)
            answer[order] = twice
            return answer_packets(part, np.array([len(x) for x in part.column("again").to_pylist()]), answer, turn)

        asked = beside(homes, answers, window_keys, "home long, bucket long, keys binary, again binary")
        return answers.unionByName(asked.groupBy("bucket").applyInArrow(judge_windows, ANSWERS))

    def cut(part: pa.Table, answers: pa.Table) -> pa.Table:
        found, states, starts = single_windows(part, answers, 4)
        removed, spans, kept = [], [], []
        for (_, offsets, data, _, runs), mine, single in zip(found, states, starts):
            change = np.zeros(len(data) + 1, np.int32)
            whole = (mine & REPEATED) > 0
            np.add.at(change, runs.first[whole], 1)
            np.add.at(change, runs.last[whole] + window, -1)
            change[:len(data)] += np.bincount(single, minlength=len(data)).astype(np.int32)
            change -= np.bincount(single + window, minlength=len(data) + 1).astype(np.int32)
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters and gone.any():
                begin = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, begin), np.diff(np.append(begin, len(data))))
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            edge[inner] = gone[inner]
            for total, marks in ((removed, gone), (spans, edge)):
                total.append(np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets]))
            rest = data[~gone].tobytes()
            ends = offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]
            kept += [rest[a:b] for a, b in zip(ends[:-1], ends[1:])]
        sizes = pa.compute.binary_length(part.column("text")).cast(pa.int64())
        return pa.table({"doc_id": part.column("doc_id"), "n_bytes": sizes, "n_removed": np.concatenate(removed), "n_spans": np.concatenate(spans),
                         "kept": pa.array(kept, pa.binary()), "row": part.column("row")})

    runs = homes.groupBy("home").applyInArrow(run_keys, "home long, bucket long, digit binary, text binary, n binary")
    answers = runs.groupBy("bucket").applyInArrow(judge_runs, ANSWERS)
    for turn in WINDOW_CODES:
        answers = compare_windows(answers, turn)
    return beside(homes, answers, cut,
                  f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, row {row_type}")

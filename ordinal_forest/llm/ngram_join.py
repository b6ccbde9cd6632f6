"""Exact Jaccard self-join of documents on word n-grams, by partition signatures.

Sets whose Jaccard similarity reaches the threshold differ in few elements. So
when the hash domain is cut into enough parts, in some part they differ in one
element at most. Each part is cut again into thirds, and every two thirds give a
signature: one of these pairs then holds the same elements in both sets. Every
set signs within a band of set sizes, and similar sets share a signature.

Passages that many documents share also make unlike sets share signatures. So
within each signature's group, sets are first compared by their profiles, counts
of elements in fixed bins, which can differ no more than the sets do. Groups
with the same members are compared once. Few bins say little about long texts,
so where many of those are still connected, finer profiles part them. Only sets
that remain connected are compared in full, and that comparison is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.components import connected_components
from ordinal_forest.llm.exchange import bucket_order, packets
from ordinal_forest.llm.scratch import write_once
from ordinal_forest.llm.text import LOWER_CODES, SpanHasher, mix, text_chunks, whole_text, word_spans
from ordinal_forest.llm.vectors import unpack

#: Parts beyond those that may differ; as many parts with an empty signature need not sign it.
SPARE_PARTS = 2
#: Sets that may differ in fewer elements sign with whole parts, since thirds of them would often be empty.
LEAST_FOR_THIRDS = 16
#: Bins of a profile, and of a fine one. Counts stop at 255, which only brings profiles closer.
BINS, FINE_BINS = 128, 4_096
#: N-grams of sets, and profiles, compared at once; larger groups are compared block by block.
BLOCK_GRAMS, BLOCK_PROFILES, BLOCK_FINE = 1 << 20, 8_192, 2_048
#: Signatures that a task gathers before it sends them on.
PACKED_SIGNS = 1 << 20
#: Up to so many sets are sent to every executor to find their texts (50 bytes each); more are found by a shuffled join.
MOST_SENT = 1_000_000
#: The same for the references of large components, by their bytes.
MOST_SENT_BYTES = 64 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word n-grams of each row, sorted by row, and where each row's begin.

    A row with fewer words has one n-gram, all its words; one without words has none.
    """
    starts, ends, rows = word_spans(data, offsets)
    hashes, n = SpanHasher(data, LOWER_CODES)(starts, ends), len(offsets) - 1
    count = np.bincount(rows, minlength=n)
    begin = np.cumsum(count) - count
    size = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    owner = np.repeat(np.arange(n), size)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + begin[owner]
    gram = np.zeros(len(at), np.uint64)
    for step in range(words):
        have = at + step < (begin + count)[owner]
        gram[have] = mix(gram[have] * np.uint64(31) + hashes[at[have] + step])
    order = np.lexsort((gram, owner))
    gram, owner = gram[order], owner[order]
    fresh = np.ones(len(gram), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
    return gram[fresh], np.searchsorted(owner[fresh], np.arange(n + 1))


def _identify(grams: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of each set that does not depend on the order of its elements."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)])
    return (sums[edges[1:]] - sums[edges[:-1]]).astype(np.int64)


def size_bands(longest: int, threshold: float) -> np.ndarray:
    """First size of each band; sets of similar size lie in one band or in neighbouring ones.

    Two bands follow the one that holds ``longest``, so that the band after it
    has an end too. Bands do not depend on which sets are signed together.
    """
    bands, beyond = [1], 0
    while beyond < 2:
        bands.append(int(np.floor(bands[-1] / threshold + 1e-9)) + 1)
        beyond += bands[-1] > longest
    return np.array(bands)


def signatures(grams: np.ndarray, edges: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set and the set's row number.

    Each set signs for its own size band and the next, so that neighbouring
    bands meet. More parts than the spare ones always agree up to the elements
    that a signature may leave out. Empty signatures, which unlike sets share
    easily, are therefore needed only by sets that have them in more than the
    spare parts.
    """
    size = np.diff(edges)
    bands = size_bands(int(size.max(initial=1)), threshold)
    own = np.searchsorted(bands, size, "right") - 1
    out, rows = [], []
    spread = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    for step in (0, 1):
        band = own + step
        upper = bands[band + 1] - 1
        differ = np.floor(2 * upper * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)
        thirds = differ >= LEAST_FOR_THIRDS
        parts = np.where(size > 0, np.where(differ > 0, differ // (1 + thirds) + 1 + SPARE_PARTS, 1), 0)
        cells = parts * np.where(thirds, 3, 1)
        first = np.cumsum(cells) - cells
        row = np.repeat(np.arange(len(size)), size)
        cell = first[row] + ((spread >> np.uint64(32)) * cells[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(spread[order], dtype=np.uint64)])
        held = np.bincount(cell, minlength=cells.sum())
        ends = np.cumsum(held)
        content = sums[ends] - sums[ends - held]
        row = np.repeat(np.arange(len(size)), cells)
        cell = np.arange(len(row)) - first[row]
        part = (np.cumsum(parts) - parts)[row] + cell // np.where(thirds, 3, 1)[row]
        begin = np.flatnonzero(np.diff(part, prepend=-1))
        if len(begin):  # of a part in thirds, each signature leaves out one third
            content = np.where(thirds[row], np.add.reduceat(content, begin)[part] - content, content)
            held = np.where(thirds[row], np.add.reduceat(held, begin)[part] - held, held)
        bare = np.unique(part[held == 0])
        signs = (held > 0) | (np.bincount(row[begin[bare]], minlength=len(size))[row] > SPARE_PARTS)
        place = cell.astype(np.uint64) << np.uint64(20) | band[row].astype(np.uint64)
        out.append(mix(content + mix(place))[signs])
        rows.append(row[signs])
    return np.concatenate(out), np.concatenate(rows)


def _profile_type(bins: int) -> np.dtype:
    return np.dtype([("size", "<i8"), ("bins", "u1", bins)])


def profiles(grams: np.ndarray, edges: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Size of each set and the number of its elements in each bin."""
    n = len(edges) - 1
    out = np.zeros(n, _profile_type(bins))
    out["size"] = np.diff(edges)
    place = np.repeat(np.arange(n), out["size"]) * bins + (mix(grams ^ np.uint64(0x14057B7EF767814F)) % np.uint64(bins)).astype(np.int64)
    out["bins"] = np.minimum(np.bincount(place, minlength=n * bins), 255).reshape(n, bins)
    return out


def close_profiles(packed: list[bytes], threshold: tuple[int, int]) -> np.ndarray:
    """A member that stands for each profile's component, where profiles of sets that may be similar are linked.

    Similar sets of sizes a and b differ in at most (1 - t) / (1 + t) * (a + b)
    elements, and their bins in no more. Components are walked from profile to
    profile, each compared only with those not reached yet, so near copies cost
    one comparison each.
    """
    found = np.frombuffer(b"".join(packed), _profile_type(len(packed[0]) - 8))
    order = np.argsort(found["size"], kind="stable")
    size, bins = found["size"][order], found["bins"][order]
    begin = np.searchsorted(size, -(-size * threshold[0] // threshold[1]))  # others are too small or too large to be similar
    end = np.searchsorted(size, size * threshold[1] // threshold[0], "right")
    root, waiting = np.full(len(found), -1), np.ones(len(found), bool)
    for start in range(len(found)):
        if not waiting[start]:
            continue
        waiting[start], root[start], queue = False, start, [start]
        while queue:
            i = queue.pop()
            rest = begin[i] + np.flatnonzero(waiting[begin[i]:end[i]])
            if not len(rest):
                continue
            gap = (np.maximum(bins[rest], bins[i]) - np.minimum(bins[rest], bins[i])).sum(axis=1, dtype=np.uint32).astype(np.int64)
            fresh = rest[(threshold[1] + threshold[0]) * gap <= (threshold[1] - threshold[0]) * (size[rest] + size[i])]
            waiting[fresh], root[fresh] = False, start
            queue.extend(fresh.tolist())
    out = np.empty(len(found), np.int64)
    out[order] = order[root]
    return out


def linked_sets(packed: list[bytes], threshold: tuple[int, int]) -> np.ndarray:
    """A member that stands for each set's component, where similar sets are linked.

    A set is packed as its size and the elements in which it differs from the
    reference of its component, which is empty for small ones. These tell as much
    as the set, since the reference cancels out between two of them. Components
    are walked from set to set. Each counts the elements it shares with all sets
    not reached yet, through a list of the holders of each element.
    """
    sets, n = [np.frombuffer(x, np.uint64) for x in packed], len(packed)
    size, sets = np.array([s[0] for s in sets]).astype(np.int64), [s[1:] for s in sets]
    held = np.array([len(s) for s in sets])
    edges = np.concatenate([[0], np.cumsum(held)])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holder = np.repeat(np.arange(n), held)[np.argsort(column, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(column))])
    root, waiting, listed = np.full(n, -1), np.ones(n, bool), n
    for start in range(n):
        if not waiting[start]:
            continue
        waiting[start], root[start], queue = False, start, [start]
        while queue and waiting.any():
            i = queue.pop()
            if 2 * np.count_nonzero(waiting) < listed:  # forget the sets already reached
                kept, listed = waiting[holder], np.count_nonzero(waiting)
                begin, holder = np.concatenate([[0], np.cumsum(kept)])[begin], holder[kept]
            mine = column[edges[i]:edges[i + 1]]
            count = begin[mine + 1] - begin[mine]
            at = np.arange(count.sum()) + np.repeat(begin[mine] - np.cumsum(count) + count, count)
            apart = held + held[i] - 2 * np.bincount(holder[at], minlength=n)
            both = (size + size[i] - apart) // 2
            fresh = np.flatnonzero(waiting & (threshold[1] * both >= threshold[0] * (size + size[i] - both)))
            waiting[fresh], root[fresh] = False, start
            queue.extend(fresh.tolist())
    return root


def _with_blocks(groups: DataFrame, block: int, weight: Column, *keep: str) -> DataFrame:
    """``set_id``, ``component``, the columns ``keep`` and the pairs of blocks in which a set meets all others of its component.

    Blocks hold members of a total ``weight`` of about ``block``.
    """
    sized = groups.join(groups.groupBy("component").agg(F.sum(weight).alias("weight")), "component").withColumn("blocks", F.ceil(F.col("weight") / block))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return sized.select(F.col("node").alias("set_id"), "component", *keep, F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))).alias("pairs"))


def _links(sets: DataFrame, connect: Callable[[list[bytes], tuple[int, int]], np.ndarray], percent: int, tasks: int) -> DataFrame:
    """Links between sets of one component, enough to connect all that ``connect`` finds alike by their ``content``."""

    def compare(part: pa.Table) -> pa.Table:
        ids, group = part.column("set_id").to_numpy(), part.column("component").to_numpy()
        order = np.lexsort((ids, group))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (ids[order][1:] != ids[order][:-1]) | (group[order][1:] != group[order][:-1])
        order = order[fresh]
        content, found = part.column("content").to_pylist(), []
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            root = connect([content[i] for i in rows], (percent, 100))
            found.append(np.stack([ids[rows], ids[rows[root]]], axis=1)[root != np.arange(len(rows))])
        found = np.concatenate(found)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    small = F.size("pairs") == 1
    spread = sets.select("set_id", "component", "content", small.alias("small"), F.explode("pairs").alias("pair"))
    task = F.when(F.col("small"), F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "pair"))
    return spread.select("set_id", "component", "content", task.alias("task")).groupBy("task").applyInArrow(compare, "a long, b long")


def join_similar(docs: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id", buckets: int | None = None) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself
    included. Lower-cased words are cut at white space. Null, empty and wordless
    texts have no n-gram and no link. Documents with equal sets are one node, so
    copies are never paired with each other. A set that only documents without
    an id hold is linked with no other set.
    """
    threshold = percent / 100
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), whole_text())
    buckets = buckets or -(-(docs.agg(F.sum(F.octet_length(whole_text()))).first()[0] or 0) // (8 << 20)) or 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_chunks(batch.column("text")):
                grams, edges = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(edges) - 1), pa.array(np.diff(edges)), pa.array(_identify(grams, edges)),
                                                  pa.array([x.tobytes() for x in profiles(grams, edges)], pa.binary())], ["doc_id", "n_shingles", "set_id", "content"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(signs: list[np.ndarray], owners: list[np.ndarray]) -> list[pa.RecordBatch]:
            sign_ = np.concatenate(signs)
            return packets(0, *bucket_order(sign_, buckets), sign=sign_, owner=np.concatenate(owners)).drop_columns("home").to_batches()

        for batch in batches:
            signs, owners, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(0, np.int64)
            for _, offsets, data in text_chunks(batch.column("text")):
                grams, edges = shingle_sets(data, offsets, words)
                ids = _identify(grams, edges)
                sign_, row = signatures(grams, edges, threshold)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                once &= ~np.isin(ids, done)  # equal sets sign once per batch
                signs.append(sign_[once[row]])
                owners.append(ids[row[once[row]]])
                done = np.append(done, ids[once])
                if sum(map(len, signs)) >= PACKED_SIGNS:
                    yield from packed(signs, owners)
                    signs, owners = signs[:1], owners[:1]
            yield from packed(signs, owners)

    def meet(part: pa.Table) -> pa.Table:
        """Members of each signature's group of two sets or more; the group is named by a hash of its members."""
        sign_, owner = unpack(part.column("sign"), np.uint64), unpack(part.column("owner"), np.int64)
        order = np.lexsort((owner, sign_))
        sign_, owner = sign_[order], owner[order]
        fresh = np.ones(len(sign_), bool)
        fresh[1:] = (sign_[1:] != sign_[:-1]) | (owner[1:] != owner[:-1])
        sign_, owner = sign_[fresh], owner[fresh]
        begin = np.flatnonzero(np.concatenate([[True], sign_[1:] != sign_[:-1]])) if len(sign_) else np.zeros(0, np.int64)
        size = np.diff(np.append(begin, len(sign_)))
        names = np.add.reduceat(mix(owner.astype(np.uint64)), begin) if len(begin) else np.zeros(0, np.uint64)
        first = np.zeros(len(begin), bool)
        first[np.unique(names, return_index=True)[1]] = True
        kept = np.repeat(first & (size > 1), size)
        return pa.table({"component": np.repeat(names, size)[kept].astype(np.int64), "node": owner[kept]})

    described = write_once(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, content binary"), "sets")
    shared = texts.mapInArrow(sign, "bucket long, sign binary, owner binary").groupBy("bucket").applyInArrow(meet, "component long, node long")
    signed = _with_blocks(write_once(shared.distinct(), "candidates"), BLOCK_PROFILES, F.lit(1))
    sets = described.groupBy("set_id").agg(F.first("content").alias("content"))
    near = connected_components(_links(sets.join(signed, "set_id"), close_profiles, percent, buckets * 4))
    firsts = described.groupBy(F.col("set_id").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("grams"))
    members = write_once(near.join(firsts, "node"), "members")
    few = members.count() <= MOST_SENT
    pair_type = "array<struct<i: bigint, j: bigint>>"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_chunks(batch.column("text")):
                grams, edges = shingle_sets(data, offsets, words)
                part = batch.slice(first, len(edges) - 1)
                right = np.flatnonzero(_identify(grams, edges) == np.asarray(part.column("set_id")))
                part, content = part.take(pa.array(right)), []
                for i, reference, fine in zip(right, part.column("reference"), part.column("fine").to_pylist()):
                    mine = grams[edges[i]:edges[i + 1]]
                    if fine:
                        content.append(profiles(mine, np.array([0, len(mine)]), FINE_BINS).tobytes())
                    else:
                        other = np.frombuffer(reference.as_py() or b"", np.uint64)[1:]
                        content.append(np.uint64(len(mine)).tobytes() + np.setxor1d(mine, other, assume_unique=True).tobytes())
                yield pa.RecordBatch.from_arrays([part.column("set_id"), part.column("component"), part.column("pairs"), pa.array(content, pa.binary())],
                                                 ["set_id", "component", "pairs", "content"])

    def sets_of(wanted: DataFrame, references: DataFrame | None = None, fine: bool = False) -> DataFrame:
        """The n-grams of sets, packed as differences from their component's reference, or their fine profiles."""
        found = texts.join(F.broadcast(wanted) if few else wanted, "doc_id")
        found = found.withColumn("reference", F.lit(None).cast("binary")) if references is None else found.join(references, "component", "left")
        return found.select("set_id", "component", "pairs", "text", "reference", F.lit(fine).alias("fine")).mapInArrow(
            fetch, f"set_id long, component long, pairs {pair_type}, content binary")

    crowded = members.groupBy("component").agg(F.sum("grams").alias("all")).where(F.col("all") > BLOCK_GRAMS).select("component")
    crowds = write_once(_with_blocks(members.join(crowded, "component", "left_semi"), BLOCK_FINE, F.lit(1), "doc_id"), "crowds")
    parted = connected_components(_links(sets_of(crowds, fine=True), close_profiles, percent, buckets * 4))
    members = write_once(members.join(crowded, "component", "left_anti").unionByName(parted.join(firsts, "node")), "members")
    holders = write_once(_with_blocks(members, BLOCK_GRAMS, F.col("grams"), "doc_id"), "holders")

    # sets of large components travel to several blocks, so they travel as differences from one of them
    large = holders.where(F.size("pairs") > 1).groupBy("component").agg(F.min(F.struct("set_id", "doc_id")).alias("first"))
    references = write_once(sets_of(large.select("component", "first.*", F.array().cast(pair_type).alias("pairs"))).select("component", F.col("content").alias("reference")), "references")
    small = (references.agg(F.sum(F.octet_length("reference"))).first()[0] or 0) <= MOST_SENT_BYTES
    fetched = sets_of(holders, F.broadcast(references) if small else references)
    links = _links(fetched, linked_sets, percent, buckets * 4)
    linked = connected_components(links)
    classes = described.drop("content").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("class", F.coalesce("component", "set_id"))
    least = classes.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    return classes.join(least, "class", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))

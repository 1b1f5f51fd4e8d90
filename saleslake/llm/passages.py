"""Remove passages that occur anywhere else, byte for byte, with a sparse suffix array.

A passage is a string of ``LENGTH`` bytes.  Only suffixes at anchors are sorted: every passage
picks the position with the smallest hash among its own bytes, so equal passages pick the same
one.  An anchor whose next bytes occur once needs no further look.  The others' suffixes are
sorted into runs on each task and exchanged front-coded, that is without the prefix shared
with the suffix before.  A loser tree merges the runs; it compares two suffixes only beyond
what is known to be equal, and so yields the length of every common prefix on the way.

Two passages are equal if their anchor has the same place in both and they agree to its right
and to its left.  The common prefixes of the sorted suffixes, and of the sorted reversed bytes
before the anchors, number both sides, and equal pairs of numbers are equal passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import textarrays as ta
from saleslake.llm.tables import read, stored
from saleslake.operators.joins import lookup_join

LENGTH = 400
# Bytes after an anchor that must occur twice before its suffix is sorted.
CORE = 64
# Bytes of text whose suffixes make one sorted run.
RUN = 8 << 20

ANCHORS = "core array<long>, at array<int>, low array<int>, high array<int>"


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of a group of texts: core hash, position, and first and last passage that pick it."""
    width = LENGTH - CORE + 1
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    sums = np.zeros(len(data) + 1, np.uint64)
    up, down = ta.powers(len(data))
    np.cumsum(ta.BYTE_CODE[data] * up[:len(data)], out=sums[1:])
    short = ta.mixed((sums[16:] - sums[:-16]) * down[:len(data) - 15])
    place = np.arange(len(short), dtype=np.uint64)
    rank = (short >> np.uint64(32) << np.uint64(32)) | place  # the leftmost of equal hashes
    full = np.full(-(-len(rank) // width) * width, np.uint64(2**64 - 1))
    full[:len(rank)] = rank
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    pick = (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)
    start = np.arange(count)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:count] == text[LENGTH - 1:]
    start, pick = start[inside], pick[inside]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    turn = np.flatnonzero((np.diff(pick) != 0) | (np.diff(start) != 1)) + 1
    first, last = np.concatenate([[0], turn]), np.concatenate([turn, [len(pick)]]) - 1
    at = pick[first]
    core = ta.mixed((sums[at + CORE] - sums[at]) * down[at]).view(np.int64)
    return core, at, start[first], start[last]


def _anchored(texts: pa.Array) -> pa.Array:
    data, offsets = ta.text_bytes(texts)
    columns: list[list] = [[] for _ in range(4)]
    for a, b in ta.groups(offsets):
        own = offsets[a:b + 1] - offsets[a]
        core, at, low, high = anchors(data[offsets[a]:offsets[b]], own)
        ends = np.searchsorted(low, own)
        for k in range(b - a):
            rows = slice(ends[k], ends[k + 1])
            columns[0].append(core[rows])
            for out, values in zip(columns[1:], (at, low, high)):
                out.append((values[rows] - own[k]).astype(np.int32))
    kinds = [pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["core", "at", "low", "high"])


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 64], b[known:known + 64]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size], "big") ^ int.from_bytes(y[:size], "big")
            return known + (size - (differ.bit_length() + 7) // 8)
        known += 64
    return end


def merge(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs with a loser tree; yields run, place in it and common prefix with the last.

    A run is its suffixes and the common prefix of each with the one before.  Every waiting
    suffix knows its common prefix with the last one given out.  The longer that is, the sooner
    it comes; only equal lengths need a comparison, which starts behind them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place, shared = [0] * size, [0] * size
    head: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (size - len(runs))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads; the loser learns what it shares with the winner."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = common(x, y, shared[a])
        first = len(x) <= len(y) if both == min(len(x), len(y)) else x[both] < y[both]
        win, lose = (a, b) if first else (b, a)
        shared[lose] = both
        return win, lose

    losers = [0] * size
    level = list(range(size))
    while len(level) > 1:
        base, results = len(level) // 2, []
        for k in range(base):
            win, lose = play(level[2 * k], level[2 * k + 1])
            losers[base + k] = lose
            results.append(win)
        level = results
    top = level[0]
    while head[top] is not None:
        yield top, place[top], shared[top]
        place[top] += 1
        suffixes, prefixes = runs[top]
        more = place[top] < len(suffixes)
        head[top] = suffixes[place[top]] if more else None
        shared[top] = prefixes[place[top]] if more else 0
        node, winner = (top + size) // 2, top
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
        top = winner


def equal_passages(right: np.ndarray, left: list[bytes], before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For suffixes in order, which of their passages occur twice.

    ``right`` is the common prefix of each suffix with the one before.  A passage is told by
    how far before the anchor it starts, from ``after`` to ``before``; that is its column.
    """
    order = sorted(range(len(left)), key=left.__getitem__)
    shared = np.array([0] + [common(left[a], left[b]) for a, b in zip(order, order[1:])])
    order = np.array(order)
    found = np.zeros((len(left), LENGTH - CORE + 1), bool)
    number = np.zeros(len(left), np.int64)
    for back in range(int(after.min()), int(before.max()) + 1):
        rows = np.flatnonzero((after <= back) & (back <= before))
        if len(rows) > 1:
            number[order] = np.cumsum(shared < back)
            pair = (np.cumsum(right < LENGTH - back) * (len(left) + 1) + number)[rows]
            by = np.argsort(pair)
            same = np.diff(pair[by]) == 0
            twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            found[rows[by[twice]], back] = True
    return found


def _runs(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted, front-coded runs of suffixes, one row for each part that they go to."""
    def coded(entries: list[tuple]) -> Iterator[tuple]:
        entries.sort()
        at = 0
        while at < len(entries):
            part, end = entries[at][0], at
            numbers, data, done, last = [], [], [], b""
            while end < len(entries) and entries[end][0] == part:
                _, suffix, left, key, other, place, low, high = entries[end]
                copies = end + 1
                while copies < len(entries) and entries[copies][:3] == (part, suffix, left):
                    copies += 1
                if copies - end > 1:  # copies settle each other here; one of them goes on for the rest
                    done += [(e[3], e[4], e[6], e[7] + LENGTH) for e in entries[end:copies]]
                shared = common(last, suffix)
                numbers.append((key, other, place, low, high, shared, len(suffix) - shared, len(left)))
                data += [suffix[shared:], left]
                last, end = suffix, copies
            yield part, np.array(numbers, np.int64).tobytes(), b"".join(data), np.array(done, np.int64).tobytes()
            at = end

    def batch_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*rows))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, [pa.int32(), *[pa.binary()] * 3])], ["part", "numbers", "data", "done"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, size = [], 0
        for batch in batches:
            for row in batch.select(["key", "other", "text", "found"]).to_pylist():
                text = row["text"].encode()
                for a in row["found"]:
                    at, low, high = a["at"], a["low"], a["high"]
                    suffix, left = text[at:high + LENGTH], text[low:at][::-1]
                    entries.append((a["core"] % parts, suffix, left, row["key"], row["other"], at, low, high))
                    size += len(suffix) + len(left)
                if size > RUN:
                    yield from batch_of(coded(entries))
                    entries, size = [], 0
        yield from batch_of(coded(entries))
    return run


def _spans(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for rows in parts:
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(4)], ["key", "other", "start", "end"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of all suffixes that share a part; rows come sorted by part."""
    def settle(runs: list[tuple[np.ndarray, bytes]]) -> np.ndarray:
        suffixes, lefts, shared = [], [], []
        for numbers, data in runs:
            at, last, own, sides = 0, b"", [], []
            for both, rest, left in numbers[:, 5:].tolist():
                last = last[:both] + data[at:at + rest]
                own.append(last)
                sides.append(data[at + rest:at + rest + left])
                at += rest + left
            suffixes.append(own)
            lefts.append(sides)
            shared.append(numbers[:, 5].tolist())
        order = np.array(list(merge(list(zip(suffixes, shared)))), np.int64)
        first = np.cumsum([0] + [len(n) for n, _ in runs])
        numbers = np.concatenate([n for n, _ in runs])[first[order[:, 0]] + order[:, 1]]
        out = []
        cuts = [0, *(np.flatnonzero(order[1:, 2] < CORE) + 1).tolist(), len(order)]
        edges, begun = [], 0
        for cut in cuts[1:]:  # suffixes with other cores never match, so work on some cores at a time
            if cut - begun >= 4000 or cut == len(order):
                edges.append((begun, cut))
                begun = cut
        for a, b in edges:
            if b - a < 2:
                continue
            n = numbers[a:b]
            left = [lefts[r][k] for r, k in order[a:b, :2].tolist()]
            found = equal_passages(order[a:b, 2], left, n[:, 2] - n[:, 3], n[:, 2] - n[:, 4])
            edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, low = np.nonzero(edge == 1)
            _, high = np.nonzero(edge == -1)
            out.append(np.column_stack([n[row, :2], n[row, 2] - high + 1, n[row, 2] - low + LENGTH]))
        return np.concatenate(out) if out else np.zeros((0, 4), np.int64)

    part, runs = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part:
                yield from _spans([settle(runs)] if runs else [])
                part, runs = row["part"], []
            runs.append((np.frombuffer(row["numbers"], np.int64).reshape(-1, 8), row["data"]))
            yield from _spans([np.frombuffer(row["done"], np.int64).reshape(-1, 4)])
    yield from _spans([settle(runs)] if runs else [])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated stretches."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text, kept, at, spans, gone = row["text"].encode(), [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in row["spans"]):
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                    at = start
                gone += max(0, end - at)
                at = max(at, end)
            kept.append(text[at:])
            left = b"".join(kept)
            out.append((row["key"], row["other"], gone, spans, hashlib.sha256(left).hexdigest(), left))
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [*[pa.int64()] * 4, pa.string(), pa.binary()])],
            ["key", "other", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_anchors(base: DataFrame) -> DataFrame:
    """One row per anchor whose core occurs more than once.

    A line repeated throughout many texts can hold most anchors, so the join spreads such cores.
    """
    every = base.select("key", "other", F.explode(F.arrays_zip("core", "at", "low", "high")).alias("a"))
    twice = base.select(F.explode("core").alias("core")).groupBy("core").count().where("count > 1").select("core")
    return lookup_join(every.withColumn("core", F.col("a.core")), twice, "core", max_broadcast_rows=0)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a passage of 400 bytes that also starts anywhere else.

    Returns per row ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches),
    ``kept_sha256`` of the bytes left, and ``kept``, those bytes, or null where nothing was
    removed.  Overlapping passages count, and so do passages within one text; all are judged
    on the input.  A null text is empty.  Repeated rows lose all passages, since each also
    stands in the other.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", F.xxhash64(F.lit(1), "id", "text").alias("key"), F.xxhash64(F.lit(2), "id", "text").alias("other"))
    kind = "struct<" + ",".join(c.strip().replace(" ", ":") for c in ANCHORS.split(", ")) + ">"
    base = stored(own.select("id", "key", "other", F.octet_length("text").cast("long").alias("n_bytes"),
                             F.sha2(F.col("text").cast("binary"), 256).alias("whole"),
                             F.arrow_udf(_anchored, kind)("text").alias("a")).select("*", "a.*").drop("a"), "anchors")
    chosen = repeated_anchors(base).groupBy("key", "other").agg(F.collect_set("a").alias("found"))
    texts = stored(own.drop("id").join(chosen, ["key", "other"]), "candidates")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (texts.mapInArrow(_runs(parts), "part int, numbers binary, data binary, done binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_merged, "key long, other long, start long, end long")
             .groupBy("key", "other").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    cut = (texts.select("key", "other", "text").dropDuplicates(["key", "other"]).join(spans, ["key", "other"])
           .mapInArrow(_removed, "key long, other long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
    return base.select("id", "key", "other", "n_bytes", "whole").join(cut, ["key", "other"], "left").select(
        "id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"), "kept")


def unique_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    return without_repeats(read(spark, tables, "documents")).drop("kept").withColumnRenamed("id", "doc_id")

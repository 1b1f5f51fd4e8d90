"""Near-duplicate texts by DartMinHash signatures and banded joining.

A text is a weighted set: its windows of five words, each as heavy as it is frequent.  Hashed
darts fall on every element's region (as high as its weight, open towards later times); the
earliest dart at each coordinate is the signature.  Two texts agree at a coordinate with the
probability of their weighted Jaccard similarity, and a sparse text costs little more than one
dart per element.

Texts that share a whole band of coordinates meet in a bucket.  A bucket gives a maximum
spanning tree over its members instead of all pairs: such a tree connects whatever pairs above
any threshold connect.  Texts that its links may connect are a family.  Where the links leave
room for doubt, all texts of the family are compared with each other, exactly: one link that
proves too weak says nothing about the other pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import textarrays as ta
from saleslake.llm.components import components
from saleslake.llm.tables import read, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
COORDINATES = BANDS * ROWS
# Signatures estimate similarity within about 0.05.  Links estimated below the first value are
# dropped; a family that links above the second hold together needs no exact comparison.
DOUBTFUL, SURE = 0.6, 0.92
# Members of a bucket compared at a time; larger buckets are split so that every two members meet.
BLOCK = 4096
# Texts of a family, and their characters, that make a part; each task compares two parts.
PART, PART_CHARS = 2048, 16 << 20
# Elements in more texts than this are compared as a matrix, others pair by pair.
COMMON = 32

_U = np.uint64
_EMPTY = _U(2**64 - 1)


def shingles(w: ta.Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every window of five words; a shorter text is one window."""
    count = np.bincount(w.text, minlength=n_texts)
    codes, texts = [], []
    for n in range(1, SHINGLE_WORDS + 1):
        code, first = ta.windows(w, n)
        text = w.text[first]
        if n < SHINGLE_WORDS:
            own = count[text] == n
            code, text = code[own], text[own]
        codes.append(code)
        texts.append(text)
    return np.concatenate(codes), np.concatenate(texts)


def weighted(code: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each text and how often they occur."""
    own = ta.mixed(code + ta.mixed(text.astype(_U)))
    order = np.argsort(own)
    ranked = own[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else order
    weight = np.diff(np.concatenate([first, [len(ranked)]]))
    return code[order[first]], text[order[first]], weight


def throw_darts(code: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The signature of each text, one row of 32-bit dart names; texts without elements keep ones.

    An element's region is cut into slabs of height 1, 1, 2, 4 and so on, so equal elements of
    different weight share the darts of their common slabs.  Within a slab, darts arrive like
    a Poisson process; only those early enough to matter are thrown.
    """
    slabs = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    item = np.repeat(np.arange(len(code)), slabs)
    slab = np.arange(len(item)) - np.repeat(np.cumsum(slabs) - slabs, slabs)
    low = np.where(slab, 2.0 ** (slab - 1), 0)
    width = np.where(slab, low, 1)
    seed, text, weight = ta.mixed(code[item] + slab.astype(_U) * _U(0xA24BAED4963EE407)), text[item], weight[item]
    total = np.bincount(text, np.minimum(width, weight - low), n_texts)
    until = COORDINATES * (np.log(COORDINATES) + 3) / np.maximum(total, 1)
    best = np.full(n_texts * COORDINATES, _EMPTY)
    live = np.arange(len(seed))
    while len(live):
        at, time, thrown = live, np.zeros(len(live)), 0
        while len(at):
            block = 1 if len(at) > 4000 else 32
            turn = np.arange(thrown + 1, thrown + block + 1).astype(_U) * _U(0x9FB21C651E98DF25)
            dart = ta.mixed(seed[at][:, None] + turn)
            gap = -np.log(((dart >> _U(11)).astype(float) + 1) * 2.0**-53) / width[at][:, None]
            gap[:, 0] += time
            times = np.cumsum(gap, 1)
            name = ta.mixed(dart)
            height = low[at][:, None] + width[at][:, None] * ((name >> _U(40)).astype(float) * 2.0**-24)
            row, col = np.nonzero((times < until[text[at]][:, None]) & (height < weight[at][:, None]))
            name = name[row, col]
            place = text[at[row]] * COORDINATES + (name % _U(COORDINATES)).astype(np.int64)
            early = times[row, col].astype(np.float32).view(np.uint32).astype(_U) << _U(32)
            np.minimum.at(best, place, early | (ta.mixed(name) >> _U(32)))
            on = times[:, -1] < until[text[at]]
            at, time, thrown = at[on], times[on, -1], thrown + block
        short = (best.reshape(n_texts, -1) == _EMPTY).any(1)  # a coordinate without a dart: throw for longer
        until = np.where(short, until * 3, 0)
        live = np.flatnonzero(short[text])
    return best.reshape(n_texts, COORDINATES).astype(np.uint32)


def band_codes(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(_U)
    code = np.broadcast_to(np.arange(BANDS).astype(_U), parts.shape[:2])
    for k in range(ROWS):
        code = ta.mixed(code * _U(0xD6E8FEB86659FD93) + parts[:, :, k])
    return code.view(np.int64)


SIGNED = "struct<bands:array<long>,signature:binary>"


def signed(texts: pa.Array) -> pa.Array:
    """Band hashes and the signature's low bytes for each text; null where a text has no word."""
    data, offsets = ta.text_bytes(texts)
    bands, marks = [], []
    for a, b in ta.groups(offsets):
        w = ta.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        signature = throw_darts(*weighted(*shingles(w, b - a)), b - a)
        some = np.bincount(w.text, minlength=b - a) > 0
        bands += [x if ok else None for ok, x in zip(some, band_codes(signature))]
        marks += [x.tobytes() if ok else None for ok, x in zip(some, signature.astype(np.uint8))]
    return pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                                      ["bands", "signature"])


def spanning_tree(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of a maximum spanning tree by the share of equal coordinates, and that share."""
    n = len(signature)
    left = np.arange(1, n)
    best, link = np.full(n, -1.0), np.zeros(n, np.int64)
    tree, last = np.zeros((n - 1, 2), np.int64), 0
    share = np.zeros(n - 1)
    for k in range(n - 1):
        like = (signature[left] == signature[last]).mean(1)
        closer = like > best[left]
        best[left[closer]], link[left[closer]] = like[closer], last
        at = int(np.argmax(best[left]))
        last = int(left[at])
        tree[k], share[k] = (link[last], last), best[last]
        left = np.delete(left, at)
    return tree[:, 0], tree[:, 1], share


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of each set of signatures; rows come sorted by set."""
    def links(ids: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        a, b, share = spanning_tree(marks)
        keep = share >= DOUBTFUL
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(ids[a], ids[b])[keep]), pa.array(np.maximum(ids[a], ids[b])[keep]),
             pa.array(share[keep])], ["a", "b", "share"])

    held, ids, marks = None, [], []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        own = batch.column(1).to_numpy()
        rows = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            if keys[a] != held:
                if sum(map(len, ids)) > 1:
                    yield links(np.concatenate(ids), np.concatenate(marks))
                held, ids, marks = keys[a], [], []
            ids.append(own[a:b])
            marks.append(rows[a:b])
    if sum(map(len, ids)) > 1:
        yield links(np.concatenate(ids), np.concatenate(marks))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets given as elements and their counts."""
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][at], b[1][bt]).sum()
    return float(both / max(a[1].sum() + b[1].sum() - both, 1))


def shared_weights(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The weight that every two of the sets have in common."""
    n = len(sets)
    code, weight = (np.concatenate(x) for x in zip(*sets))
    level = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    text = np.repeat(np.repeat(np.arange(n), [len(c) for c, _ in sets]), weight)
    unit = ta.mixed(np.repeat(code, weight) + level.astype(_U) * _U(0xA24BAED4963EE407))
    order = np.argsort(unit, kind="stable")
    unit, text = unit[order], text[order]
    run = np.cumsum(np.concatenate([[0], unit[1:] != unit[:-1]])) if len(unit) else order
    often = np.bincount(run)[run]
    both = np.zeros((n, n), np.float32)
    rare = often <= COMMON
    own, at = run[rare], text[rare]
    for step in range(1, COMMON):
        same = np.flatnonzero(own[step:] == own[:-step])
        if not len(same):
            break
        np.add.at(both, (at[same], at[same + step]), 1)
    both += both.T.copy()
    _, column = np.unique(run[~rare], return_inverse=True)
    edges = np.searchsorted(column, np.arange(0, column[-1] + 1 + 4096, 4096)) if len(column) else []
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        present = np.zeros((n, 4096), np.float32)
        present[text[~rare][a:b], column[a:b] - k * 4096] = 1
        both += present @ present.T
    return both


def groups_of(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each set the first one that it is connected to by similar pairs."""
    if len(sets) == 2:
        return np.array([0, 0 if similarity(*sets) >= SIMILARITY else 1])
    both, total = shared_weights(sets), np.array([w.sum() for _, w in sets], float)
    first = np.full(len(sets), -1)
    for k in range(len(sets)):
        waiting = [k] if first[k] < 0 else []
        first[waiting] = k
        while waiting:
            at = waiting.pop()
            like = both[at] / (total[at] + total - both[at])
            near = np.flatnonzero((first < 0) & (like >= SIMILARITY))
            first[near] = k
            waiting += near.tolist()
    return first


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all similar texts of each set; rows come sorted by set."""
    def links(ids: list[int], sets: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        own, first = np.array(ids, np.int64), groups_of(sets) if len(ids) > 1 else np.zeros(len(ids), int)
        return pa.RecordBatch.from_arrays([pa.array(own[first]), pa.array(own)], ["a", "b"])

    held, ids, sets = None, [], []
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column(2))
        keys, own = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lo, hi in ta.groups(offsets):
            w = ta.words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            code, text, weight = weighted(*shingles(w, hi - lo))
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(hi - lo + 1))
            for k in range(lo, hi):
                if keys[k] != held:
                    if ids:
                        yield links(ids, sets)
                    held, ids, sets = keys[k], [], []
                part = order[ends[k - lo]:ends[k - lo + 1]]
                ids.append(own[k])
                sets.append((code[part], weight[part]))
    if ids:
        yield links(ids, sets)


def dealt(rows: DataFrame, by: str, sizes: DataFrame) -> DataFrame:
    """The rows in sets, told by ``deal``, such that any two with the same ``by`` meet in one.

    ``sizes`` has the number of ``parts`` for each ``by``.  Every two parts make a set.
    """
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != part)
    sets = F.transform(others, lambda k: F.xxhash64(by, F.least(k, part), F.greatest(k, part)))
    return rows.join(F.broadcast(sizes.where("parts > 1")), by, "left").withColumn(
        "deal", F.explode(F.when(F.col("parts").isNull(), F.array(by)).otherwise(sets))).drop("parts")


def connected(links: DataFrame, own: DataFrame) -> DataFrame:
    """Groups (``id``, ``root``) of texts with a similar pair between them, from estimated links."""
    families = components(links).withColumnRenamed("root", "family")
    sure = components(links.where(F.col("share") >= SURE))
    members = stored(families.join(sure, "id", "left").select("id", "family", F.coalesce("root", "id").alias("root")),
                     "families")
    doubtful = members.groupBy("family").agg((F.min("root") != F.max("root")).alias("open")).where("open")
    texts = stored(members.join(doubtful, "family", "left_semi").join(own, "id").select("family", "id", "text")
                   .dropDuplicates(["id"]), "doubtful-texts")
    size = F.greatest(F.lit(1 / PART), F.length("text") / PART_CHARS)
    parts = texts.groupBy("family").agg(F.ceil(F.sum(size)).cast("int").alias("parts"))
    exact = (dealt(texts, "family", parts).select("deal", "id", "text").repartition("deal")
             .sortWithinPartitions("deal", "id").mapInArrow(_exact_links, "a long, b long"))
    return (members.join(doubtful, "family", "left_anti").select("id", F.col("family").alias("root"))
            .union(components(exact).select("id", "root")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies of every row: ``id`` and ``group``, the smallest id in the group.

    Two texts are linked if their weighted sets of five-word windows have a similarity of at
    least 0.8; linked texts form a group.  Equal texts are one text from the start, so their
    number costs nothing later; null counts as empty, and empty texts are equal.  A text
    without words is linked to its equals only.  Rows with a null id form no link and have a null group.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marks = stored(own.select("id", F.unhex(F.md5("text")).alias("copy"),
                              F.arrow_udf(signed, SIGNED)("text").alias("s"))
                   .select("id", "copy", "s.*"), "signatures")
    distinct = marks.where("id is not null").groupBy("copy").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    distinct = stored(distinct, "distinct-texts")
    buckets = distinct.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").count().where("count > 1")
    parts = shared.where(F.col("count") > BLOCK).select("band", F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("parts"))
    members = (dealt(buckets.join(shared.select("band"), "band"), "band", parts)
               .join(distinct.select("id", "signature"), "id")
               .select("deal", "id", "signature").repartition("deal").sortWithinPartitions("deal", "id"))
    links = stored(members.mapInArrow(_bucket_links, "a long, b long, share double")
                   .groupBy("a", "b").agg(F.max("share").alias("share")), "links")
    groups = connected(links, own)
    texts = distinct.select("copy", "id").join(groups, "id", "left").select(
        "copy", F.coalesce("root", "id").alias("group"))
    return marks.select("id", "copy").join(texts, "copy", "left").select(
        "id", F.when(F.col("id").isNotNull(), F.col("group")).alias("group"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return near_copies(read(spark, tables, "documents")).select(
        F.col("id").alias("doc_id"), F.col("group").alias("group_id"))

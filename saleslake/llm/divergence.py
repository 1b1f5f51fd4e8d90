"""Audit how far the sources of each language differ in the words they use.

Texts are counted as white-space chunks first.  Each distinct chunk is cut into terms once for
the whole corpus, and its terms are joined back to the counts, so a word that occurs a billion
times is tokenised once.  Only counts are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm import textarrays as ta
from saleslake.llm.tables import read, stored

# Runs of ASCII letters and characters beyond ASCII; white space never lies inside one.
TERM = r"([^\x00-\x40\x5B-\x60\x7B-\x7F]+)"
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
OUTSIDE = "".join(c for c in map(chr, range(128)) if not c.isalpha())
MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

# Chunks of more bytes, such as code without spaces, are cut between their terms as well.
LONG_CHUNK = 64
# Bytes of text counted at a time within a task.
SLICE = 1 << 22
# Bits of a filter for chunks.  More chunks than that make it let more through, never less.
FILTER_BITS = 1 << 26


def _codes(column: pa.DictionaryArray) -> np.ndarray:
    return column.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Non-empty chunks of texts and the number of the text each lies in."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    chunks, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(chunks, "")
    return chunks.filter(real), owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Counted:
    """Chunks of some documents: one entry per document and distinct chunk in it.

    ``names`` are in lower case and without the characters around a chunk that belong to no term.
    """

    names: pa.Array
    doc: np.ndarray
    chunk: np.ndarray
    uses: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Counted]]:
    for batch in batches:
        _, offsets = ta.text_bytes(batch["text"])
        for first, last in ta.groups(offsets, SLICE):
            docs = batch.slice(first, last - first)
            chunks, owner = _split(docs["text"])
            long = pc.greater(pc.binary_length(chunks), LONG_CHUNK)
            if pc.any(long).as_py():
                parts, inner = _split(pc.replace_substring_regex(chunks.filter(long), BETWEEN_TERMS, " "))
                is_long = long.to_numpy(zero_copy_only=False)
                owner = np.concatenate([owner[~is_long], owner[is_long][inner]])
                chunks = pa.concat_arrays([chunks.filter(pc.invert(long)), parts])
            chunks = chunks.dictionary_encode()
            names = pc.ascii_lower(pc.ascii_trim(chunks.dictionary, characters=OUTSIDE)).dictionary_encode()
            code, n = _codes(names)[_codes(chunks)], max(len(names.dictionary), 1)
            named = pc.not_equal(names.dictionary, "").to_numpy(zero_copy_only=False)[code]
            pairs, uses = np.unique(owner[named] * n + code[named], return_counts=True)
            yield docs, Counted(names.dictionary, *np.divmod(pairs, n), uses)


def _count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per language and chunk within each slice."""
    for docs, found in _counted(batches):
        lang = docs["lang"].dictionary_encode()
        n = max(len(found.names), 1)
        keys, held = np.unique(_codes(lang)[found.doc] * n + found.chunk, return_counts=True)
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(keys // n)),
                                          found.names.take(pa.array(keys % n)), pa.array(held)],
                                         ["lang", "chunk", "docs"])


def _bits(chunks: pa.Array) -> np.ndarray:
    """The filter bit of each chunk (of an empty one, the first)."""
    data, offsets = ta.text_bytes(chunks)
    found = ta.words(data, offsets)
    bits = np.zeros(len(chunks), np.int64)
    bits[found.text] = found.code % np.uint64(FILTER_BITS)
    return bits


def _chunk_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_bits(batch["chunk"]) + 1)], ["bit"])


def chunk_filter(chunks: DataFrame) -> np.ndarray:
    """Which filter bits the column ``chunk`` sets: always ``FILTER_BITS`` bits, however many chunks."""
    parts = (chunks.select("chunk").mapInArrow(_chunk_bits, "bit long")
             .groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros((-(-FILTER_BITS // 32768), 4096), np.uint8)
    for part, bits in parts:
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _count_uses(batches: Iterator[pa.RecordBatch], wanted: Broadcast, unsure: Broadcast) -> Iterator[pa.RecordBatch]:
    """Occurrences of wanted chunks per language and source, and per document of unsure ones."""
    def passes(bits: np.ndarray, chunk_filter: np.ndarray) -> np.ndarray:
        return (chunk_filter[bits >> 3] >> (bits & 7) & 1).astype(bool)

    for docs, found in _counted(batches):
        bits = _bits(found.names)
        keep = passes(bits, wanted.value)[found.chunk]
        doc, chunk, uses = found.doc[keep], found.chunk[keep], found.uses[keep]
        lang, source = docs["lang"].dictionary_encode(), docs["source"].dictionary_encode()
        group = (_codes(lang) * len(source.dictionary) + _codes(source))[doc]
        single = passes(bits, unsure.value)[chunk]
        # A document number of its own keeps the rows of unsure chunks apart.
        apart = np.where(single, doc + 1, 0)
        order = np.lexsort((apart, chunk, group))
        key = np.stack([group, chunk, apart])[:, order]
        first = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(0)][:len(order)])
        row = pa.array(doc[order[first]])
        ids = docs["doc"].to_numpy(zero_copy_only=False)[doc[order[first]]]
        yield pa.RecordBatch.from_arrays(
            [docs["lang"].take(row), docs["source"].take(row), found.names.take(pa.array(key[1, first])),
             pa.array(ids, pa.int64(), mask=key[2, first] == 0),
             pa.array(np.add.reduceat(uses[order], first) if len(first) else uses)],
            ["lang", "source", "chunk", "doc", "uses"])


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences per ``lang``, ``source`` and ``term`` of the terms that at least ``min_docs``
    documents of the language hold.

    A first pass counts the documents of each chunk.  Different chunks of one document can hold the
    same term (``word`` and ``word-for-word``), so the documents of a term are only bounded by this: at least
    those of its most common chunk, at most those of all.  A second pass counts the occurrences of
    chunks whose terms can reach the limit.  Where the limit lies between the bounds it also keeps
    the documents apart; such chunks have fewer than ``min_docs`` documents each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.monotonically_increasing_id().alias("doc"), "lang", "source", "text")
    held = stored(docs.select("lang", "text").mapInArrow(_count_docs, "lang string, chunk string, docs long")
                  .groupBy("lang", "chunk").agg(F.sum("docs").alias("docs")), "chunks")
    terms = (held.select("chunk").distinct()
             .select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(1))).alias("term"))
             .groupBy("chunk", "term").agg(F.count("*").alias("times")))
    chunks_of = Window.partitionBy("lang", "term")
    wanted = stored(held.join(terms, "chunk").withColumn("most", F.sum("docs").over(chunks_of))
                    .withColumn("least", F.max("docs").over(chunks_of)).where(F.col("most") >= min_docs)
                    .select("lang", "chunk", "term", "times", (F.col("least") < min_docs).alias("unsure")), "terms")

    filters = [spark.sparkContext.broadcast(chunk_filter(c)) for c in (wanted, wanted.where("unsure"))]
    uses = stored(docs.mapInArrow(partial(_count_uses, wanted=filters[0], unsure=filters[1]),
                                  "lang string, source string, chunk string, doc long, uses long")
                  .groupBy("lang", "source", "chunk", "doc").agg(F.sum("uses").alias("uses"))
                  .join(wanted, ["lang", "chunk"])
                  .groupBy("lang", "source", "term", "unsure", F.when(F.col("unsure"), F.col("doc")).alias("doc"))
                  .agg(F.sum(F.col("uses") * F.col("times")).alias("count")), "uses")
    rare = (uses.where("unsure").groupBy("lang", "term").agg(F.count("*").alias("docs"))
            .where(F.col("docs") < min_docs))
    return (uses.join(rare, ["lang", "term"], "left_anti").groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count")))


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    whole = lambda c: c.cast("decimal(27,0)")
    return F.call_function("div", whole(count + 2) * F.lit(SCALE).cast("decimal(10,0)"),
                           whole(total + 2 * n_terms)) + 1


def gap(p: Column, q: Column) -> Column:
    """How far two shares lie apart: their squared difference by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each two sources add to their gap by the terms that both use.

    A row holds a term's language and the sources that use it.  Sources next to each other in these
    lists are paired first, then those two apart and so on, so memory stays in proportion to a batch.
    """
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for batch in batches:
        uses, term = pc.list_flatten(batch["uses"]), pc.list_parent_indices(batch["uses"]).to_numpy()
        lang, source = batch["lang"].dictionary_encode(), uses.field("source").dictionary_encode()
        p, rest = (uses.field(c).to_numpy() for c in ("p", "rest"))
        n, code, lang_code = len(source.dictionary), _codes(source), _codes(lang)[term]
        for apart in range(1, len(term)):
            one = np.flatnonzero(term[apart:] == term[:-apart])
            if not len(one):
                break
            two = one + apart
            more = gap(p[one], p[two]) - gap(p[one], rest[two]) - gap(rest[one], p[two]) + gap(rest[one], rest[two])
            pairs, at = np.unique((lang_code[one] * n + code[one]) * n + code[two], return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, at, more)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(pairs // n // n)), source.dictionary.take(pa.array(pairs // n % n)),
                 source.dictionary.take(pa.array(pairs % n)), pa.array(total)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: in all, pair by pair, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by value, then item,
    from 1 within a source and part).  Part ``pair`` has every other source of the language and
    the sum of ``gap`` over all kept terms.  Part ``term`` has the ``top_terms`` terms that the
    source uses more than its language does.

    Null texts, languages and sources count as empty ones; repeated rows are documents of their
    own; a language without kept terms has pairs of value 0; an empty table gives no row.  Other
    columns are not read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs, min_docs), "counts")
    langs = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count")))
    n_terms = langs.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    none = F.lit(0).cast("long")
    # One row per language and source; ``rest`` is the share of a kept term the source never uses.
    groups = stored(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
        .select("lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("v", none).alias("v"),
                "lang_total")
        .withColumn("rest", F.when(F.col("v") > 0, share(none, F.col("total"), F.col("v")))), "groups")
    used = stored(counts.join(groups, ["lang", "source"])
                  .withColumn("p", share(F.col("count"), F.col("total"), F.col("v"))), "shares")

    # Most terms are missing from most sources.  So each pair starts from the gap of two missing
    # terms, for all terms, and is corrected where one source has a term and where both have it.
    a, b = groups.select("lang", "source", "rest", "v"), groups.select(
        "lang", F.col("source").alias("item"), F.col("rest").alias("other"))
    pairs = a.join(b, "lang").where("source != item")
    missing = gap(F.col("rest"), F.col("other"))
    one = (used.groupBy("lang", "source", "rest", "p").agg(F.count("*").alias("n")).join(b, "lang")
           .where("source != item")
           .groupBy("lang", "source", "item").agg(F.sum(F.col("n") * (gap(F.col("p"), F.col("other")) - missing))
                                                  .alias("value")))
    both = (used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "rest")).alias("uses"))
            .select("lang", "uses").mapInArrow(_common_terms, "lang string, source string, item string, value long"))
    swapped = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    start = pairs.select("lang", "source", "item", F.coalesce(F.col("v") * missing, none).alias("value"))
    pair = (start.unionByName(one).unionByName(swapped(one)).unionByName(both).unionByName(swapped(both))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pair.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(order).alias("rank"))
    lang_shares = langs.join(n_terms, "lang").select(
        "lang", "term", share(F.col("lang_count"), F.col("lang_total"), F.col("v")).alias("q"))
    term = (used.join(lang_shares, ["lang", "term"]).where("p > q")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    gap(F.col("p"), F.col("q")).alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return ranked.unionByName(term)


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read(spark, tables, "documents"))

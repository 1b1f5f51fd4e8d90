"""Quality rules from repetition coverage.

Rolling hashes of word windows of several lengths find the windows that a text holds twice or
more; the rules measure how many characters lie inside such windows and inside repeated lines.
All of it is local to a text, so the job is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import textarrays as ta
from saleslake.llm.tables import read

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
BASE_WINDOW, BASE_LIMIT = 8, 30
# Window length in words: the largest percentage of a text's word characters that may lie in
# windows of that length found twice or more.
COVERAGE_LIMITS = {5: 35, 8: 30, 12: 25}
# The same for lines that repeat an earlier line.
LINE_LIMIT = 30

SCHEMA = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, dup_line_chars long, "
          + "".join(f"repeat_chars_{n} long, " for n in COVERAGE_LIMITS)
          + "base_failed boolean, kept boolean")


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word and equal an earlier line: their number and characters in words."""
    seen, count, chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            count += 1
            chars += len(b"".join(line.split()).decode("utf-8", "ignore"))
        elif line and not line.isspace():
            seen.add(line)
    return count, chars


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All measures of a group of texts."""
    n = len(offsets) - 1
    w = ta.words(data, offsets)
    starts_char = (data & 0xC0) != 0x80
    symbol = np.zeros(256, bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    chars_to = np.zeros(len(data) + 1, np.int64)
    np.cumsum(starts_char, out=chars_to[1:])
    word_chars = chars_to[w.end] - chars_to[w.start]
    total = lambda values: np.bincount(w.text, values, n).astype(np.int64)
    out = {"n_words": np.bincount(w.text, minlength=n), "word_chars": total(word_chars),
           "n_symbols": ta.per_text(offsets, symbol[data])}
    for length in sorted({BASE_WINDOW, *COVERAGE_LIMITS}):
        code, first = ta.windows(w, length)
        inside = ta.covered(first[ta.repeated(code, w.text[first])], length, len(w.code))
        if length == BASE_WINDOW:
            out["n_repeat_words"] = total(inside)
        if length in COVERAGE_LIMITS:
            out[f"repeat_chars_{length}"] = total(inside * word_chars)
    raw = data.tobytes()
    lines = [repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    out["n_dup_lines"], out["dup_line_chars"] = np.array(lines, np.int64).reshape(-1, 2).T
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > BASE_LIMIT * out["n_words"]))
    bad = out["base_failed"] | (100 * out["dup_line_chars"] > LINE_LIMIT * out["word_chars"])
    for length, limit in COVERAGE_LIMITS.items():
        bad |= 100 * out[f"repeat_chars_{length}"] > limit * out["word_chars"]
    out["kept"] = ~bad
    return out


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column(1))
        for a, b in ta.groups(offsets):
            found = measure(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), *(pa.array(found[c]) for c in names[1:])], names)


def repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated windows of eight.
    ``kept`` also needs the character coverage of each window length, and of repeated lines, to
    stay within its limit.  Null texts count as empty and fail; repeated rows are measured each
    for itself; empty input gives no row.  Other columns are not read.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return own.mapInArrow(_measure_batches, SCHEMA)


def repetition_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    found = repetition(read(spark, tables, "documents"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    return found.select(F.col("id").alias("doc_id"), *first,
                        *[c for c in found.columns if c not in {"id", *first}])

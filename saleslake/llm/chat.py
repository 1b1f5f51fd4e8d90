"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.  Each window
holds one span as its target, after the system turn and as much of the turns just before as the
history allows.  Loss falls on the assistant texts of the span alone, so a repeated turn is
never learnt twice.  Everything is built from DataFrame functions.

A turn reads ``<turn ROLE>``, a line break, its text and ``</turn>``.  A backslash or control
string inside a text is escaped, so reading a window back gives the exact texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
END = "</turn>\n"


def _replace(x: Column, old: str, new: str) -> Column:
    return F.replace(x, F.lit(old), F.lit(new))


def escaped(text: Column) -> Column:
    text = _replace(text, "\\", "\\\\")
    return _replace(_replace(text, "</turn", "\\l/turn"), "<turn", "\\lturn")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``: between doubled backslashes, a backslash only starts an escape."""
    parts = F.transform(F.split(text, r"\\\\"), lambda p: _replace(_replace(p, "\\l", "<"), "\\g", ">"))
    return F.array_join(parts, "\\")


def training_windows(turns: DataFrame, tokens: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Returns ``conv_id``, ``window`` (from 1), ``text``, ``n_context`` (repeated turns at its
    start), ``loss`` (start and length in ``text`` of each part to learn, in characters) and
    ``tokens``, an estimate from words and marks.

    A system turn that opens a conversation is repeated in each window if it takes at most a
    quarter of it.  Windows stay within ``tokens``, but a single turn too long for that has a
    window of its own and is never cut.  Null roles and texts are empty; null turn numbers come
    first; equal numbers go by role and text; repeated rows are turns of their own.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    span = Window.partitionBy("conv_id", "window")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    sized = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                         (F.regexp_count(text, F.lit(TOKEN)) + 4).cast("long").alias("size"))
    opening = (F.col("place") == 1) & (F.col("role") == "system") & (F.col("size") <= tokens // 4)
    room = F.lit(tokens - history) - F.col("system_size")
    placed = (
        sized.withColumn("place", F.row_number().over(by_turn))
        .withColumn("reach", F.sum("size").over(so_far))
        .withColumn("is_system", opening)
        .withColumn("system_size", F.max(F.when(opening, F.col("size")).otherwise(0)).over(whole))
        # Turns that end within the same half of a window's room make a span; their sum then fits
        # the room.  A turn longer than half the room stands alone.
        .withColumn("half", F.floor(room / 2))
        .withColumn("long", (F.col("size") > F.col("half")).cast("int"))
        .withColumn("cut", F.struct(F.floor((F.col("reach") - 1) / F.col("half")),
                                    2 * F.sum("long").over(so_far) - F.col("long")))
        .withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy(
            F.col("cut.col2"), F.col("cut.col1"))))
        .withColumn("windows", F.max("window").over(whole))
        .withColumn("span_end", F.max("reach").over(span))
    )
    recent = ((F.col("span_end") - F.col("reach") + F.col("size") <= history)
              & (F.col("window") < F.col("windows")) & ~F.col("is_system"))
    later = F.when(F.col("is_system") & (F.col("windows") > 1), F.sequence(F.lit(2), F.col("windows"))).when(
        recent, F.array(F.col("window") + 1)).otherwise(F.array().cast("array<int>"))
    head = F.concat(F.lit("<turn "), _replace(escaped(F.col("role")), ">", "\\g"), F.lit(">\n"))
    body = escaped(F.col("text"))
    chunks = (
        placed.withColumn("own", F.col("window"))
        .withColumn("window", F.explode(F.concat(F.array("window"), later)))
        .select("conv_id", "window", "place", "size", (F.col("window") != F.col("own")).alias("context"),
                F.concat(head, body, F.lit(END)).alias("chunk"), F.length(head).alias("skip"),
                F.length(body).alias("length"), (F.col("role") == "assistant").alias("answers"))
    )
    before = span.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chunks = chunks.withColumn("start", F.sum(F.length("chunk")).over(before) - F.length("chunk") + F.col("skip"))
    rows = F.array_sort(F.collect_list(F.struct("place", "chunk", "context", "answers", "start", "length")))
    return (
        chunks.groupBy("conv_id", "window").agg(rows.alias("rows"), F.sum("size").alias("tokens"))
        .select("conv_id", "window", F.array_join("rows.chunk", "").alias("text"),
                F.size(F.filter("rows", lambda r: r["context"])).alias("n_context"),
                F.transform(F.filter("rows", lambda r: r["answers"] & ~r["context"]),
                            lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias("loss"),
                "tokens")
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Digests of each conversation, read from its formatted windows alone.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, and
    ``loss_sha256`` the text under the loss mask; both are of the unescaped texts.
    """
    turns = F.filter(F.split("text", END), lambda p: p != "")
    turns = F.filter(turns, lambda p, k: k >= F.col("n_context"))
    plain = F.transform(turns, lambda p: F.concat(
        unescaped(F.substring_index(F.substring(p, 7, 2**31 - 1), ">\n", 1)), F.lit("\n"),
        unescaped(F.substring(p, F.locate(">\n", p) + 2, F.length(p))), F.lit("\n")))
    learnt = F.transform("loss", lambda s: unescaped(F.substring(
        F.col("text"), (s["start"] + 1).cast("int"), s["length"])))
    parts = F.array_sort(F.collect_list(F.struct("window", "plain", "learnt")))
    digest = lambda x: F.sha2(F.array_join(x, "").cast("binary"), 256)
    return (
        windows.select("conv_id", "window", F.size(turns).alias("n"), F.array_join(plain, "").alias("plain"),
                       F.array_join(learnt, "").alias("learnt"), F.length("text").alias("chars"))
        .groupBy("conv_id").agg(F.sum("n").alias("n_turns"), parts.alias("parts"),
                                F.sum(F.length("learnt")).alias("loss_chars"),
                                F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", digest(F.col("parts.plain")).alias("turns_sha256"), "loss_chars",
                digest(F.col("parts.learnt")).alias("loss_sha256"), "formatted_chars")
    )

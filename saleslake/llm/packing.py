"""Pack tokenised texts into training sequences: vector bin packing.

A sequence has three limits at once: tokens, segments and tokens that bear loss.  Each next
piece is the waiting one whose demand has the largest dot product with the room that is left,
so long pieces go first and a sequence never runs out of one resource with much of another
unused.  Where nothing fits whole, the longest piece is cut to fill the sequence exactly.

Every task packs the texts it reads, with a bounded number waiting; nothing is shuffled.  What
remains at the end of a task goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import textarrays as ta
from saleslake.llm.tables import read

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 128
END_ID = 2
# Texts that wait for a place at a time, and words whose ids a task remembers.
WAITING = 512
REMEMBERED_WORDS = 3_000_000

SCHEMA = ("id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, "
          "sequence_id long, offset long")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool)
LETTER[97:123] = True
MARK[[ord(c) for c in string.punctuation]] = True
END_OF_WORD = "</w>"


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For vocabularies that treat white space as a border between words and marks after letters
    as words of their own, ignore case and mark the last token of each word.  The ids of known
    words lie in flat arrays under the words' sorted hashes, so a worker can remember millions.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[k for token, k in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        self.forget()

    def forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """One array of ids for each text of a group of texts."""
        low = LOWER[data]
        marks = np.flatnonzero(LETTER[low[:-1]] & MARK[low[1:]]) + 1
        w = ta.words(low, np.sort(np.concatenate([offsets, marks])))
        codes, sample, word = np.unique(w.code, return_index=True, return_inverse=True)
        if len(self.codes) > REMEMBERED_WORDS:
            self.forget()
        place = np.searchsorted(self.codes, codes)
        known = place < len(self.codes)
        known[known] = self.codes[place[known]] == codes[known]
        if not known.all():
            raw, new = low.tobytes(), sample[~known]
            self._learn(codes[~known], [raw[a:b] for a, b in zip(w.start[new].tolist(), w.end[new].tolist())])
            place = np.searchsorted(self.codes, codes)
        place = place[word]
        count = self.count[place]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(self.first[place] - before, count) + np.arange(count.sum())]
        ends = np.concatenate([before, [len(ids)]])[np.searchsorted(w.start, offsets)]
        out = [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        raw = data.tobytes()
        if b"<|" in raw:  # special tokens are exact strings, so such a text is taken as it is
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                if b"<|" in raw[a:b]:
                    out[k] = np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids,
                                      np.uint32)
        return out

    def _learn(self, codes: np.ndarray, new: list[bytes]) -> None:
        """Add words, given in order of their hashes."""
        found: dict[bytes, np.ndarray] = {}
        plain = [w for w in new if w.isalpha() or w.decode().isalpha()]
        for at in range(0, len(plain), 100):
            group = plain[at:at + 100]
            ids = np.array(self.tokenizer.encode(b" ".join(group).decode(), add_special_tokens=False).ids, np.uint32)
            ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
            if len(ends) == len(group):  # one closing token a word, so the ids can be told apart
                found.update(zip(group, (ids[a:b] for a, b in zip([0, *ends], ends))))
        other = [w for w in new if w not in found]
        for at in range(0, len(other), 1000):
            part = other[at:at + 1000]
            made = self.tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
            found.update(zip(part, (np.array(e.ids, np.uint32) for e in made)))
        ids = [found[w] for w in new]
        count = np.array([len(x) for x in ids], np.int64)
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, *ids])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it remembers."""
    return WordTokenizer(path)


class Packer:
    """Places texts into sequences; yields rows (text, start, ids, text tokens, loss, sequence, offset)."""

    def __init__(self, tokens: int, segments: int, loss: int, waiting: int, first_id: int = 0):
        self.limits = np.array([tokens, segments, loss], float)
        self.waiting, self.sequence = waiting, first_id
        self.demand = np.zeros((waiting + 1, 3))  # tokens, 1 segment and loss tokens of each text
        self.texts: list[tuple | None] = [None] * (waiting + 1)
        self.free = list(range(waiting, -1, -1))

    def add(self, key, ids: np.ndarray, prompt: int = 0) -> Iterator[tuple]:
        """Take a text whose first ``prompt`` tokens bear no loss."""
        slot = self.free.pop()
        self.texts[slot] = key, ids, 0, prompt
        self._measure(slot)
        while not self.free:
            yield from self._fill(int(self.limits[0]))

    def finish(self) -> Iterator[tuple]:
        """Place all that waits, in full sequences and then in powers of two."""
        while left := int(self.demand[:, 0].sum()):
            yield from self._fill(int(self.limits[0]) if left >= self.limits[0] else 1 << left.bit_length() - 1)

    def _measure(self, slot: int) -> None:
        _, ids, at, prompt = self.texts[slot]
        tokens = len(ids) - at
        self.demand[slot] = tokens, tokens > 0, tokens - max(0, prompt - at)
        if not tokens:
            self.texts[slot] = None
            self.free.append(slot)

    def _take(self, slot: int, tokens: int, offset: int) -> tuple:
        key, ids, at, prompt = self.texts[slot]
        bearing = tokens - min(tokens, max(0, prompt - at))
        row = key, at, ids[at:at + tokens], len(ids), bearing, self.sequence, offset
        self.texts[slot] = key, ids, at + tokens, prompt
        self._measure(slot)
        return row

    def _fill(self, length: int) -> Iterator[tuple]:
        """One sequence of ``length`` tokens, shorter only where a limit stops it."""
        room, offset = self.limits.copy(), 0
        room[0] = length
        while room[0] > 0 and room[1] > 0 and room[2] > 0 and self.demand[:, 0].any():
            fits = (self.demand <= room).all(1) & (self.demand[:, 0] > 0)
            longest = int(np.argmax(self.demand[:, 0]))
            if fits.any() and (room[1] > 1 or self.demand[longest, 0] < room[0]):
                weight = np.where(fits, (self.demand / self.limits) @ (room / self.limits), -1)
                slot = int(np.argmax(weight))
                tokens = int(self.demand[slot, 0])
            else:  # cut the longest text; its prompt part bears no loss and may run past that limit
                slot = longest
                _, _, at, prompt = self.texts[slot]
                tokens = int(min(room[0], self.demand[slot, 0], max(0, prompt - at) + room[2]))
            row = self._take(slot, tokens, offset)
            yield row
            offset += tokens
            room -= tokens, 1, row[4]
        self.sequence += 1


def _pack_batches(path: str, tokens: int, segments: int, loss: int, has_prompt: bool
                  ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]

    def rows(packer: Packer, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokenize, end = word_tokenizer(path), np.array([END_ID], np.uint32)
        for batch in batches:
            data, offsets = ta.text_bytes(batch.column(1))
            keys = batch.column(0).to_pylist()
            for a, b in ta.groups(offsets):
                prompts = [end[:0]] * (b - a)
                if has_prompt:
                    prompts = tokenize(*ta.text_bytes(batch.column(2).slice(a, b - a)))
                texts = tokenize(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for key, prompt, text in zip(keys[a:b], prompts, texts):
                    yield from packer.add(key, np.concatenate([prompt, text, end]), len(prompt))
        yield from packer.finish()

    def batched(made: list[tuple]) -> pa.RecordBatch:
        key, start, ids, total, bearing, sequence, offset = zip(*made)
        columns = key, start, [len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids], total, bearing, sequence, offset
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(tokens, segments, loss, WAITING, TaskContext.get().partitionId() << 33)
        made: list[tuple] = []
        for row in rows(packer, batches):
            made.append(row)
            if len(made) == 2000:
                yield batched(made)
                made = []
        if made:
            yield batched(made)

    return run


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         prompt_col: str | None = None, tokens: int = SEQUENCE_TOKENS, segments: int = MAX_SEGMENTS,
         loss_tokens: int | None = None) -> DataFrame:
    """Pack every text into sequences; one row per piece, with its token ids.

    A text is its prompt (if ``prompt_col`` is given; it bears no loss), the text itself and an
    end token.  ``ids`` holds little-endian 32-bit ids, ``start`` the piece's place in its
    text, ``offset`` its place in the sequence.  A sequence keeps within ``tokens``,
    ``segments`` pieces and ``loss_tokens`` (default: ``tokens``).

    A null text counts as empty and still has its end token; repeated rows are packed each
    for itself; empty input gives no row.  Other columns are not read.
    """
    columns = [F.col(id_col).cast("long"), F.col(text_col)] + ([F.col(prompt_col)] if prompt_col else [])
    own = docs.select(*[c.alias(f"c{k}") for k, c in enumerate(columns)])
    return own.mapInArrow(_pack_batches(tokenizer, tokens, segments, loss_tokens or tokens,
                                        prompt_col is not None), SCHEMA)


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, tables, "documents"), path).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")

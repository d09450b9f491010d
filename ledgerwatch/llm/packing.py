"""Pack tokenised documents into training windows of a fixed length.

Bounded-space online packing: every partition keeps a fixed number of open windows, so a
task needs the same memory for any amount of text, and nothing is shuffled.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import blocks, span_hashes

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: its own where that can
    be seen, else the next free one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Byte-level BPE over a ``tokenizers`` JSON file, for many texts at once.

    A token never reaches over the start of a " word", so texts are cut there.  The distinct
    pieces of a block are encoded in one go and remembered, up to ``remember`` of usual length or one block's,
    and every text gathers its pieces' ids."""

    def __init__(self, definition: str, remember: int = 200_000):
        self.remember = remember
        self._forget()
        spec = json.loads(definition)
        byte_of = {letter: b for b, letter in byte_letters().items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.specials}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self.specials)
        self.width = np.zeros(max([*ranks.values(), *self.specials.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.specials.items())]:
            self.width[i] = len(token)
        # What surely follows a space as a word: not white space, nor the first byte of any.
        self.word = np.ones(256, bool)
        self.word[[*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3]] = False

    def ids(self, text: bytes) -> np.ndarray:
        text = text.decode()
        if any(s in text for s in self.specials):
            return np.array(self.encoding.encode(text, allowed_special=set(self.specials), disallowed_special=()), np.uint32)
        return self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.uint32)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids; nulls have none."""
        for _, _, data, offsets in blocks(column):
            yield from self._encode(data, offsets)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & self.word[data[1:]]
        cut[offsets] = True
        at = np.flatnonzero(cut)
        first = np.searchsorted(at, offsets)
        # A row's first piece has no space before it: it is encoded on its own.
        alone = np.zeros(len(at) - 1, bool)
        alone[first[:-1][offsets[:-1] < offsets[1:]]] = True
        hashes, example, piece = np.unique(span_hashes(data, at) + alone, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.remember or len(self.pool) > 8 * self.remember:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        self._learn(data.tobytes(), at, alone, hashes[new], example[new])
        piece = np.searchsorted(self.known, hashes)[piece]
        counts, begin = self.counts, self.begin
        size = counts[piece]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(begin[piece] - total[:-1], size) + np.arange(total[-1])]
        bounds = total[first]
        return (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


    def _forget(self) -> None:
        """Pieces known from earlier blocks: their hashes in order, and where their ids lie."""
        self.known, self.pool = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.counts, self.begin = np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, raw: bytes, at: np.ndarray, alone: np.ndarray, hashes: np.ndarray, example: np.ndarray) -> None:
        """Encode new pieces, each given by its hash and one place where it stands."""
        order = np.argsort(~alone[example], kind="stable")
        hashes, example = hashes[order], example[order]
        n_alone = int(alone[example].sum())
        heads = [self.ids(raw[at[i]:at[i + 1]]) for i in example[:n_alone]]
        rest = example[n_alone:]
        joined = self.ids(b"".join([raw[a:b] for a, b in zip(at[rest].tolist(), at[rest + 1].tolist())]))
        ends = np.searchsorted(np.cumsum(self.width[joined]), np.cumsum(at[rest + 1] - at[rest])) + 1
        counts = np.concatenate([[len(h) for h in heads], np.diff(ends, prepend=0)]).astype(np.int64)
        begin = len(self.pool) + np.cumsum(counts) - counts
        self.pool = np.concatenate([self.pool, *heads, joined])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.begin = np.concatenate([self.begin, begin])[order]


@lru_cache(maxsize=1)
def byte_tokenizer(definition: str) -> ByteTokenizer:
    """One tokenizer per Python worker, for all of its tasks."""
    return ByteTokenizer(definition)


class _Packer:
    """The open windows of one partition; finished windows' pieces gather in ``done``."""

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.limit, self.next_id = window, open_windows, first_id
        self.open: list[tuple[int, int, list]] = []  # (free places, number, pieces), least free first
        self.done: list[tuple] = []
        self._number = 0

    def emit(self, pieces: list) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.next_id, at))
            at += len(ids) // 4
        self.next_id += 1

    def add(self, doc, ids: bytes) -> None:
        total, size = len(ids) // 4, self.window
        whole = total - total % size
        for start in range(0, whole, size):
            self.emit([(doc, start, ids[4 * start:4 * (start + size)], total)])
        if whole == total:
            return
        rest = (doc, whole, ids[4 * whole:], total)
        best = bisect_left(self.open, (total - whole,))
        if best < len(self.open):
            free, _, pieces = self.open.pop(best)
        else:
            if len(self.open) == self.limit:
                self.emit(self.open.pop(0)[2])
            free, pieces = size, []
        pieces.append(rest)
        free -= total - whole
        if free:
            self._number += 1
            insort(self.open, (free, self._number, pieces))
        else:
            self.emit(pieces)

    def finish(self) -> None:
        """Merge what is still open, cutting pieces so that only the last window has room."""
        merged, room = [], self.window
        for doc, start, ids, total in (p for _, _, pieces in self.open for p in pieces):
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                merged.append((doc, start, part, total))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    self.emit(merged)
                    merged, room = [], self.window
        if merged:
            self.emit(merged)
        self.open = []


def pack(documents: DataFrame, tokenizer_path: str, window: int = 1024, open_windows: int = 128,
         end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut and pack every document into sequences of at most ``window`` tokens.

    A document is its text's ids under the byte-level BPE file at ``tokenizer_path``, then
    ``end_id``.  Whole windows of a long document stand alone; what remains goes into the
    open window it fits best.  When none has room, the fullest of ``open_windows`` is
    closed.  At the end of a partition the open windows are merged, so that only one
    sequence per partition has more than a little padding.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before it), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    place there).  Null and empty texts hold just ``end_id``; rows with equal or null ids
    are documents of their own; other columns are ignored.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        packer = _Packer(window, open_windows, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(4, "little")

        def ready():
            rows, packer.done = packer.done, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))):
                packer.add(doc, ids.astype("<u4").tobytes() + end)
                if len(packer.done) >= 2000:
                    yield ready()
        packer.finish()
        if packer.done:
            yield ready()

    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES)


def read_text(spark, path: str) -> str:
    """A small text file that the driver can read, such as a tokenizer's definition."""
    with open(path, encoding="utf-8") as file:
        return file.read()

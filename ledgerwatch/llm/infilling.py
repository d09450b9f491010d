"""Rearrange documents for training a model to fill in the middle, and put them back together.

A document is cut at two unit ends into prefix, middle and suffix.  Where units end is found
eight bytes at a time: the UTF-8 text of many documents is viewed as 64-bit words, arithmetic
marks each unit's last byte in its word, and running counts of the marks lead to the word, and then
to the byte in it, that holds the wanted cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import blocks

FORMS = "doc_id long, text string, n long, form string, prefix_chars long, middle_chars long"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LOW7, _HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)
_ONES, _LINE_END = np.uint64(0x0101010101010101), np.uint64(ord("\n"))


def line_ends(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is a line end; all other bits are 0."""
    other = words ^ (_ONES * _LINE_END)  # line ends become 0
    return ~(((other & _LOW7) + _LOW7) | other) & _HIGH


def character_starts(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that begins a code point: all but those of the form 10xxxxxx."""
    return (~words | (words << np.uint64(1))) & _HIGH


class Marks:
    """Marked bytes of a text, with the number of marks before each word."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bytes are marked."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        earlier = (np.uint64(1) << (byte << np.uint64(3))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & earlier)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The place of the ``number``-th marked byte, counted from 0."""
        word = np.searchsorted(self.before, number, "right") - 1
        left, rest = self.marks[word], number - self.before[word]
        for step in range(7):
            left = np.where(rest > step, left & (left - np.uint64(1)), left)
        return 8 * word + (np.bitwise_count((left & -left) - np.uint64(1)) >> 3)


def _cuts(data: np.ndarray, offsets: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each text of a block its number of lines, the two places where it is cut, and the number
    of code points before its start, before both cuts."""
    padded = np.zeros((len(data) + 7) // 8 * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view("<u8")
    lines, characters = Marks(line_ends(words)), Marks(character_starts(words))
    start, end = offsets[:-1], offsets[1:]
    before = lines.count(start)
    whole = lines.count(end) - before
    n = whole + ((end > start) & (np.append(data, 0)[end - 1] != _LINE_END))
    cut = np.sort(pick % (n + 1)[:, None], axis=1)
    place = np.repeat(start[:, None], 2, axis=1)
    inside = (cut > 0) & (cut <= whole[:, None])
    place[inside] = lines.find((before[:, None] + cut - 1)[inside]) + 1
    place = np.where(cut > whole[:, None], end[:, None], place)
    return n, place, characters.count(start), characters.count(place)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document cut at the ends of two of its lines and rearranged.

    The cuts and the form follow from the SHA-256 of ``seed`` and the id, so that every run gives the same.
    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of them with the suffix first
    (form ``spm``: ``<S>suffix<P>prefix<M>middle``), the others as ``psm`` (``<P>prefix<S>suffix<M>middle``).
    Texts that are empty or hold one of the three marks stay as they are (``plain``).

    Returns one row per document: ``doc_id``, the new ``text``, ``n`` (its lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null if plain).  A null text is an empty one; a null id counts as an
    empty text when it is hashed; rows that repeat an id are cut alike if their texts are; other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | \
        (number(2) % 100 >= percent)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = documents.select(F.col(id_col).cast("long"), text, form, number(0), number(1))
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    names = ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, forms, *picks = batch.columns
            picks = np.column_stack([pick.to_numpy() for pick in picks])
            for first, end, data, offsets in blocks(texts):
                n, place, before, characters = _cuts(data, offsets, picks[first:end])
                kind, raw, out = forms.slice(first, end - first), data.tobytes(), []
                for form, a, (b, c), d in zip(kind.to_pylist(), offsets.tolist(), place.tolist(), offsets[1:].tolist()):
                    if form == "plain":
                        out.append(raw[a:d])
                    elif form == "psm":
                        out.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
                    else:
                        out.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
                plain = np.array(kind.to_numpy(False) == "plain")
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, end - first), pa.array(out, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), kind,
                    pa.array(characters[:, 0] - before, pa.int64(), mask=plain),
                    pa.array(characters[:, 1] - characters[:, 0], pa.int64(), mask=plain)], names)

    return rows.mapInArrow(run, FORMS)


def restored(text: Column, form: Column) -> Column:
    """The document as it was before ``fill_in_middle``."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)  # the first is empty
    return F.when(form == "plain", text) \
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))

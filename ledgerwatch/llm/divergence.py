"""Audit how far the sources of each language differ in the words they use.

Terms are counted in numpy within blocks of text.  A term of up to 8 or 16 bytes is packed into one or
two 64-bit words, the packed terms are radix-sorted, and runs of equal ones are counted; longer terms are
sorted as bytes, in a bucket per range of lengths.  Spark adds up the blocks' counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import IS_NOT_LETTER, LOWER, blocks
from ledgerwatch.session import materialise

BLOCK_BYTES = 8 << 20
SCALE = 1_000_000_000  # what a probability of 1 is written as
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last + 1 byte of every term in a block, and its row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_NOT_LETTER[data]
    first, end = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    # Two rows may touch without a separator between them: cut there.
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    first, end = np.sort(np.concatenate([first, cuts])), np.sort(np.concatenate([end, cuts]))
    return first, end, np.searchsorted(offsets, first, "right") - 1


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order by ``keys``, the last one first in rank, sorted sixteen bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for digit in key.view("<u2").reshape(len(key), -1).T:
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], row: np.ndarray) -> tuple[np.ndarray, ...]:
    """One member of each run of equal keys, the run's length and how many different rows it has."""
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    new_row = new.copy()
    new_row[1:] |= row[order[1:]] != row[order[:-1]]
    start = np.flatnonzero(new)
    return order[start], np.diff(start, append=len(order)), np.add.reduceat(new_row.astype(np.int64), start)


def _counted(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(first byte, last + 1, group, occurrences, rows)`` of the distinct terms of each group in a block."""
    data = LOWER[data]
    first, end, row = _terms(data, offsets)
    size, group = end - first, group[row].astype(np.uint32)
    eights = np.ndarray((len(data) + 9,), "<u8", np.concatenate([data, np.zeros(16, np.uint8)]), strides=(1,))
    load = lambda at, left: eights[at] & _FIRST_BYTES[np.clip(left, 0, 8)]
    low = 0
    while (size > low).any():
        high = 8 if not low else 2 * low
        chosen = np.flatnonzero((size > low) & (size <= high))
        low = high
        if not len(chosen):
            continue
        a, z = first[chosen], end[chosen]
        if high <= 16:
            keys = [group[chosen]] + [load(a + at, z - a - at) for at in range(0, high, 8)]
            order = _radix_order(keys)
        else:
            raw = data.tobytes()
            terms = np.array([raw[i:j] for i, j in zip(a.tolist(), z.tolist())], f"S{high}")
            keys = [group[chosen], terms]
            order = np.argsort(keys[0], kind="stable")
            order = order[np.argsort(terms[order], kind="stable")]
        one, times, rows = _runs(order, keys, row[chosen])
        yield a[one], z[one], keys[0][one], times, rows


def _strings(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts at ``data[first:end]``."""
    bounds = np.concatenate([[0], np.cumsum(end - first)])
    at = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], end - first)
    return pa.Array.from_buffers(pa.large_string(), len(first), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(LOWER[data[at]])]).cast(pa.string())


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` of every term, from ``lang``, ``source`` and ``text``."""
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.StructArray.from_arrays(batch.columns[:2], names[:2])
            # Groups are numbered within a batch, which has at most some ten thousand rows.
            number, groups = {}, []
            for pair in zip(*[c.to_pylist() for c in batch.columns[:2]]):
                groups.append(number.setdefault(pair, len(number)))
            groups = np.array(groups)
            example = np.unique(groups, return_index=True)[1]
            for first, end, data, offsets in blocks(batch.column(2), BLOCK_BYTES):
                for a, z, group, times, rows in _counted(data, offsets, groups[first:end]):
                    pair = pairs.take(pa.array(example[group]))
                    yield pa.RecordBatch.from_arrays([*pair.flatten(), _strings(data, a, z), pa.array(times, pa.int64()),
                                                      pa.array(rows, pa.int64())], names)

    counted = documents.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (n + 1) / whole)`` by long division, which no count overflows."""
    rest, digits = n + 1, np.zeros(len(n), np.int64)
    for _ in range(3):
        rest = rest * 1000
        digits, rest = digits * 1000 + rest // whole, rest % whole
    return digits + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class _Sources:
    """The sources of one language, and for each two what terms found in either add to their divergence
    beyond that of a term found in neither."""

    def __init__(self, sources: list[tuple[str, int]], kept: int):
        self.names = pa.array([name for name, _ in sources], pa.string())
        self.whole = np.array([n + kept for _, n in sources], np.int64)
        self.absent = _share(np.zeros(len(sources), np.int64), self.whole)
        self.neither = _excess(self.absent[:, None], self.absent[None])
        self.total = np.zeros_like(self.neither)

    def add(self, held: pa.ListArray) -> None:
        """Take in terms, each given by the sources that hold it and its counts there."""
        sizes, (names, n) = held.value_lengths().to_numpy(), held.flatten().flatten()
        source = pc.index_in(names, self.names).to_numpy()
        p = _share(n.to_numpy(), self.whole[source])
        # Alone: equal probabilities in one source count together.
        order = np.lexsort((p, source))
        new = np.ones(len(order), bool)
        new[1:] = (source[order[1:]] != source[order[:-1]]) | (p[order[1:]] != p[order[:-1]])
        one, times = order[new], np.diff(np.flatnonzero(new), append=len(order))[:, None]
        for at in range(0, len(one), 4096):
            a, m = one[at:at + 4096], times[at:at + 4096]
            mine = p[a][:, None]
            np.add.at(self.total, source[a], m * (_excess(mine, self.absent[None]) - self.neither[source[a]]))
            np.add.at(self.total.T, source[a], m * (_excess(self.absent[None], mine) - self.neither.T[source[a]]))
        # Shared: correct for each two sources that both hold a term.
        ends = np.cumsum(sizes)
        done = 0
        while done < len(sizes):
            upto = max(done + 1, int(np.searchsorted(np.cumsum(sizes[done:] ** 2), 1 << 20)) + done)
            s, begin = sizes[done:upto], ends[done:upto] - sizes[done:upto]
            a = np.repeat(np.arange(begin[0], ends[upto - 1]), np.repeat(s, s))
            b = np.arange(len(a)) - np.repeat(np.cumsum(s * s) - s * s, s * s)
            b = b % np.repeat(s, s * s) + np.repeat(begin, s * s)
            i, j = source[a], source[b]
            both = _excess(p[a], p[b]) - _excess(p[a], self.absent[j]) - _excess(self.absent[i], p[b]) + self.neither[i, j]
            np.add.at(self.total, (i, j), both)
            done = upto


def source_divergence(documents: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How much each source of a language differs from its other sources, and by which terms.

    Terms are runs of ASCII letters (A-Z lower-cased) and non-ASCII characters.  A language keeps those in
    at least ``min_docs`` of its documents.  A term's probability, in billionths and smoothed, is
    ``p = 1 + floor(SCALE * (n + 1) / (N + V))`` for ``n`` of the source's ``N`` kept occurrences and ``V`` kept
    terms; ``floor((p - q) ** 2 / q)`` tells how far it is from another probability ``q``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (largest value first, then the item in
    byte order).  Part ``pair``: for each other source its sum over all kept terms.  Part ``term``: the ``top``
    terms that are more frequent in the source than in its language.

    Null texts, languages and sources are empty ones.  Sources without kept terms are compared too; an
    empty table gives no rows; every row is a document of its own; other columns are ignored.  The sources
    are held in each task: the result has a row for every two of a language, so they are few.
    """
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                               ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = materialise(term_counts(texts).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .filter(F.col("docs") >= min_docs))
    held = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("held"))
    languages = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("v"))
    sums = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialise(texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
                         .join(languages, "lang", "left").na.fill(0, ["total", "lang_total", "v"]))
    table: dict[str, tuple[list, int]] = {}
    for r in groups.filter("v > 0").collect():
        table.setdefault(r["lang"], ([], r["v"]))[0].append((r["source"], r["total"]))
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, _Sources] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                if lang not in found:
                    found[lang] = _Sources(*shared.value[lang])
                found[lang].add(batch.column(1).take(pa.array(np.flatnonzero(codes == code))))
        for lang, sources in found.items():
            a, b = np.nonzero(sources.total)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(a), pa.string()), sources.names.take(pa.array(a)), sources.names.take(pa.array(b)),
                pa.array(sources.total[a, b])], ["lang", "source", "item", "more"])

    more = kept.select("lang", "held").mapInArrow(run, "lang string, source string, item string, more long") \
        .groupBy("lang", "source", "item").agg(F.sum(F.col("more").cast("decimal(38,0)")).cast("long").alias("more"))
    absent = groups.select("lang", "source", "v", F.expr(f"1 + {SCALE} div greatest(total + v, 1)").alias("p"))
    others = absent.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    pairs = absent.join(others, "lang").filter("source <> item").join(more, ["lang", "source", "item"], "left") \
        .withColumn("value", F.expr("v * ((p - q) * (p - q) div q) + coalesce(more, 0)"))
    share = lambda n, whole: f"1 + (cast({n} + 1 as decimal(20,0)) * {SCALE}) div cast({whole} + v as decimal(20,0))"
    terms = held.join(groups, ["lang", "source"]).withColumns({
        "p": F.expr(share("n", "total")), "q": F.expr(share("lang_n", "lang_total"))}).filter("p > q") \
        .withColumn("value", F.expr("(p - q) * (p - q) div q"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part, item: rows.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value") \
        .withColumn("rank", F.row_number().over(best))
    return ranked(pairs, "pair", "item").unionByName(ranked(terms, "term", "term").filter(F.col("rank") <= top))

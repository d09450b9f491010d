"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions.  For each decision, the bytes before it lead down a tree of
contexts; every node has a Krichevsky-Trofimov estimate from what followed there in the
training texts, and the tree mixes the estimates of all depths by how well each would have
predicted those texts.  The mixture is worked out once for every byte in context, so that scoring
it is one look-up.

Counts cover all training texts, and the tree has every context that occurs in them, so it
grows with the corpus.  It is never in one place: contexts that end in the same two bytes are
worked out together, and a run of texts gets the bytes in context that it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import LOWER, blocks, word_hashes
from ledgerwatch.session import materialise

_END = 0xFF  # never part of UTF-8 text: ends every text, and stands before its first byte
_WORDS_KEPT = 1 << 20
_RUN_BYTES = 1 << 26  # of text that is scored together
_PART_GRAMS = 1 << 18


def _plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as their words, A-Z lower-cased, with one space between two."""
    data = LOWER[data]
    space = data == 32
    keep = np.ones(len(data) + 1, bool)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    keep[:-1] = ~space
    # Of a run of white space the last byte stays, unless a text begins or ends with the run.
    keep[:-1] |= space & ~np.append(space[1:], True) & ~edge[1:]
    word = np.concatenate([[0], np.cumsum(~space)])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep[:-1] &= ~space | (word[:-1] > word[offsets[row]])
    return data[keep[:-1]], np.concatenate([[0], np.cumsum(keep[:-1])])[offsets]


def _codes(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, and its end: the byte and the ``depth`` before it as one
    number, the byte lowest; and where each text's begin."""
    rows, starts = len(offsets) - 1, offsets[:-1]
    padded = np.full(len(data) + rows * (depth + 1), _END, np.uint8)
    own = np.arange(len(data)) + np.repeat(np.arange(rows) * (depth + 1) + depth, np.diff(offsets))
    padded[own] = data
    code = np.zeros(len(padded), np.uint64)
    for back in range(depth + 1):
        code[back:] |= padded[:len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
    real = np.zeros(len(padded), bool)
    real[own] = True
    real[offsets[1:] + np.arange(rows) * (depth + 1) + depth] = True
    return code[real], np.append(starts + np.arange(rows), len(data) + rows)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + k) for k in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.918938533204673 + 1 / (12 * x) - 1 / (360 * x ** 3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _summed(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sum of each of the ``values`` for them."""
    order = np.argsort(key)
    key = key[order]
    first = _changes(key)
    return key[first], *(np.add.reduceat(v[order], first) if len(key) else v for v in values)


def _changes(key: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)


def _in_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``run`` of neighbouring rows, of about ``_RUN_BYTES``, that each is in."""
    names = [*documents.columns, "run"]
    text = documents.columns.index("text")

    def run(batches):
        before, task = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            end = before + np.cumsum(size.astype(np.int64) + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(task + end // _RUN_BYTES)], names)
            before = int(end[-1]) if len(end) else before

    return documents.mapInArrow(run, documents.withColumn("run", F.lit(0).cast("long")).schema)


def _count_grams(documents: DataFrame, depth: int) -> DataFrame:
    """``(run, gram, count)``: each byte with the ``depth`` before it that a run has, and how often its
    training texts have it."""
    def counted(run, held):
        gram, count = _summed(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), run)), pa.array(gram.view(np.int64)), pa.array(count)],
                                          ["run", "gram", "count"])

    def count(batches):
        current, held = None, []
        for batch in batches:
            runs = batch.column(0).to_numpy()
            edges = np.append(_changes(runs), len(runs))
            for start, stop in zip(edges[:-1], edges[1:]):
                if held and runs[start] != current:
                    yield counted(current, held)
                    held = []
                current, part = runs[start], batch.slice(start, stop - start)
                test = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                for first, end, data, offsets in blocks(part.column(1), 1 << 22):
                    code, bounds = _codes(*_plain(data, offsets), depth)
                    unseen = np.repeat(test[first:end], np.diff(bounds))
                    gram, times = np.unique(code[~unseen], return_counts=True)
                    held += [(gram, times), ((gram := np.unique(code[unseen])), np.zeros(len(gram), np.int64))]
                if len(held) > 16:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
        if held:
            yield counted(current, held)

    return documents.select("run", "text", "held_out").mapInArrow(count, "run long, gram long, count long")


def _decisions(gram: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: its place, the bits before it and the context as one number
    (the nearest byte highest, so that a shorter context is a shift), and the bit."""
    byte, context = gram & np.uint64(0xFF), np.zeros(len(gram), np.uint64)
    for back in range(1, depth + 1):
        context = context << np.uint64(8) | gram >> np.uint64(8 * back) & np.uint64(0xFF)
    for bit in range(8):
        yield bit, byte >> np.uint64(8 - bit) << np.uint64(8 * depth) | context, (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


def _levels(key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, steps: int) -> list[tuple]:
    """The nodes of ``key`` (in order) and of the ``steps`` contexts that are each a byte shorter, deepest first: ``(key,
    first child, zeros, ones, logarithm of the weighted probability, weight of the own estimate)``."""
    out, first = [], np.arange(len(key))
    for step in range(steps + 1):
        if step:
            key = key >> np.uint64(8)
            first = _changes(key)
            key, zeros, ones, below = key[first], *(np.add.reduceat(x, first) for x in (zeros, ones, whole))
        alone = _estimate(zeros, ones)
        whole = alone if below is None else np.logaddexp(alone, below) - np.log(2)
        own = np.ones(len(key)) if below is None else np.minimum(np.exp(alone - np.log(2) - whole), 1)
        out.append((key, first, zeros, ones, whole, own))
    return out


def _mixed(levels: list[tuple], above: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry the probability of a one, and the weight not yet given away, from above the shortest
    contexts of ``levels`` to the longest."""
    for at in reversed(range(len(levels))):
        _, _, zeros, ones, _, own = levels[at]
        above, left = above + left * own * (ones + 0.5) / (zeros + ones + 1), left * (1 - own)
        if at:
            first = levels[at][1]
            children = np.diff(np.append(first, len(levels[at - 1][0])))
            above, left = np.repeat(above, children), np.repeat(left, children)
    return above, left


def byte_scores(grams: DataFrame, depth: int) -> DataFrame:
    """``(gram, value)``: the base-10 logarithm of the probability of each byte after the ``depth`` (2 to 6)
    before it, by the tree of all ``grams``, a stored table of distinct ``(gram, count)``; a count may be 0."""
    parts = grams.count() // _PART_GRAMS + 1
    # Contexts that end in the same two bytes share a part, and only the two shortest lengths of context are left.
    parted = grams.groupBy(F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(0xFFFF)), F.lit(parts)).alias("part"))

    def nodes(table: pa.Table):
        gram, count = (table.column(c).to_numpy() for c in ("gram", "count"))
        for bit, key, one in _decisions(gram.view(np.uint64), depth):
            order = np.argsort(key)
            key, one, times = key[order], one[order], count[order].astype(float)
            first = _changes(key)
            zeros, ones = (np.add.reduceat(np.where(x, times, 0), first) for x in (~one, one))
            yield bit, order, np.diff(np.append(first, len(key))), one, _levels(key[first], zeros, ones, None, depth - 2)

    def shorten(table: pa.Table) -> pa.Table:
        out = []
        for bit, _, _, _, levels in nodes(table):
            key, _, zeros, ones, whole, _ = levels[-1]
            node, *sums = _summed(key >> np.uint64(8), zeros, ones, whole)
            out.append(((node | np.uint64(bit << 16)).view(np.int64), *sums))
        return pa.table(dict(zip(("node", "zeros", "ones", "below"), map(np.concatenate, zip(*out)))))

    short = parted.applyInArrow(shorten, "node long, zeros double, ones double, below double").groupBy("node") \
        .agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).orderBy("node").toArrow()
    known, zeros, ones, below = (short.column(i).to_numpy() for i in range(4))
    # Of a node, the bit's place and the bits before it stand above the last byte of the context.
    levels = _levels(known.view(np.uint64), zeros, ones, below, 1) if len(known) else []
    top = np.zeros(len(levels[-1][0])) if levels else np.empty(0)
    shared = grams.sparkSession.sparkContext.broadcast((known, *_mixed(levels, top, top + 1)))

    def score(table: pa.Table) -> pa.Table:
        known, above, left = shared.value
        value = np.zeros(table.num_rows)
        for bit, order, times, one, levels in nodes(table):
            at = np.searchsorted(known, (levels[-1][0] >> np.uint64(8) | np.uint64(bit << 16)).view(np.int64))
            p = np.repeat(_mixed(levels, above[at], left[at])[0], times)
            value[order] += np.log10(np.where(one, p, 1 - p))
        return pa.table({"gram": table.column("gram"), "value": value})

    return parted.applyInArrow(score, "gram long, value double")


class _Lookup:
    """The values of 64-bit keys, for keys that are all known."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(len(keys), 1).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        place = self._place(keys)
        order = np.argsort(place)
        self.keys, self.values = keys[order], values[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=1 << bits))]).astype(np.int32)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.first[self._place(keys)]
        wrong = np.flatnonzero(self.keys[at] != keys)
        while len(wrong):
            at[wrong] += 1
            wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
        return self.values[at]


def score_texts(documents: DataFrame, held_out, depth: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by the context tree of those for which ``held_out`` (a condition on ``doc_id``)
    does not hold, beside a smoothed word-frequency model of the same texts.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` and ``score``, both base-10 logarithms of a
    probability, and ``bits_per_byte``, the tree's code length.  Texts are read as their
    words, A-Z lower-cased.  Null texts are empty, and consist of their end.  Rows with null ids are trained on; repeated ids are texts of their own.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    rows = materialise(_in_runs(rows))
    training = rows.filter(~F.col("held_out")).select("text")
    grams = materialise(_count_grams(rows, depth))
    values = byte_scores(materialise(grams.groupBy("gram").agg(F.sum("count").alias("count"))), depth)
    words = materialise(_count_words(training))
    seen, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total = seen + ends
    norm = float(np.log10(total + 0.1 * (distinct + 2 if ends else 1)))
    frequent = words.filter(F.col("count") * _WORDS_KEPT >= seen).toArrow()
    hashes, counts = frequent.column("word").to_numpy().view(np.uint64), frequent.column("count").to_numpy()
    order = np.argsort(hashes)
    shared = documents.sparkSession.sparkContext.broadcast((hashes[order], np.log10(counts[order] + 0.1)))

    def score(texts: pa.Table, grams: pa.Table) -> pa.Table:
        known, logs = shared.value
        tree = _Lookup(grams.column("gram").to_numpy().view(np.uint64), grams.column("value").to_numpy())
        out = []
        for batch in texts.select(["doc_id", "text", "held_out"]).to_batches():
            for first, end, data, offsets in blocks(batch.column(1)):
                word, bounds = word_hashes(data, offsets)
                at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                hit = known[at] == word if len(known) else np.zeros(len(word), bool)
                hits = np.concatenate([[0], np.cumsum(hit)])[bounds]
                value = np.zeros(len(word))
                value[hit] = logs[at[hit]]
                sums = np.concatenate([[0.0], np.cumsum(value)])[bounds]
                rare = pa.ListArray.from_arrays(pa.array((bounds - hits).astype(np.int32)), pa.array(word[~hit].view(np.int64)))
                code, ends = _codes(*_plain(data, offsets), depth)
                total = np.concatenate([[0.0], np.cumsum(tree(code))])[ends]
                out.append(pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], batch.column(2)[first:end], pa.array(np.diff(bounds) + 1),
                     pa.array(np.diff(hits)), pa.array(np.diff(sums)), pa.array(np.diff(total)), pa.array(np.diff(ends)), rare],
                    ["doc_id", "held_out", "n_tokens", "hits", "sum", "score", "bytes", "rare"]))
        return pa.Table.from_batches(out)

    scored = materialise(rows.groupBy("run").cogroup(grams.select("run", "gram").join(values, "gram").groupBy("run")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, hits long, sum double, score double, bytes long, "
               "rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    tail = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left") \
        .groupBy("row").agg(F.count("count").alias("rare_known"),
                            F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("rare_sum"))
    zero = F.lit(0)
    end = float(np.log10(ends + 0.1))
    return scored.drop("rare").join(tail, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("hits") + F.coalesce("rare_known", zero) + (1 if ends else 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("rare_sum", F.lit(0.0)) + end - F.col("n_tokens") * norm).alias("base_score"),
        "score", (-F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"))


def _count_words(texts: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            held = []
            for _, _, data, offsets in blocks(batch.column(0)):
                held.append(word_hashes(data, offsets)[0])
            word, count = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "count"])

    return texts.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))

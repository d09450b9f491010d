"""Group documents whose sets of word n-grams overlap, by an exact Jaccard join.

Take the sparse matrix with a row per document and a column per n-gram: its product with its
own transpose holds every overlap.  Only the few entries that can reach the wanted similarity
are ever computed:

1. One block of columns is counted first.  A document in which too many n-grams stand
   alone there cannot share enough with any other, and goes.  In most corpora that leaves
   the copies and near copies.
2. Of the rest, each document keeps its rarest n-grams, as many as guarantee that two linked
   documents have one of them in common.  These are the blocks in which pairs can meet.
3. Every document is first compared with one central document of its blocks.  Large groups of
   near copies are joined by that alone, without pairs among them.
4. What is still apart within a block is compared unless the sizes, or the overlaps with the
   same central document, already rule a link out.
5. All links now lie within the groups found, the only parts of the product that hold any.  Each
   is multiplied out block by block, which gives every document's number of links; tasks pass on
   sums, not pairs.

Texts with equal n-gram sets count as one row until the end.  Sets are named and n-grams
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import blocks, distinct_in_rows, mix, shingle_hashes, word_hashes
from ledgerwatch.operators.components import connected_components
from ledgerwatch.session import materialise

# The share of all n-grams in the block of columns that is counted first.
FIRST_BLOCK = 0.3
# Set ids are broadcast up to this many bytes, and shuffled beyond.
BROADCAST_BYTES = 64 << 20
# A block of the product holds about this many n-grams.  A short set counts as LEAST_GRAMS, so that a
# block has a bounded number of rows as well.
BLOCK_GRAMS, LEAST_GRAMS = 1 << 20, 512
# Blocks are multiplied in tiles of so many rows, and so many columns at a time.
TILE_ROWS, TILE_COLUMNS = 256, 1024


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, end row, n-grams, where each row's begin, set ids)`` for runs of rows."""
    for first, end, data, offsets in blocks(column):
        grams, bounds = distinct_in_rows(*shingle_hashes(*word_hashes(data, offsets), size))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))])
        names = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        yield first, end, grams, bounds, names


def _least_overlap(n: Column, percent: int) -> Column:
    """What a set of ``n`` must at least share with any set it is linked to."""
    return F.ceil(n * percent / 100)


def _linked(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n_a + n_b - shared)


def _document_sets(documents: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for first, end, _, bounds, names in _sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(names.view(np.int64)), pa.array(np.diff(bounds))],
                    ["doc_id", "set_id", "n"])

    return documents.mapInArrow(run, "doc_id long, set_id long, n long")


def _first_block(documents: DataFrame, size: int, percent: int) -> DataFrame:
    top = np.uint64(int(FIRST_BLOCK * 2 ** 64))

    def run(batches):
        for batch in batches:
            for _, _, grams, bounds, names in _sets(batch.column(1), size):
                n = np.diff(bounds)
                spare = n + (-percent * n // 100) + 1  # n, less the least overlap, and one
                row = np.repeat(np.arange(len(n)), n)
                chosen = grams < top
                row = row[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[chosen].view(np.int64)), pa.array(names.view(np.int64)[row]), pa.array(spare[row])],
                    ["gram", "set_id", "spare"])

    return documents.mapInArrow(run, "gram long, set_id long, spare long")


def _set_members(documents: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for _, _, grams, bounds, names in _sets(batch.column(1), size):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), lists], ["set_id", "grams"])

    return documents.mapInArrow(run, "set_id long, grams array<long>")


def _promising_sets(documents: DataFrame, listed: DataFrame, size: int, percent: int) -> DataFrame:
    """``(set_id, grams)`` of the distinct sets that may be linked to another."""
    alone = _first_block(documents, size, percent).groupBy("gram") \
        .agg(F.count("*").alias("c"), F.min("set_id").alias("set_id"), F.min("spare").alias("spare")).filter("c = 1")
    hopeless = alone.groupBy("set_id").agg(F.count("*").alias("c"), F.min("spare").alias("spare")).filter("c >= spare")
    left = materialise(listed.filter("n > 0").select("set_id").distinct().join(hopeless, "set_id", "left_anti"))
    return _set_members(documents, size).join(_ids(left), "set_id", "left_semi") \
        .groupBy("set_id").agg(F.first("grams").alias("grams"))


def _ids(table: DataFrame) -> DataFrame:
    """A stored table of ids, broadcast while it is small."""
    return F.broadcast(table) if table.count() * 8 <= BROADCAST_BYTES else table


def _shared_parts(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_id, n, m, shared, rarest)``: of each set's ``n`` n-grams the ``m`` that others have
    too, and of those the rarest, one of which any linked set has as well."""
    incidence = sets.select("set_id", F.size("grams").cast("long").alias("n"), F.explode("grams").alias("gram"))
    common = incidence.groupBy("gram").agg(F.count("*").alias("c")).filter("c > 1")
    n, m = F.col("n"), F.col("m")
    parts = incidence.join(common, "gram").groupBy("set_id").agg(
        F.first("n").alias("n"), F.count("*").alias("m"),
        F.sort_array(F.collect_list(F.struct("c", "gram"))).getField("gram").alias("shared"))
    return parts.filter(m >= _least_overlap(n, percent)) \
        .withColumn("rarest", F.slice("shared", F.lit(1), (m - _least_overlap(n, percent) + 1).cast("int")))


def _overlaps(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """``pairs`` of set ids ``a`` and ``b`` with their sizes and the exact ``overlap``."""
    side = lambda x: parts.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"s_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .withColumn("overlap", F.size(F.array_intersect("s_a", "s_b")).cast("long")).drop("s_a", "s_b")


def _links(parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of linked sets, enough of them to connect all that links connect."""
    entries = parts.select("set_id", "n", "m", F.explode("rarest").alias("gram"))
    # The more of a set is shared, the closer it is to the middle of its group.
    central = F.struct((1 - F.col("m") / F.col("n")).alias("own"), F.col("set_id").alias("set_id"))
    middles = entries.groupBy("gram").agg(F.min(central).alias("middle"), F.count("*").alias("c")).filter("c > 1")
    first = entries.join(middles, "gram").groupBy(F.col("set_id").alias("a")) \
        .agg(F.min("middle").getField("set_id").alias("b")).filter("a <> b")
    compared = materialise(_overlaps(first, parts))
    near = compared.filter(_linked(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    groups = connected_components(near)

    placed = parts.select("set_id", "n", "m", "rarest") \
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .join(compared.select(F.col("a").alias("set_id"), F.col("b").alias("middle"), "overlap"), "set_id", "left") \
        .select("set_id", "n", "m", F.coalesce("component", "set_id").alias("group"),
                F.coalesce("middle", "set_id").alias("middle"), F.coalesce("overlap", "m").alias("overlap"),
                F.posexplode("rarest").alias("at", "gram"), "rarest") \
        .withColumn("before", F.when(F.col("at") > 0, F.get("rarest", F.col("at") - 1))).drop("rarest", "at")
    placed = materialise(placed)
    split = placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.min_by("group", central).alias("main")).filter("low <> high")
    apart = placed.join(split.select("gram", "main"), "gram")
    a, b = apart.filter(F.col("group") != F.col("main")).alias("a"), placed.alias("b")
    both = lambda column: F.least(f"a.{column}", f"b.{column}")
    outside = F.least(F.col("a.m") - F.col("a.overlap"), F.col("b.m") - F.col("b.overlap"))
    most = F.when(F.col("a.middle") == F.col("b.middle"), both("overlap") + outside).otherwise(both("m"))
    # Two sets whose previous n-gram is the same have met there already.
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.group") != F.col("b.group"))
                   & ~F.coalesce(F.col("a.before") == F.col("b.before"), F.lit(False))
                   & ((F.col("b.group") == F.col("a.main")) | (F.col("a.set_id") < F.col("b.set_id")))
                   & _linked(most, F.col("a.n"), F.col("b.n"), percent)) \
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    further = _overlaps(pairs, parts).filter(_linked(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent))
    return near.unionByName(further.select("a", "b"))


def _linked_copies(row: np.ndarray, gram: np.ndarray, n: np.ndarray, copies: np.ndarray, left: np.ndarray,
                   right: np.ndarray, percent: int) -> np.ndarray:
    """How many copies the sets linked to each set have in all, by the product of two blocks.

    ``row`` and ``gram`` are the matrix entries.  ``left`` and ``right`` are the rows of the two blocks, by
    rising size ``n``; they are equal on the diagonal.  Tiles are cut to the sizes that can be linked."""
    names, column = np.unique(gram, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    tiles = []
    for at in range(0, len(left), TILE_ROWS):
        sizes = n[left[at:at + TILE_ROWS]]
        tiles.append((slice(at, at + TILE_ROWS), slice(np.searchsorted(n[right], -(-sizes[0] * percent // 100)),
                                                       np.searchsorted(n[right], sizes[-1] * 100 // percent, "right"))))
    overlap = np.zeros((len(left), len(right)))
    for first in range(0, len(names), TILE_COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + TILE_COLUMNS]))
        entries = np.zeros((len(n), min(TILE_COLUMNS, len(names) - first)), np.float32)
        entries[row[part], column[part] - first] = 1
        a, b = entries[left], entries[right]
        for rows, others in tiles:
            overlap[rows, others] += a[rows] @ b[others].T
    linked = 100 * overlap >= percent * (n[left][:, None] + n[right] - overlap)
    found = np.zeros(len(n), np.int64)
    if np.array_equal(left, right):
        np.fill_diagonal(linked, False)
    else:
        found[right] = copies[left] @ linked
    found[left] += linked @ copies[right]
    return found


def _multiply(percent: int):
    """Two blocks of one large group, or any number of small groups, each by itself."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("n", "ascending")])
        ids, component, n, copies, block = (table.column(c).to_numpy() for c in ("set_id", "component", "n", "copies", "block"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        lists = table.column("shared").combine_chunks()
        grams, lengths = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        begin = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(component)) + 1, [len(ids)]])
        found = np.zeros(len(ids), np.int64)
        for first, end in zip(cuts[:-1], cuts[1:]):
            own = slice(first, end)
            found[own] = _linked_copies(
                np.repeat(np.arange(end - first), lengths[own]), grams[begin[first]:begin[end]], n[own], copies[own],
                np.flatnonzero(block[own] == low), np.flatnonzero(block[own] == high), percent)
        return pa.table({"set_id": ids, "links": found})

    return run


def _link_counts(parts: DataFrame, groups: DataFrame, copies: DataFrame, percent: int, block_grams: int) -> DataFrame:
    """``(set_id, links)``: for every set in a group, the documents whose set is another and linked to it."""
    weight = F.greatest("m", F.lit(LEAST_GRAMS))
    sizes = materialise(parts.select("set_id", "m").join(groups, "set_id").groupBy("component")
                        .agg(F.sum(weight).alias("grams")).withColumn("blocks", F.ceil(F.col("grams") / block_grams)))
    small = sizes.filter("blocks = 1").agg(F.sum("grams")).first()[0] or 0
    # Small groups share tasks.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(small // block_grams + 1))).otherwise(F.col("component"))
    placed = groups.join(sizes, "component").select(
        "set_id", "component", task.alias("task"), F.pmod(F.xxhash64("set_id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    members = parts.select("set_id", "n", "shared").join(copies, "set_id").join(placed, "set_id") \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    return members.groupBy("task", "low", "high").applyInArrow(_multiply(percent), "set_id long, links long") \
        .groupBy("set_id").agg(F.sum("links").alias("links"))


def _groups(documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every document's set, the parts of sets that others have too, and ``(set_id, component)`` of linked sets."""
    listed = materialise(_document_sets(documents, size))
    parts = materialise(_shared_parts(_promising_sets(documents, listed, size, percent), percent))
    return listed, parts, connected_components(_links(parts, percent)).withColumnRenamed("node", "set_id")


def _named(listed: DataFrame, groups: DataFrame) -> DataFrame:
    """``listed`` with the columns of ``groups`` and ``component_id``, the smallest id in the document's group."""
    grouped = listed.join(groups, "set_id", "left") \
        .withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "set_id")))
    names = grouped.filter("`group` is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"),
                                                                    F.count("*").alias("c")).filter("c > 1").drop("c")
    return grouped.join(names, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _columns(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text", block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """The group of every document under links of Jaccard similarity ``percent`` or more.

    A document's set holds its distinct runs of ``size`` words (runs of anything but ASCII
    white space, A-Z lower-cased); with fewer words, the whole sequence as one.  Returns
    ``doc_id``, ``n_shingles`` (the set's size), ``component_id``, the smallest id reachable by
    links, and ``n_links``, the other rows linked directly, per input row.  Null texts and texts
    without words have an empty set and are linked to nothing.  Rows that repeat an id are compared
    each by its own text; a null id never names a group that has another.  Other columns are ignored.
    """
    listed, parts, groups = _groups(_columns(documents, id_col, text_col), size, percent)
    copies = materialise(listed.filter("n > 0").groupBy("set_id").agg(F.count("*").alias("copies")))
    links = _link_counts(parts, groups, copies, percent, block_grams)
    known = materialise(copies.join(groups, "set_id", "left").join(links, "set_id", "left"))
    return _named(listed, known).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``documents`` with one row of every group that ``similar_documents`` finds: the smallest id.

    Of rows that repeat an id one stays.  Rows without id stay, as nothing tells them apart."""
    listed, _, groups = _groups(_columns(documents, id_col, text_col), size, percent)
    groups = materialise(_named(listed, groups).select("doc_id", "component_id"))
    extra = materialise(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct())
    repeated = materialise(groups.filter("doc_id is not null").groupBy(F.col("doc_id").alias(id_col)).count()
                           .filter("count > 1").select(id_col))
    kept = documents.join(_ids(extra), id_col, "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(_ids(repeated), id_col, "left_anti").unionByName(
            kept.join(_ids(repeated), id_col, "left_semi").dropDuplicates([id_col]))
    return kept.select(documents.columns)

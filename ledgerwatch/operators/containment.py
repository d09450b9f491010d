"""Which texts contain which search words, as joins on equal keys.

Cut a text into blocks of ``k`` characters: every stretch of ``2k - 1`` characters holds a whole block.  So a
text of n characters needs n / k keys, its blocks, while a word lists the ``k`` places where
a block may begin in it.  Where a block meets, the text around it is compared with the word as a whole:
the many words that share a part, such as the references of one series, cost no more than one.

The texts' blocks are by far the larger side of these joins, though a scan of compressed texts looks small to the
planner.  So they are never broadcast: words are, up to ``FEW_WORDS``, and beyond that both sides are shuffled, with the
commonest blocks spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEW_WORDS = 20_000
# So many blocks are spread, over so many tasks each; they are found in such a share of the texts.
COMMON_BLOCKS = 1_000
SPREAD = 64
SAMPLED = 0.001


def length_classes(lengths: list[int]) -> list[tuple[int, int]]:
    """Ranges ``(shortest, longest)`` that cover ``lengths``, none of them reaching twice its shortest."""
    classes: list[tuple[int, int]] = []
    for n in sorted(lengths):
        if classes and n < 2 * classes[-1][0]:
            classes[-1] = (classes[-1][0], n)
        else:
            classes.append((n, n))
    return classes


def block_size(shortest: int) -> int:
    return (shortest + 1) // 2


def text_blocks(texts: DataFrame, text_col: str, shortest: int, longest: int) -> DataFrame:
    """``texts`` without ``text_col``, with a row per block: ``block``, ``around`` (what words of the class that hold it
    may cover) and ``is_first``."""
    k = block_size(shortest)
    # Each match starts k - 1 characters before its block; the first block has padding there.
    padded = F.concat(F.lit(" " * (k - 1)), F.col(text_col))
    around = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{2 * k - 1},{k - 1 + longest}}})).{{{k}}}"), 1)
    others = [c for c in texts.columns if c != text_col]
    return texts.select(*others, F.posexplode(around).alias("_place", "around")).select(
        *others, F.substring("around", k, k).alias("block"), "around", (F.col("_place") == 0).alias("is_first"))


def block_places(words: DataFrame, word_col: str, shortest: int) -> DataFrame:
    """The distinct ``block``, ``place`` (characters of the word before it) and ``length`` of the word."""
    k = block_size(shortest)
    blocks = F.regexp_extract_all(F.substring(word_col, 1, 2 * k - 1), F.lit(f"(?s)(?=(.{{{k}}}))."), 1)
    return words.select(F.length(word_col).alias("length"), F.posexplode(blocks).alias("place", "block")).distinct()


def words_at_blocks(blocks: DataFrame, some: DataFrame, words: DataFrame, word_col: str, shortest: int, few: bool) -> DataFrame:
    """``blocks`` (as of ``text_blocks``) joined to each row of ``words`` whose ``word_col`` stands around them.

    ``few`` tells whether the words may be broadcast.  If not, ``some`` of the blocks show which are common."""
    k = block_size(shortest)
    places = block_places(words, word_col, shortest)
    if few:
        met, words = blocks.join(F.broadcast(places), "block"), F.broadcast(words)
    else:
        top = some.groupBy("block").count().orderBy(F.desc("count")).limit(COMMON_BLOCKS).collect()
        common = F.col("block").isin([r["block"] for r in top])
        turn = F.when(common, F.pmod(F.xxhash64(*blocks.columns), F.lit(SPREAD))).otherwise(0)
        turns = F.when(common, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
        met = blocks.withColumn("_turn", turn.cast("int")) \
            .join(places.withColumn("_turn", F.explode(turns)).hint("merge"), ["block", "_turn"]).drop("_turn")
        words = words.hint("merge")
    met = met.filter(~F.col("is_first") | (F.col("place") == 0)) \
        .withColumn(word_col, F.col("around").substr(F.lit(k) - F.col("place"), F.col("length")))
    return met.drop("block", "around", "is_first", "place", "length").join(words, word_col)


def texts_containing(texts: DataFrame, words: DataFrame, longest_key: int = 32) -> DataFrame:
    """The distinct ``(id, word)`` for which ``text`` of ``texts`` (``id``, ``text``) contains ``word`` of ``words``.

    Longer words are looked up by their first ``longest_key`` characters and then confirmed.  Null texts and
    words match nothing, nor do empty words.  The lengths in use, at most ``longest_key`` numbers, are
    fetched to choose the blocks; so store ``words`` first if they are costly."""
    keyed = words.select("word", F.substring("word", 1, longest_key).alias("key")).filter("word <> ''")
    count = {r["n"]: r["count"] for r in keyed.groupBy(F.length("key").alias("n")).count().collect()}
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.sparkSession.createDataFrame([], f"id {kind}, word string")
    for n, (shortest, longest) in enumerate(length_classes(list(count))):
        blocks = text_blocks(texts.select("id", "text"), "text", shortest, longest)
        of_class = keyed.filter(F.length("key").between(shortest, longest))
        some = text_blocks(texts.select("id", "text").sample(SAMPLED, 1), "text", shortest, longest)
        few = sum(count[length] for length in count if shortest <= length <= longest) <= FEW_WORDS
        pairs = words_at_blocks(blocks, some, of_class, "key", shortest, few).select("id", "word")
        if longest == longest_key:
            whole = F.length("word") <= longest_key
            confirmed = pairs.filter(~whole).distinct().join(texts.select("id", "text").hint("merge"), "id") \
                .filter(F.col("text").contains(F.col("word"))).select("id", "word")
            pairs = pairs.filter(whole).unionByName(confirmed)
        found = found.unionByName(pairs) if n else pairs
    return found.distinct()

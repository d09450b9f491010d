"""Finding words within texts, against brute force.  All texts are made up for the test."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import containment


@pytest.mark.parametrize("letters", ["ab", "abcdé😀 \n|", "0"])
def test_pairs_equal_brute_force(spark, letters):
    rng = random.Random(len(letters))
    text = lambda low, high: "".join(rng.choice(letters) for _ in range(rng.randrange(low, high)))
    texts = [None, "", *(text(0, 70) for _ in range(150))]
    words = {text(1, 30) for _ in range(40)} | {"", None, " ", " " + letters[0]}
    words |= {t[a:a + n] for t in texts[2:40] for a, n in [(rng.randrange(20), rng.choice([2, 5, 9, 12, 14, 20, 45]))]}
    found = containment.texts_containing(
        spark.createDataFrame(list(enumerate(texts)), "id long, text string"),
        spark.createDataFrame([(w,) for w in words], "word string"), longest_key=12).collect()
    want = [(i, w) for i, t in enumerate(texts) for w in words if t and w and w in t]
    assert sorted(map(tuple, found)) == sorted(want)


def test_a_narration_has_few_blocks(spark):
    texts = spark.range(50).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("text"))
    blocks = containment.text_blocks(texts, "text", 14, 14).groupBy("id").count()
    assert blocks.agg(F.max("count")).first()[0] <= 128 // 7


def test_a_shared_prefix_does_not_multiply_rows(spark):
    """A thousand references of one series: each narration meets the series once, not a thousand times."""
    reference = F.concat(F.lit("KT001784"), F.lpad(F.col("id").cast("string"), 6, "0"))
    texts = spark.range(1000).select("id", F.concat(F.lit("to a shop|"), reference, F.lit("|done")).alias("text"))
    words = texts.select(F.substring("text", 11, 14).alias("word"))
    places = containment.block_places(words, "word", 14)
    met = containment.text_blocks(texts, "text", 14, 14).join(places, "block")
    assert met.count() <= 4 * 1000
    assert containment.texts_containing(texts, words).count() == 1000


def test_many_words_and_common_blocks(spark, monkeypatch):
    """Words too many to broadcast, and blocks that are spread over tasks, give the same pairs."""
    monkeypatch.setattr(containment, "FEW_WORDS", 0)
    monkeypatch.setattr(containment, "SAMPLED", 0.5)
    test_pairs_equal_brute_force(spark, "ab")


@pytest.mark.parametrize("few", [20_000, 0])
def test_texts_are_never_broadcast(spark, few, monkeypatch, tmp_path):
    """Stored texts are small for the planner, and smaller than the words here; their blocks are not."""
    monkeypatch.setattr(containment, "FEW_WORDS", few, raising=False)
    spark.range(300).select("id", F.lit("to a shop|KT001784100042|done").alias("text")).write.parquet(f"{tmp_path}/texts")
    words = spark.range(3000).select(F.concat(F.lit("KT0017841"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("word"))
    found = containment.texts_containing(spark.read.parquet(f"{tmp_path}/texts"), words)
    found.collect()
    lines = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda x: depth(x) > depth(line), lines[i + 1:])
            assert not any("FileScan" in x for x in below)

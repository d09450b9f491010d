"""Text operators against brute force, the reference tokenizers and exact round trips.

All texts here are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerwatch.llm import context_tree, divergence, infilling, ngram_join, packing, quality, queries, sharding, toxicity, trie_bpe, warc
from ledgerwatch.llm.samples import scored

SCHEMA = "doc_id long, text string, n long, score string"  # the last two clash with names used inside
# Two long words in which every block of letters stands as often, in another order.
ALIKE = ["".join("ab"[(i.bit_count() + turn) % 2] for i in range(2048)) for turn in (0, 1)]
ODD = ["", " \t\n ", None, "one", "ONE", "two  spaces   and\n\n more \n ", " lead", "é ü ΑΣ 　全角 ½", "x" * 5000,
       "it's <|endoftext|> not <|startoftext|>the end", "\x1c a\x1db", *ALIKE]


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, 7, "s") for i, t in enumerate(texts)], schema)


def near_copies(seed=5):
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    passage, texts = words(40), list(ODD)
    for _ in range(12):
        base = words(rng.choice([6, 60, 150]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts + [" ".join(words(30) + passage) for _ in range(10)] + [texts[-1]] * 3


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_grams", [ngram_join.BLOCK_GRAMS, 2048])  # the second cuts groups into several blocks
def test_similar_documents_equal_brute_force(spark, block_grams):
    texts = near_copies()
    sets = [shingles(t) for t in texts]
    linked = lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b)
    links = [sum(linked(a, b) for b in sets) - bool(a) for a in sets]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if linked(a, b):
                    group[i] = group[j] = min(group[i], group[j])
    found = ngram_join.similar_documents(frame(spark, texts), block_grams=block_grams).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g, k) for i, (s, g, k) in enumerate(zip(sets, group, links))]
    kept = ngram_join.without_near_duplicates(frame(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns[1] == "text"


def test_trie_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), near_copies()
    for row in trie_bpe.encode_and_decode(frame(spark, texts), path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == " ".join(map(str, ids)) and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_restore_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), near_copies()
    pieces = packing.pack(frame(spark, texts).repartition(2), path, window=128, open_windows=4).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        documents[p["doc_id"]].append((p["start"], ids))
        sequences[p["sequence_id"]].append((p["offset"], len(ids)))
    for i, text in enumerate(texts):
        parts = sorted(documents[i])
        ids = [x for _, part in parts for x in part]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert [s for s, _ in parts] == [sum(len(p) for _, p in parts[:k]) for k in range(len(parts))]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 128


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}?a=b: c", html) for i, html in enumerate(near_copies())] + [(3, None, "again")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, str(tmp_path), roll_bytes=4000).collect()
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert len(files) > 2 and len(records) == len(rows)
    full = {r["payload_digest"]: r for r in records if r["record_type"] == "response"}
    got = sorted((r["page_id"], r["url"] or "", full[r["payload_digest"]]["payload"].decode()) for r in records)
    assert got == sorted((i, u or "", h or "") for i, u, h in rows)
    assert all(r["refers_to"] == full[r["payload_digest"]]["page_id"] < r["page_id"]
               for r in records if r["record_type"] == "revisit")


def test_archives_are_the_same_bytes_on_every_run(spark, tmp_path):
    rows = [(i * 977, f"http://example.org/{i}", html) for i, html in enumerate(near_copies())] + [(None, None, "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    contents = []
    for name, parts in ("a", 1), ("b", 7):
        listed = warc.write_archives(pages.repartition(parts), str(tmp_path / name), roll_bytes=4000, shard_rows=20).collect()
        contents.append({r["file"]: (tmp_path / name / r["file"]).read_bytes() for r in listed})
    assert contents[0] == contents[1] and len({name.split("-")[1] for name in contents[0]}) > 2
    for fewer in pages.limit(3), pages.limit(0):
        warc.write_archives(fewer, str(tmp_path / "b"))
        assert warc.read_archives(spark, str(tmp_path / "b")).count() == fewer.count()


def test_placement_is_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    slots = collections.Counter(sharding.slot_table(names, 1009))
    assert max(slots.values()) - min(slots.values()) <= 1
    moved = sum(a != b for a, b in zip(sharding.slot_table(names, 1009), sharding.slot_table(names[:6], 1009)) if a != 6)
    assert moved < 1009 * 0.15
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "key long, shard string")
    placed = sharding.place(rows, "key", names, 1009).collect()
    assert len(placed) == 3 and len({r["shard"] for r in placed if r["key"] == 1}) == 1
    with pytest.raises(ValueError):
        sharding.slot_table(names, 1000)


def test_context_tree_is_a_distribution_and_learns(spark):
    texts = near_copies() + ["the cat sat on the mat " * 5] * 20
    seen = {int.from_bytes(t.encode()[i:i + 4][::-1], "little"): 3 + i for t in texts if t for i in range(min(9, len(t) - 4))}
    contexts = {g >> 8 for g in seen} | {0x7A7A7A, 0x20717A}
    grams = [(c << 8 | byte, seen.get(c << 8 | byte, 0)) for c in contexts for byte in range(256)]
    table = spark.createDataFrame(grams, "gram long, count long")
    sums = collections.Counter()
    for r in context_tree.byte_scores(table, depth=3).collect():
        sums[r["gram"] >> 8] += 10 ** r["value"]
    assert sums.keys() == contexts and np.allclose(list(sums.values()), 1, atol=1e-4)
    rows = context_tree.score_texts(frame(spark, texts), F.col("doc_id") % 10 == 0).collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else t) + [None]
    counts = collections.Counter(w for i, t in enumerate(texts) if i % 10 for w in words(t))
    total = sum(counts.values())
    for r in rows:
        own = words(texts[r["doc_id"]])
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], want, rel_tol=1e-6)
    assert min(r["bits_per_byte"] for r in rows if r["doc_id"] >= len(texts) - 20) < 1


def weighted_tree(texts, depth=5):
    """The scoring function of a context tree with every context of ``texts``, decision by decision."""
    counts, children = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)

    def decisions(text):
        data = b"\xff" * depth + " ".join(re.findall(r"[^\x20\x09-\x0D]+", text)).lower().encode() + b"\xff"
        for i in range(depth, len(data)):
            for bit in range(8):
                yield [(data[i - d:i], bit, data[i] >> 8 - bit) for d in range(depth + 1)], data[i] >> 7 - bit & 1

    for text in texts:
        for path, one in decisions(text):
            for d, node in enumerate(path):
                counts[node][one] += 1
                if d:
                    children[path[d - 1]].add(node)
    whole = {}

    def alone(node):
        a, b = counts.get(node, (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    for node in sorted(counts, key=lambda n: -len(n[0])):
        below = sum(whole[c] for c in children[node])
        whole[node] = alone(node) if len(node[0]) == depth else np.logaddexp(alone(node), below) - math.log(2)

    def score(text):
        total = 0.0
        for path, one in decisions(text):
            p, left = 0.0, 1.0
            for d, node in enumerate(path):
                own = 1.0 if d == depth else math.exp(alone(node) - math.log(2) - whole[node]) if node in whole else 0.5
                p += left * own * (counts.get(node, (0, 0))[one] + 0.5) / (sum(counts.get(node, (0, 0))) + 1)
                left *= 1 - own
            total += math.log10(p)
        return total

    return score


def test_every_context_counts_however_rare(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["river", "stone", "cloud"]) for _ in range(1500)) for _ in range(12)]
    texts += ["quizzical jackdaws vex"] * 4 + ["A quizzical jackdaw", "stone jackdaws", ""]
    test = range(len(texts) - 4, len(texts))
    want = weighted_tree([t for i, t in enumerate(texts) if i not in test])
    found = context_tree.score_texts(frame(spark, texts).repartition(3), F.col("doc_id").isin(*test)).collect()
    assert len(found) == len(texts)
    for r in found:
        if r["doc_id"] >= 12:
            assert math.isclose(r["score"], want(texts[r["doc_id"]]), rel_tol=1e-6)


def labelled(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(40)]
        toxic, poor = i % 7 == 0, i % 5 == 0
        if toxic:
            words[3:3] = ["grumblefritz", "blortish"]
        texts.append((" | " if poor else " ").join(words))
        labels.append((i, int(not poor), int(toxic)))
    return frame(spark, texts + ODD), spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)],
                                                            "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module, label, least", [(toxicity, "toxic", 0.3), (quality, "quality", 0.7)])
def test_classifiers_on_held_out_texts(spark, module, label, least):
    documents, labels = labelled(spark)
    model = module.fit(documents, labels.filter("doc_id % 4 <> 2"))
    rows = scored(documents, model).join(labels.filter("doc_id % 4 = 2"), "doc_id").collect()
    assert scored(documents, model).count() == documents.count() and len(rows) == 150
    assert sum((r["score"] >= least) == r[label] for r in rows) >= 147
    nothing = module.fit(documents, labels.limit(0))
    assert scored(documents, nothing).filter("score between 0 and 1").count() == documents.count()


def test_training_data_has_no_document_predicted_toxic(spark, tmp_path, monkeypatch):
    documents = frame(spark, ["0.1", "0.29", "0.3", "0.45", "0.5", "0.9"])
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "fit", lambda documents, labels: None)
    monkeypatch.setattr(toxicity, "scored", lambda documents, model, score_col="score":
                        documents.withColumn(score_col, F.col("text").cast("double")))
    clean = queries.toxicity_scores(spark, str(tmp_path)).filter("predicted = 0")
    kept = corpus_pipeline.drop_toxic(spark, documents, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in clean.collect()} == {0, 1}


def test_empty_tables(spark):
    none = frame(spark, [])
    folder = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert ngram_join.similar_documents(none).count() == 0
    assert trie_bpe.encode_and_decode(none, os.path.join(folder, "word_bpe_49k.json")).count() == 0
    assert packing.pack(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert context_tree.score_texts(none, F.col("doc_id") == 0).count() == 0
    assert scored(none, toxicity.fit(none, labels)).count() == scored(none, quality.fit(none, labels)).count() == 0


def test_infilling_equals_the_definition_and_is_undone(spark):
    rng = random.Random(1)
    texts = ODD + ["\n", "a\n", "\n\nb", "<P>x\ny", "<\n<S\n>"] + [
        "".join(rng.choice(["a", "bc ", "\n", "é", "日", "😀", "<", "<S"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    found = infilling.fill_in_middle(frame(spark, texts)).withColumn(
        "restored", infilling.restored(F.col("text"), F.col("form"))).collect()
    assert len(found) == len(texts)
    for row in found:
        text, digest = texts[row["doc_id"]] or "", hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()
        lines, h = re.findall(r"[^\n]*\n|[^\n]+", text), [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "spm" if h[3] % 100 < 50 else "psm"
        want = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        sizes = len(prefix), len(middle)
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
            form, want, sizes = "plain", text, (None, None)
        assert tuple(row) == (row["doc_id"], want, len(lines), form, *sizes, text)
    assert infilling.fill_in_middle(frame(spark, ODD).limit(0)).count() == 0


def brute_divergence(rows, top):
    count, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        count[lang, source].update(words)
        docs[lang].update(set(words))
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        share = lambda n: {t: 1 + 10 ** 9 * (n[t] + 1) // (sum(n[t] for t in kept) + len(kept)) for t in kept}
        p = {s: share(n) for (at, s), n in count.items() if at == lang}
        q = share(sum((n for (at, _), n in count.items() if at == lang), collections.Counter()))
        far = lambda a, b: (a - b) * (a - b) // b
        for s in p:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in ("pair", pairs), ("term", sorted(terms)[:top]):
                yield from ((lang, s, part, o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(found)))


def test_source_divergence_equals_brute_force(spark):
    rng = random.Random(2)
    words = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "é", "日本語日本語日本", "donau" * 7,
             "Z" * 300, *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", ", ", "1", "\n", ""]) for _ in range(rng.choice([0, 3, 40])))
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None, "s4"]), 1) for _ in range(200)]
    rows += [(None, "xx", "q", 1), ("", None, None, 1), ("one", "yy", "q", 1)] + [(t, "odd", "s", 1) for t in ALIKE * 3]
    table = spark.createDataFrame(rows, "text string, lang string, source string, rank int")
    found = divergence.source_divergence(table, top=20).collect()
    assert sorted(map(tuple, found)) == sorted(brute_divergence([[x or "" for x in r[:3]] for r in rows], 20))
    assert divergence.source_divergence(table.limit(0)).count() == 0

"""BPE encoding of many words at once over the trie of their prefixes.

In byte-pair encoding every two neighbouring tokens are what the merges make of their joint
string, and each prefix of a word has exactly one such encoding.  So the encoding of a
prefix is known by its last token alone: what precedes it is the encoding of a shorter
prefix.  Words are visited in sorted order, which is the depth-first order of their trie;
the last tokens along the current path are kept, and a prefix that words share is encoded
once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm.packing import byte_letters, read_text

ENCODED = "doc_id long, n_tokens long, ids string, decoded string"
# Unicode white space; unlike str.split(), without the separators 0x1C-0x1F.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_CONTROL = re.compile("[\x1c-\x1f]")


class TrieEncoder:
    """Encodes words with the merges of a ``tokenizers`` BPE definition that marks word ends."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.strings = {i: t for t, i in self.vocab.items()}
        self._fits: dict[int, bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to ``symbols``, always the earliest-learnt pair first."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token != self.end and token.endswith(self.end):
            body = token.removesuffix(self.end)
            return [*body[:-1], body[-1] + self.end]
        return [*token]

    def fits(self, before: int, token: str, number: int) -> bool:
        """Whether ``token``, whose id is ``number``, may follow the token ``before`` (-1: begin a word)."""
        parts = [token] if before < 0 else [self.strings[before], token]
        ok = self.merged([s for p in parts for s in self._symbols(p)]) == parts
        self._fits[before << 32 | number] = ok
        return ok

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """``(word, its token ids)`` for distinct words, in sorted order.

        ``last`` holds the last token of each prefix on the path, found when first needed."""
        find, fits, known, longest = self.vocab.get, self.fits, self._fits.get, self.longest
        last: list[int | None] = [-1]
        widths, word = [0], ""

        def settle(end: int, mark: str = "") -> tuple[int, int]:
            for start in range(end - longest if end > longest else 0, end):
                token = word[start:end] + mark
                number = find(token)
                if number is not None:
                    before = last[start]
                    if before is None:
                        before, widths[start] = settle(start)
                        last[start] = before
                    ok = known(before << 32 | number)
                    if fits(before, token, number) if ok is None else ok:
                        return number, end - start
            raise ValueError(f"no encoding for {word[:end]!r}")

        for following in sorted(words):
            size, shared, most = len(following), 0, min(len(following), len(word)) - 1
            while shared < most and following[shared] == word[shared]:
                shared += 1
            word = following
            last[shared + 1:] = [None] * (size - shared - 1)
            widths[shared + 1:] = [0] * (size - shared - 1)
            if size > 200:  # in order, so that no prefix waits for many others
                for end in range(1, size):
                    if last[end] is None:
                        last[end], widths[end] = settle(end)
            number, width = settle(size, self.end)
            ids, at = [number], size - width
            while at:
                ids.append(last[at])
                at -= widths[at]
            yield word, ids[::-1]


class _ChunkEncoder:
    """Encodes what stands between white space; remembers up to ``remember`` chunks, and as
    many words, as ``(ids as text, tokens as text)``."""

    # Texts of these characters alone need no Unicode rules: they are composed already, and
    # each letter has one lower-case letter.
    _plain = re.compile("[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
    _plain_words = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+")

    def __init__(self, definition: str, remember: int = 500_000):
        self.trie, self.remember = TrieEncoder(definition), remember
        library = Tokenizer.from_str(definition)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: (str(t["id"]), t["content"]) for t in json.loads(definition)["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}
        self.words: dict[str, tuple[str, str]] = {}

    def words_of(self, chunk: str) -> list[str]:
        if "<|" in chunk and len(parts := self.cut.split(chunk)) > 1:
            return [w for p in parts if p for w in ([p] if p in self.special else self.words_of(p))]
        if self._plain.fullmatch(chunk):
            words = self._plain_words.findall(chunk.lower())
            return words if chunk.isascii() else \
                [w.encode().decode("latin-1").translate(self.letters) for w in words]
        return [s for s, _ in self.split(self.normalize(chunk))]

    def learn(self, texts: list[list[str]]) -> None:
        """Make ``ids`` and ``tokens`` hold every chunk of ``texts``."""
        seen = set().union(*texts)
        new = seen - self.ids.keys()
        if len(self.ids) + len(new) > self.remember:
            self.ids, self.tokens, self.words, new = {}, {}, {}, seen
        split = {c: self.words_of(c) for c in new}
        strings, words = self.trie.strings, self.words
        for word, ids in self.trie.encode({w for ws in split.values() for w in ws} - words.keys() - self.special.keys()):
            words[word] = " ".join(map(str, ids)), " ".join([strings[i] for i in ids])
        for chunk, ws in split.items():
            found = [words.get(w) or self.special[w] for w in ws]
            self.ids[chunk] = " ".join([f[0] for f in found])
            self.tokens[chunk] = " ".join([f[1] for f in found])

    def rows(self, texts: list[str]) -> list[tuple[str, str]]:
        """Each text's ids and tokens, as text."""
        chunks = [[c for c in _SPACE.split(t) if c] if _CONTROL.search(t) else t.split() for t in texts]
        self.learn(chunks)
        ids, tokens = self.ids.__getitem__, self.tokens.__getitem__
        return [(" ".join(map(ids, row)), " ".join(map(tokens, row))) for row in chunks]


@lru_cache(maxsize=1)
def _chunk_encoder(definition: str) -> _ChunkEncoder:
    """One encoder per Python worker, so that its tasks share what it remembers."""
    return _ChunkEncoder(definition)


def encode_and_decode(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text with the word-level BPE file at ``tokenizer_path`` and decode it again.

    Ids and decoded text are those of the ``tokenizers`` library without added special
    tokens; a special token written out in a text is that token.  The file has no decoder,
    so decoding joins the tokens with spaces.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by one space) and ``decoded``, one
    row per input row.  Null and empty texts have no tokens and decode to the empty text;
    repeated and null ids stay as they are; other columns are ignored.
    """
    return _each_text(documents, tokenizer_path, id_col, text_col, ENCODED, lambda text: text)


def encode_and_decode_digests(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``encode_and_decode`` with the SHA-256 of each output in its place, taken where the
    texts are, so that they need not leave the task."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _each_text(documents, tokenizer_path, id_col, text_col, schema,
                      lambda text: hashlib.sha256(text.encode()).hexdigest())


def _each_text(documents, tokenizer_path, id_col, text_col, schema, output) -> DataFrame:
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_path))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chunk_encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = encoder.rows([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([ids.count(" ") + 1 if ids else 0 for ids, _ in rows], pa.int64()),
                    pa.array([output(ids) for ids, _ in rows], pa.string()),
                    pa.array([output(tokens) for _, tokens in rows], pa.string())], names)

    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, schema)

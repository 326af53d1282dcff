"""Encode texts to byte-pair tokens and back with a tokenization automaton.

The automaton's states are tokens: being in state ``u`` means that ``u`` was
the last token read.  It starts out with an arc from every state for every
token.  Each merge (a, b), in order, is a gadget that removes the arcs across
which it would have joined an ``a`` to a ``b``: from states that still end in
``a`` at that point, by tokens that still begin with ``b``.  What is left is
deterministic: for every word exactly one path spells it, and that path is its
encoding.  A full table would have a cell for every two tokens, so an arc's
fate is worked out from the gadgets when it is first needed and then kept in
the table.

Decoding follows a path and emits the label of each arc.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F, types as T

from cohortlens.llm.hashing import slices

# How vocabularies mark the end of a word, and the one character that stands for it here.
WORD_END, END = "</w>", "\n"
# Symbols of a word by which the next tokens are looked up.
START = 5
NO_SPACE = frozenset("\x1c\x1d\x1e\x1f")
# Words read lately and kept with their tokens (besides as many older ones), and arcs kept in the table, in each worker.
KEPT_WORDS, KEPT_ARCS = 100_000, 200_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenAutomaton:
    """Deterministic automaton over the tokens of a list of merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocabulary.values(), default=0) + 1
        pairs = [(vocabulary[a], vocabulary[b]) for a, b in merges]
        made = {vocabulary[a + b]: n for n, (a, b) in enumerate(merges)}
        if len(made) < len(merges):
            raise ValueError("two merges make the same token")
        # The merge of two tokens, by one number for both.
        self.rank = {a * self.size + b: n for n, (a, b) in enumerate(pairs)}
        self.never = len(merges)
        self.right, self.left = self._edges(pairs, made, 1), self._edges(pairs, made, 0)
        # A token that its own text is never encoded to has no arcs.
        dead = set()
        for token, n in made.items():
            a, b = pairs[n]
            if a in dead or b in dead or self._joined(a, b, n):
                dead.add(token)
        self.arcs: dict[int, bool] = {}
        # By the next START symbols of a word: the sizes of the tokens that may come, longest first.
        self.live = {text: token for text, token in vocabulary.items() if token not in dead}
        sizes = [tuple(n for n in range(START, 0, -1) if mask >> n & 1) for mask in range(2 << START)]
        self.short = {text[:size]: () for text in self.live for size in range(1, START + 1)}
        for start in self.short:
            self.short[start] = sizes[sum(1 << n for n in range(1, len(start) + 1) if start[:n] in self.live)]
        longer: dict[str, set[int]] = {}
        for text in self.live:
            if len(text) > START:
                longer.setdefault(text[:START], set()).add(len(text))
        self.long = {start: tuple(sorted(found, reverse=True)) for start, found in longer.items()}

    def _edges(self, pairs: list[tuple[int, int]], made: dict[int, int], side: int) -> tuple[array, array]:
        """The symbols at one edge of every token, each with the merge that uses it up.

        Token ``t`` has those from ``first[t]`` to ``first[t + 1]``, two numbers
        each: the token itself, then the parts at its edge from large to small.
        """
        first, edges = array("i", [0]), array("i")
        for token in range(self.size):
            used, part = self.never, token
            while True:
                edges.extend((part, used))
                if part not in made:
                    break
                used = min(used, made[part])
                part = pairs[made[part]][side]
            first.append(len(edges))
        return first, edges

    def _joined(self, u: int, v: int, before: int) -> bool:
        """Whether a merge earlier than ``before`` joins the end of ``u`` to the start of ``v``.

        Of equal pairs in a row, merging takes the left one first; so the right
        symbol may still be used by the same merge, the left one may not.
        """
        (first, right), (start, left) = self.right, self.left
        starts = left[start[v]:start[v + 1]]
        for i in range(first[u], first[u + 1], 2):
            row, a_used = right[i] * self.size, right[i + 1]
            for j in range(0, len(starts), 2):
                rank = self.rank.get(row + starts[j], before)
                if rank < before and rank < a_used and rank <= starts[j + 1]:
                    return True
        return False

    def has_arc(self, u: int, v: int) -> bool:
        key = u * self.size + v
        arc = self.arcs.get(key)
        if arc is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            arc = self.arcs[key] = not self._joined(u, v, self.never)
        return arc

    def encode(self, word: str) -> list[int]:
        """The tokens on the one path that spells ``word``.

        Long tokens are tried first.  All paths to a place in the word end in
        the same state, so a place that leads nowhere is left for good.
        """
        path, places, left = [], [], set()
        at, last, size = 0, None, len(word)
        arcs, short, long, live, states = self.arcs, self.short, self.long, self.live, self.size
        while at < size:
            start = word[at:at + START]
            for length in long.get(start, ()):
                token = live.get(word[at:at + length])
                if token is not None and at + length <= size and at + length not in left and (
                        not at or arcs.get(last * states + token) or self.has_arc(last, token)):
                    break
            else:
                while start and start not in short:
                    start = start[:-1]
                for length in short.get(start, ()):
                    token = live[start[:length]]
                    if (not left or at + length not in left) and (
                            not at or arcs.get(last * states + token) or self.has_arc(last, token)):
                        break
                else:
                    left.add(at)
                    path.pop()
                    at = places.pop()
                    last = path[-1] if path else None
                    continue
            path.append(token)
            places.append(at)
            at, last = at + length, token
        return path


class Tokenizer(dict):
    """A word-level byte-pair tokenizer read from the JSON text of its file.

    As a mapping it leads from a run of characters without white space to its
    token ids, as the bytes of 32-bit numbers, and fills itself on demand.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        spec = json.loads(definition)
        model = spec["model"]
        self.check(spec)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.automaton = TokenAutomaton(
            {t.replace(WORD_END, END): i for t, i in model["vocab"].items() if t not in self.special},
            [(a.replace(WORD_END, END), b.replace(WORD_END, END)) for a, b in merges])
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.alphabet = dict(enumerate(byte_alphabet()))

    @staticmethod
    def check(spec: dict) -> None:
        if spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"only tokenizers of whole words are supported, whose tokens end in {WORD_END}")

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run) or self._run(run)
        if len(self) >= KEPT_WORDS:
            # Words still in use come back from the older ones; the rest go with the next change.
            self.older = dict(self)
            self.clear()
        if len(run) <= 64:
            self[run] = ids
        return ids

    def _run(self, run: str) -> bytes:
        if run.isalpha():
            return self._word(run)
        if run[-1] in ",." and run[:-1].isalpha():
            return self[run[:-1]] + self[run[-1]]
        # The words among signs and digits are often known.
        return b"".join([self[part] if part.isalpha() else self._word(part) for part in self.split.findall(run)])

    def _word(self, word: str) -> bytes:
        # ASCII letters stand for themselves.
        plain = word.isascii() and word.isalpha()
        symbols = word if plain else word.encode().decode("latin-1").translate(self.alphabet)
        return array("i", self.automaton.encode(symbols + END)).tobytes()

    def _plain(self, text: str) -> bytes:
        # Sigma lower-cases to one letter wherever it stands in a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # split() also cuts at the controls 28 to 31, which aren't white space here.
        runs = text.split() if NO_SPACE.isdisjoint(text) else regex.findall(r"\P{White_Space}+", text)
        return b"".join(map(self.__getitem__, runs))

    def encode(self, text: str) -> bytes:
        """The token ids of a text as the bytes of 32-bit numbers."""
        parts, at = [], 0
        for mark in self.cut.finditer(text) if "<|" in text else ():
            parts += [self._plain(text[at:mark.start()]), np.int32(self.special[mark.group()]).tobytes()]
            at = mark.end()
        return b"".join([*parts, self._plain(text[at:])])


def arc_labels(definition: str) -> list[str | None]:
    """The text of each token id."""
    spec = json.loads(definition)
    labels = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [labels.get(i) for i in range(max(labels) + 1)]


class _Shared:
    """A tokenizer that each worker builds once from its broadcast definition."""

    built: dict[int, Tokenizer] = {}

    def __init__(self, spark: SparkSession, definition: str):
        self.definition = spark.sparkContext.broadcast(definition)
        self.key = hash(definition)

    def get(self) -> Tokenizer:
        if self.key not in _Shared.built:
            _Shared.built[self.key] = Tokenizer(self.definition.value)
        return _Shared.built[self.key]


class BytePairCodec:
    """Columns that encode texts to token ids and decode ids to texts.

    ``round_trip`` does both in one pass over a table.

    ``path`` names the file of a word-level tokenizer on the machine of the
    driver; others raise a ``ValueError``.  NULL texts
    and NULL ids stay NULL; an empty text has no tokens.  The names of special
    tokens inside a text count as those tokens.  Letters that Unicode has added
    since version 16 may be split otherwise than by other encoders.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        Tokenizer.check(json.loads(definition))
        shared = _Shared(spark, definition)
        # Decoding alone needs no automaton.
        all_labels = spark.sparkContext.broadcast(pa.array(arc_labels(definition), pa.string()))

        def encoded(texts: pa.Array) -> pa.Array:
            tokenizer = shared.get()
            coded = [tokenizer.encode(t or "") for t in texts.to_pylist()]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in coded)]).astype(np.int32)
            return pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)), mask=pc.is_null(texts))

        def decoded(tokens: pa.Array) -> pa.Array:
            # Label by label in steps, as labels take more room than ids.
            parts = [pa.array([], pa.string())]
            for start in range(0, len(tokens), 64):
                part = tokens.slice(start, 64)
                sizes = np.asarray(pc.fill_null(pc.list_value_length(part), 0))
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                labels = all_labels.value.take(part.flatten())
                joined = pc.binary_join(pa.ListArray.from_arrays(offsets, labels), " ")
                parts.append(pc.if_else(pc.is_valid(part), joined, pa.scalar(None, pa.string())))
            return pa.concat_arrays(parts)

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(encoded, slices(texts))])

        @F.arrow_udf(T.StringType())
        def decode(tokens: pa.Array) -> pa.Array:
            return decoded(tokens)

        self.encode, self.decode, self._encoded, self._decoded = encode, decode, encoded, decoded

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the token ``ids`` of every text, and the text they are ``decoded`` to, in one pass.

        They replace columns of the same names.  Rows go back to Spark in
        small batches, so a worker never holds the tokens of a large one.
        """
        added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
        given = [f for f in docs.schema if f.name not in ("ids", "decoded")]
        names = [f.name for f in [*given, *added]]
        encoded, decoded = self._encoded, self._decoded

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in slices(batch.column(text_col)):
                    ids = encoded(texts)
                    own = [batch.column(f.name).slice(at, len(texts)) for f in given]
                    yield pa.RecordBatch.from_arrays([*own, ids, decoded(ids)], names)
                    at += len(texts)

        return docs.mapInArrow(code, T.StructType([*given, *added]))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digests of every document's tokens, and of the text they decode to.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(docs, tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the decoded text; NULL counts as empty."""
    codec = BytePairCodec(docs.sparkSession, tokenizer)
    coded = codec.round_trip(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

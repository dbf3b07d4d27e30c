"""Counting the tokens of whole texts for a byte-level BPE tokenizer.

Texts are cut into pre-tokens, and the different pre-tokens of a batch lie one
behind another in flat numpy arrays. Each round finds the lowest merge rank of
every pre-token and applies that pair in all of them at once, until no pair can
be merged; the symbols that are left are the tokens. Counts of pre-tokens met
before are kept in a bounded memory of each worker.

A special token's string inside a text counts as that one token, as the
tokenizer's own library has it by default. Null and empty texts have no tokens.
Any other column, and any number of repeated rows, passes through unchanged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: The pre-token pattern of byte-level BPE; white space as Unicode defines it.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pre-tokens a worker remembers before it starts anew.
REMEMBERED = 500_000
_NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others follow from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class MergeTable:
    """The merges of a tokenizer file as sorted arrays: pair of symbols to rank and result."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in byte_symbols().items():
            self.of_byte[byte] = vocabulary[character]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.results = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)


def count_symbols(words: list[bytes], table: MergeTable) -> np.ndarray:
    """How many symbols each of the (non-empty) ``words`` has once no merge applies."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = lengths.copy()
    symbols = table.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    ranks = np.full(len(symbols), _NO_RANK, np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    ranks[inner] = table.rank(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.minimum.reduceat(ranks, starts)
        sizes = np.diff(starts, append=len(symbols))
        active = lowest != _NO_RANK
        if not active.all():  # what cannot merge further is counted and leaves
            counts[owner[starts[~active]]] = sizes[~active]
            keep = np.repeat(active, sizes)
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            lowest, sizes = lowest[active], sizes[active]
            if not len(symbols):
                break
        chosen = np.flatnonzero(ranks == np.repeat(lowest, sizes))
        # In a run of overlapping pairs (aaaa), every second one merges, from the left.
        runs = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
        place = np.arange(len(chosen)) - np.repeat(runs, np.diff(runs, append=len(chosen)))
        chosen = chosen[place % 2 == 0]
        symbols[chosen] = table.results[ranks[chosen]]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        merged = chosen - np.arange(len(chosen))
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        changed = np.union1d(merged, merged[merged > 0] - 1)
        follows = np.append(owner[1:] == owner[:-1], False)[changed]
        ranks[changed] = _NO_RANK
        changed = changed[follows]
        ranks[changed] = table.rank(symbols[changed], symbols[changed + 1])
    return counts


class TokenCounter:
    """Counts tokens text by text, remembering pre-tokens across batches."""

    def __init__(self, definition: str):
        self.table = MergeTable(definition)
        self.known: dict[str, int] = {}
        special = "|".join(map(regex.escape, sorted(self.table.special, key=len, reverse=True)))
        self.special = regex.compile(special) if special else None

    def _pieces(self, text: str) -> tuple[list[str], int]:
        parts = self.special.split(text) if self.special else [text]
        if len(parts) == 1:
            return PRE_TOKEN.findall(text), 0
        return [t for part in parts for t in PRE_TOKEN.findall(part)], len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self._pieces(t) for t in texts]
        new = list({t for found, _ in pieces for t in found if t not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list({t for found, _ in pieces for t in found})
        if new:
            counts = count_symbols([t.encode() for t in new], self.table)
            self.known.update(zip(new, counts.tolist(), strict=True))
        return [sum(map(self.known.__getitem__, found)) + extra for found, extra in pieces]


_counters: dict[int, TokenCounter] = {}


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, text_col: str = "text", column: str = "n_tokens"
) -> DataFrame:
    """``documents`` with the token count of ``text_col`` as the last column ``column``.

    ``tokenizer_file`` is read here and sent to the workers (a few megabytes). A
    column already called ``column`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    key = hash(definition.value)
    documents = documents.drop(column)
    at = documents.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(definition.value)
        for batch in batches:
            texts = batch.column(at)
            counts: list[int] = []
            for k in range(0, len(texts), 200):
                counts += _counters[key].count([t.as_py() or "" for t in texts[k:k + 200]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, column]
            )

    schema = documents.limit(0).withColumn(column, F.lit(0).cast("long")).schema
    return documents.mapInArrow(count, schema)


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Per document its bytes, its tokens, and whether it is over the limit of 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(documents, os.path.join(folder, TOKENIZER))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )

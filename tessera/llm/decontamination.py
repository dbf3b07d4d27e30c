"""Finding benchmark questions and answers inside documents.

Both sides are normalised alike: A-Z in lower case, everything that is neither
a letter, a digit nor beyond ASCII counted as a gap between words. Every run of
``window`` consecutive words of a benchmark item (a shorter item: the whole
item) becomes a pattern of one Aho-Corasick automaton, which reads each document
once. Matches are mapped back to byte offsets of the original text.

A benchmark of up to ``BLOCK_WORDS`` words is one automaton, which each worker process
builds once and keeps for all its tasks. A longer benchmark would outgrow a worker's
memory. It is cut into blocks of that many words with an automaton each; a worker
holds one at a time and scans each batch of documents once per block, with the same
results.

Nulls and odd rows: a null or wordless text has no words and no hits; an item
without words has no pattern; the words of an item without an id still count as
hit, but the item cannot be listed. An id that occurs in several items or rows
is listed once. Repeated documents each get their own row.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

WINDOW = 10
BLOCK_WORDS = 20_000

_KEPT = re.compile(rb"[0-9a-z\x80-\xff]")
_NORMAL = bytes(
    c if _KEPT.match(bytes([c])) else 32 for c in (bytes([i]).lower()[0] for i in range(256))
)

MATCHES_DDL = (
    "item_ids: array<string>, spans: array<struct<start: bigint, end: bigint>>, "
    "n_words: bigint, n_hit: bigint"
)
MATCH_TYPE = pa.struct([
    ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
])


def normalise(text: bytes) -> str:
    """The words of ``text``, each between single spaces; one character per byte."""
    words = text.translate(_NORMAL).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def item_windows(text: bytes, window: int) -> set[str]:
    words = normalise(text).split(" ")[1:-1]
    last = max(1, len(words) - window + 1) if words else 0
    return {f" {' '.join(words[i:i + window])} " for i in range(last)}


def build_automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton:
    """Patterns of all ``items``; each leads to its word count and the ids of its items."""
    owners: dict[str, set] = {}
    for item_id, text in items:
        for pattern in item_windows(text, window):
            owners.setdefault(pattern, set()).add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, ids))
    if owners:
        automaton.make_automaton()
    return automaton


#: The automaton this worker process used last, by the name of its block.
_kept: dict[str, ahocorasick.Automaton] = {}


def _kept_automaton(name: str, block: Broadcast, window: int) -> ahocorasick.Automaton:
    """The automaton of ``block``, built only if the process doesn't hold it yet."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = build_automaton(block.value, window)
    return _kept[name]


def _word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def _merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word runs joined into one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _hits(automaton: ahocorasick.Automaton, normal: str) -> tuple[list[tuple[int, int]], set]:
    found = list(automaton.iter(normal)) if len(automaton) and normal else []
    if not found:
        return [], set()
    gaps = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
    ids: set = set()
    runs = set()
    for end, (words, owners) in found:
        last = int(np.searchsorted(gaps, end))
        runs.add((last - words, last))
        ids |= owners
    return _merge(list(runs)), ids


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items, in blocks of at most ``BLOCK_WORDS`` words (or one longer item)."""
    block, words = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string"), F.col(text_col).cast("binary")
    )
    for item_id, text in rows.toLocalIterator():
        text = bytes(text)
        n = len(text.translate(_NORMAL).split())
        if block and words + n > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append((item_id, text))
        words += n
    yield block


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every column of ``documents`` and a struct ``matches`` after them.

    ``matches`` holds the ids of the items with an occurring window (sorted as
    strings), the hit passages as byte ranges of the original text, the number
    of words and the number of hit words. A column already called ``matches``
    is replaced.
    """
    spark = documents.sparkSession
    blocks = [
        spark.sparkContext.broadcast(block)
        for block in _blocks(benchmark, item_id_col, item_text_col)
    ]
    name = uuid.uuid4().hex
    documents = documents.drop("matches")
    at = documents.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            runs: list[list] = [[] for _ in range(len(texts))]
            ids: list[set] = [set() for _ in range(len(texts))]
            words = [0] * len(texts)
            for k, block in enumerate(blocks):
                automaton = _kept_automaton(f"{name}-{k}", block, window)
                for i, text in enumerate(texts):
                    normal = normalise(text.as_py() or b"")
                    words[i] = max(0, normal.count(" ") - 1)
                    new, owners = _hits(automaton, normal)
                    runs[i] += new
                    ids[i] |= owners
            out = []
            for i, found in enumerate(runs):
                merged = _merge(found)
                spans = []
                if merged:
                    starts, ends = _word_offsets(texts[i].as_py())
                    spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in merged]
                out.append({
                    "item_ids": sorted(x for x in ids[i] if x is not None),
                    "spans": spans,
                    "n_words": words[i],
                    "n_hit": sum(b - a for a, b in merged),
                })
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out, MATCH_TYPE)], [*batch.schema.names, "matches"]
            )

    schema = documents.limit(0).withColumn("matches", F.lit(None).cast(f"struct<{MATCHES_DDL}>"))
    return documents.mapInArrow(scan, schema.schema)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs, with their own columns."""
    return benchmark_matches(documents, benchmark).where("matches.n_hit = 0").select(
        *(F.col(f"`{c}`") for c in documents.columns)
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, hit words, and which benchmark items occur in it."""
    found = benchmark_matches(
        read_table(spark, source_dir, "documents").select("doc_id", "text"),
        read_table(spark, source_dir, "benchmark"),
    )
    return found.select(
        "doc_id",
        "matches.n_words",
        "matches.n_hit",
        F.size("matches.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "matches.item_ids"), 256).alias("items_sha256"),
        (F.col("matches.n_hit") > 0).alias("contaminated"),
        "matches.spans",
    )

"""Removing passages that repeat across documents, sentence by sentence.

Every run of ``SPAN`` consecutive sentences is hashed, and so is every sentence of
``LONG`` words by itself; the runs of all documents are grouped by hash. A run of fewer
than ``LEAST_WORDS`` words takes in the sentences behind it until it has so many, so
common short phrases stay, while long passages of short sentences are found. The first occurrence of a repeated run stays (the
smallest document id, then the earliest place); sentences covered by any other
occurrence are removed. Case and white space don't count when runs are compared.

Hot passages don't gather anywhere: runs are counted before they are shuffled,
and only repeated hashes, one row each, are joined back to their places.

Nulls and odd rows: a null text stays null and has no sentences. Rows that agree
in id and text are one document, so a plain repeated row loses nothing. A text too short
for such a run is one run, so its copies become empty. Blank lines are
passed over. What repeats inside sentences that differ elsewhere stays with them;
``substring_dedup`` removes such strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.tables import read_table
from tessera.session import materialize

#: Consecutive sentences that are compared as one.
SPAN = 2
#: Words of a run, at least.
LEAST_WORDS = 20
#: A sentence of so many words is compared by itself as well.
LONG = 50
_END = re.compile(r"(?<=[.!?])\s+|\n+")


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; its end takes in the white space behind it."""
    cuts = [0, *(m.end() for m in _END.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def repeatable_runs(text: str, span: int = SPAN, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(hash, first sentence, number of sentences)`` of each run that is compared."""
    words = [text[a:b].lower().split() for a, b in sentences(text)]
    filled = [i for i, w in enumerate(words) if w]
    runs, end, size = [], 0, 0
    for start, first in enumerate(filled):
        while end < len(filled) and (end < start + span or size < least_words):
            size += len(words[filled[end]])
            end += 1
        if end < start + span or size < least_words:
            break
        runs.append(filled[start:end])
        size -= len(words[first])
    if not runs and filled:
        runs = [filled]
    runs += [[i] for i in filled if len(words[i]) >= LONG and [i] not in runs[:1]]
    found = []
    for run in runs:
        h = xxh64_intdigest("\n".join(" ".join(words[i]) for i in run).encode("utf-8", "replace"))
        found.append((h - (1 << 64) if h >> 63 else h, run[0], run[-1] - run[0] + 1))
    return found


def without_sentences(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without ``runs``, each a first sentence and a number of them; how many went."""
    gone = {i for at, size in runs for i in range(at, at + size)}
    kept = (text[a:b] for i, (a, b) in enumerate(sentences(text)) if i not in gone)
    return "".join(kept), len(gone)


def without_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN
) -> DataFrame:
    """``(id_col, text_col, n_sentences, n_removed)`` with repeated passages taken out."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "row", F.xxhash64("id", "text")
    )

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            found = [repeatable_runs(t or "", span) for t in batch.column(1).to_pylist()]
            owners = pa.array([i for i, runs in enumerate(found) for _ in runs], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([h for runs in found for h, _, _ in runs], pa.int64()),
                    batch.column(0).take(owners),
                    batch.column(2).take(owners),
                    pa.array([at for runs in found for _, at, _ in runs], pa.int32()),
                    pa.array([size for runs in found for _, _, size in runs], pa.int32()),
                ],
                ["run", "id", "row", "at", "size"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    runs = materialize(
        rows.mapInArrow(runs_of, f"run bigint, id {kind}, row bigint, at int, size int"), "sentence-runs"
    )
    place = F.struct("id", "row", "at")
    found = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Written out, so that Spark can split a run that very many documents share.
    repeated = materialize(found.where("first != last").select("run", "first"), "sentence-runs")
    later = runs.join(repeated, "run").where(place != F.col("first"))
    removed = later.groupBy("row").agg(F.collect_set(F.struct("at", "size")).alias("runs"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            texts, totals, gone = [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                kept, n = without_sentences(text, [(r["at"], r["size"]) for r in runs]) if runs else (text, 0)
                texts.append(kept)
                totals.append(len(sentences(text or "")))
                gone.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(
                    pa.array(v, t) for v, t in
                    ((texts, pa.string()), (totals, pa.int64()), (gone, pa.int64()))
                )],
                [id_col, text_col, "n_sentences", "n_removed"],
            )

    return rows.join(removed, "row", "left").select("id", "text", "runs").mapInArrow(
        rebuild, f"`{id_col}` {kind}, `{text_col}` string, n_sentences bigint, n_removed bigint"
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return without_repeated_passages(read_table(spark, source_dir, "documents"))

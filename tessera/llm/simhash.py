"""Near-duplicate documents by SimHash, linked through balls around fingerprints.

A fingerprint has 64 bits; a bit is set where more than half of the XXH64 hashes
(seed 42) of the text's word shingles have it set. Two fingerprints are linked
when they differ in at most ``max_distance`` bits.

Links are found by meeting in the middle: every different fingerprint emits all
variants within half that distance, so two linked fingerprints share a variant.
All fingerprints around one variant lie within the full distance of each other,
so each needs only its link to the smallest of them: links grow with the number
of fingerprints, never with the pairs in a group. A ball has at most
1 + 64 fingerprints for a distance of 2, which bounds every group, and exact
copies are one fingerprint. Links are verified by their distance, and connected
to components as tables in the shared folder.

Nulls and odd rows: a null text, or one without words, has the fingerprint zero
and is linked like any other. A repeated id takes one row per input row. Rows
without an id get their own fingerprint, and the smallest id they reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.tables import read_table
from tessera.operators.graph import component_roots
from tessera.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, repeats included; of a shorter text, all of it."""
    parts = text.lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    if len(parts) <= words:
        return [xxh64_intdigest(joined, SEED)]
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(parts) - words] + 1).tolist()]
    ends = [*gaps[words - 1:].tolist(), len(joined)]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)]


def fingerprint(hashes: list[int]) -> int:
    """The majority of the hashes in each bit; ties and no hashes give 0."""
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = np.array(hashes[k:k + 65_536], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``(id_col, fingerprint)``: one row per document, the 64 bits as a long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [fingerprint(shingle_hashes(t.as_py() or b"", words)) for t in batch.column(1)],
                np.uint64,
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], [id_col, "fingerprint"]
            )

    rows = documents.select(id_col, F.col(text_col).cast("binary").alias("text"))
    kind = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(compute, f"`{id_col}` {kind}, fingerprint bigint")


def ball_masks(radius: int) -> list[int]:
    """All 64-bit patterns with at most ``radius`` bits set, as signed longs."""
    masks = [
        sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: the smallest id each document reaches by links.

    ``max_distance`` must be even, so that balls of half that radius meet.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    marked = materialize(fingerprints(documents, id_col, text_col, words), "simhash")
    nodes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("node")).where("node IS NOT NULL")
    masks = F.array(*(F.lit(m).cast("long") for m in ball_masks(max_distance // 2)))
    variants = nodes.withColumn("mask", F.explode(masks)).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "node", "fingerprint"
    )
    first = F.min(F.struct("node", "fingerprint")).over(Window.partitionBy("variant"))
    met = variants.withColumn("other", first)
    links = met.where(
        (F.col("node") != F.col("other.node"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other.fingerprint"))) <= max_distance)
    ).select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b"))
    roots = component_roots(links.distinct())
    # Written out, so that Spark can split a fingerprint that very many documents share.
    classes = materialize(
        nodes.join(roots, "node", "left").select(
            "fingerprint", F.coalesce("root", "node").alias("component_id")
        ),
        "simhash",
    )
    return marked.join(classes, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Documents without an id stay, as nothing tells them apart from others.
    """
    found = near_duplicates(documents)
    spare = found.where("doc_id != component_id").select("doc_id")
    return documents.join(spare, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest id of its group."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

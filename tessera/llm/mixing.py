"""Interleaving sources so that every stretch of the data has the target weights.

Each source's documents, in a random but fixed order, form blocks of equal text
length. Block k of a source with weight w may be placed from slot k/w on (its
release) and must be placed by slot (k+1)/w (its deadline). Serving the earliest
deadline among the released blocks meets all of them, so at any slot a source is
less than one block away from its target share.

The weights are kept exactly however long the data is, as every block has a release
and deadline of its own. Blocks grow with the data, so that there are at most about
``MOST_BLOCKS`` and one small entry for each fits the driver; documents find their
block's slot by a join. A source that ends early leaves its slots to blocks already
released, or empty, and the others keep their proportions. Every document is kept.

Documents stay whole. One that runs past the end of its block takes up the room of
the blocks behind it, whose slots stay as short or empty as that leaves them. So by
text length a source is less than one block behind its share, and ahead of it by less
than one block and one text.

Nulls and odd rows: documents without a source form a source of their own; null
and empty texts take no room in a block. Documents without an id take their place in
the random order from their text and source. Repeated rows are kept, side by side.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.session import materialize

#: Least characters of one block.
BLOCK_CHARS = 100_000
#: Full blocks of all sources together, at most; scheduling them takes a few seconds.
MOST_BLOCKS = 1_000_000
#: Weights follow the sources' text lengths to this power: below 1, small sources gain.
TEMPERATURE = 0.5
#: Documents in one bucket of the random order, about.
BUCKET_ROWS = 10_000


def schedule(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(source, block, slot)`` by slot: the earliest deadline among the released blocks.

    Sources are numbered as in ``weights``; source ``s`` has ``blocks[s]`` blocks.
    """
    if not all(w > 0 for w in weights):
        raise ValueError("weights must be positive")
    # Whole numbers, so that no rounding error grows with the number of blocks.
    total = sum(weights)
    parts = [max(1, round(w / total * 2**60)) for w in weights]
    whole = sum(parts)
    coming = [(0, s, 0) for s, n in enumerate(blocks) if n]  # release, source, block
    released: list[tuple[int, int, int]] = []  # deadline, source, block
    slot = 0
    while coming or released:
        if not released:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            _, source, block = heapq.heappop(coming)
            heapq.heappush(released, (-(-(block + 1) * whole // parts[source]), source, block))
        _, source, block = heapq.heappop(released)
        yield source, block, slot
        slot += 1
        if block + 1 < blocks[source]:
            heapq.heappush(coming, ((block + 1) * whole // parts[source], source, block + 1))


def _draw(id_col: str, source_col: str, text_col: str) -> Column:
    """A document's place in the random order: from its id, or without one from what it holds."""
    held = F.when(F.col(id_col).isNull(), F.xxhash64(text_col, source_col))
    return F.xxhash64(id_col, held, F.lit("mix"))


def mixed_order(
    documents: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
    source_col: str = "source", text_col: str = "text", block_chars: int = BLOCK_CHARS,
    most_blocks: int = MOST_BLOCKS,
) -> DataFrame:
    """``(id_col, mix_source, block, slot, place, draw)``: slot by slot, and by place within one.

    By default every source has a weight of its own, from its size. ``weights`` maps
    sources to other target weights; sources it doesn't name are then mixed as one
    source "", whose weight it may hold too (else the least one).
    """
    spark = documents.sparkSession
    name = F.concat(F.lit("s:"), F.coalesce(F.col(source_col).cast("string"), F.lit("null")))
    length = F.coalesce(F.length(text_col), F.lit(0)).cast("long")
    rows = materialize(
        documents.select(
            F.col(id_col).alias("id"), name.alias("source"), length.alias("size"),
            _draw(id_col, source_col, text_col).alias("draw"),
        ),
        "mix",
    )
    mixed_as = F.col("source")
    if weights is not None:
        weights = {f"s:{s}" if s else "": w for s, w in weights.items()}
        mixed_as = F.when(mixed_as.isin([s for s in weights if s]), mixed_as).otherwise("")
    rows = rows.withColumn("mix_source", mixed_as)
    lengths = {r[0]: r[1] for r in rows.groupBy("mix_source").agg(F.sum("size")).collect()}
    if weights is None:
        weights = {s: max(1, n) ** TEMPERATURE for s, n in lengths.items()}
    names, least = sorted(lengths), min(weights.values(), default=1.0)
    block_chars = max(block_chars, -(-sum(lengths.values()) // most_blocks))
    # An empty text behind a source's last full block begins one more.
    turns = np.fromiter(
        schedule([weights.get(s, least) for s in names], [lengths[s] // block_chars + 1 for s in names]),
        [("source", "i4"), ("block", "i8"), ("slot", "i8")],
    )
    table = spark.createDataFrame(pa.table({
        "mix_source": pa.array(names, pa.string()).take(pa.array(turns["source"])),
        "block": turns["block"], "slot": turns["slot"],
    }))

    # Running text length per source: within buckets of the random order, then over the buckets.
    buckets = 1 + rows.count() // BUCKET_ROWS
    mixed = rows.withColumn("bucket", F.floor((F.col("draw") / 2.0**64 + 0.5) * buckets))
    earlier = Window.partitionBy("mix_source").orderBy("bucket")
    offsets = mixed.groupBy("mix_source", "bucket").agg(F.sum("size").alias("chars")).select(
        "mix_source", "bucket", (F.sum("chars").over(earlier) - F.col("chars")).alias("before")
    )
    within = Window.partitionBy("mix_source", "bucket").orderBy("draw", "id", "size")
    start = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = mixed.withColumn("start", start).join(offsets, ["mix_source", "bucket"]).select(
        "id", "draw", "mix_source", (F.col("before") + F.col("start")).alias("start"),
    ).select("*", F.floor(F.col("start") / block_chars).alias("block"))
    return placed.join(table, ["mix_source", "block"]).select(
        F.col("id").alias(id_col), F.regexp_replace("mix_source", "^s:", "").alias("mix_source"),
        "block", "slot", (F.col("start") % block_chars).alias("place"), "draw",
    )


def in_mixed_order(documents: DataFrame) -> DataFrame:
    """``documents`` sorted so that its rows, read in order, follow the target weights."""
    first = mixed_order(documents).groupBy("draw").agg(F.min(F.struct("slot", "place")).alias("at"))
    rows = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        _draw("doc_id", "source", "text").alias("draw"),
    )
    return rows.join(first, "draw").orderBy("at", "row.doc_id").select("row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the source it is mixed as, and its slot and place in the mixed order."""
    return mixed_order(read_table(spark, source_dir, "documents"))

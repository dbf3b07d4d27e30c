"""Removing every byte that belongs to a long string which occurs more than once.

Texts are UTF-8 bytes; a string counts as repeated if its first ``LENGTH`` bytes
also start anywhere else, in another document or the same. The question is asked
for every start position, as a suffix array would answer it by prefix doubling:
positions with equal prefixes form groups, the groups are divided again at a
greater length, and a position leaves once it is alone or the length is reached.

Ranking each position by itself would shuffle the corpus many times over, so
neighbouring positions are ranked together:

* Every ``LENGTH``-byte window has an anchor, the smallest hash of 16 bytes in
  it. Equal windows have equal anchors at equal distance, so positions are cut
  into blocks at fixed distances from their anchor (about 70 bytes each).
* First rank: the part that all windows of a block share. A block alone with it
  has no repeated window and leaves; most of the corpus does.
* Second rank: the part that any window of the block touches. Blocks that agree
  in it are repeated as a whole.
* Last rank, for one block of each kind that is left: the windows themselves.

Groups are counted before they are shuffled. If more than ``GROUP_BLOCKS``
different blocks share their first rank, their windows are compared one by one
over all machines instead of within one task; the result is the same.

Nulls and odd rows: a null text is empty; texts shorter than ``LENGTH`` lose
nothing. Repeated rows are documents like any other, so each repeats the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.tables import read_table
from tessera.session import materialize

LENGTH = 400
#: Start positions in one block at most.
BLOCK = 128
#: Different blocks of one group that are compared within a task.
GROUP_BLOCKS = 20_000
_GRAM = 16


def _signed(hashes: list[int]) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first, last)``: runs of window starts that share their anchor's position."""
    x = np.frombuffer(text, np.uint8).astype(np.uint64)
    for shift in (1, 2, 4):  # eight bytes as one number
        x = x[:-shift] | (x[shift:] << np.uint64(8 * shift))
    grams = (x[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (x[8:] >> np.uint64(7))
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The position in the lower half makes the smallest value say where it is, the first of equals.
    grams = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = length - _GRAM + 1
    padded = np.full(-(-len(grams) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(grams)] = grams
    tiles = padded.reshape(-1, width)
    before = np.minimum.accumulate(tiles, axis=1).ravel()
    after = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(text) - length + 1
    lowest = np.minimum(after[:n], before[width - 1: width - 1 + n]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.diff(lowest.astype(np.int64), prepend=-1))
    return lowest[first].astype(np.int64), first, np.append(first[1:], n) - 1


def block_ranks(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """``(core, hull, last, back)`` of each block: its two ranks and its last window start.

    The core is what all its windows share, the hull all that they touch; where
    the text's ends cut the hull, the cut is part of the rank.

    A short string again and again gives a block at each of its repeats. Equal
    blocks in a row that touch are given as the last of them, with the distance
    ``back`` to the first; for a single block it is 0.
    """
    held = None
    for core, hull, end in _single_blocks(text, length):
        if held and held[:2] == (core, hull) and 0 < end - held[2] <= BLOCK:
            held = core, hull, end, held[3] + end - held[2]
            continue
        if held:
            yield held
        held = core, hull, end, 0
    if held:
        yield held


def _single_blocks(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    if len(text) < length:
        return
    for anchor, first, last in zip(*(a.tolist() for a in anchors(text, length)), strict=True):
        for step in range((anchor - last) // BLOCK, (anchor - first) // BLOCK + 1):
            end = anchor - step * BLOCK
            start = end - BLOCK + 1
            cut = max(0, -start) * BLOCK * 4 + max(0, end + length - len(text))
            core = xxh3_64_intdigest(text[end:start + length], step)
            yield core, xxh3_64_intdigest(text[max(0, start):end + length], cut), end


def _window_ranks(starts: list[int], texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``(hash, block, position)`` of every window in pieces of text that begin at ``starts``."""
    hashes = [
        xxh3_64_intdigest(text[i:i + length])
        for text in texts for i in range(len(text) - length + 1)
    ]
    sizes = np.array([len(t) - length + 1 for t in texts], np.int64)
    block = np.repeat(np.arange(len(texts)), sizes)
    inner = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.array(hashes, np.uint64).view(np.int64), block, np.array(starts)[block] + inner


def _sliced(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, size):
            yield batch.slice(k, size)


def _repeated_in_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of blocks that arrive sorted by core, groups always complete."""

    def compare(group: pa.Table) -> pa.RecordBatch:
        hashes, block, position = _window_ranks(
            group["start"].to_pylist(), group["piece"].to_pylist(), length
        )
        row = group["row"].to_numpy()[block]
        order = np.lexsort((position, row, hashes))
        h, r, p = hashes[order], row[order], position[order]
        same_hash = h[1:] == h[:-1]
        moved = same_hash & ((r[1:] != r[:-1]) | (p[1:] != p[:-1]))
        # A hash is repeated if two of its places differ; overlapping blocks name a place twice.
        label = np.cumsum(np.concatenate(([0], ~same_hash)))[: len(h)]
        repeated = np.bincount(label[1:][moved], minlength=len(h) + 1)[label] > 0
        return _runs(r[repeated], p[repeated])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < 4000:
            continue
        table = pa.Table.from_batches(held)
        cores = table["core"].to_numpy()
        whole = int(np.searchsorted(cores, cores[-1]))
        if whole:
            yield compare(table.slice(0, whole))
        held, rows = table.slice(whole).to_batches(), table.num_rows - whole
    if held:
        yield compare(pa.Table.from_batches(held))


def _runs(row: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
    """Places as runs ``(row, first, last)`` of consecutive positions."""
    order = np.lexsort((position, row))
    row, position = row[order], position[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (position[1:] > position[:-1] + 1)
    at = np.flatnonzero(new)
    ends = np.append(at[1:], len(row))[: len(at)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(row[at]), pa.array(position[at]), pa.array(position[ends])], ["row", "first", "last"]
    )


def repeated_windows(
    texts: DataFrame, length: int = LENGTH, group_blocks: int = GROUP_BLOCKS
) -> DataFrame:
    """``(row, first, last)``: runs of repeated window starts, in ``texts`` of ``(row, text)``.

    Runs may overlap, and may reach over the text's ends.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            found = [
                (core, hull, i, end, back)
                for i, text in enumerate(batch.column(1))
                for core, hull, end, back in block_ranks(text.as_py(), length)
            ]
            core, hull, owner, end, back = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(core), _signed(hull),
                    batch.column(0).take(pa.array(owner, pa.int64())), pa.array(end, pa.int32()),
                    pa.array(back, pa.int32()),
                ],
                ["core", "hull", "row", "end", "back"],
            )

    blocks = materialize(
        texts.mapInArrow(rank, "core bigint, hull bigint, row bigint, end int, back int"), "block-ranks"
    )
    again = ((F.count("*") > 1) | (F.max("back") > 0)).alias("again")
    cores = blocks.groupBy("core").agg(again, (F.min("hull") != F.max("hull")).alias("mixed"))
    # Written out, so that Spark can split a core that very many documents share.
    cores = materialize(cores.where("again").select("core", "mixed"), "block-ranks")
    shared = materialize(blocks.join(cores, "core"), "block-ranks")
    kinds = materialize(
        shared.where("mixed").groupBy("core", "hull").agg(
            again, F.min(F.struct("row", "end")).alias("at")
        ),
        "block-kinds",
    )
    block_run = ("row", (F.col("end") - F.col("back") - BLOCK + 1).alias("first"), F.col("end").alias("last"))
    alike = shared.where("NOT mixed").select(*block_run).unionByName(
        shared.where("mixed").join(kinds.where("again").select("core", "hull"), ["core", "hull"])
        .select(*block_run)
    )

    # One block of each remaining kind, with its text, to compare windows.
    wanted = kinds.groupBy("at.row").agg(F.collect_list(F.struct("core", "at.end")).alias("blocks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, 100):
            rows = []
            for row in batch.to_pylist():
                for block in row["blocks"]:
                    start = max(0, block["end"] - BLOCK + 1)
                    piece = row["text"][start:block["end"] + length]
                    rows.append((block["core"], row["row"], start, piece))
            core, row, start, piece = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(core), pa.array(row), pa.array(start, pa.int64()), pa.array(piece)],
                ["core", "row", "start", "piece"],
            )

    schema = "core bigint, row bigint, start bigint, piece binary"
    pieces = materialize(
        texts.dropDuplicates(["row"]).join(wanted, "row").select("row", "text", "blocks").mapInArrow(cut, schema),
        "block-pieces",
    )
    large = kinds.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > group_blocks)
    run_schema = "row bigint, first bigint, last bigint"
    within = (
        pieces.join(large, "core", "left_anti").repartition("core").sortWithinPartitions("core")
        .mapInArrow(lambda batches: _repeated_in_groups(batches, length), run_schema)
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            hashes, block, position = _window_ranks(
                batch.column(2).to_pylist(), batch.column(3).to_pylist(), length
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), batch.column(1).take(pa.array(block)), pa.array(position)],
                ["hash", "row", "position"],
            )

    single = pieces.join(large, "core", "left_semi").select("core", "row", "start", "piece").mapInArrow(
        windows, "hash bigint, row bigint, position bigint"
    )
    place = F.struct("row", "position")
    twice = single.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    across = single.join(twice.select("hash"), "hash").select(
        "row", F.col("position").alias("first"), F.col("position").alias("last")
    )
    return alike.unionByName(within).unionByName(across)


def keep_rest(text: bytes, runs: list[dict], length: int = LENGTH) -> tuple[bytes, int]:
    """``text`` without the bytes of the windows in ``runs``, and how many stretches went."""
    starts = np.zeros(len(text) + 1, np.int64)
    for run in runs:
        first, last = max(0, run["first"]), min(run["last"], len(text) - length)
        if first <= last:
            starts[first] += 1
            starts[last + length] -= 1
    gone = np.cumsum(starts[:-1]) > 0
    stretches = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), stretches


def without_repeated_strings(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
    group_blocks: int = GROUP_BLOCKS,
) -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)``; ``kept`` is what remains, as bytes."""
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = documents.select(
        F.xxhash64(id_col, text_col).alias("row"), content.alias("text"), F.col(id_col).alias("id")
    )
    found = repeated_windows(rows.select("row", "text"), length, group_blocks)
    runs = found.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches, 200):
            out = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                kept, stretches = keep_rest(text, runs, length) if runs else (text, 0)
                out.append((len(text), len(text) - len(kept), stretches, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*out, strict=True))],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = documents.schema[id_col].dataType.simpleString()
    return rows.join(runs, "row", "left").select("id", "text", "runs").mapInArrow(
        remove, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, those removed, the stretches they form, and a digest of the rest."""
    return without_repeated_strings(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

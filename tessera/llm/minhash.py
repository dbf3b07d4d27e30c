"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from circulant MinHash. Shingles are numbered by one permutation of
``UNIVERSE`` places; a second permutation, shifted by k, gives coordinate k of a
signature: the least value among the set's places. As the shifts follow each other, all
coordinates of one shingle are a single stretch of the second permutation. Signatures
are cut into ``BANDS`` bands of ``ROWS`` coordinates, and documents that agree in a band
are candidates: at a similarity of 0.85 a pair is missed about once in four million.

Every link is confirmed on the full shingle sets, and large groups never form all their
pairs:

1. equal sets are one class, whatever the number of copies;
2. in each bucket the classes are compared with its most typical member alone, which
   joins most of a group into one component;
3. only classes that are left outside are compared with the other members of that group,
   in blocks of bounded size that are spread over all tasks. Inside a block the common
   shingles of all pairs are counted at once, and only links leave it.

Nulls and odd rows: a null text or one without words has an empty set and is linked with
nothing. Fewer words than a shingle's are one shingle. A repeated id takes one row per
input row. Rows without an id are linked as others are, and get the smallest id that
they reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tessera.llm.tables import read_table
from tessera.llm.words import byte_slices, mixed, split_words, word_hashes
from tessera.operators.graph import component_roots
from tessera.session import materialize

SHINGLE_WORDS = 3
#: Least similarity of linked documents, in hundredths.
PERCENT = 85
BANDS, ROWS = 32, 6
#: Places that shingles are numbered by; two of one text seldom share a place.
UNIVERSE = 1 << 20
SPACES = b" \t\n\v\f\r"
#: Shingles, and members, on each side of a block of comparisons.
BLOCK_SHINGLES, BLOCK_MEMBERS = 400_000, 1000


@lru_cache(1)
def permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and for each place all shifts of the second one."""
    rng = np.random.default_rng(20)
    first, second = (rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2))
    around = np.concatenate((second, second[:coordinates - 1]))
    return first, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The least value of each coordinate over the hashes of a set."""
    first, shifts = permutations(coordinates)
    places = first[(shingles % np.uint64(UNIVERSE)).astype(np.int64)]
    least = shifts[places[:4096]].min(axis=0)
    for k in range(4096, len(places), 4096):
        np.minimum(least, shifts[places[k:k + 4096]].min(axis=0), out=least)
    return least


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles."""
    found = split_words(texts, SPACES)
    hashes = word_hashes(found.distinct)[found.codes]
    ends = np.searchsorted(found.texts, np.arange(len(texts)), "right")
    sets = []
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        size = min(words, b - a)
        runs = np.full(max(0, b - a - size + 1) if size else 0, size, np.uint64)
        for k in range(size):
            runs = mixed(runs) + hashes[a + k:a + k + len(runs)]
        sets.append(np.unique(mixed(runs)))
    return sets


def _marks(texts: pa.Array, words: int) -> Iterator[tuple[int, bytes | None, np.ndarray | None]]:
    """Per text the size of its set, the set's digest and the hashes of its bands."""
    number = np.arange(BANDS, dtype=np.uint64)
    for shingles in shingle_sets(texts, words):
        if not len(shingles):
            yield 0, None, None
            continue
        bands = number
        for column in signature(shingles).reshape(BANDS, ROWS).T:
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + column)
        yield len(shingles), xxh3_128_digest(shingles.tobytes()), bands.view(np.int64)


def _marked(rows: DataFrame, words: int) -> DataFrame:
    """``(id, n_shingles, class, bands)`` of each row ``(id, text)``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in byte_slices(b, 1)):
            sizes, digests, bands = zip(*_marks(batch.column(1), words), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "class", "bands"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(mark, f"id {kind}, n_shingles bigint, class binary, bands array<bigint>")


def _sets(rows: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """``(class, shingles)``: the set of each of ``classes`` (class, id), from one text of it."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in byte_slices(b, 1)):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxh3_128_digest(s) for s in sets], pa.binary()), pa.array(sets, pa.binary())],
                ["class", "shingles"],
            )

    chosen = rows.join(classes.select(F.col("id").alias("_id")), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    found = chosen.mapInArrow(collect, "class binary, shingles binary")
    return found.join(classes.select("class"), "class", "left_semi").dropDuplicates(["class"])


def _close(common, left, right, percent: int):
    """Whether sets of these sizes with so many common shingles are similar enough."""
    return 100 * common >= percent * (left + right - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (class, pivot) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in byte_slices(b, 2)):
            left, right = ([np.frombuffer(s, np.uint64) for s in batch.column(k).to_pylist()] for k in (2, 3))
            kept = [
                _close(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)
                for x, y in zip(left, right, strict=True)
            ]
            yield batch.select(["class", "pivot"]).filter(pa.array(kept, pa.bool_()))

    other = sets.select(F.col("class").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    return pairs.join(sets, "class").join(other, "pivot").select(
        "class", "pivot", "shingles", "pivot_shingles"
    ).mapInArrow(compare, "class binary, pivot binary")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    counts = np.zeros((len(left), len(right)), np.float32)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        hashes, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(shared, hashes)
        known = at < len(shared)
        known[known] = shared[at[known]] == hashes[known]
        order = np.argsort(at[known], kind="stable")
        sides.append((at[known][order], rows[known][order]))
    for k in range(0, len(shared), 2048):
        parts = []
        for (at, rows), sets in zip(sides, (left, right), strict=True):
            a, b = np.searchsorted(at, (k, k + 2048))
            held = np.zeros((len(sets), min(2048, len(shared) - k)), np.float32)
            held[rows[a:b], at[a:b] - k] = 1
            parts.append(held)
        counts += parts[0] @ parts[1].T
    return counts.astype(np.int64)


def _linked_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of classes outside their pivot's component with the other members of its group.

    ``members`` has ``(pivot, class, component, n_shingles)``, the pivot itself included.
    """
    inside = F.max(F.when(F.col("class") == F.col("pivot"), F.col("component")))
    groups = members.groupBy("pivot").agg(inside.alias("main"), F.count("*").alias("n"))
    groups = materialize(groups.where("n > 2"), "minhash")
    outer = F.col("component") != F.col("main")

    def blocks(apart: bool):
        """The number of blocks that so many members and shingles need."""
        counted = outer if apart else F.lit(True)
        mass = F.sum(F.when(counted, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES
        return F.ceil(F.greatest(mass, F.count_if(counted) / BLOCK_MEMBERS)).cast("int")

    rows = members.join(groups, "pivot").withColumn("outer", outer)
    plan = materialize(
        rows.groupBy("pivot").agg(blocks(True).alias("n_outer"), blocks(False).alias("n_all")).where("n_outer > 0"),
        "minhash",
    )
    rows = rows.join(plan, "pivot").join(sets, "class")
    columns = ["pivot", "class", "component", "shingles"]
    # Each side is dealt to its own blocks, and repeated for every block of the other side.
    left = rows.where("outer").selectExpr(
        *columns, "int(pmod(xxhash64(class), n_outer)) AS i", "explode(sequence(0, n_all - 1)) AS j", "true AS outer"
    )
    right = rows.selectExpr(
        *columns, "explode(sequence(0, n_outer - 1)) AS i", "int(pmod(xxhash64(class), n_all)) AS j", "false AS outer"
    )

    def compare(block: pa.Table) -> pa.Table:
        outer = block["outer"].combine_chunks()
        sides = [block.filter(outer), block.filter(pc.invert(outer))]
        if not all(s.num_rows for s in sides):
            return pa.table({"class": pa.array([], pa.binary()), "pivot": pa.array([], pa.binary())})
        sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"].to_pylist()] for side in sides]
        sizes = [np.array([len(s) for s in side]) for side in sets]
        close = _close(common_counts(*sets), sizes[0][:, None], sizes[1], percent)
        known = pa.concat_arrays([c for s in sides for c in s["component"].chunks]).dictionary_encode().indices.to_numpy()
        close &= known[:len(sets[0]), None] != known[len(sets[0]):]
        a, b = np.nonzero(close)
        return pa.table({"class": sides[0]["class"].take(pa.array(a)), "pivot": sides[1]["class"].take(pa.array(b))})

    return left.unionByName(right).groupBy("pivot", "i", "j").applyInArrow(compare, "class binary, pivot binary")


def _edges(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("class", "pivot").alias("a"), F.least("class", "pivot").alias("b"))


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, percent: int = PERCENT,
) -> DataFrame:
    """``(id_col, n_shingles, component_id)``: the smallest id each document reaches by links.

    Two documents are linked if their sets of different shingles of ``words`` words have a
    Jaccard similarity of at least ``percent`` hundredths. ``BANDS`` and ``ROWS`` suit
    similarities of 0.8 and more.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    marked = materialize(_marked(rows, words), "minhash")
    # Smaller sets are similar enough to none but their equals.
    least = percent / (100 - percent)
    classes = materialize(
        marked.where(F.col("n_shingles") >= int(least)).groupBy("class").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        ),
        "minhash",
    )

    placed = classes.select("class", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    placed = materialize(placed.join(materialize(shared, "minhash"), "bucket"), "minhash")
    # A group's most typical member is the one that meets most others over all its bands.
    typical = placed.groupBy("class").agg(F.sum("n").alias("met"))
    pivots = placed.join(typical, "class").groupBy("bucket").agg(F.max(F.struct("met", "class")).alias("pivot"))
    members = materialize(
        placed.join(materialize(pivots, "minhash"), "bucket").select(F.col("pivot.class").alias("pivot"), "class").distinct(),
        "minhash",
    )
    sets = materialize(_sets(rows, classes.join(placed, "class", "left_semi"), words), "minhash")
    links = materialize(_edges(_linked(members.where("class != pivot"), sets, percent)), "minhash")

    roots = component_roots(links)
    known = classes.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "n_shingles", F.coalesce("root", "class").alias("component")
    )
    more = _edges(_linked_in_blocks(members.join(known, "class"), sets, percent))
    roots = component_roots(links.unionByName(more))
    joined = classes.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "id", F.coalesce("root", "class").alias("root")
    )
    smallest = joined.groupBy("root").agg(F.min("id").alias("component_id"))
    # Written out, so that Spark can split a class that very many documents share.
    found = materialize(joined.join(smallest, "root").select("class", "component_id"), "minhash")
    alone = marked.where(F.col("n_shingles") < int(least))
    equal = materialize(
        alone.where("n_shingles > 0").groupBy("class").agg(F.min("id").alias("component_id")), "minhash"
    )
    return marked.join(found.unionByName(equal), "class", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the size of its set, the smallest id of its group, and whether it is that one."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

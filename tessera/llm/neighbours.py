"""The nearest neighbours of query vectors by inner product, as a blocked matrix product.

Queries and candidates are packed into blocks, and each pair of blocks is one
tile. A tile multiplies the vectors' int8 codes; with the largest error that the
rounding can have caused, this gives bounds of every inner product. Pairs whose
upper bound reaches the k-th best lower bound of their query survive, are computed
again in double precision from the original vectors, and are merged by heaps. The
result is exact: no candidate is left out that could belong to it.

The work is that of comparing every query with every candidate; memory is that of
one tile. Hot vectors cost no more than others, as blocks are dealt by id.

Nulls and odd rows: vectors that are null, empty or zero, or that hold null or
non-finite components, take no part. Vectors are compared only with others of
their length. Equal scores go to the smaller id. A query meets every row but those
with its own id. Repeated candidates count once each, a repeated query id once in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.session import materialize

NEIGHBOURS = 20
#: One row in so many, by id, is a query of the registered search.
QUERY_EVERY = 20
BLOCK_ROWS = 4096
#: Pairs that are computed again at a time.
EXACT_PAIRS = 50_000


def int8_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes from -127 to 127 and a scale for each row: ``vectors`` is about codes x scale."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    return np.rint(vectors / scale).astype(np.int8), scale


def product_bounds(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products, from products of int8 codes."""
    (a, sa), (b, sb) = int8_codes(queries), int8_codes(candidates)
    # Products of codes are whole numbers, exact in single precision up to 2**24.
    kind = np.float32 if a.shape[1] * 127**2 < 2**24 else np.float64
    middle = (a.astype(kind) @ b.astype(kind).T) * sa * sb.T
    near = np.abs(a * sa).sum(axis=1, keepdims=True)
    error = sa / 2 * np.abs(candidates).sum(axis=1) + near * sb.T / 2
    error *= 1 + 1e-5  # rounding of the bounds themselves
    return middle - error, middle + error


def tile_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Each query with its k nearest of a tile as ``(-score, id)``, nearest first."""
    lower, upper = product_bounds(queries, candidates)
    own = query_ids[:, None] == ids[None, :]
    lower[own] = upper[own] = -np.inf
    if len(ids) > k:
        bar = -np.partition(-lower, k - 1, axis=1)[:, k - 1:k]
        survives = (upper >= bar) & ~own
    else:
        survives = ~own
    q, c = np.nonzero(survives)
    scores = np.empty(len(q))
    for i in range(0, len(q), EXACT_PAIRS):
        part = slice(i, i + EXACT_PAIRS)
        scores[part] = (queries[q[part]] * candidates[c[part]]).sum(axis=1)
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    starts = np.flatnonzero(np.diff(q, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(q)), strict=True):
        b = min(a + k, b)
        yield int(query_ids[q[a]]), list(zip((-scores[a:b]).tolist(), ids[c[a:b]].tolist(), strict=True))


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """``(size, name, name_ids, name_data)``: up to about ``rows`` vectors of one length per row."""
    parts = 1 + vectors.count() // rows

    def pack(group: pa.Table) -> pa.Table:
        flat = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({
            "size": group["size"][:1], name: group[name][:1],
            f"{name}_ids": [group["id"].to_numpy().astype("<i8").tobytes()],
            f"{name}_data": [flat.astype("<f8").tobytes()],
        })

    return materialize(
        vectors.withColumns({
            "size": F.size("vector"), name: F.pmod(F.hash("id"), F.lit(parts)),
        }).groupBy("size", name).applyInArrow(
            pack, f"size int, {name} int, {name}_ids binary, {name}_data binary"
        ),
        "vector-blocks",
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id",
    vector_col: str = "embedding", block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the k nearest ``vectors`` of each of ``queries``."""
    sound = f"""size(vector) > 0 AND id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"""
    vectors, queries = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(sound)
        for df in (vectors, queries)
    )
    candidate_blocks = _blocks(vectors, block_rows, "tile")
    query_blocks = _blocks(queries.groupBy("id").agg(F.min("vector").alias("vector")), block_rows, "part")
    # Every block of queries meets every block of candidates of its length.
    tiles = candidate_blocks.join(
        candidate_blocks.select("size", "tile").join(query_blocks, "size"), ["size", "tile"]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}

        def result() -> pa.RecordBatch:
            rows = [(q, i, -s) for q, found in best.items() for s, i in found]
            best.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                ["query_id", id_col, "score"],
            )

        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                ids, query_ids = (np.frombuffer(row[f"{n}_ids"], "<i8") for n in ("tile", "part"))
                data, query_data = (
                    np.frombuffer(row[f"{n}_data"], "<f8").reshape(-1, row["size"])
                    for n in ("tile", "part")
                )
                for at in range(0, len(query_ids), 512):
                    part = slice(at, at + 512)
                    for q, found in tile_neighbours(query_ids[part], query_data[part], ids, data, k):
                        best[q] = list(islice(merge(best.get(q, ()), found), k))
                if len(best) > 20_000:
                    yield result()
        yield result()

    found = tiles.mapInArrow(search, f"query_id bigint, `{id_col}` bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", id_col, "score")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))

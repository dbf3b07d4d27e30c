"""Phrases that occur together more often than their parts would suggest, per language.

Frequent phrases are mined by a sample and full passes (Toivonen's method):

1. phrases that are frequent in a sample are proposed;
2. a pass over all texts counts exactly the proposed phrases and their negative border:
   every phrase whose proper parts were all proposed. Each word is in that border;
3. if a phrase of the border turns out to be frequent, longer phrases may be so too. The
   proposal grows by these, and another pass counts only what its border gained. After a
   pass without such a failure all frequent phrases are known, whatever the sample held.

Tasks need to know what was proposed. They get a bit filter of fixed size
(``FILTER_BITS``) instead of the phrases. A bit set by chance has a phrase counted that
needn't be, and never changes a count. Each task counts its texts in whole arrays before
anything is shuffled.

A phrase's score compares it with its weakest cut in two. Phrases that mostly occur inside
one longer frequent phrase are left out.

Nulls and odd rows: a null or empty text has no words. Texts without a language form the
language ``und``. Repeated rows count each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.tables import read_table
from tessera.llm.words import byte_slices, mixed, split_words, word_hashes
from tessera.session import materialize

#: Words of the longest phrase.
LONGEST = 4
#: Occurrences that make a phrase frequent.
LEAST_COUNT = 30
#: A phrase is dropped if a longer one has so many hundredths of its occurrences.
COVERED_PERCENT = 80
#: Phrases reported for each language.
TOP = 2000
#: Share of the texts that proposes phrases.
SAMPLE = 0.1
#: A proposal needs so many times the count expected in the sample. A wrong one costs memory in
#: the first pass, by the longer phrases that are counted for it; a missing one is found later.
CAUTION = 1.5
FILTER_BITS = 1 << 26
#: Phrases that a task passes on at a time, and bytes of text that it counts together.
BATCH_ROWS, TASK_BYTES = 20_000, 1_500_000
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: A score is twice the share that a phrase has in its parts' occurrences, in millionths.
SCALE = 2_000_000


def _seed(language: str) -> int:
    return xxh64_intdigest(language.encode(), 1)


class PhraseFilter:
    """Two bits for each phrase, in 64-bit slots. Sent to other machines in compressed form."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(FILTER_BITS // 64, np.uint64) if bits is None else bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether both bits of each hash are set."""
        found = np.zeros(len(hashes), bool)
        left = np.arange(len(hashes))
        for shift in (0, 32):
            at = (hashes[left] >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
            left = left[(self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1]
        found[left] = True
        return found

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits.tobytes(), 1)

    def __setstate__(self, state: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(state), np.uint64)


def count_phrases(
    texts: pa.Array, languages: pa.Array, counted: PhraseFilter | None, proposed: PhraseFilter, longest: int
) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """``(size, text of each, phrases, counts, whether each was proposed)`` for each size.

    Phrases whose parts the filter ``counted`` holds were counted before and are left out;
    without that filter, single words and, as size 0, all words of a language count too.
    """
    words = split_words(texts, SPACES, BREAKS)
    codes, pieces = words.codes, words.pieces
    if not len(codes):
        return
    names = languages.dictionary_encode()
    seeds = np.array([_seed(s) for s in names.dictionary.to_pylist()], np.uint64)
    language = names.indices.to_numpy()[words.texts]
    if counted is None:
        _, first, n = np.unique(language, return_index=True, return_counts=True)
        yield 0, words.texts[first], pa.array([b""] * len(first), pa.binary()), n, np.ones(len(first), bool)
    own = word_hashes(words.distinct)[codes]
    runs = seeds[language]
    # Whether the phrase that starts at each word was proposed, and whether it was before.
    now = before = np.zeros(0, bool)
    for size in range(1, longest + 1):
        last = len(codes) - size + 1
        if last <= 0:
            return
        runs = mixed(runs[:last] + own[size - 1:])
        if size == 1:
            border = np.arange(last)
            old = np.full(last, counted is not None)
        else:
            border = np.flatnonzero(now[:-1] & now[1:] & (pieces[:last] == pieces[size - 1:]))
            old = before[border] & before[border + 1]
        chosen = border[~old]
        now, before = np.zeros(last, bool), np.zeros(last, bool)
        if size < longest:
            now[border] = proposed.holds(runs[border])
            if counted is not None:
                before[border[old]] = counted.holds(runs[border[old]])
        if not len(chosen):
            continue
        _, first, group, n = np.unique(runs[chosen], return_index=True, return_inverse=True, return_counts=True)
        first = chosen[first]
        for k in range(size):
            if (codes[chosen + k] != codes[first + k][group]).any():
                raise ValueError("two phrases have the same hash")
        parts = [words.distinct.take(pa.array(codes[first + k])) for k in range(size)]
        phrases = pc.binary_join_element_wise(*parts, b" ") if size > 1 else parts[0]
        yield size, words.texts[first], phrases, n, now[first]


def _counts(rows: DataFrame, filters: Broadcast, longest: int) -> DataFrame:
    """``(lang, size, phrase, f, proposed)`` over all rows, by ``count_phrases``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in byte_slices(b, 1, TASK_BYTES)):
            pa.default_memory_pool().release_unused()  # what earlier parts took
            languages = batch.column(0)
            for size, texts, phrases, n, known in count_phrases(batch.column(1), languages, *filters.value, longest):
                found = pa.RecordBatch.from_pydict({
                    "lang": languages.take(pa.array(texts)), "size": pa.array(np.full(len(n), size, np.int32)),
                    "phrase": phrases, "f": pa.array(n.astype(np.int64)), "proposed": pa.array(known),
                })
                # In small batches, which is all that Spark then has to hold of them.
                for k in range(0, len(n), BATCH_ROWS):
                    yield found.slice(k, BATCH_ROWS)

    parts = rows.mapInArrow(count, "lang string, size int, phrase binary, f bigint, proposed boolean")
    return parts.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("f").alias("f"), F.first("proposed").alias("proposed")
    )


def _with_phrases(known: PhraseFilter, phrases: DataFrame) -> PhraseFilter:
    """The filter ``known`` with the bits of more ``phrases``; at most the whole filter is collected."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [p.split(b" ") for p in batch.column(1).to_pylist()]
            sizes = np.array([len(p) for p in parts], np.int64)
            own = word_hashes(pa.array([w for p in parts for w in p], pa.binary()))
            h = np.array([_seed(language) for language in batch.column(0).to_pylist()], np.uint64)
            for k in range(max(sizes, default=0)):
                longer = np.flatnonzero(sizes > k)
                h[longer] = mixed(h[longer] + own[(np.cumsum(sizes) - sizes)[longer] + k])
            at = np.concatenate([h, h >> np.uint64(32)]) & np.uint64(FILTER_BITS - 1)
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array((at >> np.uint64(6)).astype(np.int32)),
                "bits": pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64)),
            })

    found = phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(places, "slot int, bits bigint")
    slots = found.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    more = known.bits.copy()
    more[slots["slot"].to_numpy()] |= slots["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(more)


def _frequent(rows: DataFrame, proposed: PhraseFilter, least: float, longest: int) -> tuple[DataFrame, PhraseFilter]:
    """All phrases with at least ``least`` occurrences, and a filter that holds them."""
    counted, found = None, None
    while True:
        filters = rows.sparkSession.sparkContext.broadcast((counted, proposed))
        counts = _counts(rows, filters, longest)
        frequent = materialize(counts.where((F.col("f") >= least) | (F.col("size") == 0)), "phrases")
        filters.destroy()  # the counts are stored
        found = frequent if found is None else found.unionByName(frequent)
        failures = frequent.where(~F.col("proposed") & (F.col("size") < longest))
        if failures.isEmpty():
            return found.drop("proposed"), proposed
        counted, proposed = proposed, _with_phrases(proposed, failures)


def frequent_phrases(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
    least: int = LEAST_COUNT, longest: int = LONGEST, sample: float = SAMPLE,
) -> DataFrame:
    """``(lang, size, phrase, f)``: every phrase with its exact number of occurrences.

    Phrases have up to ``longest`` words and at least ``least`` occurrences. The row of
    size 0 counts all words of its language.
    """
    rows = documents.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")
    ).where("text IS NOT NULL")
    drawn = materialize(rows.sample(sample, seed=12), "phrases")
    _, proposed = _frequent(drawn, PhraseFilter(), max(2.0, least * sample * CAUTION), longest - 1)
    return _frequent(rows, proposed, least, longest)[0]


def scored_phrases(phrases: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of the ``frequent_phrases`` with several words.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its lowest-scoring cut.
    """
    known = phrases.where("size > 0").select("lang", "phrase", "f")
    several = phrases.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    cuts = several.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', cut)")
    ).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr(f"({SCALE}BD * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = (
        cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("at"))
    )
    inner = several.where("size > 2").withColumn("length", F.explode(F.expr("sequence(2, size - 1)"))).withColumn(
        "start", F.explode(F.expr("sequence(1, size - length + 1)"))
    ).select("lang", F.expr("array_join(slice(split(phrase, ' '), start, length), ' ')").alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100BD * longer >= {covered_percent}BD * at.a")
    return (
        weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
        .select("lang", "phrase", "at.a", "at.l", "at.r", "at.score")
    )


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language, with the counts that their scores come from."""
    phrases = frequent_phrases(read_table(spark, source_dir, "documents"))
    # One row for each language.
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(phrases).withColumn("rank", F.row_number().over(best).cast("long")).where(f"rank <= {TOP}")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

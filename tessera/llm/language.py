"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length one. Each language is described by a few centroids, found by spherical
k-means over a bounded sample of its labelled texts; a text takes the language
of the centroid with the highest cosine. What lies much farther from every
centroid than the sample itself is marked as rejected. A short text has few
trigrams and so a low cosine with any centroid, about in proportion to the root
of their number; distances are compared after dividing by that root.

Nulls and odd rows: a null text, or one without any letter, has the language
``und``, score 0, and is rejected; so is every text if nothing was labelled.
Rows without a label or without any letter are not learned from. Repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.session import materialize

UNKNOWN = "und"
DIMENSIONS = 8192
#: Labelled texts per language that the centroids are fitted on, about.
PER_LANGUAGE = 1000
CENTROIDS = 4
#: A text is rejected below this share of a low cosine in the sample, both by length.
REJECTION = 0.5
#: The share of the sample that may lie below that low cosine, so that odd texts don't set it.
ODD_SHARE = 0.02

_LETTER = regex.compile(r"\p{L}")
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_matrix(texts: list[str]) -> np.ndarray:
    """Damped counts of hashed letter trigrams, a row per text."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
        raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
        codes = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
        hashed = (codes * np.uint32(2654435761)) >> np.uint32(19)
        row[:] = np.log1p(np.bincount(hashed, minlength=DIMENSIONS))
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _root(counts: np.ndarray) -> np.ndarray:
    """The root of each row's number of different trigrams."""
    return np.sqrt(np.maximum((counts > 0).sum(axis=1), 1))


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; each new centre starts at the vector farthest from those before."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        farthest = np.argmin((vectors @ centres.T).max(axis=1))
        centres = np.vstack([centres, vectors[farthest]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        for c in np.unique(nearest):
            centres[c] = _unit(vectors[nearest == c].mean(axis=0, keepdims=True))[0]
    return centres


@dataclass
class LanguageModel:
    """Centroids (one row each), their languages and least accepted cosines per root of trigrams."""

    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        answers = [(UNKNOWN, 0.0, True)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if not self.languages or not known:
            return answers
        counts = trigram_matrix([texts[i] for i in known])
        cosines = _unit(counts * self.weights) @ self.centroids.T
        for i, row, root in zip(known, cosines, _root(counts), strict=True):
            best = int(np.argmax(row))
            score = min(1.0, max(0.0, float(row[best])))
            answers[i] = (self.languages[best], score, score < self.floors[best] * root)
        return answers


def _chunks(column: pa.Array, size: int = 256) -> Iterator[list]:
    for k in range(0, len(column), size):
        yield column[k:k + size].to_pylist()


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    per_language: int = PER_LANGUAGE,
) -> LanguageModel:
    """Centroids from about ``per_language`` labelled texts of each language.

    ``id_col`` only decides, through a hash, which texts belong to the sample.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")
    )
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], *(np.zeros((0, DIMENSIONS), np.float32),) * 3)
    wanted = F.create_map(*(F.lit(x) for s, n in sizes.items() for x in (s, per_language / n)))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = materialize(
        rows.where(draw < F.element_at(wanted, F.col("lang"))).select("lang", "text"),
        "language-sample",
    )

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for part in _chunks(batch.column(0)):
                found += (trigram_matrix(part) > 0).sum(axis=0)
                texts += len(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, DIMENSIONS), pa.int32()), pa.array([texts, *found.tolist()])], ["feature", "n"]
        )

    counted = sample.select("text").mapInArrow(presence, "feature int, n bigint")
    totals = {r.feature: r.n for r in counted.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    counts = np.array([totals.get(i, 0) for i in range(-1, DIMENSIONS)], np.float64)
    weights = (np.log((1 + counts[0]) / (1 + counts[1:])) + 1).astype(np.float32)

    def centroids(group: pa.Table) -> pa.Table:
        counts = np.vstack([trigram_matrix(part) for part in _chunks(group["text"])])
        vectors = _unit(counts * weights)
        centres = cluster(vectors, CENTROIDS)
        nearest = (vectors @ centres.T).max(axis=1) / _root(counts)
        floor = REJECTION * float(np.quantile(nearest, ODD_SHARE))
        return pa.table({
            "lang": [group["lang"][0].as_py()] * len(centres),
            "centroid": [c.astype("<f4").tobytes() for c in centres],
            "floor": [floor] * len(centres),
        })

    fitted = sample.groupBy("lang").applyInArrow(
        centroids, "lang string, centroid binary, floor double"
    )
    found = sorted(fitted.collect(), key=lambda r: (r.lang, bytes(r.centroid)))
    return LanguageModel(
        [r.lang for r in found],
        np.array([np.frombuffer(r.centroid, "<f4") for r in found]).reshape(-1, DIMENSIONS),
        np.array([r.floor for r in found]),
        weights,
    )


def with_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text", column: str = "language"
) -> DataFrame:
    """``documents`` with a struct ``(lang, score, rejected)`` as the last column ``column``.

    A column already called ``column`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(column)
    at = documents.columns.index(text_col)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            answers = [a for part in _chunks(batch.column(at)) for a in shared.value.predict(part)]
            answers = [dict(zip(("lang", "score", "rejected"), a, strict=True)) for a in answers]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(answers, kind)], [*batch.schema.names, column]
            )

    ddl = "struct<lang: string, score: double, rejected: boolean>"
    return documents.mapInArrow(
        predict, documents.limit(0).withColumn(column, F.lit(None).cast(ddl)).schema
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their id, that no model here learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose text is close to a language they are labelled with, columns unchanged."""
    model = fit_languages(documents.where(~held_out()))
    named = with_language(documents, model, column="_language")
    return named.where("NOT _language.rejected").select(*(F.col(f"`{c}`") for c in documents.columns))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the predicted language, its cosine, and whether it was held out."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_languages(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )

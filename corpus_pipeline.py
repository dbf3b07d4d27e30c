"""From raw documents to training data: the stages of a corpus, one after another.

``STAGES`` lists each stage's name and function. A function takes the session, the
documents that its predecessor kept and the folder of the source tables, and
returns what goes on. Between stages documents are written as Parquet and read
again, so each stage starts from files and a lost executor costs one stage at most.

Nulls and odd rows: documents without a letter are in no known language and go first.
Of near-duplicates the smallest id stays, with all its rows, and so do documents without
an id. The last stage stores them all, but returns one row for each different ``doc_id``
and none for documents without one. Extra columns go along up to the last stage. Empty
tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import without_benchmark
from tessera.llm.language import in_known_language
from tessera.llm.mixing import in_mixed_order
from tessera.llm.simhash import without_near_duplicates
from tessera.llm.tables import read_table
from tessera.llm.token_store import stored_tokens, write_token_store
from tessera.session import materialize, scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are close to none of the languages they are labelled with."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark question or answer."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort all documents so that every stretch has the sources' target weights."""
    return in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents' token ids in the order of their rows, and read them back."""
    folder = scratch_path(spark, "tokens")
    rows = docs.withColumns({
        "_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index"),
    })
    write_token_store(rows, folder, order=["_file", "_row"])
    return stored_tokens(spark, folder, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs

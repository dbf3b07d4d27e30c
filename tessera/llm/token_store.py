"""Token ids as raw binary files, with constant-time access by document key.

Texts are encoded in document order, and each task writes its ids one behind
another to a file of its own: two bytes per id if the vocabulary allows, else
four, little-endian. A table of entries says where each document lies.

The index maps keys to places without storing the keys. Keys are dealt to parts
by a hash; each part holds a minimal perfect hash (a cascade of bit arrays, in
which a key owns the first bit that no other key of its level shares), and per
slot a fingerprint of the key and its place. A key costs a few bit tests and one
comparison; a key that was never stored is told by its fingerprint, with an
error of one in four billion.

A store is a folder with ``ids/`` (raw files) and the tables ``entries``,
``files`` and ``index``.

Nulls and odd rows: a null or empty text is stored as its end id alone. A
document without a key is stored but can't be looked up; a key that is stored
several times is found at its first place. An empty table makes an empty store.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.shared_files import create_file, open_file
from tessera.llm.tables import read_table
from tessera.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Keys in one part of the index, about.
PART_KEYS = 50_000
#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Texts that are encoded at a time.
TEXTS = 2000


def is_one_piece(word: str) -> bool:
    """Whether a word is still made of letters alone when its characters are normalised.

    Some letters, many of them Indic or Hebrew, fall into a letter and a mark, where the
    tokenizer ends a word.
    """
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", word).lower()).isalpha()


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer once for each different word.

    For tokenizers that drop white space, mark the last token of each word, and
    end a word where its letters end: a word's ids then don't depend on its
    neighbours. Where the tokenizer lower-cases, A-Z are lowered before words are
    compared, but not in texts that may hold the string of a special token.

    Known words and their ids are kept in flat arrays, some 30 bytes for each.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if len(vocabulary) <= 65_536 else "<u4")
        self.lowers = '"Lowercase"' in definition
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, self.kind), np.zeros(0, np.int64)

    def _encode_each(self, words: list[str], ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        """Add the ids and number of ids of each word, taken from its own encoding."""
        for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            ids.append(np.array(found.ids, self.kind))
            sizes.append(np.array([len(ids[-1])]))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add new words; the place of each among the known ones."""
        new = words.to_pylist()
        # Words that are one piece each for the tokenizer go to it as one text.
        alone = np.fromiter(map(is_one_piece, new), bool, len(new))
        order = np.concatenate((np.flatnonzero(alone), np.flatnonzero(~alone)))
        plain = [new[i] for i in order[: alone.sum()]]
        ids, sizes = [self.ids], [self.sizes]
        for k in range(0, len(plain), 10_000):
            part = plain[k:k + 10_000]
            found = self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0]
            joined = np.array(found.ids, self.kind)
            ends = np.flatnonzero(self.ends_word[joined])
            if len(ends) == len(part):
                ids.append(joined)
                sizes.append(np.diff(ends, prepend=-1))
            else:
                # The tokenizer's character tables are of another version than Python's.
                self._encode_each(part, ids, sizes)
        self._encode_each([new[i] for i in order[alone.sum():]], ids, sizes)
        places = np.empty(len(new), np.int64)
        places[order] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, words.take(pa.array(order))])
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        return places

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` behind each, and how many each text has."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if self.lowers:
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # A comma or full stop between a letter and a space is a word of its own.
        texts = pc.replace_substring_regex(texts, r"([a-z])([,.]) ", r"\1 \2 ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        if len(self.words) + len(coded.dictionary) > REMEMBERED:
            self._forget()
        known = pc.index_in(coded.dictionary, value_set=self.words)
        places = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = self._learn(coded.dictionary.filter(known.is_null()))

        at = places[coded.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        starts = (np.cumsum(self.sizes) - self.sizes)[at]
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = ends[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]
        return np.insert(ids, text_ends, end_id), np.diff(text_ends, prepend=0) + 1


_encoders: dict[int, WordEncoder] = {}


def write_token_files(
    documents: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id",
    text_col: str = "text", order: list[str] | None = None, end_id: int = END_ID,
) -> None:
    """Encode ``documents`` in the order of the columns ``order`` (by default the key).

    Writes the raw files and the tables ``entries`` (a row per document: key,
    file, place) and ``files`` (a row per file: its path and the number of ids
    before it).
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    definition, key = spark.sparkContext.broadcast(content), hash(content)
    order = order or [id_col]
    rows = documents.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            # Spark runs a worker per core; threads of the tokenizer's own only cost memory.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _encoders.clear()
            _encoders[key] = WordEncoder(definition.value)
        encoder, file = _encoders[key], TaskContext.get().partitionId()
        path = stream = None
        at = 0
        for batch in batches:
            if stream is None:
                path, stream = create_file(f"{folder}/ids", f".u{8 * encoder.kind.itemsize}")
            sizes: list[int] = []
            for k in range(0, batch.num_rows, TEXTS):
                ids, counts = encoder.encode(batch.column(1)[k:k + TEXTS], end_id)
                stream.write(ids.tobytes())
                sizes += counts.tolist()
            offsets = at + np.cumsum([0, *sizes])
            at = int(offsets[-1])
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0), "file": pa.array([file] * len(sizes), pa.int32()),
                "path": [path] * len(sizes), "place": pa.array(offsets[:-1], pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
            })
        if stream:
            stream.close()

    rows.mapInArrow(
        write, "key string, file int, path string, place bigint, n_tokens bigint"
    ).write.parquet(f"{folder}/entries")
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    (
        spark.read.parquet(f"{folder}/entries")
        .groupBy("file", "path").agg(F.sum("n_tokens").alias("n"))
        .select("file", "path", F.coalesce(before, F.lit(0)).alias("ids_before"))
        .write.parquet(f"{folder}/files")
    )


def _mix(hashes: np.ndarray, level: int) -> np.ndarray:
    """A different 64-bit mix of the key hashes for each level."""
    x = hashes ^ np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of n known 64-bit hashes to a slot of its own among n."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits) - bits
        self.starts = np.cumsum([0, *sizes])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        """``hashes`` must differ from each other."""
        sizes, levels = [], []
        while len(hashes):
            if len(sizes) > 100:
                raise ValueError("equal key hashes in one part of the index")
            sizes.append(2 * len(hashes))
            at = (_mix(hashes, len(levels)) % np.uint64(sizes[-1])).astype(np.int64)
            owned = np.bincount(at, minlength=sizes[-1]) == 1
            levels.append(owned)
            hashes = hashes[~owned[at]]
        return cls(sizes, np.concatenate([*levels, np.zeros(0, bool)]))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; any slot or -1 for one that is not known."""
        found = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for level, size in enumerate(self.sizes):
            at = (_mix(hashes[left], level) % np.uint64(size)).astype(np.int64) + self.starts[level]
            hit = self.bits[at]
            found[left[hit]] = self.rank[at[hit]]
            left = left[~hit]
        return found


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (_mix(hashes, 1000) >> np.uint64(32)).astype("<u4")


def _with_part(rows: DataFrame, parts: int) -> DataFrame:
    """Two independent hashes of ``key``: the part that it belongs to, and its hash there."""
    return rows.withColumns({
        "part": F.pmod(F.hash("key"), F.lit(parts)), "hash": F.xxhash64("key"),
    })


def build_index(spark: SparkSession, folder: str) -> None:
    """Write the table ``index``: a row per part, with its perfect hash and places."""
    entries = spark.read.parquet(f"{folder}/entries").where("key IS NOT NULL")
    first = entries.groupBy("key").agg(F.min(F.struct("file", "place", "n_tokens")).alias("at"))
    parts = 1 + entries.count() // PART_KEYS

    def build(group: pa.Table) -> pa.Table:
        hashes = group["hash"].to_numpy().view(np.uint64)
        perfect = PerfectHash.build(hashes)
        order = np.argsort(perfect.slots(hashes))
        return pa.table({
            "part": group["part"][:1], "parts": pa.array([parts], pa.int32()),
            "sizes": pa.array([perfect.sizes], pa.list_(pa.int64())),
            "bits": [np.packbits(perfect.bits).tobytes()],
            "fingerprints": [_fingerprints(hashes)[order].tobytes()],
            **{
                c: [group[c].to_numpy()[order].astype("<i8").tobytes()]
                for c in ("file", "place", "n_tokens")
            },
        })

    _with_part(first.select("key", "at.*"), parts).groupBy("part").applyInArrow(
        build,
        "part int, parts int, sizes array<bigint>, bits binary, fingerprints binary, "
        "file binary, place binary, n_tokens binary",
    ).write.parquet(f"{folder}/index")


def look_up(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """``(key, file, place, n_tokens)`` of those different ``keys`` that the store holds."""
    index = spark.read.parquet(f"{folder}/index")
    parts = (index.select("parts").first() or [1])[0]

    def find(wanted: pa.Table, part: pa.Table) -> pa.Table:
        if not part.num_rows or not wanted.num_rows:
            return pa.table({k: pa.array([], t) for k, t in PLACE_TYPES.items()})
        row = part.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"]))
        perfect = PerfectHash(row["sizes"], bits.astype(bool))
        hashes = wanted["hash"].to_numpy().view(np.uint64)
        slots = perfect.slots(hashes)
        stored = np.frombuffer(row["fingerprints"], "<u4")
        known = (slots >= 0) & (stored[slots] == _fingerprints(hashes))
        at = slots[known]
        columns = {c: np.frombuffer(row[c], "<i8")[at] for c in ("file", "place", "n_tokens")}
        return pa.table({
            "key": wanted["key"].filter(pa.array(known)), **columns
        }).cast(pa.schema(PLACE_TYPES.items()))

    wanted = _with_part(
        keys.select(F.col(keys.columns[0]).cast("string").alias("key"))
        .where("key IS NOT NULL").distinct(),
        parts,
    )
    return wanted.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(
        find, "key string, file bigint, place bigint, n_tokens bigint"
    )


PLACE_TYPES = {"key": pa.string(), "file": pa.int64(), "place": pa.int64(), "n_tokens": pa.int64()}


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """``(key, start, n_tokens, ids)`` of the documents with ``keys`` (its first column).

    ``start`` counts the ids of all documents before it in the store; ``ids`` are
    its own, as little-endian unsigned 32-bit integers.
    """
    places = look_up(spark, folder, keys).join(spark.read.parquet(f"{folder}/files"), "file")
    rows = places.repartition("path").sortWithinPartitions("path", "place").select(
        "key", "path", "place", (F.col("ids_before") + F.col("place")).alias("start"), "n_tokens"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = stream = None
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            ids = []
            for path, place, n in zip(*(batch.column(c).to_pylist() for c in (1, 2, 4)), strict=True):
                if path != opened:
                    if stream:
                        stream.close()
                    opened, stream = path, open_file(path)
                kind = np.dtype(f"<u{int(path.rpartition('.u')[2]) // 8}")
                stream.seek(place * kind.itemsize)
                raw = stream.read(n * kind.itemsize)
                ids.append(np.frombuffer(raw, kind).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), batch.column(4), pa.array(ids, pa.binary())],
                ["key", "start", "n_tokens", "ids"],
            )
        if stream:
            stream.close()

    return rows.mapInArrow(read, "key string, start bigint, n_tokens bigint, ids binary")


def write_token_store(
    documents: DataFrame, folder: str, tokenizer_dir: str | None = None,
    order: list[str] | None = None,
) -> None:
    """Encode and index ``documents`` below ``folder``."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(documents, tokenizer, folder, order=order)
    build_index(documents.sparkSession, folder)


def stored_tokens(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """What the store's files hold of each of ``documents``: place, length and checksum."""
    found = read_documents(spark, folder, documents.select("doc_id"))
    return found.select(
        F.col("key").cast("long").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
    )


def document_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids in order of their id, and read each back by its key."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    folder = scratch_path(spark, "tokens")
    write_token_store(documents, folder, tokenizer_dir)
    return stored_tokens(spark, folder, documents)

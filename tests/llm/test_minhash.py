"""Near-duplicates by word shingles against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import minhash
from tessera.llm.words import split_words

SCHEMA = "doc_id long, text string"


def word(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefgh", k=5))


def shingles(text: str | None) -> frozenset[bytes]:
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def brute_components(rows: list[tuple[int, str | None]], percent: int = 85) -> dict[int, int]:
    sets, root = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def variants(seed: int, words: int, count: int, most: int) -> list[str]:
    """Copies of one text with up to ``most`` words changed, so that many lie just off the limit."""
    rng = random.Random(seed)
    base = [word(rng) for _ in range(words)]
    made = []
    for _ in range(count):
        text = list(base)
        for _ in range(rng.randint(0, most)):
            text[rng.randrange(words)] = word(rng)
        made.append(" ".join(text))
    return made


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 30)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 5000)
    rng = random.Random(3)
    texts = [
        None, "", " \n\t", "One", "one", "one two", "One  two three", "one two\x0bthree", "one two three four",
        "中文 é́ 🙂 İ", "A b c d", *variants(1, 150, 220, 9), *variants(2, 60, 60, 4), *variants(3, 8, 20, 1),
        *variants(4, 5000, 6, 120), *(" ".join(word(rng) for _ in range(50)) for _ in range(40)),
    ]
    texts += texts[-30:] + texts[11:40]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("class", F.lit("clash")).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(frame).collect()}
    expected = brute_components(rows)
    assert got == {i: (len(shingles(t)), expected[i]) for i, t in rows}
    assert len(set(expected.values())) < len(rows) - 150


def test_repeated_and_missing_ids(spark):
    base = variants(5, 80, 1, 0)[0]
    rows = [(4, base), (4, base), (None, base), (None, base + " end"), (9, "other words are here"), (None, None), (4, "x")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    answers = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str)
    assert answers == sorted(
        [(4, 78, 4), (4, 78, 4), (None, 78, 4), (None, 79, 4), (9, 2, 9), (None, 0, None), (4, 1, 4)], key=str
    )


def test_empty_table(spark):
    got = minhash.near_duplicates(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["doc_id", "n_shingles", "component_id"] and not got.collect()


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    both, one, other = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (800, 100, 100))
    a, b = (minhash.signature(np.concatenate((both, s)), 2000) for s in (one, other))
    assert abs((a == b).mean() - 0.8) < 0.03


def test_words_and_pieces_of_whole_batches():
    texts = ["Ab c.D  e", None, "", "...", "x", "y, É\tz"]
    found = split_words(pa.array(texts, pa.binary()).slice(0), b" \t", b".,")
    words = [found.distinct[int(c)].as_py().decode() for c in found.codes]
    assert words == ["ab", "c", "d", "e", "x", "y", "É", "z"]
    assert found.texts.tolist() == [0, 0, 0, 0, 4, 5, 5, 5]
    p = found.pieces
    assert p[0] == p[1] != p[2] == p[3] and len({*p[[1, 2, 4, 5, 6]]}) == 5 and p[6] == p[7]

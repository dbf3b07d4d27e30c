"""Dataset digests and proofs against a plain tree. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node the siblings on its left and right at every level."""
    places, ways = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, p in zip(ways, places, strict=True):
            start = p - p % 16
            way.append((nodes[start:p], nodes[p + 1:start + 16]))
        places = [p // 16 for p in places]
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def brute(rows: list[tuple]) -> list[tuple]:
    order = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *climb([leaf(r) for r in own])))
    root, tops = climb([t[1] for t in trees])
    found = []
    for (own, subroot, ways), top in zip(trees, tops, strict=True):
        for row, way in zip(own, ways, strict=True):
            way = way + top
            text = row[1]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and text:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            node = leaf((row[0], text, *row[2:]))
            for before, after in way:
                node = h(*before, node, *after)
            proof = h(*(s for before, after in way for s in before + after))
            found.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return found


def made_rows(count: int, sources: list) -> list[tuple]:
    rng = random.Random(count)
    texts = [None, "", "plain", "Ärger MIT Ä", "UPPER", "line\nbreak", "0:-"]
    return [
        (i, rng.choice(texts), rng.choice(["en", None]), rng.choice(sources), rng.choice([None, i]))
        for i in rng.sample(range(10 * count), count)
    ]


@pytest.mark.parametrize("height", [1, 2, 3])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, tmp_path, height):
    """Low superblocks need several rounds, as very large tables do."""
    monkeypatch.setattr(manifest.with_proofs, "__defaults__", (height,))
    hot = ["big"] * 60 + [None, "", "é", "Z", "a", "s"] + [f"x{i}" for i in range(14)]
    rows = made_rows(700, hot) + [(10**6, "Alone", None, "single", 1), (None, "A", None, "a", 1), (7, "Twice", "en", "a", 1)]
    rows += [(7, "Twice", "en", "a", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit("clash")).repartition(4)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.documents_with_proofs(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    answers = sorted(map(tuple, got.collect()), key=str)
    assert answers == sorted(brute(rows), key=str)
    assert {a[-1] for a in answers} == {True, False}


def test_one_row_and_empty_table(spark):
    schema = "source string, id long, leaf string, offered string"
    (row,) = manifest.with_proofs(spark.createDataFrame([("a", 1, "x", "x")], schema)).collect()
    assert (row.leaf, row.subroot, row.root, row.folded_root, row.proof_sha256) == ("x", "x", "x", "x", h())
    assert not manifest.with_proofs(spark.createDataFrame([], schema)).collect()

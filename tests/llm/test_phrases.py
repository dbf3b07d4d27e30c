"""Frequent phrases against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import phrases

SCHEMA = "doc_id long, text string, lang string"


def brute_counts(rows) -> dict[str, Counter]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    return counts


def brute_best(rows, least: int, top: int) -> list[tuple]:
    best = []
    for lang, f in brute_counts(rows).items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                for q, b in found.items()
            ):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            best.append((lang, rank, p.decode(), -a, left, right, f[()], -score))
    return sorted(best)


def made_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["New", "york", "city", "hall", "the", "of", "é", "É", "中文", "a-b", "\xa0x", *"bcdefg"]
    marks = [" "] * 12 + ["\t ", ". ", ",", "\n", "!? "]
    rows = [(1, None, "en"), (2, "", None), (3, "...", "de"), (4, "word", None)]
    for i in range(count):
        made = []
        while len(made) < rng.randint(5, 80):
            made += rng.choice([["new", "york", "city", "hall"], ["of", "the"], [rng.choice(words)], [rng.choice(words)]])
        rows.append((i + 10, "".join(w + rng.choice(marks) for w in made), rng.choice(["en", "en", "de", None])))
    return rows + rows[-20:]


@pytest.mark.parametrize("sample", [0.2, 0.0])
def test_best_phrases_equal_brute_force(spark, monkeypatch, tmp_path, sample):
    """With an empty sample everything comes from the expansion passes."""
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    monkeypatch.setattr(phrases.frequent_phrases, "__defaults__", ("text", "lang", 30, 4, sample))
    monkeypatch.setattr(phrases, "TOP", 12)
    rows = made_rows(1, 250)
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("phrase", F.lit("clash")).repartition(3)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = phrases.document_phrases(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute_best(rows, 30, 12)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 30


def test_all_counts_are_exact(spark):
    rows = made_rows(2, 60)
    got = phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=3, sample=0.3)
    expected = {
        (lang, " ".join(p)): n for lang, f in brute_counts(rows).items() for p, n in f.items() if n and (n >= 3 or not p)
    }
    assert {(r.lang, r.phrase): r.f for r in got.collect()} == expected
    assert got.count() == len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 4 * 10**18
    table = [("en", 1, "a", big), ("en", 1, "b", big + 7), ("en", 2, "a b", big - 1), ("en", 0, "", big)]
    (row,) = phrases.scored_phrases(spark.createDataFrame(table, "lang string, size int, phrase string, f long")).collect()
    assert row.score == 2_000_000 * (big - 1) // (2 * big + 7)


def test_empty_table(spark):
    assert not phrases.frequent_phrases(spark.createDataFrame([], SCHEMA)).collect()

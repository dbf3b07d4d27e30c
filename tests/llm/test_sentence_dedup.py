"""Repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from tessera.llm import sentence_dedup

SCHEMA = "doc_id long, text string"


def brute_texts(rows: list[tuple[int, str]]) -> dict[int, str]:
    """Every run tried from its first sentence on, in order of the ids."""
    parts = {i: re.findall(r".*?[.!?](?:\s+|$)|.+$", t) for i, t in rows}
    runs = {}
    for i, sentences in parts.items():
        sizes = [len(s.split()) for s in sentences]
        own = []
        for a in range(len(sizes)):
            ends = [b for b in range(a + 2, len(sizes) + 1) if sum(sizes[a:b]) >= 20]
            own += [(a, ends[0])] if ends else []
        runs[i] = own or [(0, len(sizes))]
        runs[i] = {*runs[i], *((a, a + 1) for a, n in enumerate(sizes) if n >= 50)}
    seen, kept = set(), {}
    for i, sentences in sorted(parts.items()):
        gone = set()
        for a, b in sorted(runs[i]):
            text = " ".join(" ".join(sentences[a:b]).lower().split())
            if (b - a, text) in seen:
                gone |= set(range(a, b))
            seen.add((b - a, text))
        kept[i] = "".join(s for k, s in enumerate(sentences) if k not in gone)
    return kept


def test_removed_passages_equal_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choices("abcdefghijklmnop", k=n)) + rng.choice(".!?") for n in [1, 2, 3, 5, 9, 14, 22, 55] * 6]
    rows = []
    for i in range(150):
        at = rng.randrange(len(pool) - 8)
        made = [*pool[at:at + rng.randint(1, 8)], *rng.choices(pool, k=rng.randint(0, 6)), f"Own{i} end{i}."]
        rows.append((i, " ".join(made[:-1] if i % 3 else made)))
    got = sentence_dedup.without_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    found, expected = {r.doc_id: r.text for r in got.collect()}, brute_texts(rows)
    assert found == expected
    assert 20 < sum(len(expected[i]) < len(t) for i, t in rows) < 150


def test_common_short_phrases_stay(spark):
    rows = [(i, f"Dear reader{i}. Thank you. See you soon. All the best. Writer{i} of the letter.") for i in range(30)]
    got = sentence_dedup.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows)

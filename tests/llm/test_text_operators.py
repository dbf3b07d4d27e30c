"""The text operators against brute force, exact round trips and odd rows.

All texts, pages and vectors are made up here for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import islice

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    sentence_dedup,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["the", "ing", "and", "wh", "th", "ou", "er", "st", "ly", "tion"],
    "de": ["sch", "ung", "ein", "ü", "pf", "keit", "der", "ach", "tz", "ß"],
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(made))


def documents(spark, rows):
    """Documents from ``(id, text)``, with a source and a language for each."""
    return spark.createDataFrame(
        [(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA
    )


ODD = [
    (1, None), (2, ""), (3, "  \n "), (4, "Word"), (5, prose(1)), (6, prose(1)), (6, prose(1)),
    (None, prose(2)), (8, "!!! ..."), (9, "中文 é́ 🙂 İ. " * 50), (10, "a" * 3000), (11, prose(3, 6000)),
]


# --- benchmark passages


def brute_hits(text: str, items: list[tuple[str, str]], window: int) -> tuple[int, int, list[str]]:
    def words(value):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for k in range(max(1, len(item) - window + 1) if item else 0):
            pattern = item[k:k + window]
            for i in range(len(doc) - len(pattern) + 1):
                if doc[i:i + len(pattern)] == pattern:
                    hit |= set(range(i, i + len(pattern)))
                    found.add(item_id)
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [20_000, 5])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [("10", prose(5, 14)), ("2", prose(6, 4)), ("3", None), ("4", "..."), ("2", "Word")]
    rows = [*ODD, (20, f"x {prose(5, 14).upper()}! y"), (21, f"{prose(6, 4)}\n{prose(5, 11)}")]
    docs = documents(spark, rows).withColumn("matches", F.lit("clash"))
    got = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id string, text string"))
    answers = [(r.text, r.matches.n_words, r.matches.n_hit, r.matches.item_ids) for r in got.collect()]
    assert sorted(map(str, answers)) == sorted(
        str((t, *brute_hits(t, items, 10))) for _, t in rows
    )
    kept = decontamination.without_benchmark(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert kept.columns == docs.columns and {20, 21}.isdisjoint(r.doc_id for r in kept.collect())


def test_benchmark_spans_point_into_the_original_text(spark):
    text = "Über uns: The QUICK,brown fox. Ende"
    docs = documents(spark, [(1, text)])
    items = spark.createDataFrame([("1", "the quick brown fox")], "item_id string, text string")
    (span,) = decontamination.benchmark_matches(docs, items).first().matches.spans
    assert text.encode()[span.start:span.end].decode() == "The QUICK,brown fox"


# --- near-duplicates


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = prose(7, 2000).split()
    edited = [" ".join([*base[:k * 40], "changed", *base[k * 40 + 1:]]) for k in range(25)]
    rows = [*((i, t) for i, t in ODD if i is not None), *enumerate(edited, 100)]
    marks = [(i, brute_fingerprint(t)) for i, t in rows]
    root = {f: f for _, f in marks}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for a in list(root):
        for b in list(root):
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    smallest = {}
    for i, f in marks:
        smallest[find(f)] = min(i, smallest.get(find(f), i))
    want = Counter((i, f, smallest[find(f)]) for i, f in marks)
    got = simhash.near_duplicates(documents(spark, rows))
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in got.collect()) == want
    assert len({c for _, _, c in want}) < len({i for i, _ in rows})
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


# --- tokens


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = [*"aabS  \n\t'séL中🙂x12.!-_,ß́İΣσ\x1c", "<|endoftext|>"]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    file = tokenizer_file(token_counts.TOKENIZER)
    rows = [*ODD, *enumerate(odd_texts(1, 2000), 100)]
    library = Tokenizer.from_file(file)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    docs = documents(spark, rows).withColumn("n_tokens", F.lit("clash"))
    got = token_counts.with_token_counts(docs, file).collect()
    assert Counter((r.text, r.n_tokens) for r in got) == Counter(
        (t, n) for (_, t), n in zip(rows, want, strict=True)
    )


def test_token_store_round_trip(spark, scratch):
    rows = [(i, t) for i, t in ODD if i != 6] + list(enumerate(odd_texts(2, 2000), 100))
    token_store.write_token_store(documents(spark, rows), f"{scratch}/store")
    wanted = spark.createDataFrame([(i,) for i, _ in rows] + [(-5,)], "doc_id long")
    got = {r.doc_id: r for r in token_store.stored_tokens(spark, f"{scratch}/store", wanted).collect()}
    library = Tokenizer.from_file(tokenizer_file(token_store.TOKENIZER))
    start = 0
    for i, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        if i is not None:
            crc = zlib.crc32(np.array(ids, "<u4").tobytes())
            assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    assert len(got) == len(rows) - 1


def test_empty_token_store(spark, scratch):
    empty = documents(spark, [])
    token_store.write_token_store(empty, f"{scratch}/store")
    assert token_store.stored_tokens(spark, f"{scratch}/store", empty).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


# --- languages


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(i, 5 + i % 60, lang), lang, "s", 0) for i in range(300) for lang in ("en", "de")]
    labelled = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(labelled.where("doc_id < 200"), per_language=150)
    texts = [r[1] for r in rows if r[0] >= 200]
    answers = model.predict(texts)
    right = [a[0] == r[2] for a, r in zip(answers, [r for r in rows if r[0] >= 200], strict=True)]
    assert np.mean(right) > 0.98 and not any(a[2] for a in answers)
    assert model.predict([None, "", "12 !?"]) == [("und", 0.0, True)] * 3
    assert model.predict(["Ξεσκεπάζω την ψυχοφθόρα βδελυγμία"])[0][2]
    odd = documents(spark, ODD).withColumn("language", F.lit("clash"))
    assert language.with_language(odd, model).count() == len(ODD)
    unlabelled = language.fit_languages(labelled.limit(0))
    assert unlabelled.predict(["some text"]) == [("und", 0.0, True)]


def test_odd_labelled_texts_do_not_lift_the_rejection(spark):
    rows = [(i, prose(i, 40), "en", "s", 0) for i in range(200)]
    odd = [(1000, "", "en", "s", 0), (1001, "12 !?", "en", "s", 0), (1002, "Ж" * 3000 + prose(1, 1), "en", "s", 0)]
    plain, model = (
        language.fit_languages(spark.createDataFrame(r, SCHEMA), per_language=1000) for r in (rows, rows + odd)
    )
    assert len(model.languages) == len(plain.languages) == language.CENTROIDS
    assert model.floors.min() > 0.8 * plain.floors.min()
    assert model.predict(["Ξεσκεπάζω την ψυχοφθόρα βδελυγμία"])[0][2]


# --- archives


@pytest.mark.parametrize("archive_bytes", [256_000_000, 2000])
def test_archives_round_trip(spark, scratch, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    rows = [
        (1, "http://a/ü x", "<p>" + "same " * 40), (2, None, "<p>" + "same " * 40), (3, "u", None),
        (4, "u", "short"), (5, "u", "short"), (None, "u", "<p>" + "same " * 40), (7, "u", "é" * 90_000),
        *((i, f"http://b/{i}", f"<html>{prose(i)}</html>") for i in range(10, 400)),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, f"{scratch}/warc")).collect()
    assert len(got) == len(rows) and not any(r.problem for r in got)
    found = {r.page_id: r for r in got}
    for i, _, html in rows:
        row, body = found[None if i is None else str(i)], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        revisit = i in (2, None)
        assert (row.record_type, row.refers_to) == (("revisit", "1") if revisit else ("response", None))
        assert row.payload == (None if revisit else body)


def test_damaged_archives_are_reported(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 500)], "page_id long, url string, html string")
    path = warc.write_archives(pages, f"{scratch}/warc").first().path
    with open(path.replace("file:", ""), "rb") as whole, open(f"{scratch}/cut.warc.zst", "wb") as cut:
        cut.write(whole.read()[:-9])
    archives = spark.createDataFrame([(f"{scratch}/cut.warc.zst",)], "path string")
    assert warc.read_archives(archives).first().problem
    with pytest.raises(ValueError, match="Content-Length"):
        warc.parse_record(
            b"WARC/1.1\r\nWARC-Record-ID: <a>\r\nWARC-Type: response\r\nWARC-Date: x\r\n"
            b"Content-Length: 9\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\n"
        )


# --- repeated passages and strings


def brute_strings(rows, length):
    starts = Counter()
    for _, text in rows:
        data = (text or "").encode()
        starts.update(data[s:s + length] for s in range(len(data) - length + 1))
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - length + 1):
            if starts[data[s:s + length]] > 1:
                gone[s:s + length] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        yield i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept


@pytest.mark.parametrize("group_blocks", [20_000, 1])
def test_repeated_strings_equal_brute_force(spark, group_blocks):
    rng = random.Random(3)
    base = prose(8, 900)
    rows = [(i, t) for i, t in ODD if i != 11]
    for i in range(40):  # pieces of one text, some with edits, in texts of their own
        a = rng.randrange(len(base) - 700)
        piece = base[a:a + rng.randint(380, 700)]
        at = rng.randrange(len(piece))
        rows.append((100 + i, prose(i + 50, 30) + piece[:at] + "#" * (i % 2) + piece[at:] + prose(i, 9)))
    got = substring_dedup.without_repeated_strings(documents(spark, rows), group_blocks=group_blocks)
    found = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got.collect())
    assert found == Counter(brute_strings(rows, 400))


def test_monotonous_text_makes_few_blocks(spark):
    one = prose(20, 60)
    text = f"{one} {'word ' * 3000}{prose(21, 60)}".encode()
    assert len(list(substring_dedup.block_ranks(text))) < 150
    # Strings of many lengths again and again, alone and in several texts.
    rows = [(i, one[:i % 7 * 20] + (one[:size] * 3000)[:1500 + i] + prose(i, 20))
            for i, size in enumerate([1, 2, 5, 16, 90, 127, 128, 129, 200, 390, 5, 5, 90, 200, 128])]
    got = substring_dedup.without_repeated_strings(documents(spark, rows)).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == Counter(brute_strings(rows, 400))


def test_repeated_passages_stay_once(spark):
    passage = prose(9, 60)
    rows = [(1, f"{prose(10, 40)}. {passage}"), (2, f"{prose(11, 40)}. {passage}\n{prose(12, 20)}"), (3, None),
            (4, ""), (5, "One. Two."), (5, "One. Two."), (7, prose(13, 90)), (7, prose(13, 90))]
    docs = documents(spark, rows).withColumn("runs", F.lit("clash"))
    got = sentence_dedup.without_repeated_passages(docs)
    texts = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows) and texts[1].text == rows[0][1] and texts[1].n_removed == 0
    middle = passage.split(". ")[2]
    assert middle not in texts[2].text and prose(11, 30) in texts[2].text and texts[2].n_removed > 3
    assert texts[3].text is None and texts[5].text == "One. Two." and texts[7].n_removed == 0


def test_short_repeats_are_found(spark):
    words = prose(14, 500).replace(".", "").split()
    tail, one, two, head, long = (" ".join(words[a:b]) for a, b in
                                  ((0, 12), (12, 26), (26, 40), (40, 52), (60, 115)))
    # Passages of just over 50 words, the first of which starts and ends inside a sentence.
    rows = [(i, f"Begin{i} {tail}. {one}. {two}. {head} end{i}. Between{i}.\n \n{long}. Last{i}.") for i in (1, 2)]
    rows += [(i, f"{prose(15, 8)}") for i in (3, 4)] + [(5, f"{prose(15, 8)} more"), (6, " \n "), (7, " \n ")]
    texts = {r.doc_id: r for r in sentence_dedup.without_repeated_passages(documents(spark, rows)).collect()}
    assert [texts[i].text for i in (1, 3, 5, 6, 7)] == [dict(rows)[i] for i in (1, 3, 5, 6, 7)]
    assert texts[2].text == f"Begin2 {tail}. {head} end2. Between2.\n \nLast2." and texts[4].text == ""


# --- mixing


@pytest.mark.parametrize("weights", [
    [5.0, 2.0, 0.001, 1.3, 1.3], [2 ** 0.5, *[(2 / 19) ** 0.5] * 19], [1.0, *[0.001] * 1000],
])
def test_every_source_keeps_its_exact_weight(weights):
    placed, exact = np.zeros(len(weights)), np.array(weights) / sum(weights)
    slots = mixing.schedule(weights, [10**6] * len(weights))
    for t, (source, block, slot) in enumerate(islice(slots, 50_000), 1):
        assert (slot, block) == (t - 1, placed[source])
        placed[source] += 1
        assert np.abs(placed - t * exact).max() < 1 + 1e-9


def test_mixed_order_keeps_every_document(spark):
    rows = [(i, "x" * 100, "en", "big" if i % 10 else f"small{i % 3}", 0) for i in range(3000)]
    rows += [(None, None, None, None, None), (5000, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = mixing.mixed_order(docs, {"big": 3.0, "small0": 1.0}, block_chars=1000)
    assert placed.count() == len(rows)
    # Until the smallest source ends, all are within a block of their target weights.
    early = Counter(
        r.mix_source for r in placed.where("slot < 45").select("slot", "mix_source").distinct().collect()
    )
    assert all(abs(early[s] - 45 * w) <= 1 for s, w in {"big": 0.6, "small0": 0.2, "": 0.2}.items())
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and mixed.count() == len(rows)
    assert mixing.mixed_order(docs.limit(0)).count() == 0


def test_long_texts_keep_their_source_near_its_share(spark):
    sizes = {"a": [30, 950, 10, 0, 2500, 40], "b": [100], "c": [399, 401]}
    rows = [(i, "x" * sizes[s][i % len(sizes[s])], None, s, 0) for s in sizes for i in range(ord(s), 1200, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights, total = {"a": 5.0, "b": 1.0, "c": 2.0}, 8.0
    placed = mixing.mixed_order(docs, weights, block_chars=500).join(
        docs.select("doc_id", F.length("text").alias("size")), "doc_id").collect()
    ends = min(max(r.slot for r in placed if r.mix_source == s) for s in sizes)
    assert len(placed) == len(rows) and ends > 40
    for slot in range(ends):
        for source, weight in weights.items():
            given = sum(r.size for r in placed if r.mix_source == source and r.slot < slot)
            assert -500 <= given - slot * 500 * weight / total <= 500 + max(sizes[source])


def test_blocks_grow_with_the_data(spark):
    docs = spark.createDataFrame([(i, "x" * 100, "en", f"s{i % 2}", 0) for i in range(2000)], SCHEMA)
    placed = mixing.mixed_order(docs, block_chars=100, most_blocks=50)
    assert placed.count() == 2000 and placed.select("slot").distinct().count() == 50


def test_documents_without_id_are_mixed_like_others(spark):
    rows = [(None if i % 2 else i, f"text {i} " * 20, "en", f"s{i % 3}", 0, i) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA + ", slot int")  # a column named like one of the order
    assert mixing.mixed_order(docs).select("draw").distinct().count() == 1200
    mixed = mixing.in_mixed_order(docs).collect()
    assert sorted(r.slot for r in mixed) == list(range(1200))
    assert 200 < sum(r.doc_id is None for r in mixed[:600]) < 400


def test_small_sources_keep_their_own_weights(spark):
    rows = [(i, "x" * 100, "en", f"small{i}" if i < 2500 else "big", 0) for i in range(5000)]
    placed = mixing.mixed_order(spark.createDataFrame(rows, SCHEMA), block_chars=100).collect()
    assert {r.doc_id: r.mix_source for r in placed} == {r[0]: r[3] for r in rows}
    assert len({r.slot for r in placed}) == len(rows)
    # The weight of "big" is 50 to 2,500 times 1, by the roots of the lengths.
    big = sorted(r.slot for r in placed if r.mix_source == "big")
    assert all(abs(k - (slot + 1) * 50 / 2550) < 1 + 1e-9 for k, slot in enumerate(big, 1))


# --- neighbours


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 24)).astype(np.float32)
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (1004, [None] * 24),
           (1005, [float("inf")] * 24), (1006, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=9, block_rows=100)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    for q in range(0, 600, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:9]
        assert [i for i, _ in found.pop(q)] == best
    assert not found
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0

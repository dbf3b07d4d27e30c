"""Token ids word by word against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_store


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER), encoding="utf-8") as f:
        return f.read()


def assert_same_ids(definition: str, encoder: token_store.WordEncoder, texts: list[str]) -> None:
    ids, sizes = encoder.encode(pa.array(texts), 1)
    expected = [[*e.ids, 1] for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    wrong = [t for t, a, b in zip(texts, found, expected, strict=True) if a != b]
    assert not wrong, f"{len(wrong)} of {len(texts)}, such as {wrong[:3]}"


def test_letters_that_fall_apart_leave_other_texts_right(definition):
    texts = ["सड़क road", "good morning world", "plain text here", "বাড়ি ভয় শাড়ি", "שׁלום שלום", "İstanbul DŽ ŉ"]
    encoder = token_store.WordEncoder(definition)
    assert_same_ids(definition, encoder, texts)
    assert_same_ids(definition, encoder, [*reversed(texts), "morning road plain", "सड़क"])


def test_every_letter_among_ordinary_words(definition):
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    texts = [
        " ".join(f"{c} the{c} {c}ing word" for c in letters[k:k + 50]) for k in range(0, len(letters), 50)
    ]
    assert_same_ids(definition, token_store.WordEncoder(definition), texts)

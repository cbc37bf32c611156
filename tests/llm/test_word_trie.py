"""Token ids along the prefix trie against the ``tokenizers`` library. All texts are made up."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm import queries, word_trie

ODD = ["", " ", "   \n\n  x", "a" * 5_000, "ab" * 3_000, " " * 3_000 + "b", "don't they'll 1,234.5!!  ",
       "é ß 中文字符 العربية 🙂👨‍👩‍👧", "٣٤٥ ½²", "\x00\x01", "<|endoftext|>",
       "x<|endoftext|> y <|endoftext|><|endoftext|>z"]


@pytest.fixture(scope="module")
def path():
    return queries.vocabulary_path()


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def assert_same(texts, path, library):
    encoded = word_trie.vocabulary(path).encode(texts)
    for text, ids in zip(texts, encoded):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert word_trie.vocabulary(path).decode(ids) == library.decode(
            expected, skip_special_tokens=False)


def test_odd_and_random_texts_get_the_library_s_ids(path, library):
    rng = random.Random(1)
    words = ["".join(rng.choice("ab eth  in'st.\n1é中") for _ in range(rng.randrange(1, 60)))
             for _ in range(5_000)]
    assert_same(ODD + words, path, library)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=5))
def test_any_text_gets_the_library_s_ids(path, library, texts):
    assert_same(texts, path, library)


def test_long_texts_and_forgotten_words(path, library, monkeypatch):
    monkeypatch.setattr(word_trie, "GROUP_CHARS", 50)
    monkeypatch.setattr(word_trie, "KEPT_WORDS", 10)
    monkeypatch.setattr(word_trie, "KEPT_PAIRS", 10)
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcde\n", k=rng.randrange(1, 9))) for _ in range(2_000))
    assert "".join(word_trie.pieces(text)) == text
    assert_same([text, "x " * 100, text[:500]], path, library)


def test_a_trie_keeps_single_branches_as_words():
    trie = {}
    for word in (b"the", b"then", b"cat", b"th"):
        word_trie.insert(trie, word)
    assert trie[ord("c")] == b"cat"
    assert set(trie[ord("t")][ord("h")]) == {ord("e"), 256}


def test_columns_of_ids_and_texts(spark, path, library):
    texts = [None, *ODD, *ODD]
    rows = [(i, t, b"extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids binary")
    ids = docs.select("doc_id", "text", word_trie.encode_texts(path)("text").alias("found"))
    for row in ids.select("*", word_trie.decode_ids(path)("found").alias("back")).collect():
        assert row.back == (row.text or "")
        assert np.frombuffer(row.found, "<u4").tolist() == library.encode(
            row.text or "", add_special_tokens=False).ids
    assert ids.limit(0).select(word_trie.decode_ids(path)("found")).count() == 0

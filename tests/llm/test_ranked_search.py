"""Ranked search against brute force. All texts are made up."""

import os
import random
import re
from collections import Counter
from math import floor, log

import duckdb
import numpy as np
import pytest

from cohortkit.llm import queries, ranked_search


def brute(docs, items, k=10):
    """Scores of all documents for all items, straight from the formula."""
    terms = lambda text: [t for t in re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub(
        "[A-Z]", lambda m: m.group().lower(), text or ""))]
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, c) for doc, c in counted if c]
    words = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scored = []
        for doc, c in counted:
            spread = 10 + 90 * sum(c.values()) * len(counted) // words
            score = sum(floor(1000 * log((2 * len(counted) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * spread)) for t in wanted & c.keys())
            if score > 0:
                scored.append((-score, doc is None, doc))
        scored.sort()
        rows += [(item, i, doc, -score) for i, (score, _, doc) in enumerate(scored[:k], 1)]
    return Counter(rows)


def frames(spark, docs, items):
    """Both tables with extra columns named like results."""
    return (spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, score int, item string"),
            spark.createDataFrame([(*i, 2, "y") for i in items], "item_id string, text string, rank int, doc string"))


@pytest.mark.parametrize("block_bytes", [ranked_search.BLOCK_BYTES, 200])
def test_search_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "THE", "the", "中文"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.06)), 64)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " .,! "), (403, "w1 " * 50_000), (None, "w2 w3 w4 only here"),
             (404, docs[0][1]), (405, docs[0][1]), (405, docs[0][1])]
    items = [(f"q{i}", text(12)) for i in range(20)] + [
        ("none", None), ("blank", " -- "), ("new", "unseen"), ("q0", "extra w5"), (None, "the w7"),
        ("here", "only here, only")]
    found = ranked_search.search(*frames(spark, docs, items))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == brute(docs, items)


def test_empty_tables(spark):
    docs, items = frames(spark, [(1, "a b")], [("q", "a")])
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_best_documents_equal_a_full_sum():
    rng = np.random.default_rng(5)
    for case in range(300):
        documents = int(rng.integers(1, 5_000))
        sums, lists = np.zeros(documents, np.int64), []
        for share in rng.choice([0.001, 0.01, 0.1, 0.5, 0.9], int(rng.integers(1, 12))):
            places = np.flatnonzero(rng.random(documents) < share).astype(np.int32)
            if len(places):
                scores = rng.integers(1, int(rng.choice([3, 50, 10_000])), len(places))
                sums[places] += scores
                lists.append((places, scores))
        least = int(rng.choice([1, max(1, sums.max() // 2)]))
        places, scores = ranked_search.best_documents(lists, documents, 10, least)
        order = np.lexsort((np.arange(documents), -sums))[:10]
        order = order[sums[order] >= least]
        assert places.tolist() == order.tolist()
        assert scores.tolist() == sums[order].tolist()


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(ranked_search, "_PIECE_BYTES", 7)
    total, found = ranked_search.count_terms("Ab ab, abc-ab longlonglonglong é! ab", {b"ab": 0, b"\xc3\xa9": 1})
    assert (total, found) == (7, {0: 4, 1: 1})


def test_search_equals_reference_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    expected = Counter(con.execute(ranked_search.SEARCH_SQL).fetchall())
    assert Counter(map(tuple, queries.benchmark_search(spark, root).collect())) == expected

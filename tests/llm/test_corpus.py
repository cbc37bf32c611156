"""Corpus preparation against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortkit.llm import (decontaminate, language, licences, near_duplicates, packing,
                           personal_data, quality, queries, repeated_lines, sharding, toxicity)
from cohortkit.llm.samples import id_remainder
from cohortkit.llm.tokens import encoder

SCHEMA = "doc_id bigint, text string, lang string, piece int, component_id string"
ODD = [None, "", "   \n", "one", "é ß", "x" * 200_000, "same text " * 30, "same text " * 30]


def frame(spark, texts, first=0):
    """Documents with extra columns named like results."""
    rows = [(first + i, t, "en", 7, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def documents():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary_path()


def sentences(seed, n, words=8):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(words))
            + "." for _ in range(n)]


@pytest.mark.parametrize("texts", [[], ODD], ids=["empty", "odd"])
def test_odd_and_empty_tables(spark, texts, vocabulary):
    docs = frame(spark, texts)
    n = len(texts)
    assert packing.pack_documents(docs, vocabulary).select("doc_id").distinct().count() == n
    assert sharding.assign_shards(docs, 3).count() == n
    assert near_duplicates.near_duplicate_groups(docs).count() == n
    assert repeated_lines.remove_repeated(docs).count() == n
    assert docs.select(personal_data.personal_data("text")).count() == n
    assert quality.assess(docs, quality.ALL_CONTENT).count() == n
    assert decontaminate.find_items(docs, spark.createDataFrame(
        [("a", "one"), ("b", None), (None, "")], "item_id string, text string")).count() == n
    assert licences.scan_licences(docs, licences.LicenceModel.fit(spark)).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert toxicity.fit_toxicity(docs, labels).score(docs).count() == n
    predicted = docs.select(language.language_of(language.fit_network(docs))("text").alias("p"))
    assert predicted.count() == n
    assert repeated_lines.without_repeated(docs).columns == docs.columns
    assert near_duplicates.one_of_each_group(docs).columns == docs.columns


def test_automaton_finds_every_window():
    rng = random.Random(3)
    for _ in range(500):
        window, letters = rng.choice([2, 3, 4]), [b"a", b"b", b"c"]
        items = [(str(i), rng.choices(letters, k=rng.randrange(0, 9))) for i in range(4)]
        text = rng.choices([*letters, b"z"], k=14)
        spans, found = decontaminate.Automaton(items, window).match(text)
        hit, named = set(), set()
        for name, item in items:
            size = min(window, len(item))
            for i in range(len(item) - size + 1) if size else ():
                for j in range(len(text) - size + 1):
                    if text[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        named.add(name)
        assert {i for a, b in spans for i in range(a, b + 1)} == hit and found == named


def test_benchmark_passages_are_cut_and_blocks_change_nothing(spark):
    item = "Déjà vu: the quick brown fox jumps over the lazy dog, twice a day"
    clean = " ".join(sentences(1, 6))
    docs = frame(spark, [f"{clean} {item}. {clean}", clean, item, None])
    items = spark.createDataFrame([("i1", item), ("i2", "unrelated words here"), ("i1", item)],
                                  "item_id string, text string")
    one, many = (decontaminate.find_items(docs, items, block_words=n).select(
        "doc.doc_id", "n_words", "n_hit", "places", "items").orderBy("doc_id").collect()
        for n in (1000, 3))
    assert one == many
    assert [r.n_hit for r in one] == [14, 0, 14, 0] and one[0]["items"] == ["i1"]
    left = {r.doc_id: r.text for r in decontaminate.remove_items(docs, items).collect()}
    assert left == {0: f"{clean} . {clean}", 1: clean, 3: None}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for base in range(12):
        words = " ".join(sentences(base, 10)).split()
        for _ in range(6):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(["new", "other"])
    texts += ["Tiny Text", "tiny text", "", None, "a b c d e f", "a b c d e f g"]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), g) for s, g in zip(sets, group)]


def test_different_texts_under_one_id_are_judged_apart(spark):
    a, b, c = (" ".join(sentences(seed, 12)) for seed in (51, 52, 53))
    rows = [(1, a), (5, a + " more"), (5, b), (7, c), (7, c), (None, a), (9, None), (8, b)]
    docs = spark.createDataFrame([(i, t, "en", 7, "z") for i, t in rows], SCHEMA)
    kept = near_duplicates.one_of_each_group(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(1, a), (5, b), (7, c), (7, c), (0, a), (9, "")])


def test_only_letters_are_letters():
    assert [language.has_letter(t) for t in ("½ ² ①", "12 _!", "1é", "中")] == [False, False, True, True]


def test_repeated_passage_leaves_only_its_first_copy(spark):
    passage = "\n".join(sentences(7, 30))
    own = ["\n".join(sentences(20 + i, 20)) for i in range(3)]
    docs = frame(spark, [own[0] + "\n" + passage, own[1] + "\n" + passage, own[2]])
    got = {r.doc.doc_id: r for r in repeated_lines.remove_repeated(docs).collect()}
    assert got[0].removed == got[2].removed == 0 and got[0].text == own[0] + "\n" + passage
    assert got[1].removed > 5 and got[1].text.startswith(own[1][:300])
    assert len(got[1].text) < len(own[1]) + len(passage) / 3


def test_short_passages_inside_other_lines_are_found(spark):
    rng = random.Random(4)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) + rng.choice(["", "", "", "", ",", "."])
                        for _ in range(words))
    texts = []
    for _ in range(200):
        passage = prose(rng.randrange(52, 71))
        texts += [f"{prose(rng.randrange(5, 90))} {passage} {prose(40)}" for _ in range(2)]
    got = repeated_lines.remove_repeated(frame(spark, texts)).select("doc.doc_id", "removed").collect()
    assert not any(r.removed for r in got if r.doc_id % 2 == 0)
    assert sum(r.removed > 0 for r in got if r.doc_id % 2) >= 0.9 * 200


def test_copies_without_punctuation_or_spaces_are_removed(spark):
    rng = random.Random(6)
    han = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(300))
    arabic = " ".join("".join(chr(rng.randrange(0x0627, 0x064A)) for _ in range(5)) for _ in range(80))
    docs = frame(spark, [han, arabic, han, arabic, arabic[:30], han[:9], han[:9]])
    left = {r.doc_id: r.text for r in repeated_lines.without_repeated(docs).collect()}
    assert left == {0: han, 1: arabic, 4: arabic[:30], 5: han[:9], 6: han[:9]}


def test_neighbouring_texts_do_not_move_chunks():
    texts = [t.encode() for t in (*sentences(8, 5, 60), "", " ", " a", "\u65e5\u672c" * 400, "x" * 9)]
    alone = [next(repeated_lines.chunks_of([t])) for t in texts]
    assert alone == list(repeated_lines.chunks_of(texts))
    assert all(places[0] == 0 and places[-1] == len(raw) for raw, places, _ in alone)


def test_mostly_repeated_documents_keep_what_only_they_hold(spark):
    first, added = "\n".join(sentences(31, 120)), "\n".join(sentences(32, 12))
    own = "\n".join(sentences(33, 20))
    docs = frame(spark, [first, first + "\n" + added, own + "\n" + added, None, "..."])
    left = {r.doc_id: r.text for r in repeated_lines.without_repeated(docs).collect()}
    assert left.keys() == {0, 1, 2, 3, 4} and left[0] == first
    assert len(left[1]) < 0.2 * len(first) and left[1].endswith(added[-600:])
    assert all(any(line in text for text in left.values() if text)
               for line in (first + "\n" + added + "\n" + own).split("\n"))


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]")


def test_plain_personal_data_matches_the_patterns():
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(digits[::-1])]
        return (kind == 0 or kind == 1 and all(int(p) < 256 for p in match.split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                or kind == 3 and 10 <= len(digits) <= 15)

    rng = random.Random(1)
    parts = ["1", "2", "0", "25", ".", "-", " ", "@", "a", "b.c", "+", "(", "4539148803436467", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 22)))
        want = [(*m.span(), k) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text)
                if valid(k, m[0])]
        assert personal_data.detect(text) == sorted(want, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("text,kind,found", [
    ("write to j.doe (at) mail (dot) example (dot) com now", "email", "j.doe (at) mail (dot) example (dot) com"),
    ("jоhn@exаmple.com ok", "email", "jоhn@exаmple.com"),
    ("call plus one five five five one two three four five six seven", "phone",
     "plus one five five five one two three four five six seven"),
    ("ip one nine two dot 168 dot 1 dot 1", "ip", "one nine two dot 168 dot 1 dot 1"),
    ("call plus 49 151 23456789 today", "phone", "plus 49 151 23456789"),
    ("call +49 one.five.one (two.three.four) five.six.seven", "phone",
     "+49 one.five.one (two.three.four) five.six.seven"),
])
def test_disguised_personal_data_maps_back_to_the_source(text, kind, found):
    spans = [(personal_data.KINDS[k], text[a:b]) for a, b, k, _ in personal_data.find_spans(text)]
    assert spans == [(kind, found)]


def test_disguises_are_found_whatever_else_the_text_holds():
    rng = random.Random(5)
    parts = ["plus ", "+", "49", "151", " ", ".", "-", "one", "Five", " dot ", "(dot)", " at ", "[at]", "@",
             "mail", "com", "23456789", "１", "192", "\n"]
    # One word of each disguise, far from the rest.
    signs = " ~ one ~ a dot b ~ (at) ~ а ~ plus 1 ~"
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 16)))
        with_signs = personal_data.find_spans(text + "\n~" + signs)
        assert personal_data.find_spans(text) == [s for s in with_signs if s[1] <= len(text)]


def test_packing_is_exact_and_tight(spark, vocabulary):
    texts = [" ".join(sentences(i, 1 + i * 7 % 90)) for i in range(120)] + [None, "", "<|endoftext|>"]
    pieces = packing.pack_documents(frame(spark, texts), vocabulary, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    exact = Tokenizer.from_file(vocabulary)
    for p in pieces:
        assert p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        by_doc[p.doc_id].append((p.piece, p.start, p.ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i])
        ids = [t for _, _, part in parts for t in part]
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(part) == 1024 for _, _, part in parts[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(by_sequence) <= 1.03 * sum(p.length for p in pieces) / 1024 + 1


def test_token_ids_agree_with_the_slower_encoder(vocabulary):
    encode, exact, rng = encoder(vocabulary), Tokenizer.from_file(vocabulary), random.Random(1)
    assert encode.ids("a <|endoftext|>").tolist()[-1] == 50256
    pool = [*map(chr, range(32, 127)), "<|endoftext|>", "\n", "\t", "é", "Ä", "ñ", "’", "漢", " ", "🙂", "  "]
    for _ in range(3000):
        text = "".join(rng.choices(pool, k=20))
        assert encode.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_smallest_capacity_cuts():
    rng = random.Random(2)
    for _ in range(200):
        sizes, parts = [rng.randrange(1, 20) for _ in range(8)], rng.randrange(1, 5)

        def largest(cuts):
            edges = [0, *cuts, len(sizes)]
            return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

        from itertools import combinations
        best = min(largest(c) for n in range(parts) for c in combinations(range(1, len(sizes)), n))
        cuts = sharding.smallest_capacity_cuts(sizes, parts)
        assert len(cuts) < parts and largest(cuts) == best


def test_shards_are_even_gapless_and_keep_equal_texts(spark, documents):
    rows = queries.balanced_shards(spark, documents).collect()
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values()) and len(slots) <= 40


def test_models_on_held_out_documents(spark, documents):
    docs, labels = (queries.read(spark, documents, t) for t in ("documents", "labels"))
    predicted = queries.language_predictions(spark, documents).join(docs, "doc_id").filter("held_out")
    right, total = predicted.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right >= 0.97 * total
    scored = queries.toxicity_scores(spark, documents).filter("held_out").join(labels, "doc_id")
    toxic, clean = scored.selectExpr("avg(if(toxic = 1, predicted, null))",
                                     "avg(if(toxic = 0, predicted, null))").first()
    assert toxic >= 0.7 and clean <= 0.05
    field = quality.fit_field(docs, labels.filter(id_remainder("doc_id", 2) == 0))
    checked = quality.assess(docs, field).join(labels.filter(id_remainder("doc_id", 2) == 1), "doc_id")
    wrong = checked.filter("NOT base_failed AND kept != (quality = 1)").count()
    assert wrong <= 0.03 * checked.count()


def test_quality_statistics_match_definitions():
    text = "# a b c\na b c\n\n# a b c\ndé | e"
    words = text.encode().split()
    assert quality.repeated_words(words) == 11
    assert quality.lines_of(text)[2] == 1 and len(words) == 14


@pytest.fixture(scope="module")
def licence_model(spark):
    return licences.LicenceModel.fit(spark)


def test_licence_notices(spark):
    texts = ["x\nReleased under the MIT License.", "the license of my car", "All rights reserved."]
    got = licences.scan_licences(frame(spark, texts), licences.LicenceModel.fit(spark))
    assert [(r.doc_id, r.line_no, r.licence) for r in got.orderBy("doc_id").collect()] == [
        (0, 1, "mit"), (1, 0, "unknown"), (2, 0, "all-rights-reserved")]


def test_wrapped_licence_notices_are_read_whole(spark, licence_model):
    header = ("This {} is free software: you can redistribute it and/or modify\n"
              "it under the terms of the GNU {}General Public License as published by\n"
              "the Free Software Foundation, either version 3 of the License, or\n"
              "(at your option) any later version.")
    lists = ("The programs in this folder are released under the MIT License\n"
             "The texts in this folder are licensed under CC BY 4.0")
    shared = ("This work is licensed under a Creative Commons\n"
              "Attribution-NonCommercial 4.0 International License.")
    texts = [header.format("program", ""), "Title\n\n# " + header.format("library", "Lesser ").replace("\n", "\n# "),
             lists, shared]
    got = licences.scan_licences(frame(spark, texts), licence_model).orderBy("doc_id", "line_no").collect()
    assert [(r.doc_id, r.line_no, r.licence) for r in got] == [
        (0, 0, "gpl"), (1, 2, "lgpl"), (2, 0, "mit"), (2, 1, "cc-by"), (3, 0, "cc-by-nc")]
    assert got[0].line == texts[0].replace("\n", " ")


def test_notices_that_only_name_the_licence(spark, licence_model):
    texts = ["Text is available under CC BY-SA 4.0.", "Distributed under the GNU GPL v3",
             "You may use it under Apache 2.0.", "Available under the MPL", "BSD, 3 clauses", "CC0",
             "Er kam MIT dem Auto."]
    got = licences.scan_licences(frame(spark, texts), licence_model).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == [0, 1, 2, 3, 4, 5]
    assert [r.licence for r in got[:3]] == ["cc-by-sa", "gpl", "apache"]

"""Removal of benchmark passages from training texts.

The words of all benchmark items form one generalised suffix automaton: following a text's
words through it gives, at every word, the longest run ending there that some item contains.
A run of ``WINDOW`` words of an item (all its words, if it has fewer) found in a text counts
as a hit. Items are read in blocks of bounded size. Each has an automaton and a pass over the
texts of its own, so any number of items can be checked against all texts.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.session import Scratch

WINDOW = 10
BLOCK_WORDS = 1_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)}
_NORMAL = bytes(b if b in _WORD_BYTES else 32 for b in range(256)).lower()
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())),
                    ("places", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[bytes]:
    return text.encode().translate(_NORMAL).split() if text else []


class Automaton:
    """Suffix automaton of several word sequences, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        paths = []
        for _, item in items:
            last, path = 0, []
            for word in item:
                last = self._extend(last, word)
                path.append(last)
            paths.append(path)
        # ends[state]: (window length, item ids) of the windows that are suffixes of its runs.
        found: dict[int, dict[int, set[str]]] = {}
        for (name, item), path in zip(items, paths):
            size = min(window, len(item))
            for state in path[size - 1:] if size else ():
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                found.setdefault(state, {}).setdefault(size, set()).add(name)
        self.ends: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self._length.__getitem__):
            own = tuple((n, frozenset(names)) for n, names in found.get(state, {}).items())
            self.ends[state] = own + self.ends[self._link[state]]

    def _new(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self._length.append(length)
        self._link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word`` whose longest run is one word longer
        than that of ``state``, made by splitting if needed."""
        target = self.next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        copy = self._new(self._length[state] + 1, self._link[target], dict(self.next[target]))
        self._link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self._link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self._length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._split(last, word)
        return state

    def match(self, text: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged ``[first, last]`` word spans of ``text`` inside windows, and the items hit."""
        moves, links, lengths, ends = self.next, self._link, self._length, self.ends
        spans: list[list[int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(text):
            to = moves[state].get(word)
            while to is None and state:
                state = links[state]
                matched = lengths[state]
                to = moves[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            for size, names in ends[state]:
                if size <= matched:
                    items |= names
                    add_span(spans, i - size + 1, i)
        return spans, items


def add_span(spans: list[list[int]], first: int, last: int) -> None:
    """Add a span that ends at or after all of ``spans``, merging those it meets."""
    while spans and spans[-1][1] >= first - 1:
        first = min(first, spans.pop()[0])
    spans.append([first, last])


def places_of(text: str, spans: list[list[int]]) -> list[int]:
    """Start and end, in UTF-8 bytes, of each span of words in turn."""
    found = [m.span() for m in _WORD.finditer(text.encode())] if spans else []
    return [x for first, last in spans for x in (found[first][0], found[last][1])]


def _matcher(shared, window: int):
    @F.arrow_udf("struct<n_words: bigint, spans: array<int>, places: array<int>, "
                 "items: array<string>>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(shared.value, window)
        for batch in batches:
            found = []
            for text in batch.to_pylist():
                own = words(text)
                spans, items = automaton.match(own)
                found.append({"n_words": len(own), "spans": [x for s in spans for x in s],
                              "places": places_of(text, spans),
                              "items": sorted(items)})
            yield pa.array(found, _FOUND)
    return match


def _merge(*columns: pa.Array) -> pa.Array:
    """Spans found with several blocks of items, merged."""
    out = []
    for lists in zip(*(c.to_pylist() for c in columns)):
        spans: list[list[int]] = []
        for last, first in sorted((s[i + 1], s[i]) for s in lists for i in range(0, len(s), 2)):
            add_span(spans, first, last)
        out.append([x for s in spans for x in s])
    return pa.array(out, pa.list_(pa.int32()))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW,
               text_column: str = "text", item_id: str = "item_id", item_text: str = "text",
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` as the struct column ``doc`` with ``n_words``, ``spans`` (first and last word
    of each hit passage in turn, counted from 0), ``n_hit`` (words in them), ``places`` (start
    and end in UTF-8 bytes of passages that cover them) and ``items`` (sorted distinct ids of
    the items found).

    Null or empty texts have no words, and such items match nothing; repeated rows give
    repeated results. An item without an id is reported under the empty string.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark")
    asked = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                         F.col(item_text).alias("text"))
    n_words = asked.agg(F.sum(F.regexp_count("text", F.lit(_WORD.pattern.decode())))).first()[0] or 0
    blocks = -(-n_words // block_words) or 1
    merge = F.arrow_udf(_merge, T.ArrayType(T.IntegerType()))
    out = docs.select(F.struct("*").alias("doc"))
    for number in range(blocks):
        # One block of items at a time is on the driver and in the tasks.
        block = asked.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == number)
        match = _matcher(spark.sparkContext.broadcast(
            [(name, words(text)) for name, text in block.collect()]), window)
        found = out.withColumn("found", match(F.col("doc").getField(text_column)))
        if number == 0:
            out = found.select("doc", "found.*")
        else:
            out = found.select("doc", "n_words", *[merge(c, f"found.{c}").alias(c) for c in ("spans", "places")],
                               F.array_union("items", "found.items").alias("items"))
        if number + 1 < blocks:
            out = scratch.store(out, f"block-{number}")
            scratch.remove(f"block-{number - 1}")
    out = out.withColumn("items", F.array_sort("items"))
    # Odd places hold the last words: sum(last - first + 1).
    n_hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x + 1).otherwise(-x)),
                        F.lit(0), lambda a, x: a + x)
    return out.withColumn("n_hit", n_hit.cast("long"))


def _without(text: Column, places: Column) -> Column:
    """``text`` without the byte ranges whose starts and ends ``places`` lists in turn."""
    raw = text.cast("binary")
    edges = F.concat(F.array(F.lit(0)), places, F.array(F.octet_length(text)))
    kept = F.transform(F.sequence(F.lit(0), F.size(edges) - 2, F.lit(2)),
                       lambda i: F.substring(raw, F.get(edges, i) + 1,
                                             F.get(edges, i + 1) - F.get(edges, i)))
    return F.aggregate(kept, F.lit(b""), lambda all_, part: F.concat(all_, part)).cast("string")


def remove_items(docs: DataFrame, items: DataFrame, max_share: float = 0.5,
                 text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the passages found in ``items``; documents with more than
    ``max_share`` of their words in such passages are dropped whole."""
    found = find_items(docs, items, text_column=text_column, **options)
    kept = found.filter(F.col("n_hit") <= max_share * F.col("n_words"))
    text = F.col("doc").getField(text_column)
    text = F.when(F.col("n_hit") > 0, _without(text, F.col("places"))).otherwise(text)
    return kept.select(*[text.alias(c) if c == text_column else F.col("doc").getField(c).alias(c)
                         for c in docs.columns])

"""The best documents for each item of a set of queries, by term weights.

Documents are stored as posting lists of the queries' terms, a few thousand documents a row.
Within a row, a query's short lists are summed term by term. The sums then count as one more
list with a known maximum, beside the long lists, and documents are taken in order: lists
whose maxima together cannot lift a document among the best are only looked up for documents
that others have found, and are skipped in between.

A query of any number of items works in blocks of bounded size, each with its own pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cohortkit.session import Scratch

#: Bytes of query terms, with 16 for each, that one pass looks for.
BLOCK_BYTES = 16_000_000
#: Documents, and postings, that one row of the index holds at most.
INDEX_DOCUMENTS, INDEX_POSTINGS = 8_192, 2_000_000
#: Lists with at most one posting in so many documents are summed term by term.
SHORT_SHARE = 32
#: Documents that are scored together.
RUN_DOCUMENTS = 1_024

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE_BYTES = 1 << 20

#: What :func:`search` finds for the tables ``documents`` and ``benchmark``, with ``k`` 10.
SEARCH_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (
    SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths
), postings AS (
    SELECT term, doc_id, count(*) AS tf FROM terms GROUP BY term, doc_id
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, docs
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf)
        // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""

#: Places and scores in a row of the index; the places rise.
Postings = tuple[np.ndarray, np.ndarray]


def terms_of(text: Column) -> Column:
    """The distinct terms of a text: runs of letters, digits and characters beyond ASCII,
    with A-Z lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(
        lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1)))


def count_terms(text: str | None, wanted: dict[bytes, int]) -> tuple[int, Counter]:
    """How many terms a text has, and how often each wanted one."""
    data = (text or "").encode().lower()
    total, found, start = 0, Counter(), 0
    while start < len(data):
        gap = _GAP.search(data, start + _PIECE_BYTES)
        end = gap.start() if gap else len(data)
        terms = _TERM.findall(data, start, end)
        total += len(terms)
        found.update(map(wanted.get, terms))
        start = end
    found.pop(None, None)
    return total, found


def _index_row(ids: list, totals: list[int], found: list[Counter], schema: pa.Schema) -> pa.RecordBatch:
    """One row of the index: posting lists by term, each in order of the documents' ids."""
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
    sizes = [len(found[i]) for i in order]
    place = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    term = np.fromiter((t for i in order for t in found[i]), np.int32, len(place))
    times = np.fromiter((n for i in order for n in found[i].values()), np.int32, len(place))
    by_term = np.argsort(term, kind="stable")
    terms, counts = np.unique(term, return_counts=True)
    values = [[ids[i] for i in order], [totals[i] for i in order], sum(n > 0 for n in totals),
              sum(totals), terms, counts, place[by_term].tobytes(), times[by_term].tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema.types)],
                                      schema=schema)


def _index(wanted: dict[bytes, int], schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, totals, found, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                total, counts = count_terms(text, wanted)
                ids.append(doc)
                totals.append(total)
                found.append(counts)
                size += len(counts)
                if len(ids) == INDEX_DOCUMENTS or size >= INDEX_POSTINGS:
                    yield _index_row(ids, totals, found, schema)
                    ids, totals, found, size = [], [], [], 0
        if ids:
            yield _index_row(ids, totals, found, schema)
    return run


def best_documents(lists: list[Postings], documents: int, k: int, least: int) -> Postings:
    """The ``k`` places with the highest sums over the lists, and the sums, highest first and
    equal ones by place; only sums of at least ``least``, which must be above 0."""
    short = [x for x in lists if len(x[0]) * SHORT_SHARE <= documents]
    rest = [x for x in lists if len(x[0]) * SHORT_SHARE > documents]
    if short:
        sums = np.zeros(documents, np.int64)
        for places, scores in short:
            sums[places] += scores
        places = np.flatnonzero(sums)
        if len(places):
            rest.append((places, sums[places]))
        if len(places) >= k:
            least = max(least, int(np.partition(sums[places], -k)[-k]))
    rest.sort(key=lambda x: x[1].max())
    # The most that a document can score which only the lists up to here hold.
    reach = np.cumsum([x[1].max() for x in rest])
    best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, documents, RUN_DOCUMENTS):
        leading = int(np.searchsorted(reach, least))
        if leading == len(rest):
            break
        parts = []
        for places, scores in rest[leading:]:
            a, b = np.searchsorted(places, (start, start + RUN_DOCUMENTS))
            parts.append((places[a:b], scores[a:b]))
        found = np.unique(np.concatenate([places for places, _ in parts]))
        total = np.zeros(len(found), np.int64)
        for places, scores in parts:
            total[np.searchsorted(found, places)] += scores
        for i in reversed(range(leading)):
            able = total + reach[i] >= least
            found, total = found[able], total[able]
            places, scores = rest[i]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            total += np.where(places[at] == found, scores[at], 0)
        able = total >= least
        found = np.concatenate([best[0], found[able]])
        total = np.concatenate([best[1], total[able]])
        first = np.lexsort((found, -total))[:k]
        best = found[first], total[first]
        if len(first) == k:
            least = int(best[1][-1])
    return best


def _rank(items: list[tuple[object, list[int]]], weights: np.ndarray, held: int, words: int,
          k: int, schema: pa.Schema) -> Callable:
    """The best documents of each item among those that a task reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in items]
        for row in (row for batch in batches for i in range(batch.num_rows)
                    for row in batch.slice(i, 1).to_pylist()):
            terms, counts = row["terms"], row["counts"]
            if not terms:
                continue
            places, times = (np.frombuffer(row[c], np.int32) for c in ("places", "times"))
            spread = np.array([10 + 90 * n * held // words for n in row["lengths"]])[places]
            scores = np.repeat(weights[terms], counts) * (
                1_000_000_000 * times.astype(np.int64) // (1_000 * times.astype(np.int64) + 8 * spread))
            ends = np.cumsum(counts)
            lists = {t: (places[a:b], scores[a:b])
                     for t, a, b in zip(terms, ends - counts, ends) if weights[t]}
            ids = row["ids"]
            for own, (_, wanted) in zip(best, items):
                found = best_documents([lists[t] for t in wanted if t in lists], len(ids), k,
                                       -own[-1][0] if len(own) == k else 1)
                if len(found[0]):
                    own += [(-int(s), ids[p] is None, ids[p]) for p, s in zip(*found)]
                    own.sort()
                    del own[k:]
        rows = [(item, doc, -score) for (item, _), own in zip(items, best) for score, _, doc in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(zip(*rows), schema.types)] if rows
            else [pa.array([], t) for t in schema.types], schema=schema)
    return run


def _first(rows: DataFrame, keys: list, k: int) -> DataFrame:
    """The ``k`` best rows of each key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id",
           item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: its id, ``rank`` from 1, the
    document's id and ``score``; equal scores by rising id.

    A term weighs more the fewer documents hold it, counts less with each repeat in a
    document, and less in longer documents. Texts that are null or have no terms find
    nothing and are not found. Items with equal ids count as one with the terms of all.
    Repeated documents are ranked one by one, those without an id last among equals.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "search")
    asked = scratch.store(items.select(F.col(item_column).alias("item"), F.explode(
        terms_of(F.col(text_column))).alias("term")).distinct(), "terms")
    size = asked.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    kind = {"doc": docs.schema[id_column].dataType.simpleString(),
            "item": items.schema[item_column].dataType.simpleString()}
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    index_type = (f"ids array<{kind['doc']}>, lengths array<bigint>, held bigint, words bigint, "
                  "terms array<int>, counts array<bigint>, places binary, times binary")
    found_type = f"item {kind['item']}, doc {kind['doc']}, score bigint"
    tops = []
    for block in range(blocks):
        # At most BLOCK_BYTES of terms reach the driver and the tasks at once.
        terms_by_item: dict = {}
        wanted: dict[bytes, int] = {}
        for item, term in asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            terms_by_item.setdefault(item, []).append(
                wanted.setdefault(term.encode(), len(wanted)))
        index = scratch.store(texts.mapInArrow(
            _index(wanted, _arrow(index_type)), index_type), f"index-{block}")
        held, words = index.agg(F.sum("held"), F.sum("words")).first()
        weights = np.zeros(len(wanted), np.int64)
        for term, n in (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                        .groupBy("t.terms").agg(F.sum("t.counts")).collect()):
            weights[term] = floor(1_000 * log((2 * held + 2) / (2 * n + 1)))
        ranked = index.drop("held", "words").mapInArrow(
            _rank(list(terms_by_item.items()), weights, held, words, k, _arrow(found_type)),
            found_type)
        # A first cut in many groups, so that no task reads what all tasks found for an item.
        some = _first(ranked, ["item", F.pmod(F.xxhash64("doc"), F.lit(64))], k)
        tops.append(scratch.store(_first(some, ["item"], k), f"top-{block}"))
        scratch.remove(f"index-{block}")
    scratch.remove("terms")
    result = tops[0]
    for top in tops[1:]:
        result = result.union(top)
    return result.select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column),
                         "score")


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(columns))

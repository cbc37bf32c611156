"""Removal of passages that many documents share, wherever they start.

A text is read as lines, which are also broken after each clause and after some words, so that
texts without punctuation have lines too. A rolling hash over the last two lines decides
where a chunk ends: where it is smaller than at the line ends next to it. Only nearby lines
decide, so two texts that share a passage cut it at the same places whatever stands around it.
Chunks that occur more than once anywhere are found by grouping the chunks' own bytes; the copy
in the document with the smallest id stays. Elsewhere, neighbouring repeated chunks are removed
if together they are long enough.

Chunks are counted per task before they are shuffled, and documents learn of repeated chunks
through a join of 64-bit digests, which a second digest of the same size confirms. Repeats
within one document need no such search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.words import blocks, mix

MIN_WORDS = 10
#: A line also ends after one in so many words.
WORDS_PER_BREAK = 6
#: Anything but white space and punctuation.
_WORDS_REMAIN = r"[^\s\p{Z}\p{P}]"
#: The seed of Spark's ``xxhash64``, and the one it uses after a text that gives a second digest.
_SEED, _SECOND = 42, "second"
_SECOND_SEED = xxhash.xxh64_intdigest(_SECOND.encode(), _SEED)

_CLAUSE_END = np.isin(np.arange(256), list(b".!?,;:"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
_VALUE = np.random.default_rng(11).integers(1, 2**32, 256, dtype=np.uint32)
_VALUE[_SPACE] = 0
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _word_starts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and which of them are single characters of scripts without spaces
    (Thai, Lao, kana and Han)."""
    space = _SPACE[text]
    first = ~space
    first[1:] &= space[:-1]
    single = (text >= 0xE3) & (text <= 0xE9)
    single[:-1] |= (text[:-1] == 0xE0) & (text[1:] >= 0xB8) & (text[1:] <= 0xBB)
    starts = np.flatnonzero(first | single)
    return starts, single[starts]


def _cut(texts: list[bytes]) -> Iterator[tuple[list[int], list[int]]]:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, single = _word_starts(text)
    before = np.concatenate([[0], np.cumsum(2 - single)])
    cut = np.zeros(0, np.int64)
    if len(starts):
        values = np.add.reduceat(_VALUE[text], starts).astype(np.uint64)
        ends = mix(values[1:] + values[:-1] * _PRIME) % np.uint64(WORDS_PER_BREAK) == 0
        ends |= _CLAUSE_END[text[starts[1:] - 2]] & _SPACE[text[starts[1:] - 1]]
        after = np.searchsorted(starts, np.flatnonzero(text == 10))
        ends[after[(after > 0) & (after < len(starts))] - 1] = True
        lines = np.concatenate([[0], np.flatnonzero(ends) + 1])  # by their first words
        own = mix(np.add.reduceat(values, lines))
        rolling = mix(own[1:] + own[:-1] * _PRIME)  # at the ends of lines 1, 2, ...
        least = (rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] < rolling[2:])
        of = np.searchsorted(offsets, starts[lines], "right")
        cut = lines[3:][least & (of[3:] == of[:-3])]  # four lines of one text decide
    places = starts[cut]
    cuts = np.searchsorted(places, offsets).tolist()
    edges = before[np.searchsorted(starts, offsets)]
    for i, length in enumerate(lengths.tolist()):
        inside = slice(cuts[i], cuts[i + 1])
        yield ([0, *(places[inside] - offsets[i]).tolist(), length],
               [0, *(before[cut[inside]] - edges[i]).tolist(), int(edges[i + 1] - edges[i])])


def chunks_of(texts: Iterable[bytes | None]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Each text, where its consecutive chunks start, with its end, and twice the words before
    each of these places. A character of a script without spaces is half a word."""
    for group in blocks(texts):
        for raw, (places, words) in zip(group, _cut(group)):
            yield raw, places, words


def _digest(chunk: bytes, seed: int = _SEED) -> int:
    digest = xxhash.xxh64_intdigest(chunk, seed)
    return digest - (digest >> 63 << 64)


def _pieces(texts: pa.Array) -> Iterator[Iterator[bytes]]:
    """The chunks of each text without white space around them."""
    for raw, places, _ in chunks_of(texts.cast(pa.binary()).to_pylist()):
        yield filter(None, (raw[a:b].strip() for a, b in zip(places, places[1:])))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _chunks(texts: pa.Array) -> pa.Array:
    chunks = [list(set(pieces)) for pieces in _pieces(texts)]
    return pa.array(chunks, pa.list_(pa.binary())).cast(pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _digests(texts: pa.Array) -> pa.Array:
    return pa.array([list(set(map(_digest, pieces))) for pieces in _pieces(texts)],
                    pa.list_(pa.int64()))


def without_chunks(raw: bytes, places: list[int], words: list[int],
                   elsewhere: Iterable[int]) -> tuple[bytes, int]:
    """A text without the chunks that ``elsewhere`` names by their second digest or that stand
    earlier in it, and how many were removed. Runs of fewer than MIN_WORDS words stay."""
    kept, at, removed, seen = [], 0, 0, set(elsewhere)
    run = None  # the first of the present run of repeated chunks
    for i, start in enumerate(places):
        chunk = raw[start:places[i + 1]].strip() if i + 1 < len(places) else None
        name = chunk and _digest(chunk, _SECOND_SEED)
        if chunk and name in seen:
            run = i if run is None else run
        elif run is not None:
            if words[i] - words[run] >= 2 * MIN_WORDS:
                kept.append(raw[at:places[run]])
                at, removed = start, removed + i - run
            run = None
        seen.add(name)
    return b"".join([*kept, raw[at:]]), removed


_CLEANED = pa.struct([("text", pa.string()), ("removed", pa.int32()), ("left", pa.float64())])


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType()),
                           T.StructField("left", T.DoubleType())]))
def _clean(texts: pa.Array, elsewhere: pa.Array) -> pa.Array:
    texts, elsewhere = texts.to_pylist(), elsewhere.to_pylist()
    known = [i for i, text in enumerate(texts) if text and elsewhere[i] is not None]
    out = [{"text": text, "removed": 0, "left": 1.0} for text in texts]
    for i, (raw, places, words) in zip(known, chunks_of(texts[i].encode() for i in known)):
        new, removed = without_chunks(raw, places, words, elsewhere[i])
        if removed:
            out[i] = {"text": new.decode(), "removed": removed, "left": len(new) / len(raw)}
    return pa.array(out, _CLEANED)


def find_repeated(docs: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(digest, second, keeper)`` of every chunk that more than one row holds."""
    chunks = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.explode(_chunks(text_column)).alias("chunk"))
    counted = chunks.groupBy("chunk").agg(F.min("id").alias("keeper"), F.count("*").alias("n"))
    return counted.filter("n > 1").select(
        F.xxhash64("chunk").alias("digest"), F.xxhash64(F.lit(_SECOND), "chunk").alias("second"), "keeper")


def remove_repeated(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``docs`` as the struct column ``doc`` with the cleaned ``text``, the number of chunks
    ``removed`` and the share of bytes ``left``.

    Null and empty texts and rows without an id stay as they are. Rows that share an id count
    as one document: a chunk it keeps stays in each of them.
    """
    repeated = find_repeated(docs, id_column, text_column)
    held = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.explode(_digests(text_column)).alias("digest"))
    marks = held.join(repeated, "digest").filter("keeper != id").groupBy("id").agg(
        F.collect_set("second").alias("elsewhere"))
    rows = docs.select(F.struct("*").alias("doc"))
    marked = rows.join(marks, F.col("doc").getField(id_column) == F.col("id"), "left")
    elsewhere = F.when(F.col("doc").getField(id_column).isNotNull(),
                       F.coalesce("elsewhere", F.array().cast("array<bigint>")))
    cleaned = _clean(F.col("doc").getField(text_column), elsewhere)
    return marked.select("doc", cleaned.alias("c")).select("doc", "c.*")


def without_repeated(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``docs`` with cleaned texts; documents of which no words remain are dropped.

    What remains stays however little it is, as it may be the only copy of its words.
    """
    cleaned = remove_repeated(docs, id_column, text_column).filter(
        (F.col("removed") == 0) | F.col("text").rlike(_WORDS_REMAIN))
    return cleaned.select(*[F.col("text").alias(c) if c == text_column
                            else F.col("doc").getField(c).alias(c) for c in docs.columns])

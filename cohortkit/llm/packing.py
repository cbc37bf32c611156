"""Packing of tokenised documents into training sequences of fixed capacity.

Every document is encoded with an end token. A document longer than a sequence is cut into
full pieces, which fill a sequence each, and a shorter first piece. First pieces are dealt
by a hash into groups of bounded size, and each group is packed on its own, so packing
spreads over the cluster and wastes at most about one sequence per group.

Within a group, pieces first go, longest first, to the fullest sequence that still takes
them. A local search then empties sequences: it takes the emptiest one and moves a piece of
it, or exchanges one or two of its pieces for a shorter one, into a fuller sequence, always
with the largest gain. Every step raises the sum of squared fills, so the search ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
GROUP_ROWS = 20_000


def _best_fit(lengths: list[int], capacity: int) -> list[int]:
    """The sequence of each piece when it goes to the fullest one with room for it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    home, used = [], 0
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place, used = capacity, used, used + 1
        home.append(place)
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return home


def _reach(sums: np.ndarray, capacity: int) -> np.ndarray:
    """For each size up to ``capacity``, the largest of ``sums`` that is not above it."""
    table = np.zeros(capacity + 1, np.int64)
    sums = sums[sums <= capacity]
    table[sums] = sums
    return np.maximum.accumulate(table)


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence number, from 0 without gaps, of each piece. Lengths are 1 to ``capacity``."""
    lengths = np.asarray(lengths, np.int64)
    if not len(lengths):
        return lengths
    longest_first = np.argsort(-lengths, kind="stable")
    home = np.empty(len(lengths), np.int64)
    home[longest_first] = _best_fit(lengths[longest_first].tolist(), capacity)
    fill = np.bincount(home, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    stuck = np.zeros(len(fill), bool)
    while (fill > 0).sum() > fewest:
        open_ = (fill > 0) & (fill < capacity) & ~stuck
        if not open_.any():
            break
        giver = int(np.where(open_, fill, capacity + 1).argmin())
        while fill[giver]:
            own = np.flatnonzero(home == giver)
            kinds, counts = np.unique(lengths[own], return_counts=True)
            room = np.where(fill >= fill[giver], capacity - fill, 0)
            room[giver] = 0
            room[fill == 0] = 0
            singles = _reach(kinds, capacity)
            pairs = np.add.outer(kinds, kinds)
            np.fill_diagonal(pairs, np.where(counts > 1, 2 * kinds, capacity + 1))
            doubles = _reach(pairs.ravel(), capacity)
            moved = singles[room]
            limit = np.where(room[home] > 0, lengths + room[home], 0)
            one, two = singles[limit] - lengths, doubles[limit] - lengths
            gains = (moved.max(), one.max(), two.max())
            if max(gains) <= 0:
                stuck[giver] = True
                break
            way = int(np.argmax(gains))
            if way == 0:
                taker, back, size = int(moved.argmax()), None, int(gains[0])
            else:
                back = int((one, two)[way - 1].argmax())
                taker, size = int(home[back]), int(gains[way] + lengths[back])
            if way < 2:
                given = [own[lengths[own] == size][0]]
            else:
                a, b = np.argwhere(pairs == size)[0]
                given = [own[lengths[own] == kinds[a]][0], own[lengths[own] == kinds[b]][-1]]
            home[given] = taker
            if back is not None:
                home[back] = giver
            fill[taker] += gains[way]
            fill[giver] -= gains[way]
    return np.unique(home, return_inverse=True)[1]


def _encode(path: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                totals, sums, ids = [], [], []
                for text in part.column("_text").to_pylist():
                    tokens = np.append(encode.ids(text or ""), np.uint32(end_id))
                    cut = (len(tokens) - 1) % capacity + 1
                    pieces = [tokens[:cut], *tokens[cut:].reshape(-1, capacity)]
                    totals.append(len(tokens))
                    sums.append([zlib.crc32(p.astype("<u4").tobytes()) for p in pieces])
                    if with_ids:
                        ids.append(tokens.astype(np.int32))
                columns = [part.column("_id"), pa.array(totals, pa.int64()),
                           pa.array(sums, pa.list_(pa.int64()))]
                names = ["_id", "_total", "_sums"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("_ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def _pack_group(capacity: int):
    def run(group: pa.Table) -> pa.Table:
        number = group.column("_group")[0].as_py() << 36
        total = group.column("_total").to_numpy()
        first = (total - 1) % capacity + 1
        place = pack_lengths(first, capacity)
        order = np.argsort(place, kind="stable")
        ends = np.cumsum(first[order])
        starts = ends - first[order]
        begins = np.flatnonzero(np.diff(place[order], prepend=-1))
        offset = np.empty_like(first)
        offset[order] = starts - np.repeat(starts[begins], np.diff([*begins, len(order)]))
        full = (total - first) // capacity
        rest = place.max() + 1 + np.cumsum(full) - full
        return (group.append_column("_sequence", pa.array(number + place, pa.int64()))
                .append_column("_offset", pa.array(offset, pa.int64()))
                .append_column("_rest", pa.array(number + rest, pa.int64())))
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, with_ids: bool = False, id_column: str = "doc_id",
                   text_column: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per piece: the document's id, ``piece``, ``start``, ``length``, ``ids_crc32``
    of its token ids, and its ``sequence_id`` and ``offset`` there; with ``with_ids`` also
    the token ``ids``.

    A null text counts as an empty one, which is packed as its end token alone. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    groups = -(-docs.count() // group_rows) or 1
    id_type = docs.schema[id_column].dataType.simpleString()
    kept = f"_id {id_type}, _total bigint, _sums array<bigint>" + ", _ids array<int>" * with_ids
    encoded = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")) \
        .mapInArrow(_encode(tokenizer_path, capacity, end_id, with_ids), kept)
    dealt = encoded.withColumn("_group", F.pmod(F.xxhash64("_id", "_sums"), F.lit(groups)))
    packed = dealt.groupBy("_group").applyInArrow(
        _pack_group(capacity),
        kept + ", _group bigint, _sequence bigint, _offset bigint, _rest bigint")
    first = (F.col("_total") - 1) % capacity + 1
    is_first = F.col("piece") == 0
    pieces = packed.select("*", F.posexplode("_sums").alias("piece", "ids_crc32")).select(
        F.col("_id").alias(id_column), "piece",
        F.when(is_first, F.lit(0)).otherwise(first + (F.col("piece") - 1) * capacity)
        .cast("long").alias("start"),
        F.when(is_first, first).otherwise(capacity).cast("long").alias("length"), "ids_crc32",
        F.when(is_first, F.col("_sequence")).otherwise(F.col("_rest") + F.col("piece") - 1)
        .alias("sequence_id"),
        F.when(is_first, F.col("_offset")).otherwise(0).cast("long").alias("offset"),
        *(["_ids"] if with_ids else []))
    if with_ids:
        pieces = pieces.withColumn("ids", F.slice("_ids", F.col("start").cast("int") + 1,
                                                  F.col("length").cast("int"))).drop("_ids")
    return pieces

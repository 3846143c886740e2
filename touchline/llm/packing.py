"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths is planned: it has at most one count per length up to the
sequence length, whatever the corpus size. The plan says how many sequences get which lengths;
each piece then takes a planned slot by joining on its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import tokens
from touchline.llm import words as W
from touchline.llm.tables import Workspace

#: Ranks within a length are counted in groups of about this many pieces.
_GROUP = 4096
#: Slots are made in runs of this many, so that a frequent length spreads over tasks.
_RUN = 1 << 16


def _pieces(vocabulary: bytes, length: int, separator: int):
    """Rows (doc_id, piece, start, length, ids_crc32) of all documents."""
    end = np.array([separator], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_slices(batches, max_bytes=tokens.SLICE_BYTES):
            encoded = tokens.encode_marked_rows(data, offsets, vocabulary)
            row, piece, start, size, crc = [], [], [], [], []
            for i, (a, z) in enumerate(zip(encoded.first[:-1].tolist(), encoded.first[1:].tolist())):
                content = memoryview(encoded.ids[a:z].astype("<u4").tobytes() + end)
                total = z - a + 1
                edges = [0, *range(total % length or length, total + 1, length)] if total > length else [0, total]
                for number, (s, e) in enumerate(zip(edges[:-1], edges[1:])):
                    row.append(i)
                    piece.append(number)
                    start.append(s)
                    size.append(e - s)
                    crc.append(zlib.crc32(content[4 * s:4 * e]))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})
    return run


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram {length: count}.

    Returns rows (length, first_rank, copies, first_sequence, sequences, offset): from
    ``first_rank`` on, pieces of this length fill ``sequences`` sequences with ``copies`` each,
    starting at ``offset``. The last sequence of a row may stay partly unfilled.
    """
    # Alike sequences are one group: (sequences, [(length, copies, offset), ...]); by room left.
    room: dict[int, list[tuple[int, list]]] = {}
    rooms: list[int] = []

    def put(left: int, group: tuple[int, list]) -> None:
        if not room.setdefault(left, []):
            insort(rooms, left)
        room[left].append(group)

    for length in sorted(counts, reverse=True):
        todo = counts[length]
        while todo:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                number, slots = room[left].pop()
                if not room[left]:
                    rooms.pop(at)
            else:
                left, number, slots = capacity, -(-todo // (capacity // length)), []
            copies = min(left // length, todo)
            used = min(number, todo // copies)
            if slots and number > used:
                put(left, (number - used, slots))
            put(left - copies * length, (used, [*slots, (length, copies, capacity - left)]))
            todo -= used * copies
    rows, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for groups in room.values():
        for number, slots in groups:
            for length, copies, offset in slots:
                rows.append((length, ranks[length], copies, sequence, number, offset))
                ranks[length] += copies * number
            sequence += number
    return rows


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, separator: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a byte-level BPE
    tokenizer file. A document is its ids followed by ``separator``; a null or empty text is the
    separator alone. Only longer documents are cut, into pieces of ``length`` of which the first
    may be shorter. Rows that repeat a ``doc_id``, or have none, are packed like any other.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there, without gaps).
    """
    spark = docs.sparkSession
    work = Workspace(spark, "packing")
    pieces = work.keep(docs.select("doc_id", "text").mapInArrow(
        _pieces(tokens.read_vocabulary(vocabulary), length, separator),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")

    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = spark.createDataFrame([(n, 1 + c // _GROUP) for n, c in counts.items()], "length long, groups long")
    placed = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.expr("pmod(xxhash64(doc_id, piece), groups)")).drop("groups")
    before = (placed.groupBy("length", "group").count()
              .select("length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before")))
    in_group = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (placed.withColumn("place", F.row_number().over(in_group)).join(before, ["length", "group"])
              .withColumn("rank", F.col("before") + F.col("place") - 1).drop("group", "place", "before"))

    plan = spark.createDataFrame(plan_sequences(counts, length),
                                 "length long, first_rank long, copies long, first_sequence long, sequences long, at long")
    runs = plan.withColumn("run", F.explode(F.expr(f"sequence(0, copies * sequences - 1, {_RUN})")))
    slots = runs.withColumn("i", F.explode(F.expr(f"sequence(run, least(run + {_RUN}, copies * sequences) - 1)"))).select(
        "length", (F.col("first_rank") + F.col("i")).alias("rank"),
        (F.col("first_sequence") + F.expr("i div copies")).alias("sequence_id"),
        (F.col("at") + F.col("i") % F.col("copies") * F.col("length")).alias("offset"))
    return ranked.join(slots, ["length", "rank"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

"""Packing of tokenised documents into training sequences of a fixed length.

Every task tokenises its documents, cuts the long ones and packs the pieces of each batch by best fit.
Sequences that are nearly full are finished there. The others become items themselves: they are dealt into
groups of a limited size and packed again by best fit, round by round in ever fewer groups, until one group
is left or a round no longer helps. Only their numbers and lengths travel, never the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.llm.rows import column
from storewise.operators.keys import reliable_checkpoint
from storewise.sources.workspace import run_folder

LENGTH = 1024
#: Free places up to which a sequence counts as full.
SLACK = 4
#: Underfull sequences that one task packs at a time, on average.
GROUP = 50_000
#: A round that removes less than this share of the underfull sequences is the last.
LEAST_GAIN = 0.02

#: The character that stands for each byte in a byte-level vocabulary: its own if it is visible, else one from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
#: The units that such a vocabulary never joins: contractions, words, numbers, other marks and white space.
_UNITS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary whose ids follow the order of its merges, once per worker process.

    ``tokenizer`` is the JSON text that ``tokenizers`` reads; the ids are the same, in half the time. Names of
    special tokens within a text are ordinary text.
    """
    model = json.loads(tokenizer)["model"]
    merged = [model["vocab"][a + b] for a, b in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    ranks = {bytes(map(_BYTES.__getitem__, token)): number for token, number in model["vocab"].items()}
    return tiktoken.Encoding("texts", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens={})


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it for every item; longest first, each goes where it leaves the least room."""
    of, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0  # bit r of rooms: some bin has r places left
    for item in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into, bins = capacity, bins, bins + 1
        of[item], place[item] = into, capacity - room
        with_room[room - length].append(into)
        if room > length:
            rooms |= 1 << (room - length)
    return of, place


def cut(tokens: bytes, length: int) -> list[tuple[int, bytes]]:
    """(start, tokens) of the pieces of a document; all but the first have the full length."""
    size = len(tokens) // 4
    starts = [0, *range(size % length or length, size, length)]
    return [(a, tokens[4 * a : 4 * b]) for a, b in zip(starts, [*starts[1:], size], strict=True)]


def pack_texts(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = 2) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``length`` tokens.

    ``tokenizer`` is the JSON text of a byte-level tokenizer; the id ``end`` closes every document. Returns
    one row per piece of a document: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``tokens`` (little-endian 32-bit ids), ``sequence_id`` and ``offset``, its place there.
    Sequences have no gaps. A null text is an empty one and consists of the end mark. Repeated rows and null
    ids are documents like others; columns besides ``doc_id`` and ``text`` are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer).encode_ordinary
        bins = TaskContext.get().partitionId() << 33
        for batch in batches:
            pieces = [cut(np.array([*encode(t.as_py() or ""), end], "<u4").tobytes(), length) for t in batch.column(1)]
            counts = np.array([len(p) for p in pieces], np.int64)
            sizes = np.array([len(t) // 4 for p in pieces for _, t in p], np.int64)
            of, place = best_fit(sizes, length)
            filled = np.bincount(of, sizes).astype(np.int64)
            first = np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(pieces)), counts))),
                    pa.array((np.arange(len(sizes)) - first).astype(np.int32)),
                    pa.array(np.array([s for p in pieces for s, _ in p], np.int64)),
                    pa.array(sizes),
                    pa.array([t for p in pieces for _, t in p], pa.binary()),
                    pa.array(of + bins),
                    pa.array(place),
                    pa.array(filled[of]),
                ],
                names=["doc_id", "piece", "start", "length", "tokens", "bin", "place", "filled"],
            )
            bins += len(filled)

    rows = docs.select(column(docs, "doc_id").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, tokens binary, bin long, place long, filled long"
    rows.mapInArrow(fill, schema).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    result = ["doc_id", "piece", "start", "length", "tokens"]
    full = F.col("filled") >= length - SLACK
    underfull = pieces.where(~full & (F.col("place") == 0)).select("bin", "filled")  # one row each
    merged = merge_sequences(underfull, length)
    return (
        pieces.where(full)
        .select(*result, F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
        .unionAll(
            pieces.where(~full)
            .join(merged, "bin")
            .select(*result, "sequence_id", (F.col("shift") + F.col("place")).alias("offset"))
        )
    )


def merge_sequences(underfull: DataFrame, length: int, group: int = GROUP) -> DataFrame:
    """Pack the sequences ``bin``, each with ``filled`` places taken, into fewer ones.

    Returns ``bin``, the ``sequence_id`` that takes it in (the ``bin`` of its first part) and its ``shift`` there.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("bin", pa.int64()), ("filled", pa.int64())]))
        bins, sizes = (table.column(c).to_numpy() for c in ("bin", "filled"))
        of, shift = best_fit(sizes, length)
        first = np.zeros(of.max(initial=-1) + 1, np.int64)
        first[of[shift == 0]] = bins[shift == 0]
        filled = np.bincount(of, sizes).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (bins, first[of], shift, filled[of])], names=["part", "into", "by", "filled"]
        )

    places = underfull.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"))
    left, turn = underfull.count(), 0
    while left > 1:
        groups = -(-left // group)
        dealt = underfull.select("bin", "filled").repartition(groups, F.xxhash64("bin", F.lit(turn)))
        moved = reliable_checkpoint(dealt.mapInArrow(pack, "part long, into long, by long, filled long"))
        places = reliable_checkpoint(
            places.join(moved, F.col("sequence_id") == F.col("part"), "left").select(
                "bin",
                F.coalesce("into", "sequence_id").alias("sequence_id"),
                (F.col("shift") + F.coalesce("by", F.lit(0))).alias("shift"),
            )
        )
        underfull = moved.where((F.col("by") == 0) & (F.col("filled") < length - SLACK)).select(F.col("into").alias("bin"), "filled")
        before, left, turn = left, underfull.count(), turn + 1
        if groups == 1 or left > (1 - LEAST_GAIN) * before:
            break
    return places

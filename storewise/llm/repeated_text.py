"""Removal of long strings that occur more than once in the corpus.

Among the short strings within any long one, that with the least hash is its anchor, so equal long strings
have equal anchors at equal places. Anchors that occur once settle most of the corpus. Around the others,
the surroundings of equal anchors meet in a task, which compares all long strings that they hold. Texts are
never brought together, only these surroundings, and matches never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.sources.workspace import run_folder

LENGTH = 200  # bytes of a string that counts as repeated
ANCHOR = 64
STARTS = LENGTH - ANCHOR + 1  # places that an anchor can have in such a string
AROUND = LENGTH + STARTS - 1  # bytes that all strings with the same anchor cover
#: Text bytes per chunk, and surroundings compared by one task, on average.
CHUNK_BYTES, GROUP_ROWS = 8_000_000, 30_000

_MIX, _STEP = np.uint64(0xD6E8FEB86659FD93), 0x9E3779B97F4A7C15
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = pick(values[: len(values) - more], values[more:])
        done += more
    return values


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all long strings of a text."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, width = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * _MIX, 1
    hashes ^= hashes >> np.uint64(29)
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(pow(_STEP, width, 2**64)) + hashes[width:]
        width *= 2
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
    hashes ^= hashes >> np.uint64(32)
    edge = np.zeros(STARTS - 1, np.uint64)
    least = np.concatenate([edge, _slide(hashes, STARTS, np.minimum), edge])
    at = np.flatnonzero(_slide(least, STARTS, np.maximum) == hashes)
    return at, hashes[at].view(np.int64)


def _surroundings(text: bytes, at: int) -> tuple[int, bytes]:
    """What lies around an anchor, and how many bytes before it are missing in the text."""
    start = at - STARTS + 1
    return max(-start, 0), text[max(start, 0) : start + AROUND]


def _key(missing: int, around: bytes) -> bytes:
    return hashlib.blake2b(around, digest_size=16, salt=missing.to_bytes(8, "little")).digest()


def mark_repeated(found: pd.DataFrame) -> np.ndarray:
    """For each of the surroundings, which of its ``STARTS`` long strings occur more than once.

    ``found`` has ``anchor``, ``missing``, ``around`` and ``n``, how often these surroundings occur.
    """
    padded = [bytes(m) + bytes(a) for m, a in zip(found["missing"], found["around"], strict=True)]
    end = np.array([len(p) for p in padded])
    text = np.frombuffer(b"".join(p.ljust(AROUND, b"\0") for p in padded), np.uint8).reshape(-1, AROUND).T
    anchor = found["anchor"].to_numpy(np.int64).view(np.uint64) * _MIX
    missing, n = found["missing"].to_numpy(), found["n"].to_numpy()
    step, last = np.uint64(_STEP), np.uint64(pow(_STEP, LENGTH - 1, 2**64))
    marks, rolled = np.zeros((len(found), STARTS), bool), np.zeros(len(found), np.uint64)
    for i in range(LENGTH):
        rolled = rolled * step + text[i]
    for start in range(STARTS):
        whole = np.flatnonzero((missing <= start) & (start + LENGTH <= end))
        mixed = (rolled[whole] ^ rolled[whole] >> np.uint64(31)) * _MIX ^ anchor[whole]
        _, which = np.unique(mixed, return_inverse=True)
        marks[whole, start] = np.bincount(which, n[whole])[which] > 1 if len(whole) else False
        if start + 1 < STARTS:
            rolled = (rolled - text[start] * last) * step + text[start + LENGTH]
    return marks


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Cut every byte that belongs to a string of ``LENGTH`` bytes which also starts anywhere else.

    Returns ``doc_id``, the numbers of bytes, removed bytes and removed runs, the remaining bytes (``kept``,
    which may end within a character) and their SHA-256, one row per document. Texts are UTF-8 and are all
    judged as they came in, repeated rows included. A null text is empty. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-text")
    size = docs.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)).cast("int")
    texts = docs.select(chunk.alias("chunk"), "doc_id", "text")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_anchors(_raw(t))[1] for t in batch["text"]]
            yield pd.DataFrame(
                {"chunk": np.repeat(batch["chunk"], [len(a) for a in found]), "anchor": np.concatenate([*found, np.zeros(0, np.int64)])}
            )

    texts.select("chunk", "text").mapInPandas(anchors, "chunk int, anchor long").write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    repeated = found.groupBy("anchor").count().where("count > 1").select("anchor")
    asked = found.distinct().join(repeated, "anchor")

    def surroundings(of_chunk: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        anchors, seen = np.sort(wanted["anchor"].to_numpy(np.int64)), {}
        for text in map(_raw, of_chunk["text"]):
            at, hashes = find_anchors(text)
            for place, anchor in _among(at, hashes, anchors):
                missing, around = _surroundings(text, place)
                row = seen.setdefault((anchor, missing, around), [0])
                row[0] += 1
        chunk = of_chunk["chunk"].iloc[0] if len(of_chunk) else 0
        rows = [(chunk, a, m, t, n, _key(m, t)) for (a, m, t), (n,) in seen.items()]
        return pd.DataFrame(rows, columns=["chunk", "anchor", "missing", "around", "n", "key"])

    schema = "chunk int, anchor long, missing int, around binary, n long, key binary"
    around = texts.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInPandas(surroundings, schema)
    groups = found.count() // GROUP_ROWS + 1

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        marks = mark_repeated(group)
        some = marks.any(axis=1)
        packed = np.packbits(marks[some], axis=1)
        return pd.DataFrame({"chunk": group["chunk"][some], "key": group["key"][some], "marks": [m.tobytes() for m in packed]})

    marked = around.groupBy(F.pmod("anchor", F.lit(groups))).applyInPandas(compare, "chunk int, key binary, marks binary")

    def cut(of_chunk: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        marks = {bytes(k): np.flatnonzero(np.unpackbits(np.frombuffer(m, np.uint8))) for k, m in zip(marked["key"], marked["marks"], strict=True)}
        rows = []
        for doc_id, text in zip(of_chunk["doc_id"], map(_raw, of_chunk["text"]), strict=True):
            edges = np.zeros(len(text) + 1, np.int64)
            for place in find_anchors(text)[0].tolist() if marks else ():
                starts = marks.get(_key(*_surroundings(text, place)))
                if starts is not None:
                    np.add.at(edges, starts + (place - STARTS + 1), 1)
                    np.add.at(edges, starts + (place - STARTS + 1 + LENGTH), -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            rows.append((doc_id, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return texts.groupBy("chunk").cogroup(marked.groupBy("chunk")).applyInPandas(cut, RESULT)


def _among(at: np.ndarray, hashes: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and hashes of the anchors that are in the sorted ``wanted``."""
    if not len(wanted):
        return iter(())
    near = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
    return zip(at[near].tolist(), hashes[near].tolist(), strict=True)

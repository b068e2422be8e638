"""Near-duplicate documents by DartMinHash signatures of weighted word shingles.

Every shingle owns a region as wide as its count. Darts, thrown by hashing, fall into these regions in
order of rank; each belongs to one coordinate of the signature, and the earliest dart of a coordinate is
its value. Two texts agree in a coordinate with the probability of their weighted Jaccard similarity.

Texts that share a band of coordinates are compared twice. First each is linked to the text before it that its
signature resembles most; these links are checked on the shingles and joined to groups, which settles most
texts cheaply. Then all pairs of a band that are still in different groups are compared. Texts with such a pair
that may be similar meet in clusters, where every pair across groups is compared on the shingles. Crowded
bands and clusters are cut into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewise.llm.components import connected_groups
from storewise.llm.rows import column, packed, unpacked
from storewise.llm.word_hashes import earlier_copies, hash_words, lower_bytes
from storewise.operators.batches import BATCH_ROWS, small_batches
from storewise.sources.workspace import checkpoint_root, run_folder

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_SIZE = 25, 5
COORDINATES = BANDS * BAND_SIZE
#: Texts of a band that are compared with each other in one go.
BAND_TEXTS = 400
#: Signatures in a block of a crowded band, where all pairs of blocks are compared.
BLOCK_SIGNATURES = 2_000
#: Texts whose darts are thrown together.
TEXTS_AT_ONCE = 128
#: Agreement beyond which a signature alone decides; between these the shingles are compared.
SURELY_DIFFERENT, SURELY_SIMILAR = 0.65, 0.97

#: Chances that a cell has at most 0, 1, 2, ... darts.
_POISSON = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x + np.uint64(salt * 2 + 1) * _A) * _B
    x ^= x >> np.uint64(32)
    x *= _B
    return x ^ (x >> np.uint64(29))


def shingle_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 5-word shingles of some texts, and which text each belongs to.

    A shorter text is one shingle; a text without words has none.
    """
    words, owner, *_ = hash_words([lower_bytes(t) for t in texts])
    length = np.bincount(owner, minlength=len(texts))
    left = np.cumsum(length)[owner] - np.arange(len(owner))  # words from here to the end of the text
    starts = np.flatnonzero((left >= SHINGLE_WORDS) | (left == length[owner]))
    words = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    for k in range(SHINGLE_WORDS):
        total = _mixed(total ^ np.where(left[starts] > k, words[starts + k], np.uint64(0)))
    return total, owner[starts]


def dart_signatures(elements: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """One row of coordinates per text; ``elements`` has each element as often as it weighs.

    The plane above an element of weight ``w`` consists of ``w`` columns of unit cells, one above the other
    by rank. A cell has one dart on average; where its darts fall is the same for all texts. Each text looks
    as far up as it takes to fill its coordinates. Texts without elements get zeros. At most ``TEXTS_AT_ONCE``
    texts fit the sorting key.
    """
    if texts > TEXTS_AT_ONCE:
        raise ValueError(f"at most {TEXTS_AT_ONCE} texts at once")
    signatures = np.zeros((texts, COORDINATES), np.uint16)
    column_of = _mixed(elements ^ _mixed(earlier_copies(elements, owner).astype(np.uint64), 6))
    darts = COORDINATES * (np.log(COORDINATES) + 4)  # all coordinates are hit, but for one text in fifty
    while len(owner):
        last_rank = (darts / np.bincount(owner, minlength=texts).clip(1))[owner]
        cells = np.ceil(last_rank).astype(np.int64)
        level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        seed = _mixed(np.repeat(column_of, cells) + level.astype(np.uint64) * _B)
        count = np.searchsorted(_POISSON, (seed >> np.uint64(11)).astype(float) * 2.0**-53)
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        dart = _mixed(np.repeat(seed, count) + number.astype(np.uint64) * _A, 1)
        rank = np.repeat(level, count) + (dart >> np.uint64(40)).astype(float) * 2.0**-24
        near = rank < np.repeat(np.repeat(last_rank, cells), count)
        dart, rank = dart[near], rank[near]
        place = (dart & np.uint64(0xFFFF)) % np.uint64(COORDINATES)
        key = np.repeat(np.repeat(owner, cells), count)[near].astype(np.uint64) * np.uint64(COORDINATES) + place
        # one number that sorts by text and coordinate, then rank, and ends with the value
        value = (dart >> np.uint64(16)) & np.uint64(0xFFFF)
        thrown = np.sort(key << np.uint64(50) | (rank * 2.0**21).astype(np.uint64) << np.uint64(16) | value)
        key = (thrown >> np.uint64(50)).astype(np.int64)
        first = np.flatnonzero(np.diff(key, prepend=-1))
        filled = np.bincount(key[first] // COORDINATES, minlength=texts) == COORDINATES
        first = first[filled[key[first] // COORDINATES]]
        signatures.reshape(-1)[key[first]] = (thrown[first] & np.uint64(0xFFFF)).astype(np.uint16)
        column_of, owner = column_of[~filled[owner]], owner[~filled[owner]]
        darts *= 2
    return signatures


def _signature(text: Column) -> Column:
    @F.pandas_udf("binary")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            signed = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.iloc[start : start + TEXTS_AT_ONCE].tolist()
                elements, owner = shingle_hashes(texts)
                some = np.bincount(owner, minlength=len(texts)) > 0
                signatures = dart_signatures(elements, owner, len(texts))
                signed += [s.tobytes() if any_ else None for s, any_ in zip(signatures, some, strict=True)]
            yield pd.Series(signed, dtype=object)

    return sign(text)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _band_keys(signatures: pd.Series) -> pd.Series:
    """One key per band; equal keys mean equal coordinates."""
    if not len(signatures):
        return pd.Series([], dtype=object)
    bands = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_SIZE):
        keys = _mixed(keys ^ bands[:, :, k], 4)
    return pd.Series(list(keys.view(np.int64)))


@F.pandas_udf(T.ArrayType(T.StructType().add("a", T.LongType()).add("b", T.LongType()).add("agreement", T.DoubleType())))
def _closest(texts: pd.Series, signatures: pd.Series) -> pd.Series:
    """For every text of a list, the one before it that agrees with it in most coordinates."""
    links = []
    for ids, signed in zip(texts, signatures, strict=True):
        rows = np.frombuffer(b"".join(signed), np.uint16).reshape(len(ids), COORDINATES)
        found = []
        for i in range(1, len(ids)):
            same = np.count_nonzero(rows[:i] == rows[i], axis=1)
            j = int(same.argmax())
            if same[j] >= SURELY_DIFFERENT * COORDINATES:
                found.append({"a": max(ids[i], ids[j]), "b": min(ids[i], ids[j]), "agreement": same[j] / COORDINATES})
        links.append(found)
    return pd.Series(links, dtype=object)


@F.pandas_udf(T.DoubleType())
def shingle_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two texts' shingles."""
    found = []
    for a, b in zip(left, right, strict=True):
        (x, n), (y, m) = (np.unique(shingle_hashes([t])[0], return_counts=True) for t in (a, b))
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        shared = np.minimum(n[i], m[j]).sum()
        found.append(shared / max(n.sum() + m.sum() - shared, 1))
    return pd.Series(found, dtype=float)


def _joining(ids: np.ndarray, group: np.ndarray, asks: np.ndarray, alike: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """As few pairs of ``ids`` as join all groups between which ``alike`` has a pair.

    ``alike`` gives for the number of a text whether each text goes with it; it is called for those that ``asks``.
    """
    group, links = np.unique(group, return_inverse=True)[1], []
    for i in np.flatnonzero(asks):
        others = np.flatnonzero(alike(i) & (group != group[i]))
        joined, first = np.unique(group[others], return_index=True)
        links += [(int(ids[i]), int(ids[j])) for j in others[first]]
        if len(joined):
            group[np.isin(group, joined)] = group[i]
    return links


@F.pandas_udf(T.ArrayType(T.StructType().add("a", T.LongType()).add("b", T.LongType())))
def _maybe_similar(texts: pd.Series, roots: pd.Series, asking: pd.Series, signatures: pd.Series) -> pd.Series:
    """Links that hold together all texts of a list whose signatures resemble that of a text with another root."""
    links = []
    for ids, root, asks, signed in zip(texts, roots, asking, signatures, strict=True):
        rows = np.frombuffer(b"".join(signed), np.uint16).reshape(len(ids), COORDINATES)

        def alike(i: int, rows: np.ndarray = rows, root: np.ndarray = root) -> np.ndarray:
            return (np.count_nonzero(rows == rows[i], axis=1) >= SURELY_DIFFERENT * COORDINATES) & (root != root[i])

        links.append([{"a": a, "b": b} for a, b in _joining(ids, np.arange(len(ids)), asks, alike)])
    return pd.Series(links, dtype=object)


def similar_pairs(cluster: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links that join all roots of a cluster with a pair of texts of at least this similarity."""
    found, texts = [], cluster["text"].tolist()
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        elements, owner = shingle_hashes(texts[start : start + TEXTS_AT_ONCE])
        # copies of a shingle count as different ones, so that a text is a set
        found.append((_mixed(elements ^ _mixed(earlier_copies(elements, owner).astype(np.uint64), 6)), owner + start))
    elements, owner = (np.concatenate(x) for x in zip(*found, strict=True))
    different, elements = np.unique(elements, return_inverse=True)
    size = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(size) - size

    def alike(i: int) -> np.ndarray:
        mine = np.zeros(len(different), bool)
        mine[elements[first[i] : first[i] + size[i]]] = True
        shared = np.bincount(owner[mine[elements]], minlength=len(texts))
        return shared >= least * (size + size[i] - shared)

    links = _joining(*(cluster[c].to_numpy() for c in ("text_id", "root", "asks")), alike)
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def _one_copy(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One copy of each text in ``ids``.

    The ids are stored first, so that Spark knows their size: unless they are many, they go to where the texts are,
    and only the chosen texts are shuffled.
    """
    path = run_folder(texts.sparkSession, "compared-texts")
    ids.distinct().write.parquet(path)
    return texts.join(texts.sparkSession.read.parquet(path), "text_id", "left_semi").dropDuplicates(["text_id"])


def _checked(guessed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links whose texts have a similarity of at least ``least``."""
    unsure = guessed.where(F.col("agreement") < SURELY_SIMILAR)
    chosen = _one_copy(texts, unsure.select(F.explode(F.array("a", "b")).alias("text_id")))
    left, right = (chosen.select(F.col("text_id").alias(side), F.col("text").alias(f"{side}_text")) for side in "ab")
    exact = unsure.join(left, "a").join(right, "b").where(shingle_similarity("a_text", "b_text") >= least)
    return guessed.where(F.col("agreement") >= SURELY_SIMILAR).select("a", "b").union(exact.select("a", "b"))


def signed_texts(texts: DataFrame) -> DataFrame:
    """``text_id`` and ``signature`` of each different text that has words."""
    signed = texts.select("text_id", _signature(F.col("text")).alias("signature")).dropDuplicates(["text_id"])
    return signed.where("signature is not null")  # filtered any earlier, every text would be signed twice


def _text_id(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(column(docs, "text"), F.lit("")))


def similar_texts(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``node`` and ``root`` of all texts, by 64-bit id, that are similar to a different text."""
    with small_batches(docs.sparkSession, BATCH_ROWS):  # all comparisons run in here, none when the result is read
        return _similar_texts(docs, least)


def _similar_texts(docs: DataFrame, least: float) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    texts = docs.select(_text_id(docs).alias("text_id"), column(docs, "text").alias("text"))
    signatures = signed_texts(texts).checkpoint()
    members = signatures.select("text_id", F.explode(_band_keys("signature")).alias("band"))
    # the order within a band differs by band, so that a text meets other texts in each
    rank = F.col("text_id").bitwiseXOR(F.xxhash64("band"))
    bands = (
        members.groupBy("band")
        .agg(F.min(rank).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .withColumn("parts", F.ceil(F.col("n") / BAND_TEXTS))
    )
    part = F.when(rank == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("text_id", "band"), "parts"))
    )
    # most bands hold one text, so signatures travel only to those that are shared
    shared = members.join(bands, "band").select("band", "text_id", rank.alias("rank"), part.alias("parts")).checkpoint()
    links = (
        shared.withColumn("part", F.explode("parts"))
        .join(signatures, "text_id")
        .groupBy("band", "part")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "text_id", "signature"))).alias("texts"))  # about BAND_TEXTS at most
        .select(F.inline(_closest("texts.text_id", "texts.signature")))
        .distinct()
        .checkpoint()
    )
    groups = connected_groups(_checked(links, texts, least))
    more = _links_across(groups, shared.select("band", "text_id"), signatures, texts, least)
    return connected_groups(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def _links_across(groups: DataFrame, shared: DataFrame, signatures: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between texts that share a band and are similar, but in different ``groups``."""
    roots = groups.select(F.col("node").alias("text_id"), "root")
    root = F.coalesce("root", "text_id").alias("root")
    in_bands = _in_blocks(shared.join(roots, "text_id", "left").select("band", "text_id", root), "band", BLOCK_SIGNATURES)
    maybe = (
        in_bands.join(signatures, "text_id")
        .groupBy("band", "low", "high")
        .agg(F.collect_list(F.struct("text_id", "root", "asks", "signature")).alias("texts"))  # about two blocks at most
        .select(F.inline(_maybe_similar("texts.text_id", "texts.root", "texts.asks", "texts.signature")))
    )
    clusters = connected_groups(maybe).select(F.col("node").alias("text_id"), F.col("root").alias("cluster"))
    in_clusters = _in_blocks(clusters.join(roots, "text_id", "left").select("cluster", "text_id", root), "cluster", BAND_TEXTS)
    chosen = _one_copy(texts, clusters.select("text_id"))
    return (
        in_clusters.join(chosen, "text_id")
        .groupBy("cluster", "low", "high")
        .applyInPandas(lambda cluster: similar_pairs(cluster, least), "a long, b long")
    )


def _in_blocks(members: DataFrame, by: str, most: int) -> DataFrame:
    """``members`` whose ``by`` holds texts of different roots, once for each pair of blocks (``low``, ``high``) to compare.

    Blocks have about ``most`` texts. Texts of the commonest root have blocks of their own, which are not compared
    with each other. In a pair of blocks, the texts that ``asks`` are to be compared with all.
    """
    per_root = members.groupBy(by, "root").agg(F.count("*").alias("n"))
    sizes = per_root.groupBy(by).agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
    crowded = F.col("n") > most
    blocks = sizes.select(
        by,
        F.col("main.root").alias("main"),
        F.when(crowded, F.ceil((F.col("n") - F.col("main.n")) / most)).otherwise(1).alias("others"),
        F.when(crowded, F.ceil(F.col("main.n") / most)).otherwise(0).alias("mains"),
    )
    apart = (F.col("root") == F.col("main")) & (F.col("mains") > 0)
    number = F.xxhash64("text_id", by)
    block = F.when(apart, F.col("others") + F.pmod(number, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(number, "others"))
    meets = F.sequence(F.lit(0).cast("long"), F.col("others") + F.when(apart, 0).otherwise(F.col("mains")) - 1)
    dealt = members.join(blocks, by).withColumn("block", block).withColumn("other", F.explode(meets))
    low = F.least("block", "other")
    asks = (F.col("root") != F.col("main")) & (F.col("block") == low)
    return dealt.select(by, "text_id", "root", low.alias("low"), F.greatest("block", "other").alias("high"), asks.alias("asks"))


def group_documents(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Add ``group_id``: the least ``doc_id`` of all documents with the same or a similar text.

    Similar means a weighted Jaccard similarity of 5-word shingles of at least ``least``; groups are closed
    under it. Null and empty texts count as copies of each other. A group without any id has a null
    ``group_id``. All rows stay; a column of this name is replaced.
    """
    groups = similar_texts(docs, least)
    ids = docs.select(column(docs, "doc_id").alias("doc_id"), _text_id(docs).alias("node"))
    by_text = ids.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    rooted = by_text.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("group_id"))
    of_text = rooted.join(first, "root").select("node", "group_id")
    rows = docs.select(packed(docs).alias("row"), _text_id(docs).alias("node"))
    return rows.join(of_text, "node").select(*unpacked("row", docs.columns, group_id=F.col("group_id")))


def keep_one_per_group(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One document of each group, that with the least ``doc_id``; the columns stay as they are."""
    groups = similar_texts(docs, least)
    rows = docs.select(packed(docs).alias("row"), column(docs, "doc_id").alias("doc_id"), _text_id(docs).alias("node"))
    root = F.coalesce("root", "node").alias("root")
    # the aggregation keeps one row per group and task before anything is shuffled
    kept = rows.join(groups, "node", "left").groupBy(root).agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row"))
    return kept.select(*unpacked("row", docs.columns))

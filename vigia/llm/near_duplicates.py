"""Near-duplicate classes of documents by Order MinHash.

Texts are sequences of five-word shingles, repeated ones told apart by their
occurrence number.  For each of several hash functions a text keeps the
``SAMPLES`` smallest labelled shingles in the order they stand in the text; the hash
of that list is a bucket key.  Texts meet in a bucket when they share shingles in
the same order, so the chance follows edit similarity.  Members of a bucket are
checked against its first and its last text by an alignment of the shingle sequences
within the diagonal band that the threshold allows, and verified links are closed to
classes.

That settles buckets of similar texts.  Where a larger bucket still holds several
classes, its members may have links that the two ends don't show.  Those texts are
joined by their rarest shingles: two texts as similar as the threshold asks share one
among the rarest fifth of either, whatever passages they have in common with others.
So are all very short texts, since one edit can change each of their few samples.

Copies that are equal word for word are one text from the start.  A group of copies,
however large, thus costs one comparison for each different text and bucket, and no
task sees a whole group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import text_chunks
from vigia.llm.text_bytes import TextSlice, mix, slices, word_hashes, words_and_characters
from vigia.operators.components import connected_components
from vigia.operators.stored import saved

SHINGLE_WORDS = 5
#: Share of aligned shingles among all different ones from which texts are near-duplicates.
SIMILARITY = 0.8
#: The same share of words: scattered edits change few words but five times as many shingles.
WORD_SIMILARITY = 0.9
#: Hash functions, and labelled shingles kept for each.
HASHES = 20
SAMPLES = 4
#: Texts of at most so many shingles are always joined by their rarest ones.
SHORT_TEXT = 19

_RANDOM = np.random.default_rng(7)
_SEEDS = _RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _combine(hashes: np.ndarray, axis: int = 0) -> np.ndarray:
    """One hash for a short sequence of hashes along an axis."""
    hashes = np.moveaxis(hashes, axis, 0)
    out = np.full(hashes.shape[1:], len(hashes), np.uint64)
    for part in hashes:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
    return out


def _shingles(piece: TextSlice) -> Iterator[tuple[np.ndarray, int]]:
    """Labelled shingles in text order, and a hash of all words, for each row of a slice.

    A text of fewer than five words is one shingle; one without words has none.
    """
    starts, ends = words_and_characters(piece)
    hashes = word_hashes(piece, starts, ends)
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    bounds = np.searchsorted(starts, piece.starts)
    if len(hashes) >= SHINGLE_WORDS:
        grams = _combine(np.lib.stride_tricks.sliding_window_view(hashes, SHINGLE_WORDS), axis=1)
    for first, last in zip(bounds[:-1], bounds[1:]):
        own = hashes[first:last]
        whole = int((own * mix(places[: len(own)])).sum(dtype=np.uint64))
        if len(own) < SHINGLE_WORDS:
            yield (_combine(own[:, None]) if len(own) else own), whole
            continue
        row = grams[first : last - SHINGLE_WORDS + 1]
        order = np.argsort(row, kind="stable")
        again = row[order[1:]] == row[order[:-1]]
        if again.any():
            at = np.arange(len(row))
            run = np.maximum.accumulate(np.where(np.concatenate(([True], ~again)), at, 0))
            occurrence = np.empty(len(row), np.uint64)
            occurrence[order] = at - run
            row = np.where(occurrence > 0, mix(row + occurrence), row)
        yield row, whole


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each hash function."""
    values = (shingles[:, None] ^ _SEEDS) * _FACTORS
    if len(shingles) > SAMPLES:
        places = np.sort(np.argpartition(values, SAMPLES - 1, axis=0)[:SAMPLES], axis=0)
    else:
        places = np.repeat(np.arange(len(shingles))[:, None], HASHES, axis=1)
    return _combine(shingles[places])


def sketches(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, a digest of its words, its number of shingles and its bucket keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                digests, sizes, keys = [], [], []
                for piece in slices(part.column(1)):
                    for row, whole in _shingles(piece):
                        digests.append(whole)
                        sizes.append(len(row))
                        keys.append(_sketch(row) if len(row) else np.zeros(0, np.uint64))
                offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys])))
                flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.array(digests, np.uint64).view(np.int64)),
                     pa.array(np.array(sizes, np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                    names=["id", "digest", "shingles", "keys"])

    return (documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, "id long, digest long, shingles long, keys array<long>"))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Every membership of a text in a bucket with others: the bucket's members, smallest and largest id beside it."""
    entries = texts.select(F.col("id"), "shingles", F.posexplode("keys").alias("hash", "key"))
    ends = (entries.groupBy("hash", "key")
            .agg(F.count("*").alias("members"), F.min(F.struct("id", "shingles")).alias("low"),
                 F.max(F.struct("id", "shingles")).alias("high"))
            .where("low.id < high.id"))
    return entries.join(ends, ["hash", "key"])


def _candidates(buckets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different texts to compare: each member of a bucket with its smallest and largest id."""
    met = buckets.select("id", "shingles", F.explode(F.array("low", "high")).alias("end"))
    close = F.least("shingles", "end.shingles") >= similarity * F.greatest("shingles", "end.shingles")
    return (met.where((F.col("id") != F.col("end.id")) & close)
            .select(F.least("id", "end.id").alias("a"), F.greatest("id", "end.id").alias("b")).distinct())


def _unsettled(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts (``id``, ``class``) of buckets that hold several classes and more members than their ends can compare."""
    members = (buckets.where("members > 3").select("hash", "key", "id")
               .join(classes.withColumnRenamed("node", "id"), "id", "left")
               .select("hash", "key", "id", F.coalesce("component", "id").alias("class")))
    mixed = members.groupBy("hash", "key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return members.join(mixed.where("low < high"), ["hash", "key"], "left_semi").select("id", "class").distinct()


def _rarest_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The shingles of each text (``id``, ``class``, ``text``) that a text of the given similarity can't all lack."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "text"):
                found = [row for piece in slices(part.column(2)) for row in _shingles(piece)]
                offsets = np.concatenate(([0], np.cumsum([len(grams) for grams, _ in found])))
                flat = np.concatenate([*[grams for grams, _ in found], np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.array(np.array([whole for _, whole in found], np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                    names=["id", "class", "digest", "grams"])

    rows = saved(texts.select("id", "class", "text")
                 .mapInArrow(run, "id long, class long, digest long, grams array<long>"))
    grams = rows.select("id", "class", "digest", F.size("grams").alias("shingles"), F.explode("grams").alias("gram"))
    counted = grams.join(grams.groupBy("gram").agg(F.count("*").alias("texts")), "gram")
    # a repeated row has the same shingles, so equal ones share a place
    place = F.dense_rank().over(Window.partitionBy("id", "digest").orderBy("texts", "gram"))
    return (counted.withColumn("place", place)
            .where(F.col("place") <= F.floor(F.col("shingles") * (1 - similarity) + 1e-6) + 1)
            .where("texts > 1").select("gram", "id", "class", "shingles", "place"))


def _pairs_between_classes(rarest: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts that share a shingle of ``rarest`` but no class; texts of one class never meet.

    The shorter text of a pair needs fewer of its rarest shingles than the longer one.
    A pair goes on if the shingles that follow the shared one in both texts suffice for
    the similarity; that holds for the first shared shingle of every similar pair.
    """
    share = similarity / (1 + similarity)
    shorter = (rarest.where(F.col("place") <= F.floor(F.col("shingles") * (1 - 2 * share) + 1e-6) + 1)
               .select("gram", F.col("class").alias("other"), F.col("id").alias("b"),
                       F.col("shingles").alias("size"), F.col("place").alias("at")))
    met = (rarest.join(shorter.select("gram", "other").distinct(), "gram").where("class != other")
           .join(shorter, ["gram", "other"]))
    common = 1 + F.least(F.col("shingles") - F.col("place"), F.col("size") - F.col("at"))
    return (met.where((F.col("size") <= F.col("shingles"))
                      & (common >= share * (F.col("shingles") + F.col("size")) - 1e-6))
            .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())


def _aligned_words(places: np.ndarray) -> int:
    """Words covered by aligned shingles that start at rising places."""
    return int(np.minimum(np.diff(places), SHINGLE_WORDS).sum()) + SHINGLE_WORDS if len(places) else 0


def aligned_similarity(left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[float, float]:
    """Aligned shingles as a share of all different ones, and aligned words likewise, within the band ``similarity`` allows.

    Labelled shingles are unique within a text, so the best alignment is the longest
    run of common ones whose places rise in both texts.  A word is aligned if an aligned
    shingle covers it.
    """
    band = int((len(left) + len(right)) * (1 - similarity) / (1 + similarity)) + 1
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if len(j) > 1 and (j[1:] < j[:-1]).any():
        tails: list[int] = []
        ends: list[int] = []
        before = np.full(len(j), -1)
        for entry, place in enumerate(j.tolist()):
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
            ends[at : at + 1] = [entry]
            before[entry] = ends[at - 1] if at else -1
        chain, entry = [], ends[-1]
        while entry >= 0:
            chain.append(entry)
            entry = before[entry]
        i, j = i[chain[::-1]], j[chain[::-1]]
    sizes = len(left) + len(right)
    words = min(_aligned_words(i), _aligned_words(j))
    return len(j) / max(sizes - len(j), 1), words / max(sizes + 2 * (SHINGLE_WORDS - 1) - words, 1)


def _verify(pairs: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingles align to at least ``similarity``, or their words to ``WORD_SIMILARITY``."""
    texts = documents.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, "left"):
                sides = [(row for piece in slices(part.column(k)) for row, _ in _shingles(piece)) for k in (2, 3)]
                found = [aligned_similarity(left, right, similarity) for left, right in zip(*sides)]
                columns = [pa.array([pair[k] for pair in found], pa.float64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=["a", "b", "similarity", "words"])

    return (both.select("a", "b", "left", "right").mapInArrow(run, "a long, b long, similarity double, words double")
            .where((F.col("similarity") >= similarity) | (F.col("words") >= WORD_SIMILARITY)))


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near-duplicates.

    Documents without a near-duplicate are their own class.  Texts count by their
    words, so null, empty and word-less texts are all equal.  Rows that repeat an id
    count once; rows without an id are left out.
    """
    documents = documents.where(F.col(key).isNotNull())
    sketched = saved(sketches(documents, key, text))
    texts = (sketched.groupBy("digest", "shingles")
             .agg(F.min(F.struct("id", "keys")).alias("first")).select("digest", "shingles", "first.*"))
    plain = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    buckets = saved(_shared_buckets(texts))
    short = texts.where(F.col("shingles") <= SHORT_TEXT).select("id", F.col("id").alias("class"))
    short_pairs = _pairs_between_classes(_rarest_shingles(plain.join(short, "id"), similarity), similarity)
    pairs = saved(_candidates(buckets, similarity).union(short_pairs).distinct())
    classes = connected_components(_verify(pairs, plain, similarity).select("a", "b"))
    unsettled = saved(_unsettled(buckets, classes))
    if not unsettled.isEmpty():
        rarest = saved(_rarest_shingles(plain.join(unsettled, "id"), similarity))
        more = _verify(saved(_pairs_between_classes(rarest, similarity)), plain, similarity)
        classes = connected_components(more.select("a", "b").union(classes.select("node", "component")))
    firsts = (texts.select("digest", "shingles", "id").join(classes.withColumnRenamed("node", "id"), "id", "left")
              .select("digest", "shingles", F.coalesce("component", "id").alias("class_id")))
    return (sketched.select("id", "digest", "shingles").join(firsts, ["digest", "shingles"])
            .groupBy(F.col("id").alias(key)).agg(F.min("class_id").alias("class_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of every near-duplicate class.

    Rows without an id can't be compared and all stay.  Of rows that repeat both id and text one stays.
    """
    kept = near_duplicate_classes(documents).where("class_id = doc_id").select("doc_id")
    repeated = saved(documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        found = documents.join(kept, "doc_id", "left_semi")
    else:
        found = documents.join(saved(kept), "doc_id", "left_semi")
        once = found.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        found = found.join(repeated, "doc_id", "left_anti").unionByName(once)
    return found.select(*documents.columns).unionByName(documents.where("doc_id IS NULL"))

"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent n-grams (1 to 4 bytes
within words), most frequent first.  A document's own list is compared with every
profile by the out-of-place distance: how far each n-gram's rank lies from its
rank in the profile, with the list's length for n-grams the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import with_arrow_columns
from vigia.llm.literal_table import literal_table
from vigia.llm.text_bytes import SPACE, Tally, TextSlice, endings, slices

#: N-grams a profile holds, in a language and in a document.
PROFILE_GRAMS = 400
UNDETERMINED = "und"

_DIGITS = np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True


@dataclass
class LanguageProfiles:
    """Profile n-grams in ascending order, with their rank in each language (``PROFILE_GRAMS`` if absent)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _grams(piece: TextSlice) -> np.ndarray:
    """The 1- to 4-grams that end at every position, one row each, 0 where there is none.

    Words are bounded by spaces; an n-gram may begin or end with one but not span it.
    """
    plain = TextSlice(piece.first, piece.last, np.where(_DIGITS[piece.data], np.uint8(SPACE), piece.data), piece.starts)
    codes, reach = endings(plain)
    codes = codes.astype(np.uint32)
    space = plain.data == SPACE
    reach[space & (reach == 1)] = 0
    grams = np.zeros((len(codes), 4), np.uint32)
    grams[:, 0] = np.where(space, 0, codes & 0xFF)
    for n in (2, 3, 4):
        grams[:, n - 1] = np.where(reach >= n - 1, codes & np.uint32((1 << 8 * n) - 1), 0)
    return grams


def _most_frequent(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties to the smaller code."""
    ordered = np.sort(grams, axis=None)
    ordered = ordered[np.searchsorted(ordered, 1) :]
    if not len(ordered):
        return ordered
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(first, append=len(ordered)).astype(np.uint64)
    keys = counts << np.uint64(32) | (np.uint64(0xFFFFFFFF) - ordered[first])
    if len(keys) > PROFILE_GRAMS:
        keys = np.partition(keys, len(keys) - PROFILE_GRAMS)[-PROFILE_GRAMS:]
    keys = np.sort(keys)[::-1]
    return (np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Profiles of every non-null language, counted over all rows of ``labelled``.

    Tasks count n-grams before anything is shuffled; only the top of each
    language's list reaches the driver.  Without rows there are no profiles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str, Tally] = {}

        def rows(name: str) -> pa.RecordBatch:
            grams, counts = tallies[name].take()
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                 pa.array(counts.astype(np.int64))], names=["language", "gram", "n"])

        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for piece in slices(batch.column(0)):
                grams, owner = _grams(piece), names[piece.first : piece.last]
                for name in set(owner):
                    tally = tallies.setdefault(name, Tally())
                    tally.add(grams[np.repeat(owner == name, np.diff(piece.starts))].ravel())
                    if tally.full:
                        yield rows(name)
        for name in tallies:
            yield rows(name)

    pairs = labelled.where(F.col(lang).isNotNull()).select(text, F.col(lang).cast("string"))
    totals = (pairs.mapInArrow(count, "language string, gram long, n long").where("gram > 0")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("n"), "gram")))
    top = ranked.where(F.col("rank") <= PROFILE_GRAMS).select("language", "gram", "rank").toPandas()
    languages = sorted(top["language"].unique())
    grams = np.unique(top["gram"].to_numpy().astype(np.uint32))
    ranks = np.full((len(languages), len(grams)), PROFILE_GRAMS, np.int64)
    ranks[np.searchsorted(languages, top["language"]), np.searchsorted(grams, top["gram"])] = top["rank"] - 1
    return LanguageProfiles(languages, grams, ranks)


def _nearest(grams: np.ndarray, profiles: LanguageProfiles) -> tuple[int, float]:
    """The nearest profile and one minus its distance as a share of the largest possible.

    The share is -1 if there are no n-grams.
    """
    top = _most_frequent(grams)
    if not len(top):
        return 0, -1.0
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    ranks = np.where(profiles.grams[at] == top, profiles.ranks[:, at], PROFILE_GRAMS)
    away = np.where(ranks < PROFILE_GRAMS, np.abs(ranks - np.arange(len(top))), PROFILE_GRAMS).sum(axis=1)
    best = int(away.argmin())
    return best, 1 - float(away[best]) / (PROFILE_GRAMS * len(top))


def identify(df: DataFrame, profiles: LanguageProfiles, text: str = "text",
             prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """``df`` with the language of each whole text and its nearness (0 to 1) to that profile.

    Texts that are null, empty or without letters are ``und`` with score 0, as is
    every text when there are no profiles.  Ties go to the first language by name.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(profiles)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if known.languages:
            for piece in slices(texts):
                grams = _grams(piece)
                letters = np.add.reduceat((piece.data >= ord("a")) & (piece.data <= ord("z")), piece.starts[:-1],
                                          dtype=np.int64)
                for row, (start, end) in enumerate(zip(piece.starts[:-1], piece.starts[1:]), piece.first):
                    best, nearness = _nearest(grams[start:end], known)
                    if nearness < 0 or not letters[row - piece.first] and not any(
                            c.isalpha() for c in texts[row].as_py()):
                        continue
                    names[row], scores[row] = known.languages[best], nearness
        return [pa.array(names, pa.string()), pa.array(scores)]

    return with_arrow_columns(df, text, f"`{prediction}` string, `{score}` double", compute)


def _fold(key: Column, folds: int) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by profiles that a quarter of them took no part in."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = _fold(F.col("doc_id"), 4) == 2
    profiles = fit_profiles(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def _size_class(text: Column) -> Column:
    """The largest k for which ``text`` has 2**k characters."""
    return F.length(F.bin(F.length(text))) - 1


def least_nearness(labelled: DataFrame, profiles: LanguageProfiles, text: str = "text") -> list[tuple[str, int, float]]:
    """By language and size class, the nearness under which a text lies clearly below the labelled ones.

    That is half their mean, or four standard deviations below it if this is less, as in
    very short texts.  Every labelled text counts; beginnings of longer texts stand for
    short ones, and a size class without texts takes the value of the one below.
    """
    sizes = F.explode(F.sequence(F.lit(0), _size_class(F.col(text)))).alias("size")
    heads = (labelled.where(F.length(text) > 0).select(F.col(text).alias("whole"), sizes)
             .select("size", F.expr("substring(whole, 1, shiftleft(1, size))").alias("head")))
    found = (identify(heads, profiles, "head", "language", "nearness").where("nearness > 0").groupBy("language", "size")
             .agg(F.least(F.avg("nearness") / 2, F.avg("nearness") - 4 * F.stddev_pop("nearness")).alias("least")).collect())
    known = {(r["language"], r["size"]): r["least"] for r in found}
    rows = []
    for language in profiles.languages:
        least = 0.0
        for size in range(32):
            least = known.get((language, size), least)
            rows.append((language, size, least))
    return rows


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose text resembles one of the languages that the table itself labels.

    Texts without letters go, as do those much farther from every profile than labelled texts of their length.
    """
    profiles = fit_profiles(documents)
    judged = identify(documents, profiles, prediction="__language", score="__nearness").where("__nearness > 0")
    if not profiles.languages:
        return judged.select(*documents.columns)
    least = literal_table(documents.sparkSession, least_nearness(documents.where("lang IS NOT NULL"), profiles),
                          ["__language", "__size", "__least"])
    return (judged.withColumn("__size", _size_class(F.col("text"))).join(F.broadcast(least), ["__language", "__size"])
            .where("__nearness >= __least").select(*documents.columns))

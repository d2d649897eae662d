"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model learns toxic texts, one ordinary texts; both predict the next byte of a
word from the bytes before it.  They share their lower orders (continuation
counts over both classes), so an expression that neither class has seen says
nothing, and a rare one speaks through its parts.  The two log-likelihoods are
compared word by word, which gives a text two kinds of evidence.  Its density is what
its words say for the toxic model beyond ``WORD_EVIDENCE``, divided by its length in
words, so a mild expression counts once it recurs.  Its peak is the largest mean ratio
over a short stretch, so a long text dilutes no single insult.  Logistic
curves turn both into scores, and the higher one counts; they are fitted on labelled
texts that the language models haven't counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.arrow_columns import text_chunks, with_arrow_columns
from vigia.llm.text_bytes import SPACE, Tally, TextSlice, endings, mix, slices
from vigia.operators.joins import bounded_broadcast
from vigia.operators.stored import saved

#: Bytes of an n-gram, the predicted one included.
ORDER = 6
DISCOUNT = 0.75
#: Bytes of the stretch that a text's peak is averaged over.
STRETCH = 8
#: Bytes of text scored together: the work takes some hundred bytes for each.
SCORED_BYTES = 1 << 18
#: Log-likelihood ratio from which a word speaks for a toxic text.
WORD_EVIDENCE = 2.0
#: Added to the number of words, so that one odd word doesn't decide a short text.
EXTRA_WORDS = 30
#: Bytes after which a word is cut, for writing without spaces.
LONGEST_WORD = 24
#: One in this many labelled texts fits the curve instead of the language models.
CURVE_SHARE = 5
#: Ratios sent to every task, about 16 bytes each; the rarer rest of a larger model is joined to the texts.
SHARED_RATIOS = 4_000_000
TOXIC_SCORE = 0.7
#: Keeps the curve finite where evidence separates the classes fully.
RIDGE = 1e-5
PEAK = "__toxic_peak"
_ROW, _FOUND = "__toxic_row", "__toxic_ratios"

#: By the distance of the last space: the bytes that an n-gram keeps.
_CUT = np.array([(1 << 8 * (back + 1)) - 1 for back in range(ORDER)], np.uint64)
#: Tells the key of a context from that of an n-gram.
_CONTEXT = 1 << 8 * ORDER


class RatioTable:
    """Log-likelihood ratios by exact key, in buckets of hashed keys that hold less than one key on average."""

    def __init__(self, keys: np.ndarray, ratios: np.ndarray):
        bits = len(keys).bit_length()
        self.shift = np.uint64(63 - bits)
        buckets = self._buckets(keys)
        order = np.argsort(buckets, kind="stable")
        self.keys, self.ratios = keys[order], ratios[order].astype(np.float32)
        sizes = np.bincount(buckets, minlength=1 << (bits + 1))
        self.begins = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ratio of each key, NaN for those that the table lacks."""
        ratios = np.full(len(keys), np.nan, np.float32)
        buckets = self._buckets(keys)
        at, end = self.begins[buckets], self.begins[buckets + 1]
        left = np.flatnonzero(at < end)
        while len(left):
            place = at[left]
            same = self.keys[place] == keys[left]
            ratios[left[same]] = self.ratios[place[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return ratios


@dataclass
class Ratios:
    """The ratios that every task gets, and the rows (``key``, ``ratio``) of the rarer ones, if there are more."""

    shared: RatioTable
    rest: DataFrame | None


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of n-grams and contexts, and slope and constant of the two curves."""

    ratios: Ratios
    density: tuple[float, float]
    peak: tuple[float, float]


def _grams(piece: TextSlice) -> np.ndarray:
    """For every position the last ``ORDER`` bytes as a number, cut at the space before the word."""
    codes, reach = endings(piece)
    return codes & _CUT[np.minimum(reach, ORDER - 1)]


def _predicts(piece: TextSlice) -> np.ndarray:
    """Positions that carry text: letters, and the first space after a word."""
    space = piece.data == SPACE
    return ~(space & np.concatenate(([True], space[:-1])))


def _context_keys(grams: np.ndarray) -> np.ndarray:
    """Keys of the contexts that n-grams end."""
    return grams >> np.uint64(8) | np.uint64(_CONTEXT)


def count_grams(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """Occurrences of every n-gram in toxic and in ordinary texts, counted in the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = (Tally(), Tally())

        def rows(toxic: int) -> pa.RecordBatch:
            grams, counts = tallies[toxic].take()
            own, other = pa.array(counts.astype(np.int64)), pa.array(np.zeros(len(grams), np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), own if toxic else other, other if toxic else own],
                names=["gram", "toxic", "ordinary"])

        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for piece in slices(batch.column(0)):
                grams, used = _grams(piece), _predicts(piece)
                owner = np.repeat(toxic[piece.first : piece.last], np.diff(piece.starts))
                for k in (0, 1):
                    tallies[k].add(grams[used & (owner == bool(k))])
                    if tallies[k].full:
                        yield rows(k)
        yield rows(0)
        yield rows(1)

    return (labelled.select(text, F.col(label).cast("int") == 1)
            .mapInArrow(count, "gram long, toxic long, ordinary long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _shared_orders(grams: DataFrame) -> DataFrame:
    """``grams`` with ``lower``: the shared chance of the last byte given one byte less of context.

    Continuation counts of each order come from the distinct n-grams of the order
    above; orders are discounted and interpolated down to equal chances.  Each order is
    small and used several times, so it is saved.
    """
    levels, above = {}, grams.select("gram")
    for n in range(ORDER - 1, 0, -1):
        kept = F.col("gram").bitwiseAND(F.lit((1 << (8 * n)) - 1))
        above = levels[n] = saved(above.select(kept.alias("gram")).groupBy("gram").agg(F.count("*").alias("n")))
    lower = None
    for n in range(1, ORDER):
        level = levels[n].withColumn("context", F.shiftrightunsigned("gram", 8))
        contexts = level.groupBy("context").agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        level = level.join(contexts, "context")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            level = level.withColumn("short", F.col("gram").bitwiseAND(F.lit((1 << (8 * (n - 1))) - 1)))
            level = level.join(lower.select(F.col("gram").alias("short"), F.col("p").alias("below")), "short")
            below = F.col("below")
        lower = saved(level.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * below)
                                            / F.col("all")).alias("p")))
    short = F.col("gram").bitwiseAND(F.lit((1 << (8 * (ORDER - 1))) - 1))
    return (grams.withColumn("short", short)
            .join(lower.select(F.col("gram").alias("short"), F.col("p").alias("lower")), "short").drop("short"))


def _ratio_rows(grams: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each n-gram, and of each context for the bytes it was not seen with, by ``key``."""
    with_context = saved(_shared_orders(grams).withColumn("context", F.shiftrightunsigned("gram", 8)))
    contexts = with_context.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")])

    def unseen(c: str):
        return F.when(F.col(f"{c}_all") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_all")).otherwise(1.0)

    def chance(c: str):
        seen = F.when(F.col(f"{c}_all") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_all"))
        return F.coalesce(seen, F.lit(0.0)) + unseen(c) * F.col("lower")

    whole = with_context.join(contexts, "context").select(
        F.col("gram").alias("key"), F.log(chance("toxic") / chance("ordinary")).alias("ratio"),
        (F.col("toxic") + F.col("ordinary")).alias("n"))
    return whole.unionByName(contexts.select(
        F.col("context").bitwiseOR(F.lit(_CONTEXT)).alias("key"),
        F.log(unseen("toxic") / unseen("ordinary")).alias("ratio"),
        (F.col("toxic_all") + F.col("ordinary_all")).alias("n")))


def _share_ratios(rows: DataFrame) -> Ratios:
    """All ratios for every task if they are at most ``SHARED_RATIOS``, else those of the most frequent keys."""
    rows = saved(rows.select("key", F.col("ratio").cast("float").alias("ratio"), F.length(F.bin("n")).alias("digits")))
    least, held, rest = 100, 0, None
    for digits, size in rows.groupBy("digits").count().orderBy(F.desc("digits")).collect():
        if held + size > SHARED_RATIOS:
            rest = rows.where(F.col("digits") < least).select("key", "ratio")
            break
        least, held = digits, held + size
    table = rows.where(F.col("digits") >= least).select("key", "ratio").toArrow()
    return Ratios(RatioTable(table["key"].to_numpy().view(np.uint64), table["ratio"].to_numpy()), rest)


def _word_ends(letters: np.ndarray) -> np.ndarray:
    """Positions after the last byte of each word, its space included; long words are cut."""
    last = letters == SPACE
    places = np.arange(len(letters))
    begins = np.maximum.accumulate(np.where(np.concatenate(([True], last[:-1])), places, 0))
    return np.flatnonzero(last | ((places - begins) % LONGEST_WORD == LONGEST_WORD - 1)) + 1


def _with_rare_ratios(df: DataFrame, ratios: Ratios, shared: Broadcast, text: str) -> DataFrame:
    """``df`` with the ratios in column ``_FOUND`` that its texts need beyond the shared ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in text_chunks(batch, "text", SCORED_BYTES):
                ids = part.column(0).to_numpy()
                for piece in slices(part.column(1), SCORED_BYTES):
                    used = np.flatnonzero(_predicts(piece))
                    grams = _grams(piece)[used]
                    lacking = np.isnan(table.find(grams))
                    grams, rows = grams[lacking], piece.rows_of(used[lacking])
                    keys, rows = np.concatenate((grams, _context_keys(grams))), np.tile(rows, 2)
                    order = np.lexsort((keys, rows))
                    keys, rows = keys[order], rows[order]
                    new = np.ones(len(keys), bool)
                    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[piece.first + rows[new]]), pa.array(keys[new].view(np.int64))], names=[_ROW, "key"])

    rows = saved(df.withColumn(_ROW, F.monotonically_increasing_id()))
    found = (rows.select(_ROW, F.col(text).alias("text")).mapInArrow(run, f"{_ROW} long, key long")
             .join(ratios.rest, "key").groupBy(_ROW).agg(F.collect_list(F.struct("key", "ratio")).alias(_FOUND)))
    return rows.join(found, _ROW, "left").drop(_ROW)


def _with_evidence(df: DataFrame, ratios: Ratios, text: str, density: str) -> DataFrame:
    """``df`` with the logarithm of each whole text's density, and its peak in column ``PEAK``."""
    shared = df.sparkSession.sparkContext.broadcast(ratios.shared)

    def compute(texts: pa.Array, rare: pa.Array | None = None) -> list[pa.Array]:
        tables, density, peak = [shared.value], np.zeros(len(texts)), np.zeros(len(texts))
        if rare is not None:
            keys, first = np.unique(rare.flatten().field("key").to_numpy().view(np.uint64), return_index=True)
            tables.append(RatioTable(keys, rare.flatten().field("ratio").to_numpy()[first]))
        for piece in slices(texts, SCORED_BYTES):
            used = np.flatnonzero(_predicts(piece))
            if not len(used):
                continue
            grams = _grams(piece)[used]
            ratio = np.full(len(grams), np.nan, np.float32)
            for keys in (lambda own: own, _context_keys):
                for table in tables:
                    unseen = np.flatnonzero(np.isnan(ratio))
                    ratio[unseen] = table.find(keys(grams[unseen]))
            ratio = np.nan_to_num(ratio)
            sums = np.concatenate(([0.0], np.cumsum(ratio, dtype=np.float64)))
            bounds = np.searchsorted(used, piece.starts)
            sizes = np.diff(bounds)

            ends = np.arange(1, len(used) + 1)
            stretch = (sums[ends] - sums[np.maximum(ends - STRETCH, np.repeat(bounds[:-1], sizes))]) / STRETCH
            rows = np.flatnonzero(sizes)
            peak[piece.first + rows] = np.maximum.reduceat(stretch, bounds[:-1][rows])

            words = _word_ends(piece.data[used])
            excess = np.maximum(np.diff(sums[np.concatenate(([0], words))]) - WORD_EVIDENCE, 0)
            first = np.searchsorted(words, bounds, side="right")
            density[piece.first : piece.last] = (np.diff(np.concatenate(([0.0], np.cumsum(excess)))[first])
                                                 / (np.diff(first) + EXTRA_WORDS))
        return [pa.array(np.log(np.maximum(density, 0) + 0.01)), pa.array(peak)]

    fields = f"`{density}` double, `{PEAK}` double"
    if ratios.rest is None:
        return with_arrow_columns(df, text, fields, compute)
    return with_arrow_columns(_with_rare_ratios(df, ratios, shared, text), text, fields, compute, SCORED_BYTES, (_FOUND,))


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and constant of a logistic curve through a histogram whose weights add up to 1."""
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    x, weight = np.concatenate([x, x]), np.concatenate([toxic, ordinary])
    y = np.repeat([1.0, 0.0], len(evidence))
    beta, ridge = np.zeros(2), np.diag([RIDGE, RIDGE / 10])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (weight * (y - p)) - ridge @ beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel | None:
    """Learn from every row of ``labelled`` (label 1 is toxic, 0 ordinary; null labels are left out).

    Equal texts stay together on one side: counted by the language models or used for the
    curve.  If a side lacks one of the classes, as in tiny tables, all rows serve both ends.
    Returns None if one of the classes has no rows.
    """
    labelled = labelled.where(F.col(label).isNotNull()).select(text, label)
    for_curve = F.pmod(F.xxhash64(text), F.lit(CURVE_SHARE)) == 0
    sides = labelled.select(F.col(label) == 1, for_curve).distinct().collect()
    if len({toxic for toxic, _ in sides}) < 2:
        return None
    counted, judged = labelled, labelled
    if len(sides) == 4:
        counted, judged = labelled.where(~for_curve), labelled.where(for_curve)
    ratios = _share_ratios(_ratio_rows(saved(count_grams(counted, text, label))))
    histogram = (_with_evidence(judged, ratios, text, "density")
                 .groupBy(F.round("density", 1).alias("density"), F.round(PEAK, 1).alias("peak"))
                 .agg(F.count_if(F.col(label) == 1).alias("toxic"), F.count_if(F.col(label) != 1).alias("ordinary"))
                 .orderBy("density", "peak").toPandas())
    density, peak, toxic, ordinary = (histogram[c].to_numpy(float) for c in histogram)
    # A single peak must outweigh the rarity of toxic texts; density is judged as if both classes were equally common.
    return ToxicityModel(ratios, _fit_curve(density, toxic / toxic.sum() / 2, ordinary / ordinary.sum() / 2),
                         _fit_curve(peak, toxic / (toxic + ordinary).sum(), ordinary / (toxic + ordinary).sum()))


def score_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text",
                   score: str = "score") -> DataFrame:
    """``df`` with a score from 0 to 1 for each whole text, higher for likelier toxic.

    Null and empty texts count as texts without evidence.  Without a model every score is 0.
    """
    if model is None:
        return df.withColumn(score, F.lit(0.0))
    judged = _with_evidence(df, model.ratios, text, score)
    (by_density, density), (by_peak, peak) = model.density, model.peak
    logit = F.greatest(by_density * F.col(score) + density, by_peak * F.col(PEAK) + peak)
    return judged.withColumn(score, 1 / (1 + F.exp(-logit))).drop(PEAK)


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return documents.select("doc_id", "text").join(bounded_broadcast(known), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by models that a third of the labels took no part in."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(_labelled(documents, labels.where(~held_out)))
    scored = score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_SCORE``, by models of all labelled documents."""
    scored = score_toxicity(documents, fit_toxicity(_labelled(documents, labels)), score="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_SCORE).select(*documents.columns)

"""Quality rules for texts: plain counts, and how far a text's histograms lie from those of its language.

Two histograms describe a text: the classes of its characters, and how often it uses the
most common words of its language.  A reference for each language sums them over all
documents that the table gives that language.  The Jensen-Shannon distance between text
and reference (0 if equal, 1 if nothing is shared) grows with symbols, capitals, bare word
lists and endless repetition.  Few words scatter widely, so the limits widen as texts get
shorter, and very short ones aren't judged by their words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.once import evaluated_once

#: Texts of fewer words fail.
SHORTEST_WORDS = 20
#: Texts with a larger percentage of words in repeated windows fail.
REPEATED_PERCENT = 30
WINDOW_WORDS = 8

#: Common words of each language that the word histogram counts.
COMMON_WORDS = 20
#: Languages with fewer documents get no reference of their own, nor do those beyond the most frequent ones.
LANGUAGE_DOCUMENTS = 50
LANGUAGES = 100
#: Different words that the search for common ones tracks at once in each language.
TRACKED_WORDS = 10_000

#: Words from which the word histogram is judged.
JUDGED_WORDS = 50
#: Largest distance of a very long text, and how much more a text of one word may have; that part falls with
#: the root of the number of words.
WORD_LIMIT = (0.15, 1.4)
CHARACTER_LIMIT = (0.12, 0.9)

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Classes of characters beside white space: other letters, capitals, digits and punctuation; the rest is one too.
CLASSES = (r"[\p{L}\p{M}&&[^\p{Lu}\p{Lt}]]+", r"[\p{Lu}\p{Lt}]+", r"\p{N}+", r"[.,;:!?'()\-]+")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Reference:
    """Shares of one language's common words and of its character classes; the last of each is all the rest."""

    language: str
    words: tuple[str, ...]
    word_shares: tuple[float, ...]
    class_shares: tuple[float, ...]


def _prepared(documents: DataFrame, text: str, language: str | None) -> DataFrame:
    """Each row as one column beside its ``text``, ``language`` and ``words``, whatever other columns are called."""
    whole = F.coalesce(F.col(text), F.lit(""))
    named = F.col(language).cast("string") if language else F.lit(None).cast("string")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            whole.alias("text"), named.alias("language"))
    return evaluated_once(rows, "words", F.array_remove(F.split("text", SPACES), ""))


def _next_to(values: Column, distance: int, combine) -> Column:
    """Each element combined with the one that stands ``distance`` after it, as long as there is one."""
    return F.zip_with(F.slice(values, 1, F.greatest(F.size(values) - distance, F.lit(0))),
                      F.slice(values, distance + 1, F.greatest(F.size(values) - distance, F.lit(0))), combine)


def _counted(rows: DataFrame) -> DataFrame:
    """``rows`` with their plain counts.

    The hash of eight words comes from those of four, two and one.  Only a text with equal
    windows has them sorted, so that equal ones are neighbours; each such window covers
    the words up to the next one.
    """
    rows = evaluated_once(rows, "windows1", F.transform("words", lambda word: F.xxhash64(word)))
    for half in (1, 2, 4):
        windows = _next_to(F.col(f"windows{half}"), half, lambda a, b: F.xxhash64(a, b))
        rows = evaluated_once(rows, f"windows{2 * half}", windows).drop(f"windows{half}")
    ordered = F.when(F.size(F.array_distinct("windows8")) < F.size("windows8"), F.array_sort(
        F.transform("windows8", lambda window, at: F.struct(window.alias("hash"), at.alias("at")))))
    rows = evaluated_once(rows, "ordered", ordered).drop("windows8")

    def repeated(window: Column, place: Column) -> Column:
        return (F.get("ordered", place - 1)["hash"].eqNullSafe(window["hash"])
                | F.get("ordered", place + 1)["hash"].eqNullSafe(window["hash"]))

    starts = F.array_sort(F.transform(F.filter("ordered", repeated), lambda window: window["at"]))
    rows = evaluated_once(rows, "starts", F.coalesce(starts, F.array().cast("array<int>"))).drop("ordered")
    covered = F.aggregate(_next_to(F.col("starts"), 1, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS))), F.lit(0),
                          lambda total, words: total + words)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = evaluated_once(rows, "lines", lines)
    return rows.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.when(F.size("starts") > 0, covered + WINDOW_WORDS).otherwise(0).cast("long"),
    }).drop("lines", "starts")


def _class_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``classes``, the number of characters in each class, white space first and the rest last."""
    rows = evaluated_once(rows, "left0", F.array_join("words", ""))
    sizes = [F.length("text") - F.length("left0")]
    for number, pattern in enumerate(CLASSES):
        rows = evaluated_once(rows, f"left{number + 1}", F.regexp_replace(f"left{number}", pattern, ""))
        sizes.append(F.length(f"left{number}") - F.length(f"left{number + 1}"))
    rows = evaluated_once(rows, "classes", F.array(*sizes, F.length(f"left{len(CLASSES)}")))
    return rows.drop(*[f"left{number}" for number in range(len(CLASSES) + 1)])


def language_references(documents: DataFrame, text: str = "text", language: str = "lang") -> list[Reference]:
    """The references of the languages that documents are labelled with, from all their texts.

    A word is common if many documents hold it.  The result is at most ``LANGUAGES`` times
    ``COMMON_WORDS`` words, however large the table is.
    """
    named = documents.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    frequent = [r.language for r in named.where("language IS NOT NULL").groupBy("language").count()
                .where(F.col("count") >= LANGUAGE_DOCUMENTS).orderBy(F.desc("count"), "language").limit(LANGUAGES).collect()]
    if not frequent:
        return []
    rows = _prepared(named.where(F.col("language").isin(frequent)), "text", "language").drop("row")
    found = (rows.select("language", F.explode(F.array_distinct("words")).alias("word")).groupBy("language")
             .agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})").alias("top")).collect())
    common = {r.language: tuple(sorted(w.item for w in r.top)) for r in found}
    places = sorted({w for words in common.values() for w in words})
    counts = _class_counts(evaluated_once(rows, "common", F.filter("words", lambda w: w.isin(places))))
    used = F.transform(_own_words(common), lambda word: F.size(F.filter("common", lambda w: w == word)))
    counts = evaluated_once(counts.select("language", F.size("words").alias("size"), "classes", "common"), "used", used)
    sums = counts.groupBy("language").agg(
        F.sum("size").alias("size"),
        F.array(*[F.sum(F.get("used", F.lit(k))) for k in range(COMMON_WORDS)]).alias("used"),
        F.array(*[F.sum(F.get("classes", F.lit(k))) for k in range(len(CLASSES) + 2)]).alias("classes"))
    references = []
    for r in sums.orderBy("language").collect():
        used = [n for n in r.used if n is not None]
        total, characters = max(r.size, 1), max(sum(r.classes), 1)
        references.append(Reference(r.language, common.get(r.language, ()),
                                    tuple(n / total for n in [*used, r.size - sum(used)]),
                                    tuple(n / characters for n in r.classes)))
    return references


def _own_words(common: dict[str, tuple[str, ...]]) -> Column:
    """The common words of a row's language."""
    own = F.lit(None).cast("array<string>")
    for language, words in common.items():
        own = F.when(F.col("language") == language, F.array(*map(F.lit, words))).otherwise(own)
    return own


def _distance(counts: Column, total: Column, shares: Column) -> Column:
    """Jensen-Shannon distance between a histogram of counts and one of shares, either with a last class for all the rest."""
    total = F.greatest(total, F.lit(1)).cast("double")

    def part(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    def pair(own: Column, other: Column) -> Column:
        return part(own, other) + part(other, own)

    parts = F.zip_with(counts, shares, lambda n, share: F.when(n.isNull(), 0.0).otherwise(pair(n / total, share)))
    rest = F.greatest(1 - F.aggregate(counts, F.lit(0), lambda a, n: a + n) / total, F.lit(0.0))
    return F.sqrt(F.greatest((F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
                              + F.when(F.size(counts) < F.size(shares), pair(rest, F.element_at(shares, -1)))
                              .otherwise(0.0)) / 2, F.lit(0.0)))


def judge_texts(documents: DataFrame, references: list[Reference], text: str = "text",
                language: str | None = "lang") -> DataFrame:
    """``documents`` with their counts, ``base_failed``, both distances and whether they are ``kept``.

    A text is compared with the reference of its language, and with the nearest of all where
    the table names no known language.  Null texts count as empty; without references the
    plain counts decide.  Every row keeps its place, repeated ones too, and columns named
    like the new ones are replaced.
    """
    rows = _class_counts(_counted(_prepared(documents, text, language)))
    known = F.array(*[F.struct(F.lit(r.language).alias("language"), F.array(*map(F.lit, r.words)).alias("words"),
                               F.array(*map(F.lit, r.word_shares)).alias("word_shares"),
                               F.array(*map(F.lit, r.class_shares)).alias("class_shares")) for r in references])
    if references:
        places = sorted({w for r in references for w in r.words})
        rows = evaluated_once(rows, "common", F.filter("words", lambda w: w.isin(places)))
        own = F.filter(known, lambda r: r["language"] == F.col("language"))

        def distances(reference: Column) -> Column:
            return F.struct(_distance(reference["used"], F.size("words"), reference["word_shares"]).alias("words"),
                            _distance(F.col("classes"), F.length("text"), reference["class_shares"]).alias("classes"))

        def used(reference: Column) -> Column:
            counts = F.transform(reference["words"], lambda word: F.size(F.filter("common", lambda w: w == word)))
            return F.struct(counts.alias("used"), reference["word_shares"].alias("word_shares"),
                            reference["class_shares"].alias("class_shares"))

        rows = evaluated_once(rows, "compared", F.transform(F.when(F.size(own) > 0, own).otherwise(known), used))
        rows = evaluated_once(rows, "nearest", F.array_min(F.transform("compared", distances)))
    else:
        rows = rows.withColumn("nearest", F.lit(None).cast("struct<words:double,classes:double>"))

    def within(distance: str, limit: tuple[float, float]) -> Column:
        allowed = limit[0] + limit[1] / F.sqrt(F.greatest("n_words", F.lit(1)))
        return F.coalesce(F.col(f"nearest.{distance}") <= allowed, F.lit(True))

    failed = ((F.col("n_words") < SHORTEST_WORDS)
              | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
    near = within("classes", CHARACTER_LIMIT) & ((F.col("n_words") < JUDGED_WORDS) | within("words", WORD_LIMIT))
    new = {"base_failed": failed, "word_distance": F.col("nearest.words"), "character_distance": F.col("nearest.classes"),
           "kept": ~failed & near}
    others = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in {*COUNTS, *new}]
    return rows.select(*others, *COUNTS, *[column.alias(name) for name, column in new.items()])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_texts(documents, language_references(documents)).select(
        "doc_id", *COUNTS, "base_failed", "kept", "word_distance", "character_distance")

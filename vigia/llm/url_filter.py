"""Block or allow URLs: rules for known hosts, and a classifier for all others.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained on a small table of labelled URLs.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.literal_table import literal_table

#: Host and path of known sites, with their verdict.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

#: URLs made up as training examples: what a crawl for text should leave out, and ordinary pages.
BLOCKED_URLS = """
casino-royal.example.com/slots online-casino.example.org/bonus win-casino.example.com/en/12 casino.example.org/en/3.html
mega-win.example.com/jackpot/ poker-bets.example.com/en/88 bets.example.org/de/5 sports-bets.example.com/odds
free-spins.example.org/en/7 free-bets-online.example.com/fr/41 best-bets.example.com/live free-money.example.org/win
ads.example.com/en/19 ads-server.example.org/click click-track.example.com/pixel ad-track.example.org/en/2 track.example.com/ads
spam.example.com/en/77 spam-links.example.org/es/9 link-farm.example.com/seo farm-spam.example.org/en/4 seo-farm.example.com/fr/6
cheap-meds.example.com/buy pills.example.org/en/51 buy-pills.example.com/de/8 cheap-viagra.example.org/pills cheap-watches.example.com/en/3
adult.example.com/en/14 adult-video.example.org/x xxx.example.com/en/6 adult-cams.example.com/fr/2 sex-x.example.org/es/31
""".split()
ORDINARY_URLS = """
www.example.com/en/12 blog.example.org/fr/77 m.example.com/de/5 news.example.org/en/301 city-library.example.com/es/44
www.university.example.org/physics/lecture-3.html garden.example.com/en/roses recipes.example.org/fr/soup travel.example.com/en/9
history.example.org/de/1848 www.museum.example.com/en/visit weather.example.org/es/today blog.mountains.example.com/en/7.html
thatione.example.com/en/4033 m.rethion.example.org/de/812/ thenre.example.com/fr/66 www.onthath.example.org/en/23 ingthe.example.com/es/5
erthand.example.org/en/904 blog.ntherion.example.com/de/17 stother.example.com/en/1200.html m.hathing.example.org/fr/38
school.example.org/en/timetable forum.example.com/en/thread/51 docs.example.org/en/install science.example.com/de/atoms
music.example.org/fr/notes books.example.com/en/1001 health.example.org/en/sleep www.council.example.org/en/minutes/2019
""".split()

#: Labelled URLs that training reads at most; hashes pick them where there are more.
TRAINING_URLS = 20_000
FEATURES = 1 << 12
_LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-case text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, *_LETTERS), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _grams(text: Column, mark: str) -> Column:
    """Character 3- and 4-grams of a text between two bounds, marked with the part of the URL they come from.

    All digits count as 0, since numbers name pages and not kinds of pages.
    """
    bounded = F.concat(F.lit("^"), F.translate(text, "123456789", "000000000"), F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(bounded) - n + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(bounded, at, F.lit(n))))

    return F.concat(of_length(3), of_length(4))


def _features(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    grams = urls.withColumn("__grams", F.concat(_grams(host, "h"), _grams(path, "p")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams", outputCol="__features").transform(grams)


def filter_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``block_score`` (0 to 1) and ``verdict``.

    ``labelled`` has columns ``url`` and ``verdict`` (block or allow).  If it lacks one of
    the verdicts, URLs without a rule get the other one, or allow if it is empty.
    Columns of ``urls`` with one of these names are replaced.
    """
    sample = (labelled.where("url is not null and verdict is not null").select("url", "verdict").distinct()
              .orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
              .withColumn("label", (F.col("verdict") == "block").cast("double")).persist())
    kinds = [r[0] for r in sample.select("verdict").distinct().collect()]
    parted = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parted = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if len(kinds) == 2:
        model = LogisticRegression(featuresCol="__features", labelCol="label", probabilityCol="__probability",
                                   rawPredictionCol="__raw", predictionCol="__prediction", regParam=0.01).fit(
            _features(sample, url_host(F.col("url")), url_path(F.col("url"))))
        scored = model.transform(_features(parted, F.col("host"), F.col("path")))
        scored = scored.withColumn("block_score", vector_to_array("__probability")[1]).drop(
            "__grams", "__features", "__probability", "__raw", "__prediction")
    else:
        scored = parted.withColumn("block_score", F.lit(float(kinds == ["block"])))
    sample.unpersist()
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    return scored.withColumn("verdict", F.coalesce(
        by_rule, F.when(F.col("block_score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, by the rules and a classifier of the example URLs."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    examples = [(f"https://{u}", "block") for u in BLOCKED_URLS] + [(f"https://{u}", "allow") for u in ORDINARY_URLS]
    judged = filter_urls(pages, literal_table(spark, examples, ["url", "verdict"]))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")

"""Allow or block URLs by host rules and, where none fits, by a trained model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. A null URL, or one
without ``://``, has an empty host and path; the model judges it too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_LENGTHS = (3, 4, 5)
HASHED_FEATURES = 1 << 13

#: Invented addresses of the two sorts, as a start for a real labelled table.
BLOCKED_EXAMPLES = """
cheap-pills.test/buy casino-bonus.test/win free-bets.test/today spam-links.test/a ads-network.test/click
track-ads.test/pixel buy-pills-online.test/ best-casino.test/slots free-bet-tips.test/ link-farm.test/seo
spam-mail.test/list adult-cams.test/live xxx-videos.test/ poker-casino.test/bonus win-free-money.test/now
cheap-replica-watches.test/sale payday-loans.test/apply ad-tracker.test/t.gif banner-ads.test/serve
hot-singles.test/chat free-spins.test/slots pills-discount.test/order content-farm.test/page spam-blog.test/post
betting-odds.test/free crypto-giveaway.test/claim malware-download.test/setup phishing-login.test/verify
""".split()
ALLOWED_EXAMPLES = """
www.city-library.test/en/catalogue blog.gardening.test/en/12 news.daily.test/fr/politics/81 m.weather.test/de/48
university.test/research/papers museum.test/es/visit www.recipes.test/en/bread/7 blog.mountains.test/en/195
docs.software.test/manual/install school.test/fr/27.html www.history.test/de/553 science.test/en/physics/9
m.transport.test/timetable www.health.test/en/advice theatre.test/programme blog.reading.test/es/3
farmers-market.test/en/opening the-press.test/en/8 www.statistics.test/data/2020 blog.travel.test/en/other/44
hospital.test/contact www.council.test/en/minutes/12 astronomy.test/en/673 www.music.test/fr/92.html
m.theatre.test/en/270 islands.test/en/633/ www.there.test/en/11 other.test/de/963
""".split()


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: str) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters in lower case."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def example_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled URLs: ``url`` and ``label`` (1 means block)."""
    rows = [(f"https://{url}", 1.0) for url in BLOCKED_EXAMPLES] + [(f"https://{url}", 0.0) for url in ALLOWED_EXAMPLES]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the model on a table of ``url`` and ``label``, meant to be small."""
    stages = [RegexTokenizer(inputCol="address", outputCol="letters", pattern="(?s).", gaps=False)]
    for n in NGRAM_LENGTHS:
        stages += [
            NGram(n=n, inputCol="letters", outputCol=f"grams{n}"),
            HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}"),
        ]
    stages += [
        VectorAssembler(inputCols=[f"hashed{n}" for n in NGRAM_LENGTHS], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50),
    ]
    address = F.concat(url_host("url"), url_path("url"))
    return Pipeline(stages=stages).fit(labelled.select(address.alias("address"), F.col("label").cast("double")))


def judge_urls(urls: DataFrame, rules: list[Rule], model: PipelineModel, key: str, url: str = "url") -> DataFrame:
    """One row per row of ``urls``: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest rule that fits decides; otherwise the model blocks at a score
    of one half. ``rules`` is a short list of settings, not a table.
    """
    parsed = urls.select(F.col(key), url_host(url).alias("host"), url_path(url).alias("path"))
    scored = model.transform(parsed.withColumn("address", F.concat("host", "path")))
    fitting = [
        F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: -len(rule.text))
    ]
    rule = F.coalesce(*fitting, F.lit(None).cast("struct<text:string,verdict:string>"))
    score = vector_to_array("probability")[1]
    return scored.select(
        key,
        "host",
        "path",
        rule["text"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )

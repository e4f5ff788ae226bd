"""Allow or block web pages by their URL: listed rules first, then boosted trees on lexical features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.llm.common import filled, join_stored, read, stored


class Rule(NamedTuple):
    """What to do with a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

FEATURES = [
    "url_chars", "host_chars", "path_chars", "host_depth", "path_depth", "digit_ratio", "hyphens",
    "entropy", "parameters", "fragment", "suffix_log_count", "suffix_bad_share",
]
TRAINING_URLS = 200_000  # labelled URLs of which half train the trees, chosen by hash; all others count for suffixes
TREES = 20
DEPTH = 4
PRIOR_WEIGHT = 20.0  # URLs that the overall share of bad ones counts as in a suffix's own share
BLOCK_FROM = 0.8


def url_host(url: str | Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(filled(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.regexp_extract(filled(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits as (rule, verdict), or null. Meant for lists of up to some hundreds."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def _lexical(urls: DataFrame, url: str) -> DataFrame:
    """``urls`` with the features that need nothing but the URL, and ``_suffix``, the last two labels of its host."""
    text, host, path = filled(url), url_host(url), url_path(url)
    length = F.length(text).cast("double")
    letters = F.array_sort(F.split(text, ""))
    runs = F.transform(F.array_distinct(letters), lambda c: F.length(text) - F.length(F.replace(text, c)))
    entropy = F.aggregate(runs, F.lit(0.0), lambda s, n: s - n / length * F.log2(n / length))
    return urls.withColumns(
        {
            "url_chars": length,
            "host_chars": F.length(host).cast("double"),
            "path_chars": F.length(path).cast("double"),
            "host_depth": F.size(F.split(host, "[.]")).cast("double"),
            "path_depth": F.regexp_count(path, F.lit("/")).cast("double"),
            "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(length, F.lit(1.0)),
            "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
            "entropy": F.when(length > 0, entropy).otherwise(0.0),
            "parameters": F.regexp_count(text, F.lit("[?&][^=&#]*=")).cast("double"),
            "fragment": F.contains(text, F.lit("#")).cast("double"),
            "_suffix": _suffix(host),
        }
    )


class UrlModel:
    """Gradient-boosted trees that score how likely a URL is bad.

    ``labelled`` has a URL and 0 or 1 in ``bad``; rows without a label are ignored. Half of
    the rows, up to a bound, train the trees. All others give each host suffix its count and
    its smoothed share of bad URLs, so that no tree sees a share that its own label went into.
    If the labels lack one of the two classes, every URL scores the overall share of bad ones.
    """

    def __init__(self, labelled: DataFrame, url: str = "url", bad: str = "bad"):
        rows = stored(labelled.where(F.col(bad).isNotNull()).select(F.col(url).alias("_url"), F.col(bad).alias("_bad")), "labelled")
        total, share = rows.agg(F.count("*"), F.coalesce(F.avg("_bad"), F.lit(0.0))).first()
        self.share, self.trees = float(share), None
        chosen = F.pmod(F.xxhash64(filled("_url")), F.lit(1 << 20)) < min(1.0, TRAINING_URLS / max(1, total)) * (1 << 20)
        chosen = chosen & (F.pmod(F.hash(filled("_url")), F.lit(2)) == 1)
        smoothed = (F.sum("_bad") + PRIOR_WEIGHT * self.share) / (F.count("*") + PRIOR_WEIGHT)
        counts = rows.where(~chosen).groupBy(_suffix(url_host("_url")).alias("_suffix"))
        self.suffixes = stored(
            counts.agg(F.log1p(F.count("*")).alias("suffix_log_count"), smoothed.alias("suffix_bad_share")), "suffixes"
        )
        training = self._features(_lexical(rows.where(chosen), "_url"))
        training = stored(training.select("_features", F.col("_bad").cast("double").alias("_bad")), "training")
        if training.select("_bad").distinct().count() == 2:
            trees = GBTClassifier(
                featuresCol="_features", labelCol="_bad", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, minInstancesPerNode=20, seed=1
            )
            self.trees = trees.fit(training)

    def _features(self, urls: DataFrame) -> DataFrame:
        known = join_stored(urls, self.suffixes, ["_suffix"], "left")
        known = known.na.fill({"suffix_log_count": 0.0, "suffix_bad_share": self.share})
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(known)

    def score(self, urls: DataFrame, url: str = "url", out: str = "bad_score") -> DataFrame:
        """``urls`` with the probability in [0, 1] that each is bad; a null URL scores as an empty one."""
        if self.trees is None:
            return urls.withColumn(out, F.lit(self.share))
        inputs = [F.col(c) for c in urls.columns]
        wrapped = urls.select(F.struct(*inputs).alias("_row"), F.col(url).alias("_url"))
        scored = self.trees.transform(self._features(_lexical(wrapped, "_url")))
        scored = scored.select("_row", vector_to_array("probability")[1].alias("_score"))
        return scored.select("_row.*", "_score").drop(out).withColumnRenamed("_score", out)


def judge_urls(urls: DataFrame, model: UrlModel, rules: list[Rule], url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_score``; such columns are replaced.

    The longest rule that fits decides. Other URLs are blocked from a score of ``BLOCK_FROM``.
    """
    scored = model.score(urls, url)
    host, path = url_host(url), url_path(url)
    rule = matching_rule(rules, F.col("host"), F.col("path"))
    judged = scored.withColumns({"host": host, "path": path}).withColumn("_rule", rule)
    learned = F.when(F.col("bad_score") >= BLOCK_FROM, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", learned)}).drop("_rule")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its host and path, the rule that fits, and whether to allow or block it.

    The trees learn from pages whose document is labelled: one of low quality or with toxic
    text makes its URL a bad one. The number in a page's path is the id of its document.
    """
    pages = read(spark, folder, "pages").select("page_id", "url")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    labels = stored(read(spark, folder, "labels").select("doc_id", bad.alias("bad")), "labels")
    number = F.regexp_extract(url_path("url"), r"/([0-9]{1,18})(?![0-9])", 1)
    labelled = join_stored(pages.withColumn("doc_id", number.try_cast("long")), labels, ["doc_id"], "inner")
    judged = judge_urls(pages, UrlModel(labelled), RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_score")

"""Mix sources by temperature: flatten their token shares, then repeat blocks of documents to match."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from troupe.llm.common import filled, join_stored, read, stored

BLOCKS = 1024  # per source
MAX_REPEATS = 2.0
BISECTIONS = 30


def token_count(text: str = "text") -> Column:
    """Number of words between white space."""
    return F.regexp_count(filled(text), F.lit(r"\S+")).cast("long")


def _spread(shares: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the shares raised to ``exponent``, and how often the scarcest source then repeats."""
    power = F.pow("share", F.lit(exponent))
    total, weighted, least, most = shares.agg(
        F.sum(power), F.sum(power * F.log("share") * exponent), F.min("share"), F.max("share")
    ).first()
    return math.log(total) - weighted / total, (most / least) ** (1 - exponent)


def mixing_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent in [0, 1] for ``shares`` (one row per source, ``share`` above 0), by bisection.

    1 keeps the natural shares and 0 makes all sources equal. The result is the smallest
    exponent whose repeats stay within ``max_repeats``, or the largest that reaches
    ``entropy`` (in nats; 0 if no exponent reaches it). With both limits the repeats win.
    """

    def boundary(holds_below) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(BISECTIONS):
            middle = (low + high) / 2
            low, high = (middle, high) if holds_below(*_spread(shares, middle)) else (low, middle)
        return low, high

    exponent = 0.0
    if entropy is not None:
        exponent = boundary(lambda reached, _: reached >= entropy)[0]
    if max_repeats is not None and _spread(shares, exponent)[1] > max_repeats:
        exponent = boundary(lambda _, repeats: repeats > max_repeats)[1]
    return exponent


def mix(
    docs: DataFrame,
    tokens: Column | None = None,
    source: str = "source",
    key: str = "doc_id",
    entropy: float | None = None,
    max_repeats: float | None = MAX_REPEATS,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` mixed to target weights: each row once per pass of its source that includes it.

    Adds ``mix_pass`` (from 0), ``mix_weight`` (target share of the source) and
    ``mix_position`` in [0, 1): in the order of ``mix_position`` any stretch holds the sources
    near their weights. Columns of these names are replaced.

    Token shares are raised to the exponent of ``mixing_exponent`` and normalised. Without a
    ``budget`` in tokens, the mix is the smallest that holds every document at least once;
    a smaller budget leaves out documents, as asked. Each source is cut into blocks by a hash
    of ``key``; a pass goes through its blocks in a fresh order, and the last pass ends with
    the block that meets the source's share of the budget, so a share is off by at most one
    block. Null and empty sources count as one source. Documents without tokens pass along
    with their block; a source without any tokens is passed through once.
    """
    outputs = ["mix_pass", "mix_weight", "mix_position"]
    count = token_count() if tokens is None else tokens
    spread = F.xxhash64(F.col(key), F.lit(seed))
    docs = docs.drop(*outputs).withColumns({"_source": filled(source), "_block": F.pmod(spread, F.lit(BLOCKS)).cast("int")})
    blocks = stored(docs.groupBy("_source", "_block").agg(F.sum(count).alias("_tokens")), "mix-blocks")
    sources = blocks.groupBy("_source").agg(F.sum("_tokens").alias("_total"))
    everything = sources.agg(F.sum("_total")).first()[0] or 0
    shares = stored(sources.where("_total > 0").withColumn("share", F.col("_total") / F.lit(everything)), "mix-shares")

    if everything:
        exponent = mixing_exponent(shares, entropy, max_repeats)
        norm, least = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.max(F.pow("share", F.lit(1 - exponent)))).first()
        wanted = budget if budget is not None else everything * norm * least
    else:
        exponent, norm, wanted = 1.0, 1.0, 0.0
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm)
    repeats = weight * F.lit(float(wanted)) / F.col("_total")
    weights = shares.select("_source", weight.alias("mix_weight"), repeats.alias("_repeats"))
    plan = blocks.join(weights, "_source", "left").join(sources, "_source")
    plan = plan.na.fill({"mix_weight": 0.0, "_repeats": 1.0}).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_repeats") - 1e-9).cast("int") - 1)))
    )
    shuffled = Window.partitionBy("_source", "mix_pass").orderBy(F.xxhash64("_block", "mix_pass", F.lit(seed)), "_block")
    before = F.sum("_tokens").over(shuffled) - F.col("_tokens")
    plan = plan.withColumn("_before", F.when(F.col("_total") > 0, before / F.col("_total")).otherwise(F.lit(0.0)))
    room = F.col("_repeats") - F.col("mix_pass")
    half = F.when(F.col("_total") > 0, F.col("_tokens") / F.col("_total") / 2).otherwise(F.lit(0.0))
    plan = plan.where((room > 1 - 1e-9) | (F.col("_before") + half < room)).select(
        "_source",
        "_block",
        F.struct(
            "mix_pass",
            "mix_weight",
            ((F.col("mix_pass") + F.col("_before")) / F.col("_repeats")).alias("from"),
            (2 * half / F.col("_repeats")).alias("width"),
        ).alias("_turn"),
    )
    turns = stored(plan.groupBy("_source", "_block").agg(F.collect_list("_turn").alias("_turns")), "mix-turns")
    mixed = join_stored(docs, turns, ["_source", "_block"], "inner").withColumn("_turn", F.explode("_turns"))
    within = F.pmod(F.xxhash64(F.col(key), F.col("_turn.mix_pass"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    position = F.least(F.col("_turn.from") + within * F.col("_turn.width"), F.lit(1 - 2.0**-53))
    return mixed.withColumns(
        {"mix_pass": F.col("_turn.mix_pass"), "mix_weight": F.col("_turn.mix_weight"), "mix_position": position}
    ).drop("_source", "_block", "_turns", "_turn")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the mixture by id, with their place in it; no source is repeated more than twice."""
    docs = read(spark, folder, "documents").select("doc_id", "source", token_count().alias("n_tokens"))
    return mix(docs, tokens=F.col("n_tokens"))

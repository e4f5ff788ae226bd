"""Secrets in text: known credential forms, and long tokens that pass a battery of randomness tests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troupe.llm.common import filled, join_stored, read, stored

# Known forms, in the order in which spans that start together are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]
ASSIGNED_CHARS = 6

# Tokens put to the tests: all of 20 characters or more.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "digits": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    # Tokens without digits, in either case: signs, then letters from frequent to rare, so that
    # words fill the first part.
    "letters": "+/etaoinshrdlcumwfgypbvkjxqz",
}
BLOCK = 128  # matches whose positions are added up together
CELLS = 4  # equal parts of an alphabet whose counts are compared
LENGTH_CLASSES = [20, 28, 40, 64]  # shortest token of each class
FALSE_DISCOVERY_RATE = 0.1
# Lowest p reported, which is the share of truly random tokens missed where nothing else is mixed
# in. Most long tokens without digits are words or names, and short ones can look random.
LEAST_P = {"with digits": 0.05, "without": 0.2}
P_BINS = 100  # equal bins of p


def _spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, hit), in code points, end exclusive.

    The text between matches and the matches themselves alternate, so their lengths add up
    to the positions. Texts without a match skip all of this.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    span = "struct<start:long,end:long,hit:string>"
    none = F.expr(f"cast(array() as array<{span}>)")

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(one)).alias("spans"))

    def add_block(found: Column, block: Column) -> Column:
        added = F.aggregate(block, F.struct(found["at"].alias("at"), none.alias("spans")), add)
        return F.struct(added["at"].alias("at"), F.concat(found["blocks"], F.array(added["spans"])).alias("blocks"))

    def blocks(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(every), F.lit(BLOCK)), lambda k: F.slice(every, k, BLOCK))

    # An array grows by copying it, so matches are added up in blocks, and blocks in a text.
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(f"cast(array() as array<array<{span}>>)").alias("blocks"))
    in_blocks = F.get(F.transform(F.array(pairs), blocks), F.lit(0))
    found = F.filter(F.flatten(F.aggregate(in_blocks, start, add_block)["blocks"]), lambda s: s["hit"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """Two-sided tail of the standard normal distribution, by its logistic approximation."""
    a = F.abs(z)
    return F.least(F.lit(1.0), 2 / (1 + F.exp(1.5976 * a + 0.07056 * a * a * a)))


def _battery(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``p``: how well the characters of ``hit`` agree with uniform random ones.

    The encoding is the smallest alphabet that holds all characters. Three tests are combined
    by Fisher's method: chi-squared of the counts in equal parts of the alphabet, the number
    of runs above and below its middle, and the correlation of neighbouring characters.
    """
    signs = F.translate("hit", "-_", "+/")
    letters = F.col("hit").rlike("^[^0-9]+$")
    plain = F.when(letters, F.lower(signs)).otherwise(signs)
    alphabet = (
        F.when(letters, ALPHABETS["letters"])
        .when(F.col("hit").rlike("^[0-9]+$"), ALPHABETS["digits"])
        .when(F.col("hit").rlike("^[0-9a-f]+$"), ALPHABETS["hex"])
        .when(F.col("hit").rlike("^[0-9A-F]+$"), ALPHABETS["HEX"])
        .when(F.col("hit").rlike("^[A-Z2-7]+$"), ALPHABETS["base32"])
        .when(F.col("hit").rlike("^[0-9A-Z]+$"), ALPHABETS["base36"])
        .otherwise(ALPHABETS["base64"])
    )
    scored = tokens.withColumns({"_alphabet": alphabet, "_plain": plain})
    scored = scored.withColumn(
        "_at", F.expr("transform(split(_plain, ''), c -> (instr(_alphabet, c) - 0.5D) / length(_alphabet))")
    ).withColumn("_n", F.size("_at").cast("double"))
    counts = F.expr(f"transform(sequence(0, {CELLS - 1}), k -> size(filter(_at, u -> int(u * {CELLS}) = k)))")
    scored = scored.withColumns(
        {
            "_uneven": F.aggregate(counts, F.lit(0.0), lambda s, c: s + F.pow(c - F.col("_n") / CELLS, 2) * CELLS / F.col("_n")),
            "_high": F.expr("double(size(filter(_at, u -> u > 0.5D)))"),
            "_steps": F.expr("transform(sequence(2, size(_at)), i -> struct(_at[i - 2] as a, _at[i - 1] as b))"),
            "_mean": F.expr("aggregate(_at, 0D, (s, u) -> s + u) / _n"),
        }
    )
    scored = scored.withColumns(
        {
            "_runs": F.expr("1D + size(filter(_steps, s -> (s.a > 0.5D) != (s.b > 0.5D)))"),
            "_lagged": F.expr("aggregate(_steps, 0D, (s, x) -> s + (x.a - _mean) * (x.b - _mean))"),
            "_square": F.expr("aggregate(_at, 0D, (s, u) -> s + (u - _mean) * (u - _mean))"),
        }
    )
    n, high = F.col("_n"), F.col("_high")
    both = 2 * high * (n - high)
    runs = (F.col("_runs") - both / n - 1) / F.sqrt(both * (both - n) / (n * n * (n - 1)))
    lag = F.col("_lagged") / F.col("_square") * F.sqrt(n)
    degrees = CELLS - 1  # Wilson and Hilferty: the cube root is close to normal
    uneven = (F.pow(F.col("_uneven") / degrees, F.lit(1 / 3)) - (1 - 2 / (9 * degrees))) / (2 / (9 * degrees)) ** 0.5
    too_uneven = F.when(uneven > 0, _normal_tail(uneven) / 2).otherwise(1 - _normal_tail(uneven) / 2)
    tests = [too_uneven, F.when(both > n, _normal_tail(runs)).otherwise(0.0), F.when(F.col("_square") > 0, _normal_tail(lag)).otherwise(0.0)]
    half = -sum(F.log(F.greatest(t, F.lit(1e-12))) for t in tests)
    return scored.withColumn("p", F.exp(-half) * (1 + half + half * half / 2)).select(*tokens.columns, "p")


def _token_class(hit: Column) -> Column:
    """Tokens judged together: those of similar length, with and without digits apart."""
    longer = sum((F.length(hit) >= n).cast("int") for n in LENGTH_CLASSES)
    return 2 * longer + hit.rlike("[0-9]").cast("int")


def _limits(tested: DataFrame) -> dict[int, float]:
    """Per class of tokens, the p above which a token is reported as random.

    Truly random tokens have evenly spread values of p, others mostly small ones. So the tokens
    above a half tell how many random ones to expect above any limit; more than that, and more
    than chance explains, are false. Each class takes the lowest limit, from ``LEAST_P`` on,
    that keeps the false ones within ``FALSE_DISCOVERY_RATE`` of those reported. The table read
    here has at most ``P_BINS`` rows for each class.
    """
    bins = F.least(F.lit(P_BINS - 1), F.floor(F.col("p") * P_BINS)).cast("int")
    counts = tested.groupBy(_token_class(F.col("hit")).alias("k"), bins.alias("bin")).count().collect()
    limits, half = {}, P_BINS // 2
    for k in {r["k"] for r in counts}:
        of_class = {r["bin"]: r["count"] for r in counts if r["k"] == k}
        high = sum(n for at, n in of_class.items() if at >= half)
        least = LEAST_P["with digits" if k % 2 else "without"]
        for at in range(round(least * P_BINS), half + 1):
            low = sum(n for b, n in of_class.items() if at <= b < half)
            expected = high * (half - at) / half
            if low - expected - math.sqrt(low + expected) <= FALSE_DISCOVERY_RATE * (low + high):
                break
        limits[k] = at / P_BINS
    return limits


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its ``key`` and ``spans``, an array of (kind, start, end) by start.

    Positions are code points of the whole text, end exclusive; a null text has no spans. The
    known forms come first: ``assign`` (a value of six characters or more given to a name such
    as password), ``access`` (an access key id) and ``hex`` (24 hexadecimal digits or more);
    spans of different forms may overlap. ``random`` spans are other tokens that the tests
    can't tell from random characters. Rows with repeated keys keep their own results.
    """
    content = filled(text)
    long_enough = F.filter(_spans(content, ASSIGN), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= ASSIGNED_CHARS)
    known = {"assign": long_enough, "access": _spans(content, ACCESS), "hex": _spans(content, HEX)}
    found = docs.select(
        F.col(key).alias("_key"),
        F.monotonically_increasing_id().alias("_row"),
        F.concat(*(_ranked(spans, kind) for kind, spans in known.items())).alias("_known"),
        _spans(content, TOKEN).alias("_tokens"),
    )
    found = stored(found, "secrets")

    tokens = found.select("_row", "_known", F.explode("_tokens").alias("_token")).select("_row", "_known", "_token.*")
    apart = ~F.exists("_known", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    tested = stored(_battery(tokens.where(apart).select("_row", "start", "end", "hit")), "tokens")
    passed = F.lit(False)
    for of_class, limit in _limits(tested).items():
        passed = passed | ((_token_class(F.col("hit")) == of_class) & (F.col("p") >= limit))
    random = tested.where(passed).groupBy("_row").agg(F.collect_list(F.struct("start", "end", "hit")).alias("_random"))

    spans = F.concat("_known", F.coalesce(_ranked(F.col("_random"), "random"), F.array()))
    names = F.array(*map(F.lit, KINDS))
    ordered = F.transform(
        F.array_sort(spans), lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"], s["end"])
    )
    return join_stored(found, stored(random, "random"), ["_row"], "left").select(F.col("_key").alias(key), ordered.alias("spans"))


def _ranked(spans: Column, kind: str) -> Column:
    """The spans as (start, rank of the kind, end), which sort into the order of the result."""
    rank = F.lit(KINDS.index(kind))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, their digest, and all spans."""

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = find_secrets(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )

"""URL filter: host and path rules, and a character model for what no rule covers.

The URLs that the rules allow and those that they block each train a variable-order Markov model:
the chance of a character after its last two, backed off to the last one and to none where these
are rare (Witten-Bell smoothing).  A URL's score is the mean difference of its characters'
log-likelihoods under the two models, and the least score that passes is calibrated on a fifth of the
judged URLs that the models have not seen.  The models don't see the parts of a URL that rules look at,
or they would only learn the rules again and spread them to URLs that no rule is meant for.  All steps
are SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


class Rule(NamedTuple):
    """What to do with the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# URLs are folded to these characters: digits to 0, others to ~; ^ starts and $ ends a URL.  So there
# are 39 ** 3 runs of three, whatever the data.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./?=&#%-_~^$"
# The largest share of allowed URLs that the least passing score may block.
MAX_LOST = 0.05
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def part(url: Column, group: int) -> Column:
    """The host (1), path (2) or what follows them (3) of a URL; empty for null and for what has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = found.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found


def beyond_rules(url: Column, rules: tuple[Rule, ...]) -> Column:
    """What follows the host of a URL and as many first segments of its path as the longest rule names.
    Rules hold for all subdomains, so a name within a host tells which rule judged it and nothing else.
    What has no ``://`` stays whole."""
    segments = max((r.path.count("/") - 1 for r in rules), default=0)
    rest = F.concat(F.regexp_replace(part(url, 2), f"^(?:/[^/]*){{0,{max(segments, 0)}}}", ""), part(url, 3))
    return F.when(url.contains("://"), rest).otherwise(F.coalesce(url, F.lit("")))


def triples(text: Column) -> Column:
    """All runs of three characters of a folded text."""
    folded = F.regexp_replace(F.regexp_replace(F.translate(text, UPPER, LOWER), "[0-9]+", "0"), r"[^a-z0./?=&#%_-]", "~")
    return F.transform(F.sequence(F.lit(1), F.length(folded) + 1), lambda i: F.substr(F.concat(F.lit("^^"), folded, F.lit("$")), i, F.lit(3)))


def fit(judged: DataFrame) -> DataFrame:
    """The log-likelihood difference of every possible run of three: ``triple`` and ``gain``.

    ``judged`` has ``triples`` and ``verdict``.  The result has one row for each run over ALPHABET.
    """
    counts = judged.select("verdict", F.explode("triples").alias("triple")).groupBy("triple").agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    letters = F.explode(F.array(*map(F.lit, ALPHABET)))
    every = judged.sparkSession.range(1).select(letters.alias("a")).select("a", letters.alias("b")).select("a", "b", letters.alias("c"))
    table = every.withColumn("triple", F.concat("a", "b", "c")).join(counts, "triple", "left").fillna(0, ["allow", "block"])
    over = lambda *by: Window.partitionBy(*by)
    size = len(ALPHABET)
    for side in ("allow", "block"):
        # How often c follows ab, b and anything; how often these occur; how many characters follow them.
        table = table.withColumns({"bc": F.sum(side).over(over("b", "c")), "c1": F.sum(side).over(over("c"))})
        table = table.withColumns({"ab": F.sum(side).over(over("a", "b")), "ab_kinds": F.count_if(F.col(side) > 0).over(over("a", "b"))})
        table = table.withColumns({"b1": F.sum(side).over(over("b")), "b_kinds": F.count_if(F.col("bc") > 0).over(over("b")) / size})
        p1 = (F.col("c1") + 1) / (F.sum(side).over(over()) + size)
        p2 = (F.col("bc") + F.greatest("b_kinds", F.lit(1)) * p1) / (F.col("b1") + F.greatest("b_kinds", F.lit(1)))
        p3 = (F.col(side) + F.greatest("ab_kinds", F.lit(1)) * p2) / (F.col("ab") + F.greatest("ab_kinds", F.lit(1)))
        table = table.withColumn(f"log_{side}", F.log(p3))
    return table.select("triple", (F.col("log_allow") - F.col("log_block")).alias("gain"))


def least_passing(scored: DataFrame) -> float:
    """The score that best parts held-out allowed from blocked URLs, by the mean of both error rates,
    of those that block at most MAX_LOST of the allowed ones; 0 if one kind is missing.  So where the two
    look alike, nearly all URLs pass.  Scores are counted in at most 2001 steps."""
    step = F.round(F.greatest(F.least("score", F.lit(10)), F.lit(-10)), 2)
    steps = scored.groupBy(step.alias("step")).agg(F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block"))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    lost = F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(every)
    caught = F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(every)
    best = steps.select("step", lost.alias("lost"), (lost - caught).alias("loss")).where(f"loss IS NOT NULL AND lost <= {MAX_LOST}").orderBy("loss", F.abs("step"), "step").first()
    return best["step"] - 0.005 if best else 0.0


def judge_urls(df: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides; without one, a URL is allowed if its score passes.  Null URLs
    and those without a host have an empty host and path, and are scored like others.  Repeated rows
    are judged alike.  If no rule fits any URL, all scores are 0 and all URLs pass.
    """
    read = df.select(F.col(key).alias("page_id"), F.col(url).alias("url"), part(F.col(url), 1).alias("host"), part(F.col(url), 2).alias("path"))
    read = read.withColumn("host", F.translate("host", UPPER, LOWER)).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = read.select("page_id", "host", "path", "found.rule", "found.verdict", triples(beyond_rules(F.col("url"), rules)).alias("triples"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    model = cut_lineage(fit(rows.where("verdict IS NOT NULL AND NOT held_out")), "url-model")
    columns = ["page_id", "host", "path", "rule", "verdict", "held_out"]
    numbered = rows.withColumn("row", F.monotonically_increasing_id()).select("row", *columns, F.explode("triples").alias("triple"))
    # The model has a row for each run over the alphabet, so its size is fixed.
    scored = numbered.join(F.broadcast(model), "triple").groupBy("row", *columns).agg(F.avg("gain").alias("score"))
    scored = cut_lineage(scored.drop("row"), "url-scores")
    limit = least_passing(scored.where("held_out AND verdict IS NOT NULL"))
    own = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each crawled page, by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

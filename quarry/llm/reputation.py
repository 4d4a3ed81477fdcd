"""Host reputation for URL filtering, by empirical-Bayes shrinkage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.session import materialize

#: Verdict, host and path prefix; a rule also fits every subdomain of its host.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Public suffixes of two labels; any other suffix is the last label of a host.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL, both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    out = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, found) if out is None else out.when(fits, found)
    return out


def _prior_strength(groups: DataFrame) -> Column:
    """Beta prior strength from the spread of group rates beyond chance.

    One-way analysis of variance gives the intra-class correlation r of the
    outcomes; the prior counts for 1 / r - 1 outcomes, held within 1 and 10,000.
    """
    row = groups.where("n > 0").agg(
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
        F.sum(F.col("good").cast("double") * F.col("good") / F.col("n")).alias("fitted"),
    )
    k, n, good, squares, fitted = row.first()
    if k < 2 or n <= k:
        return F.lit(1.0)
    between = max(fitted - good * good / n, 0.0) / (k - 1)
    within = max(good - fitted, 0.0) / (n - k)
    size = (n - squares / n) / (k - 1)
    r = (between - within) / (between + (size - 1) * within) if between + (size - 1) * within > 0 else 0.0
    return F.lit(float(min(max(1 / r - 1 if r > 0 else 1e4, 1.0), 1e4)))


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Posterior share of good pages for each host.

    ``outcomes`` has ``host`` and ``good`` (boolean; null for an unlabelled
    page). Outcomes are summed per host, then per registered domain and per
    suffix. Each level's posterior mean is the prior mean of the level below,
    so a host without labelled pages takes its domain's rate, and that one its
    suffix's. Returns ``host``, ``mean`` and ``upper``, the bound that the true
    share stays under with 95% probability (normal approximation of the beta
    posterior).
    """
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    suffix = F.when(F.size(labels) < 2, F.col("host")).when(two.isin(list(suffixes)), two).otherwise(F.element_at(labels, -1))
    domain = F.array_join(F.slice(labels, -F.least(F.size(labels), F.size(F.split("suffix", r"\.")) + 1), F.size(labels)), ".")
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    hosts = materialize(hosts.withColumn("suffix", suffix).withColumn("domain", domain), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    tops = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    n, good = tops.agg(F.sum("n"), F.sum("good")).first()
    overall = (good + 1.0) / (n + 2.0) if n else 0.5
    posterior = lambda prior, strength: (F.col("good") + strength * prior) / (F.col("n") + strength)
    tops = tops.select("suffix", posterior(F.lit(overall), _prior_strength(tops)).alias("suffix_mean"))
    domains = domains.join(tops, "suffix").select(
        "domain", posterior(F.col("suffix_mean"), _prior_strength(domains)).alias("domain_mean")
    )
    strength = _prior_strength(hosts)
    mean = posterior(F.col("domain_mean"), strength)
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return (
        hosts.join(domains, "domain")
        .select("host", mean.alias("mean"), (F.col("n") + strength).alias("weight"))
        .select("host", "mean", F.least(F.lit(1.0), F.col("mean") + 1.645 * spread).alias("upper"))
    )


def judge_urls(pages: DataFrame, url_col: str = "url", rules=RULES, least_share: float = 0.5) -> DataFrame:
    """Verdict for every page: its rule's, else by the reputation of its host.

    Pages that a rule judges are the labelled outcomes. A page without a rule
    is blocked when even the upper bound of its host's share of allowed pages
    is below ``least_share``. Rows are kept as the struct ``page``. A null URL
    or one without ``://`` has an empty host and path and is judged like any
    other host.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(parsed.select("host", (F.col("found.verdict") == "allow").alias("good")))
    by_host = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    return parsed.join(known, "host").select(
        "page", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "mean", "upper"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule, verdict and host reputation of every crawled page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page.page_id", "host", "path", "rule", "verdict", F.col("mean").alias("host_share"))

"""Judge web addresses by listed rules and by the record of their hosts.

A host's share of bad pages is estimated with beta-binomial priors: the suffix's estimate
is the prior of the registered domain, and that of the domain is the prior of the host, so
hosts with few labelled pages lean on their relatives. How strongly they lean is measured
from how much siblings differ (method of moments). Everything is DataFrame expressions.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A host is blocked if its share of bad pages is above LIMIT at BOUND standard deviations.
LIMIT, BOUND = 0.5, 1.64
#: Range of a prior's weight, in pages.
WEIGHTS = (2.0, 1000.0)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Verdict for a host, its subdomains, and paths under ``target``'s path."""

    verdict: str
    target: str


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    host = F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return df.withColumns({"host": F.coalesce(host, F.lit("")),
                           "path": F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))})


def matching_rule(rules: list[Rule], value: str) -> Column:
    """``value`` (``target`` or ``verdict``) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        site, slash, below = rule.target.partition("/")
        fits = (F.col("host") == site) | F.endswith(F.col("host"), F.lit(f".{site}"))
        found = F.when(fits & F.startswith(F.col("path"), F.lit(slash + below)),
                       F.lit(getattr(rule, value))).otherwise(found)
    return found


def _prior_weight(groups: DataFrame, share: float) -> float:
    """Pages that a parent's estimate is worth, from how much its children's shares differ."""
    got = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - share, 2)).alias("spread")).first()
    noise = share * (1 - share)
    free = (got["n"] or 0) - (got["squares"] or 0) / max(got["n"] or 0, 1) - (got["k"] - 1)
    if got["k"] < 2 or noise <= 0 or free <= 0:
        return WEIGHTS[1]
    alike = (got["spread"] - noise * (got["k"] - 1)) / (noise * free)
    return WEIGHTS[1] if alike <= 0 else min(max((1 - alike) / alike, WEIGHTS[0]), WEIGHTS[1])


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Estimate each host's share of bad pages.

    ``outcomes`` has ``host`` and ``bad`` (0, 1, or NULL for a page without a label).
    Returns host, n, bad, bad_share and its standard deviation. A host without labelled
    pages gets its domain's estimate; without any labels all hosts get one half.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumn("domain", F.substring_index("host", ".", -2))
             .withColumn("suffix", F.substring_index("host", ".", -1)))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    whole = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    share = (whole["bad"] or 0) / whole["n"] if whole["n"] else 0.5

    def estimate(weight: float, prior: Column) -> Column:
        return (F.col("bad") + weight * prior) / (F.col("n") + weight)

    of_suffix = suffixes.select("suffix", estimate(_prior_weight(suffixes, share), F.lit(share)).alias("above"))
    of_domain = (domains.join(of_suffix, "suffix")
                 .select("domain", estimate(_prior_weight(domains, share), F.col("above")).alias("prior")))
    weight = _prior_weight(hosts, share)
    mean = estimate(weight, F.col("prior"))
    return (hosts.join(of_domain, "domain").withColumn("bad_share", mean)
            .withColumn("deviation", F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + weight + 1)))
            .select("host", "n", "bad", "bad_share", "deviation"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add host, path, rule, bad_share and verdict (allow or block) to every page.

    ``outcomes`` is as for :func:`host_reputation`. The longest fitting rule decides;
    other pages are blocked if their host's share of bad pages is surely above LIMIT.
    Pages without a host share one record under the empty host. Input columns with the
    names of results are replaced; repeated pages are judged alike.
    """
    named = with_host_and_path(pages.drop("host", "path", "rule", "verdict", "bad_share", "deviation"))
    record = host_reputation(outcomes).select("host", "bad_share", "deviation")
    surely_bad = F.col("bad_share") - BOUND * F.col("deviation") > LIMIT
    by_host = F.when(F.coalesce(surely_bad, F.lit(False)), "block").otherwise("allow")
    return (named.join(record, "host", "left")
            .withColumns({"rule": matching_rule(rules, "target"),
                          "verdict": F.coalesce(matching_rule(rules, "verdict"), by_host)})
            .drop("deviation"))

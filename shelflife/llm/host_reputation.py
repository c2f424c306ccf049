"""Web addresses judged by rules and by the reputation of their host.

Pages whose outcome is known (good or bad) give each host a share of good pages.
Few pages say little, so the share of a host is shrunk towards that of its
registered domain, that one towards its public suffix, and that one towards the
whole corpus, through beta-binomial priors whose strength is estimated from the
spread between the groups of a level. A host is blocked when even the upper
posterior bound of its share stays under a limit.

Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import stored

#: Second-level names under which countries register domains, as in `example.co.uk`.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (``A-Z`` lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    return ascii_lower(F.regexp_extract(text, _PARTS, 1)), F.regexp_extract(text, _PARTS, 2)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three under a country's registry labels; numeric addresses stay whole."""
    bare = F.regexp_replace(host, r"^[^@]*@|:[0-9]*$", "")
    two = F.substring_index(bare, ".", -2)
    under_registry = two.rlike(rf"^(?:{'|'.join(REGISTRY_LABELS)})\.[a-z][a-z]$")
    return F.when(bare.rlike(r"^[0-9.]+$|^\["), bare).when(under_registry, F.substring_index(bare, ".", -3)).otherwise(two)


def prior_strength(groups: DataFrame, lowest: float = 1.0, highest: float = 1000.0) -> DataFrame:
    """One row ``strength``: how many pages the prior of a group weighs.

    ``groups`` has ``n`` and ``good``. The method of moments compares the spread of the
    groups' shares with what chance alone gives. Without such a spread the prior weighs most.
    """
    p, total = F.col("good") / F.col("total"), F.col("total")
    chance = p * (1 - p)
    beyond_chance = F.col("spread") - p * F.col("good") - chance * (F.col("groups") - 1)
    alike = F.greatest(F.try_divide(
        beyond_chance, chance * (total - F.col("squares") / total - (F.col("groups") - 1))), F.lit(1e-9))
    return groups.where("n > 0").agg(
        F.sum("n").alias("total"), F.sum("good").alias("good"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("spread"),
    ).select(F.least(F.greatest(F.coalesce(1 / alike - 1, F.lit(highest)), F.lit(lowest)), F.lit(highest)).alias("strength"))


def host_reputations(hosts: DataFrame, bound_deviations: float = 2.0) -> DataFrame:
    """``host, n, good_share, upper_bound`` from ``host, n, good`` (one row per host).

    ``n`` counts the host's pages of known outcome and ``good`` the good ones among them.
    The bound lies ``bound_deviations`` posterior standard deviations above the mean.
    """
    domain = registered_domain(F.col("host"))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", F.regexp_replace(domain, r"^[^.]*\.", ""))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = suffixes.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share")).scalar()

    def shrunk(groups: DataFrame, prior: Column) -> Column:
        strength = prior_strength(groups).scalar()
        return (F.col("good") + strength * prior) / (F.col("n") + strength)

    suffix_share = suffixes.select("suffix", shrunk(suffixes, overall).alias("suffix_share"))
    domain_share = domains.join(suffix_share, "suffix").select("domain", shrunk(domains, F.col("suffix_share")).alias("domain_share"))
    weight = F.col("n") + prior_strength(hosts).scalar()
    return (hosts.join(domain_share, "domain")
            .withColumn("good_share", shrunk(hosts, F.col("domain_share")))
            .select("host", "n", "good_share", F.least(F.lit(1.0), F.col("good_share") + bound_deviations * F.sqrt(
                F.col("good_share") * (1 - F.col("good_share")) / (weight + 1))).alias("upper_bound")))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], min_good_share: float = 0.5) -> DataFrame:
    """Judge the address of every page.

    ``pages`` has ``page_id, url``; ``outcomes`` has ``page_id, good`` (boolean, null if
    unknown) for some of them. Returns ``page_id, host, path, rule, verdict, good_share,
    upper_bound``. The longest rule that fits decides; else the page is blocked if the upper
    bound of its host is under ``min_good_share``. Hosts without known pages take the share
    of their domain. Null or odd addresses share the empty host. No pages give no rows.
    """
    host, path = url_parts(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.where(F.col("good").isNotNull()).groupBy("page_id").agg(F.min("good").alias("good"))
    hosts = found.join(known, "page_id", "left").groupBy("host").agg(
        F.count("good").alias("n"), F.count_if("good").alias("good"))
    reputations = stored(host_reputations(stored(hosts, "host-outcomes")), "host-reputations")
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return found.join(reputations, "host").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("upper_bound") < min_good_share, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        "good_share", "upper_bound")

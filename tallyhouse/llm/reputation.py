"""URL filtering by explicit rules and by the reputation of hosts.

Some pages have a known outcome, good or bad. A host's share of bad pages is
estimated by an empirical-Bayes model: the prior of a host is its registered
domain's estimate, the domain's prior is that of its suffix, the suffix's is
the share of all pages. How strongly a level pulls the one below it is the
beta-binomial precision fitted to how much rates differ there. A host is
blocked only if the posterior's lower bound lies above the accepted share, so
a few bad pages on a little-known host don't block it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hosts whose share of bad pages is surely (95 %, one-sided) above this are blocked.
ACCEPTED_SHARE = 0.5
BOUND = 1.645
# Labels under which countries register domains, as in co.uk or com.au: there the suffix has two labels.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_of(host: Column) -> Column:
    """A host without user name, port and final dot: what reputations belong to."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?$", "")


def _with_levels(sites: DataFrame) -> DataFrame:
    """Registered ``domain`` and ``suffix`` of each ``host``. An IP address stands for itself on all levels."""
    host = F.col("host")
    address = host.rlike(r"^([0-9.]+|\[.*\])$")
    shared = host.rlike(rf"(^|\.)({'|'.join(SHARED_LABELS)})\.[a-z]{{2}}$")

    def last(short: int) -> Column:
        return F.when(address, host).when(shared, F.substring_index(host, ".", -short - 1)).otherwise(F.substring_index(host, ".", -short))

    return sites.withColumns({"domain": last(2), "suffix": last(1)})


def match_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, null if none does.

    A rule such as ``("block", "example.com/en/")`` fits the host and all its
    subdomains where the path begins like the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _precision(units: DataFrame) -> float:
    """Beta-binomial precision (prior pages) of ``units`` (bad, pages) by the method of moments, from 1 to 10,000."""
    total = F.sum("pages")
    s = units.agg(total.alias("n"), F.sum("bad").alias("x"), F.count("*").alias("m"), F.sum(F.col("pages") ** 2).alias("n2"),
                  F.sum(F.col("bad") ** 2 / F.col("pages")).alias("x2")).first()
    if not s.n or s.m < 2 or s.n == s.x or not s.x:
        return 10_000.0
    p = s.x / s.n
    between = (s.x2 - s.n * p * p - p * (1 - p) * (s.m - 1)) / max(s.n - s.n2 / s.n, 1e-9)
    return min(10_000.0, max(1.0, p * (1 - p) / between - 1)) if between > 0 else 10_000.0


def reputations(outcomes: DataFrame, bound: float = BOUND) -> dict[str, DataFrame]:
    """Per level (suffix, domain, host) of ``outcomes`` (host, bad): pages, estimated share of bad pages, and a lower bound.

    ``bad`` is 0 or 1; rows with a null or an empty host are ignored.
    All ports of a host share its reputation. Pages are counted per host first,
    so a host with very many pages is one row from then on. The bound of a
    domain or suffix is that of a host in it without any pages.
    """
    sites = outcomes.select(site_of(F.col("host")).alias("host"), "bad")
    hosts = _with_levels(sites.filter("host <> '' and bad in (0, 1)").groupBy("host")
                         .agg(F.sum("bad").cast("double").alias("bad"), F.count("*").cast("double").alias("pages")))
    whole = hosts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    share = (whole.bad or 0.0) / (whole.pages or 1.0)
    prior = None
    rates = {}
    for level in LEVELS:
        own = (hosts.groupBy(level, *(["suffix"] if level == "domain" else ["domain"] if level == "host" else []))
               .agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")))
        strength = _precision(own)
        if prior is None:
            own = own.withColumn("prior", F.lit(share))
        else:
            own = own.join(prior, own.columns[1])
        a, n = F.col("bad") + strength * F.col("prior"), F.col("pages") + strength
        rates[level] = own.withColumn("share", a / n)
        prior = rates[level].select(level, F.col("share").alias("prior"))

    def bounded(level: str) -> DataFrame:
        seen = F.col("pages") if level == "host" else F.lit(0.0)
        spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (seen + strength + 1))
        return rates[level].select(level, F.col("pages").cast("long").alias("pages"), "share",
                                   F.greatest(F.lit(0.0), F.col("share") - bound * spread).alias("lower"))

    return {level: bounded(level) for level in LEVELS}


def host_reputations(outcomes: DataFrame, bound: float = BOUND) -> DataFrame:
    """Per host of ``outcomes`` (host, bad): pages, estimated share of bad pages, and its lower bound."""
    return reputations(outcomes, bound)["host"]


def lower_bounds(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per distinct ``host`` the lower bound of its share of bad pages: its own, else its domain's, else its suffix's, else null."""
    found = _with_levels(hosts.select(F.col("host").alias("given")).distinct().withColumn("host", site_of(F.col("given"))))
    for level, rates in reputations(outcomes).items():
        found = found.join(rates.select(level, F.col("lower").alias(f"{level}_lower")), level, "left")
    return found.select(F.col("given").alias("host"), F.coalesce("host_lower", "domain_lower", "suffix_lower").alias("lower"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], accepted: float = ACCEPTED_SHARE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) added or replaced.

    The longest fitting rule decides; without one, the host's reputation does.
    A host without known outcomes has the reputation of its registered domain,
    else of its suffix; if these have none either, it is allowed. So are null
    urls and urls without ``://``, whose host and path are empty.
    """
    match, lower, key = (free_name(pages, n) for n in ("match", "lower", "known_host"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    known = lower_bounds(pages, outcomes).select(F.col("host").alias(key), F.col("lower").alias(lower))
    judged = pages.withColumn(match, match_rule(F.col("host"), F.col("path"), rules)).join(known, F.col("host") == F.col(key), "left")
    by_host = F.when(F.col(lower) > accepted, "block").otherwise("allow")
    return judged.withColumns({"rule": F.col(match)["rule"], "verdict": F.coalesce(F.col(match)["verdict"], by_host)}).drop(match, lower, key)

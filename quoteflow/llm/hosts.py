"""URL filtering by host reputation, with empirical-Bayes shrinkage.

Some pages are labelled good or bad.  A host's share of bad pages is uncertain
when few of its pages are labelled, so it is shrunk towards that of its
registered domain, which is shrunk towards its suffix, which is shrunk towards
all pages.  Each step is a beta-binomial model: the parent's rate is the prior
mean, and the prior's strength comes from how much the rates of a level's
members differ beyond chance.  A page is blocked when the lower posterior bound
of its host's rate is above a limit.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("suffix", "domain", "host")
WEAKEST, STRONGEST = 2.0, 500.0


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of a short list of ``(verdict, host/path)`` rules that fits, and its verdict.

    A rule fits its host and all subdomains when the path starts with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _with_levels(hosts: DataFrame) -> DataFrame:
    """Adds the registered domain (last two labels) and the suffix (last label)."""
    return hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))


def _strength(members: DataFrame) -> Column:
    """Prior strength from the spread of rates between members, as a scalar subquery.

    The intraclass correlation by analysis of variance; without evidence of a
    spread beyond chance the prior is at its strongest.
    """
    n, bad = F.col("n"), F.col("bad")
    sums = members.agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(bad).alias("bad"),
        F.sum(n * n).alias("n2"), F.sum(bad * bad / n).alias("b2"),
    )
    over = F.try_divide
    between = over(F.col("b2") - over(bad * bad, n), F.col("k") - 1)
    within = over(bad - F.col("b2"), n - F.col("k"))
    size = over(n - over(F.col("n2"), n), F.col("k") - 1)
    alike = over(between - within, between + (size - 1) * within)
    strength = F.when(alike > 0, over(1 - alike, alike)).otherwise(STRONGEST)
    return sums.select(F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), F.coalesce(strength, F.lit(STRONGEST))))).scalar()


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior rate of bad pages for each ``host``.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1, null: unlabelled) per page.
    Returns ``host``, ``bad_rate`` and ``evidence``, the posterior's mean and
    total count.  A host without labelled pages has its domain's rate, and so
    on up; without any label the rate is 0.5.
    """
    counted = _with_levels(
        outcomes.where("bad is not null").groupBy("host").agg(F.count("*").cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad"))
    )
    overall = counted.select(F.coalesce((F.sum("bad") + 1) / (F.sum("n") + 2), F.lit(0.5))).scalar()
    rated = _with_levels(hosts.select("host").distinct()).withColumn("bad_rate", overall)
    for level in LEVELS:
        members = counted.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        seen, worse = F.coalesce("n", F.lit(0.0)), F.coalesce("bad", F.lit(0.0))
        strength = _strength(members)
        rated = (
            rated.join(members, level, "left")
            .withColumn("evidence", strength + seen)
            .withColumn("bad_rate", (F.col("bad_rate") * (F.col("evidence") - seen) + worse) / F.col("evidence"))
            .drop("n", "bad")
        )
    return rated.select("host", "bad_rate", "evidence")


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    max_bad_rate: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """A verdict for every page's url.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one),
    ``verdict`` (``allow`` or ``block``: the rule's, else block when
    ``bad_rate`` less ``deviations`` posterior standard deviations is above
    ``max_bad_rate``), ``bad_rate`` and ``evidence``.  ``outcomes`` has
    ``page_id`` and ``bad``, and labels each page once; pages without a label
    count as unlabelled.  A null url has an empty host, and such pages share
    one reputation.  Repeated pages are judged each.
    """
    host, path = url_parts(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = placed.join(outcomes.select("page_id", "bad"), "page_id")
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    rate = F.col("bad_rate")
    bound = rate - deviations * F.sqrt(rate * (1 - rate) / (F.col("evidence") + 1))
    return (
        placed.join(host_reputation(placed, labelled), "host")
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(says, F.when(bound > max_bad_rate, "block").otherwise("allow")))
        .select("page_id", "host", "path", "rule", "verdict", "bad_rate", "evidence")
    )

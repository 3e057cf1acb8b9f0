"""URL filters: explicit rules, and host reputation by shrinkage where no rule fits.

Pages that a rule decides are the labelled outcomes.  The blocked share of a
suffix, registered domain and host is each a beta-binomial estimate whose prior is the
estimate of the level above; a page without a rule is blocked if the lower
posterior bound of its host is above a limit, by default the blocked share of all judged pages:
such a host is surely worse than most.  Only DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsieve.sources.tables import stored

LEVELS = ("suffix", "domain", "host")
#: Names that many countries give out domains under, such as ``co.uk``; with the country they are one suffix.
SHARED_NAMES = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "gv", "ltd", "me", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
#: The public suffix at the end of a host, and the registered domain.
SUFFIX = rf"(?:(?:^|\.)(?:{'|'.join(SHARED_NAMES)})\.[a-z]{{2}}|[^.]*)\z"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host behind the first ``://``, A-Z lower-cased, and the path up to a query or fragment; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url")))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"\A([^/?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; a rule fits its host, all subdomains and every path it starts."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return found, verdict


def judge(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", strength: float = 10.0, limit: float | None = None, deviations: float = 1.645) -> DataFrame:
    """``(page_id, host, path, rule, verdict, blocked_share, lower_bound)`` of every row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  The prior of a level weighs at most
    ``strength`` pages, less where groups of that level differ more than chance explains.  ``lower_bound``
    lies ``deviations`` standard deviations below the posterior mean; without a ``limit`` it is held
    against the blocked share of all judged pages.  Null urls have an empty host,
    which is judged like any other; repeated rows come back as given and count as outcomes each.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = split.select("*", rule.alias("rule"), verdict.alias("ruled"))
    groups = ruled.groupBy("host").agg(F.count("ruled").alias("n"), F.count_if(F.col("ruled") == "block").alias("bad"))
    suffix, domain = F.ltrim(F.regexp_extract("host", SUFFIX, 0), F.lit(".")), F.regexp_extract("host", rf"[^.]*\.?{SUFFIX}", 0)
    # One row for each host; all levels are counted from this table.
    groups = stored(groups.select("*", suffix.alias("suffix"), domain.alias("domain")), "host-outcomes")
    prior = groups.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"))
    means = groups.select(*LEVELS, "n", "bad")
    parent: DataFrame | None = None
    for level, above in zip(LEVELS, (None, *LEVELS)):
        own = means.groupBy(*dict.fromkeys([level, above or level])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        own = own.crossJoin(F.broadcast(prior)) if parent is None else own.join(parent, above)
        # Method of moments: the spread of group shares around their priors, beyond that of chance, gives the weight of the prior.
        chance = F.col("mean") * (1 - F.col("mean"))
        spread = own.where("n > 0").agg((F.sum(chance) / F.greatest(F.sum(F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2) - chance / F.col("n")), F.lit(1e-9))).alias("w"))
        weight = F.least(F.lit(strength), F.greatest(F.lit(1.0), F.coalesce("w", F.lit(strength))))
        own = own.crossJoin(F.broadcast(spread)).select(level, ((F.col("bad") + weight * F.col("mean")) / (F.col("n") + weight)).alias("mean"), (F.col("n") + weight).alias("size"))
        parent = own.select(level, "mean")
    bound = F.greatest(F.lit(0.0), F.col("mean") - deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("size") + 1)))
    most = F.col("usual") if limit is None else F.lit(limit)
    known = own.crossJoin(F.broadcast(prior.withColumnRenamed("mean", "usual"))).select("host", F.col("mean").alias("blocked_share"), bound.alias("lower_bound"), (bound > most).alias("bad_host"))
    decided = F.coalesce("ruled", F.when(F.col("bad_host"), "block").otherwise("allow"))
    return ruled.join(known, "host").select("page_id", "host", "path", "rule", decided.alias("verdict"), "blocked_share", "lower_bound")

"""URL filtering by rules and by the reputation of hosts.

Labelled page outcomes (bad or not) give every host a rate of bad pages. Hosts
have few pages, so the rate is shrunk by beta-binomial priors: the overall rate is
the prior of a suffix, the suffix that of a registered domain, the domain that of
a host. How strongly each level pulls is estimated from the outcomes themselves.
A page is blocked only if its host's rate is high even at the lower bound of the
posterior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.sources import read_table, stored

#: Below a country's suffix, registries sell names under these labels, as in ``example.co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
#: A host is blocked if its rate of bad pages exceeds this at the bound.
BLOCK_RATE = 0.5
#: Standard deviations below the mean at which the posterior is read (about 95 % one-sided).
BOUND_SDS = 1.645

#: (verdict, host and all its subdomains, start of the path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the url is null or has no ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, lower), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule, as ``host/path`` text, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for decision, on_host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on_host) | host.endswith(f".{on_host}")) & path.startswith(start)
        rule, verdict = F.when(fits, on_host + start).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_levels(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain of a host, which may carry a user name and a port. A numeric address is its own domain."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    two = (F.size(labels) > 2) & (F.length(last(1)) == 2) & F.substring_index(last(2), ".", 1).isin(*SECOND_LEVEL)
    numeric = name.rlike(r"^[0-9.]+$|^\[")
    return F.when(numeric, "").when(two, last(2)).otherwise(last(1)), F.when(numeric, name).when(two, last(3)).otherwise(last(2))


def _shrunk(children: DataFrame, parents: DataFrame | None, parent: str) -> DataFrame:
    """``children`` (n, bad) with ``mean``, shrunk towards the parents' means, and the ``weight`` behind it.

    The prior counts as 1/rho - 1 pages, where rho is the correlation of outcomes
    within a child: the excess of the children's spread over that of single coins.
    """
    if parents is None:
        total = children.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        joined = children.crossJoin(F.broadcast(total.select(((F.col("bad") + 0.5) / (F.col("n") + 1)).alias("prior"))))  # one row
    else:
        joined = children.join(parents.select(parent, F.col("mean").alias("prior")), parent)
    coin = F.col("prior") * (1 - F.col("prior"))
    spread = joined.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)).alias("seen"),
        F.sum(coin).alias("least"),
        F.sum(F.col("n") * coin).alias("most"),
    ).first()
    excess, room = (spread["seen"] or 0) - (spread["least"] or 0), (spread["most"] or 0) - (spread["least"] or 0)
    # Between 2 and 99 pages: a single page never outweighs the prior.
    rho = min(1 / 3, max(0.01, excess / room)) if room > 0 else 0.01
    strength = 1 / rho - 1
    return joined.withColumn("mean", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).withColumn(
        "weight", F.col("n") + F.lit(strength)
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per host: ``pages``, ``bad_rate`` (posterior mean) and ``bad_bound`` (its lower bound).

    ``outcomes`` has ``host`` and ``bad`` (boolean); rows with a null are left out.
    """
    suffix, domain = host_levels(F.col("host"))
    hosts = stored(
        outcomes.where("host is not null and bad is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"),
        "host-outcomes",
    )
    added = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*added), None, "")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*added), suffixes, "suffix")
    judged = _shrunk(hosts, domains, "domain")
    sd = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return judged.select("host", F.col("n").alias("pages"), F.col("mean").alias("bad_rate"), (F.col("mean") - BOUND_SDS * sd).alias("bad_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, verdict and the host's reputation.

    A rule decides where one fits, else the posterior bound. A host without any
    outcome is allowed. Input columns of the same names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "bad_rate", "bad_bound")
    host, path = url_parts(url)
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    known = stored(host_reputation(outcomes).select("host", "bad_rate", "bad_bound"), "host-reputation")
    kept = [c for c in pages.columns if c.lower() not in added]
    return (
        pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))
        .join(known, "host", "left")
        .select(
            *[F.col(f"`{c}`") for c in kept],
            "host",
            "path",
            rule.alias("rule"),
            F.coalesce(decided, F.when(F.col("bad_bound") > BLOCK_RATE, "block"), F.lit("allow")).alias("verdict"),
            "bad_rate",
            "bad_bound",
        )
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Label pages by their content: bad if the visible text is mostly not prose.

    Visible text is what remains without scripts, styles, comments and tags. A
    page is bad if it has under 20 words or if over a fifth of its words carry a
    run of three symbols, as garbled and keyword-stuffed pages do.
    """
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    words = F.size(F.split(F.trim("visible"), r"\s+"))
    garbled = F.regexp_count("visible", F.lit(r"(?:[^\p{L}\p{N}\s]|&amp;){3}"))
    parts = pages.select(url_parts("url")[0].alias("host"), visible.alias("visible"))
    return parts.select("host", ((words < 20) | (garbled > 0.2 * words)).alias("bad"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the rules and by host reputations, learnt from what all pages of a host hold."""
    pages = read_table(spark, root, "pages")
    return filter_urls(pages.select("page_id", "url"), page_outcomes(pages))

"""Allow or block pages by their url and by what their host links to.

Hand-written rules decide first. For all other pages the host's place in the
link graph decides: trust flows from trusted hosts along their links
(personalised PageRank), distrust flows from blocked hosts backwards to the
hosts that link to them, and a host with more distrust than trust is blocked.
Everything runs as DataFrame operations on hosts and host pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.storage import written

#: Verdict and rule: a host, which stands for its subdomains too, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Trust and distrust are exact to this amount.
PRECISION = 1e-9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; empty for null or other text."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty for null or text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _blocked(distrust: Column, trust: Column, least: float) -> Column:
    return (distrust >= least) & (distrust > trust)


def spread(seeds: DataFrame, edges: DataFrame, least: float, damping: float = 0.7, max_rounds: int = 200) -> DataFrame:
    """Personalised PageRank from trusted and distrusted seeds at once: ``host, trust, distrust``.

    ``seeds`` (``kind, host``) start with a mass of 1 each; every round passes
    ``damping`` of what arrived in the last one along ``edges`` (``kind, src,
    dst, share``). It ends once all the mass that can still arrive, were it to
    reach a single host, would neither block nor clear any host; amounts below
    ``PRECISION`` count as nothing. Raises ``RuntimeError`` if ``max_rounds``
    don't suffice.
    """
    state = written(seeds.select("kind", "host", F.lit(1.0).alias("moving"), F.lit(1.0).alias("mass")), "host-mass")
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    for _ in range(max_rounds):
        scores = state.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))
        moving = {r[0]: r[1] * damping / (1 - damping) for r in state.groupBy("kind").agg(F.sum("moving")).collect()}
        trust, distrust = (F.lit(moving.get(kind, 0.0)) for kind in ("trust", "distrust"))
        at_worst = _blocked(F.col("distrust") + distrust, F.col("trust"), least)
        at_best = _blocked(F.col("distrust"), F.col("trust") + trust, least)
        if max(moving.values(), default=0.0) < PRECISION or scores.where(at_worst != at_best).isEmpty():
            return scores
        flow = state.where("moving > 0").join(edges.withColumnRenamed("src", "host"), ["kind", "host"])
        flow = flow.select("kind", F.col("dst").alias("host"), (F.col("moving") * F.col("share") * damping).alias("moving"))
        both = flow.withColumn("mass", F.col("moving")).unionByName(state.withColumn("moving", F.lit(0.0)))
        state = written(both.groupBy("kind", "host").agg(F.sum("moving").alias("moving"), F.sum("mass").alias("mass")), "host-mass")
    raise RuntimeError(f"trust and distrust still decide hosts after {max_rounds} rounds")


def judged_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: float = 0.01
) -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every page.

    ``rule`` is null where no rule fits; then the verdict is ``block`` if the
    host's distrust is at least ``least`` and exceeds its trust, else
    ``allow``. A host is a seed of trust (distrust) if rules allow (block)
    more than half of its pages; a host that is linked to but has no page here
    is one if a rule decides its root page. Links within a host say nothing and
    are left out; repeated links between two hosts count by how often they occur.
    """
    parts = pages.select(
        F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html")
    )
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("found.verdict")
    hosts = ruled.where("host != ''").groupBy("host").agg(
        F.avg((F.coalesce(verdict, F.lit("")) == "allow").cast("double")).alias("allowed"),
        F.avg((F.coalesce(verdict, F.lit("")) == "block").cast("double")).alias("blocked"),
    )
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = parts.where("host != ''").select(F.col("host").alias("src"), targets.alias("dst"))
    links = links.withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    links = written(links.where("src != dst").groupBy("src", "dst").agg(F.count("*").alias("n")), "host-links")
    unseen = links.select(F.col("dst").alias("host")).distinct().join(hosts, "host", "left_anti")
    unseen = unseen.withColumn("verdict", matching_rule(F.col("host"), F.lit("/"), rules)["verdict"])
    hosts = hosts.unionByName(
        unseen.select("host", (F.col("verdict") == "allow").cast("double").alias("allowed"), (F.col("verdict") == "block").cast("double").alias("blocked"))
    )
    seeds = hosts.select("host", F.when(F.col("allowed") > 0.5, "trust").when(F.col("blocked") > 0.5, "distrust").alias("kind")).where("kind is not null")
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    )
    out = written(both.groupBy("kind", "src").agg(F.sum("n").alias("all")), "host-degrees")
    edges = written(both.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("all")).alias("share")), "host-edges")
    bad = spread(seeds, edges, least).where(_blocked(F.col("distrust"), F.col("trust"), least))
    bad = written(bad.select("host", F.lit("block").alias("by_links")), "blocked-hosts")
    return ruled.drop("html").join(bad, "host", "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce(verdict, "by_links", F.lit("allow")).alias("verdict")
    )

"""Allow or block web pages by address rules and, where no rule speaks, by the links of their host.

Rules name a host, which stands for its subdomains too, and the beginning of a
path; the longest one that fits decides.  Hosts whose pages are allowed by rules are
trusted: trust flows along links to the hosts they recommend.  Hosts with blocked pages are
distrusted: distrust flows backwards, to the hosts that link to them.  Both are
personalised PageRanks over links between hosts, and a host is blocked when its
distrust clearly outweighs its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.shared import stage

# Host, beginning of the path, verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
# Share of all rank that may still be on its way at the end.
PRECISION = 0.01
# Steps between two stored states.
STEPS = 5
# A host is blocked when its distrust is more than this many times its trust.
MARGIN = 2.0

_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A link to another host: an address with a scheme or beginning with two slashes.
_LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for NULL."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, *_LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def apply_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled`` (its verdict), both NULL where no rule fits, to rows with ``host`` and ``path``.

    ``rules(host, path, verdict)`` are matched with distinct hosts only; a host carries the rules for it to its pages.
    Among rules of equal length the one with the longer host wins, then the last by name and verdict.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    given = rules.select(
        F.translate("host", *_LOWER).alias("end"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict", "path").alias("fit"),
    )
    known = (
        addresses.where("host <> ''").select("host").distinct().withColumn("end", F.explode(ends))
        .join(given, "end").groupBy("host").agg(F.collect_set("fit").alias("fits"))
    )
    fit = F.array_max(F.filter("fits", lambda r: F.startswith(F.col("path"), r["path"])))
    return addresses.join(known, "host", "left").withColumn("fit", fit).select(
        *addresses.columns, F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled")
    )


def host_ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``kind, host, rank``: personalised PageRank over weighted ``links(kind, source, target, n)`` from ``seeds(kind, host, n)``.

    Every kind is a graph of its own, whose ranks sum to at most 1; rank that reaches a host without links leaves the graph.
    """
    total = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    start = seeds.join(total, "kind").select("kind", "host", ((1 - DAMPING) * F.col("n") / F.col("total")).alias("moving"), F.lit(0.0).alias("held"))
    state = stage(start, "host-ranks")
    # The rank is a sum over all walks from the seeds.  What arrives at a host moves on along its links; a further
    # way without a share, from each host to itself, adds it to what the host holds.
    leaving = links.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    shares = links.join(leaving, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (DAMPING * F.col("n") / F.col("total")).alias("share"))
    ends = links.select("kind", F.explode(F.array("source", "target")).alias("host")).unionByName(seeds.select("kind", "host")).distinct()
    ways = stage(shares.unionByName(ends.select("kind", "host", F.col("host").alias("target"), F.lit(None).cast("double").alias("share"))), "host-links")
    while (state.agg(F.sum("moving")).first()[0] or 0) > PRECISION * (1 - DAMPING):
        for _ in range(STEPS):
            moved = F.coalesce(F.col("moving") * F.col("share"), F.lit(0.0))
            held = F.when(F.col("share").isNull(), F.col("held") + F.col("moving")).otherwise(0.0)
            state = (
                state.join(ways, ["kind", "host"]).groupBy("kind", F.col("target").alias("host"))
                .agg(F.sum(moved).alias("moving"), F.sum(held).alias("held"))
            )
        state = stage(state, "host-ranks")
    return state.select("kind", "host", (F.col("held") + F.col("moving")).alias("rank"))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of each row of ``pages(page_id, url, html)``.

    A page without a host, and a host that neither trust nor distrust reaches, is
    allowed unless a rule says otherwise.  Links are ``href`` attributes with an address of another host.
    Repeated rows each give a row and count with their links.
    """
    host, path = host_and_path(F.col("url"))
    targets = F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda h: F.translate(h, *_LOWER))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), F.array_distinct(F.coalesce(targets, F.array().cast("array<string>"))).alias("targets"))
    judged = stage(apply_rules(read, rules), "page-rules")

    linked = judged.where("host <> ''").select("host", F.explode("targets").alias("target")).where("host <> target")
    linked = linked.groupBy("host", "target").agg(F.count("*").alias("n"))
    ways = F.explode(F.array(
        F.struct(F.lit("allow").alias("kind"), F.col("host").alias("source"), "target"),
        F.struct(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("host").alias("target")),
    ))
    seeds = judged.where("host <> '' AND ruled IS NOT NULL").groupBy(F.col("ruled").alias("kind"), "host").agg(F.count("*").alias("n"))
    ranks = host_ranks(linked.select(ways.alias("way"), "n").select("way.*", "n"), seeds)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    own = F.when(F.col("distrust") > MARGIN * F.col("trust"), "block").otherwise("allow")
    return judged.drop("targets").join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")],
    )


def judge_by_default_rules(pages: DataFrame) -> DataFrame:
    """:func:`judge` by ``RULES``."""
    return judge(pages, pages.sparkSession.createDataFrame(RULES, "host string, path string, verdict string"))

"""URL filtering that follows redirects and canonical links.

A url that a rule names is judged by that rule. All others are judged by what
they are an alias of: pages joined by redirects, canonical links or spellings
of one address form a group, and a block on one of them holds for the whole
group unless a rule allows a member explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.workspace import store
from cartcast.llm.words import ascii_lower

# (verdict, host, path): holds for the host, its subdomains, and paths that begin so.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

AFTER_SCHEME = "(?s)^.*?://(.*)$"
CANONICAL_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)"
               r"[^>]*\bcontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*([^\"'\s>]+)")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 1), "^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), AFTER_SCHEME, 1)
    return F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """One spelling for urls that differ in scheme, a leading ``www.``, fragment,
    final slash or ``.html``; null for a url without host. The query stays, as it
    often names the page."""
    host = F.regexp_replace(host_of(url), "^www\\.", "")
    query = F.regexp_extract(url, "^[^?#]*(\\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "(/|\\.html?)$", ""), query))


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` segments are resolved."""
    def step(kept, part):
        return (F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
                .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))
    resolved = F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")
    return F.when(path.rlike("(^|/)\\.\\.?(/|$)"), resolved).otherwise(path)


def absolute(target: Column, url: Column) -> Column:
    """The url that a link target means on the page at ``url``."""
    root = F.regexp_extract(url, "^[^:/?#]+://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    path = F.regexp_extract(target, "^[^?#]*", 0)
    whole = F.when(path.startswith("/"), path).when(path == "", path_of(url)).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when((root != "") & (target != ""), F.concat(root, _without_dots(whole), F.regexp_extract(target, "[?#].*$", 0))))


def longest_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; nulls without one."""
    fits = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    pick = lambda value: F.coalesce(*[
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.lit(value(v, h, p)))
        for v, h, p in fits])
    return pick(lambda v, h, p: h + p), pick(lambda v, h, p: v)


def filter_urls(pages: DataFrame, rules=RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html).

    ``redirects`` (source, target: urls) adds redirects seen while crawling to
    those and the canonical links that stand in the pages themselves, where targets
    may be relative to the page.

    Returns page_id, host, path, rule (the longest that fits, null without
    one), verdict ('allow' or 'block') and alias_group (smallest page_id of the
    group, the page itself when it has no alias). A null url or one without
    ``://`` has an empty host and path and no alias. Repeated rows give one
    result each. An empty table gives no rows. Columns other than the three are
    not read.
    """
    url, html = F.col("url"), F.coalesce(F.col("html"), F.lit(""))
    targets = [F.regexp_extract(html, tag, 1) for tag in (CANONICAL_TAG, REFRESH_TAG)]
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = store(
        pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"),
                     F.array_compact(F.array(*[address(absolute(t, url)) for t in targets])).alias("targets"))
        .select("*", rule.alias("rule"), verdict.alias("rule_verdict")), "judged-urls")

    # Addresses that redirect to one another count as one: a node is an
    # address, named by a hash, and an edge is a redirect or canonical link.
    edges = [judged.select("address", F.explode("targets").alias("target"))]
    if redirects is not None:
        edges.append(redirects.select(address(F.col("source")).alias("address"), address(F.col("target")).alias("target")))
    edges = reduce(DataFrame.unionByName, edges).where("address IS NOT NULL AND target IS NOT NULL AND address != target")
    groups = connected_components(edges.select(F.xxhash64("address").alias("a"), F.xxhash64("target").alias("b")))
    placed = judged.select("*", F.when(F.col("address").isNotNull(), F.xxhash64("address")).alias("node")).join(groups, "node", "left").select(
        "page_id", "host", "path", "rule", "rule_verdict",
        F.coalesce(F.concat(F.lit("#"), F.col("component").cast("string")), "address").alias("group"))
    placed = store(placed, "placed-urls")
    decisions = store(placed.where("group IS NOT NULL").groupBy("group").agg(
        F.min("page_id").alias("alias_group"),
        F.bool_or(F.coalesce(F.col("rule_verdict") == "allow", F.lit(False))).alias("allowed"),
        F.bool_or(F.coalesce(F.col("rule_verdict") == "block", F.lit(False))).alias("blocked")), "url-groups")
    inherited = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    return placed.join(decisions, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", inherited).alias("verdict"),
        F.coalesce("alias_group", "page_id").alias("alias_group"))

"""URL allow and block rules, with blocks propagated to URL aliases.

Redirects and canonical links indicate that two URLs refer to the same page. Each connected component of these links is
an alias group. Blocking any member blocks the whole group, except for members that a rule explicitly allows. Only
built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    least,
    left,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from arpent.llm.components import find_connected_components
from arpent.llm.urls import normalize_url, extract_alias_links
from arpent.operators.joins import broadcast_if_small
from arpent.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return an allow or block verdict for each page, given its `page_id`, `url` and `html`.

    See `match_rules` for the format of `rules`. Links come from HTML tags and from `redirects`, such as a crawl log
    with `url` and `target` columns. They may form chains or cycles and pass through URLs that were never fetched.

    Returns `page_id`, `host`, `path`, the directly matched `rule` or null, `verdict`, and `alias_rule`: the first
    blocking rule, in code point order, of any URL in the alias group. A directly matched rule takes precedence;
    otherwise the page is blocked if it has an alias rule and allowed if not. URLs that are null or lack a host have no
    rule or aliases, and null HTML yields no links. Duplicate rows are preserved, extra columns are ignored, and empty
    input produces an empty result.
    """
    links = extract_alias_links(pages)
    links = (
        links if redirects is None else links.union(redirects.select("url", "target"))
    )
    links = links.select(
        normalize_url("url").alias("a"), normalize_url("target").alias("b")
    )
    aliases = find_connected_components(
        materialize_to_parquet(links).filter("a.host != '' AND b.host != ''")
    ).toDF("address", "class")

    pages = materialize_to_parquet(
        pages.select("page_id", normalize_url("url").alias("address"))
    )
    urls = pages.select("address.host", "address.path").union(
        aliases.select("address.host", "address.path")
    )
    matches = materialize_to_parquet(match_rules(urls, rules))

    blocked_groups = aliases.select("class", "address.*").join(
        matches.filter(col("verdict") == BLOCK), ["host", "path"]
    )
    blocked_groups = materialize_to_parquet(
        blocked_groups.groupBy("class").agg(F.min("rule").alias("alias_rule"))
    )
    blocked_aliases = materialize_to_parquet(
        aliases.join(blocked_groups, "class").drop("class")
    )

    joined = pages.select("*", "address.*").join(blocked_aliases, "address", "left")
    joined = joined.join(matches, ["host", "path"], "left")
    verdict = coalesce("verdict", when(isnull("alias_rule"), ALLOW).otherwise(BLOCK))
    return joined.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "alias_rule"
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best-matching `rule` and its `verdict` for each distinct `host` and `path` that matches a rule.

    A rule has an `action` (`allow` or `block`), a lowercase `host` and a `path` prefix, where null matches all paths.
    Rows with any other action or no host are ignored. A rule applies to its host and all subdomains. The longest match
    (host plus path) wins, and `allow` wins ties.

    Each URL is expanded into its domain suffixes and one path prefix per rule length for that domain, then equi-joined
    to the rules, so the cost does not grow with the number of rules.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    rules = rules.groupBy(
        col("host").alias("domain"), coalesce("path", lit("")).alias("prefix")
    )
    rules = rules.agg(bool_or(col("action") == ALLOW).alias("allows"))
    rules = broadcast_if_small(
        rules, n_items=ceil(octet_length(concat("domain", "prefix")) / 64)
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    candidates = (
        urls.select("host", "path").distinct().withColumn("domain", explode(domains))
    )
    candidates = candidates.join(
        broadcast_if_small(prefix_lengths, n_items=size("lengths")), "domain"
    )
    candidates = candidates.withColumn(
        "prefix",
        explode(transform("lengths", lambda length: left(col("path"), length))),
    )

    rule = concat("domain", "prefix")
    best_match = F.max(struct(F.length(rule), "allows", rule.alias("rule"))).alias(
        "best"
    )
    matches = (
        candidates.join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(best_match)
    )
    verdict = when(col("best.allows"), ALLOW).otherwise(BLOCK)
    return matches.select("host", "path", "best.rule", verdict.alias("verdict"))

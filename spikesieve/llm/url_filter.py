"""URL allow and block rules, with blocks propagated through redirects and canonical links.

A blocked page is often reachable at other URLs: a short link, a mirror, an old domain. These
aliases are the connected components of the graph of redirects and canonical links. This module
uses only built-in DataFrame functions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    substring_index,
    when,
)

from spikesieve.llm.markup import declared_aliases
from spikesieve.llm.urls import extract_host, extract_path, resource_of
from spikesieve.operators.components import connected_components
from spikesieve.operators.joins import join_summary
from spikesieve.scratch import Workspace, materialize

ALLOW = "allow"
BLOCK = "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a short list of (action, host, path). Read long lists from files."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = "array<struct<action: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(inline(entries.cast(schema)))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
) -> DataFrame:
    """Apply each page's matching rule; if none matches, block the page if any alias is blocked.

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The
    longest match takes precedence, and allow wins ties. An explicitly allowed page stays allowed
    regardless of its aliases, but the allow does not propagate to them. Blocks also propagate from
    URLs that appear only in links and were never stored as pages.

    Each row of ``pages`` produces one output row, including null ids and duplicates. A url that is
    null or lacks ``://`` has an empty host and path, no rule and no alias, and is allowed. Null
    html yields no links. Other columns are ignored, as are rules and redirects containing a null.

    Args:
        pages: The id, ``url`` and ``html`` of each page.
        rules: Any number of rules, with ``action`` (allow or block), ``host`` and ``path``.
        redirects: ``source`` and ``target`` of the HTTP redirects that the crawler followed.

    Returns:
        The id, ``host``, ``path``, ``rule``, ``verdict``, ``url``, ``alias_class`` (the page's
        smallest alias) and, for an inherited block, the smallest blocked alias as ``blocked_by``.
    """
    url = col("url")
    with Workspace(pages.sparkSession, "aliases") as workspace:
        targets = declared_aliases(col("html"), url).alias("targets")
        parsed = workspace.table(
            pages.select(col(id_column).alias("id"), url, targets), "pages"
        )
        links = parsed.select(url.alias("source"), explode("targets").alias("target"))
        if redirects is not None:
            links = workspace.table(
                links.union(redirects.select("source", "target")), "links"
            )
        components = connected_components(
            links.select(
                *(resource_of(col(name)).alias(name) for name in links.columns)
            )
        )
        linked_urls = links.select(explode(array("source", "target")).alias("url"))
        urls = parsed.select("id", url, lit(True).alias("is_page"))
        urls = _with_rule(
            urls.unionByName(linked_urls, allowMissingColumns=True), rules
        )
        urls = urls.withColumn("node", resource_of(url)).join(
            components, "node", "left"
        )
        urls = urls.withColumn("alias_class", coalesce("component", "node"))
        urls = materialize(urls.drop("component", "node"), "addresses")

    action = col("action")
    blocked = (
        urls.filter(action == BLOCK)
        .groupBy("alias_class")
        .agg(F.min(url).alias("cause"))
    )
    inherited_verdict = when(col("cause").isNull(), ALLOW).otherwise(BLOCK)
    return join_summary(
        urls.filter("is_page"), blocked, "alias_class", how="left"
    ).select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        coalesce(action, inherited_verdict).alias("verdict"),
        url,
        "alias_class",
        when(action.isNull(), col("cause")).alias("blocked_by"),
    )


def _with_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    url = col("url")
    urls = urls.withColumns({"host": extract_host(url), "path": extract_path(url)})
    best_matches = _find_best_matching_rules(urls.select("host", "path"), rules)
    return join_summary(urls, best_matches, "host", "path", how="left")


def _find_best_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the ``rule`` and ``action`` for each distinct host and path that matches a rule.

    Each path is truncated to every prefix length among a parent host's rules and used as a join
    key. This avoids a cross product for hosts with many pages and many rules.
    """
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "action", lower("host").alias("parent"), col("path").alias("prefix")
    )
    (max_labels,) = rules.agg(F.max(size(split("parent", r"\.")))).first()
    parent_hosts = [
        substring_index("host", ".", -n) for n in range(1, (max_labels or 1) + 1)
    ]
    prefix_lengths = rules.select("parent", length("prefix").alias("length")).distinct()
    rule = concat("parent", "prefix")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        host_paths.withColumn("parent", explode(array_distinct(array(*parent_hosts))))
        .transform(join_summary, prefix_lengths, "parent")
        .filter(col("length") <= length("path"))
        .withColumn("prefix", left("path", "length"))
        .join(rules, ["parent", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.action")
    )

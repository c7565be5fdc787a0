"""URL allowlist and blocklist filtering that propagates blocks to a page's aliases.

A rule matches its host and all subdomains by path prefix, and the longest match wins. Normalized
URLs linked by redirects or canonical links, in either direction and over any number of hops, form
a connected component. A URL with no matching rule is blocked if its component contains a blocked
URL. An explicit allow takes precedence: blocks do not propagate to or through an allowed URL. A
blocked site that points to an allowed site therefore cannot block that site's aliases or unblock
its own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import named
from tallyhouse.llm.urls import (
    normalize_url,
    extract_aliases,
    extract_host,
    lower_ascii,
    extract_path,
    resolve_url,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.sources.workspace import working_table

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """A few rules like ``("block", "example.org/es/")`` as rows of ``(verdict, host, path)``."""
    rows = [
        F.struct(F.lit(verdict), F.lit(host), F.lit(slash + path))
        for verdict, (host, slash, path) in (
            (v, rule.partition("/")) for v, rule in rules
        )
    ]
    rule_array = F.array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, matching ``rule``, ``verdict`` and ``blocked_by``.

    ``rules`` has any number of ``(verdict, host, path)`` rows. Aliases come from the HTML and from
    the optional ``redirects`` table of ``(url, location)`` rows recorded by a crawl. For a page
    with no matching rule, ``blocked_by`` is the rule that blocks one of its aliases.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    aliases, and long HTML is not truncated. An allow rule wins ties in length. Rules with a null or
    empty host or an unknown verdict are ignored; a null path is treated as empty. Duplicate rows
    and rows with null ids are preserved. Extra columns are ignored, and empty input gives empty
    output.
    """
    url = F.col("url")
    page_urls = working_table(
        pages.select(
            named(id_col).alias("id"),
            named(url_col).alias("url"),
            extract_aliases(named(html_col)).alias("aliases"),
        ),
        "urls",
    )
    aliases = page_urls.select(url, F.explode("aliases").alias("location"))
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "location"))
    resolved = working_table(
        aliases.withColumn("location", resolve_url(url, F.col("location"))), "aliases"
    )
    edges = resolved.select(
        normalize_url(url).alias("a"), normalize_url(F.col("location")).alias("b")
    )
    matcher = _RuleMatcher(
        rules, page_urls.select(url).union(edges.select(F.explode(F.array("a", "b"))))
    )
    for endpoint in ("a", "b"):
        edges_with_rules = matcher.applied_to(edges.withColumn("url", F.col(endpoint)))
        edges = edges_with_rules.filter(~F.col("allows").eqNullSafe(True)).select(
            "a", "b"
        )
    components = connected_components(edges).withColumnRenamed("node", "url")

    blocked_components = working_table(
        matcher.applied_to(components)
        .filter(~F.col("allows"))
        .groupBy("component")
        .agg(F.min("rule").alias("blocked_by")),
        "blocked-classes",
    )
    blocked = join_lookup(components, blocked_components, ["component"])
    blocked = working_table(
        blocked.select(url.alias("address"), "blocked_by"), "blocked"
    )
    normalized = page_urls.withColumn("address", normalize_url(url))
    pages_with_rules = join_lookup(
        matcher.applied_to(normalized), blocked, ["address"], "left", normalized
    )
    is_allowed = F.coalesce("allows", F.col("blocked_by").isNull())
    return pages_with_rules.select(
        F.col("id").alias(id_col),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("blocked_by")).alias("blocked_by"),
    )


class _RuleMatcher:
    """Precomputes the longest matching rule for each distinct scope in a set of URLs.

    A scope is the longest host suffix and path prefix that any rule inspects. Rules are matched
    with an equi-join on each combination of host label count and path length in use. Per-URL cost
    thus depends on those combinations rather than the number of rules, and a high-volume host
    reduces to one or a few scopes.
    """

    def __init__(self, rules: DataFrame, urls: DataFrame) -> None:
        rules = (
            rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
            .groupBy(
                lower_ascii(F.col("host")).alias("host"),
                F.coalesce("path", F.lit("")).alias("path"),
            )
            .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows"))
        )
        # Safe to collect: the combinations are bounded by rule length, not by the number of rules.
        key_lengths = (
            rules.select(F.size(F.split("host", r"\.")), F.length("path"))
            .distinct()
            .collect()
        )
        key_lengths = key_lengths or [(0, 0)]
        url = F.col("url")
        self._scope = _build_scope_key(
            extract_host(url), extract_path(url), *map(max, zip(*key_lengths))
        )

        join_keys = [
            _build_scope_key(F.col("scope.host"), F.col("scope.path"), *lengths)
            for lengths in key_lengths
        ]
        scopes = urls.select(self._scope.alias("scope")).distinct()
        matches = join_lookup(
            scopes.select("*", F.inline(F.array(*join_keys))), rules, ["host", "path"]
        )
        rule = F.concat("host", "path")
        best_match = F.max(F.struct(F.length(rule), "allows", rule.alias("rule")))
        best_matches = matches.groupBy("scope").agg(best_match.alias("winner"))
        self._winners = working_table(
            best_matches.select("scope", "winner.rule", "winner.allows"), "rules"
        )

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add each URL's matching ``rule`` and ``allows`` flag; both are null if no rule matches."""
        return join_lookup(
            df.withColumn("scope", self._scope), self._winners, ["scope"], "left"
        )


def _build_scope_key(
    host: Column, path: Column, n_labels: int, path_length: int
) -> Column:
    return F.struct(
        F.substring_index(host, ".", -n_labels).alias("host"),
        F.left(path, F.lit(path_length)).alias("path"),
    )

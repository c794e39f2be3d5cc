"""Filter pages by URL using explicit allow/block rules, falling back to learned path templates.

Uses only built-in Spark functions. Rules are matched with equi-joins, so millions of rules need no broadcast, and
duplicate URLs are evaluated only once.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    left,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from stockwright.llm.columns import lower_ascii, text_or_empty, unique_column_name
from stockwright.llm.url_templates import TemplateTree, extract_host, extract_path
from stockwright.operators.joins import lookup_join
from stockwright.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = ("verdict", "host", "path")
URL_KEY_COLUMNS = ["host", "path"]
RESULT_COLUMNS = (*URL_KEY_COLUMNS, "rule", "verdict", "template", "purity")


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples. Read large rule sets from a file instead."""
    rules_json = json.dumps(
        [dict(zip(RULE_COLUMNS, rule, strict=True)) for rule in rules]
    )
    entries = from_json(
        lit(rules_json), "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(entries))


@dataclass(frozen=True)
class UrlFilter:
    """Allow or block URLs using explicit rules and learned path templates.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``; a null host or path is
    treated as empty. A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host and then by block over allow. If no rule
    matches, a URL is blocked when its template's purity is at least ``min_purity``.
    """

    rules: DataFrame
    tree: TemplateTree
    min_purity: float = 0.8

    def judge(self, pages: DataFrame, *, url: str = "url") -> DataFrame:
        """Add ``host``, ``path``, the matching ``rule`` (null if none), ``verdict``, ``template`` and ``purity``.

        A URL that is null or lacks ``://`` gets an empty host and path. URLs are never truncated, duplicate rows are
        preserved and get identical results, and empty input returns an empty result.
        """
        join_key = unique_column_name(pages, "place")
        verdicts = self._verdicts(pages, url).select(
            struct(*URL_KEY_COLUMNS).alias(join_key), *RESULT_COLUMNS
        )
        return lookup_join(
            pages.withColumn(join_key, _url_key(url)).drop(*RESULT_COLUMNS),
            verdicts,
            join_key,
        ).drop(join_key)

    def keep_allowed(self, pages: DataFrame, *, url: str = "url") -> DataFrame:
        """Return the rows that :meth:`judge` allows, preserving the input columns."""
        join_key = unique_column_name(pages, "place")
        blocked = (
            self._verdicts(pages, url)
            .where(col("verdict") == BLOCK)
            .select(struct(*URL_KEY_COLUMNS).alias(join_key))
        )
        return lookup_join(
            pages.withColumn(join_key, _url_key(url)), blocked, join_key, "left_anti"
        ).drop(join_key)

    def _verdicts(self, pages: DataFrame, url: str) -> DataFrame:
        url_keys = materialize(
            pages.select(_url_key(url).alias("place")).select("place.*").distinct()
        )
        template_verdict = when(col("purity") >= self.min_purity, BLOCK).otherwise(
            ALLOW
        )
        matches = self.tree.match(url_keys).join(
            match_longest_rules(url_keys, self.rules), URL_KEY_COLUMNS, "left"
        )
        return matches.withColumn("verdict", coalesce("verdict", template_verdict))


def match_longest_rules(url_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match.

    Each URL is joined to the rule path lengths for its host and parent domains, and only path prefixes of those
    lengths are looked up. This avoids joining a URL to every rule for its host, however many there are.
    """
    rule_keys = lower_ascii(text_or_empty("host")).alias("domain"), text_or_empty(
        "path"
    ).alias("prefix")
    is_valid = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    max_labels, invalid_count = rules.agg(
        F.max(size(split("host", r"\."))), count_if(~is_valid)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    deduped_rules = materialize(
        rules.groupBy(*rule_keys).agg(F.max("verdict").alias("verdict"))
    )

    domains = expr(
        f"transform(sequence(1, {max_labels or 1}), labels -> substring_index(host, '.', -labels))"
    )
    prefix_lengths = deduped_rules.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    domain_matches = lookup_join(
        url_keys.select(
            *URL_KEY_COLUMNS, explode(array_distinct(domains)).alias("domain")
        ),
        prefix_lengths,
        "domain",
    )
    prefixes = array_distinct(transform("lengths", lambda length: left("path", length)))
    candidates = domain_matches.select(
        *URL_KEY_COLUMNS, "domain", explode(prefixes).alias("prefix")
    )
    rule = concat("domain", "prefix")
    longest = F.max(
        struct(F.length(rule), F.length("domain"), rule.alias("rule"), "verdict")
    ).alias("longest")
    matches = lookup_join(candidates, deduped_rules, ["domain", "prefix"], derived=True)
    return (
        matches.groupBy(*URL_KEY_COLUMNS)
        .agg(longest)
        .select(*URL_KEY_COLUMNS, "longest.rule", "longest.verdict")
    )


def _url_key(url: str) -> Column:
    return struct(extract_host(url).alias("host"), extract_path(url).alias("path"))

"""Learn path templates for low-quality site sections from labelled URLs, using only built-in Spark functions.

Each host's paths form a tree, which is built one level at a time for all hosts at once:

1. Variable segments are generalised. Numbers and hexadecimal ids become ``#``, and rare segments become ``*``.
2. Siblings with statistically indistinguishable labels are merged into one branch, like ``{de,fr}/``, so that their
   subtrees pool their counts. They must agree both in their bad-label rate and in which deeper segments are bad.
3. A branch's purity is its bad-label rate, smoothed towards the rate in the rest of its parent. No label is counted
   twice, so a single bad page cannot get a long path blocked.

Every step is an aggregation or a join on hosts and segments. A host's URLs are never collected, however many it has.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substr,
    try_divide,
    when,
)

from stockwright.functions.measures import total, totals
from stockwright.llm.columns import lower_ascii, text_or_empty
from stockwright.operators.joins import lookup_join, union_by_name
from stockwright.sources.workspace import materialize

NUMBER_OR_ID = (
    r"(?<!\p{Alnum})\p{XDigit}{8,}+(?:-\p{XDigit}{4,}+)*+(?!\p{Alnum})|[0-9]++"
)
# Branches that differ significantly from their siblings are bucketed by bad-label rate and merged within each band.
BANDS = 5
COUNT_COLUMNS = ("paths", "labelled", "bad")
EDGE_COLUMNS = ("host", "parent", "branch")


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the raw path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class TemplateTree:
    """Per-host path trees. ``roots`` has one row per labelled host; each of ``levels`` maps branches to child nodes."""

    roots: DataFrame
    levels: Sequence[DataFrame]
    depth: int

    @classmethod
    def fit(
        cls,
        urls: DataFrame,
        *,
        url: str = "url",
        label: str = "is_bad",
        min_paths: int = 3,
        z: float = 2.58,
        smoothing: float = 3.0,
        depth: int = 8,
    ) -> Self:
        """Fit the trees on all rows. Rows with a null label are used only to detect variable segments.

        A segment keeps its name if at least ``min_paths`` distinct paths share it. A branch is split from its siblings
        if its labels differ from theirs by more than ``z`` standard errors, overall or at a deeper level. The prior has
        the weight of ``smoothing`` labels. Beyond ``depth`` levels, the rest of a path is a single segment. Rows are
        deduplicated by host and path, and count as bad if at least half of their labels are bad. Empty or unlabelled
        input produces an empty tree that matches nothing.
        """
        if min_paths < 1 or depth < 1 or smoothing <= 0 or z < 0:
            raise ValueError(
                "min_paths and depth must be at least 1, smoothing above 0 and z at least 0"
            )
        is_bad = (
            F.round(avg(col(label).cast("boolean").cast("int")))
            .cast("long")
            .alias("is_bad")
        )
        paths = urls.groupBy(
            extract_host(url).alias("host"), extract_path(url).alias("path")
        ).agg(is_bad)
        counts = (
            count("*").alias("paths"),
            count("is_bad").alias("labelled"),
            total("is_bad").alias("bad"),
        )
        routes = materialize(
            paths.groupBy("host", _path_segments(depth).alias("segments")).agg(*counts)
        )
        labelled_count, bad_count, max_depth = routes.agg(
            *totals("labelled", "bad"), F.max(size("segments"))
        ).first()

        hosts = (
            routes.groupBy("host").agg(*totals(*COUNT_COLUMNS)).where("labelled > 0")
        )
        roots = materialize(
            hosts.select(
                "host",
                _node_struct(
                    lit("/"), lit((bad_count + 1) / (labelled_count + 2)), smoothing
                ),
            )
        )
        routes = lookup_join(routes, roots, "host")
        levels = []
        for level in range(max_depth or 0):
            branches = _count_branches(routes, level, min_paths)
            if level + 1 < max_depth:
                branches = lookup_join(
                    branches,
                    _find_divergent_branches(routes, level, z),
                    EDGE_COLUMNS,
                    "left",
                    derived=True,
                )
            else:
                branches = branches.withColumn("apart", lit(None).cast("string"))
            levels.append(
                materialize(
                    _merge_siblings(branches.fillna({"apart": ""}), z, smoothing)
                )
            )
            routes = _descend(routes, levels[-1], level).where("goes_on")
        return cls(roots, levels, depth)

    def templates(self) -> DataFrame:
        """Return all nodes for review: ``host``, ``template``, ``purity``, ``paths``, ``labelled`` and ``bad``."""
        nodes = union_by_name(
            level.select("host", "node.*") for level in (self.roots, *self.levels)
        )
        return nodes.drop("prior").distinct()

    def match(self, url_keys: DataFrame) -> DataFrame:
        """Add the ``template`` and ``purity`` of the deepest node that matches each row's ``host`` and ``path``.

        Both are null for hosts that are not in the tree.
        """
        url_keys = url_keys.withColumn("segments", _path_segments(self.depth))
        routes = lookup_join(
            materialize(url_keys.select("host", "segments").distinct()),
            self.roots,
            "host",
        )
        finished = []
        for level, branches in enumerate(self.levels):
            descended = _descend(routes, branches, level)
            finished.append(descended.where("NOT goes_on"))
            routes = descended.where("goes_on")
        matches = union_by_name([*finished, routes]).select(
            "host", "segments", "node.template", "node.purity"
        )
        return lookup_join(url_keys, matches, ["host", "segments"], "left").drop(
            "segments"
        )


def _path_segments(depth: int) -> Column:
    """Mask numbers and ids in the path and split it after each slash. A trailing slash gives an empty last segment."""
    return split(
        regexp_replace(substr("path", lit(2)), NUMBER_OR_ID, "#"), "(?<=/)", depth
    )


def _trailing_slash(level: int) -> Column:
    return when(size("segments") > level + 1, "/").otherwise("")


def _smoothed_rate(
    bad_count: Column, labelled_count: Column, prior: Column, smoothing: float
) -> Column:
    return (bad_count + smoothing * prior) / (labelled_count + smoothing)


def _node_struct(template: Column, prior: Column, smoothing: float) -> Column:
    purity = _smoothed_rate(col("bad"), col("labelled"), prior, smoothing)
    return struct(
        template.alias("template"),
        purity.alias("purity"),
        prior.alias("prior"),
        *COUNT_COLUMNS,
    ).alias("node")


def _count_branches(routes: DataFrame, level: int, min_paths: int) -> DataFrame:
    """Aggregate counts per segment under each ``node``, collapsing rare segments into a wildcard."""
    segment = col("segments")[level].alias("branch")
    segment_counts = routes.groupBy(
        "host", "node", _trailing_slash(level).alias("slash"), segment
    ).agg(*totals(*COUNT_COLUMNS))
    branch = when(col("paths") >= min_paths, col("branch")).otherwise(
        concat(lit("*"), "slash")
    )
    branch_counts = (
        segment_counts.withColumn("branch", branch)
        .groupBy("host", "node", "slash", "branch")
        .agg(*totals(*COUNT_COLUMNS))
    )
    return branch_counts.withColumn("parent", col("node.template"))


def _squared_z_score(pool: Column) -> Column:
    """Return the squared two-proportion z-score of a group against the rest of ``pool``; null for zero variance."""
    labelled_count = col("labelled")
    pooled_rate = try_divide(pool["bad"], pool["labelled"])
    variance = (
        labelled_count
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - try_divide(labelled_count, pool["labelled"]))
    )
    return try_divide((col("bad") - labelled_count * pooled_rate) ** 2, variance)


def _find_divergent_branches(routes: DataFrame, level: int, z: float) -> DataFrame:
    """Find branches to keep ``apart`` because their deeper segments are labelled differently from their siblings'.

    Such differences can cancel out in a branch's overall rate, so each deeper level gets a chi-squared test over its
    segments.
    """
    edge_cols = (
        "host",
        col("node.template").alias("parent"),
        col("segments")[level].alias("branch"),
    )
    deeper_segments = posexplode(
        F.slice("segments", level + 2, size("segments"))
    ).alias("below", "segment")
    group_keys = ["host", "parent", "below", "segment"]
    exploded = routes.where("labelled > 0").select(
        *edge_cols, deeper_segments, "labelled", "bad"
    )
    branch_counts = materialize(
        exploded.groupBy(*group_keys, "branch").agg(*totals("labelled", "bad"))
    )
    pooled_counts = branch_counts.groupBy(*group_keys).agg(
        struct(*totals("labelled", "bad")).alias("pool"), count("*").alias("siblings")
    )
    scored = lookup_join(
        branch_counts, pooled_counts.where("siblings > 1"), group_keys
    ).withColumn("error", _squared_z_score(col("pool")))

    # The cube root of a mean of squared z-scores is approximately normal (Wilson and Hilferty, PNAS 1931).
    variance = try_divide(lit(2 / 9), count("error"))
    is_significant = cbrt(avg("error")) > 1 - variance + z * sqrt(variance)
    test_results = scored.groupBy(*EDGE_COLUMNS, "below").agg(
        is_significant.alias("differs")
    )
    return (
        test_results.where("differs")
        .select(*EDGE_COLUMNS, col("branch").alias("apart"))
        .distinct()
    )


def _merge_siblings(branches: DataFrame, z: float, smoothing: float) -> DataFrame:
    """Map each branch to its child node, merging statistically similar siblings into one node."""
    parent = col("node")
    labelled_count = col("labelled")
    bad_count = col("bad")
    is_significant = _squared_z_score(parent) > z**2
    band = when(
        is_significant,
        least(floor(try_divide(BANDS * bad_count, labelled_count)), lit(BANDS - 1)),
    ).otherwise(-1)
    banded = materialize(branches.withColumn("band", band))

    first, last = (
        regexp_replace(agg_fn("branch"), r"/\z", "") for agg_fn in (F.min, F.max)
    )
    name_list = concat_ws(",", first, when(count("*") > 2, "…"), last)
    name = when(count("*") == 1, F.min("branch")).otherwise(
        concat(lit("{"), name_list, lit("}"), "slash")
    )
    group_keys = ["host", "parent", "slash", "band", "apart"]
    merged = banded.groupBy(*group_keys, "node").agg(
        name.alias("name"), *totals(*COUNT_COLUMNS)
    )
    prior = _smoothed_rate(
        parent["bad"] - bad_count,
        parent["labelled"] - labelled_count,
        parent["prior"],
        smoothing,
    )
    children = merged.select(
        *group_keys, _node_struct(concat("parent", "name"), prior, smoothing)
    )
    return lookup_join(
        banded.select(*group_keys, "branch"), children, group_keys
    ).select(*EDGE_COLUMNS, "node")


def _descend(routes: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """Advance each route's ``node`` by exact segment match, or else by wildcard; set ``goes_on`` if it can continue."""
    for match_col, branch in ("by_name", col("segments")[level]), (
        "by_wildcard",
        concat(lit("*"), _trailing_slash(level)),
    ):
        keyed_routes = routes.withColumns(
            {"parent": col("node.template"), "branch": branch}
        )
        routes = lookup_join(
            keyed_routes,
            branches.withColumnRenamed("node", match_col),
            EDGE_COLUMNS,
            "left",
            derived=True,
        )
    child = coalesce("by_name", "by_wildcard")
    updates = {
        "node": coalesce(child, "node"),
        "goes_on": child.isNotNull() & (_trailing_slash(level) == "/"),
    }
    return materialize(
        routes.withColumns(updates).drop("parent", "branch", "by_name", "by_wildcard")
    )

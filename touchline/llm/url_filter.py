"""URL allowlist and blocklist matching, using Bloom filter cascades instead of joins.

A URL's candidate keys are the rules that could match it: each host suffix combined with each path prefix. Each
cascade is built against all candidate keys in the corpus, so its membership tests are exact. Pages are never
joined or shuffled, regardless of host skew, and everything runs as native DataFrame functions.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import nested_literal
from touchline.llm.bloom import BloomFilterCascade
from touchline.operators.frames import collect_small, unique_column_name
from touchline.session import materialise, materialise_as_table

# The cascades for one pass use up to about 5 MB. Larger rule sets are applied in multiple passes.
RULES_PER_PASS = 1_000_000

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matched `rule` (host and path concatenated) and the `verdict`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block). A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. Host matching is ASCII case-insensitive. The longest match takes
    precedence, and unmatched URLs get a null rule and the `default` verdict. Ties between rules of equal length,
    and conflicting verdicts for the same rule, resolve to block.

    A null URL, or one without `://`, has an empty host and path. A rule with a null path matches every path, and
    one with no host or verdict is ignored. Duplicate rows get the same result, and either input may be empty. Other
    columns pass through, and existing columns with the same names as the outputs are replaced.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    url_parts = {
        "host": _lowercase_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
    }
    match_col = unique_column_name(pages, "best")
    result = pages.withColumns(
        url_parts
        | {
            match_col: F.lit(None).cast(
                "struct<length int, blocks boolean, rule string>"
            )
        }
    )

    normalised_rules = materialise(_listed(rules))
    num_passes = math.ceil(normalised_rules.count() / rules_per_pass)
    page_count = pages.count()
    for pass_index in range(num_passes):
        result = materialise_as_table(result) if pass_index else result
        pass_rules = normalised_rules.where(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        result = result.withColumn(
            match_col,
            F.greatest(match_col, _best_matching_rule(result, page_count, pass_rules)),
        )

    verdict = (
        F.when(F.col(match_col)["blocks"], "block")
        .when(~F.col(match_col)["blocks"], "allow")
        .otherwise(default)
    )
    return result.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _listed(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules into a `key`, a shape (host `labels`, path `characters`) and a `blocks` flag."""
    path = F.coalesce(F.col("path").cast("string"), F.lit(""))
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & ~F.col("host").contains("/")
        & path.rlike("^(/|$)")
    )
    error_msg = F.concat_ws(" ", F.lit("not a URL rule:"), "verdict", "host", "path")
    return (
        rules.where("host != '' AND verdict IS NOT NULL")
        .groupBy(
            F.concat(_lowercase_ascii(F.col("host")), path).alias("key"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length(path).alias("characters"),
        )
        .agg(
            F.max(
                F.when(is_valid, F.col("verdict") == "block").otherwise(
                    F.raise_error(error_msg)
                )
            ).alias("blocks")
        )
    )


def _best_matching_rule(pages: DataFrame, page_count: int, listed: DataFrame) -> Column:
    """Return each page's best match in `listed`. Candidate keys are generated only for shapes used by a rule."""
    shapes = [
        row.asDict()
        for row in collect_small(
            listed.select("labels", "characters").distinct(), "rule shapes"
        )
    ]
    candidate_keys = F.transform(
        nested_literal(shapes, "array<struct<labels int, characters int>>"),
        lambda shape: F.concat(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape["labels"]
            ),
            F.left("path", shape["characters"]),
        ),
    )
    unmatched_keys = (
        pages.select(F.explode(candidate_keys).alias("key"))
        .distinct()
        .join(listed, "key", "anti")
    )
    rule_filter = BloomFilterCascade.build(
        listed.select("key"), unmatched_keys, page_count * len(shapes)
    )
    allowed, blocked = (
        listed.where(F.col("blocks") == blocks).select("key")
        for blocks in (False, True)
    )
    allow_filter = BloomFilterCascade.build(allowed, blocked, listed.count())

    def to_ranked_match(key: Column) -> Column:
        return F.struct(
            F.length(key).alias("length"),
            (~allow_filter.holds(key)).alias("blocks"),
            key.alias("rule"),
        )

    return F.array_max(
        F.transform(F.filter(candidate_keys, rule_filter.holds), to_ranked_match)
    )

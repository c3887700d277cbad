"""Measure the coverage of the nation code lists, and suggest codes for unmapped values."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.fields import nation_token, player_name
from touchline.functions.literals import nested_literal, map_lookup
from touchline.operators.joins import broadcast_if_small, lookup_join
from touchline.operators.name_search import best_matches
from touchline.session import materialise
from touchline.sources.lookups import CodeLists

# Many tokens are simply a prefix of the country name, e.g. GER for Germany.
TOKEN_LENGTH = 3

# A suggestion is accepted if it reaches this similarity ratio and beats every other country by the margin.
# The margin matters for long names, which share words such as "Republic of".
MIN_MATCH_RATIO = 0.85
MIN_MATCH_MARGIN = 0.10


def compute_code_coverage(
    stat_lines: DataFrame, market_rows: DataFrame, codes: CodeLists
) -> DataFrame:
    """Return each nation token in the valid stat lines with its standard code and its frequency on each site."""
    token = F.col("token")
    token_counts = (
        stat_lines.groupBy(nation_token("nation").alias("token"))
        .agg(
            F.count("*").alias("stat_lines"),
            F.count_distinct(player_name("player")).alias("names"),
        )
        .withColumn("nation", codes.mapped("nation_code", token))
    )
    market_counts = market_rows.groupBy("nation").count()
    return lookup_join(token_counts, market_counts, ["nation"]).select(
        "token",
        "nation",
        codes.listed("nation_code", token).isNotNull().alias("listed"),
        F.expr("NOT nation <=> token AS rewritten"),
        "stat_lines",
        "names",
        F.expr("coalesce(count, 0) AS market_lines"),
    )


def suggest_codes(
    stat_rows: DataFrame, market_rows: DataFrame, codes: CodeLists
) -> DataFrame:
    """Suggest a standard code for each unmapped nation value from either site by fuzzy matching known spellings.

    Matching ignores case and accents. A country missing from every list still has a closest match, so `nation`
    takes the suggestion only if it is `accepted`, and otherwise keeps the raw text.
    """
    is_header = "nation <=> 'Nation' AND comp <=> 'Comp'"
    tokens = stat_rows.where(f"NOT ({is_header})").select(
        F.lit("statistics"), nation_token("nation")
    )
    return _build_suggestions(
        tokens.union(market_rows.select(F.lit("market"), "nation")).toDF(
            "source", "raw_text"
        ),
        codes,
    )


def extend_code_maps(code_maps: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Append the accepted suggestions to the code lists, so that cleaning applies them too."""
    map_name_sql = "if(source = 'statistics', 'nation_code', 'nation_name') AS map_name"
    accepted = suggestions.where("accepted").selectExpr(
        map_name_sql, "raw_text", "suggested_code AS mapped_text"
    )
    return code_maps.unionByName(accepted)


def with_standard_codes(nation_texts: DataFrame, codes: CodeLists) -> DataFrame:
    """Add the `code` for each `nation` value and the match `method`: `listed`, `fuzzy` or `unknown` (null code).

    Each distinct value is matched once, regardless of how many rows contain it.
    """
    spellings = _known_spellings(codes).to_pydict()
    exact_code = map_lookup(
        dict(zip(spellings["rank"], spellings["code"])), "nation", "string"
    )
    suggestions = _build_suggestions(
        nation_texts.selectExpr("'texts' AS source", "nation AS raw_text"), codes
    )
    accepted = suggestions.where("accepted").selectExpr(
        "raw_text AS nation", "suggested_code"
    )
    method = (
        F.when(exact_code.isNotNull(), "listed")
        .when(F.isnotnull("suggested_code"), "fuzzy")
        .otherwise("unknown")
    )
    match_cols = {"code": F.coalesce(exact_code, "suggested_code"), "method": method}
    return (
        lookup_join(nation_texts, broadcast_if_small(accepted), ["nation"])
        .withColumns(match_cols)
        .drop("suggested_code")
    )


def _build_suggestions(texts: DataFrame, codes: CodeLists) -> DataFrame:
    spellings = _known_spellings(codes)

    def normalise_for_matching(
        df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        return df.withColumns(
            {
                "scope": F.lit("world"),
                output_col: F.lower(F.trim(codes.folded(input_col))),
            }
        )

    is_mapped = F.array_contains(
        nested_literal(spellings["rank"].to_pylist(), "array<string>"),
        F.col("raw_text"),
    )
    unmapped = materialise(
        texts.groupBy("source", "raw_text")
        .agg(F.count("*").alias("lines"))
        .where(~is_mapped)
    )

    # Fetch enough matches that at least one belongs to a different country.
    top_k = 1 + max(Counter(spellings["code"].to_pylist()).values(), default=0)
    targets = normalise_for_matching(
        texts.sparkSession.createDataFrame(spellings), "match", "match"
    )
    is_accepted = f"ratio >= {MIN_MATCH_RATIO} AND ratio - nvl(runner_up_ratio, 0) >= {MIN_MATCH_MARGIN}"
    return (
        best_matches(
            normalise_for_matching(unmapped, "raw_text", "text"),
            targets,
            ["scope"],
            top=top_k,
        )
        .groupBy("source", "raw_text", "lines")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, code, rank, score))) AS found"
            )
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found[0].code AS suggested_code",
            "found[0].rank AS matched_text",
            "found[0].score AS ratio",
            "get(filter(found, other -> other.code != found[0].code), 0).score AS runner_up_ratio",
        )
        .withColumn("accepted", F.expr(f"({is_accepted}) IS TRUE"))
        .withColumn("nation", F.expr("if(accepted, suggested_code, raw_text)"))
    )


def _known_spellings(codes: CodeLists) -> pa.Table:
    """Build a lookup table of known tokens, country names, codes and name prefixes. `rank` holds the full text."""
    code_by_text = codes["nation_code"] | codes["nation_name"]
    rows = {
        (text, text, code)
        for raw_text, code in code_by_text.items()
        for text in (raw_text, code)
    }
    rows |= {
        (name[:TOKEN_LENGTH], name, code) for name, code in codes["nation_name"].items()
    }
    schema = pa.schema(dict.fromkeys(["match", "rank", "code"], pa.string()))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in sorted(rows)], schema
    )

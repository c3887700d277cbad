from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.samples import (
    PAGES_SCHEMA,
    frame,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import queries
from touchline.llm.bloom import BloomFilterCascade
from touchline.llm.plain_sql import URL_VERDICTS_SQL
from touchline.llm.url_filter import apply_url_rules

RULES_SCHEMA = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
EDGE_CASE_URLS = (
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://net/",
        "HTTP://A.EXAMPLE.NET/en/",
        "x:///en/",
    ),
    *(
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "http://example.net:80/en/",
        "http://example.net./",
    ),
    *(
        "http://example.org?u=http://example.net/",
        "http://example.com/de#/",
        "http://É.example.org/fr/\n/x?y",
    ),
)


def test_url_verdicts_match_reference_sql_without_joins_or_python_udfs(
    spark, data_root, tmp_path
):
    urls = [
        *pq.read_table(data_root / "sf0.01" / "pages.parquet")["url"].to_pylist(),
        *EDGE_CASE_URLS,
    ]
    pages = [
        *enumerate(urls),
        (0, urls[0]),
        (None, "http://" + "a." * 50_000 + "example.com/de/" + "x" * 100_000),
    ]
    data_dir = write_tables(tmp_path, pages=table(pages, PAGES_SCHEMA))
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_same_rows(verdicts_df, run_duckdb_query(URL_VERDICTS_SQL, data_dir))
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_multi_pass_rule_evaluation_matches_brute_force(spark):
    rng = random.Random(5)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(
            [
                *rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_depth)),
                "example",
            ]
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, max_depth))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "review", None))
        expected.append(
            {
                "page_id": page_id,
                "rule": rule,
                "verdict": verdict,
                "best": "mine",
                "key": "mine",
            }
        )
    pages_df = frame(
        spark,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
        PAGES_SCHEMA,
    )
    pages_df = with_conflicting_columns(pages_df, "host", "rule", "best", "key")
    verdicts_df = apply_url_rules(
        pages_df, frame(spark, rules, RULES_SCHEMA), default="review", rules_per_pass=70
    )
    assert_same_rows(verdicts_df.select(*expected[0]), expected)


def test_bloom_cascade_corrects_false_positives_of_earlier_levels(spark):
    keys_df = spark.range(6000, numPartitions=2).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = BloomFilterCascade.build(
        keys_df.where("id < 2000"), keys_df.where("id >= 2000"), 4000, min_hashes=3
    )
    assert len(cascade.levels) > 3
    assert keys_df.where(cascade.holds(F.col("key")) != (F.col("id") < 2000)).isEmpty()


def test_handles_edge_case_rules_and_empty_input(spark):
    pages_df = frame(
        spark, [(1, "http://a.example"), (2, "http://b.example/x")], PAGES_SCHEMA
    )
    rules_df = frame(
        spark,
        [("block", "A.example", None), ("block", None, "/"), (None, "b.example", "/")],
        RULES_SCHEMA,
    )
    assert dict(
        apply_url_rules(pages_df, rules_df).select("rule", "verdict").collect()
    ) == {"a.example": "block", None: "allow"}
    assert (
        apply_url_rules(pages_df, rules_df.limit(0)).select("rule", "verdict").collect()
        == [(None, "allow")] * 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(PySparkException, match="not a URL rule: deny example /"):
        apply_url_rules(
            pages_df, frame(spark, [("deny", "example", "/")], RULES_SCHEMA)
        )

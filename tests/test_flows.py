"""Tests for jobs that consume the output of upstream jobs."""

from __future__ import annotations

import csv
import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.by_hand import Data, only
from tests.by_hand import crawl as crawl_by_hand
from tests.by_hand.players import (
    cosine_similarity_matrix,
    predict_market_values,
    rank_neighbours,
    iter_season_vectors,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.stopping import list_visible_files
from touchline.plans.exports import Export
from touchline.queries import crawl, market
from touchline.queries.sql import build_statement
from touchline.sources.tables import Inputs, Tables


def copy_with_replaced_table(
    data: Data, target_dir: Path, table_name: str, replacement: pa.Table
) -> str:
    """Copy the dataset, replace one table and return the path of the copy."""
    shutil.copytree(data.folder, target_dir)
    pq.write_table(replacement, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def reference_recommendations(data: Data, k: int):
    for entries, vectors in iter_season_vectors(data):
        similarities = cosine_similarity_matrix(vectors)
        predicted = predict_market_values(data, entries).tolist()
        for subject_idx, subject in enumerate(entries):
            if subject["squad"] is None or subject["min_90"] <= 15:
                continue
            candidates = []
            for neighbour_idx in rank_neighbours(similarities, subject_idx)[:k]:
                if (value := entries[neighbour_idx]["market_value"]) is not None:
                    valuation = (
                        1.0
                        if predicted[neighbour_idx] >= value
                        else predicted[neighbour_idx] / value - 1
                    )
                    similarity = float(similarities[subject_idx, neighbour_idx])
                    scores = {
                        "similarity": similarity,
                        "predicted_value": predicted[neighbour_idx],
                        "valuation": valuation,
                    }
                    candidate = only(
                        entries[neighbour_idx],
                        "season entry_id player squad market_value",
                    )
                    candidates.append(
                        candidate
                        | scores
                        | {"success": 0.99 * similarity + 0.01 * valuation}
                    )
            candidates.sort(
                key=lambda candidate: (
                    -round(candidate["success"], 9),
                    candidate["entry_id"],
                )
            )
            subject_fields = {
                f"subject_{name}": subject[name] for name in ("player", "squad")
            }
            for rank, candidate in enumerate(candidates, 1):
                yield candidate | subject_fields | {
                    "subject_id": subject["entry_id"],
                    "place": rank,
                }


def test_repeated_export_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        'say "x"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        " padded ",
        "NA",
        "#1",
        "text",
    ]
    df = spark.createDataFrame(
        [("20/21 +%", text, 0.1 + 0.2) for text in texts], ["season", "text", "number"]
    )
    for _ in range(2):
        column_stats = (
            Export(df, "odd", "season", ("text", "number"))
            .write(tmp_path)
            .where("column_no = 1")
            .collect()
        )
    assert column_stats == [
        ("odd_20/21 +%.csv", 1, "text", len(texts), 0, sum(map(len, texts)), None)
    ]
    files = [
        (tmp_path / path).open(newline="") for path in list_visible_files(tmp_path)
    ]
    records = [
        (record["text"], float(record["number"]))
        for file in files
        for record in csv.DictReader(file)
    ]
    assert sorted(records) == [(text, 0.1 + 0.2) for text in sorted(texts)]


def test_crawled_squad_lists_can_replace_market_table(spark, rough, tmp_path):
    crawl.market_rows_job(spark, rough.folder, tmp_path)
    rows = [
        row | {"market_id": row["page_id"] * 10**6 + row["row_no"]}
        for row in crawl_by_hand.market_rows_job(rough)
    ]
    schema = pq.read_schema(f"{rough.folder}/market_rows.parquet")
    data_dir = copy_with_replaced_table(
        rough, tmp_path / "data", "market_rows", pa.Table.from_pylist(rows, schema)
    )
    actual_df = market.market_last_club(
        spark, Inputs(rough.folder, market_rows=tmp_path / "market_rows")
    )
    assert_same_rows(
        actual_df, run_duckdb_query(build_statement("market_last_club"), data_dir)
    )


def test_oversized_page_ids_load_but_fail_tie_breaking(spark, rough, tmp_path):
    pages_df = Tables(spark, rough.folder)["club_pages"].selectExpr(
        "* EXCEPT (page_id)", f"page_id + {2**62} AS page_id"
    )
    pages_df.write.parquet(f"{tmp_path}/pages")
    assert crawl.market_rows_job(
        spark, Inputs(rough.folder, club_pages=tmp_path / "pages"), tmp_path
    ).count()
    with pytest.raises(Exception, match="have no id"):
        market.market_last_club(
            spark, Inputs(rough.folder, market_rows=tmp_path / "market_rows")
        ).collect()

from __future__ import annotations

from tests.comparing import collect_rows, run_duckdb_query
from touchline import __main__ as command_line
from touchline.queries.sql import build_statement
from touchline.sources.stored_table import StoredTable


def test_recommender_applies_weights_and_reports_unanswered_requests(
    spark, rough, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    weight_args = ["--similarity-weight", "0.5", "--valuation-weight", "0.25"]
    output_args = ["--output-dir", str(tmp_path), "--save", str(tmp_path / "result")]
    command_line.main(
        ["recommend_players_job", rough.folder, *weight_args, *output_args]
    )
    recommendations = collect_rows(spark.read.parquet(str(tmp_path / "result")))
    assert recommendations and all(
        row["success"] == 0.5 * row["similarity"] + 0.25 * row["valuation"]
        for row in recommendations
    )
    unanswered = dict(
        StoredTable(spark, tmp_path / "unanswered_requests").read().collect()
    )
    for request in run_duckdb_query(build_statement("request_lookup"), rough.folder):
        is_empty_request = request["outcome"] == "ok" and request["k"] == 0
        assert unanswered.get(request["request_id"], "ok") == (
            "nothing_asked" if is_empty_request else request["outcome"]
        )

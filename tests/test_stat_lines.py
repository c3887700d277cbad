"""Tests that stat lines round-trip through their compact encoding."""

from __future__ import annotations
from touchline.plans.stat_lines import with_joined_cells, with_split_cells


def test_cells_are_concatenated_only_when_lossless(spark):
    # The edge-case cells are synthetic.
    regular_cases = [["1", "2.5"], [""], ["", "é", "", ""]]
    edge_cases = [None, [], [None], ["1", None], ["a\tb"], ["\t", None]]
    stats_df = spark.createDataFrame(
        list(enumerate(regular_cases + edge_cases)), "n int, cells array<string>"
    )
    encoded_df = with_joined_cells(stats_df)
    assert [
        row.n
        for row in encoded_df.where("cell_text IS NOT NULL AND cells IS NULL").collect()
    ] == [0, 1, 2]
    assert with_split_cells(encoded_df).collect() == stats_df.collect()

"""Tests for predicate pushdown and the shared checkpoint directory used for intermediate results."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from touchline.queries import statistics
from touchline.session import get_checkpoint_dir
from touchline.sources.deliveries import split_by_year
from touchline.sources.tables import Tables


@pytest.fixture
def scan_of(capsys):
    def get_scan_details(df) -> dict[str, str]:
        df.explain("formatted")
        return dict(
            re.findall(
                r"^(PushedFilters|ReadSchema): (.*)$",
                capsys.readouterr().out,
                re.MULTILINE,
            )
        )

    return get_scan_details


def test_goalkeeper_rollup_pushes_down_kind_filter(spark, rough, scan_of):
    scan = scan_of(statistics.goalkeeper_season_rollup(spark, rough.folder))
    assert "EqualTo(kind,Goalkeeping)" in scan["PushedFilters"]


def test_split_by_year_pushes_down_time_range_filter(spark, rough, scan_of):
    _, batch_df = split_by_year(
        Tables(spark, rough.folder)["market_rows"], "scraped_at"
    )[0]
    assert "LessThan(scraped_at" in scan_of(batch_df)["PushedFilters"]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"

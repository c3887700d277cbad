"""Tests for CSV ingestion. All input files, including their errors, are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from touchline.queries.files import load_transfer_files
from touchline.sources.lookups import StatLayout

LAYOUT = StatLayout({"Goal_keeping": ["save_pct", "pk_pct"], "Absent": ["gls"]})
HEADER = "Rk,Player,Nation,Pos,Squad,Comp,Age,Born,Save%,Save%\n"


def test_transfer_year_is_parsed_from_file_name(spark, tmp_path):
    header = "SquadIn,PlayerIn,NationIn,PosIn,Value,SquadOut,Fee\r\n"
    (tmp_path / "transfers_2018.csv").write_text(
        header + '"Tor, FC",A,BAL,DF,5,X,NA\r\n"Tor, FC",B,BAL,DF,7,Y,2\r\n'
    )
    (tmp_path / "market_transfers_2019.csv").write_text(
        header + "NA,C,BAL,GK,,NA,NA\r\n"
    )
    totals_df = load_transfer_files(spark, tmp_path, tmp_path / "out")
    assert sorted(totals_df.collect()) == [
        (2018, "Tor, FC", 2, 1, 2, 12, 2),
        (2019, None, 1, 0, None, None, 0),
    ]

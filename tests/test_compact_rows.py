"""Check that metrics are shuffled unscaled and compressed without changing the results."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import shuffles
from touchline.operators.vector_search import SearchSizes, TopK
from touchline.plans import explanations, features, lookalikes, price_models, similarity
from touchline.plans.valuation import LinearPriceModel
from touchline.sources.lookups import StatLayout

ENTRIES, METRICS = 1200, 120
UNIT_VECTOR_BYTES = 8 * METRICS * ENTRIES
SWEEP_SIZES = SearchSizes(candidate_block=10, broadcast_queries=0, sweep_from=1)
INDEXED_SIZES = SearchSizes(
    broadcast_queries=0, cell_rows=300, index_from=400, index_levels=1
)
MODEL = LinearPriceModel({"intercept": 6.0})


@pytest.fixture(scope="module")
def entries(spark):
    """Build two seasons of synthetic regular starters whose metrics are counts or null."""
    base_exprs = [
        *(
            "id AS entry_id",
            "if(id % 2 = 0, '2018_2019', '2019_2020') AS season",
            "'P' || id AS player",
        ),
        *(
            "get(array('DF', 'MF'), int(id % 3)) AS pos",
            "'Club ' || id % 7 AS squad",
            "'North' AS comp",
        ),
        *(
            "'ABL' AS nation",
            "25 AS age",
            "1994 AS born",
            "id + 1 AS market_value",
            "20D AS min_90",
        ),
    ]
    metric_exprs = [
        f"double(nullif(pmod(hash(id, {n}), 16), 15)) AS m{n}" for n in range(METRICS)
    ]
    return (
        shuffles.session_without_auto_broadcast(spark)
        .range(ENTRIES, numPartitions=2)
        .selectExpr(*base_exprs, *metric_exprs)
    )


def test_lookalike_search_shuffle_is_smaller_than_unit_vectors(entries, monkeypatch):
    captured_dfs = shuffles.capture_input_frames(
        monkeypatch, lookalikes, "materialise_as_table"
    )
    monkeypatch.setattr(similarity, "TopK", partial(TopK, sizes=SWEEP_SIZES))
    assert lookalikes.find_lookalike_groups(entries).count() == ENTRIES
    assert shuffles.shuffled_bytes(captured_dfs[0]) < 0.7 * UNIT_VECTOR_BYTES


def test_training_examples_match_baseline_partitioning_with_smaller_shuffle(
    entries, monkeypatch
):
    captured_dfs = shuffles.capture_input_frames(
        monkeypatch, price_models, "materialise"
    )
    monkeypatch.setattr(price_models, "EXAMPLES_PER_TASK", ENTRIES // 3)
    metrics = [f"m{n}" for n in range(METRICS)]
    examples_df = price_models.build_training_examples(entries, metrics)
    baseline_df = (
        price_models.with_model_inputs(entries, metrics)
        .select("entry_id", "features")
        .repartition(3, "entry_id")
    )
    columns = "entry_id", "features", F.monotonically_increasing_id()
    assert (
        examples_df.select(*columns).collect()
        == baseline_df.sortWithinPartitions("entry_id").select(*columns).collect()
    )
    assert shuffles.shuffled_bytes(captured_dfs[0]) < 0.7 * shuffles.shuffled_bytes(
        baseline_df
    )


def make_requests(entries):
    request_exprs = (
        "entry_id AS request_id",
        "season",
        "squad",
        "player",
        "3 AS top_k",
        "timestamp(0) AS requested_at",
    )
    return entries.where("entry_id < 10").selectExpr(*request_exprs)


def test_explanations_shuffle_subject_inputs_only_for_referenced_subjects(entries):
    recommendations_df = entries.where("entry_id > 1").selectExpr(
        "entry_id % 2 AS subject_id", "entry_id"
    )
    explanations_df = explanations.explain(
        recommendations_df, entries, features.FeatureSpace(entries), StatLayout({})
    )
    assert (
        shuffles.count_shuffled_rows_with_column(explanations_df, "subject_inputs") == 2
    )

"""Explain recommendations by each metric group's contribution to the similarity and its largest metric difference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.entries import metric_names
from touchline.functions.scores import RANKING_SCALE
from touchline.operators.batches import (
    Columns,
    select_columns,
    finite_or_zero,
    build_output_schema,
    to_matrix,
    normalise_rows,
)
from touchline.operators.joins import broadcast_if_small, lookup_join, never_broadcast
from touchline.plans.features import FeatureSpace, scale_inputs
from touchline.session import materialise, materialise_as_table
from touchline.sources.lookups import StatLayout

# A metric that appears in several kinds of file is assigned to the first one in this order.
KIND_ORDER = (
    *(
        "StandardStats",
        "Goalkeeping",
        "Shooting",
        "Passing",
        "Pass_Types",
        "Goal_and_Shot_Creation",
    ),
    *("Defensive_Actions", "Possession", "Miscellaneous_Stats"),
)
POSITION_GROUP, OTHER_GROUP = "Position", "Other"
PAIR_KEY = ["subject_id", "entry_id"]
CONTRIBUTION_SCHEMA = "metric_group string, contribution double, gap_metric string, subject_value double, entry_value double"


def group_metric_indexes(
    metrics: list[str], layout: StatLayout
) -> dict[str, list[int]]:
    """Group the indexes of `metrics` by kind of statistics. Unmatched metrics go into `OTHER_GROUP`."""
    kinds = [
        *(kind for kind in KIND_ORDER if kind in layout.kinds),
        *sorted(set(layout.kinds) - set(KIND_ORDER)),
    ]
    groups: dict[str, list[int]] = {}
    for index, metric in enumerate(metrics):
        kind = next(
            (kind for kind in kinds if metric in layout.metrics_of[kind]), OTHER_GROUP
        )
        groups.setdefault(kind, []).append(index)
    return groups


def explain(
    recommendations: DataFrame,
    entries: DataFrame,
    space: FeatureSpace,
    layout: StatLayout,
) -> DataFrame:
    """Expand each (`subject_id`, `entry_id`) recommendation into one row per metric group and one for the position.

    The group contributions sum to the pair's similarity. `gap_metric` is the metric whose scaled values differ most,
    reported with both unscaled values; all three are null if there is no difference. `space` must be built from the
    entries' metrics. Each distinct pair is computed once, even if it appears in several requests.
    """
    metrics = metric_names(entries)
    groups = group_metric_indexes(metrics, layout)
    recommendations = materialise_as_table(recommendations)
    pairs = recommendations.select(PAIR_KEY).distinct()
    entry_ids = broadcast_if_small(
        pairs.select(F.explode(F.array(*PAIR_KEY)).alias("entry_id")).distinct()
    )
    rows = materialise(
        space.rows.join(entry_ids, "entry_id", "semi").select(
            "entry_id", "season", "pos", "inputs"
        )
    )
    subjects = rows.selectExpr(
        "entry_id AS subject_id", "pos AS subject_pos", "inputs AS subject_inputs"
    )
    subjects = subjects.join(
        broadcast_if_small(recommendations.select("subject_id").distinct()),
        "subject_id",
        "semi",
    )
    pairs = lookup_join(pairs, never_broadcast(rows), ["entry_id"], "inner")
    pairs = lookup_join(pairs, never_broadcast(subjects), ["subject_id"], "inner")

    def compute_contributions(
        batch: pa.RecordBatch, ranges: pa.RecordBatch
    ) -> Iterator[Columns]:
        sides = (
            batch.select(["subject_pos", "subject_inputs"]).rename_columns(
                ["pos", "inputs"]
            ),
            batch,
        )
        subject_vecs, entry_vecs = (scale_inputs(side, ranges) for side in sides)
        raw_values = [finite_or_zero(to_matrix(side["inputs"])) for side in sides]
        contributions = normalise_rows(subject_vecs) * normalise_rows(entry_vecs)
        diffs = np.rint(np.abs(subject_vecs - entry_vecs) * RANKING_SCALE)
        row_indexes = np.arange(batch.num_rows)
        for name, indexes in (
            *groups.items(),
            (POSITION_GROUP, list(range(len(metrics), subject_vecs.shape[1]))),
        ):
            max_diff_indexes = np.minimum(
                np.array(indexes)[diffs[:, indexes].argmax(axis=1)], len(metrics) - 1
            )
            null_mask = (diffs[row_indexes, max_diff_indexes] == 0) | (
                name == POSITION_GROUP
            )
            yield select_columns(batch, PAIR_KEY) | {
                "metric_group": pa.repeat(name, batch.num_rows),
                "contribution": contributions[:, indexes].sum(axis=1),
                "gap_metric": pa.array(metrics).take(
                    pa.array(max_diff_indexes, mask=null_mask)
                ),
                "subject_value": pa.array(
                    raw_values[0][row_indexes, max_diff_indexes], mask=null_mask
                ),
                "entry_value": pa.array(
                    raw_values[1][row_indexes, max_diff_indexes], mask=null_mask
                ),
            }

    explanations = space.ranges.apply(
        pairs,
        compute_contributions,
        build_output_schema(pairs, PAIR_KEY, CONTRIBUTION_SCHEMA),
    )
    return lookup_join(
        recommendations, never_broadcast(explanations), PAIR_KEY, "inner"
    )

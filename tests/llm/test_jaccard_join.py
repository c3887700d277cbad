from __future__ import annotations

import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.graphs import degrees_and_components
from tests.llm.samples import (
    apply_random_edits,
    frame,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
    write_tables,
)
from touchline.llm import jaccard_join, queries
from touchline.llm.count_tree import CountTree
from touchline.llm.jaccard_join import drop_near_duplicates, jaccard_components
from touchline.llm.shingles import find_isolated_texts, assign_prefix_blocks
from touchline.llm.texts import text_digest


def reference_jaccard_components(
    docs: list[tuple], shingle_size: int = 5, percent: int = 75
) -> list[dict]:
    tokenized_docs = [tuple((text or "").encode().lower().split()) for _, text in docs]
    shingle_sets = [
        {
            words[start : start + shingle_size]
            for start in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in tokenized_docs
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    adjacency = (overlaps > 0) & (
        100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    )
    node_stats = degrees_and_components([doc_id for doc_id, _ in docs], adjacency)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "n_links": degree,
        }
        for (doc_id, _), shingles, (degree, component_id) in zip(
            docs, shingle_sets, node_stats
        )
    ]


def drop_link_counts(rows: list[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != "n_links"}
        for row in rows
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return a large near-threshold cluster, a chain, boilerplate, duplicates, short texts and a pair at exactly 75% similarity."""
    rng = random.Random(6)
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 60)
    numbers = list(map(str, range(44)))
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(150)
    ] + [prose(rng, 100)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 70))}" for _ in range(60)]
    texts += [prose(rng, 30)] * 40 + [
        prose(rng, rng.randint(1, 200)) for _ in range(60)
    ]
    texts += ["a b", "A\tB", "a b c", "É", "é", "la la la la la", "la la la la"]
    texts += [
        " ".join(numbers),
        " ".join(numbers[:34]),
        " ".join(numbers[11:]),
        apply_random_edits(rng, make_edge_case_documents()[5][1], 9),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def test_report_matches_all_pairs_comparison(spark, tmp_path, corpus):
    data_dir = write_tables(tmp_path, documents=table(corpus))
    expected = reference_jaccard_components(corpus)
    report_df = queries.near_copy_groups(spark, data_dir, count_links=True)
    assert report_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(report_df, expected)
    assert_same_rows(
        queries.near_copy_groups(spark, data_dir), drop_link_counts(expected)
    )


def test_finds_all_links_when_blocks_span_multiple_tiles(spark, corpus):
    docs_df = with_conflicting_columns(
        frame(spark, corpus), "digest", "node", "n_shingles"
    )
    components_df = jaccard_components(
        docs_df, width=3, percent=55, tile_shingles=12_000
    )
    assert_same_rows(components_df, reference_jaccard_components(corpus, 3, 55))


def test_skips_already_connected_tile_pairs_without_splitting_components(
    spark, corpus, monkeypatch
):
    pair_and_tile_counts = []
    original_meet_in_pairs = jaccard_join.meet_in_pairs

    def spy_meet_in_pairs(contents, tiles, pairs, search):
        pair_and_tile_counts.append(
            (pairs.count(), tiles.agg({"tile": "max"}).first()[0] + 1)
        )
        return original_meet_in_pairs(contents, tiles, pairs, search)

    monkeypatch.setattr(jaccard_join, "meet_in_pairs", spy_meet_in_pairs)
    base_text = prose(random.Random(17), 60)
    docs = corpus + [
        (10_000 + number, f"{base_text} {number}") for number in range(600)
    ]
    components_df = jaccard_components(
        frame(spark, docs), count_links=False, tile_shingles=6000
    )
    assert_same_rows(
        components_df, drop_link_counts(reference_jaccard_components(docs))
    )
    assert all(
        num_tiles > 40 and num_pairs < 5 * num_tiles
        for num_pairs, num_tiles in pair_and_tile_counts
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = random.Random(7)
    text = prose(rng, 90)
    other_text = prose(rng, 90)
    null_id_text = prose(rng, 9)
    expected_rows = [
        (1, text),
        (2, other_text),
        (5, None),
        (6, None),
        (7, ""),
        (None, null_id_text),
        (None, "x"),
        (1, "y"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text + " more"),
        (3, other_text),
        (None, other_text),
        (None, null_id_text),
        (None, "x"),
        (8, "Y"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            frame(spark, duplicate_rows + expected_rows), "row", "fate", "digest"
        )
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(frame(spark, expected_rows), "row", "fate", "digest"),
    )


def test_boilerplate_does_not_mask_isolated_texts_or_merge_blocks(spark):
    rng = random.Random(8)
    boilerplate = prose(rng, 40)
    docs_df = frame(
        spark, enumerate([f"{boilerplate} {prose(rng, 200)}" for _ in range(50)] * 2)
    )
    assert (
        find_isolated_texts(
            docs_df.withColumn("digest", text_digest()), 0, 5, 75
        ).count()
        == 50
    )

    rows = [
        (node, [*range(-60, 0), *range(node // 2 * 40, node // 2 * 40 + 40)], 100)
        for node in range(20)
    ]
    blocks_df = assign_prefix_blocks(
        spark.createDataFrame(rows, "node long, shingles array<long>, n_shingles long"),
        75,
    )
    assert dict(blocks_df.collect()) == {node: node // 2 * 2 for node in range(20)}


def test_shingle_shared_within_a_partition_still_matches_across_partitions(spark):
    text = prose(random.Random(8), 200)
    docs_df = (
        frame(spark, [(1, text), (2, text + " a")])
        .coalesce(1)
        .union(frame(spark, [(3, text + " b")]))
    )
    assert find_isolated_texts(
        docs_df.withColumn("digest", text_digest()), 0, 5, 75
    ).isEmpty()


def test_count_tree_returns_exactly_the_pairs_whose_overlap_bound_meets_threshold():
    rng = np.random.default_rng(9)
    points = rng.poisson(rng.uniform(0.5, 4, (700, 1)), (700, 16)).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    tree = CountTree(points, sizes, height=4)
    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2, dtype=np.int64)
    expected = np.argwhere(
        np.triu(
            100 * overlap_bounds >= 75 * (sizes[:, None] + sizes - overlap_bounds), 1
        )
    ).tolist()
    assert 0 < len(expected) < 2000
    assert sorted(np.sort(np.hstack(list(tree.join(tree, 75))).T).tolist()) == expected

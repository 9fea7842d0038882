import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from stallsight.llm import near_dedup, queries
from stallsight.llm.components import connected_components
from stallsight.llm.hyperminhash import ShingleSets, compute_band_keys, estimate_jaccard
from stallsight.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stallsight.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from stallsight.workspace import create_local_df
from tests.llm.samples import (
    make_edge_case_documents,
    make_documents,
    replace_random_words,
    generate_text,
    run_sql,
    words_of,
)
from tests.support import assert_same_rows, tuples

SIMILARITY_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts: list[str]) -> dict:
    shingles = [set(zip(words, words[1:], words[2:])) for words in map(words_of, texts)]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    return find_connected_components(range(len(texts)), edges)


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.near_dedup(spark, small_dir),
        run_sql(small_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


@pytest.mark.parametrize("size", [20, 2000])
def test_jaccard_estimates_and_band_collision_rates_match_theory(size):
    word_lists = [
        [f"w{pair}x{position}" for position in range(size)] for pair in range(200)
    ]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[size // 10 :], words[: -size // 10])
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    registers = shingle_sets.registers()
    estimates = [
        estimate_jaccard(left, right[None], 1, np.ones(1))[0]
        for left, right in registers.reshape(200, 2, -1)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)
    band_keys = compute_band_keys(registers, 5)
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(0.8**5, abs=0.02)
    assert not (band_keys[2:] == band_keys[:-2]).any()


def test_matching_is_exact_at_similarity_threshold(spark):
    words = generate_text(1, 102).split()
    other_words = generate_text(2, 102).split()
    texts = [
        *map(" ".join, (words, words[:87], other_words, other_words[:86])),
        "Two WORDS",
        "two\n words",
        "É",
        "é",
        "",
        "",
    ]
    groups = tuples(
        find_near_duplicate_groups(make_documents(spark, texts), SIMILARITY_CONFIG)
    )
    assert [row[1] for row in groups] == [100, 85, 100, 84, 1, 1, 1, 1, 0, 0]
    assert [row[2] for row in groups] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


def test_skewed_group_is_split_into_small_tiles_without_losing_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 40_000)
    original_verified_links = near_dedup._verified_links
    tile_sizes = []

    def verified_links_spy(tiled_df, *args):
        tile_counts_df = (
            tiled_df.select(explode("tiles").alias("tile")).groupBy("tile").count()
        )
        tile_sizes.append(tile_counts_df.agg(F.max("count")).first()[0])
        return original_verified_links(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", verified_links_spy)
    base_text = generate_text(1, 150)
    texts = [replace_random_words(base_text, i, 1 + i % 6) for i in range(120)]
    texts += [
        replace_random_words(text, 1000 + i, 3) for i, text in enumerate(texts[:30])
    ] + [texts[5]] * 60
    random.Random(1).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), SIMILARITY_CONFIG
    )
    assert dict(tuples(groups_df, "doc_id", "component_id")) == brute_force_clusters(
        texts
    )
    assert len(tile_sizes) == 2 and max(tile_sizes) < 40


def test_documents_sharing_only_boilerplate_skip_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 30_000)
    original_across_bulk = near_dedup._across_bulk
    compared_ids = set()

    def across_bulk_spy(members_df):
        compared_ids.update(doc_id for doc_id, in tuples(members_df, "doc_id"))
        return original_across_bulk(members_df)

    monkeypatch.setattr(near_dedup, "_across_bulk", across_bulk_spy)
    boilerplate = generate_text(1, 172)
    texts = [f"{boilerplate} {generate_text(100 + i, 40)}" for i in range(150)]
    texts += [f"{text} more" for text in texts[:20]]
    # The first two have a Jaccard similarity of 170/200, exactly the threshold; the third misses it by one shingle.
    texts += [
        f"{boilerplate} {generate_text(seed, length)}"
        for seed, length in ((2, 15), (3, 15), (4, 16))
    ]
    groups = dict(
        tuples(
            find_near_duplicate_groups(make_documents(spark, texts), SIMILARITY_CONFIG),
            "doc_id",
            "component_id",
        )
    )
    assert groups == brute_force_clusters(texts) and [
        groups[n] for n in (170, 171, 172)
    ] == [170, 170, 172]
    assert compared_ids <= {
        *range(20),
        *range(150, 172),
    }, "a document without any link was compared"


@pytest.mark.parametrize("block_weight", [near_dedup.BLOCK_WEIGHT, 100_000])
def test_templated_pages_are_replicated_to_few_tiles(spark, monkeypatch, block_weight):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", block_weight)
    original_verified_links = near_dedup._verified_links
    replica_counts = []

    def verified_links_spy(tiled_df, *args):
        replica_counts.append(tiled_df.select(explode("tiles")).count())
        return original_verified_links(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", verified_links_spy)
    texts = [
        f"{generate_text(1, 200)} {generate_text(100 + i, 40)}" for i in range(400)
    ]
    texts += [f"{text} more" for text in texts[:20]]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), SIMILARITY_CONFIG
    )
    assert dict(tuples(groups_df, "doc_id", "component_id")) == brute_force_clusters(
        texts
    ) and sum(replica_counts) <= 3 * len(texts)


def test_connected_components_on_long_chains_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((node, node + 1) for node in range(50, 70)),
        *((n, 99) for n in range(80, 100)),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "one bigint, other bigint")
    ).frame
    assert dict(tuples(components_df)) == {
        n: root
        for n, root in find_connected_components(range(100), edges).items()
        if n != root
    }


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(
        df.union(df.filter("doc_id = 6").withColumn("doc_id", lit(8)))
    )
    assert deduplicated_df.columns == df.columns and tuples(
        deduplicated_df, "doc_id", "tile"
    ) == [(n, "mine") for n in range(8)]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, row_number, xxhash64

from stallsight.llm import queries
from stallsight.llm.expressions import draw
from stallsight.llm.ranks import rank_by_fraction
from stallsight.llm.sharding import assign_shards, write_shards
from stallsight.sources.sinks import current_version_path
from stallsight.workspace import create_local_df
from tests.llm.samples import make_edge_case_documents, get_executed_plan, write_corpus
from tests.support import records, tuples

MIXTURE = {"hot": 2003, "warm": 700, "rare": 21, None: 150}


@pytest.fixture(scope="module")
def mixed(spark):
    return create_local_df(
        spark, enumerate(Counter(MIXTURE).elements()), "doc_id bigint, source string"
    )


def test_rank_by_fraction_matches_window_row_number(spark):
    df = spark.range(3000).select(
        "id", (col("id") % 7 < 5).alias("big"), floor(draw(1, "id"), 2).alias("part")
    )
    ranked_df = rank_by_fraction(df, ["big"], col("part"), ["id"], 3000)
    expected_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("big").orderBy("part", "id")) - 1
    )
    assert tuples(ranked_df, "id", "rank") == tuples(expected_df, "id", "rank")


def test_shards_are_balanced_and_preserve_source_mixture(mixed):
    assignments = records(assign_shards(mixed, 7))
    for shard in range(7):
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert len(shard_rows) in (410, 411) and sorted(
            row["slot"] for row in shard_rows
        ) == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - count / 7) < 2
            for source, count in MIXTURE.items()
        )


def test_shard_assignments_match_reference_interleaving(mixed):
    shuffled_rows = tuples(
        mixed.select(draw(5, "doc_id"), "doc_id", draw(5, xxhash64("source")), "source")
    )
    ranks, sort_keys = Counter(), []
    for _, doc_id, phase, source in shuffled_rows:
        sort_keys.append(((ranks[source] + phase) / MIXTURE[source], doc_id))
        ranks[source] += 1
    slots, expected = Counter(), []
    for position, (_, doc_id) in enumerate(sorted(sort_keys)):
        shard = position * 7 // len(sort_keys)
        expected.append((doc_id, shard, slots[shard]))
        slots[shard] += 1
    assert tuples(assign_shards(mixed, 7, seed=5), "doc_id", "shard", "slot") == sorted(
        expected
    )


def test_order_depends_on_seed_but_not_partitioning(mixed):
    baseline = tuples(assign_shards(mixed, 7))
    assert baseline == tuples(assign_shards(mixed.repartition(3), 7))
    assert baseline != tuples(assign_shards(mixed, 7, seed=1))


def test_written_shards_are_sorted_by_slot(spark, mixed, out):
    write_shards(assign_shards(mixed, 2), out)
    part_files = sorted(
        Path(current_version_path(spark, out), "shard=1").glob("part-*")
    )
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(1437))


def test_query_computes_size_and_checksum_without_python_udfs(spark, tmp_path):
    sharded_df = queries.sharding(
        spark, write_corpus(tmp_path, documents=[(1, None), (2, ""), (3, "né")])
    )
    assert tuples(
        sharded_df, "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    ) == [
        (1, 1, 0, "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
        (3, 4, zlib.crc32("né".encode()), "rows", 0, None),
    ]
    assert "Python" not in get_executed_plan(sharded_df)


def test_handles_edge_case_and_empty_inputs(spark, mixed):
    sharded_df = assign_shards(make_edge_case_documents(spark), 4)
    assert tuples(sharded_df, "shard", "slot", "rank") == [
        (shard, slot, "mine") for shard in range(4) for slot in (0, 1)
    ]
    assert assign_shards(mixed.limit(0), 4).collect() == []

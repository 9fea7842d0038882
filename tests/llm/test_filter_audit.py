import random
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stallsight.llm import queries
from stallsight.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    audit_standard_filters,
    evaluate_standard_filters,
    count_survivors_by_subset,
)
from stallsight.llm.queries_sql import FILTER_STEPS_SQL
from stallsight.workspace import create_local_df
from tests.llm.samples import make_edge_case_documents, run_sql
from tests.support import assert_same_rows, index_by_key, records, tuples

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def get_failed_filter_codes(df) -> dict:
    rows = index_by_key(evaluate_standard_filters(df), "doc_id")
    return {
        doc_id: "".join(code for code, name in STANDARD_FILTERS.items() if row[name])
        for doc_id, row in rows.items()
    }


@given(st.dictionaries(st.integers(0, 31), st.integers(0, 10**12), min_size=1))
def test_counts_passing_rows_for_every_filter_subset(mask_counts):
    pass_counts = count_survivors_by_subset(
        np.array(list(mask_counts)), np.array(list(mask_counts.values()))[:, None], 5
    )
    assert pass_counts[:, 0].tolist() == [
        sum(n for mask, n in mask_counts.items() if not mask & subset)
        for subset in range(32)
    ]


def test_audit_matches_sequential_filtering_for_every_order(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["x", "x", "y", None]), *rng.choices([True, False, None], k=4))
        for _ in range(200)
    ]
    df = create_local_df(
        spark, rows, "mask string, p boolean, q boolean, r boolean, tallies boolean"
    )
    audit_df = audit_filters(
        df, {name: col(name) for name in "pqr"}, col("mask"), {"lost": col("tallies")}
    )

    expected = []
    for group in "x", "y", "":
        group_rows = [
            dict(zip("pqr*", flags)) for name, *flags in rows if (name or "") == group
        ]
        for order in permutations("pqr"):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                failures = [row for row in group_rows if row[name]]
                exclusive_failures = [
                    row
                    for row in failures
                    if not any(row[other] for other in order if other != name)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failures) - len(removed),
                    len(exclusive_failures),
                    sum(bool(r["*"]) for r in removed),
                )
                expected.append((group, "".join(order), step, *counts, name))
    assert tuples(audit_df.drop("shapley")) == sorted(expected)
    for row in records(audit_df):
        assert row["shapley"] == sum(
            entry[4]
            for entry in expected
            if (entry[0], entry[-1]) == (row["part"], row["filter"])
        )


def test_each_filter_fails_only_past_its_threshold(spark):
    hundred_words = " ".join(f"w{i}" for i in range(100))
    texts = [
        f"{hundred_words}\n{hundred_words}",
        f"{hundred_words} {hundred_words} w1",
        f"{hundred_words} {hundred_words}"[3:],
        "A" + "é" * 49,
    ]
    texts += ["A" + "é" * 48, "É" * 9, "a|b", "a|b", None, "", " "]
    df = create_local_df(
        spark,
        [(*row, None) for row in enumerate(texts)],
        "doc_id bigint, text string, source string",
    )
    assert get_failed_filter_codes(df) == dict(
        enumerate(["", "B", "A", "A", "AC", "A", "AD", "ADE", "A", "AE", "A"])
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.filter_audit(spark, small_dir), run_sql(small_dir, FILTER_STEPS_SQL)
    )


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents(spark).withColumns(
        {name: lit("mine") for name in ("part", "digest", "is_copy")}
    )
    assert get_failed_filter_codes(df) == {
        0: "A",
        1: "AE",
        2: "A",
        3: "A",
        4: "A",
        5: "AC",
        6: "B",
        7: "A",
    }
    empty_labels_df = create_local_df(spark, [], LABELS_SCHEMA)
    audit_df = audit_standard_filters(df, empty_labels_df).filter(
        "filter_order = 'ABCDE' and step = 1"
    )
    assert tuples(audit_df, "part", "kept", "removed", "good_lost") == [
        ("", 0, 3, 0),
        ("a", 1, 3, 0),
        ("b", 0, 1, 0),
    ]
    assert audit_standard_filters(df.limit(0), empty_labels_df).collect() == []
    with pytest.raises(ValueError, match="one character"):
        audit_filters(df, {"short": lit(True)}, col("source"))

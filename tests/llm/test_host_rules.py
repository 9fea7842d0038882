import random
import re
from collections import Counter

import numpy as np
import pytest

from stallsight.llm import queries
from stallsight.llm.host_rules import fit_beta_prior, extract_domain, evaluate_documents
from stallsight.workspace import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    words_of,
    write_corpus,
)
from tests.support import load, records, tuples


def brute_force(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_quality_metrics_match_brute_force(spark, tiny_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "é#", " ", " ", "\n", "\r"], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    texts += EDGE_CASE_TEXTS + load(tiny_dir, "documents")["text"].to_pylist()
    actual = tuples(
        queries.quality_rules(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert [row[1:7] for row in actual] == list(map(brute_force, texts))


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    host_stats = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(4, 16, 5000)).tolist()
    )
    assert fit_beta_prior(
        create_local_df(spark, host_stats, "documents int, failures int")
    ) == pytest.approx((0.2, 20), rel=0.15)


def test_rejects_host_only_with_sufficient_evidence(spark):
    # Synthetic hosts, each mapped to its (failing, passing) page counts.
    hosts = {
        "spam.example": (60, 10),
        "unlucky.example": (2, 1),
        **{f"fine{n}.example": (2, 18) for n in range(12)},
    }
    pages = [
        (
            f"https://{'WWW.' * (i % 2)}{host}/{i}",
            "too short" if i < num_failing else generate_text(i, 60),
        )
        for host, (num_failing, num_passing) in hosts.items()
        for i in range(num_failing + num_passing)
    ]
    pages += [("not a url", generate_text(1, 60)), *[(None, "too short")] * 30]
    df = create_local_df(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        "doc_id bigint, url string, text string",
    )
    kept_counts = Counter(
        row["host"]
        for row in records(evaluate_documents(df, extract_domain("url")))
        if row["kept"]
    )
    assert kept_counts == {
        None: 1,
        "unlucky.example": 1,
        **{f"fine{n}.example": 18 for n in range(12)},
    }


def test_smoothed_rates_and_filter_decisions_match_brute_force(spark):
    rng = random.Random(2)
    valid_text = generate_text(1, 60)
    # Map each text to (fails any rule, fails a base rule).
    failures = {
        valid_text: (False, False),
        f"{valid_text} {'# ' * 9}": (True, False),
        "too short": (True, True),
    }
    hosts = {
        host: rng.choices(list(failures), [host % 5, 1, 1], k=rng.randint(1, 40))
        for host in range(25)
    }
    rates = np.array(
        [np.mean([failures[text][0] for text in texts]) for texts in hosts.values()]
    )
    doc_counts = np.array(list(map(len, hosts.values())))
    mean = rates.mean()
    correlation = (rates.var() / (mean * (1 - mean)) - np.mean(1 / doc_counts)) / (
        1 - np.mean(1 / doc_counts)
    )
    prior_strength = max(1 / correlation - 1, 5)
    smoothed_rates = (rates * doc_counts + mean * prior_strength) / (
        doc_counts + prior_strength
    )

    pages = [(host, text) for host, texts in hosts.items() for text in texts]
    df = create_local_df(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        "doc_id bigint, source int, text string",
    )
    expected = [
        (
            pytest.approx(smoothed_rates[host]),
            smoothed_rates[host] <= 0.5 and not failures[text][1],
        )
        for host, text in pages
    ]
    assert [
        row[1:]
        for row in tuples(evaluate_documents(df), "doc_id", "host_failure_rate", "kept")
    ] == expected
    assert smoothed_rates.min() < 0.5 < smoothed_rates.max()


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents(spark)
    assert tuples(evaluate_documents(df), "doc_id", "base_failed") == [
        (doc_id, doc_id != 6) for doc_id in range(8)
    ]
    assert evaluate_documents(df.limit(0)).collect() == []

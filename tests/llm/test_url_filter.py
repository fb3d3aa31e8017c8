"""Tests for the URL filter. All URLs in this file are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from hexloom.llm.jobs import URL_RULES, url_verdicts
from hexloom.llm.labelled_urls import generate_labelled_urls
from hexloom.llm.logistic import SparseMatrix, fit_logistic
from hexloom.llm.url_filter import UrlModel, classify_urls, train_url_model
from hexloom.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import CONFLICTING_COLUMNS, row_counts, get_executed_plan, table

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = URL_RULES | {
    "A.net/x": "allow",
    "net/xyz": "block",
    "b.net": "allow",
    "B.net": "block",
    "it's.io/100%": "block",
}
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "no scheme/at/all",
        "://",
        "x://org",
        "x://org/",
        "https://forg/",
        "https://org.example/",
    ),
    *(
        "HTTPS://WWW.Example.ORG/es/A?b/c#d",
        "https://example.org/ES/",
        "https://example.org/es",
        "https://ÄB.org/😀\n/x",
    ),
    *(
        "https://example.org/en/15",
        "https://example.org/en/2",
        "https://example.org:8080/es/",
        "a://b.com?/de/",
    ),
    *(
        "/go?to=http://shop.com/de/1://x",
        "https://c.a.net/xyz",
        "https://b.net",
        "https://it's.io/100%25",
    ),
    "https://" + "a." * 50_000 + "com/fr/" + "é" * 100_000,
]


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    return train_url_model(generate_labelled_urls(spark))


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def probability(model: UrlModel, **parts: str) -> float:
    log_odds = model.intercept
    for name, text in parts.items():
        padded, weights = f"^{ascii_lower(text)}$", []
        for ngram in (
            padded[start : start + size]
            for size in (3, 4, 5)
            for start in range(len(padded) - size + 1)
        ):
            feature_hash = 42
            for token in (name, *ngram):
                feature_hash = xxhash.xxh64_intdigest(token.encode(), feature_hash)
            weights.append(model.weights[feature_hash % len(model.weights)])
        log_odds += sum(weights) / math.sqrt(len(weights) or 1)
    return (1 + math.tanh(log_odds / 2)) / 2


def reference_url_verdict(
    url: str | None, model: UrlModel, rules: dict[str, str]
) -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host = ascii_lower(host)
    path = slash + rest
    matching_rules = []
    for rule, verdict in rules.items():
        rule_host = ascii_lower(rule.partition("/")[0])
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule[len(rule_host) :]
        ):
            matching_rules.append(
                (len(rule), len(rule_host), verdict, rule_host + rule[len(rule_host) :])
            )
    block_probability = probability(model, host=host, path=path)
    *_, verdict, rule = max(
        matching_rules, default=("block" if block_probability > 0.5 else "allow", None)
    )
    return host, path, rule, verdict, round(block_probability, 6)


def results(df) -> Counter:
    return row_counts(
        df.selectExpr(
            "page_id", "host", "path", "rule", "verdict", "round(block_probability, 6)"
        )
    )


@pytest.mark.parametrize(
    "given_as", ["mapping", "table", "table too large to broadcast"]
)
def test_edge_case_urls_match_python_reference(spark, model, settings, given_as):
    if "large" in given_as:
        settings({BROADCAST_LIMIT_SETTING: "0"})
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (8, EDGE_CASE_URLS[8]),
        (None, EDGE_CASE_URLS[9]),
    ]
    rules_df = table(
        spark,
        [*RULES.items()] * 2 + [(None, "block"), ("net/", None)],
        "rule string, verdict string",
    )
    pages_df = table(spark, rows, PAGES).selectExpr(
        "*", "1 AS winner", "2 AS Verdict", "3 AS `a.b`", "4 AS weights"
    )
    result_df = classify_urls(
        pages_df, model, RULES if given_as == "mapping" else rules_df
    )
    assert results(result_df) == Counter(
        (page_id, *reference_url_verdict(url, model, RULES)) for page_id, url in rows
    )
    assert {*CONFLICTING_COLUMNS, "winner", "a.b", "weights"} < set(
        result_df.columns
    ) and "Verdict" not in result_df.columns


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        "x://m.example.org/en/12",
        "x://example.org/en/2",
        "x://example.org",
        "x://c.a.net/xyz",
        "x://b.net",
    ]
    result_df = classify_urls(
        table(spark, list(enumerate(urls)), PAGES), UrlModel(9, [0.0]), RULES
    ).orderBy("page_id")
    assert result_df.select("rule", "verdict").collect() == [
        ("example.org/en/1", "block"),
        ("org/", "allow"),
        (None, "block"),
        ("a.net/x", "allow"),
        ("b.net", "block"),
    ]


def test_job_classifies_all_pages_without_shuffle_or_python_udfs(
    spark, data_dir, model, sample_rows
):
    result_df = url_verdicts(spark, data_dir)
    assert results(result_df) == Counter(
        (row["page_id"], *reference_url_verdict(row["url"], model, URL_RULES))
        for row in sample_rows("pages")
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(result_df))


def test_model_generalizes_to_held_out_urls(spark, model):
    held_out_df = classify_urls(generate_labelled_urls(spark, 1500, seed=1), model)
    assert held_out_df.where("blocked = (verdict = 'block')").count() >= 0.95 * 1500
    blocked = [
        "royal-casino-bonus.test/",
        "viagra4less.test/order",
        "tv.test/xxx-porn",
        "get.warez.test/keygen.exe",
    ]
    blocked += [
        "pokerstarz.test/join",
        "adserver7.test/pixel.gif",
        "fast-payday.test/apply",
        "megajackpot.test",
    ]
    allowed = [
        "www.tate.test/art/turner",
        "docs.python.test/3/tutorial/",
        "bbc.test/news/world-europe-5512",
        "nasa.test",
    ]
    allowed += [
        "de.wikipedia.test/wiki/Berlin",
        "mit.test/courses/18-06",
        "gov.test/tax/forms",
        "lemonde.test/economie",
    ]
    rows = [(f"https://{url}", url in blocked) for url in blocked + allowed]
    assert (
        classify_urls(table(spark, rows, LABELLED), model)
        .where("blocked != (verdict = 'block')")
        .count()
        == 0
    )


def test_fit_logistic_converges_to_minimum_loss():
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(200, 12)) * (rng.random((200, 12)) < 0.4)
    labels = dense @ rng.normal(size=12) + rng.normal(size=200) > 0
    weights = fit_logistic(
        SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape),
        labels,
        penalty=0.5,
    )
    assert (
        np.abs(
            dense.T @ (1 / (1 + np.exp(-dense @ weights)) - labels) + 0.5 * weights
        ).max()
        < 2e-3
    )


def test_training_drops_nulls_and_duplicates_and_respects_max_examples(spark):
    rows = [("x://good.test/", False), ("x://bad.test/", True), ("", False)]
    baseline_model = train_url_model(table(spark, rows, LABELLED), buckets=512)
    assert (
        train_url_model(
            table(spark, [*rows * 2, (None, True), ("x://a", None)], LABELLED),
            buckets=512,
        )
        == baseline_model
    )
    single_row_models = [
        train_url_model(table(spark, [row], LABELLED), buckets=512) for row in rows
    ]
    assert (
        train_url_model(table(spark, rows, LABELLED), buckets=512, max_examples=1)
        in single_row_models
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    empty_model = train_url_model(table(spark, [], LABELLED), buckets=8)
    page_df = table(spark, [(1, "x://a.test/")], PAGES)
    assert classify_urls(table(spark, [], PAGES), empty_model, RULES).collect() == []
    empty_rules_df = table(spark, [], "rule string, verdict string")
    assert results(classify_urls(page_df, empty_model, empty_rules_df)) == Counter(
        [(1, "a.test", "/", None, "allow", 0.5)]
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(page_df, empty_model, {"test/": "maybe"})

"""URL filtering with allow/block rules, falling back to logistic regression on hashed n-grams.

Classification uses only built-in SQL functions. The fixed-size weight vector is embedded in the query plan
as a constant, so with inline rules a table is classified in a single pass without a shuffle.
"""

import json
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from hexloom.functions.sql import let, literal, named, record
from hexloom.llm.logistic import SparseMatrix, fit_logistic
from hexloom.operators.joins import (
    MeasuredFrame,
    broadcast_if_small,
    join_catalogue,
    lookup_join,
)

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
BUCKETS, MAX_BUCKETS = 1 << 15, 1 << 20
MAX_EXAMPLES = 20_000

_PARTS = ("host", "path")
_RESULT_COLUMNS = (*_PARTS, "rule", "verdict", "block_probability")
_HOST_AND_PATH = "'://([^/?#]*)([^?#]*)'"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlModel(NamedTuple):
    """Coefficients for the log-odds of blocking: an intercept and one weight per n-gram hash bucket."""

    intercept: float
    weights: Sequence[float]


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split_url(url: str) -> list[Column]:
    host, path = (
        f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, {group})"
        for group in (1, 2)
    )
    return named(host=_ascii_lower_sql(host), path=path)


def _ngram_buckets(part: str, buckets: int) -> str:
    """Build SQL for the hash bucket of each n-gram in the host or path, lowercased and wrapped in ``^`` and ``$``."""

    def hash_ngrams(size: int) -> str:
        ngram = ", ".join(f"letters[place + {offset}]" for offset in range(size))
        starts = f"array_repeat(0, size(letters) - {size - 1})"
        return f"transform({starts}, (zero, place) -> int(pmod(xxhash64('{part}', {ngram}), {buckets})))"

    # Split into characters once; taking substrings would rescan the string from the start for each n-gram.
    chars = f"split(concat('^', {_ascii_lower_sql(part)}, '$'), '')"
    return let("letters", chars, f"concat({', '.join(map(hash_ngrams, NGRAM_SIZES))})")


def train_url_model(
    labelled: DataFrame,
    buckets: int = BUCKETS,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.02,
) -> UrlModel:
    """Fit the model to URLs (``url``) with a boolean ``blocked`` label, using an L2 ``penalty``.

    Host and path n-gram counts are each divided by the square root of their total, so neither dominates.
    Features are hashed in Spark, and at most ``max_examples`` rows, sampled by hash, are collected for the fit.
    Rows with a null URL or label are dropped, and duplicates count once. With no examples, all weights are 0.
    """
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"A model has between 1 and {MAX_BUCKETS} buckets")
    deduplicated = (
        labelled.selectExpr("url", "boolean(blocked) AS blocked").dropna().distinct()
    )
    sample = (
        deduplicated.orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select("blocked", *_split_url("url"))
    )
    examples = sample.selectExpr(
        "blocked", *(_ngram_buckets(part, buckets) for part in _PARTS)
    ).collect()

    # Model the intercept as an extra feature present in every example.
    features = [
        bucket_ids for _, *parts in examples for bucket_ids in (*parts, [buckets])
    ]
    sizes = np.array([len(bucket_ids) for bucket_ids in features], dtype=np.int64)
    matrix = SparseMatrix(
        rows=np.repeat(np.arange(len(features)) // (len(_PARTS) + 1), sizes),
        columns=np.array(
            [bucket for bucket_ids in features for bucket in bucket_ids], dtype=np.int64
        ),
        values=1 / np.sqrt(np.repeat(sizes, sizes)),
        shape=(len(examples), buckets + 1),
    )
    *weights, intercept = (
        fit_logistic(matrix, np.array([row.blocked for row in examples]), penalty)
        .round(4)
        .tolist()
    )
    return UrlModel(intercept, weights)


def _block_probability(model: UrlModel) -> str:
    def score_part(part: str) -> str:
        total = "aggregate(found, 0D, (so_far, bucket) -> so_far + weights[bucket]) / sqrt(greatest(size(found), 1))"
        return let("found", _ngram_buckets(part, len(model.weights)), total)

    weights = f"from_json('{json.dumps(list(model.weights))}', 'array<double>')"
    log_odds = let(
        "weights",
        weights,
        " + ".join([f"{float(model.intercept)!r}D", *map(score_part, _PARTS)]),
    )
    return f"1 / (1 + exp(-{log_odds}))"


def _match_inline_rules(rules: Mapping[str, str]) -> str:
    """Build a SQL expression that checks a small rule set in priority order and returns the first match."""
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {invalid_verdicts}")
    cases = []
    for rule, verdict in rules.items():
        host, slash, rest = rule.partition("/")
        host = host.translate(_LOWER_CASE)
        path = slash + rest
        host_matches = (
            f"(host = {literal(host)} OR endswith(host, {literal('.' + host)}))"
        )
        outcome = record(rule=literal(host + path), verdict=literal(verdict))
        case = (
            f"WHEN {host_matches} AND startswith(path, {literal(path)}) THEN {outcome}"
        )
        cases.append((len(rule), len(host), verdict, case))
    when_clauses = " ".join(case for *_, case in sorted(cases, reverse=True))
    return (
        f"CASE {when_clauses} END"
        if when_clauses
        else "CAST(NULL AS STRUCT<rule: STRING, verdict: STRING>)"
    )


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule (``winner``) for each distinct host and path with a match.

    Scales to any number of rules. URLs are joined on their host suffixes, then on only the path prefixes whose
    lengths occur in that suffix's rules. A URL is never joined to non-matching rules, however many its host has.
    """
    verdict = f"IF(verdict IN ('{ALLOW}', '{BLOCK}'), verdict, raise_error('A rule must allow or block')) AS verdict"
    host = _ascii_lower_sql("substring_index(rule, '/', 1)")
    parsed = rules.dropna(subset=["rule", "verdict"]).selectExpr(
        f"{host} AS ending", "regexp_extract(rule, '(?s)/.*', 0) AS beginning", verdict
    )
    with MeasuredFrame(
        parsed.distinct(), labels="coalesce(max(size(split(ending, '[.]'))), 1)"
    ) as unique_rules:
        prefix_lengths = unique_rules.rows.groupBy("ending").agg(
            *named(lengths="collect_set(length(beginning))")
        )
        host_suffixes = f"transform(sequence(1, {unique_rules.metrics['labels']}), labels -> substring_index(host, '.', -labels))"
        hosts = urls.distinct().selectExpr(
            "*", f"explode(array_distinct({host_suffixes})) AS ending"
        )
        path_prefixes = "transform(filter(lengths, size -> size <= length(path)), size -> left(path, size))"
        candidates = join_catalogue(hosts, prefix_lengths, "ending").selectExpr(
            "*", f"explode({path_prefixes}) AS beginning"
        )
        matches = join_catalogue(
            candidates.selectExpr(
                *_PARTS, "ending", "concat(ending, beginning) AS rule"
            ),
            unique_rules.rows.selectExpr(
                "concat(ending, beginning) AS rule", "verdict"
            ),
            "rule",
        )
        best_match = "max(struct(length(rule) AS size, length(ending) AS host_size, verdict, rule))"
        return broadcast_if_small(
            MeasuredFrame(matches.groupBy(*_PARTS).agg(*named(winner=best_match))).rows
        )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] | DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_probability`` of each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and has A-Z in lower case; the path follows
    up to ``?`` or ``#``. A rule such as ``example.org/shop`` fits that host and its subdomains where the path
    starts with its own. The longest rule wins, then that with the longer host, then one that blocks. Where
    none fits, ``rule`` is null and a probability above ``threshold`` blocks. Give a few ``rules`` as a mapping
    to their verdicts, and any number as a table (``rule``, ``verdict``), whose rows with nulls are ignored.

    A URL that is null, empty or without ``://`` has an empty host and path, and is judged like any other. A very
    long one is read whole, in linear time. Repeated rows stay repeated, and an empty table stays empty.
    Other columns are kept, unless they have one of the five new names.
    """
    urls = df.drop(*_RESULT_COLUMNS).select(
        struct("*").alias("row"), *_split_url("url")
    )
    if isinstance(rules, DataFrame):
        with_rules = lookup_join(
            urls, _match_rules_by_join(urls.select(*_PARTS), rules), _PARTS, "left"
        )
    else:
        with_rules = urls.selectExpr(
            "*", f"{_match_inline_rules(rules or {})} AS winner"
        )
    scored = with_rules.selectExpr(
        "*", f"{_block_probability(model)} AS block_probability"
    )
    verdict = f"coalesce(winner.verdict, IF(block_probability > {threshold!r}D, '{BLOCK}', '{ALLOW}')) AS verdict"
    return scored.selectExpr(
        "row.*", *_PARTS, "winner.rule", verdict, "block_probability"
    )

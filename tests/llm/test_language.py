import random
import zlib
from base64 import b64encode
from collections import Counter

import pytest

from hexloom.llm.jobs import document_languages, read_table
from hexloom.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
    train_profiles,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    row_counts,
    get_executed_plan,
    table,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING_SAMPLES = [
    ("The weather is fine, and the children are playing in the garden.", "en"),
    ("There is nothing better than reading with a cup of tea. " * 3000, "en"),
    ("Das Wetter ist schön, und die Kinder spielen draußen im Garten.", "de"),
    ("ÜBER NICHTS freue ich mich mehr als über ein gutes Buch.", "de"),
    ("unlabelled", None),
    (None, "fr"),
    ("123", "es"),
]


def reference_profile(texts: list[str], size: int) -> list[str]:
    words = "".join(
        char.lower() if char.isalpha() else " " for char in " ".join(texts)
    ).split()
    counts = Counter(
        f"_{word}_"[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del counts["_"]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(
    text: str | None, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    ngrams = reference_profile([text or ""], size)
    penalty = max(map(len, profiles.values()))
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else penalty
                for rank, ngram in enumerate(ngrams)
            ),
            name,
        )
        for name, profile in profiles.items()
    )
    return (
        (language, 1 - distance / (penalty * len(ngrams))) if ngrams else ("und", 0.0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA), size=120)


@pytest.fixture(scope="module")
def languages(spark):
    return train_language_model(
        table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA), size=120
    )


def test_coverage_is_fraction_of_ngrams_that_are_in_profile_and_repeated(
    spark, profiles, languages
):
    assert languages.profiles == profiles
    assert train_language_model(
        table(spark, [("a a a b b c", "x")], LABELLED_SCHEMA), size=6
    ).coverage == {"x": 16 / 24}
    assert train_language_model(
        table(spark, [("a a a b b c", "x")], LABELLED_SCHEMA)
    ).coverage == {"x": 20 / 24}


def test_profiles_rank_the_ngrams_of_all_labelled_texts(profiles):
    expected = {
        name: reference_profile(
            [text for text, lang in TRAINING_SAMPLES if lang == name], 120
        )
        for name in ("de", "en")
    }
    assert profiles == expected


def test_predictions_match_reference(spark, profiles):
    mixed_text = "the tea " * 5000 + "die Kinder spielen im Garten " * 20_000
    texts = [
        None,
        "",
        "12 + 3!",
        "e",
        "the other thing",
        "die schönen Bücher",
        "Привет",
        mixed_text,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "Wetter")]
    result = identify_languages(
        table(spark, rows, DOCUMENT_SCHEMA).selectExpr("*", "'old' AS score"),
        profiles,
        size=40,
    )
    assert "Exchange" not in get_executed_plan(result)
    expected = Counter(
        (doc_id, *reference_prediction(text, profiles, 40)) for doc_id, text in rows
    )
    assert row_counts(result.select("doc_id", "lang_pred", "score")) == expected
    assert reference_prediction(mixed_text, profiles, 40)[0] == "de"


def test_short_texts_are_rejected_only_without_a_known_script(spark, languages):
    rows = [(1, "the garden"), (None, "Buch"), (3, "Привет 𐐀"), (4, "42"), (5, None)]
    documents = table(spark, rows, DOCUMENT_SCHEMA).selectExpr("*", "'old' AS score")
    filtered = filter_by_language(documents, languages)
    assert filtered.columns == [*documents.columns[:-1], "lang_pred", "score"]
    assert row_counts(filtered.drop(*CONFLICTING_COLUMNS, "score")) == Counter(
        [(*rows[0], "en"), (*rows[1], "de")]
    )
    assert row_counts(
        filter_by_language(documents, languages, wanted=["de"]).select("doc_id", "text")
    ) == Counter(rows[1:2])
    assert row_counts(
        filter_by_language(documents, LanguageModel({}, {})).select("doc_id", "text")
    ) == Counter(rows[:3])


def test_noise_and_other_languages_in_a_known_script_are_rejected(spark, data_dir):
    # Synthetic texts: encoded random bytes, Polish, and a language with 3,000 letters whose valid texts score low.
    rng = random.Random(3)
    polish = "Wczoraj wieczorem poszliśmy z przyjaciółmi nad rzekę, żeby zobaczyć łódź, którą zbudował mój wujek. "
    negative_samples = [
        b64encode(rng.randbytes(1500)).decode(),
        rng.randbytes(900).hex(),
        polish * 2,
    ]
    letters = [chr(0x4E00 + rank) for rank in range(3000)]
    weights = [1 / (rank + 100) for rank in range(3000)]
    rng.shuffle(letters)
    rows = [
        (-1, text[:length], None)
        for text in negative_samples
        for length in (90, 99, 100, 101, len(text))
    ]
    rows += [
        (-2, "".join(rng.choices(letters, weights, k=120)), "large alphabet")
        for _ in range(200)
    ]
    sample = (
        read_table(spark, data_dir, "documents")
        .filter(r"text RLIKE '\\p{L}'")
        .select("doc_id", "text", "lang")
    )
    documents = sample.union(
        table(spark, rows, f"doc_id long, {LABELLED_SCHEMA}").drop(*CONFLICTING_COLUMNS)
    )
    filtered = filter_by_language(documents, train_language_model(documents))
    assert (
        "Exchange" not in get_executed_plan(filtered)
        and filtered.inputFiles() == documents.inputFiles()
    )
    assert row_counts(filtered.select("doc_id")) == row_counts(
        documents.filter("doc_id != -1").select("doc_id")
    )


def test_preserves_columns_with_dotted_names(spark, profiles, languages):
    documents = table(spark, [(1, "the garden")], DOCUMENT_SCHEMA).selectExpr(
        "*", "7 AS `text.size`"
    )
    assert identify_languages(documents, profiles).first()["text.size"] == 7
    assert (
        filter_by_language(documents, languages).drop("lang_pred", "score").collect()
        == documents.collect()
    )


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    assert train_profiles(table(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_languages(table(spark, [(1, "text")], DOCUMENT_SCHEMA), {}).first()[
        -2:
    ] == ("und", 0.0)
    assert (
        identify_languages(table(spark, [], DOCUMENT_SCHEMA), profiles).collect() == []
    )


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_profiles(table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA), size=2_000_000)


def test_job_is_accurate_on_held_out_documents(spark, data_dir, sample_rows):
    labels = {
        row["doc_id"]: row["text"] and row["lang"] for row in sample_rows("documents")
    }
    result = document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in result
    )
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in result
        if row.held_out and labels[row.doc_id]
    ]
    assert sum(correct) >= 0.98 * len(correct)

"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, lowercased and with ``_`` marking
word boundaries. A document is assigned the language whose profile has the smallest out-of-place
distance to its own: the sum, over the document's n-grams, of the rank differences between the two profiles.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.types import StructType

from hexloom.functions.sql import named
from hexloom.llm.arrays import concat_ranges, run_offsets
from hexloom.llm.tasks import Batches, Columns, map_batches, strings, slice_by_text_size
from hexloom.operators.ordered import top_per_key
from hexloom.sources.scratch import Staged

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 300
MIN_SCORE = 0.1
MIN_RELATIVE_SCORE = 0.4

# Limit on the total number of n-grams across all profiles, since they are collected and broadcast.
MAX_MODEL_NGRAMS = 2_000_000

_BOUNDARY_CHAR = ord("_")
_CHARS_PER_CHUNK = 1 << 17
_TRAINING_BYTES_PER_CHUNK = 1 << 22

# An n-gram is packed into a 64-bit key with four 16-bit fields: its group id, then up to three characters.
_GROUP_ID_SHIFT = 48
_NGRAM_MASK = (1 << _GROUP_ID_SHIFT) - 1

Profiles = Mapping[str, Sequence[str]]
Counts = tuple[np.ndarray, np.ndarray]


class LanguageModel(NamedTuple):
    """Language profiles and their ``coverage``: the expected fraction of an unseen text's n-grams in each profile."""

    profiles: Profiles
    coverage: Mapping[str, float]


@cache
def _build_char_table() -> np.ndarray:
    """Map letters to 16-bit lowercase codes and the rest to ``_``. Letters above U+FFFF share private-use codes."""
    lowered = np.array(
        [
            ord(c.lower()[0]) if c.isalpha() else _BOUNDARY_CHAR
            for c in map(chr, range(0x34000))
        ]
    )
    return np.where(lowered > 0xFFFF, 0xE000 + lowered % 0x1000, lowered).astype(
        np.uint16
    )


def _decode_ngram(key: int) -> str:
    return key.to_bytes(6).decode("utf-16-be").rstrip("\0")


def _encode_ngram(ngram: str) -> int:
    return int.from_bytes(ngram.ljust(3, "\0").encode("utf-16-be"))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> Counts:
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts, starts)


def _merge_counts(one: Counts, other: Counts) -> Counts:
    keys, counts = map(np.concatenate, zip(one, other))
    order = np.argsort(keys, kind="stable")
    return _sum_by_key(keys[order], counts[order])


def _count_trigrams_in_chunks(
    texts: pa.Array, group_ids: np.ndarray
) -> Iterator[Counts]:
    padded = [f" {text} " for text in strings(texts)]
    joined_text = "".join([*padded, "  "])
    group_ids = np.repeat(group_ids.astype(np.uint16), list(map(len, padded)))
    for start in range(0, len(group_ids), _CHARS_PER_CHUNK):
        stop = start + _CHARS_PER_CHUNK
        letters = _build_char_table().take(
            np.frombuffer(joined_text[start : stop + 2].encode("utf-32-le"), "<u4"),
            mode="clip",
        )
        fields = np.stack(
            [letters[2:], letters[1:-1], letters[:-2], group_ids[start:stop]],
            axis=1,
            dtype="<u2",
        )
        yield np.unique(fields.view("<u8"), return_counts=True)


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> Counts:
    """Count n-grams per group. Only trigrams are counted directly; shorter n-grams are derived from their prefixes."""
    trigrams, trigram_counts = reduce(
        _merge_counts, _count_trigrams_in_chunks(texts, group_ids)
    )
    bigrams, bigram_counts = _sum_by_key(trigrams >> 16 << 16, trigram_counts)
    unigrams, unigram_counts = _sum_by_key(bigrams >> 32 << 32, bigram_counts)
    in_word = np.concatenate(
        [
            unigrams >> 32 & 0xFFFF != _BOUNDARY_CHAR,
            bigrams & _NGRAM_MASK != _encode_ngram("__"),
            trigrams >> 16 & 0xFFFF != _BOUNDARY_CHAR,
        ]
    )
    return (
        np.concatenate([unigrams, bigrams, trigrams])[in_word],
        np.concatenate([unigram_counts, bigram_counts, trigram_counts])[in_word],
    )


def _count_by_language(batches: Batches) -> Columns:
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_by_text_size(batch, "text", _TRAINING_BYTES_PER_CHUNK)
    ):
        languages = chunk["lang"].dictionary_encode()
        keys, counts = _count_ngrams(chunk["text"], languages.indices.to_numpy())
        yield languages.dictionary.take(keys >> _GROUP_ID_SHIFT), (
            keys & _NGRAM_MASK
        ).astype(np.int64), counts


def _aggregate_ngram_counts(labelled_df: DataFrame) -> DataFrame:
    texts_df = labelled_df.where("lang IS NOT NULL").select("lang", "text")
    counts_df = map_batches(
        texts_df, _count_by_language, "lang string, ngram long, uses long"
    )
    return counts_df.groupBy("lang", "ngram").agg(*named(uses="sum(uses)"))


def _collect_top_ngrams(
    counts_df: DataFrame, size: int
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Collect each language's profile and the total count of the profile n-grams that occur more than once."""
    ranked_df = top_per_key(counts_df, ["lang"], "uses DESC, ngram", size)
    profiles_df = ranked_df.groupBy("lang").agg(
        *named(
            ngrams="sort_array(collect_list(struct(rank, ngram))).ngram",
            uses="sum(IF(uses > 1, uses, 0))",
        )
    )
    max_languages = MAX_MODEL_NGRAMS // size
    rows = profiles_df.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    return {row.lang: list(map(_decode_ngram, row.ngrams)) for row in rows}, {
        row.lang: row.uses for row in rows
    }


def train_profiles(
    labelled_df: DataFrame, size: int = LANGUAGE_NGRAMS
) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams in ``text`` for each ``lang``, breaking ties alphabetically.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    return _collect_top_ngrams(_aggregate_ngram_counts(labelled_df), size)[0]


def train_language_model(
    labelled_df: DataFrame, size: int = LANGUAGE_NGRAMS
) -> LanguageModel:
    """Train profiles as in :func:`train_profiles` and estimate their coverage, in a single pass over the texts."""
    with Staged(_aggregate_ngram_counts(labelled_df)) as staged_counts:
        profiles, covered_counts = _collect_top_ngrams(staged_counts.rows, size)
        language_totals = staged_counts.rows.groupBy("lang").sum("uses").collect()
    return LanguageModel(
        profiles,
        {
            language: covered_counts[language] / total
            for language, total in language_totals
        },
    )


def _score_texts(
    texts: pa.Array, profiles: Sequence[pd.Index], size: int
) -> np.ndarray:
    """Return a text-by-language matrix of ``1 - distance / max_distance``, with NaN for texts without letters."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    order = np.argsort(keys, kind="stable")
    keys, text_ids = keys[order], (keys[order] >> _GROUP_ID_SHIFT).astype(np.int64)
    keys = keys[np.argsort((text_ids << 32) - counts[order], kind="stable")]
    ranks = concat_ranges(0, np.bincount(text_ids, minlength=len(texts)))
    keys, text_ids, ranks = (column[ranks < size] for column in (keys, text_ids, ranks))

    codes, ngrams = pd.factorize((keys & _NGRAM_MASK).astype(np.int64))
    penalty = max(size, *map(len, profiles))
    distances = np.empty((len(texts), len(profiles)))
    for language_index, profile in enumerate(profiles):
        profile_ranks = profile.get_indexer(ngrams)[codes]
        distances[:, language_index] = np.bincount(
            text_ids,
            np.where(profile_ranks < 0, penalty, abs(profile_ranks - ranks)),
            len(texts),
        )
    max_distances = penalty * np.bincount(text_ids, minlength=len(texts))
    return 1 - distances / np.where(max_distances, max_distances, np.nan)[:, None]


def _identify(
    batches: Batches, model: Broadcast, size: int, keep_text: bool
) -> Columns:
    language_names = pa.array([*model.value, UNDETERMINED])
    profiles = list(model.value.values())
    for batch in batches:
        chunks = slice_by_text_size(batch, "text", _CHARS_PER_CHUNK)
        scores = np.concatenate(
            [_score_texts(chunk["text"], profiles, size) for chunk in chunks]
        )
        best_scores = scores.max(axis=1)
        language_indices = np.where(
            np.isnan(best_scores), len(profiles), scores.argmax(axis=1)
        )
        yield *(
            batch if keep_text else batch.drop_columns(["text"])
        ).columns, language_names.take(language_indices), np.nan_to_num(best_scores)


def identify_languages(
    documents_df: DataFrame,
    profiles: Profiles,
    size: int = DOCUMENT_NGRAMS,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, based on the ``size`` most frequent n-grams of its full ``text``.

    Scores range from 0 (no n-gram is in the language's profile) to 1 (all ranks match). Ties go to the
    language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if there are no profiles. Rows are scored independently, without a shuffle, and long texts are
    not truncated. Duplicate rows are preserved, and empty input gives empty output. Existing ``lang_pred``
    and ``score`` columns are replaced, ``text`` is dropped unless ``keep_text``, and other columns pass through.
    """
    encoded_profiles = {
        name: pd.Index(map(_encode_ngram, profiles.get(name, ())), np.int64)
        for name in sorted(profiles or [UNDETERMINED])
    }
    input_df = documents_df.drop("lang_pred", "score")
    passthrough_fields = [
        field for field in input_df.schema if keep_text or field.name != "text"
    ]
    schema = (
        StructType(passthrough_fields).add("lang_pred", "string").add("score", "double")
    )
    return map_batches(
        input_df,
        _identify,
        schema,
        input_df.sparkSession.sparkContext.broadcast(encoded_profiles),
        size,
        keep_text,
    )


def filter_by_language(
    documents_df: DataFrame,
    language_model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_relative_score: float = MIN_RELATIVE_SCORE,
) -> DataFrame:
    """Run :func:`identify_languages` and keep rows whose ``text`` is in a ``wanted`` language (default: any known one).

    A text must contain letters and score at least ``min_score``, which rejects scripts that no profile covers.
    Unknown languages and noise in a known script exceed that threshold, scoring as high as valid text in a
    language with a large alphabet, so the score must also reach ``min_relative_score`` times the predicted
    language's coverage. This threshold is independent of text length and is applied in the scoring pass.
    If there are no profiles and ``wanted`` is not set, a text only needs to contain a letter.
    """
    scored_df = identify_languages(documents_df, language_model.profiles)
    if not language_model.profiles and wanted is None:
        return scored_df.where(col("text").rlike(r"\p{L}"))
    language_names = [
        name for name in language_model.profiles if wanted is None or name in wanted
    ]
    thresholds = lit(
        [
            max(min_score, min_relative_score * language_model.coverage[name])
            for name in language_names
        ]
    ).cast("array<double>")
    threshold_by_language = map_from_arrays(
        lit(language_names).cast("array<string>"), thresholds
    )
    return scored_df.where(col("score") >= threshold_by_language[col("lang_pred")])

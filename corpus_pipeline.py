"""Four-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its result is
checkpointed to Parquet, so losing an executor never forces an earlier stage to be recomputed.
Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hexloom.llm.bpe import Vocabulary, encode
from hexloom.llm.jaccard import drop_near_duplicates
from hexloom.llm.jobs import END_OF_DOCUMENT_ID, read_table
from hexloom.llm.language import filter_by_language, train_language_model
from hexloom.llm.packing import split_documents, pack_pieces
from hexloom.llm.repeats import remove_repeats
from hexloom.llm.tasks import repartition_if_small
from hexloom.session import build_session
from hexloom.sources.scratch import stage_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a profile per labelled language and drop documents that have no letters or match no profile.

    Null and empty texts are dropped. Documents with a null label are excluded from training but still classified,
    and null ids are allowed. Long texts are scored without truncation, ties are broken by language name, and
    duplicate rows are kept. All columns are preserved, and ``lang_pred`` and ``score`` are added or overwritten.
    """
    docs = repartition_if_small(docs, "doc_id")
    return filter_by_language(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and only one of any tied or identical rows is kept. Null and blank texts are never treated
    as duplicates. Long texts are compared without truncation. All columns are preserved regardless of name or nulls.
    """
    return drop_near_duplicates(repartition_if_small(docs, "doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become empty.

    Texts that were already null or empty are kept, and ids may be null. Every occurrence is removed, so duplicate
    rows lose all their text. Long texts are searched without truncation. All columns are preserved, and
    ``n_chars`` is updated when the text changes.
    """
    return remove_repeats(repartition_if_small(docs, "doc_id"), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into sequences with their token ids and checksums.

    A null or empty text yields one piece with the end-of-document id, and a long text yields multiple full pieces.
    Duplicate rows, null ids and equal-length pieces each get a distinct position. Other columns are ignored.
    """
    pieces = split_documents(
        encode(repartition_if_small(docs, "doc_id"), Vocabulary.load()),
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage_fn in STAGES:
        stage_output = stage_with_cleanup(stage_fn, spark, docs, sf_dir)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

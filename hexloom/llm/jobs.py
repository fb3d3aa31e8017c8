"""Jobs that run each operator on a full table in a corpus directory, using its default parameters.

Jobs with large outputs report sizes and digests instead, which can be compared across runs.
"""

from collections.abc import Mapping
from functools import cache
from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from hexloom.llm.archive_reader import read_index, read_records, with_response_columns
from hexloom.llm.archive_writer import write_packages
from hexloom.llm.bpe import ID_BYTES, Vocabulary, decode, encode
from hexloom.llm.chat import conversation_digests, conversation_segments
from hexloom.llm.clustering import assign_clusters, fit_centroids, with_inertia
from hexloom.llm.jaccard import jaccard_join
from hexloom.llm.labelled_pages import generate_labelled_pages
from hexloom.llm.labelled_urls import generate_labelled_urls
from hexloom.llm.language import identify_languages, train_profiles
from hexloom.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    train_block_classifier,
)
from hexloom.llm.manifest import audit_documents
from hexloom.llm.packing import split_documents, pack_pieces
from hexloom.llm.range_join import cosine_join
from hexloom.llm.repeats import find_repeats
from hexloom.llm.tasks import repartition_if_small
from hexloom.llm.top_k import quantize_embeddings, top_inner_products
from hexloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    classify_urls,
    train_url_model,
)
from hexloom.sources.scratch import scratch_folder, stage

END_OF_DOCUMENT_ID = 2
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"

# Default URL rules, mapping a host and path prefix to a verdict.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_definition(job_name: str) -> str:
    """Load the reference DuckDB query for a job that has a ``.sql`` file. The query is not designed to scale."""
    return files("hexloom.llm").joinpath(f"{job_name}.sql").read_text()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


@cache
def default_block_tree(spark: SparkSession) -> BlockClassifier:
    """Train the block classifier on the built-in labelled pages. The result is cached per Spark session."""
    return train_block_classifier(generate_labelled_pages(spark))


def page_main_texts(
    spark: SparkSession, data_dir: str, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Extract each page's main ``text`` and report its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(
        repartition_if_small(pages, "page_id"), classifier or default_block_tree(spark)
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir), count_links=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return find_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, find the top five other vectors by inner product, quantizing to steps of 1/256."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    neighbors = top_inner_products(
        vectors.filter("id % 50 = 0"), vectors, k=5, skip_own=True
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the packages back, and report each page's record and the page a revisit refers to."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), out_dir or scratch_folder(spark).path
    )
    records = read_records(read_index(packages)).selectExpr(
        "* EXCEPT (url, date, payload)", "length(payload) AS size"
    )
    return with_response_columns(
        stage(records), full_size="size", response="page_id"
    ).selectExpr(
        "page_id",
        "bigint(full_size) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response, NULL) AS refers_to",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the instruction template to each conversation, returning one row per segment with its loss flag.

    Rows are keyed by ``conv_id`` and ``position``, regardless of conversation length. ``valid`` applies to the
    whole conversation.
    """
    return conversation_segments(read_table(spark, data_dir, "conversations"))


def chat_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Compute digests of the content parsed back from each formatted conversation, including ``extra_turns``."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return conversation_digests(
        turns if extra_turns is None else turns.unionByName(extra_turns)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    vocabulary = Vocabulary.load(vocabulary_path)
    return decode(
        encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        f"length(token_ids) div {ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors using a cosine similarity threshold of 0.95, and flag one per group to keep."""
    return cosine_join(read_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences, and report each piece's position and token id checksum."""
    pieces = split_documents(
        encode(_read_documents(spark, data_dir), Vocabulary.load(vocabulary_path)),
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = _read_documents(spark, data_dir).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "text", "lang"
    )
    profiles = train_profiles(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), profiles, keep_text=False)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str] | DataFrame = URL_RULES,
    model: UrlModel | None = None,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the longest matching rule, falling back to the model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, model or train_url_model(generate_labelled_urls(spark)), rules
    ).drop("url")


def embedding_clusters(
    spark: SparkSession, data_dir: str, dimensions: int = 64
) -> DataFrame:
    """Fit 16 clusters in three iterations, and report each vector's cluster, the inertia and its centroid's digest."""
    embeddings = read_table(spark, data_dir, "embeddings")
    centroids = fit_centroids(embeddings, dimensions)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assignments = with_inertia(assign_clusters(embeddings, centroids))
    return assignments.withColumn(
        "centroid_sha256", get(lit(digests).cast("array<string>"), "cluster")
    )


def manifest_report(documents: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Run :func:`~hexloom.llm.manifest.audit_documents` and replace each proof with its digest."""
    proof_expr = "sha2(array_join(transform(proof, step -> concat(step.before, step.after)), ''), 256) AS proof_sha256"
    audited = audit_documents(documents, received)
    return audited.selectExpr(
        "doc_id", "leaf", "subroot", "root", proof_expr, "folded_root", "verified"
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's leaf hash, its source and corpus root hashes, and whether its inclusion proof verifies."""
    return manifest_report(read_table(spark, data_dir, "documents"), received={})

"""Queries that run each operator on a full table in a data directory. Each takes ``(spark, data_dir)``.

Results have one row per input row, with digests in place of texts, so that two runs are easy to compare.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.llm.bpe import Tokenizer, decode_tokens, encode_texts
from rillcast.llm.capture_index import lookup_captures, write_index
from rillcast.llm.embedding_dedup import near_duplicate_vectors
from rillcast.llm.jaccard import jaccard_classes
from rillcast.llm.labels import in_fold
from rillcast.llm.language_model import score_documents
from rillcast.llm.lattice import Pieces
from rillcast.llm.mixing import mix_sources
from rillcast.llm.pii import detect_pii
from rillcast.llm.quality_classifier import fit_quality_model, score_quality
from rillcast.llm.quality_rules import apply_rules
from rillcast.llm.ragged import flatten_lists
from rillcast.llm.steps import stored
from rillcast.llm.toxicity import fit_toxicity_model, score_toxicity
from rillcast.llm.warc import payload_digest, read_records, write_archives
from rillcast.llm.workers import make_batch_udf
from rillcast.session import new_workspace_path
from rillcast.sources.captures import load_table

BASE_PII_KINDS = ("email", "ip", "card", "phone")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        load_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with more balanced sources, returning one row per sampled occurrence."""
    return (
        mix_sources(_load_documents(spark, data_dir))
        .select("doc.doc_id", "doc.source", "*")
        .drop("doc")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, 0.5)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_classes(_load_documents(spark, data_dir))


def _sha256_of_ids(token_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(token_lists)
    ids_uint32 = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(ids_uint32[start:stop]).hexdigest()
            for start, stop in zip(offsets, offsets[1:])
        ]
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and the decoded text."""
    tokenizer = Tokenizer()
    return decode_tokens(
        encode_texts(_load_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_batch_udf(spark, _sha256_of_ids, "string", cheap=True)("token_ids").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a quarter of the labels held out."""
    docs = _load_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_quality_model(
        docs, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, 0.7)


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's likelihood under a subword model trained on six sevenths of the corpus."""
    return score_documents(
        _load_documents(spark, data_dir), Pieces.from_file(), in_fold(7, 2)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and distance from the language references."""
    return (
        apply_rules(_load_documents(spark, data_dir), keep=["doc_id"])
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of 0.98 or more."""
    return near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, look up their URLs, and summarize the records that are read back."""
    pages = load_table(spark, data_dir, "pages")
    archive_path = new_workspace_path(spark, "warc")
    index_path = new_workspace_path(spark, "index")
    write_index(write_archives(pages, archive_path), index_path)
    records = read_records(lookup_captures(pages, index_path), archive_path).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
    )
    records = stored(records, "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = revisits.drop("payload_bytes", "payload_digest").join(
        originals.distinct(), "refers_to_record", "left"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (
        responses.withColumn("refers_to", F.lit(None).cast("long"))
        .select(columns)
        .union(resolved.select(columns))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the kinds in ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return detect_pii(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

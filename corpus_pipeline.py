"""Build a tokenised training mixture from raw documents: filter, deduplicate, mask PII, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. Documents
have doc_id, text, lang, source and n_chars. Extra columns pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillcast.llm.bpe import Tokenizer, decode_tokens, encode_texts
from rillcast.llm.jaccard import drop_near_duplicates
from rillcast.llm.mixing import mix_sources
from rillcast.llm.pii import mask_pii
from rillcast.llm.quality_rules import filter_quality_documents
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.session import build_session
from rillcast.sources.captures import load_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short or repetitive, or that match none of the corpus languages."""
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest doc_id in each group."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute n_chars. No documents are dropped."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same word count by downsampling large sources and upsampling small ones."""
    return mix_sources(docs).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token_ids, n_tokens and decoded_sha256 (the hash of the decoded tokens)."""
    tokenizer = Tokenizer()
    digest_col = "decoded_sha256"
    encoded_df = (
        encode_texts(docs, tokenizer)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .drop("text")
    )
    return decode_tokens(encoded_df, tokenizer, digest_col).withColumn(
        digest_col, F.sha2(digest_col, 256)
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("jaccard_join", deduplicate),
    ("personal_data", mask),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


@frees_intermediates
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

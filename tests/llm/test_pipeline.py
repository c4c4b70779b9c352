"""Test the corpus pipeline end to end, and the queries on empty tables. All PII is synthetic."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from rillcast.llm import queries
from rillcast.llm.bpe import Tokenizer
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_prose(0, 200)
    pii_text = f"{generate_prose(1, 100)} Write to jo@example.com"
    texts = [
        original,
        replace_random_words(original, 0, 1),
        pii_text,
        generate_prose(2, 200).upper(),
        generate_prose(3, 3000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, "en", None, None) for n, text in enumerate(texts)]
    rows += [
        rows[2],
        *((n, generate_prose(n, 100), "en", "large", None) for n in range(100, 200)),
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    docs.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        len(
            [
                name
                for name in set(os.listdir(checkpoint_dir)) - entries_before
                if ".zip" not in name
            ]
        )
        == 1
    )
    assert set(result.columns) == {
        *docs.columns,
        "token_ids",
        "n_tokens",
        "decoded_sha256",
    } - {"text"}
    output_rows = result.collect()
    repeats = Counter(row.doc_id for row in output_rows if row.source is None)
    # Two weights with 0.99 bits of entropy are 0.559 and 0.441, and 0.559 of the 13,303 words left is 74 documents.
    assert (
        set(repeats) == {0, 2, 4}
        and sum(row.source == "large" for row in output_rows) == 74
    )
    masked = next(row for row in output_rows if row.doc_id == 2)
    (text,) = Tokenizer().decode(pa.array([masked.token_ids])).to_pylist()
    assert text == pii_text.replace(
        "jo@example.com", "<EMAIL>"
    ) and masked.n_chars == len(text)


def test_encode_stage_round_trips_text(spark):
    texts = [generate_prose(0, 3000), "a<|endoftext|>b", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts).withColumnRenamed("source", "decoded")
    expected = [
        (n, hashlib.sha256((text or "").encode()).hexdigest(), "web")
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        corpus_pipeline.encode(spark, docs, "").select(
            "doc_id", "decoded_sha256", "decoded"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tables_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "embeddings", "pages"):
        spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").limit(
            0
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity,
        queries.bpe_round_trip,
        queries.quality_classifier,
        queries.lattice_likelihood,
        queries.embedding_dedup,
        queries.warc_round_trip,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []

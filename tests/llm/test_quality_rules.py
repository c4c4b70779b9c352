"""Test the quality rules against pure-Python reference counts and synthetic low-quality text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillcast.llm.quality_rules import (
    apply_rules,
    jensen_shannon_distance,
    filter_quality_documents,
)
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def compute_baseline_counts(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if frequencies[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 50 or 100 * n_repeated > 50 * len(words)


def to_cyrillic(text: str) -> str:
    latin = "abcdefghijklmnopqrstuvwxyz"
    cyrillic = "абцдефгхийклмнопщрстувшжыз"
    return text.translate(
        str.maketrans(latin + latin.upper(), cyrillic + cyrillic.upper())
    )


def long_words(seed: int) -> str:
    return " ".join(word for word in generate_prose(seed, 900).split() if len(word) > 5)


def assert_keeps_only_valid_documents(
    spark, valid_rows: list[tuple], invalid_rows: list[tuple]
) -> None:
    assert_rows_equal(
        filter_quality_documents(
            frame(spark, valid_rows + invalid_rows, "text string, lang string")
        ),
        valid_rows,
    )


def test_baseline_counts_match_reference(spark):
    rng, parts = random.Random(0), [
        "a ",
        "A ",
        "b ",
        "é😀",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
        "#|",
        "c ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    half_repeated = " ".join(map(str, [*range(45), *range(15)]))
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
        half_repeated,
        f"{half_repeated} 15",
        generate_prose(1, 49),
        generate_prose(1, 50),
    ]
    actual = apply_rules(
        with_conflicting_columns(documents(spark, texts)), keep=["doc_id"]
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows_equal(
        actual.select("doc.doc_id", *columns),
        [(n, *compute_baseline_counts(text or "")) for n, text in enumerate(texts)],
    )
    assert actual.filter("base_failed AND kept").isEmpty()


def test_keeps_only_prose_when_low_quality_duplicates_are_the_majority(spark):
    valid_rows = [(generate_prose(seed, 60 + 10 * seed), "en") for seed in range(30)]
    valid_rows += [
        (generate_prose(30), None),
        (to_cyrillic(generate_prose(31, 60)), "ru"),
    ]
    # The low-quality texts are synthetic. The numbered list is about 25% digits, so it fails under any language tag.
    numbered = [
        (" ".join(f"слово{n}" for n in range(60)), lang) for lang in ("ru", "en", None)
    ]
    keywords = " ".join(
        word for word in generate_prose(40, 900).split() if len(word) > 5
    )
    invalid_texts = [
        generate_prose(41, 200).upper(),
        keywords,
        None,
        *[generate_prose(42, 200).replace(" ", " ### ")] * 100,
    ]
    tagged = valid_rows + numbered + [(text, "en") for text in invalid_texts]
    rows = [(n, text, lang, None, None) for n, (text, lang) in enumerate(tagged)]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    filtered = filter_quality_documents(docs)
    assert filtered.columns == docs.columns
    assert_rows_equal(filtered.select("text", "lang"), valid_rows)


def test_language_tag_without_reference_falls_back_to_nearest(spark):
    german = {
        "the": "der",
        "of": "von",
        "and": "und",
        "to": "zu",
        "a": "ein",
        "is": "ist",
        "that": "das",
        "it": "die",
    }
    valid_rows = [(generate_prose(seed, 200), "en") for seed in range(12)] + [
        (generate_prose(12), "en-US"),
        (to_cyrillic(generate_prose(13, 200)), "ru"),
    ]
    valid_rows += [
        (
            " ".join(
                german.get(word, word) for word in generate_prose(14, 400).split()
            ),
            "de",
        )
    ]
    # The corrupted texts are synthetic.
    corrupted = [
        generate_prose(20, 200).upper(),
        generate_prose(21, 200).replace(" ", " ### "),
    ]
    invalid_rows = [
        (text, lang) for text in corrupted for lang in ("it", "EN", "en-US", "de", "")
    ]
    assert_keeps_only_valid_documents(
        spark,
        valid_rows,
        invalid_rows + [(long_words(22), lang) for lang in ("EN", "en_GB", "de")],
    )


def test_language_without_word_list_gets_isolated_reference(spark):
    unspaced = [
        to_cyrillic(generate_prose(seed, 900))
        .replace(" ", "")
        .replace(".", "。、。、。、。、 ")
        for seed in range(20, 32)
    ]
    valid_rows = [(generate_prose(seed, 200), "en") for seed in range(12)] + [
        (text, "xx") for text in unspaced
    ]
    # The language and the corrupted texts are synthetic.
    invalid_rows = [
        (to_cyrillic(generate_prose(40, 200)).upper(), "xx"),
        (long_words(41), "en"),
        (long_words(42), None),
    ]
    assert_keeps_only_valid_documents(spark, valid_rows, invalid_rows)


def test_languages_with_few_documents_share_pooled_reference(spark):
    valid_rows = [
        (generate_prose(seed, 200), ("en", "it", None)[seed % 3]) for seed in range(18)
    ]
    # The corrupted texts are synthetic.
    assert_keeps_only_valid_documents(
        spark,
        valid_rows,
        [(generate_prose(20, 200).upper(), lang) for lang in ("en", "it", None)],
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    distances = [
        jensen_shannon_distance(F.lit(counts), [1.0, 0.0])
        for counts in ([5, 0], [3, 3], [0, 2])
    ]
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (0, 0.311278**0.5, 1)
    )

"""Test PII detection and masking, with plain regexes as the baseline. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from rillcast.llm.pii import detect_pii, mask_pii
from rillcast.llm.queries import personal_data
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(number: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def expected_report(text: str) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in PII_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_baseline_spans_match_reference_regexes_without_udfs_or_shuffle(
    spark, tmp_path, capsys
):
    parts = [
        *"@.. -+_(0\x01😀\n",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "4111 1111 1111 1111",
        "+1 555 0100 12",
        "version ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000255.0.00.9",
        "7" * 4000,
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
    ]
    texts += ["é a@b.c 10.0.0.1, " * 5000]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = personal_data(spark, str(tmp_path))
    assert_rows_equal(
        report.drop("spans"),
        [(n, *expected_report(text or "")) for n, text in enumerate(texts)],
    )
    report.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_detection_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "SSN: 219-09-9999": [("ssn", 0.75)],
        "SSN: 666-09-9999": [],
        "part 219-09-9999": [],
        "(212) 555-0100 is my phone": [("local_phone", 0.75)],
        "212 555 0100": [],
        "call +1 (212) 555-0100": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    actual = detect_pii(documents(spark, cases)).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in actual
    } == cases


def test_context_window_spans_forty_characters_across_adjacent_matches(spark):
    # The numbers are synthetic.
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: <SSN>, <SSN>",
        "phone 212-555-0100 or 212-555-0101": "phone <LOCAL_PHONE> or <LOCAL_PHONE>",
        "212-555-0100 or 212-555-0101 by phone": "<LOCAL_PHONE> or <LOCAL_PHONE> by phone",
        f"é SSN 123-45-6789{'😀' * 25}234-56-7890": f"é SSN <SSN>{'😀' * 25}<SSN>",
        f"é SSN 123-45-6789{'😀' * 26}234-56-7890": f"é SSN <SSN>{'😀' * 26}234-56-7890",
        f"123-45-6789{'😀' * 25}234-56-7890 SSN é": f"<SSN>{'😀' * 25}<SSN> SSN é",
        f"123-45-6789{'😀' * 26}234-56-7890 SSN é": f"123-45-6789{'😀' * 26}<SSN> SSN é",
    }
    assert_rows_equal(
        mask_pii(documents(spark, cases)).select("doc_id", "text"),
        enumerate(cases.values()),
    )


def test_masking_replaces_only_pii_spans(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "\ufeff😀 jo@example.com\ufeff and 4111-1111-1111-1111": "\ufeff😀 <EMAIL>\ufeff and <CARD>",
        "root@10.0.0.1.example.com!": "<EMAIL>!",
        "+1 555 0100 123@example.com\x01": "<PHONE>\x01",
        "é a@b.c," * 600: "é <EMAIL>," * 600,
    }
    docs = with_conflicting_columns(documents(spark, cases))
    masked = mask_pii(docs)
    assert masked.columns == docs.columns
    assert_rows_equal(masked.select("doc_id", "text"), enumerate(cases.values()))

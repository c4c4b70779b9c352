"""Round-trip tests for WARC archives and their capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from rillcast.llm.capture_index import lookup_captures, url_key, write_index
from rillcast.llm.queries import warc_round_trip
from rillcast.llm.warc import read_records, write_archives
from tests.builders import frame
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/A?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://example.org/a b\r\né", "org,example)/a%20b%0d%0a%c3%a9"),
        ("No URL", "no%20url"),
        (None, "about:blank"),
    ],
)
def test_url_key_starts_with_reversed_host(url, key):
    assert url_key(url) == key


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits_of_min_id(
    spark, tmp_path
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "é" * 3_000_000,
        *["same"] * 30,
    ]
    urls = [
        None,
        "",
        "http://example.org/",
        "http://example.org/x\r\nWARC-Type: revisit",
        "http://[bad",
    ]
    pages = [(100 - n, urls[n % 5], html) for n, html in enumerate(bodies)]
    pages += [pages[3], pages[20], (None, None, "same")]
    with_conflicting_columns(frame(spark, pages, PAGES_SCHEMA)).repartition(
        3
    ).write.parquet(f"{tmp_path}/pages.parquet")

    def expected_row(page_id: int | None, html: str) -> tuple:
        min_id = min(
            n
            for n, _, other_html in pages
            if (other_html or "") == html and n is not None
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            *(("response", None) if page_id == min_id else ("revisit", min_id)),
        )

    assert_rows_equal(
        warc_round_trip(spark, str(tmp_path)),
        [expected_row(n, html or "") for n, _, html in pages],
    )


def test_lookup_reads_only_matching_blocks_and_finds_hot_url_across_shards(
    spark, tmp_path
):
    urls = [f"http://site{n % 9}.example/{n}" for n in range(200)] + [
        "http://site4.example/hot"
    ] * 100
    pages = frame(
        spark, [(n, url, f"<p>{n}</p>") for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    archive_dir = tmp_path / "my archives"
    index_dir = tmp_path / "index"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_index(
            write_archives(pages, str(archive_dir), archive_bytes=5000),
            str(index_dir),
            block_lines=7,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    contents = [gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()]
    assert (
        len(contents) > 10
        and sum(content.count(b"WARC/1.1\r\n") for content in contents) == 300
    )
    shards = json.loads((index_dir / "shards.json").read_text())["shards"]
    assert (
        sum(
            min_key <= "example,site4)/hot" <= max_key
            for min_key, max_key, *_ in shards
        )
        > 2
    )

    # Deliberately corrupt the first block. Lookups for other sites must be unaffected.
    with (index_dir / shards[0][2]).open("r+b") as shard:
        shard.write(b"damaged")

    def lookup_page_ids(*query_urls: str, prefix: bool = False) -> list[int]:
        captures = lookup_captures(
            frame(spark, [(url,) for url in query_urls], "url string"),
            str(index_dir),
            prefix,
        )
        records = read_records(captures, str(archive_dir)).collect()
        assert all(
            record.payload == f"<p>{record.page_id}</p>".encode() for record in records
        )
        return sorted(record.page_id for record in records)

    assert lookup_page_ids(
        "HTTPS://www.site4.example/hot", "http://site4.example/4", "http://none/"
    ) == [4, *range(200, 300)]
    assert lookup_page_ids("http://site7.example/", prefix=True) == list(
        range(7, 200, 9)
    )

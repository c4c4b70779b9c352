"""A two-level index that maps URLs to capture locations in WARC archives.

Captures are sorted by a key that starts with the reversed host, which keeps a site's pages contiguous, and are written
as lines in compressed blocks. Each task writes one shard of blocks, followed by a sparse block index with the first and
last key of each block. A lookup finds the candidate shards, binary-searches their block indexes, and reads only the
blocks that may contain the key.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from rillcast.llm.expressions import text_or_empty
from rillcast.llm.members import MemberWriter, resolve_folder_uri, open_members
from rillcast.llm.steps import frees_intermediates, stored
from rillcast.llm.warc import target_uri
from rillcast.llm.workers import map_rows
from rillcast.storage.filesystem import FileSystem

BLOCK_LINES = 1000
_SHARD_MANIFEST = "shards.json"
_LOCATION_COLUMNS = ("url", "file", "offset", "length")
_LOCATION_SCHEMA = "url string, file string, offset long, length long"
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^]/]*]|[^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
# Keys are printable ASCII, so appending this character gives an upper bound for a prefix scan.
_MAX_KEY_CHAR = "\x7f"


def url_key(url: str | None) -> str:
    """Turn ``https://www.Example.org/a?y=2&x=1#top`` into ``org,example)/a?x=1&y=2``; lower-case any other text."""
    normalized_url = target_uri(url).lower()
    if not (match := _URL_PATTERN.match(normalized_url)):
        return normalized_url
    host, port, path, query = match.groups("")
    reversed_host = ",".join(reversed(host.removeprefix("www.").rstrip(".").split(".")))
    port = "" if port in ("", "80", "443") else f":{port}"
    return f"{reversed_host}{port}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


@frees_intermediates
def write_index(
    captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of all captures (url, file, offset, length). The folder must not already contain an index.

    Rows are sorted by key, file and offset, so the captures of a hot URL are spread across multiple shards.
    """
    uri = resolve_folder_uri(captures.sparkSession, folder)

    def add_url_keys(rows: Iterator[dict]) -> Iterator[dict]:
        return (row | {"key": url_key(row["url"])} for row in rows)

    def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            shard_rows = chain([first_row], rows)
            block_index = []
            with MemberWriter(uri, ".cdx.gz") as writer:
                while block := list(islice(shard_rows, block_lines)):
                    content = "".join(
                        "{key} {url} {file} {offset} {length}\n".format(**row)
                        for row in block
                    )
                    block_index.append(
                        (
                            block[0]["key"],
                            block[-1]["key"],
                            *writer.add(content.encode()),
                        )
                    )
                offset, length = writer.add(json.dumps(block_index).encode())
            yield dict(
                first=block_index[0][0],
                last=block_index[-1][1],
                name=writer.name,
                offset=offset,
                length=length,
            )

    keyed_df = stored(
        map_rows(
            captures.select(*_LOCATION_COLUMNS),
            add_url_keys,
            f"key string, {_LOCATION_SCHEMA}",
        ),
        "keys",
    )
    manifest_schema = "first string, last string, name string, offset long, length long"
    # Each non-empty partition of the sorted data produces one shard.
    shards = map_rows(
        keyed_df.orderBy("key", "file", "offset"), write_shard, manifest_schema
    ).collect()
    FileSystem(captures.sparkSession, folder).write_json(
        f"{folder}/{_SHARD_MANIFEST}", {"shards": sorted(shards)}
    )


def lookup_captures(urls_df: DataFrame, folder: str, prefix: bool = False) -> DataFrame:
    """Return (key, url, file, offset, length) for each capture whose key matches that of a ``url`` in ``urls_df``.

    With ``prefix``, keys are matched by prefix, so ``http://example.org/`` matches the whole site. Lookups are
    deduplicated by key. A null URL matches pages captured without a URL, and an unknown URL returns no rows.
    """
    shards = FileSystem(urls_df.sparkSession, folder).read_json(
        f"{folder}/{_SHARD_MANIFEST}"
    )["shards"]
    uri = resolve_folder_uri(urls_df.sparkSession, folder)
    suffix = _MAX_KEY_CHAR if prefix else ""

    def route_to_shards(rows: Iterator[dict]) -> Iterator[dict]:
        for key in (url_key(row["url"]) for row in rows):
            yield from (
                {"shard": shard_id, "key": key}
                for shard_id in _find_overlapping_entries(shards, key, key + suffix)
            )

    def search_shards(rows: Iterator[dict]) -> Iterator[dict]:
        for shard_id, lookup_rows in groupby(rows, itemgetter("shard")):
            yield from _search_shard(
                uri, *shards[shard_id][2:], (row["key"] for row in lookup_rows), suffix
            )

    lookup_df = urls_df.select(text_or_empty("url").alias("url"))
    routed_df = stored(
        map_rows(lookup_df, route_to_shards, "shard int, key string").distinct(),
        "lookups",
    )
    return map_rows(
        routed_df.orderBy("shard", "key"),
        search_shards,
        f"key string, {_LOCATION_SCHEMA}",
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> range:
    """Binary-search sorted (first key, last key, ...) entries for the indices of those overlapping ``[low, high]``."""
    return range(
        bisect_left(entries, low, key=itemgetter(1)),
        bisect_right(entries, high, key=itemgetter(0)),
    )


def _search_shard(
    uri: str, name: str, offset: int, length: int, keys: Iterator[str], suffix: str
) -> Iterator[dict]:
    with open_members(uri, name) as read_member:
        block_index = json.loads(read_member(offset, length))

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[list[str]]:
            return [
                line.split(" ")
                for line in read_member(*block_index[block_id][2:])
                .decode()
                .splitlines()
            ]

        for key in keys:
            for rows in map(
                read_block, _find_overlapping_entries(block_index, key, key + suffix)
            ):
                start = bisect_left(rows, key, key=itemgetter(0))
                for _, url, file, warc_offset, warc_length in rows[
                    start : bisect_right(rows, key + suffix, key=itemgetter(0))
                ]:
                    yield dict(
                        key=key,
                        url=url,
                        file=file,
                        offset=int(warc_offset),
                        length=int(warc_length),
                    )

"""Read and write web archives in the WARC 1.1 format.

I/O goes through Spark's text data source, so archives can use any storage that Spark supports,
files are committed like any other output, and compressed files are streamed rather than loaded.
"""

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierwright.llm.batches import CHUNK_BYTES, chunks
from tierwright.llm.documents import nest_columns, number_duplicates
from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.session import map_concurrently
from tierwright.sources import files
from tierwright.sources.scratch import temporary_folder

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"
# Header fields extracted into dedicated columns, keyed by column name.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "header": pa.string(),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_MAX_MEMBER_BYTES = (1 << 24) - 1


def write_archives(
    pages: DataFrame, path: str, fetched_at: datetime, compression_level: int = 3
) -> None:
    """Write `page_id`, `url` and `html` to a new directory of `.warc.gz` files, gzipped per record.

    Each row produces a request, a response and a metadata record holding its page ID, all dated
    `fetched_at` in UTC. Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: the
    smallest ID (nulls last) keeps the response, and the others get a revisit record that refers
    to it. This also applies to duplicate rows.

    Null HTML becomes an empty payload. A missing URL becomes `about:blank`, and spaces, tabs and
    line breaks in a URL are percent-encoded.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["response"])
        ):
            captures = zip(*(column.to_pylist() for column in chunk.columns))
            compressed = [
                b"".join(_gzip_record(record, compression_level) for record in capture)
                for capture in captures
            ]
            yield pa.record_batch({"value": [data[:-1] for data in compressed]})

    spark = pages.sparkSession
    with temporary_folder(spark) as scratch_dir:
        records = _format_records(_with_original_keys(pages, scratch_dir), fetched_at)
        # A gzip member holding under 16 MiB ends in a zero byte. It is stripped above, and the
        # writer restores it as the line separator.
        lines = records.mapInArrow(compress_batches, "value binary").select(
            F.col("value").cast("string")
        )
        lines.write.text(path, compression="none", lineSep="\0")
    part_files = [
        name for name in files.list_names(spark, path) if name.endswith(".txt")
    ]
    stems = [f"{path}/{name.removesuffix('.txt')}" for name in part_files]
    map_concurrently(
        spark, lambda stem: files.move(spark, f"{stem}.txt", f"{stem}.warc.gz"), stems
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path` into one `RECORD_SCHEMA` row per record.

    `offset` is in uncompressed bytes. The block of an HTTP record is split into `http_header` and
    `payload`; any other block goes entirely into `payload`. Malformed data produces a row with an
    `error`, and parsing resumes at the next record. Each file is read by a single task, and
    uncompressed files are loaded fully into memory.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["file"].to_pylist(), batch["piece"]) for batch in batches
        )
        records, buffered_bytes = [], 0
        for file, file_rows in groupby(rows, itemgetter(0)):
            for record in _parse_records(fragment.as_py() for _, fragment in file_rows):
                records.append({"file": file, **record})
                if (
                    buffered_bytes := buffered_bytes + len(record["payload"]) + 512
                ) >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    def read_fragments(pattern: str, **options) -> DataFrame:
        text = spark.read.text(
            path, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("value").cast("binary").alias("piece"),
        )

    fragments = read_fragments("*.warc.gz", lineSep=_MAGIC.decode()).union(
        read_fragments("*.warc", wholetext=True)
    )
    return fragments.mapInArrow(parse_batches, from_arrow_schema(RECORD_SCHEMA))


def _with_original_keys(pages: DataFrame, scratch_dir: str) -> DataFrame:
    """Nest each page in a struct and add a unique (`key`, `repeat`) pair.

    For deduplicated payloads, `original` is the key of the page that keeps the response.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("body"))
    key = F.struct(
        F.isnull("page_id").alias("no_id"),
        F.col("page_id").cast("long"),
        F.xxhash64("url").alias("url_hash"),
        F.unhex(F.sha2("body", 256)).alias("digest"),
    )
    keys = materialize(
        pages.select(key.alias("key"), F.length("body").alias("bytes")), scratch_dir
    )
    duplicate_keys = keys.groupBy("key").count().where(F.col("count") > 1)
    originals = (
        keys.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("key.digest")
        .agg(F.min("key").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("original")
    )
    return number_duplicates(
        nest_columns(pages, key=key), materialize(duplicate_keys, scratch_dir)
    ).join(
        broadcast_if_small(materialize(originals, scratch_dir)),
        F.col("key.digest") == F.col("original.digest"),
        "left",
    )


def _format_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    def build_id_prefix(key_column: str, occurrence: Column) -> Column:
        digest = F.md5(
            F.to_json(
                F.struct(F.col(key_column).alias("page"), occurrence.alias("repeat"))
            )
        )
        uuid_substitution = r"(.{8})(.{4}).(.{3}).(.{3})(.{11}).", "$1-$2-8$3-8$4-$5"
        return F.concat(
            F.lit("<urn:uuid:"), F.regexp_replace(digest, *uuid_substitution)
        )

    url = F.coalesce(F.nullif("row.url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    is_duplicate = (F.col("original") != F.col("key")) | (F.col("repeat") > 1)
    original_id_prefix = F.when(
        F.isnotnull("original") & is_duplicate, build_id_prefix("original", F.lit(1))
    )
    pages = pages.withColumns(
        {
            "url": url,
            "stem": build_id_prefix("key", F.col("repeat")),
            "revisited": original_id_prefix,
        }
    )
    # The three record IDs of a capture differ only in their last digit.
    record_ids = [F.concat("stem", F.lit(f"{digit}>")) for digit in range(3)]
    is_revisit = F.isnotnull("revisited")

    def build_record(
        record_type, record_id: Column, fields: dict, *block: Column
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": F.col("url"),
            **fields,
            "Content-Length": sum(F.octet_length(part) for part in block),
        }
        parts = _format_header(F.lit("WARC/1.1"), fields), *block, F.lit(_BLANK_LINE)
        return F.concat(*(part.cast("binary") for part in parts))

    request = build_record(
        "request",
        record_ids[0],
        {
            "WARC-Concurrent-To": record_ids[1],
            "Content-Type": "application/http;msgtype=request",
        },
        _format_header(
            F.concat(
                F.lit("GET "), F.substring_index("url", "#", 1), F.lit(" HTTP/1.1")
            ),
            {"Host": F.regexp_extract("url", "//([^/?#]*)", 1)},
        ),
    )
    response = build_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        record_ids[1],
        {
            "WARC-Payload-Digest": F.concat(
                F.lit("sha256:"), F.lower(F.hex("key.digest"))
            ),
            "WARC-Refers-To": F.concat("revisited", F.lit("1>")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "Content-Type": "application/http;msgtype=response",
        },
        _format_header(
            F.lit("HTTP/1.1 200 OK"),
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": F.length("row.body"),
            },
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("row.body")),
    )
    metadata = build_record(
        "metadata",
        record_ids[2],
        {
            "WARC-Concurrent-To": record_ids[1],
            "Content-Type": "application/warc-fields",
        },
        _format_field_lines({PAGE_ID_FIELD: F.col("row.page_id")}),
    )
    return pages.select(request, response, metadata).toDF(
        "request", "response", "metadata"
    )


def _format_field_lines(fields: dict) -> Column:
    """Format each non-null field as a `name: value` line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    ]
    return F.concat_ws("", *lines)


def _format_header(start_line: Column, fields: dict) -> Column:
    return F.concat(
        start_line, F.lit("\r\n"), _format_field_lines(fields), F.lit("\r\n")
    )


def _gzip_record(record: bytes, compression_level: int) -> bytes:
    parts = (
        record[start : start + _MAX_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(part, compression_level, mtime=0) for part in parts)


def _parse_records(fragments: Iterable[bytes]) -> Iterator[dict]:
    """Parse one file's records from fragments split on `_MAGIC`, which may also occur in payloads."""
    fragments = iter(fragments)
    buffer, offset = bytearray(next(fragments)), 0

    def fill_buffer(min_size: int) -> bool:
        while (
            len(buffer) < min_size and (fragment := next(fragments, None)) is not None
        ):
            buffer.extend(_MAGIC + fragment)
        return len(buffer) >= min_size

    def find_header_end() -> int:
        search_start = 0
        while (index := buffer.find(_BLANK_LINE, search_start)) < 0:
            if not fill_buffer((search_start := len(buffer)) + 1):
                return 0
        return index + len(_BLANK_LINE)

    while fill_buffer(1):
        start = find_header_end()
        header = buffer[:start].decode(errors="replace")
        fields = _parse_fields(header)
        length = fields.get("content-length", [""])[0]
        if not (buffer.startswith(_MAGIC) and length.isdecimal() and len(length) < 19):
            error = "no valid record header"
        elif not fill_buffer((end := start + int(length)) + len(_BLANK_LINE)):
            error = "the file ends inside the record"
        elif not buffer.startswith(_BLANK_LINE, end):
            error = "the record does not end where its length says"
        else:
            error = None

        if error:
            size = index if (index := buffer.find(_MAGIC, 1)) > 0 else len(buffer)
            yield {"offset": offset, "payload": bytes(buffer[:size]), "error": error}
        else:
            size = end + len(_BLANK_LINE)
            yield {
                "offset": offset,
                "header": header,
                **_record_to_row(fields, buffer[start:end]),
            }
        del buffer[:size]
        offset += size


def _parse_fields(header: str) -> dict[str, list[str]]:
    """Map lowercase field names to their values, unfolding lines that start with a space or tab."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")[1:-2]:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip(" \t"))
    return fields


def _record_to_row(fields: dict[str, list[str]], block: bytearray) -> dict:
    columns = {
        column: fields[name][0] for column, name in FIELDS.items() if name in fields
    }
    if fields.get("content-type", [""])[0].lower().startswith("application/http"):
        http_header, _, block = block.partition(_BLANK_LINE)
        columns["http_header"] = http_header.decode(errors="replace")
    return {
        **columns,
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "payload": block,
    }

"""Read and write WARC 1.1 archives with a globally sorted capture index.

Each task writes its own ``.warc.gz`` files, one gzip member per record, and emits each file's CDXJ index
lines as a sorted run. The runs are merged by URL key and timestamp (see ``run_merge``). The index is written
last and serves as the file manifest, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    inline,
    isnull,
    left,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    regexp_replace,
    sha2,
    struct,
    translate,
    when,
)

from vaultwright.llm.batches import BATCH_BYTES, slice_by_size
from vaultwright.llm.frames import staged, text_bytes, join_lookup
from vaultwright.llm.run_merge import (
    BLOCK_SCHEMA,
    FAN_IN,
    merge_runs,
    split_run_into_blocks,
)
from vaultwright.llm.urls import sanitize_url, url_key
from vaultwright.operators.ordering import first_per_key
from vaultwright.operators.skew import lookup
from vaultwright.runtime import get_shuffle_partitions
from vaultwright.sources.files import Folder
from vaultwright.sources.tables import Table

MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 30

# Also roll over to a new file when the index lines reach this size, since the task sorts them in memory.
RUN_BYTES = 32 << 20

# Split size for reads: records that start in the same byte range of a file are read by the same task.
READ_BYTES = 64 << 20

GZIP_LEVEL = 3
GZIP_WBITS = 16 + zlib.MAX_WBITS

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Schema of the JSON block that follows the URL key and timestamp in each index line.
CDXJ_FIELDS = Table(
    "fields",
    {
        "page_id": "bigint",
        "record_type": "string",
        "digest": "string",
        "filename": "string",
        "offset": "bigint",
        "length": "bigint",
    },
)
INDEX = CDXJ_FIELDS.named("index").plus(
    url_key="string", timestamp="string", part="bigint", position="bigint"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    fan_in: int = FAN_IN,
) -> None:
    """Write one record per ``(page_id, url, html)`` row, plus the index, to a folder with no existing archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest ``page_id`` (nulls last) is written as a response record and
    the rest as revisit records. Exact duplicate rows are written as identical records. The optional
    ``fetched_at`` column (UTC) sets the record date, which defaults to the Unix epoch if missing or null.
    A null URL is written as ``about:blank``. Other columns are ignored, and empty input produces an empty index.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists(INDEX.name):
        raise FileExistsError(f"{target.location} already holds an archive")
    captures = _prepare_captures(pages)
    dedup_candidates = captures.where(
        F.length("payload") >= min_revisit_bytes
    ).withColumn("unnamed", isnull("page_id"))
    first_per_digest = first_per_key(
        dedup_candidates,
        ["digest"],
        ["unnamed", "page_id", "record_id", "url", "date"],
        copies=count("*"),
    )
    duplicated_digests = first_per_digest.where("copies > 1").selectExpr(
        "digest AS key", "struct(record_id, url, date) AS original"
    )
    with staged(duplicated_digests, "originals") as originals:
        records = _serialize_records(join_lookup(captures, col("digest"), originals))
        runs = records.mapInArrow(
            partial(_write_warc_files, location=target.location, file_bytes=file_bytes),
            BLOCK_SCHEMA,
        )
        with merge_runs(runs, fan_in) as merged:
            lines = merged.rows.selectExpr(
                "part", "position", "posexplode(lines) AS (place, line)"
            )
            fields = lines.selectExpr(
                "part", "position + place AS position", "split(line, ' ', 3) AS field"
            )
            parsed = fields.selectExpr(
                "*", "field[0] AS url_key", "field[1] AS timestamp"
            )
            flattened = parsed.select(
                "*", inline(array(from_json(col("field")[2], CDXJ_FIELDS.ddl)))
            )
            INDEX.conform(flattened).write.parquet(f"{target.location}/{INDEX.name}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per capture. Ordering by ``part`` and ``position`` lists each URL key's captures oldest first."""
    return INDEX.read_unchecked(spark, [f"{folder}/{INDEX.name}"])


def read_warc(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read WARC records, optionally filtered by a predicate on the index. A corrupt record fails the job.

    Returns ``page_id``, ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``refers_to`` (a record ID)
    and ``payload`` (null for a revisit), along with ``url_key``, ``part`` and ``position`` from the index.
    """
    index = (
        read_index(spark, folder)
        if where is None
        else read_index(spark, folder).where(where)
    )
    index_entries = index.select(
        "url_key", "part", "position", "filename", "offset", "length"
    )
    partitioned = index_entries.repartition(
        get_shuffle_partitions(spark), "filename", expr(f"offset div {READ_BYTES}")
    )
    records = partitioned.sortWithinPartitions("filename", "offset").mapInArrow(
        partial(_read_records, location=Folder(spark, folder).location),
        "url_key string, part bigint, position bigint, headers map<string, string>, payload binary",
    )
    return records.selectExpr(
        "bigint(headers['WARC-Page-ID']) AS page_id",
        "headers['WARC-Record-ID'] AS record_id",
        "headers['WARC-Type'] AS record_type",
        "headers['WARC-Target-URI'] AS url",
        "CAST(left(headers['WARC-Date'], 19) AS timestamp_ntz) AS fetched_at",
        "headers['WARC-Refers-To'] AS refers_to",
        "if(headers['WARC-Type'] = 'response', payload, NULL) AS payload",
        "url_key",
        "part",
        "position",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from its original response, whose page ID is added as ``original_page_id``."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.groupBy("record_id").agg(
        any_value(struct("page_id", *columns))
    )
    resolved = lookup(
        revisits, originals.toDF("refers_to", "original"), ["refers_to"]
    ).withColumns(
        {
            "original_page_id": col("original.page_id"),
            **{name: col("original")[name] for name in columns},
        }
    )
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _prepare_captures(pages: DataFrame) -> DataFrame:
    fetched_at = col("fetched_at") if "fetched_at" in pages.columns else lit(None)
    timestamp_str = left(
        fetched_at.cast("string").try_cast("timestamp_ntz").cast("string"), lit(19)
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(
            nullif(sanitize_url(make_valid_utf8("url")), lit("")), lit(UNKNOWN_URL)
        ),
        coalesce(
            concat(translate(timestamp_str, " ", "T"), lit("Z")), lit(UNKNOWN_DATE)
        ),
        sha2(text_bytes("html"), 256),
        text_bytes("html"),
    ).toDF("page_id", "url", "date", "digest", "payload")
    # Use a deterministic, name-based UUID so that a retried task writes identical records.
    record_hash = md5(concat_ws(" ", "digest", "date", "url", "page_id"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _serialize_records(captures: DataFrame) -> DataFrame:
    """Serialize each capture to WARC record bytes, along with the leading fields of its index line."""
    original = when(col("original.record_id") != col("record_id"), col("original"))
    captures = captures.withColumn("original", original)
    is_revisit = col("original").isNotNull()
    record_type = when(is_revisit, "revisit").otherwise("response")
    payload = when(is_revisit, b"").otherwise(col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": record_type,
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("url"),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": col("original.date"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(payload),
        },
    )
    return captures.select(
        concat_ws(" ", url_key(col("url")), translate("date", "-:TZ", "")).alias(
            "sort_key"
        ),
        "page_id",
        record_type.alias("record_type"),
        "digest",
        concat(warc_header, http_header, payload, lit(BLANK_LINE)).alias("record"),
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF)).cast("binary")


def _write_warc_files(
    batches: Iterator[pa.RecordBatch], location: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(location)
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_row in rows:
        fs.create_dir(folder)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        index_lines = []
        offset = 0
        run_bytes = 0
        with fs.open_output_stream(
            f"{folder}/{filename}", compression=None, buffer_size=BATCH_BYTES
        ) as output:
            for row in chain([first_row], rows):
                member, sort_key = zlib.compress(
                    row.pop("record"), GZIP_LEVEL, GZIP_WBITS
                ), row.pop("sort_key")
                output.write(member)
                index_lines.append(
                    f"{sort_key} {json.dumps(dict(row, filename=filename, offset=offset, length=len(member)))}"
                )
                offset, run_bytes = offset + len(member), run_bytes + len(
                    index_lines[-1]
                )
                if offset >= file_bytes or run_bytes >= RUN_BYTES:
                    break
        yield from split_run_into_blocks(filename, sorted(index_lines))


def _read_records(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    (fs, folder), current_filename = _resolve_file_system(location), None
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["length"].to_numpy(), BATCH_BYTES)
    )
    with ExitStack() as stack:
        for chunk in chunks:
            records = []
            for filename, offset, length in zip(
                *chunk.select(["filename", "offset", "length"]).to_pydict().values()
            ):
                if filename != current_filename:
                    stack.close()
                    source, current_filename = (
                        stack.enter_context(fs.open_input_file(f"{folder}/{filename}")),
                        filename,
                    )
                records.append(
                    _parse_record(
                        zlib.decompress(source.read_at(length, offset), GZIP_WBITS)
                    )
                )
            headers, payloads = zip(*records)
            output_batch = chunk.select(["url_key", "part", "position"])
            output_batch = output_batch.append_column(
                "headers", pa.array(headers, pa.map_(pa.string(), pa.string()))
            )
            yield output_batch.append_column("payload", pa.array(payloads, pa.binary()))


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP payload."""
    header, _, body = record.partition(BLANK_LINE)
    version, *lines = header.decode().split(CRLF)
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[content_length:] != BLANK_LINE:
        raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
    return fields, body[body.index(BLANK_LINE) + len(BLANK_LINE) : content_length]


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )

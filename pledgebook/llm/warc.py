"""Write pages to WARC archives and read them back, tolerating corrupt files."""

from __future__ import annotations

import datetime as dt
import re
import string
import uuid
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    rebatch_by_size,
    map_to_rows,
    get_binary_buffers,
    to_utf8_bytes,
)
from pledgebook.llm.warc_format import (
    GZIP_WBITS,
    CorruptRange,
    serialize_record,
    recover_records,
)
from pledgebook.operators.joins import lookup_join, salted_lookup_join
from pledgebook.sources.files import HadoopFileSystem
from pledgebook.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 * 2**20
COMPRESSION_LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = (
    "path string, start long, end long, gap_reason string, record_type string, record_id string,"
    " refers_to string, url string, page_id long, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) to ``*.warc.gz`` in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is stored
    as a response and the others as revisits of it. Duplicate rows produce identical records, and
    null ids sort last. Null html becomes an empty payload, a null url becomes ``about:blank``, and
    characters not allowed in a header are percent-encoded. Other columns are ignored.

    Spark's built-in writer commits the files, so task retries do not duplicate records. Archives
    roll over shortly after ``archive_bytes``, which bounds a reader's memory use.
    """
    df = pages.select(F.col("page_id").cast("long"), "url", to_utf8_bytes("html"))
    df = df.withColumn("digest", F.sha2("html", 256))
    originals = (
        df.filter(F.length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
    )
    duplicate_digests = materialize(originals.filter("copies > 1").drop("copies"))
    date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with_original_id = lookup_join(df, duplicate_digests, ["digest"], "page_id")
    row_bytes = min(archive_bytes, CHUNK_BYTES)
    members = map_to_rows(
        with_original_id, partial(_members, date, row_bytes), "members binary"
    )
    writer = members.select(F.col("members").cast("string")).write
    writer.option("maxRecordsPerFile", archive_bytes // row_bytes).text(
        output_dir, "none", "\0"
    )

    fs = HadoopFileSystem(pages.sparkSession)
    for name in fs.children(output_dir):
        if name.endswith(".txt"):
            fs.rename(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of WARC files into one row per valid record or corrupt byte range.

    Every row has ``path``, ``start`` and ``end``. A corrupt range has a ``gap_reason`` and its raw
    bytes as ``payload``. A record has ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``page_id`` and ``payload``. Empty files and directories produce no rows, and a leading
    byte-order mark is skipped and excluded from offsets. Archives are streamed and can be any
    size: a task holds only one record or gzip member at a time.
    """
    lines = _read_raw_lines(spark, input_dir, ".warc.gz").union(
        _read_raw_lines(spark, input_dir, ".warc")
    )
    return map_to_rows(lines, _parse_entries, _ENTRY_SCHEMA)


def quarantine(entries: DataFrame) -> DataFrame:
    """Select the corrupt byte ranges from the output of :func:`read_archives`."""
    corrupt_ranges = entries.filter("gap_reason IS NOT NULL")
    return corrupt_ranges.select(
        "path", "start", "end", "gap_reason", F.col("payload").alias("content")
    )


def build_payload_index(entries: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of the full payload read back for each response or revisit.

    A revisit takes both from its original response, and ``refers_to`` holds that response's
    ``page_id``. All three are null if the response is missing.
    """
    payload_metadata = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    captures = entries.filter("record_type IN ('response', 'revisit')").withColumn(
        "own", payload_metadata
    )
    records = materialize(
        captures.select("record_type", "record_id", "refers_to", "own")
    )
    responses, revisits = (
        records.filter(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.col("own").alias("full")
    )
    join_keys = ["refers_to"]
    resolved = salted_lookup_join(
        revisits, originals.dropDuplicates(join_keys), join_keys, "record_id"
    )
    return (
        responses.withColumn("full", F.col("own"))
        .unionByName(resolved)
        .select(
            "own.page_id",
            "full.payload_bytes",
            "full.payload_digest",
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("full.page_id")).alias(
                "refers_to"
            ),
        )
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    html: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a response, or as a revisit if it duplicates another page's payload."""
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": _make_record_id(original_id, digest) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEADER_TEMPLATE % len(html) + (b"" if is_revisit else html)
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _members(date: str, row_bytes: int, batches: Batches) -> Iterator[tuple]:
    """Compress each page into a gzip member and pack the members into rows.

    Each row omits its trailing zero byte, which the writer restores as the line separator. A member
    ends with the most significant byte of its uncompressed size. That byte is nonzero from 16 MiB,
    in which case an empty member is appended to supply the zero.
    """
    buffer = bytearray()
    for batch in rebatch_by_size(batches, "html"):
        for page in batch.to_pylist():
            buffer += zlib.compress(
                build_page_record(**page, date=date), COMPRESSION_LEVEL, GZIP_WBITS
            )
            if buffer[-1]:
                buffer += zlib.compress(b"", wbits=GZIP_WBITS)
            if len(buffer) >= row_bytes:
                yield (bytes(buffer[:-1]),)
                buffer.clear()
    if buffer:
        yield (bytes(buffer[:-1]),)


def _read_raw_lines(spark: SparkSession, input_dir: str, suffix: str) -> DataFrame:
    """Read each file's raw bytes, in order, as newline-terminated rows.

    Hadoop's pass-through codec prevents Spark from splitting or decompressing a file.
    Decompression would fail at the first corrupt gzip member.
    """
    codec = "org.apache.hadoop.io.compress.PassthroughCodec"
    # Shaded Hadoop builds rename this option, so read its name from the codec class.
    suffix_option = getattr(spark.sparkContext._jvm, codec).OPT_EXTENSION
    reader = spark.read.option("io.compression.codecs", codec).option(
        suffix_option, suffix
    )
    lines = reader.text(
        input_dir, lineSep="\n", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line")
    return lines.select("_metadata.file_path", "_metadata.file_size", line)


def _parse_entries(batches: Batches) -> Iterator[tuple]:
    header_names = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    for (path, size), chunks in groupby(_chunks(batches), itemgetter(0, 1)):
        for entry in recover_records(
            _restore_file_bytes(map(itemgetter(2), chunks), size)
        ):
            location = path, entry.start, entry.end
            if isinstance(entry, CorruptRange):
                yield *location, entry.reason, *[None] * 5, entry.content
            else:
                fields = entry.fields
                yield *location, None, *map(fields.get, header_names), _parse_page_id(
                    fields
                ), entry.payload


def _chunks(batches: Batches) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, file size and concatenated lines of each file in each batch."""
    for batch in batches:
        data, offsets = get_binary_buffers(batch["line"])
        ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in pairwise([0, *ends]):
            path, size = (
                batch[name][start].as_py() for name in ("file_path", "file_size")
            )
            yield path, size, data[offsets[start] : offsets[end]].tobytes()


def _restore_file_bytes(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Yield a file's chunks, keeping the final newline only if the file size shows it had one."""
    pending_byte = b""
    for chunk in chunks:
        yield from (pending_byte, chunk[:-1])
        pending_byte, size = chunk[-1:], size - len(chunk)
    if size in (0, len(BOM_UTF8)):
        yield pending_byte


def _parse_page_id(fields: dict[str, str]) -> int | None:
    raw_id = fields.get("page-id", "")
    is_long = re.fullmatch("-?[0-9]{1,19}", raw_id) and -(2**63) <= int(raw_id) < 2**63
    return int(raw_id) if is_long else None

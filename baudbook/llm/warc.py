"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record."""

import base64
import contextlib
import gzip
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from baudbook.operators.joins import join_lookup
from baudbook.operators.skew import ensure_min_parallelism
from baudbook.storage.folders import Folder
from baudbook.storage.scratch import materialize
from baudbook.storage.task_files import resolve_filesystem, whole_file

# WARC extension header that stores the page id.
PAGE_ID_HEADER = "warc-page-id"

RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "member_offset": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_RECORD_TERMINATOR = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_INFLATE_BYTES = 16 * 1024
_READ_AHEAD_BYTES = 4 * 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls
    last) becomes a response record and the others become revisit records. Rows that match on all
    three columns produce identical records. Null html becomes an empty payload and a null url
    becomes `about:blank`. Extra columns are ignored, and empty input produces an empty folder.
    The writer rolls over to a new file once the current one reaches `file_bytes`.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"
    )
    captures = ensure_min_parallelism(pages.select("page_id", "url", "html")).select(
        F.struct(
            F.isnull("page_id").alias("unnamed"), "page_id", url.alias("url")
        ).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    captures = join_lookup(
        captures, materialize(originals.drop("copies")), ["digest"], "left"
    )

    folder = Folder(pages.sparkSession, path)
    folder.create()
    write_partition = partial(
        _write_members, location=folder.path, file_bytes=file_bytes
    )
    # Sort deterministically so that a retried task writes the same files.
    records = captures.sortWithinPartitions("page", "digest").select(
        _format_record(warc_date).alias("record")
    )
    records.mapInArrow(write_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()
    folder.mark_complete()


def read_archives(
    spark: SparkSession, path: str, pattern: str = "*.warc.gz"
) -> DataFrame:
    """Read all archive records under a folder, scanning each file sequentially in a single task.

    The output follows `RECORD_SCHEMA`, with lowercase header names. `payload` is the record block
    without its HTTP headers, so it is empty for revisits. `status` is `ok`, `bad_digest`,
    `bad_framing`, `bad_gzip` or `truncated`. After an error, reading resumes at the next gzip
    member.
    """
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(Folder(spark, path).glob)
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `original`, a struct of `columns` from the record referenced by `refers_to`, or null.

    `records` is scanned three times, so it should be materialized.
    """
    referenced_ids = (
        records.where("refers_to IS NOT NULL").select("refers_to").distinct()
    )
    targets = records.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals = join_lookup(targets, materialize(referenced_ids), ["refers_to"], "semi")
    originals = materialize(originals.dropDuplicates(["refers_to"]))
    return join_lookup(records, originals, ["refers_to"], "left")


def _format_record(warc_date: str) -> Column:
    def build_record_id(page_col: str) -> Column:
        name_hash = F.md5(
            F.concat_ws(
                " ",
                F.lit(warc_date),
                f"{page_col}.page_id",
                f"{page_col}.url",
                "digest",
            )
        )
        uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.coalesce(F.col("page") != F.col("original"), F.lit(False))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    revisit_fields = {
        "WARC-Profile": F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "WARC-Refers-To": build_record_id("original"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.lit(warc_date),
    }
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Page-ID": F.col("page.page_id"),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    return F.concat(
        _format_header("WARC/1.1", warc_fields),
        block,
        F.lit(_RECORD_TERMINATOR.encode()),
    )


def _format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a header section, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(_RECORD_TERMINATOR)
    ).cast("binary")


def _write_members(
    batches: Iterator[pa.RecordBatch], location: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(location)
    records = (record for batch in batches for record in batch["record"])
    members = (
        gzip.compress(record.as_py(), compresslevel=6, mtime=0) for record in records
    )
    for file_idx, first_member in enumerate(members):
        file_path = (
            f"{root}/part-{TaskContext.get().partitionId():05d}-{file_idx:03d}.warc.gz"
        )
        with whole_file(file_system, file_path) as stream:
            bytes_written = stream.write(first_member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += stream.write(member)
    return iter(())


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be read further. The argument is the status to report."""


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the file's current offset, ending at the next member."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read1(
                _INFLATE_BYTES
            )
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise _CorruptMemberError("bad_gzip") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise _CorruptMemberError("truncated")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    buffer, buffered_bytes = [], 0
    for record in itertools.chain.from_iterable(map(_read_file, paths)):
        buffer.append(record)
        buffered_bytes += len(record.get("payload", b"")) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _read_file(path: str) -> Iterator[dict]:
    file_system, resolved_path = resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_file(resolved_path), _READ_AHEAD_BYTES
    ) as file:
        while file.read(1):
            offset = file.seek(-1, io.SEEK_CUR)
            source_metadata = {"file_path": path, "member_offset": offset}
            member = io.BufferedReader(_GzipMemberReader(file))
            try:
                while member.peek(1):
                    record = _read_record(member)
                    # Peeking past the last record makes zlib verify the member's checksum.
                    member.peek(1)
                    yield source_metadata | record
            except _CorruptMemberError as error:
                yield source_metadata | {"status": error.args[0]}
                _seek_member(file, offset + 1)


def _read_record(member: io.BufferedReader) -> dict:
    if member.read(5) != b"WARC/":
        raise _CorruptMemberError("bad_framing")
    member.readline()
    headers = _read_headers(member)
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal():
        raise _CorruptMemberError("bad_framing")
    block = _read_exactly(member, int(content_length))
    if member.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR.encode():
        raise _CorruptMemberError("bad_framing")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_RECORD_TERMINATOR.encode())[2] if is_http else block
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    digests_match = _digest_matches(headers.get("warc-block-digest"), block) and (
        not has_full_payload
        or _digest_matches(headers.get("warc-payload-digest"), payload)
    )
    return {
        "status": "ok" if digests_match else "bad_digest",
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }


def _read_headers(member: io.BufferedReader) -> dict[str, str]:
    """Parse headers up to the first empty line, joining folded lines and repeated fields."""
    headers, name = {}, None
    while line := member.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name is not None:
            headers[name] += f" {line.strip()}"
        else:
            field, _, value = line.partition(":")
            name, value = field.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_exactly(member: io.BufferedReader, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := member.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise _CorruptMemberError("bad_framing")
    return b"".join(chunks)


def _digest_matches(labelled_digest: str | None, content: bytes) -> bool:
    """Verify a hex or Base32 digest. Missing digests and unknown algorithms count as a match."""
    label, _, expected = (labelled_digest or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _seek_member(file: io.BufferedReader, offset: int) -> None:
    """Seek to the first gzip member at or after `offset` that starts with a record, or to EOF."""
    while file.seek(offset) and len(window := file.read(_INFLATE_BYTES)) >= len(
        _GZIP_MAGIC
    ):
        magic_idx = window.find(_GZIP_MAGIC)
        if magic_idx < 0:
            offset += len(window) - len(_GZIP_MAGIC) + 1
            continue
        file.seek(offset + magic_idx)
        with contextlib.suppress(_CorruptMemberError):
            if io.BufferedReader(_GzipMemberReader(file), 5).read(5) == b"WARC/":
                file.seek(offset + magic_idx)
                return
        offset += magic_idx + 1

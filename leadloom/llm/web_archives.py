"""Read and write WACZ web archives: ZIP files with WARC members stored without ZIP compression and a CDXJ index.

Archives are never extracted. Reading has three independently parallelized stages: list the ZIP directories, read
the index splits, and fetch the records by byte range. One large archive gets the same parallelism as many small ones.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import paths
from leadloom.llm import files
from leadloom.llm.columns import utf8_bytes
from leadloom.llm.key_filter import bloom_filtered_join
from leadloom.llm.tasks import iter_chunks, map_partitions
from leadloom.llm.warc_records import (
    PAGE_ID_FIELD,
    REVISIT_PROFILE,
    decode_record,
    encode_record,
    payload_digest,
)
from leadloom.llm.zip_directory import DEFLATED, STORED, ZipMember, list_members
from leadloom.operators.joins import lookup_join
from leadloom.session import parallelism
from leadloom.sources.outputs import publish
from leadloom.workspace import materialize

# Bytes of records that a task buffers for each output archive.
ARCHIVE_BYTES = 128 * 2**20
INDEX_SPLIT_BYTES = 4 * 2**20
# Records that start within the same byte range of this size are read by one task.
READ_RANGE_BYTES = 2**20
# Gaps between requested records up to this size are read through, which is cheaper than another request.
MAX_GAP_BYTES = 64 * 2**10

_WARC_NAME = re.compile(r"\.warc(\.gz)?$")
_INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
_WRITTEN_WARC = "archive/data.warc.gz"

_INDEX_SCHEMA = "path string, offset long, length long, url string, timestamp string, mime string, status string"
_RECORD_SCHEMA = (
    "path string, offset long, error string, record_type string, record_id string, refers_to_record string,"
    " url string, page_id long, payload_digest string, payload_bytes long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and publish the list of archives as ``<folder>/manifest``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) is written
    as a response and the others as revisits of it. Exact duplicates of that row are also written as responses. A null
    ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and invalid URL characters
    are percent-encoded. Other columns are ignored, and empty input produces no archives.
    """
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        utf8_bytes("html").alias("html"),
        F.unhex(F.sha2(utf8_bytes("html"), 256)).alias("content"),
    ).withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "content")))
    )
    first_record_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        records.where(F.length("html") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_record_id.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    records_with_refs = bloom_filtered_join(
        records, materialize(originals), "content"
    ).select(
        "page_id",
        "url",
        "html",
        "record_id",
        F.nullif("original", "record_id").alias("refers_to"),
    )
    write = partial(
        _write_partition,
        folder=paths.qualify_path(pages.sparkSession, f"{folder}/archives"),
        captured_at=(captured_at or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        ),
        archive_bytes=archive_bytes,
    )
    return publish(
        map_partitions(records_with_refs, write, "path string, n_records long"),
        f"{folder}/manifest",
    )


def _record_id(name: Column) -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    return F.regexp_replace(
        F.md5(name),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _write_partition(
    pages: Iterator[tuple], folder: str, captured_at: datetime, archive_bytes: int
) -> Iterator[tuple]:
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def encode_page(
        page_id: int, url: str, html: bytes, record_id: str, refers_to: str
    ) -> tuple[dict, bytes]:
        fields = {
            "WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;="),
            "WARC-Payload-Digest": f"sha1:{payload_digest(html)}",
            "WARC-Profile": refers_to and REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
            PAGE_ID_FIELD: page_id,
        }
        entry = {
            "url": fields["WARC-Target-URI"],
            "mime": "warc/revisit" if refers_to else "text/html",
        }
        return entry | {
            "status": "200",
            "digest": fields["WARC-Payload-Digest"],
        }, encode_record(fields, html)

    for records in iter_chunks((encode_page(*page) for page in pages), archive_bytes):
        path = files.task_attempt_path(folder, ".wacz")
        with files.create(path) as file:
            _write_wacz(file, records, date)
        yield path, len(records)


def _write_wacz(
    file: pa.NativeFile, records: list[tuple[dict, bytes]], date: str
) -> None:
    index = []
    offset = 0
    timestamp = re.sub(r"\D", "", date)
    for entry, data in records:
        location = {
            "offset": offset,
            "length": len(data),
            "filename": posixpath.basename(_WRITTEN_WARC),
        }
        index.append(
            f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry | location)}\n".encode()
        )
        offset += len(data)
    pages = [
        {"format": "json-pages-1.0", "id": "pages"},
        *({"url": entry["url"], "ts": date} for entry, _ in records),
    ]

    with zipfile.ZipFile(file, "w") as archive:
        resources = [
            _write_member(archive, _WRITTEN_WARC, (data for _, data in records)),
            _write_member(archive, "indexes/index.cdxj", [b"".join(sorted(index))]),
            _write_member(
                archive,
                "pages/pages.jsonl",
                ["".join(f"{json.dumps(page)}\n" for page in pages).encode()],
            ),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(metadata))


def _write_member(archive: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with archive.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    return {
        "name": posixpath.basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the SURT key used to sort indexes: ``http://www.example.org/a`` becomes ``org,example)/a``."""
    host, _, url_path = (
        url.lower().split("://", 1)[-1].removeprefix("www.").partition("/")
    )
    return f"{','.join(reversed(host.split('.')))})/{url_path}"


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """List the ``path`` of each third-party archive under ``folder``. For archives we wrote, use the manifest."""
    archives = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return archives.select("path")


def read_index(archives: DataFrame, split_bytes: int = INDEX_SPLIT_BYTES) -> DataFrame:
    """Return one row per indexed record in each archive ``path``, with its ``offset`` and ``length`` in the ZIP file.

    Filter the result by ``url``, ``timestamp``, ``mime`` or ``status`` so that :func:`read_records` fetches only
    those records. The job fails if an archive is corrupt, has no index or uses ZIP compression on its WARC members.
    """
    num_partitions = parallelism(archives.sparkSession)
    splits = map_partitions(
        archives.select("path").repartition(num_partitions, "path"),
        lambda rows: (
            split for (path,) in rows for split in _index_splits(path, split_bytes)
        ),
        "path string, member string, start long, end long",
    )
    return map_partitions(
        splits.repartition(num_partitions, *splits.columns),
        lambda rows: (entry for split in rows for entry in _read_index_entries(*split)),
        _INDEX_SCHEMA,
    )


def _index_splits(path: str, split_bytes: int) -> Iterator[tuple]:
    with files.open_random_access(path) as file:
        try:
            members = list(list_members(file))
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
    indexes = [member for member in members if _INDEX_NAME.search(member.name)]
    if not indexes:
        raise ValueError(f"{path} has no CDXJ index")
    if any(
        member.method != STORED for member in members if _WARC_NAME.search(member.name)
    ):
        raise ValueError(
            f"{path} has compressed its WARC members, so they cannot be read by range"
        )
    for index in indexes:
        step = split_bytes if _is_uncompressed(index) else max(index.size, 1)
        yield from (
            (path, index.name, start, min(start + step, index.size))
            for start in range(0, index.size, step)
        )


def _is_uncompressed(index: ZipMember) -> bool:
    return index.method == STORED and not index.name.endswith(".gz")


def _read_index_entries(
    path: str, index_name: str, start: int, end: int
) -> Iterator[tuple]:
    with files.open_random_access(path) as file:
        members = {member.name: member for member in list_members(file)}
        warcs = [
            member for member in members.values() if _WARC_NAME.search(member.name)
        ]
        warc_offsets = {
            posixpath.basename(warc.name): warc.data_offset(file) for warc in warcs
        }
        lines = _read_index_lines(file, members[index_name], start, end)
    for line in lines:
        if line.strip() and not line.startswith(b"!"):
            _, timestamp, fields = line.split(b" ", 2)
            entry = json.loads(fields)
            offset = warc_offsets[posixpath.basename(entry["filename"])] + int(
                entry["offset"]
            )
            status = str(entry["status"]) if "status" in entry else None
            yield path, offset, int(entry["length"]), entry.get(
                "url"
            ), timestamp.decode(), entry.get("mime"), status


def _read_index_lines(
    file: pa.NativeFile, index: ZipMember, start: int, end: int
) -> list[bytes]:
    """Read the lines that begin in the byte range ``[start, end)``. A compressed index is read as a single split."""
    base = index.data_offset(file)
    if not _is_uncompressed(index):
        data = file.read_at(index.size, base)
        data = (
            zlib.decompress(data, wbits=-zlib.MAX_WBITS)
            if index.method == DEFLATED
            else data
        )
        return (gzip.decompress(data) if index.name.endswith(".gz") else data).split(
            b"\n"
        )
    read_start = max(start - 1, 0)
    data = file.read_at(end - read_start, base + read_start)
    while not data.endswith(b"\n") and (pos := read_start + len(data)) < index.size:
        rest_of_line, line_break, _ = file.read_at(
            min(2**12, index.size - pos), base + pos
        ).partition(b"\n")
        if not rest_of_line + line_break:
            raise ValueError(f"The index {index.name} is cut off")
        data += rest_of_line + line_break
    return data.split(b"\n")[1 if start else 0 :]


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Fetch the records referenced by ``index``, coalescing nearby byte ranges into one request.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read; a revisit has no payload and reports
    its declared digest. A record that is corrupt or fails digest validation gets an ``error`` and null parsed
    fields. If ``payloads`` is false, payloads are validated but not returned.
    """
    ranges = index.select(
        "path",
        F.floor(F.col("offset") / READ_RANGE_BYTES).alias("stretch"),
        "offset",
        "length",
    )
    partitioned = ranges.repartition(parallelism(index.sparkSession), "path", "stretch")
    read = partial(_read_record_ranges, payloads=payloads)
    return map_partitions(
        partitioned.sortWithinPartitions("path", "offset"), read, _RECORD_SCHEMA
    )


def _read_record_ranges(entries: Iterator[tuple], payloads: bool) -> Iterator[tuple]:
    for (path, _), block_entries in groupby(entries, itemgetter(0, 1)):
        with files.open_random_access(path) as file:
            for range_group in _group_nearby_ranges(
                [entry[2:] for entry in block_entries]
            ):
                start = range_group[0][0]
                data = file.read_at(max(map(sum, range_group)) - start, start)
                for offset, length in range_group:
                    yield path, offset, *_parse_record_row(
                        data[offset - start : offset - start + length], payloads
                    )


def _group_nearby_ranges(ranges: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    groups = [ranges[:1]]
    for offset, length in ranges[1:]:
        if offset > sum(groups[-1][-1]) + MAX_GAP_BYTES:
            groups.append([])
        groups[-1].append((offset, length))
    return groups


def _parse_record_row(data: bytes, payloads: bool) -> tuple:
    try:
        fields, payload = decode_record(data)
        page_id = (
            int(fields[PAGE_ID_FIELD.lower()])
            if PAGE_ID_FIELD.lower() in fields
            else None
        )
        algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if fields.get("warc-type") == "revisit":
            content = header_digest or None, None, None
        else:
            content = (
                payload_digest(payload),
                len(payload),
                payload if payloads else None,
            )
            if (
                algorithm == "sha1"
                and len(header_digest) == len(content[0])
                and header_digest.upper() != content[0]
            ):
                raise ValueError("The payload does not match its digest")
    except ValueError as error:
        return str(error), *[None] * 8
    header_names = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    return None, *map(fields.get, header_names), page_id, *content


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit's size, digest and page id (``refers_to``) from its original response.

    A revisit whose response is missing from ``records`` keeps its declared digest.
    """
    metadata = materialize(records.drop("payload"))
    revisits = metadata.where(F.col("record_type") == "revisit")
    non_revisits = metadata.where(~F.col("record_type").eqNullSafe("revisit"))
    responses = non_revisits.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("full_bytes"),
        F.min("payload_digest").alias("full_digest"),
    )
    resolved = lookup_join(revisits, responses, ["refers_to_record"]).withColumns(
        {
            "payload_bytes": F.col("full_bytes"),
            "payload_digest": F.coalesce("full_digest", "payload_digest"),
        }
    )
    return non_revisits.unionByName(
        resolved.drop("full_bytes", "full_digest"), allowMissingColumns=True
    )

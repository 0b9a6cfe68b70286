"""WARC archives: writing pages, normalising whole-file streams, reading records.

Spark writes an archive as one gzip stream.  Such a file can only be read from
its start, so the normaliser inflates it once and writes every record again as
a gzip member of its own, beside an index of where each member begins.
Readers then fetch single records.  All files lie on storage that every
executor reaches, by any scheme that Arrow's file systems know.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.llm.scratch import new_folder, stored
from reachflow.session import ship_package

#: Payloads from this size on are archived once; equal ones refer to it.
REVISIT_BYTES = 1000
CHUNK = 1 << 20

INDEX = "begin bigint, size bigint"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) into ``folder``.

    The payload is the html in UTF-8; NULL is empty.  Of equal payloads of at
    least ``REVISIT_BYTES`` bytes, the page with the largest id is a response
    and the others are revisits that refer to it, with headers only.  Pages
    that share that largest id are all responses.  ``date`` goes into every
    record, as the tables hold no time of retrieval.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload")}
    )
    # Only the few digests that occur again take part in the join.
    repeated = stored(
        records.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
        .select("digest", "original")
    )
    joined = records.join(repeated, "digest", "left")
    revisit = ~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull()
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("bytes").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
    )
    body = F.when(revisit, "").otherwise(F.col("payload"))
    # Two line ends close each record, so they serve as the writer's line separator.
    joined.select(F.concat(lines, F.lit("\r\n\r\n"), body)).write.option("lineSep", "\r\n\r\n").text(
        folder, compression="gzip"
    )


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Plain bytes of a gzip stream of one or several members, at most ``CHUNK`` at once."""
    inflater = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            yield inflater.decompress(chunk, CHUNK)
            chunk = inflater.unconsumed_tail
            while not chunk and not inflater.eof and (more := inflater.decompress(b"", CHUNK)):
                yield more
            if inflater.eof:
                chunk = inflater.unused_data
                inflater = zlib.decompressobj(31)


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Records of a WARC stream; memory holds one record and one chunk."""
    buffer, need = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if not need:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    break
                # A blank line follows the headers, another one the payload.
                need = end + 8 + int(_headers(bytes(buffer[:end]))["content-length"])
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer:
        raise ValueError(f"the archive ends within a record, {len(buffer)} bytes after its start")


def normalise(path: str, folder: str) -> int:
    """Rewrite one archive with a gzip member per record, and its index; the number of records.

    Both files get their names only when complete, so a task that dies or runs
    twice leaves no partial archive.
    """
    source, name = _storage(path)
    target, place = _storage(folder)
    stem = f"{place}/{name.rsplit('/', 1)[-1].split('.')[0]}"
    attempt = f"{place}/attempt-{uuid.uuid4().hex}"
    target.create_dir(place, recursive=True)
    index, begin = [], 0
    with source.open_input_file(name) as file, target.open_output_stream(attempt) as out:
        for record in split_records(inflated(iter(lambda: file.read(CHUNK), b""))):
            packer = zlib.compressobj(wbits=31)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            index.append(f"{begin},{len(member)}\n")
            begin += len(member)
    with target.open_output_stream(f"{attempt}.index") as out:
        out.write("".join(index).encode())
    target.move(attempt, f"{stem}.warc.gz")
    target.move(f"{attempt}.index", f"{stem}.index.csv")
    return len(index)


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Normalise every ``.gz`` file in ``source`` into ``folder``; records per file.

    Each file is one task's work, as a gzip stream has no inner starting points.
    """
    ship_package(spark)

    def rewrite(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in files:
            yield part.assign(records=[normalise(path, folder) for path in part["path"]])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return stored(files.mapInPandas(rewrite, "path string, records bigint"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of normalised archives, each fetched by its place in the index.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) are measured
    on the payload of responses and taken from the headers of revisits, which
    hold none.  ``payload`` is NULL for revisits.
    """
    ship_package(spark)

    def fetch(entries: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in entries:
            for path, rows in part.groupby("archive", sort=False):
                storage, name = _storage(path)
                with storage.open_input_file(name) as file:
                    records = []
                    for begin, size in zip(rows["begin"], rows["size"], strict=True):
                        file.seek(begin)
                        records.append(_parsed(zlib.decompress(file.read(size), 31)))
                        if len(records) == 100:
                            yield pd.DataFrame(records, columns=COLUMNS)
                            records = []
                    yield pd.DataFrame(records, columns=COLUMNS)

    archive = F.regexp_replace("_metadata.file_path", r"\.index\.csv$", ".warc.gz")
    index = spark.read.schema(INDEX).option("pathGlobFilter", "*.index.csv").csv(folder)
    return index.select(archive.alias("archive"), "begin", "size").mapInPandas(fetch, RECORD)


RECORD = (
    "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint"
)
COLUMNS = [column.split()[0] for column in RECORD.split(", ")]


def _page(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    kind, payload = headers["warc-type"], rest[: int(headers["content-length"])]
    if kind == "revisit":
        size, digest, payload = int(headers["warc-payload-length"]), headers["warc-payload-digest"].split(":")[1], None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    page, original = _page(headers["warc-record-id"]), _page(headers.get("warc-refers-to"))
    return page, headers.get("warc-target-uri"), payload, size, digest, kind, original


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive pages in a shared folder, normalise the archives and read every record back."""
    spark = pages.sparkSession
    folder = new_folder(spark, "warc")
    write_archives(pages, f"{folder}/streams")
    normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    return read_records(spark, f"{folder}/records")

"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

Every task writes one archive. It trains a dictionary on the first records it
archives, stores the dictionary in a skippable frame at the start of the file
and compresses each record on its own with it, so a reader can start at any
record. Pages with the same payload are stored once: the one with the largest
id is a response, the others are revisits that refer to it.

Archives are written under names of their own and count only once the task's
row in the manifest is stored; a task that is run again leaves no half-written
file in the result.

Defined results: a null page is an empty payload; payloads below
``REVISIT_BYTES`` are always responses; a row that repeats the id and payload
of a response is a response too; a null id refers to the page with an id that
has its payload, if there is one; a null address is stored as an empty one.
"""

from __future__ import annotations

import datetime
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm.batches import bound_batches
from citydesk.sources.tables import materialize, new_work_dir, read_table

REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: Records buffered to train a file's dictionary, in bytes.
TRAINING_BYTES = 4 << 20
#: Marks the skippable frame that holds the dictionary.
DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


def file_system(path: str):
    """The file system of a path or address that all executors reach, and the path within it."""
    from pyarrow import fs

    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def record_bytes(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One response or revisit record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID_PREFIX}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def train_dictionary(records: list[bytes]):
    """A Zstandard dictionary of the records; their plain text where they are too few to train one."""
    import zstandard as zstd

    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records)
    except zstd.ZstdError:
        return zstd.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstd.DICT_TYPE_RAWCONTENT)


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write records as an archive and return their number."""
    import zstandard as zstd

    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not held:
        return 0
    dictionary = train_dictionary(held)
    stored = dictionary.as_bytes()
    out.write(DICTIONARY_FRAME + len(stored).to_bytes(4, "little") + stored)
    compressor = zstd.ZstdCompressor(level=3, dict_data=dictionary)
    n = 0
    while held:
        for record in held:
            out.write(compressor.compress(record))
            n += 1
        held = [record for record in [next(records, None)] if record is not None]
    return n


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(WARC fields, HTTP head, payload) of every record of an archive, one at a time."""
    import zstandard as zstd

    if source.read(4) != DICTIONARY_FRAME:
        raise ValueError("not an archive with a leading dictionary")
    dictionary = zstd.ZstdCompressionDict(source.read(int.from_bytes(source.read(4), "little")))
    plain = zstd.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    lines = io.BufferedReader(plain, 1 << 20)
    while line := lines.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        fields = {}
        while (line := lines.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        http, _, payload = lines.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        lines.read(4)
        yield fields, http, payload


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add each page's payload digest and, for revisits, the id of the response."""
    rows = pages.withColumns({"digest": F.sha1("html"), "n_bytes": F.octet_length("html")})
    repeated = (
        rows.filter(F.col("n_bytes") >= REVISIT_BYTES)
        .groupBy("digest", "n_bytes")
        .agg(F.max("id").alias("response"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    other = ~F.col("id").eqNullSafe(F.col("response"))
    return rows.join(repeated, ["digest", "n_bytes"], "left").withColumn("refers_to", F.when(other, F.col("response")))


def archive_pages(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write all pages to archives in ``folder`` (shared by all executors); one row per archive: path, records."""
    bound_batches(pages.sparkSession)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    empty = F.lit("")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(url_col), empty).alias("url"),
        F.coalesce(F.col(html_col), empty).alias("html"),
    )
    rows = with_revisits(rows).select(F.col("id").cast("string"), "url", "html", "digest", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for key, url, html, digest, refers_to in batch.itertuples(index=False):
                    target = refers_to if isinstance(refers_to, str) else None
                    yield record_bytes(key or "", url, html.encode("utf-8"), digest, target, date)

        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/pages-{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(path) as out:
            n = write_archive(out, records())
        if n:
            yield pd.DataFrame({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [n]})
        else:
            system.delete_file(path)

    return materialize(rows.mapInPandas(write, "path string, records long"), "archive-manifest")


def read_pages(archives: DataFrame, with_html: bool = True) -> DataFrame:
    """The records of the archives listed in a manifest, each payload checked against its digest."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, inner = file_system(path)
                with system.open_input_stream(inner) as source:
                    rows, size = [], 0
                    for fields, http, payload in read_archive(source):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = fields["WARC-Type"]
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
                        ids = [
                            fields[name][len(ID_PREFIX) + 1 : -1] or None if name in fields else None
                            for name in ("WARC-Record-ID", "WARC-Refers-To")
                        ]
                        n_bytes = int(http.rpartition(b"Content-Length: ")[2])
                        html = payload.decode("utf-8") if with_html and kind == "response" else None
                        rows.append((ids[0], unquote(fields["WARC-Target-URI"]), n_bytes, digest, kind, ids[1], html))
                        size += len(payload)
                        if size > TRAINING_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)

    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    schema = ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'string'}" for c in columns)
    spread = archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInPandas(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_pages(archive_pages(pages, new_work_dir(spark, "archives")), with_html=False)
    return records.drop("html", "url").withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})

"""Web pages written to WARC archives and read back.

Pages are sorted by id into shards of whole id ranges. A shard's task writes
gzip members, one per record, and starts a new file when the current one exceeds
a compressed size. Files get temporary names; only those that a successful task
reports enter the manifest, from which they are renamed. Names, records and
digests depend on the pages alone, so writing the same pages again gives the
same archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.storage import new_folder, stored
from ratewise.sources.tables import read_table

LEAST_REVISIT_BYTES = 1000
FILE_BYTES = 64 << 20
PAGES_PER_SHARD = 20_000
DATE = "1970-01-01T00:00:00Z"


def _record(page_id: int, url: str | None, payload: bytes | None, n_bytes: int, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit has the HTTP header but no payload."""
    record_id = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page))}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (payload or b"")
    sha1 = lambda data: base64.b32encode(data).decode()
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{sha1(bytes.fromhex(digest))}",
        f"WARC-Block-Digest: sha1:{sha1(hashlib.sha1(block).digest())}",
        f"Page-ID: {'' if page_id is None else page_id}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header[7:7] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
            f"Refers-To-Page-ID: {refers_to}",
        ]
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write (page_id, url, html) to WARC files in ``folder``; return the manifest (name, records, bytes).

    Null html is an empty payload. Of equal payloads of at least
    ``LEAST_REVISIT_BYTES`` the page of the largest page_id is a response and
    the others are revisits. Rows without page_id are always responses. All
    executors must reach ``folder``, a path or a URI that Arrow's file systems know.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    digests = stored(pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("n_bytes")), "digests")
    latest = digests.where((F.col("n_bytes") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
    latest = latest.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(stored(latest, "responses"), "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    # Shards are ranges of ids with about as many pages each, from exact counts of narrow ranges.
    low, high, n = digests.agg(F.min("page_id"), F.max("page_id"), F.count("*")).first()
    shards = max(1, -(-n // PAGES_PER_SHARD))
    width = max(1, ((high or 0) - (low or 0)) // (shards * 16) + 1)
    cell = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / width), F.lit(0)).cast("long")
    before = 0
    starts = []
    for row in sorted(digests.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()):
        starts.append((row.cell, before // PAGES_PER_SHARD))
        before += row.n
    shard_of = pages.sparkSession.createDataFrame(starts or [(0, 0)], "cell long, shard long")
    # A row that says what a page refers to sorts before the page, so payloads are shuffled only once.
    rows = pages.withColumns({"digest": F.sha1("payload"), "n_bytes": F.length("payload"), "refers_to": F.lit(None).cast("long")})
    rows = rows.unionByName(revisits, allowMissingColumns=True).withColumn("cell", cell).join(F.broadcast(shard_of), "cell")
    rows = rows.select("shard", "page_id", "url", "payload", "n_bytes", "digest", "refers_to")
    rows = rows.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", F.col("refers_to").isNull(), "url")

    def write(batches):
        import pyarrow as pa

        files, root = _filesystem(folder)
        files.create_dir(root)
        attempt, out, shard, number, done = uuid.uuid4().hex, None, None, 0, []
        revisit = {}

        def close():
            out.close()
            done.append((temporary, f"pages-{shard:08d}-{number:05d}.warc.gz", records, size))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                if row[6] is not None:
                    revisit = {(row[1], row[5]): row[6]}
                    continue
                if out is not None and (row[0] != shard or size >= file_bytes):
                    close()
                    out, number = None, number + 1 if row[0] == shard else 0
                if out is None:
                    shard, records, size = row[0], 0, 0
                    temporary = f"{attempt}-{len(done)}.tmp"
                    out = files.open_output_stream(f"{root}/{temporary}", compression=None)
                member = _record(row[1], row[2], row[3], row[4], row[5], revisit.get((row[1], row[5])))
                out.write(member)
                records, size = records + 1, size + len(member)
        if out is not None:
            close()
        if done:
            names = ["temporary", "name", "records", "bytes"]
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=names)

    def commit(batches):
        from pyarrow import fs

        files, root = _filesystem(folder)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                # A repeated task finds the file renamed already.
                if files.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:
                    files.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch.select(["name", "records", "bytes"])

    written = stored(rows.mapInArrow(write, "temporary string, name string, records long, bytes long"), "written")
    return stored(written.mapInArrow(commit, "name string, records long, bytes long"), "manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Records of the archives in a manifest: (page_id, url, payload_bytes, payload_digest, record_type, refers_to, html).

    The digest of a response is computed from its payload; html is null for revisits.
    """

    def read(batches):
        import pyarrow as pa

        files, root = _filesystem(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as archive:
                    while archive.readline():
                        header = {}
                        while (line := archive.readline().rstrip(b"\r\n")):
                            key, _, value = line.decode().partition(": ")
                            header[key.rstrip(":")] = value
                        http, _, payload = archive.read(int(header["Content-Length"])).partition(b"\r\n\r\n")
                        archive.read(4)
                        number = lambda key: int(header[key]) if header.get(key) else None
                        if header["WARC-Type"] == "response":
                            rest = [len(payload), hashlib.sha1(payload).hexdigest(), "response", None, payload.decode()]
                        else:
                            length = int(http.rpartition(b"Content-Length: ")[2])
                            rest = [length, base64.b32decode(header["WARC-Payload-Digest"][5:]).hex(), "revisit", number("Refers-To-Page-ID"), None]
                        rows.append([number("Page-ID"), header["WARC-Target-URI"], *rest])
                        if len(rows) == 500:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows = []
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    # A stated number of partitions keeps small lists of large files from ending in one task.
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to new archives in shared storage, as read back from them."""
    folder = new_folder(spark, "archives")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder).drop("html", "url")

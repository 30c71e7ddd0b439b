"""Write web pages as WARC archives and assemble captures from them.

A capture is three records: the request, the response (or a revisit that repeats an earlier payload)
and metadata. Request and metadata name the response in ``WARC-Concurrent-To``, through which the
reader joins them into one nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tables import saved

END = "\r\n"
#: Bytes of payload that one archive file holds at most, before compression, as one task reads a whole file.
#: Only a single larger payload may pass it.
BYTES_PER_FILE = 1 << 29
#: Pages are written in classes of similar size: below these bytes, and above. Each class has its own number of pages a file.
SIZE_CLASSES = (1 << 15, 1 << 19, 1 << 23, 1 << 27)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, concurrent_to string, type string, url string, payload_digest string, payload_bytes long, "
           "intact boolean, fields map<string,string>, payload binary")


def base32_sha1(text: Column) -> Column:
    """The upper-case base32 SHA-1 of a text's UTF-8 bytes: five hex digits become four characters."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line; a null value has none, and line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]", " "), F.lit(END)), F.lit(""))


def _record(kind: Column, block: Column, content_type: str, **headers: Column) -> Column:
    lines = [_header(name.replace("_", "-"), value) for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{END}"), _header("WARC-Type", kind), *lines,
                    _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                    _header("Content-Type", F.lit(content_type)), _header("Content-Length", F.octet_length(block)), F.lit(END), block)


def _named_uuid(name: Column) -> Column:
    """A UUID that follows from ``name``."""
    return F.regexp_replace(F.md5(name.cast("binary")), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5")


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", least_revisit_bytes: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for every row of ``pages``.

    Among rows with equal payloads of at least ``least_revisit_bytes`` bytes those with the smallest id
    are responses, and the others revisits of it, without a payload of their own. Revisits name the response
    in ``WARC-Refers-To``, unless several rows have that smallest id. A null payload is empty; a null id
    comes after all others and a null URL leaves its header out. Without rows there is an empty archive.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    digests = saved(rows.select("id", "size", "digest"), "digests")
    smallest = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "rows")))
    repeated = saved(digests.where(F.col("size") >= least_revisit_bytes).groupBy("digest", "id").agg(F.count("*").alias("rows"))
                     .groupBy("digest").agg(smallest.alias("smallest"), F.sum("rows").alias("n"))
                     .where("n > 1 and smallest is not null").select(
                         F.col("digest").alias("of"), F.col("smallest.id").alias("first"), (F.col("smallest.rows") == 1).alias("single")), "repeated")
    rows = rows.join(repeated, F.col("digest") == F.col("of"), "left")
    size_class = sum((F.col("size") >= least).cast("int") for least in SIZE_CLASSES)
    classes = [r[0] for r in digests.select(size_class.alias("class")).distinct().collect()]  # at most five
    archive = uuid.uuid4().hex
    for k in sorted(classes) or [0]:
        per_file = max(1, BYTES_PER_FILE // SIZE_CLASSES[k]) if k < len(SIZE_CLASSES) else 1
        # A record ends with two line breaks, which the text writer puts after every row.
        (_captures(rows.where(size_class == k), archive).write.mode("append").option("lineSep", END + END)
         .option("maxRecordsPerFile", per_file).option("compression", "gzip").text(path))


def _captures(rows: DataFrame, archive: str) -> DataFrame:
    """The three records of every row as one text; ``archive`` tells this archive's record ids from others'."""
    original = _named_uuid(F.concat(F.lit(archive), F.col("digest")))
    is_original = F.col("single") & F.col("id").eqNullSafe(F.col("first"))
    rows = rows.withColumn("capture", F.when(is_original, original).otherwise(F.expr("uuid()")))
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    this, url = F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(">")), F.col("url")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    _header("Content-Length", F.col("size")), F.lit(END), F.when(again, "").otherwise(F.col("payload")))

    def beside(part: str) -> dict[str, Column]:
        return {"WARC_Record_ID": F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f"#{part}>")), "WARC_Concurrent_To": this}

    records = [
        _record(F.lit("request"), F.concat(F.lit("GET "), F.coalesce(F.regexp_replace(url, r"\s", "%20"), F.lit("/")),
                                           F.lit(f" HTTP/1.1{END}{END}")),
                "application/http;msgtype=request", WARC_Target_URI=url, **beside("request")),
        _record(F.when(again, "revisit").otherwise("response"), http, "application/http;msgtype=response", WARC_Record_ID=this,
                WARC_Target_URI=url, WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Profile=F.when(again, REVISIT_PROFILE),
                WARC_Refers_To=F.when(again & F.col("single"), F.concat(F.lit("<urn:uuid:"), original, F.lit(">")))),
        _record(F.lit("metadata"), F.concat(_header("page-id", F.col("id")), _header("revisit-of", F.when(again, F.col("first")))),
                "application/warc-fields", WARC_Target_URI=url, **beside("metadata")),
    ]
    return rows.select(F.concat_ws(END + END, *records).alias("value"))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next empty line or the end, by lower-case name."""
    out = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_records(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """The records of one gzipped archive, in the order of ``RECORDS``. Blocks are found by their length."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the line breaks between records
        head = _fields(stream)
        block = io.BytesIO(stream.read(int(head.get("content-length", 0))))
        kind, digest, size, intact, fields, payload = head.get("warc-type"), None, None, None, None, None
        if kind == "metadata":
            fields = list(_fields(block).items())
        elif kind in ("response", "revisit"):
            block.readline()
            http, digest = _fields(block), head.get("warc-payload-digest", "").removeprefix("sha1:")
            size = int(http.get("content-length", 0))
            if kind == "response":
                body = block.read()
                found = base64.b32encode(hashlib.sha1(body).digest()).decode()
                intact, digest, size = (found == digest and len(body) == size), found, len(body)
                payload = body if with_payload else None
        yield (head.get("warc-record-id"), head.get("warc-concurrent-to"), kind, head.get("warc-target-uri"), digest, size,
               intact, fields, payload)


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One nested row per capture: (record_id, request, response, metadata).

    ``response`` holds the type, URL, payload digest and size (of the full payload for revisits too),
    whether the payload matches its declared digest, and the payload itself if asked for. Parts that
    the archives lack are null.
    """
    schema = pa.schema([("record_id", pa.string()), ("concurrent_to", pa.string()), ("type", pa.string()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("intact", pa.bool_()),
                        ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in read_records(content.as_py(), with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if len(rows) >= 3000 or held > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)
    main = F.col("type").isin("response", "revisit")
    response = F.struct("type", "url", "payload_digest", "payload_bytes", "intact", "payload")
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("record_id")).agg(
        F.first(F.when(F.col("type") == "request", F.struct(F.col("record_id").alias("id"), "url")), True).alias("request"),
        F.first(F.when(main, response), True).alias("response"),
        F.first(F.when(F.col("type") == "metadata", F.col("fields")), True).alias("metadata"))

"""Web pages as WARC archives, written and read in parallel.

An archive is a chain: every record's header says how long the record is, and so where the
next one starts. A reader that starts in the middle of a file can't trust the version line
that opens a record, since a page may contain one too. So tasks look through byte ranges for
everything that looks like a record and emit its offset with that of its successor; only what
can be reached from the start of the file is a record. Successors that directly follow are
contracted into runs first, and pointer jumping over the few runs finds the reachable ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantry.operators.materialize import cut_lineage
from gantry.session import run_dir

OPENING = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)[ \t]*\r\n", re.IGNORECASE)
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes that a task looks through at a time.
RANGE_BYTES = 16_000_000
#: Ranges of a task, once there are more than tasks.
RANGES_PER_TASK = 8
#: Bytes read at first behind a range for the header of its last record.
HEADER_BYTES = 65_536
#: Payload bytes that a reader hands on at a time.
BATCH_BYTES = 4_000_000


def write_archives(
    pages: DataFrame, path: str, *, least_shared: int = 1000, records_per_file: int = 100_000,
    key: str = "page_id", url: str = "url", payload: str = "html",
) -> None:
    """Write a record for every row into archives under the folder ``path``.

    Of rows with equal payloads of at least ``least_shared`` bytes, the one with the largest
    key is a response; the others revisit it and hold no payload. Shorter payloads are always
    written. A null payload is empty. Rows repeated with the largest key are all responses, as
    are rows with a null key. Blanks and control characters of a URL become ``%20``; a record
    without a URL is named by its own id. No rows give no records.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumn("size", F.octet_length("body")).withColumn("same", F.sha2("body", 256))

    large = rows.filter(F.col("size") >= least_shared).select("key", "same")
    kept = large.groupBy("same").agg(F.max("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeats = large.distinct().join(kept.drop("n"), "same").filter("key < refers_to")
    # Stored, so that Spark knows its size and moves the pages only if it is large.
    repeats.write.parquet(store := run_dir(spark, "revisits"))
    rows = rows.join(spark.read.parquet(store), ["key", "same"], "left")

    def name(column: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))

    def lines(*parts):
        return F.concat_ws("\r\n", *[F.lit(x) if isinstance(x, str) else x for x in parts])

    revisit = F.col("refers_to").isNotNull()
    http = lines(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
        F.concat(F.lit("Content-Length: "), F.col("size").cast("string")), "", "",
    )
    uri = F.regexp_replace(F.coalesce("url", name("key")), r"[\x00-\x20\x7F]", "%20")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), name("key"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), now),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("body")),
        # Nulls are left out: only revisits have these two lines.
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), name("refers_to"), F.lit(">"))),
        "Content-Type: application/http; msgtype=response",
        F.concat(F.lit("Content-Length: "), length.cast("string")),
        "", "",
    )
    record = F.concat(header.cast("binary"), http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("body")))
    written = rows.select(record.cast("string").alias("record")).write
    written.option("lineSep", END.decode()).option("maxRecordsPerFile", records_per_file).text(path)


def open_file(path: str) -> pa.NativeFile:
    """A file of a shared store, by the path that Spark gives it."""
    uri = re.sub(r"^file:/+", "file:///", path).replace("s3a://", "s3://", 1)
    store, inside = fs.FileSystem.from_uri(uri)
    return store.open_input_file(inside)


def links_in(file: pa.NativeFile, start: int, wanted: int) -> tuple[list[int], list[int]]:
    """Offsets of what looks like a record within ``wanted`` bytes, and of what follows each."""
    size = wanted + HEADER_BYTES
    while True:
        data = file.read_at(size, start)
        openings = [m.start() for m in OPENING.finditer(data)]
        last = max((x for x in openings if x < wanted), default=None)
        if last is None or len(data) < size or data.find(END, last) >= 0:
            break
        size *= 2  # the last header is longer than what was read
    at, following = [], []
    # A header holds no second version line, so each is looked for up to the next one only.
    for opening, stop in zip(openings, [*openings[1:], len(data)]):
        close = data.find(END, opening, stop)
        length = LENGTH.search(data, opening, close + 2) if close >= 0 and opening < wanted else None
        if length:
            at.append(start + opening)
            following.append(start + close + 2 * len(END) + int(length[1]))
    return at, following


def record_links(ranges: DataFrame) -> DataFrame:
    """``file``, ``at`` and ``next`` of everything that looks like a record in the given byte ranges."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as file:
                    at, following = links_in(file, row["start"], min(row["stop"], row["length"]) - row["start"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(following, pa.int64())],
                    names=["file", "at", "next"],
                )

    return ranges.mapInArrow(scan, "file string, at long, next long")


def reachable_records(links: DataFrame) -> DataFrame:
    """The rows of ``links`` (file, at, next) on the chain that starts at offset 0 of their file."""
    in_file = Window.partitionBy("file").orderBy("at")
    breaks = F.when(F.lag("next").over(in_file) == F.col("at"), 0).otherwise(1)
    links = cut_lineage(links.withColumn("_breaks", breaks).withColumn("run", F.sum("_breaks").over(in_file)).drop("_breaks"))
    exits = links.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    # A run may be entered behind its start, so each jump keeps the offset at which it lands.
    landing = links.select("file", "at", F.col("run").alias("to"))
    jumps = cut_lineage(exits.join(landing, ["file", "at"]).select("file", "run", "to", F.col("at").alias("entry")))
    reached = links.filter("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    fresh = not jumps.isEmpty()
    while fresh:
        step = reached.drop("entry").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        step = cut_lineage(step.join(reached, ["file", "run"], "left_anti"))
        fresh = not step.isEmpty()
        reached = cut_lineage(reached.unionByName(step))
        further = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("_to"), F.col("entry").alias("_entry"))
        jumps = cut_lineage(jumps.join(further, ["file", "to"]).select("file", "run", F.col("_to").alias("to"), F.col("_entry").alias("entry")))
    return links.join(reached, ["file", "run"]).filter("at >= entry").select("file", "at", "next")


def parse_record(raw: bytes) -> dict:
    """A record's headers in lower case, and its ``http`` headers and ``payload`` if it has them."""
    head, _, block = raw.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block.partition(END)
    return {k.lower(): v for k, v in fields.items()} | {"http": http + END, "payload": payload}


def described(record: dict) -> dict | None:
    """What ``read_archives`` returns for a parsed record; None for other kinds of records."""
    kind, payload = record.get("warc-type"), record["payload"]
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    elif kind == "revisit":
        full = LENGTH.search(record["http"])
        size, digest, payload = int(full[1]) if full else None, record.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        return None
    return {
        "record_id": record.get("warc-record-id"), "record_type": kind, "target_uri": record.get("warc-target-uri"),
        "refers_to": record.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": payload,
    }


TEXTS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
RECORD = pa.schema([(c, pa.string()) for c in TEXTS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, *, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All response and revisit records of the archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case hex) come from the payload of a
    response and from the headers of a revisit, whose own ``payload`` is null. With
    ``payloads=False`` no payload leaves the readers. What follows a record of wrong length can't be reached and
    is left out; archives without records give no rows.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").filter("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.select("*", starts.alias("start")).withColumn("stop", F.col("start") + range_bytes)
    # Rows are small but stand for much to read, so their number decides how many tasks there are.
    count = ranges.count()
    tasks = min(max(1, count), max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // RANGES_PER_TASK))
    records = reachable_records(record_links(ranges.repartition(tasks, "file", "start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, opened, rows, held = None, None, [], 0
        for batch in batches:
            for name, at, following in zip(*(c.to_pylist() for c in batch.columns)):
                if name != opened:
                    file, opened = open_file(name), name
                row = described(parse_record(file.read_at(following - len(END) - at, at)))
                if row:
                    rows.append(row if payloads else row | {"payload": None})
                    held += len(rows[-1]["payload"] or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)

    near = records.repartition(tasks, "file", F.floor(F.col("at") / range_bytes)).sortWithinPartitions("file", "at")
    return near.mapInArrow(read, f"{' string, '.join(TEXTS)} string, payload_bytes long, payload binary")

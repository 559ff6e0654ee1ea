"""Writing web pages to WARC archives and reading archives back, in parallel over any split of a file.

An archive is cut wherever the text that opens a record stands, so also inside payloads that quote it.
Every cut is a candidate record whose declared length tells where its successor starts. Following
these links from the start of the file, by pointer jumping, reaches exactly the true records; all
other cuts belong to the payload of the record before them and are joined back to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tensiolake.llm.components import runs, small_side, stored

OPENING = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"
#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page of ``pages`` (page_id, url, html) to new archives in ``folder``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of
    REVISIT_BYTES or more, the one with the largest page_id is stored as a response and the others
    as revisits of it, with the response's headers, length and digest but no payload. Repeated rows of that page are all
    responses, as are equal pages that all lack a page_id. ``date`` is the time of all records.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"), html.alias("html"),
                        F.octet_length(html).cast("long").alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    equal = (rows.where(f"size >= {REVISIT_BYTES}").groupBy("digest")
             .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept"))
    rows = rows.join(small_side(equal), "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("size") >= REVISIT_BYTES) & F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept")), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(BLANK_LINE))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))
    head = [F.lit(f"{OPENING}WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
            F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                                    "\r\nWARC-Refers-To: <urn:page:"), "kept", F.lit(">"))).otherwise(""),
            F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ")]
    record = F.concat(*head, F.octet_length("block"), F.lit(BLANK_LINE), "block")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BLANK_LINE).text(folder)


def _local_jumps(batches):
    """For each candidate, the first place outside its stretch of the file that its links lead to."""
    for (file, stretch), rows in runs(batches, 2):
        seq, at, following = (np.array(x) for x in zip(*(r[2:] for r in rows), strict=True))
        here = np.minimum(np.searchsorted(at, following), len(at) - 1)
        jump = np.where(at[here] == following, here, np.arange(len(at)))
        while (jump[jump] != jump).any():
            jump = jump[jump]
        yield pd.DataFrame({"file": file, "stretch": stretch, "seq": seq, "at": at, "next": following, "leaves": following[jump]})


def _records(batches):
    """For each candidate, the record it belongs to, as far as its stretch tells; -1 before the first record."""
    for (file, stretch), rows in runs(batches, 2):
        seq, at, following, entered = (np.array(x) for x in zip(*(r[2:] for r in rows), strict=True))
        true = np.zeros(len(at), bool)
        k = int(np.argmax(entered)) if entered.any() else len(at)
        while k < len(at):
            true[k] = True
            after = int(np.searchsorted(at, following[k]))
            k = after if after > k and after < len(at) and at[after] == following[k] else len(at)
        yield pd.DataFrame({"file": file, "stretch": stretch, "seq": seq, "at": at, "record": np.maximum.accumulate(np.where(true, at, -1))})


def _cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive's text between two openings, with the stretch of the file a task read it from."""
    return (spark.read.option("lineSep", OPENING).text(folder)
            .select("value", F.unhex(F.sha2(F.col("value").cast("binary"), 256)).alias("digest"), F.xxhash64("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("stretch"), F.monotonically_increasing_id().alias("seq")))


def find_records(cuts: DataFrame) -> DataFrame:
    """(file, at, record, digest) of each cut: where it starts, the true record it belongs to
    (null before the first record) and the hash of its text."""
    head = F.substring_index("value", BLANK_LINE, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)content-length: *([0-9]{1,18}) *(?:\r\n|$)", 1).try_cast("long")
    cuts = stored(cuts.select("file", "stretch", "seq", "digest", (F.octet_length("value") + len(OPENING)).cast("long").alias("size"),
                              (F.octet_length(head) + length + 2 * len(BLANK_LINE) + len(OPENING)).alias("own")))
    before = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = cuts.groupBy("file", "stretch").agg(F.sum("size").alias("n")).select(
        "file", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "stretch").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    found = cuts.join(stretches, ["file", "stretch"]).withColumn("at", at)
    found = found.select("file", "stretch", "seq", "at", F.coalesce(F.col("at") + F.col("own"), F.lit(-1)).alias("next"))
    kind = "file long, stretch long, seq long, at long"
    sort = ["file", "stretch", "at"]
    found = stored(found.repartition("file", "stretch").sortWithinPartitions(*sort).mapInPandas(_local_jumps, f"{kind}, next long, leaves long"))

    # between stretches: what was reached so far jumps on, and jumps double in length
    jumps = found.select("file", "at", "leaves")
    reached = jumps.where(F.col("at") == len(OPENING)).select("file", "at")
    count = reached.count()
    while True:
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
        reached = stored(reached.unionAll(further.join(jumps.select("file", "at"), ["file", "at"], "left_semi")).distinct())
        if (more := reached.count()) == count:
            break
        count = more
        onward = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("onward"))
        jumps = stored(jumps.join(onward, ["file", "leaves"], "left").select("file", "at", F.coalesce("onward", "leaves").alias("leaves")))
    found = found.join(reached.withColumn("entered", F.lit(True)), ["file", "at"], "left").select(
        "file", "stretch", "seq", "at", "next", F.coalesce("entered", F.lit(False)).alias("entered"))
    found = stored(found.repartition("file", "stretch").sortWithinPartitions(*sort).mapInPandas(_records, f"{kind}, record long"))
    # a record may reach into later stretches
    last = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("file", "stretch").agg(F.max("record").alias("last")).select("file", "stretch", F.max("last").over(last).alias("carried"))
    record = F.when(F.col("record") >= 0, F.col("record")).when(F.col("carried") >= 0, F.col("carried"))
    found = found.join(carried, ["file", "stretch"]).select("file", "stretch", "seq", "at", record.alias("record"))
    return found.join(cuts.select("file", "stretch", "seq", "digest"), ["file", "stretch", "seq"]).select("file", "at", "record", "digest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the uncompressed archives in ``folder``: page_id, url, record_type, refers_to, payload,
    payload_bytes and payload_digest (hex SHA-1 of the full payload).

    A revisit has no payload of its own; its length and digest are those its headers give.
    """
    places = stored(find_records(_cuts(spark, folder)))
    sizes = places.groupBy("file", "record").agg(F.count("*").alias("parts"))
    places = places.join(sizes, ["file", "record"], "left").withColumn("whole", F.col("record").isNotNull() & (F.col("parts") == 1))
    # Most cuts are whole records. The texts of the others are looked up by their hash: the archives are read again
    # here, and tasks may then cut the files elsewhere. Cuts with equal texts are alike, so it doesn't matter which is taken.
    parts = stored(places.where("not whole").select("file", "at", "record", "digest"))
    digests = small_side(parts.select("digest").distinct())
    cuts = _cuts(spark, folder).select("digest", "value")
    texts = cuts.join(digests, "digest", "left_semi").groupBy("digest").agg(F.first("value").alias("value"))
    joined = parts.where("record is not null").join(texts, "digest").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("all"))
    joined = joined.select(F.array_join(F.transform("all", lambda p: p["value"]), OPENING).alias("value"))
    quoted = places.where("whole").join(digests, "digest", "left_semi").select("digest").join(texts, "digest").select("value")  # records that a payload repeats
    whole = cuts.join(digests, "digest", "left_anti").select("value").unionAll(joined).unionAll(quoted)

    def field(text, name, value):
        return F.regexp_extract(text, rf"(?i)(?:^|\r\n){name}: *{value}", 1)

    whole = whole.withColumn("head", F.substring_index("value", BLANK_LINE, 1))
    whole = whole.withColumn("block", F.expr("substr(value, char_length(head) + 5, char_length(value) - char_length(head) - 8)"))
    whole = whole.withColumn("http", F.substring_index("block", BLANK_LINE, 1)).withColumn("type", field("head", "warc-type", "([a-z]+)"))
    payload = F.when(F.col("type") == "response", F.expr("substr(block, char_length(http) + 5)"))
    whole = whole.select("head", "http", "type", payload.alias("payload"))
    return whole.select(
        field("head", "warc-record-id", "<urn:page:(-?[0-9]*)>").try_cast("long").alias("page_id"), field("head", "warc-target-uri", r"([^\r]*)").alias("url"),
        F.col("type").alias("record_type"), field("head", "warc-refers-to", "<urn:page:(-?[0-9]+)>").try_cast("long").alias("refers_to"), "payload",
        F.coalesce(F.octet_length("payload").cast("long"), field("http", "content-length", "([0-9]+)").try_cast("long")).alias("payload_bytes"),
        F.coalesce(F.sha1(F.col("payload").cast("binary")), field("head", "warc-payload-digest", "sha1:([0-9a-f]+)")).alias("payload_digest"))

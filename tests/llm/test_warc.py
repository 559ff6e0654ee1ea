import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tensiolake.llm import warc
from tensiolake.session import work_root

#: Made up: a payload that quotes a record, with a length that leads into other records.
QUOTE = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 70\r\n\r\n quoted\r\n\r\nWARC/1.1\r\nContent-Length: none\r\n\r\n"


def wanted(rows):
    groups = defaultdict(list)
    for i, _, html in rows:
        groups[html or ""].append(i)
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        ids = [x for x in groups[html or ""] if x is not None]
        revisit = len(data) >= 1000 and ids and i != max(ids)
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", max(ids) if revisit else None))
    return sorted(out, key=str)


def test_pages_come_back(spark):
    rows = [(i, f"http://h/{i}", f"<p>é{i % 40}</p>\r\n\r\n" * (i % 90) + (QUOTE * 30 if i % 7 == 0 else "")) for i in range(300)]
    rows += [(900, None, None), (901, "a\r\nb", ""), (None, "u", "z" * 2000), (902, "u", "z" * 2000), (902, "u", "z" * 2000), (903, "u", "y" * 999),
             (904, "u", "y" * 999), (905, "u", QUOTE * 9000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("size", F.lit("clash"))
    folder = work_root(spark)
    warc.write_archives(pages.coalesce(2), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = warc.read_archives(spark, folder)
    assert sorted((tuple(r) for r in found.select(*columns).collect()), key=str) == wanted(rows)
    texts = {r.page_id: r.payload for r in found.where("record_type = 'response' and page_id is not null").collect()}
    assert all(texts[i] == (html or "") for i, _, html in rows if i in texts)

    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")  # records, and quotes in them, span tasks
    try:
        again = sorted((tuple(r) for r in warc.read_archives(spark, folder).select(*columns).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == wanted(rows)


def test_splits_may_change_while_archives_are_read(spark):
    """As when executors come or go between planning and reading. One payload repeats a whole record, another quotes many."""
    rows = [(i, f"http://h/{i}", f"page {i} " * 40 + (QUOTE * 9 if i % 5 == 0 else "")) for i in range(400)]
    folder = work_root(spark)
    warc.write_archives(spark.createDataFrame(rows[:1], "page_id long, url string, html string"), folder)
    record = "".join(r.value for r in spark.read.option("wholetext", True).text(folder).collect())
    rows.append((900, "u", f"{record}{record}"))
    folder = work_root(spark)
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), folder)
    found = warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    settings = {"spark.sql.files.minPartitionNum": "37", "spark.sql.files.openCostInBytes": "1000"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert sorted((tuple(r) for r in found.collect()), key=str) == wanted(rows)
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_no_pages(spark):
    folder = work_root(spark)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0

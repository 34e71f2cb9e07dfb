"""Archives come back as they were written, and damage is noticed."""

import base64
import glob
import hashlib

import pytest
import zstandard

from pyspark.sql import functions as F

from shelfwise.llm import archives
from shelfwise.session import new_run_folder

# Pages made up for the test: copies, an empty and a missing payload, blank lines, other alphabets.
PAGES = [(5, "http://a.example/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b.example/", "<p>same</p>"),
         (3, "http://c.example/ü", ""), (4, "http://c.example/", None), (7, "u", "a\r\n\r\nb\r\n\r\n"),
         (8, "u", "<p>žluťoučký 😀</p>" * 5000)]


def test_round_trip(spark):
    path = new_run_folder(spark, "archives")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("refers_to", F.lit("x"))
    archives.write_archives(pages.repartition(3), path)
    rows = {r.page_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), rows[page_id]
        same = [i for i, _, h in PAGES if (h or "") == (html or "")]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id == min(same):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", min(same), None)
    assert rows[5].url == "http://a.example/x%20y" and rows[2].url is None


def test_files_are_plain_zstandard_with_a_frame_for_each_record(spark):
    path = new_run_folder(spark, "archives")
    rows = [(i, f"http://a.example/{i}", f"<html><title>Page {i}</title><p>shared markup</p>{i * 7}</html>") for i in range(400)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    [name] = glob.glob(path.removeprefix("file:") + "/part-*")
    data = open(name, "rb").read()
    records = list(archives.records_of(data))
    assert len(records) == 400 and all(r.startswith(b"WARC/1.1\r\n") and r.endswith(archives.END) for r in records)
    assert int.from_bytes(data[4:8], "little") > 0  # a trained dictionary leads the file
    with pytest.raises(ValueError):
        list(archives.records_of(data[:-3]))
    with pytest.raises(ValueError):
        list(archives.records_of(data[8:]))
    with pytest.raises(ValueError):
        archives.read_record(records[0].replace(b"Page", b"Pages"))
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(archives.records_of(data[:-200] + b"\0" * 200))


def test_no_pages(spark):
    path = new_run_folder(spark, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0

"""Web archives: a round trip through the files, with repeated payloads stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from datetime import datetime, timedelta, timezone

from vatline.llm import warc

PAGES = [
    (1, "http://a.example.org", "<p>same</p>"), (2, "http://b.example.org", "<p>same</p>"), (3, None, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n"),
    (4, "http://c.example.org/\r\nX: y", None), (5, "", ""), (6, "http://d.example.org", "é\x00\U0001f600\r\n\r\n"),
    (None, "http://e.example.org", "no id"), (7, "u", "twice"), (7, "u", "twice"), (8, "http://f.example.org", "x" * 3_000_000),
]
SCHEMA = "page_id long, url string, html string"


def test_records_read_back_equal_the_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path / "out"))
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert len(records) == len(PAGES)
    stored = {r.record_id: r for r in records}
    assert len(stored) == len(PAGES)
    payloads = []
    for r in records:
        origin = r if r.record_type == "response" else stored[r.refers_to]
        assert origin.record_type == "response" and origin.digest == r.digest
        payloads.append((r.page_id or 0, origin.payload))
    assert sorted(payloads) == sorted((i or 0, h or "") for i, _, h in PAGES)
    assert sum(r.record_type == "response" for r in records) == len({h or "" for _, _, h in PAGES})


def test_dates_are_utc_in_any_session_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        warc.write_archives(spark.createDataFrame(PAGES[:1], SCHEMA), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    content = b"".join(gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")).decode()
    written = datetime.fromisoformat(re.search(r"WARC-Date: (\S+)", content)[1])
    assert abs(datetime.now(timezone.utc) - written) < timedelta(minutes=10)


def test_report_names_the_largest_page_as_response(spark):
    rows = warc.archive_report(spark.createDataFrame(PAGES, SCHEMA)).collect()
    by_id = {r.page_id: r for r in rows if r.page_id != 7}
    for i, _, html in PAGES:
        if i != 7:
            data = (html or "").encode()
            assert by_id[i].payload_bytes == len(data)
            assert by_id[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert (by_id[1].record_type, by_id[1].refers_to) == ("revisit", 2)
    assert (by_id[2].record_type, by_id[2].refers_to) == ("response", None)
    assert (by_id[4].record_type, by_id[4].refers_to) == ("revisit", 5)
    assert sorted((r.record_type, r.refers_to) for r in rows if r.page_id == 7) == [("response", None), ("revisit", 7)]


def test_no_pages(spark):
    assert warc.archive_report(spark.createDataFrame([], SCHEMA)).count() == 0

import base64
import hashlib
import os
import uuid

import zstandard

from quarry.llm.warc_bundles import bundle_index, read_bundles, read_record, write_bundles

SCHEMA = "page_id long, url string, html string, digest string"


def pages():
    rows = [(i, f"http://h.example/{i}?q=é\r\nX: y", f"<p>page {i % 7} ü</p>" * (i % 7), "clash") for i in range(60)]
    return rows + [(100, None, None, None), (None, "u", "<p>page 1 ü</p>", None), (None, "v", "only", None), (5, "w", "w", None)]


def write(spark, scratch_dir, rows, **sizes):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    write_bundles(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, **sizes)
    return folder


def test_round_trip(spark, scratch_dir):
    folder = write(spark, scratch_dir, pages(), frame_bytes=2000, bundle_bytes=1500)
    found = read_bundles(spark, folder).collect()
    stored = {r.payload_digest: bytes(r.payload) for r in found if r.record_type == "response"}
    first = {}
    for page_id, _, html, _ in pages():
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html, _ in pages():
        data, own = (html or "").encode(), first.get(html or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers = None if own is None or own == page_id else str(own)
        expected.append((None if page_id is None else str(page_id), len(data), digest, refers))
        assert stored[digest] == data
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_single_records_and_plain_tools(spark, scratch_dir):
    folder = write(spark, scratch_dir, pages(), frame_bytes=500, bundle_bytes=2000)
    index = bundle_index(spark, folder).collect()
    assert len(index) == len(pages()) and len({r.path for r in index}) > 3
    for entry in index:
        with open(entry.path.removeprefix("file:"), "rb") as file:
            assert read_record(file, entry.frame, entry.offset)["record_id"] == entry.record_id
    with open(index[0].path.removeprefix("file:"), "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_empty_table(spark, scratch_dir):
    assert read_bundles(spark, write(spark, scratch_dir, [])).count() == 0

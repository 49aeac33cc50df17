"""Archives written and read back, whole and record by record."""

from __future__ import annotations

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from shopflow.llm import archives
from shopflow.session import new_work_dir

PAGES = "page_id long, url string, html string, payload string"


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: copies, empty and null ones, a very long one, a repeated row, and one that looks like a record's end."""
    rows = [(i, f"http://a.example/{i}", f"<p>{'word ' * (i % 7)}é {i // 3}</p>") for i in range(5, 300)]
    rows += [(1, "http://a.example/a b", ""), (2, None, None), (3, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (4, "u", "long " * 500_000), (4, "u", "long " * 500_000)]
    rows += [(400, "u", rows[0][2]), (None, "u", rows[0][2]), (None, "u", "only here"), (None, "u", "only here")]
    return [(*r, "clash") for r in rows]


def wanted(rows):
    first: dict[bytes, int] = {}
    for i, _, html, _ in rows:
        if i is not None:
            data = (html or "").encode()
            first[data] = min(i, first.get(data, i))
    out = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        refers = first.get(data) if data in first and first[data] != i else None
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_round_trip(spark, pages):
    path = new_work_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame(pages, PAGES).repartition(4), path, frame_bytes=2000, bundle_bytes=4000)
    found = archives.read_archives(spark, path).collect()
    assert sorted([(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found], key=str) == wanted(pages)
    html = {i: (h or "") for i, _, h, _ in pages if i is not None}
    assert all(bytes(r["payload"]).decode() == html[r["page_id"]] for r in found if r["record_type"] == "response" and r["page_id"] is not None)

    # Any Zstandard reader unpacks the files, skipping the map and the table.
    files = list(Path(path.removeprefix("file:")).glob("part-*"))
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read_bytes()), read_across_frames=True).read() for f in files)
    assert len(files) > 4 and plain.count(b"WARC-Record-ID") == len(pages)

    index = archives.index_archives(spark, path)
    assert index.count() == len(pages)
    some = archives.read_records(spark, index, spark.createDataFrame([(7,), (4,), (400,), (9999,)], "page_id long")).collect()
    assert sorted((r["page_id"], r["record_type"]) for r in some) == [(4, "response"), (4, "response"), (7, "response"), (400, "revisit")]


def test_only_wanted_frames_are_unpacked():
    """Every other frame of the bundle is overwritten, and the record still reads."""
    bundle = archives.Bundle(frame_bytes=1)
    for i in range(5):
        payload = f"page {i}".encode()
        bundle.add(i, archives.warc_record(i, "u", payload, "2026-01-01T00:00:00Z", len(payload), archives.payload_digest(payload)))
    data = bytearray(bundle.close())
    for at, (start, end) in enumerate(archives.seek_table(data)[:-1]):
        if at != 3:
            data[start:end] = bytes(end - start)
    place = next(p for p in archives.record_map(data) if p[0] == 3)
    assert [r["payload"] for r in archives.records_at(data, [place[1:]])] == [b"page 3"]


def test_small_payloads_are_kept_apart_and_damage_is_seen(spark):
    path = new_work_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string"), path, least_bytes=3)
    assert sorted((r["page_id"], r["refers_to"]) for r in archives.read_archives(spark, path, payloads=False).collect()) == [(1, None), (2, None), (3, None), (4, 3)]
    record = archives.warc_record(1, "u", b"abc", "2026-01-01T00:00:00Z", 3, archives.payload_digest(b"abd"))
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(record)


def test_no_pages(spark):
    path = new_work_dir(spark, "archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0 and archives.index_archives(spark, path).count() == 0

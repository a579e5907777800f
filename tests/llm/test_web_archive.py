from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from staffline.llm import web_archive


def test_round_trip(spark, monkeypatch):
    big, odd = "é" * 700, "x" * 1000
    rows = [(1, "http://a\r\nX: y", big), (2, None, big), (9, "u", big), (3, "u", "small"), (4, "u", "small"),
            (5, "u", None), (6, "u", odd + "\r\n\r\n"), (7, "u", odd), (7, "u", odd), (8, "u", "z" * 3_000_000), (None, "u", big)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    packages = web_archive.write_archives(pages.repartition(3))
    got = web_archive.read_archives(spark, packages).collect()
    assert packages.groupBy().sum("records").first()[0] == len(got) == len(rows)
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        refers = "9" if html == big and page not in (9, None) else None
        expected.append((str(page) if page else None, "revisit" if refers else "response", refers,
                         hashlib.sha1(data).hexdigest(), len(data), None if refers else data))
    key = lambda r: (r[0] or "", r[3])
    assert sorted(((r["record_id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
                    r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in got), key=key) == sorted(expected, key=key)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_archives(spark, web_archive.write_archives(pages)).count() == 0


def test_members_of_plain_and_zip64_packages():
    for far in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            for name in ("a", "b"):
                with package.open(name, "w", force_zip64=far) as member:
                    member.write(name.encode() * 10)
            package.comment = b"note"
            package.writestr("packed", "zz" * 50, zipfile.ZIP_DEFLATED)
        data = out.getvalue()
        if far:  # the same directory, written with 64-bit fields
            end = data.rfind(b"PK\x05\x06")
            count, size, start = (int.from_bytes(data[end + a:end + b], "little") for a, b in ((10, 12), (12, 16), (16, 20)))
            record = b"PK\x06\x06" + (44).to_bytes(8, "little") + bytes(12) + b"".join(
                n.to_bytes(8, "little") for n in (count, count, size, start))
            locator = b"PK\x06\x07" + bytes(4) + end.to_bytes(8, "little") + (1).to_bytes(4, "little")
            data = data[:end] + record + locator + data[end:end + 8] + b"\xff" * 12 + data[end + 20:]
        members = web_archive.stored_members(pa.PythonFile(io.BytesIO(data), "r"))
        assert {n: data[at:at + size] for n, (at, size) in members.items()} == {"a": b"a" * 10, "b": b"b" * 10}


def test_damage_is_reported():
    record = web_archive.warc_record("1", "u", b"payload", None)
    assert web_archive.parse_record(record)[-1] == b"payload"
    with pytest.raises(ValueError):
        web_archive.parse_record(record.replace(b"payload\r\n", b"pAyload\r\n"))

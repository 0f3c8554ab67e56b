"""Archives: exact round trips, ZIP64 directories and revisit records."""

import hashlib
import io
import zipfile

import pytest

from ringledger.llm import web_archive
from ringledger.llm.zip_members import data_start, stored_members

LONG = "<p>é🙂</p>\r\n\r\n" * 90
# Made-up pages: NULLs, repeats, clashing columns and payloads at the length limit.
PAGES = [(1, "http://a.example/x y", LONG, 1), (2, None, LONG, 1), (7, "http://b.example/\r\nX: y", LONG, 1),
         (7, "http://b.example/", LONG, 1), (None, "http://c.example/", LONG, 1), (4, "u", None, 1), (5, "u", "", 1),
         (6, "u", "x" * 999, 1), (8, "u", "x" * 999, 1), (9, "u", "y" * 1000, 1), (10, "u", "y" * 1000, 1),
         (None, "u", "z" * 1000, 1), (None, "u", "z" * 1000, 1)]


def by_hand():
    rows = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        ids = [p for p, _, h, _ in PAGES if h == html and p is not None]
        kept = max(ids) if len(data) >= 1000 and ids else None
        refers = kept if kept is not None and kept != page_id else None
        rows.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    return sorted(rows, key=str)


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int")
    assert sorted([tuple(r) for r in web_archive.archive_round_trip(pages).collect()], key=str) == by_hand()
    assert web_archive.archive_round_trip(pages.limit(0)).count() == 0


def test_archives_are_plain_zip_files_and_roll_over(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest int").coalesce(1)
    listed = web_archive.write_archives(web_archive.mark_revisits(pages).coalesce(1), str(tmp_path), most_bytes=900).collect()
    assert len(listed) > 1 and sum(r["records"] for r in listed) == len(PAGES)
    for row in listed:
        assert zipfile.ZipFile(row["path"]).testzip() is None


@pytest.mark.parametrize("limit", [10, 1 << 31])
def test_members_of_wide_archives(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("a/first", b"1" * 40)
        archive.writestr("packed", b"2" * 40, zipfile.ZIP_DEFLATED)
        archive.writestr("é", b"3" * 50)
        archive.comment = b"a note"
    members = stored_members(file, len(file.getvalue()))
    assert [(m.name, m.size) for m in members] == [("a/first", 40), ("é", 50)]
    assert file.getvalue()[data_start(file, members[1]):][:50] == b"3" * 50

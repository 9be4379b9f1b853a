"""Loading a folder of export files. All records are made up for the tests."""

import gzip
import os

import pytest

from forumops.plans import ingest
from forumops.sources import export_files
from forumops.sources.tables import flat_schema

FILES = {
    "users/Users-0.xml": "﻿<?xml version='1.0'?>\r\n<users>\r\n <row Id=\"1\" DisplayName=\"A &amp; B\" Text=\"not a user's\" />\r\n<row Id=\"x\" />\r\n</users>\r\n",
    "users/more/U +%20é.xml": '<row Id="1" DisplayName="again" Reputation="n/a" CreationDate="2011-02-03T04:05:06.789" />\n<row Id="2"',
    "comments/C.xml": '<comments>\n<row Id="7" PostId="3" Text="a&#xA;b" />\n\n<row Id="8" /> tail\n</comments>',
    "votes/V.xml": '<row Id="9" />\n',
    "README": '<row Id="10" />\n',
}


@pytest.fixture()
def folder(tmp_dir):
    root = f"{tmp_dir}/users/my export"
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    os.makedirs(f"{root}/posts")
    with gzip.open(f"{root}/posts/P.xml.gz", "wt", encoding="utf-8") as file:
        file.write('<row Id="3" PostTypeId="1" Body="&lt;p&gt;" />\n')
    return root


def test_every_table_quarantine_and_counts(spark, tmp_dir, folder):
    rows = ingest.ingest_export_files(spark, folder, f"{tmp_dir}/out").collect()
    assert rows[0].asDict().keys() >= {"file", "Reputation", "Body", "UserDisplayName"}
    got = sorted((r.file, r.Id, r.DisplayName, r.Body, r.PostId, r.Text) for r in rows)
    assert got == [("comments/C.xml", 7, None, None, 3, "a\nb"), ("posts/P.xml.gz", 3, None, "<p>", None, None),
                   ("users/Users-0.xml", 1, "A & B", None, None, None), ("users/more/U +%20é.xml", 1, "again", None, None, None)]
    assert [str(r.CreationDate) for r in rows if r.DisplayName == "again"] == ["2011-02-03 04:05:06.789000"]
    users = export_files.read_loaded_table(spark, f"{tmp_dir}/out", "users", ingest.DUMP_SCHEMAS)
    assert users.columns == ["file", *ingest.DUMP_USERS.fieldNames()] and users.count() == 2
    bad = export_files.read_quarantine(spark, f"{tmp_dir}/out", ingest.DUMP_SCHEMAS).collect()
    assert sorted((r.file, r.reason, r.line.strip()) for r in bad) == [
        ("comments/C.xml", "malformed record", '<row Id="8" /> tail'), ("users/Users-0.xml", "missing or invalid Id", '<row Id="x" />'),
        ("users/more/U +%20é.xml", "malformed record", '<row Id="2"')]
    counts = {r.file: (r.kept, r.skipped, r.quarantined) for r in export_files.file_counts(spark, f"{tmp_dir}/out", ingest.DUMP_SCHEMAS).collect()}
    assert counts == {"users/Users-0.xml": (1, 3, 1), "users/more/U +%20é.xml": (1, 0, 1), "comments/C.xml": (1, 3, 1), "posts/P.xml.gz": (1, 0, 0)}


def test_folder_without_records(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/export/users")
    with open(f"{tmp_dir}/export/users/empty.xml", "w", encoding="utf-8"):
        pass
    assert ingest.ingest_export_files(spark, f"{tmp_dir}/export", f"{tmp_dir}/out").collect() == []


def test_one_name_with_two_types_is_refused():
    with pytest.raises(ValueError, match="two types"):
        export_files.united({"a": flat_schema("Id bigint"), "b": flat_schema("Id string")})

"""Tests for ZIP extraction. All archives, including corrupt and malicious ones, are synthetic."""

import hashlib
import zipfile

from claimlake.sources.archives import extract_archives
from claimlake.sources.storage import CHUNK_BYTES
from tests.comparing import assert_same_rows
from tests.made_up import write_files, make_zip_archive


def read_folder_contents(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def test_extracts_members_unchanged_and_reports_file_stats(spark, tmp_path):
    members = {
        "plain.csv": b"A\n1\n",
        "data/ends.csv": b"a\r\nb\rc\n\nd",
        "empty.txt": b"",
        "bytes.bin": b"\xff\xfe\x00",
        "cut in a line end.csv": b"x" * (CHUNK_BYTES - 1) + b"\r\ny",
        "../../escape.csv": b"1",
        "/absolute.csv": b"2",
        "..": b"3",
        "é" * 200 + ".csv": b"4",
    }
    archive = make_zip_archive(
        ("plain.csv", b"replaced"), ("data/", b""), *members.items()
    )
    downloads_dir = write_files(tmp_path / "downloads", {"carrier/a.zip": archive})
    report = extract_archives(spark, downloads_dir, str(tmp_path / "out")).collect()

    assert {
        row.member: (row.size_bytes, row.line_count, row.content_md5) for row in report
    } == {
        name: (
            len(content),
            len(content.splitlines()),
            hashlib.md5(content).hexdigest(),
        )
        for name, content in members.items()
    }
    extracted_files = read_folder_contents(tmp_path / "out")
    assert extracted_files == {
        row.extracted_path: members[row.member] for row in report
    }
    assert all(path.startswith("carrier/a.zip/") for path in extracted_files)


def test_corrupt_archives_leave_no_output_and_do_not_affect_valid_archives(
    spark, tmp_path
):
    members = (("first.csv", b"sound"), ("second.csv", b"spoiled"))
    uncompressed_zip = make_zip_archive(*members, method=zipfile.ZIP_STORED)
    archives = {
        "good.zip": make_zip_archive(members[0]),
        "checksum.zip": uncompressed_zip.replace(b"spoiled", b"SPOILED"),
        "bzip2.zip": make_zip_archive(*members, method=zipfile.ZIP_BZIP2).replace(
            b"BZh", b"???"
        ),
        "cut.zip": uncompressed_zip[:60],
        "headless.zip": uncompressed_zip[20:],
        "text.zip": b"no archive",
        "zero.zip": b"",
        "no members.zip": make_zip_archive(),
        "only a folder.zip": make_zip_archive(("data/", b"")),
    }
    downloads_dir = write_files(
        tmp_path / "in", {f"inpatient/{n}": z for n, z in archives.items()}
    )
    first_report = extract_archives(spark, downloads_dir, str(tmp_path / "out"))
    rerun_report = extract_archives(spark, downloads_dir, str(tmp_path / "out"))

    valid_archive_statuses = {
        "good.zip": "extracted",
        "no members.zip": "empty",
        "only a folder.zip": "empty",
    }
    expected = [
        (f"downloads/inpatient/{name}", valid_archive_statuses.get(name, "bad"))
        for name in archives
    ]
    assert sorted(first_report.select("archive_path", "status").collect()) == sorted(
        expected
    )
    assert_same_rows(rerun_report, first_report)
    assert read_folder_contents(tmp_path / "out") == {
        "inpatient/good.zip/first.csv": b"sound"
    }

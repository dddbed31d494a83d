"""Tests for ARC-to-WARC conversion. All archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import re

import pytest
from pyspark.sql import functions as F

from earshot.llm.arc_sections import ArcSection, iter_sections
from earshot.llm.archive_formats import ArcReader, to_warc, iter_warc_records
from earshot.llm.archives import convert_arc, read_warc
from tests.llm.corpus import sort_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE_PAYLOAD = b"x" * 5_000_000


def build_arc_record(
    url: str,
    block: bytes,
    date: str = "19961104142103",
    version: int = 1,
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 made-up.arc"
        if version == 2
        else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_version_block(version: int) -> bytes:
    content = b"%d 0 Tests\nURL and the other field names\n" % version
    return build_arc_record(
        "filedesc://made-up.arc", content, version=version, kind="text/plain"
    )


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def convert_arc_to_warc(content: bytes) -> tuple[list[tuple[dict, bytes]], ArcReader]:
    reader = ArcReader(io.BytesIO(content), "made-up.arc")
    return list(iter_warc_records(io.BytesIO(b"".join(map(to_warc, reader))))), reader


@pytest.mark.parametrize("version", [1, 2])
def test_converts_arc_capture_to_equivalent_warc_response(version):
    payload = b"\x00\xff\r\n\r\nWARC/1.1\r\n" + build_arc_record(
        "http://example.org/inner", b"not a record", version=version
    )
    capture = build_arc_record(
        "http://example.org/a b/é",
        HTTP_HEADER + payload,
        version=version,
        kind="text/html; charset=utf-8",
    )
    ((info, _), (headers, block)), reader = convert_arc_to_warc(
        build_version_block(version) + capture
    )
    assert (info["warc-type"], headers["warc-type"], block) == (
        "warcinfo",
        "response",
        HTTP_HEADER + payload,
    )
    assert headers["warc-target-uri"] == "http://example.org/a%20b/%C3%A9"
    assert (headers["warc-date"], headers["warc-ip-address"]) == (
        "1996-11-04T14:21:03Z",
        "192.0.2.7",
    )
    assert (headers["warc-payload-digest"], headers["warc-block-digest"]) == (
        compute_digest(payload),
        compute_digest(block),
    )
    assert headers.get("arc-result-code") == {1: None, 2: "200"}[version]
    assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", headers["warc-record-id"])
    assert (reader.skipped_bytes, reader.is_complete) == (0, True)


def test_record_ids_are_unique_and_deterministic():
    content = (
        build_version_block(1)
        + build_arc_record("http://example.org/", HTTP_HEADER) * 3
    )
    first, second = (
        [headers["warc-record-id"] for headers, _ in convert_arc_to_warc(content)[0]]
        for _ in range(2)
    )
    assert first == second and len(set(first)) == 4


def test_converts_concatenated_v1_and_v2_files_with_non_http_records():
    dns_record = build_arc_record(
        "dns:example.org", b"192.0.2.7", "200102030405", version=2, kind="text/dns"
    )
    ftp_record = build_arc_record("ftp://example.org/f", b"", kind="no-type")
    records, _ = convert_arc_to_warc(
        build_version_block(2) + dns_record + build_version_block(1) + ftp_record
    )
    assert [
        (headers["warc-type"], headers["content-type"], headers["warc-date"])
        for headers, _ in records[1::2]
    ] == [
        ("resource", "text/dns", "2001-02-03T04:05:00Z"),
        ("resource", "application/octet-stream", "1996-11-04T14:21:03Z"),
    ]


def test_skips_and_reports_corrupt_data():
    valid_record = build_arc_record("http://example.org/", HTTP_HEADER + b"page")
    bad_date_record = build_arc_record("http://example.org/", b"lost", "19961399000000")
    records, reader = convert_arc_to_warc(
        build_version_block(1)
        + b"noise\n"
        + bad_date_record
        + valid_record
        + valid_record[:-3]
    )
    assert [
        (headers.get("warc-truncated"), block) for headers, block in records[1:]
    ] == [
        (None, HTTP_HEADER + b"page"),
        ("unspecified", HTTP_HEADER + b"pa"),
    ]
    assert (reader.skipped_bytes, reader.is_complete) == (
        len(b"noise\n" + bad_date_record),
        False,
    )


def test_truncated_warc_record_raises():
    with pytest.raises(ValueError):
        list(
            iter_warc_records(
                io.BytesIO(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nshort")
            )
        )


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    def build_capture(name: str, payload: bytes, year: int, version: int = 1) -> bytes:
        return build_arc_record(
            f"http://example.org/{name}",
            HTTP_HEADER + payload,
            f"{year}0101000000",
            version,
        )

    folder = tmp_path_factory.mktemp("old crawl")
    (folder / "inner").mkdir()
    uncompressed = [
        build_version_block(1),
        build_capture("a", b"same", 2001),
        build_capture("b", b"", 2001),
        build_capture("long", LARGE_PAYLOAD, 2001),
    ]
    gzip_members = [
        build_version_block(2),
        build_capture("c", b"same", 1999, 2),
        build_capture("d", b"", 2001, 2),
    ]
    gzip_members += [build_capture("e", b"flood", 2002, 2)] * 900
    (folder / "first.arc").write_bytes(b"".join(uncompressed))
    (folder / "inner" / "second.arc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_members))
    )
    truncated_member = gzip.compress(build_capture("f", b"lost", 2003))[:30]
    (folder / "cut.arc.gz").write_bytes(
        gzip.compress(build_version_block(1)) + truncated_member
    )
    (folder / "notes.txt").write_text("no archive")
    return str(folder)


def read_revisit_pairs(spark, folder: str) -> set[tuple[str, str]]:
    records = (
        read_warc(spark, folder, with_payloads=False)
        .where("record_type != 'warcinfo'")
        .collect()
    )
    names_by_id = {row.record_id: row.target_uri.rpartition("/")[2] for row in records}
    return {
        (names_by_id[row.record_id], names_by_id[row.refers_to])
        for row in records
        if row.record_type == "revisit"
    }


def test_deduplicates_payloads_across_files(cluster, source, tmp_path):
    report = convert_arc(cluster, source, str(tmp_path))
    assert sort_rows(
        report.select("file", "n_records", "n_revisits", "is_complete")
    ) == [
        ("cut.arc.gz", 1, 0, False),
        ("first.arc", 4, 1, True),
        ("inner/second.arc.gz", 903, 900, True),
    ]
    assert read_revisit_pairs(cluster, str(tmp_path)) == {
        ("a", "c"),
        ("d", "b"),
        ("e", "e"),
    }
    records = read_warc(cluster, str(tmp_path)).collect()
    assert sorted(row.payload for row in records if row.record_type == "response") == [
        b"",
        b"flood",
        b"same",
        LARGE_PAYLOAD,
    ]
    assert all(row.is_intact for row in records)
    with pytest.raises(FileExistsError):
        convert_arc(cluster, source, str(tmp_path))


def test_splitting_large_files_into_sections_preserves_output_bytes(
    cluster, source, tmp_path
):
    def convert_and_read(folder: str, **options) -> tuple[list, bytes]:
        report = (
            convert_arc(cluster, source, str(tmp_path / folder), **options)
            .orderBy("warc_file")
            .collect()
        )
        return report, b"".join(
            (tmp_path / folder / row.warc_file).read_bytes() for row in report
        )

    (unsplit_report, unsplit_bytes), (split_report, split_bytes) = convert_and_read(
        "whole"
    ), convert_and_read("cut", section_bytes=10_000)
    assert split_bytes == unsplit_bytes
    assert (
        max(row.n_records for row in split_report)
        < 100
        < max(row.n_records for row in unsplit_report)
    )
    assert sum(row.n_revisits for row in split_report) == sum(
        row.n_revisits for row in unsplit_report
    )


COMPRESSION_CASES = {
    "plain": (b"".join, 43),
    "by record": (lambda parts: b"".join(gzip.compress(part, 0) for part in parts), 43),
    "as a whole": (lambda parts: gzip.compress(b"".join(parts)), 1),
    "in halves": (
        lambda parts: b"".join(
            gzip.compress(part[:9]) + gzip.compress(part[9:]) for part in parts
        ),
        43,
    ),
    "cut short": (lambda parts: b"".join(map(gzip.compress, parts))[:-60], 42),
    "padded": (
        lambda parts: b"".join(gzip.compress(part) + bytes(9) for part in parts),
        1,
    ),
}


@pytest.mark.parametrize("packing", COMPRESSION_CASES)
def test_sections_contain_each_record_once_and_ignore_nested_records(tmp_path, packing):
    def read_sections(sections: list[ArcSection]) -> tuple[list, int, bool]:
        records, skipped_bytes, is_complete = [], 0, True
        for section in sections:
            with section.reader(str(tmp_path)) as reader:
                records += reader
            skipped_bytes = skipped_bytes + reader.skipped_bytes
            is_complete = is_complete and reader.is_complete
        return records, skipped_bytes, is_complete

    inner = build_arc_record("http://example.org/inner", HTTP_HEADER)
    outer_records = [
        build_arc_record(
            "http://example.org/",
            HTTP_HEADER + inner + gzip.compress(inner),
            version=version,
        )
        for version in (1, 2)
    ]
    parts = [
        build_version_block(1),
        *[outer_records[0]] * 20,
        b"noise\n",
        build_arc_record("http://example.org/long", LARGE_PAYLOAD),
    ]
    encode, expected_sections = COMPRESSION_CASES[packing]
    (tmp_path / "a.arc").write_bytes(
        encode([*parts, build_version_block(2), *[outer_records[1]] * 20])
    )
    sections = list(iter_sections(str(tmp_path), "a.arc", 1))
    assert len(sections) == expected_sections and read_sections(
        sections
    ) == read_sections([ArcSection("a.arc")])


def test_respects_min_revisit_bytes_and_custom_precedence(spark, source, tmp_path):
    convert_arc(
        spark,
        source,
        str(tmp_path),
        min_revisit_bytes=4,
        precedence=F.col("target_uri"),
    )
    assert read_revisit_pairs(spark, str(tmp_path)) == {("c", "a"), ("e", "e")}


def test_empty_source_folder_produces_no_files(spark, tmp_path_factory):
    source, target = (
        str(tmp_path_factory.mktemp(name)) for name in ("source", "target")
    )
    assert convert_arc(spark, source, target).isEmpty()
    assert read_warc(spark, target).isEmpty()


def test_converts_file_without_records_but_skips_zero_byte_file(
    spark, tmp_path_factory
):
    source, target = (tmp_path_factory.mktemp(name) for name in ("source", "target"))
    (source / "no_bytes.arc").touch()
    (source / "no_records.arc.gz").write_bytes(gzip.compress(b""))
    report = convert_arc(spark, str(source), str(target))
    assert sort_rows(report.select("file", "n_records")) == [("no_records.arc.gz", 0)]

import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from demandcast.llm import jobs, warc
from demandcast.llm.__main__ import main
from demandcast.llm.archive import read_archive, write_archive
from tests.llm.made_up import (
    LONG_TEXT,
    sort_rows,
    collect_sorted_tuples,
    with_colliding_columns,
)
from tests.support import make_df

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)
# Synthetic pages, including a body that mimics a WARC record and a URL with an injected header.
PAGES = [
    *((n, f"https://example.org/{n}", "<p>très common</p>") for n in range(100, 140)),
    (1, "https://example.org/é", None),
    (2, None, ""),
    (
        3,
        "https://example.org/\r\nPage-ID: 4",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (5, "https://example.org/long", LONG_TEXT),
    *[(7, "https://example.org/twice", "tie")] * 2,
    (6, "https://example.org/earlier", "tie"),
    (None, "https://example.org/unnamed", "tie"),
    (None, "https://example.org/alone", "alone"),
]


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def expected_index(pages, min_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads, key=lambda p: p[0] or -1)
    }
    rows = []
    for page_id, payload in payloads:
        is_revisit = page_id != max_id_by_payload[payload] and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return sort_rows(rows)


def make_warc_record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b" % (
        fields,
        len(block),
        block,
    )


@pytest.mark.parametrize(("pages", "min_bytes"), [(PAGES, 0), (PAGES, 4), ([], 0)])
def test_archive_round_trips_pages_and_revisits(spark, tmp_path, pages, min_bytes):
    records = warc.build_page_records(
        make_pages_df(spark, pages), CAPTURE_TIME, min_bytes
    )
    write_archive(records, str(tmp_path))
    restored = read_archive(spark, str(tmp_path))
    assert collect_sorted_tuples(restored) == collect_sorted_tuples(records)
    assert collect_sorted_tuples(
        warc.build_page_index(restored).drop("url")
    ) == expected_index(pages, min_bytes)
    stored_payloads = dict(spark.read.parquet(str(tmp_path / "payloads")).collect())
    assert sorted(stored_payloads.values()) == sorted(
        {(html or "").encode() for *_, html in pages}
    )
    assert all(
        hashlib.sha256(payload).digest() == key
        for key, payload in stored_payloads.items()
    )


def test_warc_files_are_well_formed_and_round_trip(spark, tmp_path):
    records = warc.build_page_records(make_pages_df(spark, PAGES), CAPTURE_TIME)
    output_dir = tmp_path / "files"
    warc.write_warc_files(records, str(output_dir), records_per_file=4)
    assert collect_sorted_tuples(
        warc.read_warc_files(spark, str(output_dir))
    ) == collect_sorted_tuples(records)

    remaining = b"".join(
        gzip.decompress(f.read_bytes()) for f in output_dir.glob("part-*")
    )
    headers = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        remaining = remaining[int(headers[-1]["Content-Length"]) :]
        assert (version, remaining[:4]) == ("WARC/1.1", b"\r\n\r\n")
        remaining = remaining[4:]
    assert len(headers) == len(PAGES)
    assert {fields["WARC-Date"] for fields in headers} == {"2024-05-06T07:08:09Z"}
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    } < response_ids


def test_third_party_records_are_restored_byte_for_byte(spark, tmp_path):
    response_fields = b"WARC-Type: response\r\nCONTENT-TYPE:application/http"
    binary_payload = bytes(range(256)) * 3
    originals = [
        make_warc_record(
            b"WARC-Type: warcinfo\r\nX-Odd:\t\xff folded\r\n  on",
            b"software: none\r\n\r\nx",
        ),
        make_warc_record(
            response_fields, b"HTTP/1.0 200 OK\r\nA:  1\r\n\r\n" + binary_payload
        ),
        make_warc_record(
            response_fields, b"HTTP/1.1 404 \xe9\r\n\r\n" + binary_payload
        ),
        make_warc_record(response_fields, b"HTTP/1.1 200 cut short"),
        make_warc_record(b"WARC-Type: metadata", b""),
    ]
    warc_path = tmp_path / "crawl.warc.gz"
    archive_dir = str(tmp_path / "archive")
    warc_path.write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in originals)
    )
    write_archive(warc.read_warc_files(spark, str(warc_path)), archive_dir)
    assert collect_sorted_tuples(
        warc.serialise_records(read_archive(spark, archive_dir))
    ) == sort_rows(zip(originals))
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 3
    assert (
        read_archive(
            spark, archive_dir, warc.header_field("WARC-Type") == "response"
        ).count()
        == 3
    )

    warc_path.write_bytes(originals[1][:-10])
    with pytest.raises(PySparkException, match="malformed WARC record"):
        warc.read_warc_files(spark, str(warc_path)).collect()


@pytest.mark.parametrize("damaged", ["payload", "address"])
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, damaged):
    write_archive(
        warc.build_page_records(make_pages_df(spark, PAGES[:1]), CAPTURE_TIME),
        f"{tmp_path}/good",
    )
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    payloads = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        damaged, lit(b"?")
    )
    payloads.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(PySparkException, match="missing or altered payload"):
        read_archive(spark, f"{tmp_path}/bad").collect()


def test_job_archives_and_indexes_every_sample_page(spark, sample_data, tmp_path):
    index_dir = str(tmp_path / "index")
    archive_dir = str(tmp_path / "archive")
    main(
        [
            "archive_pages",
            "--data",
            sample_data,
            "--output",
            index_dir,
            "--archive-dir",
            archive_dir,
        ]
    )
    pages = jobs.read_table(spark, sample_data, "pages").collect()
    assert collect_sorted_tuples(
        spark.read.parquet(index_dir).drop("url")
    ) == expected_index(pages)
    assert read_archive(spark, archive_dir).count() == len(pages)

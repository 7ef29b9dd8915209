"""Test WARC round trips and corruption handling. All pages and corrupt data are synthetic."""

import io
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpora import with_conflicting_columns, words
from tidecast.llm.warc import (
    CompressionConfig,
    fetch_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tidecast.llm.warc_format import (
    ArchiveReader,
    WarcError,
    format_record,
    parse_record,
)

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-05-06T07:08:09Z",
    "WARC-Target-URI": "http://a.example/",
}
RECORD = format_record(FIELDS, b"hello")


def create_pages_df(spark, rows):
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_archives_contain_dictionary_and_one_frame_per_record(spark, tmp_path):
    rng = random.Random(2)
    folder = tmp_path / "a b%20é"
    html = [f"<html><p>{' '.join(words(rng, 80, 300))}</p></html>" for _ in range(400)]
    html += ["é\r\n\r\nWARC/1.1\r\n\x00", "long " * 1_000_000]
    pages = create_pages_df(
        spark, [(n, f"http://a.example/{n}", page) for n, page in enumerate(html)]
    )
    index = write_archives(pages, str(folder), CompressionConfig(archive_bytes=40_000))
    entries = index.collect()
    archives = sorted(folder.glob("*.warc.zst"))
    assert len(archives) > 2 and not list(folder.glob(".part*"))

    for path in archives:
        data = path.read_bytes()
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        file_entries = [
            entry for entry in entries if Path(entry.archive).name == path.name
        ]
        assert magic == 0x184D2A5D and len(data) == 8 + size + sum(
            entry.length for entry in file_entries
        )
        for entry in file_entries:
            frame = data[entry.offset : entry.offset + entry.length]
            assert (
                zstandard.get_frame_parameters(frame).dict_id
                == dictionary.dict_id()
                != 0
            )
            record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
            assert record.endswith(
                f"\r\n\r\n{html[int(entry.page_id)]}\r\n\r\n".encode()
            )

    records = read_archives(spark, str(folder)).collect()
    assert sorted((int(r.page_id), r.payload.decode()) for r in records) == list(
        enumerate(html)
    )
    assert {(r.url, r.offset) for r in records} == {(e.url, e.offset) for e in entries}
    fetched = fetch_records(index.filter("page_id IN (3, 77, 400)")).collect()
    assert {int(r.page_id): r.payload.decode() for r in fetched} == {
        n: html[n] for n in (3, 77, 400)
    }


def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    cases = [
        ((5, "u", "same"), ("5", "u", "revisit", 4, "2")),
        ((2, "b", "same"), ("2", "b", "revisit", 4, "2")),
        ((2, "a", "same"), ("2", "a", "response", 4, None)),
        ((None, "u", "same"), (None, "u", "revisit", 4, "2")),
        ((7, "u", "é"), ("7", "u", "response", 2, None)),
        ((7, "u", "é"), ("7", "u", "revisit", 2, "7")),
        ((8, None, None), ("8", "about:blank", "response", 0, None)),
        ((9, "a b\r\nX: é", ""), ("9", "a%20b%0D%0AX:%20%C3%A9", "revisit", 0, "8")),
    ]
    pages = create_pages_df(spark, [page for page, _ in cases])
    write_archives(pages, str(tmp_path))
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    actual = records.select(
        "page_id", "url", "record_type", "payload_bytes", "original_page_id"
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        record for _, record in cases
    )
    assert records.select("record_id").distinct().count() == len(cases)
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_pages_df(spark, []), f"{tmp_path}/new").collect() == []
    assert resolve_revisits(read_archives(spark, f"{tmp_path}/new")).collect() == []


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "starts with"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: 500", "Content-Length"),
        (b"Length: 5", b"Length: -4", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length"),
        (b"Length: 5", b"Length: 5\r\ncontent-length: 5", "repeated"),
        (b"WARC-Date", b"Other-Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"Other-URI", "warc-target-uri is missing"),
        (b"2024-05-06T", b"yesterday ", "no date"),
        (b"WARC-Type:", b"WARC Type", "no field"),
        (b"hello", b"jello", "block-digest"),
        (
            b"WARC-Type",
            b"WARC-Payload-Digest: sha256:00\r\nWARC-Type",
            "payload-digest",
        ),
    ],
    ids=range(12),
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_reads_third_party_archives():
    folded_record = RECORD.replace(
        b"1.1\r\nWARC-Type: ", b"1.0\r\nNote: a\r\n\tb\r\nwarc-type:"
    )
    samples = [format_record(FIELDS, str(n).encode()) for n in range(300)]
    dictionary = zstandard.train_dictionary(2_000, samples)
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    data = (
        dict_frame
        + encoder.compress(RECORD)
        + extension_frame
        + encoder.compress(folded_record)
    )
    reader = ArchiveReader(io.BytesIO(data), 10_000)
    first, second = (parse_record(reader.decode(frame)) for frame in reader.frames())
    assert (
        first.payload == second.payload == b"hello" and second.fields["note"] == "a b"
    )


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    oversized_frame = zstandard.compress(format_record(FIELDS, bytes(500_000)))
    files = {
        "checksum": (
            valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame,
            ["checksum", None],
        ),
        "cut": (valid_frame + valid_frame[:-9], [None, "ends inside"]),
        "junk": (valid_frame + b"junk" + valid_frame, [None, "no frame"]),
        "bomb": (oversized_frame + valid_frame, ["more than", None]),
        "dictionary": (struct.pack("<II", 0x184D2A5D, 99) + b"short", ["ends inside"]),
    }
    for name, (data, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(data)
    rows = read_archives(
        spark, str(tmp_path), strict=False, max_bytes=100_000
    ).collect()
    for name, (_, expected_errors) in files.items():
        file_rows = [row for row in rows if row.archive.endswith(f"/{name}.warc.zst")]
        for row, expected_error in zip(file_rows, expected_errors, strict=True):
            assert (
                expected_error in row.error
                if expected_error
                else row.payload == b"hello"
            )
    with pytest.raises(PythonException, match="WarcError"):
        read_archives(spark, str(tmp_path)).collect()

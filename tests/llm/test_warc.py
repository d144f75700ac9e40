import base64
import hashlib
import random
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from logferry.llm.warc import read_archives, write_archives
from tests.llm.corpora import random_sentence, make_parquet_df

PAGE_SCHEMA = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "payload": pa.string(),
}
NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)


def page(n: int) -> tuple:
    html = f"<html><nav>{random_sentence('menu', 150)}</nav><p>{random_sentence(n, 30)}</p></html>"
    return n, f"http://example.org/{n}", html


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def trained_on(monkeypatch: pytest.MonkeyPatch) -> list[bytes]:
    """Capture the records passed to the zstd dictionary trainer."""
    captured_records = []
    original_train = zstandard.train_dictionary

    def capture_and_train(n_bytes: int, records: list[bytes], **kwargs):
        captured_records.extend(records)
        return original_train(n_bytes, records, **kwargs)

    monkeypatch.setattr(zstandard, "train_dictionary", capture_and_train)
    return captured_records


def test_pages_round_trip_with_duplicates_as_revisits(either, tmp_path):
    # The URL and HTML of page 104 are crafted to mimic parts of the archive format.
    injection_row = (
        104,
        "http://é.org/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nP*M\x18\0\0\0\0 日本",
    )
    responses = [page(n) for n in range(40)] + [
        page(3),
        (100, None, None),
        injection_row,
    ]
    responses += [
        (105, "huge", random_sentence("huge", 300_000)),
        (None, "no id", "alone"),
    ]
    duplicates = [
        (n, f"http://mirror.org/{n}", page(7)[2]) for n in (None, *range(50, 90))
    ]
    duplicates += [(101, "empty", "")]
    write_archives(
        make_parquet_df(either, PAGE_SCHEMA, responses + duplicates),
        f"{tmp_path}/out",
        NOON,
    )
    records = read_archives(either, f"{tmp_path}/out").collect()

    expected = Counter()
    for row in responses + duplicates:
        payload = (row[2] or "").encode()
        revisit_fields = "revisit", 7 if payload else 100, None
        record_fields = (
            revisit_fields if row in duplicates else ("response", None, payload)
        )
        expected[row[0], len(payload), digest(payload), *record_fields] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert (
        Counter(tuple(record[name] for name in columns) for record in records)
        == expected
    )
    urls = {record.page_id: record.url for record in records}
    assert urls[100] == "about:blank"
    assert urls[104] == "http://%C3%A9.org/a%20b%0D%0AWARC-Type:%20x"


def test_files_start_with_dictionary_and_have_one_frame_per_record(spark, tmp_path):
    pages_df = make_parquet_df(spark, PAGE_SCHEMA, map(page, range(300)))
    write_archives(pages_df, f"{tmp_path}/out", NOON, records_per_file=40)
    records = read_archives(spark, f"{tmp_path}/out").collect()
    assert len(records) == 300 and max(Counter(r.file for r in records).values()) == 40

    n_bytes_without_dict = 0
    for record in records:
        data = Path(record.file.removeprefix("file:")).read_bytes()
        magic, dict_size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D and record.file.endswith(".warc.zst")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        )
        frame = data[record.offset : record.offset + record.length]
        content = decompressor.decompress(frame, allow_extra_data=False)
        assert content.startswith(b"WARC/1.1\r\n")
        assert content.endswith(record.payload + b"\r\n\r\n")
        n_bytes_without_dict += len(zstandard.compress(content))
    assert sum(record.length for record in records) < n_bytes_without_dict / 2


def test_dictionary_includes_markup_from_end_of_long_pages(spark, tmp_path):
    # Each synthetic page is 40 kB of random data followed by a shared footer.
    footer = "<footer><a href='/imprint'>Imprint</a></footer>"
    rows = [
        (n, str(n), random.Random(n).randbytes(20_000).hex() + footer)
        for n in range(40)
    ]
    write_archives(make_parquet_df(spark, PAGE_SCHEMA, rows), f"{tmp_path}/out", NOON)

    data = next(tmp_path.glob("out/*.warc.zst")).read_bytes()
    _, dict_size = struct.unpack_from("<II", data)
    assert footer.encode() in data[8 : 8 + dict_size]


def test_dictionary_trains_on_all_pages_when_within_sample_budget(
    spark, tmp_path, trained_on
):
    write_archives(
        make_parquet_df(spark, PAGE_SCHEMA, map(page, range(1500))),
        f"{tmp_path}/out",
        NOON,
    )
    assert len(set(trained_on)) == 1500


def test_sample_fills_budget_with_whole_records_when_ids_are_null(
    spark, tmp_path, trained_on
):
    texts = [random_sentence(n, 1000) for n in range(200)]
    pages_df = make_parquet_df(
        spark, PAGE_SCHEMA, [(None, None, text) for text in texts * 3]
    )
    write_archives(pages_df, f"{tmp_path}/out", NOON, sample_bytes=200_000)

    payloads = [record.split(b"\r\n\r\n")[2].decode() for record in trained_on]
    assert len(set(payloads)) == len(payloads) and set(payloads) < set(texts)
    assert sum(map(len, trained_on)) == pytest.approx(
        200_000, abs=max(map(len, trained_on))
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_parquet_df(
        spark,
        PAGE_SCHEMA,
        [(1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")],
    )
    write_archives(pages_df, f"{tmp_path}/out", NOON, min_revisit_bytes=2)
    refers_to_by_page = dict(
        read_archives(spark, f"{tmp_path}/out").select("page_id", "refers_to").collect()
    )
    assert refers_to_by_page == {1: None, 2: None, 3: None, 4: 3}
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages_df, f"{tmp_path}/out", NOON)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows):
    write_archives(make_parquet_df(spark, PAGE_SCHEMA, rows), f"{tmp_path}/out", NOON)
    assert read_archives(spark, f"{tmp_path}/out").count() == len(rows)

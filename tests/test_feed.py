"""Tests for the feed source. URLs and responses are mocked, so no server is needed."""

import io
import json
import time
from datetime import date
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from tests.comparison import to_sorted_rows
from tests.rows import get_file_mtimes, make_df, make_sale, utc, values
from tillhouse.jobs.ingest import ingest_day
from tillhouse.sinks.exports import publish_feed
from tillhouse.sources import transport
from tillhouse.sources.bundles import read_table_bundle
from tillhouse.sources.feed import Feed, fetch_days, read_daily_feed

FEED_URL = "https://feed.invalid"
RECORDS = [
    {"sale_id": 1, "device_type": 'tricky "},{" 椅'},
    {"slash": "\\"},
    {"nested": [{"a": {}}]},
    {},
]


def fetch(chunks: list[bytes], status: int = 200) -> list[dict]:
    response_stream = transport.request(
        lambda url, timeout: (status, iter(chunks)), FEED_URL, 10
    )
    return list(
        map(json.loads, b"".join(transport.as_json_lines(response_stream)).splitlines())
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
@pytest.mark.parametrize("records", [RECORDS, []])
def test_parses_records_across_chunk_boundaries(records, block_size):
    body = json.dumps(records, indent=1, ensure_ascii=False).encode()
    result = fetch(
        [body[start : start + block_size] for start in range(0, len(body), block_size)]
    )
    assert result == records


@pytest.mark.parametrize(
    "body", [b"", b"[", b"[{}", b"[{},]", b"[{}] x", b"[{}, 5]", b'{"error": "busy"}']
)
def test_incomplete_or_malformed_response_raises(body):
    with pytest.raises(transport.FeedError, match="not a complete JSON array"):
        fetch([body])


def test_http_error_status_raises():
    with pytest.raises(transport.FeedError, match="status 500"):
        fetch([b"[]"], status=500)


def test_stalled_response_times_out():
    def stream_then_stall():
        yield b"["
        time.sleep(1)

    with pytest.raises(transport.FeedError, match="did not answer"):
        list(
            transport.request(
                lambda url, timeout: (200, stream_then_stall()), FEED_URL, 0.1
            )
        )


def test_slow_response_fails_only_when_deadline_is_set():
    def send_slowly(url: str, timeout: float):
        return 200, (time.sleep(0.05) or b" " for _ in range(10))

    assert len(list(transport.request(send_slowly, FEED_URL, 5))) == 10
    with pytest.raises(transport.FeedError, match="did not finish within 0.2"):
        list(transport.request(send_slowly, FEED_URL, 5, deadline=0.2))


def test_large_record_is_accepted_unless_it_exceeds_max_record_bytes():
    chunks = [b'[{"note": "', *[b"x" * 2**20] * 20, b'"}]']
    assert (
        len(json.loads(b"".join(transport.as_json_lines(iter(chunks))))["note"])
        == 20 * 2**20
    )
    with pytest.raises(transport.FeedError, match="longer than the limit"):
        list(transport.as_json_lines(iter(chunks), max_record_bytes=2**22))


def test_large_daily_response_is_parsed_and_written_by_multiple_tasks(
    spark, raw_root, raw, monkeypatch
):
    def fake_send(url: str, timeout: float):
        return 200, iter(
            [b"[{}", *(b', {"sale_id": %d}' % sale_id for sale_id in range(300)), b"]"]
        )

    monkeypatch.setattr("tillhouse.sources.feed.BYTES_PER_SHARE", 1000)
    ingest_day(spark, Feed(FEED_URL, send=fake_send), raw_root, utc(2025, 1, 31))
    assert len({path.split("part-")[1][:5] for path in get_file_mtimes(raw.root)}) > 1
    assert values(raw.landed("")) == [None, *range(300)]


def test_publishes_sales_with_invalid_date_keys(spark, tmp_path):
    invalid_keys = [-1, 0, 20251301]
    publish_feed(
        make_df(spark, [make_sale(1, 1, key) for key in [*invalid_keys, None]]),
        str(tmp_path),
    )
    assert (
        values(fetch_days(spark, str(tmp_path), invalid_keys), "date_id")
        == invalid_keys
    )


def test_http_transport_propagates_timeout_and_status(monkeypatch):
    def fake_urlopen(url: str, timeout: float):
        assert timeout == 10
        if url.endswith("gone"):
            raise HTTPError(url, 404, "not found", {}, None)
        response = io.BytesIO(b"[]")
        response.status = 200
        return response

    monkeypatch.setattr(transport, "urlopen", fake_urlopen)
    assert b"".join(transport.request(transport.http_transport, FEED_URL, 10)) == b"[]"
    with pytest.raises(transport.FeedError, match="status 404"):
        list(transport.request(transport.http_transport, f"{FEED_URL}/gone", 10))


def test_requests_each_day_once_with_ten_second_timeout(spark):
    def echo_request(url: str, timeout: float):
        return 200, iter(
            [json.dumps([{"device_type": url, "discount": timeout}]).encode()]
        )

    feed_df = read_daily_feed(
        spark, Feed(FEED_URL, send=echo_request), date(2024, 2, 28), date(2024, 3, 1)
    )
    assert to_sorted_rows(
        feed_df.select("request_date", "device_type", "discount")
    ) == [
        (day, f"{FEED_URL}/sales?date={day:%Y%m%d}", 10.0)
        for day in (date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1))
    ]


def test_read_fails_when_feed_directory_is_missing(spark, tmp_path):
    with pytest.raises(PythonException, match="status 503"):
        read_daily_feed(
            spark, str(tmp_path), date(2025, 1, 1), date(2025, 1, 1)
        ).collect()


def test_reads_table_bundle_from_feed(spark):
    def fake_send(url: str, timeout: float):
        body = {"data": {"dim_store": [{"store_id": 1, "store_name": url}]}}
        return 200, iter([json.dumps(body).encode()])

    tables = read_table_bundle(spark, Feed(FEED_URL, send=fake_send))
    assert values(tables["dim_store"], "store_name") == [f"{FEED_URL}/dimension_tables"]
    assert tables["dim_product"].isEmpty()

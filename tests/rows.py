"""Helpers for building small test inputs and injecting mid-job failures."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import to_sorted_rows
from tillhouse.schemas import DIMENSION_BUNDLES, FACT_SALES, RAW_FILES
from tillhouse.sources.raw_zone import RawZone


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_sale(
    sale_id: int | None,
    order_id: int | None = 1,
    date_id: int | None = 20250131,
    **fields,
) -> dict:
    return {
        "sale_id": sale_id,
        "order_id": order_id,
        "date_id": date_id,
        "product_id": 1,
        "customer_id": 1,
        "store_id": 1,
        "quantity": 1,
        "unit_price": 100.0,
        "discount": 0.0,
        "total_amount": 100.0,
        "payment_method": "PayPal",
        "device_type": "Mobile",
        **fields,
    }


# Order 10 spans two days across a month boundary; two sales have a null order_id.
TWO_DAY_SALES = [
    make_sale(1, 10, 20250131),
    make_sale(2, 10, 20250131),
    make_sale(3, 11, 20250131),
    make_sale(4, 10, 20250201),
    make_sale(5, 12, 20250201),
    make_sale(6, None, 20250201),
    make_sale(7, None, 20250201),
]


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = FACT_SALES
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def columns(spark: SparkSession, **column_data: list) -> DataFrame:
    return spark.createDataFrame(pa.table(column_data))


def objects(spark: SparkSession, *bodies: list | dict | str) -> DataFrame:
    """Build a raw files DataFrame, assigning IDs from 1 in the given arrival order."""
    rows = [
        {
            "file_id": file_id,
            "object_key": f"{file_id}.json",
            "landed_at": utc(2025, 1, 1),
            "body": _serialize_body(body),
        }
        for file_id, body in enumerate(bodies, start=1)
    ]
    return make_df(spark, rows, RAW_FILES)


def make_bundle_pages(
    spark: SparkSession, *fetches: tuple[int, dict | str]
) -> DataFrame:
    """Build bundle pages from pairs of fetch month and either a ``data`` dict or a raw body."""
    rows = [
        {
            "bundle_id": bundle_id,
            "fetched_at": utc(2025, month, 1),
            "body": (
                data
                if isinstance(data, str)
                else _serialize_body({"tables": [], "data": data})
            ),
        }
        for bundle_id, (month, data) in enumerate(fetches)
    ]
    return make_df(spark, rows, DIMENSION_BUNDLES)


def write_raw_file(zone: RawZone, key: str, body: list | dict | str) -> str:
    """Write a file to the raw zone as an external producer would, and return its path."""
    path = Path(zone.root, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(_serialize_body(body))
    return str(path)


def values(df: DataFrame, column: str = "sale_id") -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in to_sorted_rows(df.select(column))]


def get_file_mtimes(*path_parts: str) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    paths = Path(*path_parts).rglob("[!._]*")
    return {str(path): path.stat().st_mtime_ns for path in paths if path.is_file()}


@contextmanager
def stopped_at(owner, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure just before the given call to a method and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _serialize_body(body: list | dict | str) -> str:
    return body if isinstance(body, str) else json.dumps(body)

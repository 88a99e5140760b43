"""Tests for order summaries on input much larger than the target size per task."""

from tests.comparison import to_sorted_rows
from tests.rows import make_df, make_sale
from tillhouse import sizing
from tillhouse.analytics.orders import summarize_orders
from tillhouse.session import shuffle_partitions
from tillhouse.storage import materialize


def test_aggregation_parallelism_scales_with_input_size(spark, monkeypatch, configure):
    sales_df = materialize(
        make_df(spark, [make_sale(sale_id, sale_id // 2) for sale_id in range(8000)])
    )
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.input_bytes(sales_df) // 12
    )
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    summaries_df = summarize_orders(sales_df)
    assert len(summaries_df.inputFiles()) > shuffle_partitions(spark)
    assert to_sorted_rows(summaries_df.groupBy("sales", "revenue_cents").count()) == [
        (2, 20_000, 4000)
    ]
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )

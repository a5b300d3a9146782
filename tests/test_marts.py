from tests.builders import utc_timestamp, rows
from tests.skew import count_shuffled_rows, without_rescue
from tickloom.marts.charts import build_candles
from tickloom.marts.revisions import get_final_bars
from tickloom.sources.tables import load


def get_scan_metadata(df) -> str:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    assert leaves.size() == 1
    return leaves.head().metadata().toString()


def test_candles_shuffle_each_tick_and_each_minute_once(spark):
    ticks_df = spark.range(3000).selectExpr(
        "'A' AS symbol",
        "timestamp_seconds(id * 10) AS event_time",
        "0 AS msg_partition",
        # Using id directly would let Spark infer that ticks are already partitioned by offset.
        "id + 1 AS msg_offset",
        "1D AS price",
    )
    with without_rescue(spark):
        assert count_shuffled_rows(build_candles(ticks_df)) <= 3000 + 500


def test_final_bars_scan_prunes_unused_columns(spark, sample_dir):
    scan_metadata = get_scan_metadata(
        get_final_bars(load(spark, sample_dir, "stock_metrics"))
    )
    assert (
        "IsNotNull(symbol)" in scan_metadata
        and "market_cap" not in scan_metadata
        and "source" not in scan_metadata
    )

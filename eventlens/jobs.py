"""Run a ready-made job by name and write its result.

    spark-submit --py-files eventlens.zip -m eventlens hot_items \\
        --data /data/shop --out /tables/hot_items --format parquet

Every job reads the raw tables it needs from ``--data`` (``<table>.parquet``)
and its result is written to ``--out``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import account_security, billing, call_streams, call_windows, calls, delays, items
from eventlens.plans import logins, orders, sensors, shop, topics, urls, warehouse, words
from eventlens.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hot_items": items.hot_items,
    "hot_items_batch": items.hot_items_batch,
    "hot_items_report": items.hot_items_report,
    "hot_items_approx": items.hot_items_approx,
    "item_view_counts": items.item_view_counts,
    "items_bought_together": shop.items_bought_together,
    "purchase_funnel": shop.purchase_funnel,
    "visitor_traffic_hourly": shop.visitor_traffic_hourly,
    "shop_visits": shop.shop_visits,
    "sales_report": shop.sales_report,
    "visitor_retention": shop.visitor_retention,
    "station_peak_load": billing.station_peak_load,
    "subscriber_statement": billing.subscriber_statement,
    "payments_to_refund": orders.payments_to_refund,
    "hot_categories": items.hot_categories,
    "access_log_ingest": urls.access_log_ingest,
    "hot_urls": urls.hot_urls,
    "hot_urls_batch": urls.hot_urls_batch,
    "hot_urls_report": urls.hot_urls_report,
    "url_view_counts": urls.url_view_counts,
    "calls_select": calls.calls_select,
    "call_side_output": calls.call_side_output,
    "call_count_by_station": calls.call_count_by_station,
    "call_seconds_by_station_sql": calls.call_seconds_by_station_sql,
    "call_count_changelog": calls.call_count_changelog,
    "call_count_blocks": calls.call_count_blocks,
    "call_count_sliding": calls.call_count_sliding,
    "call_interval_since_first": calls.call_interval_since_first,
    "call_interval_since_previous": calls.call_interval_since_previous,
    "call_spans": calls.call_spans,
    "call_lookup_enrich": calls.call_lookup_enrich,
    "call_lookup_misses": calls.call_lookup_misses,
    "station_daily_summary": calls.station_daily_summary,
    "call_duration_quantiles_approx": calls.call_duration_quantiles_approx,
    "call_hourly_files": call_streams.call_hourly_files,
    "call_count_tumbling": call_windows.call_count_tumbling,
    "call_count_sliding_uneven": call_windows.call_count_sliding_uneven,
    "call_window_digest": call_windows.call_window_digest,
    "call_seconds_tumble_sql": call_windows.call_seconds_tumble_sql,
    "call_seconds_hop_sql": call_windows.call_seconds_hop_sql,
    "longest_call_window": call_windows.longest_call_window,
    "longest_call_window_delayed": call_windows.longest_call_window_delayed,
    "call_window_late_counts": call_windows.call_window_late_counts,
    "call_late_rows": call_windows.call_late_rows,
    "sensor_ingest": sensors.sensor_ingest,
    "sensor_window_min": sensors.sensor_window_min,
    "sensor_high_low_split": sensors.sensor_high_low_split,
    "sensor_union_streams": sensors.sensor_union_streams,
    "sensor_connect_warnings": sensors.sensor_connect_warnings,
    "sensor_running_reduce": sensors.sensor_running_reduce,
    "sensor_count_window_min": sensors.sensor_count_window_min,
    "sensor_latest_upsert": sensors.sensor_latest_upsert,
    "sensor_search_documents": sensors.sensor_search_documents,
    "sensor_top2_temperatures": sensors.sensor_top2_temperatures,
    "sensor_expected_temperature": sensors.sensor_expected_temperature,
    "sensor_hourly_series": sensors.sensor_hourly_series,
    "stream_delay_report": delays.stream_delay_report,
    "warehouse_daily_load": warehouse.warehouse_daily_load,
    "login_fail_pairs": logins.login_fail_pairs,
    "login_fail_bursts": logins.login_fail_bursts,
    "login_fail_sequence": logins.login_fail_sequence,
    "login_attack_sources": account_security.login_attack_sources,
    "login_risk_scores": account_security.login_risk_scores,
    "account_rings": account_security.account_rings,
    "order_timeout": orders.order_timeout,
    "order_pay_match": orders.order_pay_match,
    "order_timeout_hourly": orders.order_timeout_hourly,
    "tokenize_lines": words.tokenize_lines,
    "word_count": words.word_count,
    "word_count_normalized": words.word_count_normalized,
    "word_count_trimmed": words.word_count_trimmed,
    "running_word_count": words.running_word_count,
    "running_token_count_comma": words.running_token_count_comma,
    "word_count_arrival_window": words.word_count_arrival_window,
    "word_session_counts": words.word_session_counts,
    "word_count_hash_upsert": words.word_count_hash_upsert,
    "words_to_topic": words.words_to_topic,
    "word_count_to_topic": words.word_count_to_topic,
    "topic_values": topics.topic_values,
    "topic_key_values": topics.topic_key_values,
    "topic_word_count": topics.topic_word_count,
    "topic_sensor_window_min": topics.topic_sensor_window_min,
}


def run(spark: SparkSession, job: str, data_dir: str, out: str, fmt: str = "parquet",
        mode: str = "overwrite") -> None:
    """Run ``job`` over ``data_dir`` and write its result to ``out``."""
    writer = JOBS[job](spark, data_dir).write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder with the raw tables")
    parser.add_argument("--out", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append",
                                                                "errorifexists"])
    args = parser.parse_args(argv)
    spark = build_session(f"eventlens-{args.job}")
    run(spark, args.job, args.data, args.out, args.format, args.mode)

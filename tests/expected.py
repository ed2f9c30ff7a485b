"""Maps each predefined query whose result can be expressed in SQL to its reference SQL."""

from alluvia.plans import (
    audits,
    audits_sql,
    baskets,
    baskets_sql,
    bronze,
    bronze_sql,
    customers,
    customers_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    sales,
    sales_sql,
    silver,
    silver_sql,
    source,
    source_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)

EXPECTED_SQL = {
    bronze.bronze_ingest: bronze_sql.LANDED_CHANGES,
    bronze.bronze_ingest_stream: bronze_sql.LANDED_CHANGES,
    bronze.bronze_envelope: bronze_sql.ENVELOPES,
    bronze.bronze_partition_scan: bronze_sql.ORDER_CHANGES_AROUND_NEW_YEAR,
    bronze.bronze_union: bronze_sql.STACKED_LOGS,
    bronze.bronze_compaction: bronze_sql.COMPACTION_REPORT,
    bronze.bronze_retention: bronze_sql.RETENTION_TIERS,
    silver.silver_refresh: silver_sql.SILVER_AFTER_TWO_RUNS,
    silver.silver_refresh_stream: silver_sql.SILVER_AFTER_STREAMING,
    silver.silver_restart: silver_sql.RESTART_REPORT,
    silver.bootstrap_from_snapshot: silver_sql.BOOTSTRAPPED_CUSTOMERS,
    silver.merge_orders: silver_sql.MERGED_ORDERS,
    silver.merge_products: silver_sql.MERGED_PRODUCTS,
    silver.merge_customers: silver_sql.MERGED_CUSTOMERS,
    silver.merge_with_deletes: silver_sql.ORDERS_AFTER_DELETES,
    silver.silver_change_feed: silver_sql.ORDER_CHANGE_FEED,
    silver.stale_enrichment_repair: silver_sql.REPAIRED_ORDERS,
    gold.gold_refresh: gold_sql.GOLD_FROM_STORED,
    gold.changes_to_gold: gold_sql.DAILY_SALES_FROM_DELIVERIES,
    gold.scheduled_layers: gold_sql.GOLD_AFTER_DELIVERIES,
    gold.daily_sales_by_region: gold_sql.DAILY_SALES_AFTER_ROLLING_REFRESH,
    gold.daily_sales_backfill: gold_sql.DAILY_SALES_FULL_HISTORY,
    gold.daily_sales_touched_refresh: gold_sql.DAILY_SALES_WITH_TOUCHED_DATES,
    gold.product_performance: gold_sql.PRODUCT_PERFORMANCE,
    gold.key_metrics: gold_sql.KEY_METRICS,
    gold.recent_daily_sales: gold_sql.RECENT_DAILY_SALES,
    gold.layer_sql: gold_sql.ORDERS_BY_ORIGINAL_AND_CURRENT_REGION,
    bronze.bronze_schema_evolution: bronze_sql.LOGGED_ATTRIBUTES,
    bronze.backlog_drain: bronze_sql.DRAINED_DELIVERIES,
    silver.customer_erasure: silver_sql.ROWS_AFTER_ERASURE,
    silver.rebuild_after_upkeep: silver_sql.SILVER_FROM_LIVE_LOG,
    silver.onboard_source_table: silver_sql.RETURNS_WITH_ORDERS,
    gold.gold_publish: gold_sql.PUBLISHED_METRICS,
    gold.cross_layer_sql: gold_sql.LAYERS_RECONCILED,
    source.latest_per_key: source_sql.LATEST_ORDERS,
    source.projected_scan: source_sql.PRICE_LIST,
    source.open_orders: source_sql.OPEN_ORDERS,
    source.bounded_scan: source_sql.UPDATE_CANDIDATES,
    source.orders_by_customer: source_sql.ORDERS_BY_CUSTOMER,
    source.products_by_category: source_sql.PRODUCTS_BY_CATEGORY,
    source.customers_by_region: source_sql.CUSTOMERS_BY_REGION,
    source.update_order_status: source_sql.UPDATED_STATUSES,
    source.adjust_stock: source_sql.ADJUSTED_STOCK,
    source.reprice_products: source_sql.REPRICED_PRODUCTS,
    audits.change_quarantine: audits_sql.REJECTED_CHANGES,
    audits.attribute_schema_drift: audits_sql.ATTRIBUTE_USAGE,
    audits.change_field_diff: audits_sql.FIELD_CHANGES,
    audits.change_chain_gaps: audits_sql.CHANGE_CHAIN_GAPS,
    audits.net_changes: audits_sql.NET_CHANGES,
    audits.progress_cursor: audits_sql.RUN_PROGRESS,
    audits.cursor_gap_audit: audits_sql.MISSED_ROWS,
    audits.silver_freshness: audits_sql.WAITING_TIMES,
    audits.run_counts: audits_sql.COUNTS_PER_RUN,
    audits.stale_overwrites: audits_sql.STALE_OVERWRITES,
    audits.redundant_changes: audits_sql.REDUNDANT_CHANGES,
    audits.customer_reconciliation: audits_sql.CUSTOMER_MISMATCHES,
    audits.order_quality_checks: audits_sql.VIOLATIONS_PER_CHECK,
    audits.late_orders: audits_sql.LATE_ORDERS,
    audits.deleted_order_sales: audits_sql.DELETED_SALES,
    audits.daily_sales_drift: audits_sql.DAILY_SALES_DRIFT,
    audits.refresh_window_coverage: audits_sql.REFRESH_WINDOW_COVERAGE,
    history.orders_point_in_time: history_sql.ORDER_SNAPSHOTS,
    history.customer_history: history_sql.CUSTOMER_VERSIONS,
    history.product_price_history: history_sql.PRICE_CHANGES,
    history.stockout_episodes: history_sql.STOCKOUT_EPISODES,
    history.key_metrics_history: history_sql.KEY_METRICS_BY_DAY,
    history.open_order_backlog: history_sql.BACKLOG_BY_DAY,
    history.inventory_history: history_sql.INVENTORY_BY_DAY,
    history.order_status_transitions: history_sql.STATUS_TRANSITIONS,
    history.order_fulfilment_times: history_sql.FULFILMENT_TIMES,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.sales_by_category: sales_sql.SALES_BY_CATEGORY,
    sales.top_products_by_region: sales_sql.TOP_PRODUCTS,
    sales.product_sales_cover: sales_sql.STOCK_COVER,
    sales.daily_sales_anomalies: sales_sql.ORDER_COUNT_ANOMALIES,
    customers.enrich_orders_as_of: customers_sql.ORDERS_ENRICHED_AS_OF,
    customers.customer_value: customers_sql.CUSTOMER_VALUE,
    customers.customer_cohorts: customers_sql.COHORTS,
    customers.linked_customers: customers_sql.LINKED_ACCOUNTS,
    baskets.basket_totals: baskets_sql.BASKET_TOTALS,
    baskets.basket_price_audit: baskets_sql.PRICE_AUDIT,
    baskets.products_bought_together: baskets_sql.PAIRS_BOUGHT_TOGETHER,
    baskets.frequent_product_sets: baskets_sql.BUNDLES,
    baskets.product_rank: baskets_sql.PRODUCT_CENTRALITY,
    streams.stream_daily_sales: streams_sql.DAILY_SALES,
    streams.stream_change_dedup: streams_sql.DEDUPLICATED_CHANGES,
    streams.stream_ingest_windows: streams_sql.INGEST_WINDOWS,
    streams.stream_stock_alerts: streams_sql.STOCK_ALERTS,
    streams.stream_overdue_orders: streams_sql.OVERDUE_ORDERS,
    streams.stream_oversold_orders: streams_sql.OVERSOLD_ORDERS,
    streams.stream_double_orders: streams_sql.DUPLICATE_ORDERS,
    steps.cdc_source: steps_sql.DELIVERED_RECORDS,
    steps.cdc_filter: steps_sql.FILTERED_RECORDS,
    steps.cdc_flatten: steps_sql.DECODED_IMAGES,
    steps.cdc_stamp: steps_sql.TIMESTAMPED_RECORDS,
    steps.source_table_name: steps_sql.RECORDS_PER_SOURCE,
    steps.unwrap_list: steps_sql.LIST_ELEMENTS,
    steps.numeric_coercion: steps_sql.COERCED_NUMBERS,
    steps.audit_timestamps: steps_sql.BATCH_TIMESTAMPS,
    steps.partition_date_parts: steps_sql.BATCH_PARTITIONS,
    steps.bronze_write: steps_sql.RECORDS_PER_PARTITION,
    steps.stream_bronze: steps_sql.RECORDS_PER_PARTITION,
    steps.entity_route: steps_sql.ROUTED_RECORDS,
    steps.lookback_bounds: steps_sql.RUN_BOUNDS,
    steps.enrich_orders: steps_sql.ENRICHED_ORDERS,
    steps.silver_orders: steps_sql.ORDER_UPSERTS,
    steps.silver_products: steps_sql.PRODUCT_UPSERTS,
    steps.silver_customers: steps_sql.CUSTOMER_UPSERTS,
    steps.stage_batch: steps_sql.PRODUCT_MERGE_PREVIEW,
    steps.replay_batch: silver_sql.MERGED_PRODUCTS,
    steps.stream_silver: steps_sql.SILVER_FROM_BATCHES,
    steps.ensure_table: steps_sql.TABLE_SIZES,
    steps.parse_order_date: steps_sql.ORDER_DATES,
    steps.date_window_filter: steps_sql.ORDERS_IN_WINDOW,
    steps.known_region_filter: steps_sql.ORDERS_WITH_REGION,
    steps.daily_sales_report: steps_sql.SALES_REPORT,
    steps.orders_today: steps_sql.ORDERS_TODAY,
    steps.revenue_today: steps_sql.REVENUE_TODAY,
    steps.revenue_trailing: steps_sql.TRAILING_REVENUE,
    steps.refresh_window: steps_sql.DAILY_SALES_WITH_NEW_WINDOW,
    steps.refresh_full: steps_sql.LOGGED_PRODUCT_STATUSES,
}

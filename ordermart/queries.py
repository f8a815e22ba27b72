"""Catalogue of the library's jobs by name; each takes (spark, source_folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import (
    addresses,
    baskets,
    changefeed,
    customers,
    delivery,
    forecast,
    gold,
    incremental,
    payments,
    pipeline,
    retention,
    reviews,
    sales,
    silver,
    sketches,
)

from ordermart.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Job] = {
    "bronze_ingest": pipeline.bronze_ingest_job,
    "silver_refresh": pipeline.silver_refresh_job,
    "gold_refresh": pipeline.gold_refresh_job,
    "raw_to_gold_refresh": pipeline.raw_to_gold_refresh_job,
    "silver_orders": silver.silver_orders_job,
    "silver_order_items": silver.silver_order_items_job,
    "silver_products": silver.silver_products_job,
    "silver_reviews": silver.silver_reviews_job,
    "gold_sales_by_category": gold.gold_sales_by_category_job,
    "gold_delivery_performance": gold.gold_delivery_performance_job,
    "gold_seller_scorecard": gold.gold_seller_scorecard_job,
    "orders_upsert_merge": changefeed.orders_upsert_merge_job,
    "orders_as_of_snapshot": changefeed.orders_as_of_snapshot_job,
    "order_status_history": changefeed.order_status_history_job,
    "incremental_delivery_refresh": changefeed.incremental_delivery_refresh_job,
    "person_dimension": customers.person_dimension_job,
    "customer_lifetime_summary": customers.customer_lifetime_summary_job,
    "repeat_rate_by_cohort": customers.repeat_rate_by_cohort_job,
    "cohort_retention_matrix": customers.cohort_retention_matrix_job,
    "inter_purchase_gap": customers.inter_purchase_gap_job,
    "rfm_segment_migration": customers.rfm_segment_migration_job,
    "rfm_segment_by_state": customers.rfm_segment_by_state_job,
    "monthly_kpis": sales.monthly_kpis_job,
    "monthly_sales_by_category": sales.monthly_sales_by_category_job,
    "category_mom_growth": sales.category_mom_growth_job,
    "category_sales_by_customer_state": sales.category_sales_by_customer_state_job,
    "top_products_per_category": sales.top_products_per_category_job,
    "top_sellers_per_state": sales.top_sellers_per_state_job,
    "seller_monthly_revenue": sales.seller_monthly_revenue_job,
    "seller_state_revenue_share": sales.seller_state_revenue_share_job,
    "price_dispersion_by_product": sales.price_dispersion_by_product_job,
    "freight_share_by_category": sales.freight_share_by_category_job,
    "seller_churn": sales.seller_churn_job,
    "delivery_by_customer_state": delivery.delivery_by_customer_state_job,
    "delivery_lane_performance": delivery.delivery_lane_performance_job,
    "delivery_distance_buckets": delivery.delivery_distance_buckets_job,
    "carrier_handoff_lateness": delivery.carrier_handoff_lateness_job,
    "promised_vs_actual_by_month": delivery.promised_vs_actual_by_month_job,
    "delivery_days_percentiles_by_state": delivery.delivery_days_percentiles_by_state_job,
    "order_status_funnel_by_month": delivery.order_status_funnel_by_month_job,
    "delay_vs_satisfaction_by_state": delivery.delay_vs_satisfaction_by_state_job,
    "payment_mix_by_month": payments.payment_mix_by_month_job,
    "installment_profile": payments.installment_profile_job,
    "voucher_usage_by_state": payments.voucher_usage_by_state_job,
    "seller_rolling_90d_rating": reviews.seller_rolling_90d_rating_job,
    "review_response_time_by_month": reviews.review_response_time_by_month_job,
    "review_keywords_by_sentiment": reviews.review_keywords_by_sentiment_job,
    "orders_upsert_stream": streams.orders_upsert_stream_job,
    "stream_dedup_order_updates": streams.stream_dedup_order_updates_job,
    "stream_status_counts_hourly": streams.stream_status_counts_hourly_job,
    "stream_late_delivery_alerts": streams.stream_late_delivery_alerts_job,
    "stream_arrival_lateness": streams.stream_arrival_lateness_job,
    "stream_order_activity_sessions": streams.stream_order_activity_sessions_job,
    "approx_distinct_buyers_by_category": sketches.approx_distinct_buyers_by_category_job,
    "approx_delivery_days_quantiles": sketches.approx_delivery_days_quantiles_job,
    "approx_heavy_hitter_products": sketches.approx_heavy_hitter_products_job,
    "category_pair_affinity": baskets.category_pair_affinity_job,
    "copurchase_product_components": baskets.copurchase_product_components_job,
    "product_copurchase_pagerank": baskets.product_copurchase_pagerank_job,
    "order_cycle_times": delivery.order_cycle_times_job,
    "seller_cancellation_rate": sales.seller_cancellation_rate_job,
    "order_field_changes": changefeed.order_field_changes_job,
    "instalment_receivables_by_month": payments.instalment_receivables_by_month_job,
    "review_answer_backlog": reviews.review_answer_backlog_job,
    "repeated_review_comments": reviews.repeated_review_comments_job,
    "product_abc_classes": sales.product_abc_classes_job,
    "freight_by_distance_band": delivery.freight_by_distance_band_job,
    "order_changes_to_gold": incremental.order_changes_to_gold_job,
    "city_name_cleanup": addresses.city_name_cleanup_job,
    "expired_persons_purge": retention.expired_persons_purge_job,
    "category_demand_forecast": forecast.category_demand_forecast_job,
    "stream_stalled_shipments": streams.stream_stalled_shipments_job,
    "payment_split_by_seller": payments.payment_split_by_seller_job,
    "repurchase_curve_by_first_delivery": customers.repurchase_curve_by_first_delivery_job,
}

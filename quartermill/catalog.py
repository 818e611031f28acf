"""Registry of named queries exposed by the CLI. Each takes a SparkSession and a directory of input tables."""

from quartermill.plans.analytics import queries as analytics
from quartermill.plans.explore import rows, storage, values
from quartermill.plans.forecasting import queries as forecasting
from quartermill.plans.ingest import queries as ingest
from quartermill.plans.layers import queries as layers
from quartermill.plans.models import queries as models
from quartermill.plans.quality import queries as quality
from quartermill.plans.revisions import queries as revisions
from quartermill.plans.upkeep import queries as upkeep
from quartermill.streaming import queries as streaming

QUERIES = {
    # Ingestion
    "sync_listed_files": ingest.sync_listed_files,
    "sync_api_documents": ingest.sync_api_documents,
    "ingest_all": ingest.ingest_all,
    "ingest_failure_log": ingest.ingest_failure_log,
    "discover_links": ingest.discover_links,
    "diff_by_size": ingest.diff_by_size,
    "diff_by_content": ingest.diff_by_content,
    "apply_changes": ingest.apply_changes,
    "sync_summary": ingest.sync_summary,
    "withdrawn_files": ingest.withdrawn_files,
    "file_inventory": ingest.file_inventory,
    "agg_file_totals": ingest.agg_file_totals,
    "decode_latin1": ingest.decode_latin1,
    "json_normalize": ingest.json_normalize,
    "records_to_table": ingest.records_to_table,
    # Bronze, silver and gold
    "bronze_series": layers.bronze_series,
    "bronze_population": layers.bronze_population,
    "silver_series": layers.silver_series,
    "silver_population": layers.silver_population,
    "gold_range_stats": layers.gold_range_stats,
    "gold_best_year": layers.gold_best_year,
    "gold_series_population": layers.gold_series_population,
    "refresh_all": layers.refresh_all,
    "refresh_or_abort": layers.refresh_or_abort,
    "sync_then_refresh": layers.sync_then_refresh,
    "refresh_materialized": layers.refresh_materialized,
    "sql_range_stats": layers.sql_range_stats,
    "sql_best_year": layers.sql_best_year,
    "sql_series_population": layers.sql_series_population,
    "expect_or_fail": layers.expect_or_fail,
    "expectation_metrics": layers.expectation_metrics,
    "layer_row_counts": layers.layer_row_counts,
    "quarantine_series_rows": layers.quarantine_series_rows,
    # Monitoring
    "header_drift": quality.header_drift,
    "file_version_diff": quality.file_version_diff,
    "dead_letter_responses": quality.dead_letter_responses,
    "api_page_completeness": quality.api_page_completeness,
    "delivery_quality_alerts": quality.delivery_quality_alerts,
    "feed_freshness": quality.feed_freshness,
    "delivery_volume_drops": quality.delivery_volume_drops,
    "frequent_series": quality.frequent_series,
    "audit_sample": quality.audit_sample,
    "recoverable_rows": quality.recoverable_rows,
    "referential_integrity": quality.referential_integrity,
    "repeated_keys": quality.repeated_keys,
    "annual_average_check": quality.annual_average_check,
    "distribution_shift": quality.distribution_shift,
    "approx_value_quantiles": quality.approx_value_quantiles,
    "approx_series_counts": quality.approx_series_counts,
    # Revisions
    "merge_revisions": revisions.merge_revisions,
    "incremental_best_year": revisions.incremental_best_year,
    "revision_history": revisions.revision_history,
    "best_year_as_of": revisions.best_year_as_of,
    "revision_bias": revisions.revision_bias,
    "years_won_by_repeats": revisions.years_won_by_repeats,
    "merge_population_responses": revisions.merge_population_responses,
    # Table maintenance
    "replace_recent_years": upkeep.replace_recent_years,
    "archive_cold_years": upkeep.archive_cold_years,
    "compact_bronze": upkeep.compact_bronze,
    "evolve_bronze_schema": upkeep.evolve_bronze_schema,
    "reload_changed_files": upkeep.reload_changed_files,
    "cluster_silver": upkeep.cluster_silver,
    # Analytics
    "ranked_years": analytics.ranked_years,
    "top_series_per_year": analytics.top_series_per_year,
    "range_stats_per_area": analytics.range_stats_per_area,
    "rolling_population_stats": analytics.rolling_population_stats,
    "all_series_population": analytics.all_series_population,
    "best_year_population": analytics.best_year_population,
    "series_population_correlation": analytics.series_population_correlation,
    "series_changes": analytics.series_changes,
    "series_gaps": analytics.series_gaps,
    "seasonal_adjustment": analytics.seasonal_adjustment,
    "sector_year_summary": analytics.sector_year_summary,
    "rebased_indexes": analytics.rebased_indexes,
    "population_weighted_growth": analytics.population_weighted_growth,
    "interpolated_population": analytics.interpolated_population,
    # Models
    "clipped_series_stats": models.clipped_series_stats,
    "series_trend_cycle": models.series_trend_cycle,
    "sector_quarter_effects": models.sector_quarter_effects,
    "population_forecast": models.population_forecast,
    "next_quarter_model": models.next_quarter_model,
    "series_shape_clusters": models.series_shape_clusters,
    "revision_risk_model": models.revision_risk_model,
    "series_auto_forecast": forecasting.series_auto_forecast,
    "forecast_backtest": forecasting.forecast_backtest,
    # Streaming
    "stream_bronze_files": streaming.stream_bronze_files,
    "stream_silver_series": streaming.stream_silver_series,
    "stream_series_population": streaming.stream_series_population,
    "stream_range_stats": streaming.stream_range_stats,
    "stream_best_year": streaming.stream_best_year,
    "stream_revision_alerts": streaming.stream_revision_alerts,
    "stream_quality_windows": streaming.stream_quality_windows,
    "stream_api_changes": streaming.stream_api_changes,
    # Single operators: sources and sinks
    "scan_delimited": storage.scan_delimited,
    "scan_json_envelope": storage.scan_json_envelope,
    "scan_table": storage.scan_table,
    "scan_file_manifest": storage.scan_file_manifest,
    "sink_table": storage.sink_table,
    "normalize_headers": storage.normalize_headers,
    # Single operators: relational
    "project_rename": rows.flat_population,
    "project_append": rows.flagged_rows,
    "filter_range": rows.population_in_range,
    "filter_in_list": rows.quarterly_rows,
    "filter_equals": rows.headline_rows,
    "filter_not_null": rows.keyed_rows,
    "expect_or_drop": rows.plausible_rows,
    "join_left": rows.labelled_catalog,
    "agg_mean": rows.mean_population,
    "agg_stddev": rows.population_spread,
    "agg_grouped_sum": rows.yearly_totals,
    "window_row_number": rows.ranked_population_years,
    "top_per_group": rows.largest_area_per_year,
    "sort_global": rows.population_by_year,
    # Single operators: scalar
    "str_trim": values.trimmed_ids,
    "cast_int": values.parsed_years,
    "cast_double": values.parsed_values,
    "cast_long": values.parsed_populations,
    "str_basename": values.link_basenames,
    "str_prefix": values.server_files,
    "str_join_path": values.transfer_list,
    "json_record_count": values.record_counts,
    "label_source": values.files_by_source,
    "size_units": values.file_sizes,
}

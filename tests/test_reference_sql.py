"""Each report with reference SQL gives the same rows in Spark and DuckDB at sf0.01."""

import pytest

from civitally.plans import activity, festival, grants, ingest, press
from civitally.plans.reference_sql import reference_sql, reports_with_sql

from compare import assert_same

RUNNERS = {
    "weekly_engagement": activity.run_weekly_engagement,
    "event_headlines": festival.run_event_headlines,
    "volunteer_headlines": festival.run_volunteer_headlines,
    "social_channel_summary": festival.run_social_channel_summary,
    "media_by_medium": press.run_media_by_medium,
    "sorted_media_counts": press.run_sorted_media_counts,
    "press_monthly_by_medium": press.run_press_monthly_by_medium,
    "media_monthly_regions": press.run_media_monthly_regions,
    "media_headlines": press.run_media_headlines,
    "grant_metric_totals": grants.run_grant_metric_totals,
    "grant_theme_tables": grants.run_grant_theme_tables,
    "grant_strand_summary": grants.run_grant_strand_summary,
    "grant_diversity_report": grants.run_grant_diversity_report,
    "applied_funded_by_programme": grants.run_applied_funded_by_programme,
    "applied_funded_matched": grants.run_applied_funded_matched,
    "theme_catalog": grants.run_theme_catalog,
    "landing_kpis": grants.run_landing_kpis,
    "programme_keys": grants.run_programme_keys,
    "empty_column_report": grants.run_empty_column_report,
    "numeric_coercion_audit": grants.run_numeric_coercion_audit,
    "outlet_monthly_running": press.run_outlet_monthly_running,
    "outlet_rank_by_reach": press.run_outlet_rank_by_reach,
    "press_union_sources": press.run_press_union_sources,
    "press_tag_explode": press.run_press_tag_explode,
    "region_total_reconcile": press.run_region_total_reconcile,
    "compact_number_labels": press.run_compact_number_labels,
    "press_duplicate_headlines": press.run_press_duplicate_headlines,
    "feed_archive_overlap": press.run_feed_archive_overlap,
    "press_late_arrivals": press.run_press_late_arrivals,
    "social_weekly_growth": festival.run_social_weekly_growth,
    "social_latest_levels": festival.run_social_latest_levels,
    "volunteer_weekly_series": festival.run_volunteer_weekly_series,
    "ticket_weekly_series": festival.run_ticket_weekly_series,
    "event_returns_validation": ingest.run_event_returns_validation,
    "ward_layout_cells": festival.run_ward_layout_cells,
    "ward_hex_map": festival.run_ward_hex_map,
    "grant_label_cleaning": grants.run_grant_label_cleaning,
    "grant_sheet_validation": ingest.run_grant_sheet_validation,
    "programme_period_series": grants.run_programme_period_series,
    "grant_workbook_ingest": ingest.run_grant_workbook_ingest,
    "school_engagement_counts": activity.run_school_engagement_counts,
    "school_first_engagement": activity.run_school_first_engagement,
    "school_list_explode": activity.run_school_list_explode,
    "date_labels": activity.run_date_labels,
}


def test_every_sql_has_a_runner():
    assert set(reports_with_sql()) <= set(RUNNERS)


@pytest.mark.parametrize("report", reports_with_sql())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, report, scale):
    import os
    data_dir = os.path.join(data_root, scale)
    assert_same(RUNNERS[report](spark, data_dir), reference_sql(report), data_dir)

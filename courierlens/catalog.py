"""Catalogue of the reports: name -> job and, where one exists, its DuckDB statement.

Used by the command line (``python -m courierlens``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courierlens.plans import (
    audience, calls, complaints, contacts, duty, flow, issues, models, naming, network, orders, quality, refresh, resolution, service, surveys, tickets, trends,
)
from courierlens.streaming import jobs, refresh as incremental


@dataclass(frozen=True)
class Report:
    build: Callable[[SparkSession, str], DataFrame]
    sql: str | None = None
    ordered: bool = False  # the row order is part of the result


REPORTS: dict[str, Report] = {
    "latest_order_snapshot": Report(orders.build_latest_order_snapshot, orders.LATEST_ORDER_SNAPSHOT_SQL),
    "daily_parcel_trend": Report(orders.build_daily_parcel_trend, orders.DAILY_PARCEL_TREND_SQL),
    "order_snapshot_lag": Report(orders.build_order_snapshot_lag, orders.ORDER_SNAPSHOT_LAG_SQL),
    "first_email_wrapup": Report(tickets.build_first_email_wrapup, tickets.FIRST_EMAIL_WRAPUP_SQL),
    "classified_tickets": Report(tickets.build_classified_tickets, tickets.CLASSIFIED_TICKETS_SQL),
    "csat_reasons": Report(surveys.build_csat_reasons, surveys.CSAT_REASONS_SQL),
    "nps_reasons": Report(surveys.build_nps_reasons, surveys.NPS_REASONS_SQL),
    "survey_responses": Report(surveys.build_survey_responses, surveys.SURVEY_RESPONSES_SQL),
    "agent_activity": Report(calls.build_agent_activity, calls.AGENT_ACTIVITY_SQL),
    "issue_current_state": Report(issues.build_issue_current_state, issues.ISSUE_CURRENT_STATE_SQL),
    "enriched_issues": Report(issues.build_enriched_issues, issues.ENRICHED_ISSUES_SQL),
    "freshness_report": Report(refresh.build_freshness_report, refresh.FRESHNESS_REPORT_SQL, ordered=True),
    "refresh_all": Report(refresh.build_refresh_all, refresh.FRESHNESS_REPORT_SQL, ordered=True),
    "agent_daily_calls": Report(calls.build_agent_daily_calls, calls.AGENT_DAILY_CALLS_SQL),
    "hourly_call_volume": Report(calls.build_hourly_call_volume, calls.HOURLY_CALL_VOLUME_SQL),
    "call_volume_anomalies": Report(calls.build_call_volume_anomalies, calls.CALL_VOLUME_ANOMALIES_SQL),
    "agent_work_sessions": Report(calls.build_agent_work_sessions, calls.AGENT_WORK_SESSIONS_SQL),
    "agent_login_hours": Report(calls.build_agent_login_hours, calls.AGENT_LOGIN_HOURS_SQL),
    "agent_calls_per_hour": Report(calls.build_agent_calls_per_hour, calls.AGENT_CALLS_PER_HOUR_SQL),
    "transferred_calls": Report(calls.build_transferred_calls, calls.TRANSFERRED_CALLS_SQL),
    "agent_rename_audit": Report(calls.build_agent_rename_audit, calls.AGENT_RENAME_AUDIT_SQL),
    "weekly_nps": Report(surveys.build_weekly_nps, surveys.WEEKLY_NPS_SQL),
    "weekly_csat": Report(surveys.build_weekly_csat, surveys.WEEKLY_CSAT_SQL),
    "csat_reason_weekly": Report(surveys.build_csat_reason_weekly, surveys.CSAT_REASON_WEEKLY_SQL),
    "nps_reason_band_counts": Report(surveys.build_nps_reason_band_counts, surveys.NPS_REASON_BAND_COUNTS_SQL),
    "hub_survey_scorecard": Report(surveys.build_hub_survey_scorecard, surveys.HUB_SURVEY_SCORECARD_SQL),
    "delivery_agent_scorecard": Report(surveys.build_delivery_agent_scorecard, surveys.DELIVERY_AGENT_SCORECARD_SQL),
    "csat_flag_cooccurrence": Report(surveys.build_csat_flag_cooccurrence, surveys.CSAT_FLAG_COOCCURRENCE_SQL),
    "survey_score_quarantine": Report(surveys.build_survey_score_quarantine, surveys.SURVEY_SCORE_QUARANTINE_SQL),
    "resubmitted_responses": Report(surveys.build_resubmitted_responses, surveys.RESUBMITTED_RESPONSES_SQL),
    "remarks_word_counts": Report(surveys.build_remarks_word_counts, surveys.REMARKS_WORD_COUNTS_SQL),
    "survey_qa_sample": Report(surveys.build_survey_qa_sample),
    "ticket_volume_weekly": Report(tickets.build_ticket_volume_weekly, tickets.TICKET_VOLUME_WEEKLY_SQL),
    "ticket_first_response": Report(tickets.build_ticket_first_response, tickets.TICKET_FIRST_RESPONSE_SQL),
    "ticket_resolution_hours": Report(tickets.build_ticket_resolution_hours, tickets.TICKET_RESOLUTION_HOURS_SQL),
    "open_ticket_backlog": Report(tickets.build_open_ticket_backlog, tickets.OPEN_TICKET_BACKLOG_SQL),
    "ticket_due_breaches": Report(tickets.build_ticket_due_breaches, tickets.TICKET_DUE_BREACHES_SQL),
    "email_agent_load": Report(tickets.build_email_agent_load, tickets.EMAIL_AGENT_LOAD_SQL),
    "repeat_contacts": Report(tickets.build_repeat_contacts, tickets.REPEAT_CONTACTS_SQL),
    "ticket_tag_counts": Report(tickets.build_ticket_tag_counts, tickets.TICKET_TAG_COUNTS_SQL),
    "wrapup_reason_mix": Report(tickets.build_wrapup_reason_mix, tickets.WRAPUP_REASON_MIX_SQL),
    "reason_source_audit": Report(tickets.build_reason_source_audit, tickets.REASON_SOURCE_AUDIT_SQL),
    "orphan_wrapups": Report(tickets.build_orphan_wrapups, tickets.ORPHAN_WRAPUPS_SQL),
    "wrapup_identifier_quarantine": Report(tickets.build_wrapup_identifier_quarantine, tickets.WRAPUP_IDENTIFIER_QUARANTINE_SQL),
    "approx_first_response_quantiles": Report(tickets.build_approx_first_response_quantiles),
    "approx_weekly_contacts": Report(tickets.build_approx_weekly_contacts),
    "issue_sla_by_zone_week": Report(issues.build_issue_sla_by_zone_week, issues.ISSUE_SLA_BY_ZONE_WEEK_SQL),
    "pending_issue_backlog": Report(issues.build_pending_issue_backlog, issues.PENDING_ISSUE_BACKLOG_SQL),
    "top_shops_by_issues": Report(issues.build_top_shops_by_issues, issues.TOP_SHOPS_BY_ISSUES_SQL),
    "repeat_issue_parcels": Report(issues.build_repeat_issue_parcels, issues.REPEAT_ISSUE_PARCELS_SQL),
    "compensation_by_group_month": Report(issues.build_compensation_by_group_month, issues.COMPENSATION_BY_GROUP_MONTH_SQL),
    "zone_top_hubs": Report(issues.build_zone_top_hubs, issues.ZONE_TOP_HUBS_SQL),
    "resolution_hours_by_group": Report(issues.build_resolution_hours_by_group, issues.RESOLUTION_HOURS_BY_GROUP_SQL),
    "parcel_service_history": Report(issues.build_parcel_service_history, issues.PARCEL_SERVICE_HISTORY_SQL),
    "merchant_health": Report(issues.build_merchant_health, issues.MERCHANT_HEALTH_SQL),
    "csat_by_issue_outcome": Report(issues.build_csat_by_issue_outcome, issues.CSAT_BY_ISSUE_OUTCOME_SQL),
    "issue_date_anomalies": Report(issues.build_issue_date_anomalies, issues.ISSUE_DATE_ANOMALIES_SQL),
    "unmatched_hubs": Report(issues.build_unmatched_hubs, issues.UNMATCHED_HUBS_SQL),
    "approx_distinct_parcels_by_hub": Report(issues.build_approx_distinct_parcels_by_hub),
    "approx_resolution_quantiles": Report(issues.build_approx_resolution_quantiles),
    "heavy_hitter_shops": Report(issues.build_heavy_hitter_shops),
    "source_schema_check": Report(quality.build_source_schema_check),
    "source_profile": Report(quality.build_source_profile),
    "duplicate_row_report": Report(quality.build_duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    "daily_contact_volume": Report(contacts.build_daily_contact_volume, contacts.DAILY_CONTACT_VOLUME_SQL),
    "social_response_times": Report(contacts.build_social_response_times, contacts.SOCIAL_RESPONSE_TIMES_SQL),
    "bot_handover_rate": Report(contacts.build_bot_handover_rate, contacts.BOT_HANDOVER_RATE_SQL),
    "report_calendar": Report(surveys.build_report_calendar, surveys.REPORT_CALENDAR_SQL),
    "hub_transfer_components": Report(network.build_hub_transfer_components, network.HUB_TRANSFER_COMPONENTS_SQL),
    "hub_transfer_rank": Report(network.build_hub_transfer_rank),
    "hub_hop_distances": Report(network.build_hub_hop_distances, network.HUB_HOP_DISTANCES_SQL),
    "csat_driver_regression": Report(models.build_csat_driver_regression),
    "merchant_nps_driver_regression": Report(models.build_merchant_nps_driver_regression),
    "ticket_reason_classifier": Report(models.build_ticket_reason_classifier),
    "sla_breach_predictor": Report(models.build_sla_breach_predictor),
    "parcel_count_forecast": Report(models.build_parcel_count_forecast),
    "ticket_topic_clusters": Report(models.build_ticket_topic_clusters),
    "stream_classified_tickets": Report(jobs.build_stream_classified_tickets, tickets.CLASSIFIED_TICKETS_SQL),
    "stream_csat_reasons": Report(jobs.build_stream_csat_reasons, surveys.CSAT_REASONS_SQL),
    "stream_nps_reasons": Report(jobs.build_stream_nps_reasons, surveys.NPS_REASONS_SQL),
    "stream_agent_activity": Report(jobs.build_stream_agent_activity, calls.AGENT_ACTIVITY_SQL),
    "stream_hourly_agent_calls": Report(jobs.build_stream_hourly_agent_calls, jobs.STREAM_HOURLY_AGENT_CALLS_SQL),
    "stream_issue_state": Report(jobs.build_stream_issue_state, issues.ISSUE_CURRENT_STATE_SQL),
    "stream_sla_breach_alerts": Report(jobs.build_stream_sla_breach_alerts, jobs.STREAM_SLA_BREACH_ALERTS_SQL),
    "stream_freshness_monitor": Report(jobs.build_stream_freshness_monitor, jobs.STREAM_FRESHNESS_MONITOR_SQL),
    "incremental_refresh": Report(incremental.build_incremental_refresh, refresh.FRESHNESS_REPORT_SQL, ordered=True),
    "issue_status_history": Report(issues.build_issue_status_history, issues.ISSUE_STATUS_HISTORY_SQL),
    "agent_login_call_gaps": Report(calls.build_agent_login_call_gaps, calls.AGENT_LOGIN_CALL_GAPS_SQL),
    "first_contact_resolution": Report(tickets.build_first_contact_resolution, tickets.FIRST_CONTACT_RESOLUTION_SQL),
    "hub_issue_rate": Report(service.build_hub_issue_rate, service.HUB_ISSUE_RATE_SQL),
    "issue_backlog_trend": Report(service.build_issue_backlog_trend, service.ISSUE_BACKLOG_TREND_SQL),
    "contact_journeys": Report(service.build_contact_journeys, service.CONTACT_JOURNEYS_SQL),
    "daily_service_summary": Report(service.build_daily_service_summary, service.DAILY_SERVICE_SUMMARY_SQL),
    "freshness_report_full": Report(refresh.build_full_freshness_report, refresh.FULL_FRESHNESS_REPORT_SQL, ordered=True),
    "refresh_reconciliation": Report(refresh.build_refresh_reconciliation),
    "resolution_curve": Report(resolution.build_resolution_curve, resolution.RESOLUTION_CURVE_SQL),
    "active_contacts": Report(audience.build_active_contacts),
    "agents_on_duty": Report(duty.build_agents_on_duty, duty.AGENTS_ON_DUTY_SQL),
    "calls_outside_login": Report(duty.build_calls_outside_login, duty.CALLS_OUTSIDE_LOGIN_SQL),
    "hub_name_suggestions": Report(naming.build_hub_name_suggestions),
    "complaint_combinations": Report(complaints.build_complaint_combinations, complaints.COMPLAINT_COMBINATIONS_SQL),
    "issue_status_flow": Report(flow.build_issue_status_flow),
    "source_volume_shifts": Report(trends.build_source_volume_shifts),
    "agent_status_trend": Report(trends.build_agent_status_trend, trends.AGENT_STATUS_TREND_SQL),
    "merchant_retention": Report(trends.build_merchant_retention, trends.MERCHANT_RETENTION_SQL),
    "stream_tickets_without_wrapup": Report(jobs.build_stream_tickets_without_wrapup, jobs.STREAM_TICKETS_WITHOUT_WRAPUP_SQL),
}

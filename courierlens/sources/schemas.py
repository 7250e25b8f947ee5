"""Declared schemas of the source tables: twelve that every refresh reads or audits, three that single reports read.

Every column is nullable.  Timestamps carry no time zone (``timestamp_ntz``) and
money is ``decimal(18,2)``.  Column order is the source order; several reports
copy columns in exactly this order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(18,2)": DecimalType(18, 2),
}

_DDL = {
    "parcel_orders": (
        "id bigint, lm_received_date date, parcel_count bigint, record_created_at timestamp_ntz, shop_id bigint, "
        "delivery_area_id bigint, delivery_area_name string, lm_hub string, op_zone_name string"
    ),
    "email": (
        "ticket_id bigint, mail_subject string, mail_body_500 string, mail_status string, priority string, "
        "source string, type string, agent string, mail_group string, created_time timestamp_ntz, "
        "due_by_time timestamp_ntz, resolved_time timestamp_ntz, closed_time timestamp_ntz, "
        "last_update_time timestamp_ntz, initial_response_time timestamp_ntz, agent_interactions int, "
        "customer_interactions int, resolution_status string, first_response_status string, tags string, "
        "redx_sr_reason string, redx_type string, redx_subtype string, mokam_sr_reason string, mokam_type string, "
        "mokam_subtype string, shopup_sr_reason string, shopup_type string, shopup_subtype string, full_name string, "
        "contact_id string, remarks_500 string"
    ),
    "wrapup": "date timestamp_ntz, identifier string, source string, sr_reason string, type string, sub_type string",
    "customer_nps": (
        "campaign_id bigint, response_created_at timestamp_ntz, type string, parcel_id bigint, delivery_hub string, "
        "delivery_zone_name string, agent_id bigint, agent_name string, csat_score int, reason_csat string, "
        "additoinal_csat_remarks_500 string, nps_score int, reasons_of_nps_score string, "
        "additoinal_nps_remarks_500 string, csat_noone_came_for_delivery int, csat_product_issue int, "
        "csat_agent_refused_door_attempt int, csat_agent_rude_unprofessional int, "
        "csat_merchant_seller_communication int, csat_agent_forcefully_cancelled int, csat_agent_didnot_call int, "
        "csat_agent_rescheduled_without_approval int, csat_customer_didnt_reject_delivery int, "
        "csat_packaging_issue int, csat_agent_asked_tips int, csat_agent_didnt_give_change_after_payment int, "
        "nps_delivery_time_sla int, nps_delivery_agent_behaviour int, nps_product_and_packaging_issue int, "
        "nps_payment_process_and_support int, nps_doorstep_delivery_attempt int, "
        "nps_merchant_support_communication int, nps_app_site_performance_parcel_tracking int, "
        "nps_customer_support int"
    ),
    "merchant_nps": (
        "campaign_answer_id bigint, response_created_at timestamp_ntz, msat_type string, shop_id bigint, "
        "pickup_hub string, pickup_zone string, msat_score int, reason_msat string, "
        "additoinal_msat_remarks_500 string, nps_score int, reasons_of_nps_score string, "
        "additoinal_nps_remarks_500 string, msat_agent_rude_unprofessional int, "
        "msat_package_improper_during_return int, msat_agent_refused_door_attempt int, "
        "msat_kam_lack_of_support int, msat_product_damage_after_return int, "
        "msat_agent_left_parcels_during_pickup int, msat_product_missing_after_return int, "
        "msat_lack_of_support_from_support_team int, msat_payment_related_issue int, "
        "msat_noone_came_for_pickup int, nps_delivery_time_sla int, nps_app_site_performance_parcel_tracking int, "
        "nps_customer_support_issue_resolution int, nps_customer_support int, nps_issue_resolution int, "
        "nps_payment_process int, nps_kam_support_communication int, nps_product_handling int, "
        "nps_pickup_process int, nps_return_process int, nps_pickup_return_agent_behaviour int"
    ),
    "inbound_full": (
        "agent_id string, agent_name string, call_id string, call_started_at timestamp_ntz, business_name string"
    ),
    "issues": (
        "issue_created_at timestamp_ntz, tracking_id string, issue_id bigint, parcel_id bigint, "
        "ir_approval_status string, escalated_by string, escalation_tag string, "
        "investigation_started_at timestamp_ntz, investigation_started_by string, resolution_date timestamp_ntz, "
        "resolved_by string, approved_by string, approved_at timestamp_ntz, issue_status string, "
        "finance_satus string, compensation_approval_panel_status string, escalation_dashboard_status string, "
        "bulk_issue_status string, parcel_status string, bulk_status string, bulk_trasfer_id bigint, bulk_id bigint, "
        "current_or_responsible_hub string, pickub_hub string, source_hub string, destination_hub string, "
        "issue_raised_hub_info string, value decimal(18,2), cash decimal(18,2), shop_id bigint, shop_name string, "
        "is_problematic int, compensation_amount decimal(18,2), ir_compensation_amount decimal(18,2), "
        "last_status_updated_at timestamp_ntz, payment_type string, is_adjustment_settled int, "
        "logistic_invoice_id bigint, is_escalated_by_merchant int, issue_group string, issue_type string, "
        "payment_type_2 string, finance_got_this_issue_at timestamp_ntz, current_finance_state string, "
        "delivery_hub string, combined_invoice_id bigint, is_paid int, merchant_type string, team_name string"
    ),
    "zone_info": "hub_name string, op_zone_name string, coverage string",
    "category_wise_issue_escalations": "issue_group string, issue_type string, final_group string",
    "agent_report": (
        "agent_id string, agent_name string, login_date date, first_login_time timestamp_ntz, "
        "last_logout_time timestamp_ntz, break_minutes int, login_status string"
    ),
    "bot": (
        "session_id string, started_at timestamp_ntz, ended_at timestamp_ntz, channel string, intent string, "
        "messages int, handed_to_agent int, first_message string"
    ),
    "sm_activity": (
        "activity_id bigint, arrived_at timestamp_ntz, page_name string, activity_type string, agent_id string, "
        "first_response_at timestamp_ntz, status string, message_text string"
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(_DDL)

_REPORT_DDL = {
    "hub_deliveries": "tally_id bigint, delivery_date date, hub_name string, delivered_parcels bigint",
    "page_and_group_followup": (
        "followup_id bigint, dealing_at timestamp_ntz, page_or_group string, agent_id string, outcome string, post_text string"
    ),
    "kam_issue": (
        "kam_issue_id bigint, time_stamp timestamp_ntz, shop_id bigint, kam_name string, topic string, status string, details string"
    ),
}


def _schema(ddl: str) -> StructType:
    fields = []
    for item in ddl.replace("decimal(18,2)", "decimal(18;2)").split(","):
        name, dtype = item.split()
        fields.append(StructField(name, _TYPES[dtype.replace(";", ",")], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in (_DDL | _REPORT_DDL).items()}


def schema_of(name: str) -> StructType:
    """The declared schema of source ``name``."""
    return SOURCE_SCHEMAS[name]

"""Business rules of the reports: labels, reason catalogues, scales, cut-offs and thresholds.

Output labels are a contract with downstream dashboards, so their spelling is
kept exactly, misspellings included (``Iactive``, ``additoinal_*``).
"""

from __future__ import annotations

from dataclasses import dataclass

# The clock that reproducible runs use when no as_of is passed: noon on the day after the data window closes.
DEFAULT_AS_OF = "2024-07-01 12:00:00"

# Brands: helpdesk mail groups recoded to a brand (compared ignoring case); any other group is the default brand.
BRAND_BY_MAIL_GROUP = {"redx": "RedX", "mokam support": "Mokam"}
DEFAULT_BRAND = "ShopUp"


@dataclass(frozen=True)
class WrapupRules:
    """Which wrap-ups classify a helpdesk ticket."""

    not_before: str = "2022-09-18 00:00:00"  # wrap-ups earlier than this never classify a ticket
    email_source: str = "email"  # source value, compared lower-cased; white space counts


# Customer satisfaction reason flags and their report labels, in questionnaire order.
CUSTOMER_CSAT_REASONS = (
    ("csat_noone_came_for_delivery", "No one came for delivery"),
    ("csat_product_issue", "Product issue"),
    ("csat_agent_refused_door_attempt", "Agent refused door attempt"),
    ("csat_agent_rude_unprofessional", "Agent rude/unprofessional"),
    ("csat_merchant_seller_communication", "Merchant seller communication"),
    ("csat_agent_forcefully_cancelled", "Agent forcefully cancelled"),
    ("csat_agent_didnot_call", "Agent did not call"),
    ("csat_agent_rescheduled_without_approval", "Agent rescheduled without approval"),
    ("csat_customer_didnt_reject_delivery", "Customer did not reject delivery"),
    ("csat_packaging_issue", "Packaging issue"),
    ("csat_agent_asked_tips", "Agent asked tips"),
    ("csat_agent_didnt_give_change_after_payment", "Agent did not give change after payment"),
)

# Merchant satisfaction reason flags and their report labels, in questionnaire order.
MERCHANT_CSAT_REASONS = (
    ("msat_agent_rude_unprofessional", "Agent rude/unprofessional"),
    ("msat_package_improper_during_return", "Package improper during return"),
    ("msat_agent_refused_door_attempt", "Agent refused door attempt"),
    ("msat_kam_lack_of_support", "KAM lack of support"),
    ("msat_product_damage_after_return", "Product damage after return"),
    ("msat_agent_left_parcels_during_pickup", "Agent left parcels during pickup"),
    ("msat_product_missing_after_return", "Product missing after return"),
    ("msat_lack_of_support_from_support_team", "Lack of support from support team"),
    ("msat_payment_related_issue", "Payment related issue"),
    ("msat_noone_came_for_pickup", "No one came for pickup"),
)

CSAT_NO_REASON = "No reason selected"

# NPS reason flags of each audience; the label is the flag name without the "nps_" prefix.
CUSTOMER_NPS_FLAGS = (
    "nps_delivery_time_sla",
    "nps_delivery_agent_behaviour",
    "nps_product_and_packaging_issue",
    "nps_payment_process_and_support",
    "nps_doorstep_delivery_attempt",
    "nps_merchant_support_communication",
    "nps_app_site_performance_parcel_tracking",
    "nps_customer_support",
)
MERCHANT_NPS_FLAGS = (
    "nps_delivery_time_sla",
    "nps_app_site_performance_parcel_tracking",
    "nps_customer_support_issue_resolution",
    "nps_customer_support",
    "nps_issue_resolution",
    "nps_payment_process",
    "nps_kam_support_communication",
    "nps_product_handling",
    "nps_pickup_process",
    "nps_return_process",
    "nps_pickup_return_agent_behaviour",
)
NPS_NO_REASON = "no_reason_selected"


def nps_label(flag: str) -> str:
    """Report label of an NPS reason flag."""
    return flag[len("nps_"):]


@dataclass(frozen=True)
class ScoreBands:
    """Inclusive score ranges of the three NPS bands on one scale."""

    detractor: tuple[int, int]
    passive: tuple[int, int]
    promoter: tuple[int, int]
    no_reason_min: int  # lowest score that counts as an answer for the no-reason row

    @property
    def low(self) -> int:
        return self.detractor[0]

    @property
    def high(self) -> int:
        return self.promoter[1]


CUSTOMER_NPS_BANDS = ScoreBands(detractor=(1, 3), passive=(4, 4), promoter=(5, 5), no_reason_min=1)
MERCHANT_NPS_BANDS = ScoreBands(detractor=(0, 6), passive=(7, 8), promoter=(9, 10), no_reason_min=0)
CSAT_SCALE = (1, 5)


@dataclass(frozen=True)
class AgentRules:
    """Call-centre agent rules: which calls count, tenure and inactivity tiers."""

    # (agent id prefix, business names excluded for it, lower-cased); NULL business is excluded wherever a list is given.
    prefixes: tuple[tuple[str, tuple[str, ...]], ...] = (("10", ()), ("20", ("test",)))
    old_agent_min_days: int = 30
    # (more than this many idle days, status), checked in order; otherwise ACTIVE_STATUS.
    idle_tiers: tuple[tuple[int, str], ...] = ((7, "Iactive > 7 Days"), (2, "Iactive > 2 Days"))
    active_status: str = "Active Agent"
    old_agent: str = "Old Agent"
    new_agent: str = "New Agent"


@dataclass(frozen=True)
class IssueRules:
    """Parcel-issue rules: exclusions, ownership, status and SLA."""

    excluded_groups: tuple[str, ...] = (
        "Cancel the delivery",
        "Parcel Cancellation by customer",
        "Delivery/Return Charge adjustment",
    )
    pickup_groups: tuple[str, ...] = (
        "Delay in Pickup",
        "Pickup is showing as Pending",
        "Pickup man did not arrive",
    )
    solved_after: str = "2020-01-01 00:00:00"  # resolution dates at or before this are placeholders
    sla_hours: int = 48
    default_raiser: str = "operation"
    solved: str = "Solved"
    pending: str = "Pending"
    breached: str = "SLA Breached"
    within: str = "Within SLA"


WRAPUP_RULES = WrapupRules()
AGENT_RULES = AgentRules()
ISSUE_RULES = IssueRules()

"""Column-level business rules, composed from built-in expressions so they stay inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierlens.rules import BRAND_BY_MAIL_GROUP, DEFAULT_BRAND, ISSUE_RULES, IssueRules, ScoreBands


def lower_in(col: Column, values: Iterable[str]) -> Column:
    """Case-insensitive membership; NULL for NULL input, like SQL ``IN``."""
    return F.lower(col).isin([v.lower() for v in values])


def map_values(col: Column, mapping: Mapping[str, str], default: str, ignore_case: bool = True) -> Column:
    """Recode labels through ``mapping``; anything else, NULL included, becomes ``default``."""
    key = F.lower(col) if ignore_case else col
    expr = None
    for src, dst in mapping.items():
        cond = key == (src.lower() if ignore_case else src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def brand_of(mail_group: Column) -> Column:
    """Brand of a helpdesk ticket from its mail group: RedX, Mokam, or ShopUp for anything else."""
    return map_values(mail_group, BRAND_BY_MAIL_GROUP, DEFAULT_BRAND)


def is_blank(col: Column) -> Column:
    """True when text is NULL or exactly empty (white space is not blank)."""
    return F.coalesce(col, F.lit("")) == ""


def is_digits(col: Column) -> Column:
    """True when text is one or more ASCII digits; NULL input gives NULL."""
    return col.rlike(r"^[0-9]+\z")


def parse_id(col: Column) -> Column:
    """Digit text read as a 64-bit number; NULL when not a number or beyond the 64-bit range."""
    return F.when(is_digits(col), col.try_cast("bigint"))


def score_band(score: Column, bands: ScoreBands, echo_out_of_range: bool) -> Column:
    """Detractor, passive or promoter; an out-of-range score is echoed as text or NULL; NULL stays NULL."""
    band = (
        F.when(score.between(*bands.detractor), F.lit("detractor"))
        .when(score.between(*bands.passive), F.lit("passive"))
        .when(score.between(*bands.promoter), F.lit("promoter"))
    )
    return band.otherwise(score.cast("string")) if echo_out_of_range else band


def resolution_status(resolved_at: Column, rules: IssueRules = ISSUE_RULES) -> Column:
    """'Solved' only when the resolution time is after the placeholder floor, else 'Pending'."""
    solved = resolved_at > F.lit(rules.solved_after).cast("timestamp_ntz")
    return F.when(solved, F.lit(rules.solved)).otherwise(F.lit(rules.pending))


def sla_status(opened_at: Column, resolved_at: Column, as_of: Column, rules: IssueRules = ISSUE_RULES) -> Column:
    """'SLA Breached' from ``sla_hours`` whole hours open (to resolution, or to ``as_of`` while open)."""
    hours = F.timestamp_diff("HOUR", opened_at, F.coalesce(resolved_at, as_of))
    return F.when(hours >= rules.sla_hours, F.lit(rules.breached)).otherwise(F.lit(rules.within))


def assign_owner(current: Column, fallback: Column, group: Column, rules: IssueRules = ISSUE_RULES) -> Column:
    """The fallback (pickup) hub when there is no current hub or the group is a pickup group."""
    use_fallback = current.isNull() | F.coalesce(lower_in(group, rules.pickup_groups), F.lit(False))
    return F.when(use_fallback, fallback).otherwise(current)


def first_of_month(ts: Column) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end``, with microseconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its clock hour, computed on the wall clock so no time zone is involved."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def override_or_route(override: Column, selector: Column, routes: Mapping[str, Column], default: Column) -> Column:
    """``override`` when not NULL, else the column that ``selector`` (compared ignoring case) routes to.

    An empty string is a value, not missing, so it overrides.
    """
    key = F.lower(selector)
    routed = None
    for value, target in routes.items():
        cond = key == value.lower()
        routed = F.when(cond, target) if routed is None else routed.when(cond, target)
    return F.coalesce(override, default if routed is None else routed.otherwise(default))


def no_reason_branch(score: Column, reason_text: Column, min_score: int | None = None) -> Column:
    """Condition of the 'no reason selected' row: a score (at least ``min_score`` when given) and blank reason text."""
    scored = score.isNotNull() if min_score is None else score >= min_score
    return scored & is_blank(reason_text)

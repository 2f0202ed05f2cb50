"""Business rules of the monthly membership report, gathered in one frozen object.

Every literal the report depends on (which countries are in scope, which sales
channels count as online, which cancel reasons are involuntary, the survey
question, the billing-cycle length, ...) lives here so that a caller can change
a rule without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportConfig:
    # Location versions in these countries are in scope (exact, case-sensitive match).
    countries: tuple[str, ...] = ("US", "CA", "Hong Kong")
    # Booking and membership channels that count as online; any other non-NULL channel is in-park.
    online_channels: tuple[str, ...] = ("Online Sales", "Venue Manager")
    # Cancel reason that marks a ticket closed by an upgrade.
    upgrade_reason: str = "Upgraded"
    # Cancel reasons that make a termination involuntary.
    involuntary_reasons: tuple[str, ...] = ("Payment Issue", "Lapsed")
    # Event label of a reactivation.
    reactivation_label: str = "Reactivated"
    # Event label of a failed payment.
    payment_failure_label: str = "Payment Failed"
    # Event labels of tickets that are not billed for a while.
    pausing_labels: tuple[str, ...] = ("Paused", "Frozen")
    # Event labels that are a member's leaving itself, or the end of a ticket by an upgrade.
    leaving_labels: tuple[str, ...] = ("Cancelled", "Terminated", "Upgraded")
    # Substring (any letter case) of product name + parent product name marking a parent add-on.
    parent_addon_substring: str = "parent"
    # A member is a minor when min_age < year(join) - year(birth) < max_age_exclusive.
    minor_min_years_exclusive: int = 0
    minor_max_years_exclusive: int = 18
    # Survey scope: surveys with this membership flag, questions whose prompt contains the
    # substring (any case), answer codes other than the skipped one.
    member_survey_flag: str = "Yes"
    satisfaction_prompt_substring: str = "overall satisfaction"
    skipped_answer_code: str = "99"
    satisfaction_scores: tuple[int, ...] = (5, 4, 3, 2, 1)
    # Product group of memberships (exact match).
    membership_product_group: str = "Membership"
    # Product group of grip socks (exact match).
    addon_product_group: str = "Socks"
    # Substring (any case) of a payment label that marks recurring billing.
    recurring_label_substring: str = "recurring"
    # Days per month used to turn completed tenure in days into months: 30.44 = 761 / 25.
    days_per_month_numerator: int = 761
    days_per_month_denominator: int = 25
    # Length of the trailing churn window in calendar months.
    trailing_months: int = 12
    # Billing cycle in days and the retention milestones in cycles.
    cycle_days: int = 33
    milestones: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 9, 12)
    # Lower edges in days of the active-tenure bands after the first (under 30 days).
    tenure_edges: tuple[int, ...] = (30, 91, 183, 274, 365)
    tenure_band_names: tuple[str, ...] = field(
        default=("lt1m", "1to3m", "3to6m", "6to9m", "9to12m", "12m_plus")
    )

    @property
    def days_per_month(self) -> float:
        return self.days_per_month_numerator / self.days_per_month_denominator

    def milestone_column(self, n: int) -> str:
        return "retention_retained_m12_plus" if n == self.milestones[-1] else f"retention_retained_m{n}"


DEFAULT_CONFIG = ReportConfig()

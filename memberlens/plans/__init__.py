"""Plans that compose the operators into reports, roll-ups and stored tables."""

from memberlens.plans.report import MEASURES, MembershipReport

__all__ = ["MEASURES", "MembershipReport"]

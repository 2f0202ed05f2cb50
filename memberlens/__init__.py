"""memberlens: monthly membership analytics for multi-location subscription businesses, on Spark.

From the warehouse's fact and dimension tables it computes, per park and
calendar month, active members, sales by channel, upgrades, reactivations,
churn by reason, completed and trailing tenure, cohort retention,
satisfaction, add-on attachment and dues collected, and combines them into one
wide monthly report. Everything is expressed with Spark DataFrame operations
so that the work is partitioned and shuffled by Spark.
"""

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.plans.report import MEASURES, MembershipReport
from memberlens.sources import SchemaMismatch, Tables, load_tables

__all__ = ["DEFAULT_CONFIG", "MEASURES", "MembershipReport", "ReportConfig", "SchemaMismatch", "Tables",
           "load_tables"]

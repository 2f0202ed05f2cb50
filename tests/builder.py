"""Builds the twelve input tables from a few hand-written rows, for edge-case tests.

Every column not given takes a neutral default. The rows are made up for the
tests and describe no real park or member.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from memberlens.sources import SCHEMAS, Tables

LOADED = datetime(2025, 1, 1)

DEFAULTS = {
    "locations": {"park_name": "Test Park", "country": "US", "region_name": "R1", "district_name": "D1",
                  "valid_from": date(2020, 1, 1), "is_current": 1},
    "memberships": {"product_key": 1, "customer_key": -1, "status_last": "x", "checkin_count": 0,
                    "loaded_at": LOADED, "channel": "In Store"},
    "revenue": {"product_key": 1, "ticket_quantity": 0, "membership_revenue": Decimal("0.00"),
                "gross_amount": Decimal("0.00"), "loaded_at": LOADED},
    "bookings": {"booking_reference": "b", "created_at": LOADED, "party_size": 1, "location_key": 1},
    "products": {"product_name": "Plain Pass", "parent_product_name": "Pass", "product_group": "Membership"},
    "customers": {"is_current": 1, "valid_from": LOADED},
    "membership_events": {"loaded_at": LOADED},
    "event_types": {},
    "survey_responses": {"submitted_at": LOADED},
    "surveys": {"survey_name": "s", "sent_at": LOADED, "membership_flag": "Yes"},
    "survey_answers": {"answer_text": "a"},
    "payment_labels": {},
}

BASE_ROWS = {
    "locations": [{"location_key": 1, "active_location_key": 1}],
    "products": [{"product_key": 1}],
    "event_types": [{"event_type_key": 6, "event_type": "Reactivated"},
                    {"event_type_key": 10, "event_type": "reactivated "}],
    "payment_labels": [{"payment_label_key": 1, "transaction_location": "Monthly recurring draft"},
                       {"payment_label_key": 2, "transaction_location": "Front counter"}],
    "survey_answers": [{"answer_key": 500 + k, "question_prompt": "Overall Satisfaction with your membership",
                        "numeric_code": str(k)} for k in range(1, 6)]
    + [{"answer_key": 599, "question_prompt": "Overall Satisfaction with your membership", "numeric_code": "99"},
       {"answer_key": 598, "question_prompt": "OVERALL SATISFACTION (legacy)", "numeric_code": None}],
}


def make_tables(spark, **rows) -> Tables:
    """Tables holding BASE_ROWS plus the given rows (a table given explicitly replaces its base rows)."""
    frames = {}
    for name, schema in SCHEMAS.items():
        given = rows.get(name, BASE_ROWS.get(name, []))
        full = [tuple({**DEFAULTS[name], **r}.get(f.name) for f in schema.fields) for r in given]
        frames[name] = spark.createDataFrame(full, schema)
    return Tables(spark, frames=frames)


def revenue_row(key: int, day: date, location: int = 1, potentials=None, booking=None, label=None,
                product: int = 1, qty: int = 0, amount: str = "0.00") -> dict:
    return {"revenue_line_key": key, "location_key": location, "record_date": day, "booking_key": booking,
            "payment_label_key": label, "potentials": potentials, "product_key": product,
            "ticket_quantity": qty, "membership_revenue": Decimal(amount), "gross_amount": Decimal(amount)}


def monthly_revenue(location: int = 1, year: int = 2025, months=range(1, 13), start_key: int = 1) -> list[dict]:
    """One plain revenue line in each month, so every month is on the report's spine."""
    return [revenue_row(start_key + i, date(year, m, 15), location) for i, m in enumerate(months)]


def ticket(key: int, join, location: int = 1, **extra) -> dict:
    return {"ticket_key": key, "location_key": location, "join_date": join, **extra}

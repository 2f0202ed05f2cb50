"""Declared schemas of the twelve warehouse tables the report reads.

Tables are read with these schemas rather than inferred ones, and a file whose
columns are missing or typed differently is rejected before any job runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(
    ("location_key", _LONG),
    ("active_location_key", _LONG),
    ("park_name", _STR),
    ("country", _STR),
    ("region_name", _STR),
    ("district_name", _STR),
    ("valid_from", _DATE),
    ("valid_to", _DATE),
    ("is_current", _INT),
)

MEMBERSHIPS = _schema(
    ("ticket_key", _LONG),
    ("location_key", _LONG),
    ("product_key", _LONG),
    ("booking_key", _LONG),
    ("customer_key", _LONG),
    ("purchasing_customer_key", _LONG),
    ("join_date", _DATE),
    ("upgrade_date", _DATE),
    ("termination_date", _DATE),
    ("channel", _STR),
    ("cancel_reason", _STR),
    ("cancel_days", _INT),
    ("status_last", _STR),
    ("checkin_count", _INT),
    ("recurring_avg_dues", T.DecimalType(10, 2)),
    ("loaded_at", _TS),
)

REVENUE = _schema(
    ("revenue_line_key", _LONG),
    ("location_key", _LONG),
    ("record_date", _DATE),
    ("booking_key", _LONG),
    ("product_key", _LONG),
    ("payment_label_key", _LONG),
    ("potentials", _INT),
    ("ticket_quantity", _INT),
    ("membership_revenue", T.DecimalType(18, 2)),
    ("gross_amount", T.DecimalType(18, 2)),
    ("loaded_at", _TS),
)

BOOKINGS = _schema(
    ("booking_key", _LONG),
    ("location_key", _LONG),
    ("booking_channel", _STR),
    ("created_at", _TS),
    ("booking_reference", _STR),
    ("party_size", _INT),
    ("notes", _STR),
)

PRODUCTS = _schema(
    ("product_key", _LONG),
    ("product_name", _STR),
    ("parent_product_name", _STR),
    ("product_group", _STR),
    ("list_price", T.DecimalType(10, 2)),
    ("product_class", _STR),
)

CUSTOMERS = _schema(
    ("customer_key", _LONG),
    ("birth_date", _DATE),
    ("is_current", _INT),
    ("valid_from", _TS),
    ("customer_type", _STR),
    ("postal_code", _STR),
)

MEMBERSHIP_EVENTS = _schema(
    ("event_key", _LONG),
    ("ticket_key", _LONG),
    ("location_key", _LONG),
    ("event_date", _DATE),
    ("event_type_key", _LONG),
    ("loaded_at", _TS),
)

EVENT_TYPES = _schema(
    ("event_type_key", _LONG),
    ("event_type", _STR),
)

SURVEY_RESPONSES = _schema(
    ("response_key", _LONG),
    ("survey_key", _LONG),
    ("location_key", _LONG),
    ("survey_date", _DATE),
    ("answer_key", _LONG),
    ("score", _STR),
    ("comment", _STR),
    ("submitted_at", _TS),
)

SURVEYS = _schema(
    ("survey_key", _LONG),
    ("membership_flag", _STR),
    ("survey_name", _STR),
    ("sent_at", _TS),
)

SURVEY_ANSWERS = _schema(
    ("answer_key", _LONG),
    ("question_prompt", _STR),
    ("numeric_code", _STR),
    ("answer_text", _STR),
)

PAYMENT_LABELS = _schema(
    ("payment_label_key", _LONG),
    ("transaction_location", _STR),
)

SCHEMAS: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "memberships": MEMBERSHIPS,
    "revenue": REVENUE,
    "bookings": BOOKINGS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "membership_events": MEMBERSHIP_EVENTS,
    "event_types": EVENT_TYPES,
    "survey_responses": SURVEY_RESPONSES,
    "surveys": SURVEYS,
    "survey_answers": SURVEY_ANSWERS,
    "payment_labels": PAYMENT_LABELS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

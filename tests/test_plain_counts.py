"""The report's measures against counts made row by row in Python, from the same tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from conftest import AS_OF, data_dir

from memberlens import jobs

ONLINE = {"Online Sales", "Venue Manager"}


def month_end(day: date | None) -> date | None:
    if day is None:
        return None
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)


class Plain:
    """Each method returns a measure as {key: values}."""

    def __init__(self, folder: str):
        self.tables = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.park = {r["location_key"]: r["active_location_key"] for r in self.tables("locations") if r["country"] in ("US", "CA", "Hong Kong")}
        self.members = self.scoped("memberships")
        self.revenue = self.scoped("revenue")
        self.spine = {(r["park"], month_end(r["record_date"])) for r in self.revenue if r["record_date"]}

    def scoped(self, name: str) -> list[dict]:
        return [{**r, "park": self.park[r["location_key"]]} for r in self.tables(name) if r["location_key"] in self.park]

    def groups(self, day: str, keep=lambda r: True) -> dict:
        out = defaultdict(list)
        for r in self.members:
            if keep(r):
                out[r["park"], month_end(r[day])].append(r)
        return out

    def churned(self) -> dict:
        return self.groups("termination_date", lambda r: r["termination_date"] and r["cancel_reason"] not in (None, "Upgraded"))

    def potentials_by_channel(self):
        channels = defaultdict(list)
        for b in self.tables("bookings"):
            channels[b["booking_key"]].append(b["booking_channel"])
        sums = defaultdict(lambda: [[], [], []])
        for r in self.revenue:
            for c in channels.get(r["booking_key"], [None]) if r["booking_key"] is not None else [None]:
                total, inpark, online = sums[r["park"], month_end(r["record_date"])]
                total.append(r["potentials"])
                online.append(r["potentials"] if c in ONLINE else 0)
                inpark.append(r["potentials"] if c is not None and c not in ONLINE else 0)
        known = lambda xs: sum(x for x in xs if x is not None) if any(x is not None for x in xs) else None
        return {k: tuple(map(known, v)) for k, v in sums.items()}

    def new_members_by_channel(self):
        tickets = lambda rows, keep: len({r["ticket_key"] for r in rows if keep(r["channel"])})
        return {k: (tickets(v, lambda c: True), tickets(v, lambda c: c is not None and c not in ONLINE), tickets(v, lambda c: c in ONLINE))
                for k, v in self.groups("join_date", lambda r: r["join_date"]).items()}

    def upgrades(self):
        return {k: (len({r["ticket_key"] for r in v}),) for k, v in self.groups("upgrade_date", lambda r: r["cancel_reason"] == "Upgraded").items()}

    def churn_by_reason(self):
        out = {}
        for k, v in self.churned().items():
            forced = sum(r["cancel_reason"] in ("Payment Issue", "Lapsed") for r in v)
            out[k] = (len(v) - forced, forced, len({r["ticket_key"] for r in v}))
        return out

    def churn_duration(self):
        out = {}
        for k, v in self.churned().items():
            days = [r["cancel_days"] for r in v if r["cancel_days"] is not None]
            mean = float((Decimal(sum(days)) * 100 / (Decimal("30.44") * len(days))).quantize(Decimal(1), ROUND_HALF_UP) / 100) if days else None
            out[k] = (mean, sum(days) if days else None, len({r["ticket_key"] for r in v}))
        return out

    def reactivations(self):
        kinds = {r["event_type_key"] for r in self.tables("event_types") if r["event_type"] == "Reactivated"}
        tickets = defaultdict(set)
        for r in self.scoped("membership_events"):
            if r["event_type_key"] in kinds:
                tickets[r["park"], month_end(r["event_date"])].add(r["ticket_key"])
        return {k: (len(v),) for k, v in tickets.items()}

    def dues(self, recurring: bool):
        labels = {r["payment_label_key"]: "recurring" in r["transaction_location"].lower() for r in self.tables("payment_labels") if r["transaction_location"]}
        out = defaultdict(Decimal)
        for r in self.revenue:
            if labels.get(r["payment_label_key"]) is recurring:
                out[r["park"], month_end(r["record_date"])] += r["membership_revenue"]
        return {k: (v,) for k, v in out.items()}

    def recurring_dues(self):
        return self.dues(True)

    def new_dues(self):
        return self.dues(False)

    def dues_summary(self):
        a, b = self.dues(True), self.dues(False)
        return {k: a.get(k, (None,)) + b.get(k, (None,)) for k in a.keys() | b.keys()}

    def active_members(self):
        tickets = defaultdict(set)
        months = defaultdict(list)
        for park, end in self.spine:
            months[park].append(end)
        for r in self.members:
            for end in months[r["park"]] if r["join_date"] else ():
                if r["join_date"] <= end and (r["termination_date"] is None or r["termination_date"] > end):
                    tickets[r["park"], end].add(r["ticket_key"])
        return {k: (len(v),) for k, v in tickets.items()}

    def closed_months(self):
        return {k: () for k in self.spine if k[1] < date.fromisoformat(AS_OF)}

    def net_member_change(self):
        new, up, churn = self.new_members_by_channel(), self.upgrades(), self.churn_by_reason()
        out = {}
        for k in self.spine:
            kept = new.get(k, (0,))[0] - up.get(k, (0,))[0]
            out[k] = (kept, kept - churn.get(k, (0,))[-1])
        return out

    def booking_addon_bridge(self):
        socks = {r["product_key"] for r in self.tables("products") if r["product_group"] == "Socks"}
        bought = defaultdict(int)
        for r in self.tables("revenue"):
            if r["product_key"] in socks and r["ticket_quantity"] > 0:
                bought[r["booking_key"]] += r["ticket_quantity"]
        bought.pop(None, None)
        bookings = {r["booking_key"] for r in self.members if r["join_date"]}
        inpark = {r["booking_key"] for r in self.members if r["join_date"] and r["channel"] is not None and r["channel"] not in ONLINE}
        return {(b,): (bought.get(b, 0), int(b in inpark)) for b in bookings}

    def capped_addon_attachment(self):
        bridge, out = self.booking_addon_bridge(), defaultdict(lambda: [0, 0])
        for k, rows in self.groups("join_date", lambda r: r["join_date"] and r["booking_key"] is not None).items():
            for b in {r["booking_key"] for r in rows}:
                socks, inpark = bridge[b,]
                capped = min(socks, len({r["ticket_key"] for r in rows if r["booking_key"] == b}))
                out[k][0] += capped
                out[k][1] += capped * inpark
        return {k: tuple(v) for k, v in out.items()}

    def addon_attach_rate(self):
        socks, new = self.capped_addon_attachment(), self.new_members_by_channel()
        return {k: (socks[k][1] / new[k][1] if k in socks and new[k][1] else None,) for k in self.spine}


MEASURES = [name for name in vars(Plain) if not name.startswith("_") and hasattr(jobs, name)]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def plain(request):
    return Plain(data_dir(request.param)), data_dir(request.param)


@pytest.mark.parametrize("name", MEASURES)
def test_measure_equals_a_plain_count(spark, plain, name):
    counted, folder = plain
    want = getattr(counted, name)()
    job = getattr(jobs, name)
    got = job(spark, folder, as_of=AS_OF) if name == "closed_months" else job(spark, folder)
    size = len(next(iter(want)))
    rows = [tuple(r) for r in got.collect()]
    assert want and len(rows) == len(want)
    assert {r[:size]: r[size:] for r in rows} == {k: pytest.approx(v) if any(isinstance(x, float) for x in v) else v for k, v in want.items()}

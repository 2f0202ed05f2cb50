"""The trend forecast against a brute-force least-squares fit per park."""

from __future__ import annotations

import calendar
from datetime import date

import numpy as np
import pytest

from memberlens.plans.forecast import measure_trend_forecast

MEASURES = ("members_active", "dur_churn_avg_months")


def _month_end(idx: int) -> date:
    y, m = divmod(idx, 12)
    return date(y, m + 1, calendar.monthrange(y, m + 1)[1])


def _expected(rows, horizon):
    """Per park: fit all months by numpy's least squares, add the season, extend `horizon` months."""
    out = {}
    for park in {r[0] for r in rows}:
        hist = sorted((r for r in rows if r[0] == park), key=lambda r: -r[1])
        last_idx = hist[0][1]
        for h in range(1, horizon + 1):
            values = []
            for k, name in enumerate(MEASURES):
                pts = [(r[1], r[2 + k]) for r in hist if r[2 + k] is not None]
                xs = {x for x, _ in pts}
                if len(xs) >= 2:
                    slope, intercept = np.polyfit([float(x) for x, _ in pts], [float(y) for _, y in pts], 1)
                    season = [y - intercept - slope * x for x, y in pts if (last_idx + h - x) % 12 == 0]
                    v = intercept + slope * (last_idx + h) + (np.mean(season) if len(season) > 1 else 0)
                elif pts:
                    v = float(max(pts)[1])
                else:
                    v = None
                if name == "members_active" and v is not None:
                    v = max(v, 0.0)
                values.append(v)
            out[(park, _month_end(last_idx + h))] = (h, len(hist), *values)
    return out


def test_forecast_matches_least_squares(spark):
    base = 2024 * 12
    rows = []
    # Made-up report rows: a long park (whose months of the year repeat), a park with gaps and a
    # NULL measure, a park with one month, and a park whose trend falls below zero.
    for i in range(26):
        rows.append((1, base + i, 100 + 3 * i + (i % 4), 1.5 + 0.1 * (i % 3)))
    for i in (0, 2, 3, 7):
        rows.append((2, base + i, 40 - i, None if i == 3 else 2.0 + i))
    rows.append((3, base + 5, 7, None))
    for i in range(4):
        rows.append((4, base + i, 9 - 4 * i, 1.0))
    snapshot = spark.createDataFrame(
        [(park, _month_end(idx), float(a), d) for park, idx, a, d in rows],
        "location_key long, month_end date, members_active double, dur_churn_avg_months double")
    got = measure_trend_forecast(snapshot, measures=MEASURES, horizon=3).collect()
    expected = _expected(rows, 3)
    assert len(got) == len(expected) == 4 * 3
    for r in got:
        want = expected[(r["location_key"], r["month_end"])]
        assert (r["horizon"], r["history_months"]) == want[:2]
        for name, w in zip(MEASURES, want[2:]):
            if w is None:
                assert r[f"{name}_forecast"] is None
            else:
                assert r[f"{name}_forecast"] == pytest.approx(w, rel=1e-9, abs=1e-9)

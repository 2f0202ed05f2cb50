"""Composable DataFrame operators of the membership report.

Each module groups the operators of one part of the business: locations and
month labels, revenue and dues, member flows, month-end coverage, add-ons,
pass events and surveys, approximate counts and input quality.
"""

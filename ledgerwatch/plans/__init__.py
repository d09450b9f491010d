"""Composed plans: the reporting period, flag roll-ups, scoring and reports."""

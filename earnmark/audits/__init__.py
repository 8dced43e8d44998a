"""Audit jobs that reconcile payout figures and detect data quality issues affecting them."""

"""Reusable DataFrame operators. All keep partitions balanced under heavy key skew."""

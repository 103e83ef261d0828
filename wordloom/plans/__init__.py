"""Reusable query patterns that stay parallel under heavy key skew."""

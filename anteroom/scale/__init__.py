"""Utilities that keep joins, running totals and event replays parallel under data skew."""

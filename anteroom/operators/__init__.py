"""Moderation logic as DataFrame transformations. Nothing in this package reads or writes an output directory."""

"""Structured Streaming jobs. Each can be stopped at any point and resumed from its output directory."""

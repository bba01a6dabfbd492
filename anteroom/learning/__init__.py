"""Scores, thresholds and reputations learned from human moderation decisions."""

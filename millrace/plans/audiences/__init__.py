"""Audience analytics: active users, cohorts, persons and segments."""

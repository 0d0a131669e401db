"""Idempotent jobs that apply revisions, late-arriving weather data and deletions to stored tables."""

"""Approximate reports that use bounded-size summaries to avoid shuffling every key."""

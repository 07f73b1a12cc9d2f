"""The monthly campaign reports: metrics, scorecards, sales origin and their lead-level detail."""

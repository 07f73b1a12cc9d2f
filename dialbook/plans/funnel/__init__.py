"""The dashboard's funnel, broken down by location, outcome and time."""

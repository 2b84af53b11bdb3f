"""Bedside-monitor vitals: parsing, derived vitals, alert rules, sliding windows and the streaming jobs."""

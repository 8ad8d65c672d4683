"""Reusable DataFrame -> DataFrame transformations.

They take column names as arguments where it matters, never read the clock,
never build a session and never collect data rows to the driver.
"""

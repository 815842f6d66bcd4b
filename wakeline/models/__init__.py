"""Models of aircraft flight behavior.

Reports are first aggregated to one row per aircraft, day or flight. Models operate only on these
aggregated rows.
"""

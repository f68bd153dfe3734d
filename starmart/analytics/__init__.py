"""Analyses of storms, baby names and the effect of storms on name popularity.

Input DataFrames are named consistently across the package:

- `points`: validated track points, one per storm and minute.
- `storms`: one row per storm, from `starmart.analytics.storms.storm_summary`.
- `births`: `births` by state, gender, year and name; rows with the same key are additive.
- `yearly`: `births` aggregated to one row per name and year.
"""

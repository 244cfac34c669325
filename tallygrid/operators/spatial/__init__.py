"""Density analysis of points with numeric ``x`` and ``y`` columns.

Points are first counted per cell or location. Partial aggregation reduces a hot key to one row per
task, and all later steps are bounded by the grid size instead of the number of points.
"""

"""Exact, skew-resistant alternatives to windows and joins that would overload a single task.

A single high-volume sensor, common type or dense site may account for a third of all rows.
"""

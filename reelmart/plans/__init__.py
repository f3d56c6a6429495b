"""Joins over the operational tables that are shared by several jobs.

None of them forces a broadcast. Spark broadcasts a side whose size is below the broadcast
threshold; otherwise it shuffles both sides and splits skewed keys at runtime.
"""

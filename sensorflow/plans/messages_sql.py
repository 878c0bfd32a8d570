"""Equivalent SQL for message jobs, in DuckDB's dialect, over a ``climate_messages`` view."""

from __future__ import annotations

OFFSET_CONTINUITY_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM climate_messages GROUP BY topic, "partition"
"""

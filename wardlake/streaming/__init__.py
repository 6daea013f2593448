"""Structured Streaming jobs.

Each job returns its started query. By default it processes the available data and stops; pass a trigger
interval as ``every``, such as ``"1 minute"``, to keep it running. Progress is saved in ``checkpoint``
and every sink is idempotent, so restarts cause no data loss or duplicates.

No job sets a watermark: a reading that arrives days late must still count toward its event date's metrics.
"""

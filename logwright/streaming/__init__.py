"""Structured Streaming jobs that incrementally update a store's tables.

Each job takes a streaming DataFrame and a store, and returns the started query. By default it processes
the available input and stops; pass ``every`` to keep it running at that trigger interval.

No job uses a watermark: late rows are processed like any others, so results do not depend on arrival
order, batch boundaries or restarts. Without a watermark, Spark's state store never evicts keys, so it
is used only for one row per service and day. State that grows with traffic is kept in the store's
tables instead, and each micro-batch reads only the data it can affect.
"""

"""Structured Streaming jobs for the feed loads and fraud rules.

Every job takes its input streams and a ``TableStore`` and returns a ``DataStreamWriter``; the caller sets the
trigger and starts it. Transactions may arrive arbitrarily late or carry an incorrect future date, and
a watermark would drop valid rows in both cases. Event-time state is therefore stored in tables partitioned by
day, and a micro-batch reprocesses only the keys it contains, starting from each key's earliest new row.
"""

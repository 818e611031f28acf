"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function takes a stream and returns the running query. By default, a query processes all
available data and stops. When restarted on the same warehouse, it resumes from its checkpoint. No query uses
a watermark, because deliveries can arrive months late and must still be processed.
"""

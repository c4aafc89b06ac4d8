"""Structured Streaming jobs that update archives and counters as pages arrive.

Every ``stream_*`` function takes a streaming DataFrame and an output folder and returns the started
query. By default the query processes all available data and stops; with an ``interval`` such as
``"1 minute"``, it keeps running. Restarted on the same folder, it resumes from its checkpoint.
"""

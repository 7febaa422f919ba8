"""Spark jobs for a retail transaction feed.

Producer (source rows -> comma-joined messages on a topic), consumer (messages
-> parsed, repaired, keyed result rows), and the checks, reports and analytics
around them, as DataFrame functions that run the same on batches and streams.
Importing the package starts nothing; every job takes a session and paths.
"""

__version__ = "0.1.0"

"""Structured Streaming versions of the ingest and counting jobs.

Each ``start_*`` function starts one or more streaming queries and returns them;
the caller picks the trigger (``{"availableNow": True}`` to catch up and stop, or
``{"processingTime": "1 minute"}`` to run continuously) and owns the checkpoint
folder, from which a restarted query resumes without losing or repeating input.
"""

"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output folder that stores both the job's
checkpoint and its results. Restarting with the same folder resumes from the checkpoint with
exactly-once semantics. With a trigger interval ``every``, such as '1 minute', a job runs until it is
stopped. Otherwise it processes all available data and terminates.

Jobs that deduplicate redelivered feed messages take a ``horizon`` that bounds their state; see
``operators.messages.deduplicate_messages``.
"""

"""Structured Streaming versions of the landing, history and report jobs.

Each job turns a streaming DataFrame into a ``DataStreamWriter``, to which the
caller adds a trigger and a checkpoint location. No job sets a watermark, because
articles can be revised years after publication and late data must not be dropped.
"""

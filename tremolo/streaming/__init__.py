"""Structured Streaming forms of the telemetry and feature jobs.

Every function takes a streaming DataFrame (or a folder to watch) and returns either a
streaming DataFrame or a started query writing to a durable sink with its own checkpoint
folder, so a restarted query resumes without losing or repeating input.
"""

"""Readers and writers: the project tables, recording CSVs, checkpoints, power logs and logs."""

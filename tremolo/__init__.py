"""tremolo: gearbox vibration features, neural-network scoring and power telemetry on Spark.

Every public function takes and returns Spark DataFrames (or Columns) so that the
work stays inside Catalyst plans and runs distributed:

* ``tremolo.sources``    readers and writers for recordings, checkpoints, power logs and logs
* ``tremolo.functions``  Column -> Column helpers (file-name tags, array encodings, moments)
* ``tremolo.operators``  DataFrame -> DataFrame operators (positions, windows, as-of, scoring)
* ``tremolo.plans``      complete jobs over a folder of tables, one function per job
* ``tremolo.streaming``  Structured Streaming forms of the telemetry and feature jobs
"""

__version__ = "0.1.0"

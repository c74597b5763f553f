"""Complete jobs. Each takes ``(spark, root)``, where ``root`` holds the input tables as
``{root}/{table}.parquet``, and returns the job's result as a DataFrame."""

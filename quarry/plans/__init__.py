"""End-to-end jobs.  Each takes a session and the folder that holds the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.
Jobs that persist results write them under the session's shared output folder
(see ``quarry.sources.storage``) and return the written table."""

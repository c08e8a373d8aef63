"""Readers and writers at the edges of the job: bronze tables, JDBC sources,
incremental ingest and the table storage used for silver and gold."""

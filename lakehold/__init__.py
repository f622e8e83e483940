"""lakehold: retail lakehouse pipelines, versioned tables, data-quality checks and
dashboard queries as PySpark DataFrame, SQL and Structured Streaming jobs."""

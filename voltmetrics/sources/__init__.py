"""Readers for the job's inputs: Parquet or catalog tables, JDBC relations and workbooks."""

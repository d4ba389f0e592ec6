"""Audit, lineage and cost reports on the logs.

Each report is a transformation of DataFrames, which may be archive marts or logs read directly.
A matching job takes `(spark, data)` and runs the report on a capture directory or on the
`ArchivedLogs` of a stored archive.
"""

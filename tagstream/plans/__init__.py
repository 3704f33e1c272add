"""The named jobs.  Each is a function of ``(spark, table_dir)`` that reads the
landed tables from ``table_dir`` and returns the job's result as a DataFrame
(jobs whose work includes writing a table write it under the shared work
folder and return what they wrote)."""

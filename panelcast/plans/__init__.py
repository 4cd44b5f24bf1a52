"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input tables and
returns a DataFrame; jobs that persist a table write it under the session's output folder
(see :mod:`panelcast.session`) and return the table as read back."""

"""Ready-made jobs and reports over a folder of operational tables.

Each function takes a session and the folder holding the input tables
(``raw_logs``, ``captures``, ``capture_files``, ``dim_plate``,
``dim_location``, ``ctrl_process`` as ``<name>.parquet``) and returns a
DataFrame.  Jobs that keep state build a fresh warehouse under the session's
shared scratch folder.
"""

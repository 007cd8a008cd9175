"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``taxi_trips``, ``track_lines``,
``label_lines``, ``tree_files``, ``person_names``). Jobs that write tables
put them under the session's shared work folder (see ``trailkit.session``).
"""

"""End-to-end jobs over a folder of input tables, each ``(spark, data_dir)``.

* ``text_jobs`` -- word counts and line/token listings over ``text_lines``.
* ``reading_jobs`` -- temperature parsing, bands, summaries over ``reading_lines``.
* ``matrix_jobs`` -- sparse products and checks over ``matrix_entries``/``matrix_jobs``.
* ``record_jobs`` -- record frames, chart series, statistics over ``students``/``patients``.
* ``employee_jobs`` -- delimited import, parsing, load checks and loads of employees.
* ``file_jobs`` -- byte-exact copies between local disks and a store, and their audit.

Each module also offers the same work on caller-supplied DataFrames or
paths, and keeps reference SQL (``*_SQL``) that states the result of the
table jobs for testing.
"""

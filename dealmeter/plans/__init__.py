"""Jobs: each reads the input tables under a folder and returns its result.

Every job takes ``(spark, data_dir)`` and builds one lazy plan from the
operators; jobs that write keep their tables under the session's work root.
"""

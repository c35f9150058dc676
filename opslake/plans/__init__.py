"""Query jobs: each takes ``(spark, folder)`` and returns a DataFrame.

A job reads the tables it needs from ``folder`` and composes operators;
jobs that must persist results write below the session's checkpoint folder.
"""

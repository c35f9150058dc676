"""opslake: operational and warehouse analytics as Spark DataFrame jobs.

Operators take and return DataFrames (or build Columns); query jobs in
``opslake.plans`` read Parquet tables from a folder and compose operators.
Everything runs inside Spark: no driver-side loops over data.
"""

__version__ = "0.1.0"

"""spamsift: Spark-native screening of short text messages.

Operators take and return DataFrames.  ``functions`` holds column
expressions, ``operators`` the table-level transformations, ``sources`` the
readers and writers, ``plans`` the end-to-end jobs and ``streaming`` the
Structured Streaming jobs.
"""

__version__ = "0.1.0"

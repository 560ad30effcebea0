"""Jobs: each reads the service's tables from a root folder and runs operators.

A job function takes ``(spark, root)`` plus keyword parameters and returns a DataFrame.
Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``).
"""

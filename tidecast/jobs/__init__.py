"""End-to-end batch jobs. Each takes DataFrames and a ``Output``, and returns its main result.

Errors in a single series, file or request are written to the ``problems`` output and the job
continues. Job-level errors, such as an invalid argument or a failed stage, raise an exception.
"""

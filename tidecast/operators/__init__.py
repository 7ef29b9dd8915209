"""DataFrame operators of the form ``f(df, keys, ...) -> DataFrame``.

``keys`` names the non-null columns that identify a series. There are two common table shapes:

* *Raw rows* may have any number of rows per key, or even per timestamp. Operators aggregate
  them first, or use ``ordering`` and ``skew``, which distribute skewed keys across many tasks.
* A *series* has at most one row per key and ``ds``, with its value in ``y``. It has at most
  366 rows per year, so a window or a model fit over one series is bounded in size.
"""

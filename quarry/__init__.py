"""quarry: relational, text, graph and change-log analytics as Spark DataFrame jobs.

Operators live in ``quarry.operators`` and take DataFrames and column names.
Readers and writers live in ``quarry.sources``, column-expression helpers in
``quarry.functions``, ready-made jobs over the flight-booking tables in
``quarry.plans`` and continuous jobs in ``quarry.streaming``.
"""

__version__ = "0.1.0"

"""School billing, enrolment and payroll warehouse built on Spark DataFrames.

The package turns raw yearly exports (classes, households, guardians, pupils,
staff, billing runs, invoices, invoice lines, ledger postings) and monthly
payroll files into cleaned dimensions and facts, keeps them loaded
incrementally, and answers revenue, cost, capacity and time-intelligence
questions over them.

Layout:

- ``sources``   readers and writers: export tables, UTF-16LE CSV exports,
                file inventories, landing, archiving, table sinks.
- ``functions`` column expressions used by the cleaning rules.
- ``operators`` reusable DataFrame operators: filters, joins, aggregations,
                windows, set operations, loads and incremental control.
- ``plans``     the dimension and fact builders, table functions, measures
                and the load jobs.
- ``streaming`` Structured Streaming versions of the service revenue
                aggregate and the payroll file merge.
- ``catalog``   named entry points ``fn(spark, root)`` over an export folder.
"""

__version__ = "0.1.0"

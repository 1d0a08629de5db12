"""membermart: a Spark-native warehouse for website membership and payment data.

The library loads raw member, registration, payment and dimension feeds into
partitioned Parquet tables (masking personal data on the way), builds a
42-column wide member table, and keeps a dated payment history (a type-2
slowly changing dimension) that is safe to rerun. Reports, data-quality
checks, approximate statistics, models and streaming variants are built on
the same tables.

Every operator is a function on DataFrames or Columns built from Spark's own
DataFrame API and built-in functions, so Catalyst plans and distributes the
work.
"""

__version__ = "0.1.0"

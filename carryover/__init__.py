"""Mapping-driven migration and export of recruiting data, built on Spark DataFrames.

The package selects a cohort of requisitions and profiles, translates legacy codes through
the tenant's mapping workbook, denormalises entities into flat export rows, projects custom
fields chosen by metadata, flattens pick-list hierarchies, de-duplicates attachments by
content hash, links them to applications by upload time, masks personal fields on request
and writes pipe-delimited files that the target system loads.

Layout:

* ``sources``   reading the input tables and the workbook; writing delimited files.
* ``functions`` column expressions (text, dates, rendering) used by every export.
* ``operators`` generic DataFrame -> DataFrame building blocks (joins, mapping, de-duplication,
  hierarchy walks, snapshot selection).
* ``plans``     the migration jobs themselves, composed from the operators.
* ``streaming`` incremental variants of the exports on Structured Streaming.
* ``jobs``      one function per job taking ``(spark, tables_dir)``.
"""

from carryover.options import MigrationOptions

__all__ = ["MigrationOptions"]

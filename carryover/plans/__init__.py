"""Migration jobs composed from the operators.

Each module holds the plans of one family of exports; ``MigrationRun`` carries the input
tables, the options and the key sets that every export of a run shares.
"""

from carryover.plans.run import MigrationRun

__all__ = ["MigrationRun"]

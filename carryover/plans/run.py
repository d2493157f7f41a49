"""The shared state of one migration run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carryover.operators.mapping import code_mapping_table, workflow_mapping
from carryover.options import MigrationOptions
from carryover.session import materialize, stored_by_key
from carryover.sources.tables import InputTables


class MigrationRun:
    """Input tables, options and the key sets every export of the run reuses.

    With ``reuse_cohorts`` the requisition and profile cohorts are computed once and kept as
    reliable checkpoints, so the exports that filter by them do not recompute them from the
    sources (the bundle does this; a single export keeps them lazy and lets Spark fuse them
    into its own plan).
    """

    def __init__(self, tables: InputTables, options: MigrationOptions | None = None, reuse_cohorts: bool = False):
        self.tables = tables
        self.options = options or MigrationOptions()
        self.reuse_cohorts = reuse_cohorts

    @classmethod
    def open(cls, spark: SparkSession, root: str, options: MigrationOptions | None = None, **kw) -> "MigrationRun":
        return cls(InputTables(spark, root), options, **kw)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def with_table(self, name: str, df: DataFrame) -> "MigrationRun":
        run = MigrationRun(self.tables.with_table(name, df), self.options, self.reuse_cohorts)
        for key in ("requisition_cohort", "profile_cohort"):
            if key in self.__dict__:
                run.__dict__[key] = self.__dict__[key]
        return run

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.reuse_cohorts else df

    @cached_property
    def code_mapping(self) -> DataFrame:
        """The workbook's code translations.

        In a run that reuses its key sets the table is checkpointed once, so the exports read
        it instead of re-aggregating the workbook per domain; otherwise it stays lazy (the
        workbook is small and does not grow with the data).
        """
        return self._keep(code_mapping_table(self.tables.sheet_rows))

    @cached_property
    def workflow_mapping(self) -> tuple[DataFrame, DataFrame]:
        """(pipelines, stages) of the workflow mapping sheet."""
        pipelines, stages = workflow_mapping(self.tables.sheet_rows)
        return self._keep(pipelines), self._keep(stages)

    @cached_property
    def requisition_cohort(self) -> DataFrame:
        from carryover.plans.cohort import requisition_cohort

        return self._keep(requisition_cohort(self.tables, self.options))

    @cached_property
    def profile_cohort(self) -> DataFrame:
        from carryover.plans.cohort import profile_cohort

        return self._keep(profile_cohort(self.tables, self.requisition_cohort))

    @property
    def export_profiles(self) -> DataFrame | None:
        """Profile keys the exports keep, or None when the cohort filter is off."""
        return self.profile_cohort if self.options.cohort_filter else None

    @cached_property
    def export_applications(self) -> DataFrame:
        """Applications of the exported profiles: (cand_profile_id, req_id, folder_id, created_on).

        With the cohort filter on, the large table is restricted to the cohort once; in a run
        that reuses its key sets the result is stored by profile, so the exports that join it to
        profiles do not shuffle it again.
        """
        apps = self.tables.applications.select("cand_profile_id", "req_id", "folder_id", "created_on")
        if not self.options.cohort_filter:
            return apps
        kept = apps.join(self.profile_cohort.select("cand_profile_id"), "cand_profile_id", "left_semi")
        return stored_by_key(kept, "cand_profile_id", "cohort-applications") if self.reuse_cohorts else kept

    def share_key_sets(self) -> None:
        """Compute the cohorts, their applications and the workbook's mappings now, before exports
        that reuse them run side by side."""
        self.requisition_cohort, self.profile_cohort, self.export_applications, self.code_mapping, self.workflow_mapping

    @property
    def export_requisitions(self) -> DataFrame | None:
        """Requisition keys the exports keep, or None when the cohort filter is off."""
        return self.requisition_cohort if self.options.cohort_filter else None

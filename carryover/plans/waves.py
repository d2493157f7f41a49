"""A migration in waves: open requisitions first, recently changed ones next, the rest last.

Each wave adds its requisitions and profiles to the load list that earlier waves have stored and writes the
candidate file of its profiles, so every profile is loaded exactly once.  A wave may be run again: it
replaces its own part of the list and its own file, and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carryover.operators.joins import restrict_to
from carryover.plans.candidates import candidate_export
from carryover.plans.cohort import requisitions_changed_since
from carryover.plans.run import MigrationRun
from carryover.session import stored
from carryover.sources.delimited import write_delimited
from carryover.sources.versions import publish_table, publish_version, read_published

WAVES = (1, 2, 3)


def wave_requisitions(run: MigrationRun, wave: int) -> DataFrame:
    """(req_id): requisitions that ``wave`` takes unless an earlier one has: 1 those with a listed status,
    2 those whose status changed recently, 3 all.  The placeholder belongs to no wave."""
    t, o = run.tables, run.options
    reqs = t.requisitions.where(F.col("req_id") != o.placeholder_req_id)
    if wave == 1:
        return reqs.where(F.col("req_status_id").isin(list(o.statuses))).select("req_id")
    if wave == 2:
        return requisitions_changed_since(t, o.changed_after, o.status_change_log_type, o.placeholder_req_id).select("req_id")
    return reqs.select("req_id")


def run_wave(run: MigrationRun, wave: int, target: str) -> None:
    """Load one wave into ``target``: its part of the load list, then its candidate file.

    Earlier waves must have run; what they hold is left out.  Profiles need a candidate.
    """
    if wave not in WAVES:
        raise ValueError(f"no such wave: {wave}")
    run = MigrationRun(run.tables, run.options.with_(cohort_filter=False))
    t, spark = run.tables, run.spark
    waves_before = [f"wave-{n}" for n in WAVES if n < wave]
    before = read_published(spark, f"{target}/list", waves_before)
    if (before is None) != (wave == 1):
        raise ValueError(f"wave {wave} needs the waves before it")

    def not_loaded(keys: DataFrame, entity: str) -> DataFrame:
        if before is None:
            return keys
        return keys.join(before.where(F.col("entity") == entity).select("id"), keys[keys.columns[0]] == F.col("id"), "left_anti")

    reqs = stored(not_loaded(wave_requisitions(run, wave), "requisition"), "wave-requisitions")
    applied = restrict_to(t.applications.select("cand_profile_id", "req_id"), reqs, "req_id")
    profiles = restrict_to(restrict_to(t.profiles.select("cand_profile_id", "cand_id"), t.candidates, "cand_id"), applied, "cand_profile_id")
    profiles = stored(not_loaded(profiles.select("cand_profile_id"), "profile"), "wave-profiles")
    entries = [keys.select(F.lit(entity).alias("entity"), F.col(keys.columns[0]).alias("id"), F.lit(wave).alias("wave"))
               for entity, keys in (("requisition", reqs), ("profile", profiles))]
    rows = candidate_export(run, applications=restrict_to(run.export_applications, profiles, "cand_profile_id"))
    publish_version(spark, f"{target}/candidate.csv", lambda folder: write_delimited(rows, folder), f"wave-{wave}")
    publish_table(entries[0].unionByName(entries[1]), f"{target}/list", f"wave-{wave}")


def migration_waves(run: MigrationRun, target: str) -> DataFrame:
    """Run all waves into the folder ``target``; returns the load list (entity, id, wave)."""
    for wave in WAVES:
        run_wave(run, wave, target)
    return read_published(run.spark, f"{target}/list")

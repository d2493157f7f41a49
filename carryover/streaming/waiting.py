"""Applications that wait until their profile enters the cohort.

A profile enters with its first application to a cohort requisition.  Until then its applications wait; then
all of them are released, and later ones pass at once.  Each batch adds the profiles that enter with it and
the applications it leaves waiting to two tables, as parts of its own.  It reads only the parts of the
batches before it, so a batch that is repeated after a failure gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carryover.sources.versions import publish_table, read_published


def released_applications(arrived: DataFrame, number: int, cohort_requisitions: DataFrame, store: str) -> DataFrame:
    """Of the applications ``arrived`` in batch ``number`` and those that wait in ``store``, the ones whose profile
    has by now applied to one of ``cohort_requisitions``, each once over all batches."""
    spark, key, part = arrived.sparkSession, "cand_profile_id", f"batch-{number}"
    profiles, applications = f"{store}/profiles", f"{store}/applications"
    before = [f"batch-{n}" for n in range(number)]

    enter = arrived.join(cohort_requisitions.select("req_id"), "req_id", "left_semi").select(key).distinct()
    entered = read_published(spark, profiles, before)
    publish_table(enter if entered is None else enter.join(entered, key, "left_anti"), profiles, part)

    entered = read_published(spark, profiles, [*before, part])
    waiting = read_published(spark, applications, before)
    publish_table(arrived.join(entered, key, "left_anti"), applications, part)
    released = arrived.join(entered, key, "left_semi")
    if waiting is None:
        return released
    return released.unionByName(waiting.join(read_published(spark, profiles, [part]), key, "left_semi"))

"""Incremental variants of the candidate, mail and changed-requisition outputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.functions.dates import ntz
from carryover.functions.digest import row_digest
from carryover.plans.candidates import candidate_rows, candidate_sides
from carryover.plans.mail import email_rows, format_email_rows, profile_applications
from carryover.plans.run import MigrationRun
from carryover.session import FileSystem, materialize, new_work_dir, stored
from carryover.sources.versions import publish_table, read_published
from carryover.streaming.waiting import released_applications

ROW_DIGEST = "row_digest"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one table (a folder of files, or a single file).

    Files that appear in the folder later are picked up by later micro-batches.
    """
    fs = FileSystem(spark, path)
    source = path if fs.is_dir(path) else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once; the stream's state holds a digest of it, not the row."""
    return rows.withColumn("__row", row_digest(rows)).dropDuplicates(["__row"]).drop("__row")


def candidate_export_stream(
    run: MigrationRun, applications_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the candidate file's rows current as application rows arrive.

    Applications wait until their profile enters the cohort (:mod:`carryover.streaming.waiting`), so the
    result depends neither on the order of arrival nor on batches or restarts.  Each batch publishes the
    rows that the output does not hold yet as a part of its own; a batch that is repeated after a failure
    replaces its part.  So every distinct row is in the output exactly once, and the stream keeps no memory
    of rows it has written.

    The people, the requisitions and their cohort are read once when the query starts; use a new
    output and checkpoint after they change.  The query processes everything available and stops;
    restarting it with the same ``checkpoint`` resumes.
    """
    run = MigrationRun(run.tables, run.options, reuse_cohorts=True)
    spark = run.spark
    person, reqs = (stored(side, "candidate-sides") for side in candidate_sides(run, run.options.mask))
    apps = stream_table(spark, applications_path, run.tables.applications.schema, max_files_per_trigger).select(
        "cand_profile_id", "req_id", "folder_id", "created_on")
    cohort = run.export_requisitions

    def publish(batch: DataFrame, number: int) -> None:
        # Stored first, so that the joins run in the run's own session, which can split hot requisitions.
        path = new_work_dir(spark, "arrived-applications")
        batch.write.parquet(path)
        released = spark.read.schema(batch.schema).parquet(path)
        if cohort is not None:
            released = released_applications(released, number, cohort, f"{checkpoint}/waiting")
        rows = candidate_rows(run, released.join(reqs, "req_id"), person).distinct()
        rows = rows.withColumn(ROW_DIGEST, row_digest(rows))
        written = read_published(spark, output, [f"batch-{n}" for n in range(number)])
        if written is not None:
            rows = rows.join(written.select(ROW_DIGEST), ROW_DIGEST, "left_anti")
        publish_table(rows, output, f"batch-{number}")

    query = (
        apps.writeStream.outputMode("append").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run_to_end(query)
    rows = read_published(spark, output)
    if rows is None:  # nothing has arrived yet
        return candidate_rows(run, run.tables.applications.limit(0).join(reqs, "req_id"), person)
    return rows.drop(ROW_DIGEST)


def email_export_stream(
    run: MigrationRun, messages_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the tenant's new mail rows as messages arrive; a message delivered twice, or two
    identical messages in different batches, yield their row once."""
    run = MigrationRun(run.tables, run.options, reuse_cohorts=True)
    spark = run.spark
    profiles = run.export_profiles
    if profiles is None:
        profiles = run.tables.profiles.select("cand_profile_id", "cand_id")
    applied = materialize(profile_applications(run, profiles))
    messages = stream_table(spark, messages_path, run.tables.messages.schema, max_files_per_trigger)
    rows = format_email_rows(_distinct_rows(email_rows(run, messages, run.options.mask, applied)))
    query = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    _run_to_end(query)
    return spark.read.schema(rows.schema).parquet(output)


def changed_requisitions_stream(
    run: MigrationRun, log_path: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Keep (req_id, last_change) up to date as status-change entries stream in, in any order.

    A streaming max per requisition keeps the latest time in the state store.  Each batch appends
    its changed keys to ``output`` as Parquet, and the latest time per key is taken when they are
    read, so a batch that is replayed after a restart changes nothing.
    """
    spark = run.spark
    o = run.options
    cut = ntz(cutoff or o.changed_after)
    log = stream_table(spark, log_path, run.tables.requisition_log.schema, max_files_per_trigger)
    reqs = run.tables.requisitions.select("req_id").where(F.col("req_id") != F.lit(o.placeholder_req_id))
    latest = (
        log.where((F.col("log_entry_type_id") == F.lit(o.status_change_log_type)) & (F.col("created_on") > cut)
                  & (F.col("req_id") != F.lit(o.placeholder_req_id)))
        .join(reqs, "req_id", "left_semi")
        .groupBy("req_id")
        .agg(F.max("created_on").alias("last_change"))
    )
    FileSystem(spark, output).mkdirs(output)  # read below, also when no batch has run

    def append(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(output)

    query = (
        latest.writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run_to_end(query)
    written = spark.read.schema(latest.schema).option("recursiveFileLookup", True).parquet(output)
    return written.groupBy("req_id").agg(F.max("last_change").alias("last_change"))

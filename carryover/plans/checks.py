"""Pre-migration checks: integrity of references, input keys, and gaps in the workbook.

Each check is a distributed aggregation over whole tables; only its small report is ever
looked at by the driver (and only by :func:`require_valid_inputs`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.mapping import labels
from carryover.plans.candidates import requisition_workflows, with_stage
from carryover.plans.requisitions import REQUISITION_CODES
from carryover.plans.run import MigrationRun
from carryover.sources.tables import COLUMN_TYPES, DECLARED_COLUMNS, UNIQUE_KEY_TABLES, InputTables

# Child column -> parent key relations whose broken references vanish from inner-joined exports.
RELATIONS = (
    ("profiles", "cand_id", "candidates", "cand_id"),
    ("profile_history", "cand_profile_id", "profiles", "cand_profile_id"),
    ("applications", "cand_profile_id", "profiles", "cand_profile_id"),
    ("applications", "req_id", "requisitions", "req_id"),
    ("requisition_log", "req_id", "requisitions", "req_id"),
    ("attachments", "cand_id", "candidates", "cand_id"),
    ("profiles", "resume_attachment_id", "attachments", "cand_attachment_id"),
    ("requisitions", "created_by_user_id", "staff_users", "user_id"),
)


def orphan_references_report(run: MigrationRun) -> DataFrame:
    """(relation, orphan_rows, orphan_keys) for every relation, also when nothing is orphaned.

    Rows are counted per key before the keys meet the parent table.
    """
    parts = []
    for child, col, parent, key in RELATIONS:
        refs = (run.tables.table(child).select(F.col(col).alias("__ref")).where(F.col("__ref").isNotNull())
                .groupBy("__ref").agg(F.count(F.lit(1)).alias("n")))
        keys = run.tables.table(parent).select(F.col(key).alias("__ref"))
        orphans = refs.join(keys, "__ref", "left_anti")
        parts.append(orphans.agg(
            F.lit(f"{child}.{col} -> {parent}.{key}").alias("relation"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def input_schema_check(run: MigrationRun) -> DataFrame:
    """(table_name, check_name, failures) for every input table.

    null_key counts rows with a null key (first declared column); duplicate_key counts key
    values held by more than one row (tables with a unique key); missing_column counts
    declared columns the table lacks, ignoring case.  Tables with a unique key get both key
    counts from one aggregation by key (which combines map-side); the others only count
    null keys, without a shuffle.
    """
    parts = []
    missing_rows = []
    for name, declared in DECLARED_COLUMNS.items():
        df = run.tables.table(name)
        present = {f.name.lower() for f in df.schema.fields}
        missing_rows.append((name, "missing_column", sum(1 for c in declared if c.lower() not in present)))
        key = declared[0]
        if key.lower() not in present:
            n = df.agg(F.count(F.lit(1)).alias("n"))
            parts.append(n.select(F.lit(name).alias("table_name"), F.lit("null_key").alias("check_name"),
                                  F.col("n").cast("long").alias("failures")))
            if name in UNIQUE_KEY_TABLES:
                missing_rows.append((name, "duplicate_key", 0))
            continue
        if name in UNIQUE_KEY_TABLES:
            per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            stats = per_key.agg(
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key"),
                F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).cast("long").alias("duplicate_key"),
            )
            parts.append(stats.select(F.lit(name).alias("table_name"), F.lit("null_key").alias("check_name"),
                                      F.col("null_key").alias("failures")))
            parts.append(stats.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                                      F.col("duplicate_key").alias("failures")))
        else:
            stats = df.agg(F.count(F.when(F.col(key).isNull(), 1)).cast("long").alias("failures"))
            parts.append(stats.select(F.lit(name).alias("table_name"), F.lit("null_key").alias("check_name"),
                                      "failures"))
    parts.append(run.spark.createDataFrame(missing_rows, "table_name string, check_name string, failures long"))
    return reduce(DataFrame.unionByName, parts)


def require_declared_types(tables: InputTables) -> None:
    """Stop the run when a declared column has another type than the exports are written for.

    Only schemas are read.  Missing columns are :func:`input_schema_check`'s to report.
    """
    changed = []
    for name, declared in DECLARED_COLUMNS.items():
        found = {f.name.lower(): f.dataType.simpleString() for f in tables.table(name).schema.fields}
        for column in declared:
            want = COLUMN_TYPES.get(column, "string")
            if found.get(column, want) != want:
                changed.append(f"{name}.{column} is {found[column]}, not {want}")
    if changed:
        raise ValueError(f"input columns changed their type: {', '.join(changed)}")


def require_valid_inputs(report: DataFrame) -> None:
    """Stop the run when any check of :func:`input_schema_check` failed."""
    bad = report.where(F.col("failures") > 0).collect()
    if bad:
        details = ", ".join(f"{r['table_name']}.{r['check_name']}={r['failures']}" for r in bad)
        raise ValueError(f"input tables failed their checks: {details}")


def code_usage(run: MigrationRun) -> DataFrame:
    """(domain, source_id, rows_using) of every legacy code, after the export's defaults.

    Each table is read once: a row gives its (domain, id) pairs, which are counted map-side, so a
    code used by a third of all rows costs no more than any other.  The default for ids without a
    label is applied to the few counted ids.
    """
    t, o = run.tables, run.options

    def uses(table: DataFrame, codes: dict[str, Column], more: Column | None = None) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(d).alias("domain"), c.alias("source_id")) for d, c in codes.items()])
        pair = F.explode(pairs if more is None else F.concat(pairs, more)).alias("use")
        return table.select(pair).groupBy("use.domain", "use.source_id").agg(F.count(F.lit(1)).alias("n"))

    ids = F.array_distinct("race_type_ids")
    races = F.transform(F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(None).cast("long"))), lambda race: F.struct(
        F.lit("Race").alias("domain"), F.coalesce(race, F.lit(o.unknown_race_id).cast("long")).alias("source_id")))
    people = uses(t.candidates, {
        "Gender": F.coalesce("gender_type_id", F.lit(o.unknown_gender_id).cast("long")),
        "OFCCPPreOfferDisabilityStatus": F.col("disability_status_id"),
        "OFCCPVeteranStatus": F.col("veteran_status_id"),
    }, races)
    lists = {"OFCCPPreOfferDisabilityStatus": "DisabilityStatus", "OFCCPVeteranStatus": "VeteranStatus"}
    known = reduce(DataFrame.unionByName, [
        labels(t.lookups, name, o.locale_id, "source_id", {"value_id": "known"}).withColumn("domain", F.lit(domain))
        for domain, name in lists.items()])
    people = people.join(known, ["domain", "source_id"], "left").withColumn("source_id", F.when(
        F.col("domain").isin(list(lists)), F.coalesce("known", F.lit(o.unknown_ofccp_id))).otherwise(F.col("source_id")))
    counted = [
        people.drop("known"),
        uses(t.profiles, {"SourceReferringType": F.col("source_referring_type_id")}),
        uses(t.requisitions, {domain: F.col(column) for domain, column, _ in REQUISITION_CODES}),
    ]
    return (reduce(DataFrame.unionByName, counted).where(F.col("source_id").isNotNull())
            .groupBy("domain", "source_id").agg(F.sum("n").alias("rows_using")))


def unmapped_code_report(run: MigrationRun) -> DataFrame:
    """(domain, source_id, rows_using) for codes used by the data that no mapping line translates."""
    mapped = run.code_mapping.select("domain", "source_id")
    return code_usage(run).join(mapped, ["domain", "source_id"], "left_anti")


def stage_mapping_gaps(run: MigrationRun) -> DataFrame:
    """(workflow_label, folder_label, missing, applications) for label pairs the workflow
    sheet cannot translate; null labels form their own group.

    Applications are counted per requisition and folder first; only the counts are translated.
    """
    counts = run.tables.applications.groupBy("req_id", "folder_id").agg(F.count(F.lit(1)).alias("n"))
    w = with_stage(run, counts.join(requisition_workflows(run), on="req_id", how="inner"))
    w = w.where(F.col("pipeline").isNull() | F.col("stage").isNull())
    w = w.withColumn("missing", F.when(F.col("pipeline").isNull(), F.lit("pipeline")).otherwise(F.lit("stage")))
    return w.groupBy("workflow_label", "folder_label", "missing").agg(F.sum("n").alias("applications"))


# Between files: the file, the file it refers to, and the columns that must match.
FILE_REFERENCES = (
    *[(name, "candidate.csv", column, "CANDPROFILEID") for name, column in (
        ("cand_employment.csv", "candprofileid"), ("cand_education.csv", "candprofileid"),
        ("emails.csv", "candprofileid"), ("attachments.csv", "CANDPROFILEID"))],
    *[(name, "requisition.csv", column, "CLIENTREQID") for name, column in (
        ("candidate.csv", "CLIENTREQID"), ("requisition_user_role.csv", "clientReqID"), ("attachments.csv", "CLIENTREQID"))],
)


def migration_reference_check(files: dict[str, DataFrame]) -> DataFrame:
    """(output, refers_to, key, problem, row_count): references between the migration's ``files`` that the
    target system cannot follow.

    ``files`` has the rows of each file named in :data:`FILE_REFERENCES`.  Keys compare as written.  A key is
    'empty', 'missing' in the file referred to, or 'ambiguous' when several requisitions have it; a
    profile may stand in several candidate rows.  Rows are counted per key before files are compared.
    """
    def keys(name: str, column: str, count: str) -> DataFrame:
        key = F.coalesce(F.col(column).cast("string"), F.lit("")).alias("key")
        return files[name].groupBy(key).agg(F.count(F.lit(1)).alias(count))

    parts = []
    for output, target, column, target_column in FILE_REFERENCES:
        several = (F.col("found") > 1) if target == "requisition.csv" else F.lit(False)
        problem = F.when(F.col("key") == "", "empty").when(F.col("found").isNull(), "missing").when(several, "ambiguous")
        parts.append(keys(output, column, "row_count").join(keys(target, target_column, "found"), "key", "left")
                     .select(F.lit(output).alias("output"), F.lit(target).alias("refers_to"), "key", problem.alias("problem"), "row_count")
                     .where(F.col("problem").isNotNull()))
    return reduce(DataFrame.unionByName, parts)

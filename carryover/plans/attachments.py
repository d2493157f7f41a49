"""Attachment de-duplication, linking and the file manifest for moving attachments.

Copies of one file held by one candidate share a content hash; each maps to the copy with
the highest id.  Files uploaded within a few minutes of a cohort profile, and files that
serve as a résumé, are linked to the candidate's cohort requisitions.  The manifest lists
every file to move, with its target path and type, under each cohort application.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import file_extension
from carryover.operators.joins import exclude_keys, find_unmatched, join_within, restrict_to, update_from
from carryover.plans.run import MigrationRun
from carryover.session import materialize, stored
from carryover.sources.versions import publish_table, read_published

MANIFEST_COLUMNS = ("CANDIDATEID", "CANDPROFILEID", "CLIENTREQID", "filename", "UIFilename", "AttachmentType")


def canonical_attachments(run: MigrationRun, carry: tuple[str, ...] = ()) -> DataFrame:
    """(cand_attachment_id, cand_id, content_hash, canonical_id, is_copy), and the attachments'
    columns named in ``carry``.

    The highest id per (candidate, hash) is found by an aggregation that combines map-side,
    then merged into the stored mapping (which starts as every attachment mapping to itself):
    matched attachments take the new id, the others (null hash) keep theirs.
    """
    a = run.tables.attachments.select("cand_attachment_id", "cand_id", "content_hash", *carry)
    newest = (
        a.where(F.col("content_hash").isNotNull())
        .groupBy("cand_id", "content_hash")
        .agg(F.max("cand_attachment_id").alias("newest_id"))
    )
    stored_ids = a.withColumn("canonical_id", F.col("cand_attachment_id"))
    merged = update_from(stored_ids, newest, ["cand_id", "content_hash"], {"canonical_id": "newest_id"})
    return merged.withColumn("is_copy", F.col("canonical_id") != F.col("cand_attachment_id"))


FILE_COLUMNS = ("attachment_type_id", "file_name", "created_on")


def attachment_files(run: MigrationRun) -> DataFrame:
    """All attachments with their canonical ids and :data:`FILE_COLUMNS`, worked out once and stored.

    Links, paths and manifest parts read this table, each only the columns it needs, and never join
    the attachments to themselves again.
    """
    return stored(canonical_attachments(run, FILE_COLUMNS), "attachment-files")


def attachment_mapping_refresh(run: MigrationRun, earlier: DataFrame | None = None) -> DataFrame:
    """(cand_attachment_id, cand_id, canonical_id, change): the stored mapping brought up to date.

    ``earlier`` is what the last run stored: (cand_attachment_id, cand_id, mapped_attachment_id), by default the
    input table attachment_mapping.

    Files with a hash take their canonical copy; files without one, and files deleted since, keep
    the stored id, or map to themselves.  ``change`` is 'new', 'moved' or 'kept'.  The result is
    the mapping to store for the next run.
    """
    now = canonical_attachments(run).select(
        "cand_attachment_id", "cand_id", F.when(F.col("content_hash").isNotNull(), F.col("canonical_id")).alias("found"))
    old = (run.tables.table("attachment_mapping") if earlier is None else earlier).select(
        "cand_attachment_id", F.col("cand_id").alias("old_cand_id"), "mapped_attachment_id", F.lit(True).alias("stored"))
    canonical = F.coalesce("found", "mapped_attachment_id", "cand_attachment_id")
    change = (F.when(F.col("stored").isNull(), "new")
              .when(canonical.eqNullSafe(F.col("mapped_attachment_id")), "kept").otherwise("moved"))
    return now.join(old, "cand_attachment_id", "full_outer").select(
        "cand_attachment_id", F.coalesce("cand_id", "old_cand_id").alias("cand_id"), canonical.alias("canonical_id"),
        change.alias("change"))


def refresh_stored_mapping(run: MigrationRun, store: str) -> DataFrame:
    """Bring the mapping kept in the folder ``store`` up to date, keep the result there, and return it.

    The first run starts from the input table attachment_mapping, each later one from what the run before
    has left; a run without new files finds every row 'kept'.
    """
    earlier = read_published(run.spark, store)
    if earlier is not None:
        earlier = earlier.withColumnRenamed("canonical_id", "mapped_attachment_id")
    publish_table(attachment_mapping_refresh(run, earlier), store)
    return read_published(run.spark, store)


def _uploaded_near(run: MigrationRun, profiles: DataFrame, files: DataFrame, file_id: str) -> DataFrame:
    """(cand_profile_id, p_cand_id, p_created_on, a_created_on, ``file_id``) for every profile and file
    of the same candidate uploaded within the tolerance, both ends inclusive."""
    p = profiles.select("cand_profile_id", F.col("cand_id").alias("p_cand_id"), F.col("created_on").alias("p_created_on"))
    a = files.select(file_id, F.col("cand_id").alias("a_cand_id"), F.col("created_on").alias("a_created_on"))
    return join_within(p, a, "p_cand_id", "a_cand_id", "p_created_on", "a_created_on", run.options.link_tolerance_seconds)


def attachment_time_links(run: MigrationRun) -> DataFrame:
    """(cand_id, cand_profile_id, cand_attachment_id, offset_seconds) for every profile and
    attachment of the same candidate uploaded within the tolerance, both ends inclusive."""
    pairs = _uploaded_near(run, run.tables.profiles, run.tables.attachments, "cand_attachment_id")
    offset = F.timestamp_diff("MICROSECOND", F.col("p_created_on"), F.col("a_created_on")) / F.lit(1_000_000.0)
    return pairs.select(
        F.col("p_cand_id").alias("cand_id"), "cand_profile_id", "cand_attachment_id",
        offset.cast("double").alias("offset_seconds"),
    )


def _path(root: str, cand: Column, file_id: Column, ext: Column) -> Column:
    return F.concat(F.lit(root + "\\"), cand.cast("string"), F.lit("\\"), cand.cast("string"), F.lit("_"),
                    file_id.cast("string"), ext)


def _with_paths(run: MigrationRun, files: DataFrame) -> DataFrame:
    """Add extension, own_path and canonical_path to attachments that carry their canonical id."""
    root = run.options.attachment_root
    named = files.withColumn("extension", file_extension("file_name"))
    return named.withColumns({
        "own_path": _path(root, F.col("cand_id"), F.col("cand_attachment_id"), F.col("extension")),
        "canonical_path": _path(root, F.col("cand_id"), F.col("canonical_id"), F.col("extension")),
    })


def attachment_file_paths(run: MigrationRun) -> DataFrame:
    """(cand_attachment_id, cand_id, extension, own_path, canonical_path)."""
    paths = _with_paths(run, canonical_attachments(run, ("file_name",)))
    return paths.select("cand_attachment_id", "cand_id", "extension", "own_path", "canonical_path")


def _cohort_profiles(run: MigrationRun) -> DataFrame:
    profiles = run.export_profiles
    if profiles is None:
        profiles = run.tables.profiles.select("cand_profile_id", "cand_id")
    return profiles.select("cand_profile_id", "cand_id")


def _applications_with_requisition(run: MigrationRun, columns: tuple[str, ...]) -> DataFrame:
    """Distinct ``columns`` of (cand_profile_id, req_id, CLIENTREQID) over the applications whose
    requisition exists (one shuffle by profile, which serves the removal of duplicates and later joins)."""
    reqs = run.tables.requisitions.select("req_id", F.rtrim("client_req_id").alias("CLIENTREQID"))
    apps = run.tables.applications.select("cand_profile_id", "req_id").join(reqs, "req_id", "inner")
    return apps.select(*columns).repartition("cand_profile_id").distinct()


def attachment_links(run: MigrationRun, files: DataFrame | None = None) -> DataFrame:
    """(cand_id, cand_attachment_id, req_id) with the canonical attachment id.

    Half 1: files uploaded within the tolerance of a cohort profile, under that profile's
    requisitions.  Half 2: files that are some profile's résumé, under every cohort requisition
    of their candidate.  Each half is distinct; the halves are concatenated.  ``files`` is the table of
    :func:`attachment_files`, made here unless given.
    """
    t = run.tables
    files = attachment_files(run) if files is None else files
    apps = _applications_with_requisition(run, ("cand_profile_id", "req_id"))
    cohort = _cohort_profiles(run)

    cohort_profiles = t.profiles.select("cand_profile_id", "cand_id", "created_on").join(
        cohort.select("cand_profile_id"), "cand_profile_id", "left_semi"
    )
    near = _uploaded_near(run, cohort_profiles, files, "canonical_id").withColumnRenamed("p_cand_id", "cand_id")
    half1 = (
        near.join(apps, "cand_profile_id", "inner")
        .select("cand_id", F.col("canonical_id").alias("cand_attachment_id"), "req_id")
        .distinct()
    )

    resume_ids = t.profiles.where(F.col("resume_attachment_id").isNotNull()).select(
        F.col("resume_attachment_id").alias("cand_attachment_id")
    )
    resumes = (
        files.select("cand_attachment_id", "cand_id", "canonical_id")
        .join(resume_ids, "cand_attachment_id", "left_semi")
        .select("cand_id", "canonical_id")
        .distinct()
    )
    cand_reqs = cohort.join(apps, "cand_profile_id", "inner").select("cand_id", "req_id").distinct()
    half2 = (
        resumes.join(cand_reqs, "cand_id", "inner")
        .select("cand_id", F.col("canonical_id").alias("cand_attachment_id"), "req_id")
        .distinct()
    )
    return half1.unionByName(half2)


class Manifest:
    """The inputs the four manifest parts share.

    The profile cohort and the link table are each materialised once (reliable checkpoints
    in the shared checkpoint folder) and read by every part; the attachments meet their canonical
    ids once.
    """

    def __init__(self, run: MigrationRun, links: DataFrame | None = None):
        if not run.reuse_cohorts:
            run = MigrationRun(run.tables, run.options, reuse_cohorts=True)
        self.run = run
        t = run.tables
        self.attachments = attachment_files(run)
        self.links = links if links is not None else materialize(attachment_links(run, self.attachments))
        self.link_ids = self.links.select("cand_attachment_id").distinct()
        known_types = t.lookups.where(F.col("list_name") == F.lit("AttachmentType")).select(
            F.col("value_id").alias("attachment_type_id")
        ).distinct()
        self.files = _with_paths(run, self.attachments.join(known_types, "attachment_type_id", "left_semi"))
        self.apps = _applications_with_requisition(run, ("cand_profile_id", "CLIENTREQID"))
        self.cohort_apps = (_cohort_profiles(run).repartition("cand_profile_id").distinct()
                            .join(self.apps, "cand_profile_id", "inner"))

    @staticmethod
    def _type(resume_id: Column) -> Column:
        return F.when(resume_id > 0, F.lit("Resume")).otherwise(F.lit("MISC"))

    def resume_files(self) -> DataFrame:
        """Part 1: résumé files that are canonical linked attachments, under every application
        of their profile (no cohort restriction)."""
        t = self.run.tables
        p = t.profiles.where(F.col("resume_id").isNotNull()).select(
            "cand_profile_id", "cand_id", "resume_id", F.col("resume_attachment_id").alias("cand_attachment_id")
        )
        f = p.join(self.files.select("cand_attachment_id", "file_name"), "cand_attachment_id", "inner")
        f = f.join(self.links.select("cand_id", "cand_attachment_id").distinct(),
                   on=["cand_id", "cand_attachment_id"], how="left_semi")
        own = _path(self.run.options.attachment_root, F.col("cand_id"), F.col("cand_attachment_id"),
                    file_extension("file_name"))
        return (
            f.join(self.apps, "cand_profile_id", "inner")
            .select(
                F.col("cand_id").alias("CANDIDATEID"), F.col("cand_profile_id").alias("CANDPROFILEID"),
                "CLIENTREQID", own.alias("filename"), F.col("file_name").alias("UIFilename"),
                self._type(F.col("resume_id")).alias("AttachmentType"),
            )
            .distinct()
        )

    def text_resumes(self) -> DataFrame:
        """Part 2: cohort profiles whose résumé has no usable attachment, as text résumé files."""
        t, o = self.run.tables, self.run.options
        p = t.profiles.where(F.col("resume_id").isNotNull()).select(
            "cand_profile_id", "resume_id", "resume_attachment_id"
        )
        p = _cohort_profiles(self.run).join(p, "cand_profile_id", "inner")
        a = self.attachments.select(
            F.col("cand_attachment_id").alias("resume_attachment_id"),
            F.col("attachment_type_id").alias("__type"),
            F.col("file_name").alias("__name"),
            F.lit(True).alias("__exists"),
        )
        x = p.join(a, "resume_attachment_id", "left").where(
            F.col("resume_attachment_id").isNull() | F.col("__exists").isNull() | F.col("__type").isNull()
        )
        c = F.col("cand_id").cast("string")
        base = F.concat(c, F.lit("_"), F.col("resume_id").cast("string"), F.lit(".htm"))
        path = F.concat(F.lit(o.resume_root + "\\"), F.expr("right(CAST(cand_id AS STRING), 2)"), F.lit("\\"), base)
        return (
            x.join(self.apps, "cand_profile_id", "inner")
            .select(
                F.col("cand_id").alias("CANDIDATEID"), F.col("cand_profile_id").alias("CANDPROFILEID"),
                "CLIENTREQID", path.alias("filename"), F.coalesce(F.col("__name"), base).alias("UIFilename"),
                self._type(F.col("resume_id")).alias("AttachmentType"),
            )
            .distinct()
        )

    def _per_application(self, files: DataFrame, path: str) -> DataFrame:
        """Each distinct file of a candidate under each of the candidate's cohort applications.

        Both sides are distinct in columns that the rows show, so the rows are, too.
        """
        listed = files.select("cand_id", F.col(path).alias("filename"), "file_name").repartition("cand_id").distinct()
        return listed.join(self.cohort_apps, "cand_id", "inner").select(
            F.col("cand_id").alias("CANDIDATEID"), F.col("cand_profile_id").alias("CANDPROFILEID"),
            "CLIENTREQID", "filename", F.col("file_name").alias("UIFilename"), F.lit("MISC").alias("AttachmentType"),
        )

    def linked_files(self) -> DataFrame:
        """Part 3: linked attachments that are no profile's résumé, under each cohort application."""
        t = self.run.tables
        f = self.files.join(self.link_ids, "cand_attachment_id", "left_semi")
        f = exclude_keys(f, "cand_attachment_id", t.profiles, "resume_attachment_id")
        return self._per_application(f, "own_path")

    def unlinked_files(self) -> DataFrame:
        """Part 4: attachments whose canonical copy was never linked, by canonical path."""
        f = exclude_keys(self.files, "canonical_id", self.link_ids, "cand_attachment_id")
        return self._per_application(f, "canonical_path")

    def all_parts(self) -> DataFrame:
        return (
            self.resume_files()
            .unionByName(self.text_resumes())
            .unionByName(self.linked_files())
            .unionByName(self.unlinked_files())
        )


def attachment_manifest(run: MigrationRun, mask: bool | None = None) -> DataFrame:
    """The four manifest parts concatenated; masking replaces the display name by the
    candidate id after each part's duplicate removal."""
    mask = run.options.mask if mask is None else mask
    rows = Manifest(run).all_parts()
    if mask:
        rows = rows.withColumn("UIFilename", F.col("CANDIDATEID").cast("string"))
    return rows


def unmigrated_attachments(run: MigrationRun) -> DataFrame:
    """(cand_attachment_id, cand_id, canonical_id, file_name, reason): files the migration would lose.

    Every attachment of a candidate with an exported profile should be in the manifest, itself or as
    its canonical copy.  The target paths are read back to (candidate, attachment id), so the check
    holds for what the file mover is given, not for how the manifest was made.  ``reason`` is the
    first that applies: 'unknown type', 'no file name', 'copy not listed' or 'other'.
    """
    manifest = Manifest(run)
    root = re.escape(run.options.attachment_root)
    target = rf"(?s)^{root}\\([0-9]+)\\\1_([0-9]+)(\..*)?$"
    listed = (
        manifest.all_parts().select("filename").where(F.col("filename").rlike(target))
        .select(F.regexp_extract("filename", target, 1).cast("long").alias("listed_cand_id"),
                F.regexp_extract("filename", target, 2).cast("long").alias("listed_id"))
        .distinct()
    )
    listed = stored(listed, "listed-files")
    files = restrict_to(manifest.attachments, _cohort_profiles(manifest.run), "cand_id")
    for file_id in ("cand_attachment_id", "canonical_id"):
        moved = listed.toDF("moved_cand_id", f"moved_{file_id}")
        files = find_unmatched(files, moved, [("cand_id", "moved_cand_id"), (file_id, f"moved_{file_id}")], "moved_cand_id")
    types = run.tables.lookups.where(F.col("list_name") == "AttachmentType").select(
        F.col("value_id").alias("attachment_type_id"), F.lit(True).alias("__known")).distinct()
    reason = (
        F.when(F.col("__known").isNull(), "unknown type")
        .when(F.col("file_name").isNull(), "no file name")
        .when(F.col("is_copy"), "copy not listed")
        .otherwise("other")
    )
    return files.join(types, "attachment_type_id", "left").select(
        "cand_attachment_id", "cand_id", "canonical_id", "file_name", reason.alias("reason"))


def manifest_path_conflicts(run: MigrationRun) -> DataFrame:
    """(filename, display_names, rows): target paths the manifest lists with more than one
    distinct display name.

    Copies of one file share their canonical path but may carry different names; a file mover
    writing them to that path would keep only one.  The check groups the manifest by path
    (map-side combining) and never collects it.
    """
    rows = attachment_manifest(run, mask=False).where(F.col("filename").isNotNull())
    return (
        rows.groupBy("filename")
        .agg(F.count_distinct("UIFilename").alias("display_names"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("display_names") > 1)
    )

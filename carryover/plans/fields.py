"""Metadata-driven field selection and the wide custom-field exports.

The workbook picks fields by (table, column).  A field is exported when it has a definition
with a label and a data type and its column exists in the entity's tables.  The selected
field list depends only on the metadata, never on the data, so it is read once to build the
projection of the wide exports; the rows themselves stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carryover.functions.render import render_value
from carryover.functions.text import norm_key, strip_html
from carryover.operators.joins import restrict_to
from carryover.operators.mapping import is_yes, labels
from carryover.plans.run import MigrationRun

# Per entity: its tables, and the two selection passes as (sheet, data areas or None for any).
ENTITIES = {
    "candidate": {
        "tables": ("candidates", "profiles"),
        "passes": (("Cand - Custom to Custom", None), ("Cand - Core to Custom", ("CAND_CORE", "CP_CORE"))),
    },
    "requisition": {
        "tables": ("requisitions",),
        "passes": (("Req - Custom to Custom", None), ("Req - Core to Custom", ("REQ_CORE",))),
    },
}
NATIONAL_ID_FIELD = "ssn"
FIELD_COLUMNS = ("position", "pass", "field_def_id", "code", "label", "table_name", "field_name", "data_type")


def column_catalog(run: MigrationRun, tables: tuple[str, ...]) -> DataFrame:
    """(table_key, column_key) of the entity tables, from their schemas (lower-cased)."""
    rows = [(t, f.name.lower()) for t in tables for f in run.tables.table(t).schema.fields]
    return run.spark.createDataFrame(rows, "table_key string, column_key string")


def _candidates_for(run: MigrationRun, entity: str) -> DataFrame:
    """Every included sheet line of the entity's passes with each field definition it names.

    Columns: pass, sheet, ordinal, key1, key2, value1, the definition's columns (null when no
    definition matches) and ``rank``: 0 when the line selects the field, otherwise the first
    reason it does not (2 no column, 3 no label, 4 no data type, 5 wrong data area).
    """
    spec = ENTITIES[entity]
    t = run.tables
    catalog = column_catalog(run, spec["tables"])
    fd = t.field_defs.select(
        "field_def_id", "code", "label", "table_name", "field_name", "data_type", "data_area",
        norm_key("table_name").alias("__t"), norm_key("field_name").alias("__f"),
    )
    has_column = catalog.select(F.col("table_key").alias("__t"), F.col("column_key").alias("__f"),
                                F.lit(True).alias("__has_column"))
    fd = fd.join(has_column, ["__t", "__f"], "left")
    parts = []
    for number, (sheet, areas) in enumerate(spec["passes"], start=1):
        rows = t.sheet_rows.where((F.col("sheet") == F.lit(sheet)) & is_yes("include")).select(
            F.lit(number).alias("pass"), "sheet", "ordinal", "key1", "key2", "value1",
            norm_key("value1").alias("__t"), norm_key("key2").alias("__f"),
        )
        x = rows.join(fd, ["__t", "__f"], "left")
        area_ok = F.lit(True) if areas is None else F.coalesce(F.col("data_area").isin(list(areas)), F.lit(False))
        rank = (
            F.when(F.col("field_def_id").isNull(), F.lit(1))
            .when(F.col("__has_column").isNull(), F.lit(2))
            .when(F.col("label").isNull(), F.lit(3))
            .when(F.col("data_type").isNull(), F.lit(4))
            .when(~area_ok, F.lit(5))
            .otherwise(F.lit(0))
        )
        parts.append(x.withColumn("rank", rank))
    out = parts[0].unionByName(parts[1])
    return out.drop("__t", "__f", "__has_column")


def selected_fields(run: MigrationRun, entity: str) -> DataFrame:
    """The entity's selected fields in column order: pass, then code, then field id.

    The list is as long as the tenant's field dictionary, so numbering it with one ordered
    window is cheap; it never depends on the data volume.
    """
    chosen = (
        _candidates_for(run, entity)
        .where(F.col("rank") == 0)
        .select("pass", "field_def_id", "code", F.trim("label").alias("label"), "table_name", "field_name",
                "data_type")
        .distinct()
    )
    order = Window.orderBy("pass", "code", "field_def_id")
    return chosen.withColumn("position", F.row_number().over(order)).select(*FIELD_COLUMNS)


REASONS = {1: "no definition", 2: "no column", 3: "no label", 4: "no data type", 5: "wrong data area"}


def field_sheet_mismatches(run: MigrationRun) -> DataFrame:
    """Included field-selection lines that select nothing, with the first reason."""
    parts = []
    for entity in ENTITIES:
        c = _candidates_for(run, entity)
        per_line = c.groupBy("sheet", "ordinal", "key1", "key2", "value1").agg(F.min("rank").alias("rank"))
        parts.append(per_line)
    lines = parts[0].unionByName(parts[1]).where(F.col("rank") > 0)
    reason = None
    for k, text in REASONS.items():
        cond = F.col("rank") == k
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return lines.select("sheet", "ordinal", "key1", "key2", "value1", reason.alias("reason"))


def _field_list(run: MigrationRun, entity: str) -> list:
    """The selected fields as driver-side metadata (bounded by the field dictionary)."""
    return selected_fields(run, entity).orderBy("position").collect()


def file_header(run: MigrationRun, entity: str) -> list[str]:
    """Header of a wide custom-field file: key columns, then the fields' labels as written in
    the metadata (repeats kept), in column order."""
    keys = ["CandID", "ClientReqID"] if entity == "candidate" else ["ClientReqID"]
    return keys + [f["label"] for f in _field_list(run, entity)]


def _unique_names(wanted: list[str], taken: list[str]) -> list[str]:
    """The labels as column names that differ when case is ignored, from each other and ``taken``."""
    seen = {name.lower() for name in taken}
    out = []
    for label in wanted:
        name, n = label, 1
        while name.lower() in seen:
            n += 1
            name = f"{label}_{n}"
        seen.add(name.lower())
        out.append(name)
    return out


def _field_names(fields: list) -> list[str]:
    """The wide files' column names: the fields' labels, told apart from each other and the key columns."""
    return _unique_names([f["label"] for f in fields], ["CandID", "ClientReqID"])


def _field_columns(fields: list, table_alias: dict[str, str], mask: bool, strip: bool) -> list:
    """One text column per selected field, named by its label (repeats get a suffix)."""
    schema = {(t, f.name.lower()): (f.name, f.dataType) for t, d in table_alias.items() for f in d.schema.fields}
    cols = []
    for f, name in zip(fields, _field_names(fields)):
        table = f["table_name"].strip().lower()
        col_name, dtype = schema[(table, f["field_name"].strip().lower())]
        value = render_value(F.col(f"{table}.{col_name}"), dtype, null_as=None)
        if mask and f["field_name"].strip().lower() == NATIONAL_ID_FIELD:
            value = F.lit(None).cast("string")
        if strip:
            value = strip_html(value)
        cols.append(value.alias(name))
    return cols


def candidate_fields_export(run: MigrationRun, mask: bool | None = None) -> DataFrame:
    """Wide custom-field file of candidates: one row per cohort application and veteran status that
    the candidate declared after an offer; one row per application where there is none.

    Columns: CandID, ClientReqID, then one text column per selected candidate or profile
    field, named by its label.  The national id is blanked when masking.  No duplicate
    removal.
    """
    mask = run.options.mask if mask is None else mask
    t = run.tables
    fields = _field_list(run, "candidate")
    apps = run.export_applications.select("cand_profile_id", "req_id")
    reqs = t.requisitions.select("req_id", F.rtrim("client_req_id").alias("ClientReqID"))
    # Fields become text once per candidate or profile, not again for each of their applications.
    cols = _field_columns(fields, {"candidates": t.candidates, "profiles": t.profiles}, mask, strip=False)
    texts = {table: [c.alias(f"__field{i}") for i, (f, c) in enumerate(zip(fields, cols)) if f["table_name"].strip().lower() == table]
             for table in ENTITIES["candidate"]["tables"]}
    profiles = t.profiles.alias("profiles").select("cand_profile_id", "cand_id", *texts["profiles"])
    candidates = t.candidates.alias("candidates").select("cand_id", *texts["candidates"])
    declared = t.table("post_offer_veterans").select("cand_id")
    people = profiles.join(candidates.join(declared, "cand_id", "left"), "cand_id", "inner")
    x = apps.join(reqs, "req_id", "inner").join(people, "cand_profile_id", "inner")
    names = _field_names(fields)
    return x.select(F.col("cand_id").alias("CandID"), "ClientReqID",
                    *[F.col(f"__field{i}").alias(name) for i, name in enumerate(names)])


# Coded requisition fields whose labels are exported, with the pick list that has them.
LABELLED_FIELDS = {
    "education_type_id": "EducationType",
    "experience_type_id": "ExperienceType",
    "location_id": "Location",
}


def _readable_requisitions(run: MigrationRun) -> DataFrame:
    """The cohort's requisitions with labels in place of the ids of :data:`LABELLED_FIELDS`."""
    r = restrict_to(run.tables.requisitions, run.export_requisitions, "req_id")
    for column, list_name in LABELLED_FIELDS.items():
        names = labels(run.tables.lookups, list_name, run.options.locale_id, column)
        r = r.join(names, column, "left").withColumn(column, F.col("label")).drop("label")
    return r


def requisition_field_values(run: MigrationRun) -> DataFrame:
    """(req_id, position, code, label, value): the selected fields of every cohort requisition.

    Values are text, without markup, and null where the requisition has none.
    """
    fields = _field_list(run, "requisition")
    r = _readable_requisitions(run).alias("requisitions")
    values = _field_columns(fields, {"requisitions": r}, mask=False, strip=True)
    rows = [F.struct(F.lit(f["position"]).cast("int").alias("position"), F.lit(f["code"]).alias("code"),
                     strip_html(F.lit(f["label"])).alias("label"), value.alias("value")) for f, value in zip(fields, values)]
    kind = "array<struct<position:int,code:string,label:string,value:string>>"
    return r.select("req_id", F.explode(F.array(*rows).cast(kind)).alias("f")).select("req_id", "f.*")


def requisition_fields_export(run: MigrationRun) -> DataFrame:
    """Wide custom-field file of requisitions: one row per cohort requisition.

    Columns: ClientReqID, then one text column per selected requisition field, named by its
    label; markup is stripped from every text column, the key included.  Education, experience and
    location show their labels.
    """
    fields = _field_list(run, "requisition")
    r = _readable_requisitions(run).alias("requisitions")
    cols = _field_columns(fields, {"requisitions": r}, mask=False, strip=True)
    return r.select(strip_html(F.rtrim(F.col("requisitions.client_req_id"))).alias("ClientReqID"), *cols)

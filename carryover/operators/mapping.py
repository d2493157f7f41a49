"""Code translation through the tenant's mapping workbook and locale labels from lookups.

The workbook is read as ``sheet_rows`` (sheet, ordinal, key1, key2, value1, value2, include).
Matching ignores case and trailing blanks, as the workbook is typed by hand.  When several
lines give the same key, the lowest ordinal wins, so every mapping is unique per key and a
translation never adds rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.functions.text import norm_key

CANDIDATE_MAPPING_SHEET = "Candidate Data Mapping"
REQUISITION_MAPPING_SHEET = "Requisition Data Mapping"
WORKFLOW_MAPPING_SHEET = "Workflow Mapping"

# Code domains of the two mapping sheets, as spelled in the workbook.
CODE_DOMAINS: dict[str, str] = {
    "Gender": CANDIDATE_MAPPING_SHEET,
    "Race": CANDIDATE_MAPPING_SHEET,
    "SourceReferringType": CANDIDATE_MAPPING_SHEET,
    "OFCCPPreOfferDisabilityStatus": CANDIDATE_MAPPING_SHEET,
    "OFCCPVeteranStatus": CANDIDATE_MAPPING_SHEET,
    "ReqStatus": REQUISITION_MAPPING_SHEET,
    "EmploymentType": REQUISITION_MAPPING_SHEET,
    "JobCategory": REQUISITION_MAPPING_SHEET,
    "Education": REQUISITION_MAPPING_SHEET,
    "Experience": REQUISITION_MAPPING_SHEET,
}


def is_yes(c: Column | str) -> Column:
    """The workbook's include flag: 'Yes' in any case, trailing blanks ignored."""
    return norm_key(c) == F.lit("yes")


def code_mapping_table(sheet_rows: DataFrame, domains: dict[str, str] = CODE_DOMAINS) -> DataFrame:
    """(domain, source_id, target, ordinal): one clean translation per (domain, legacy id).

    key1 names the domain, key2 holds the legacy id as text and value1 the target (null read
    as '').  Lines of unknown domains, or whose id is not an integer, are dropped.
    """
    domain = None
    for name, sheet in domains.items():
        cond = (F.col("sheet") == F.lit(sheet)) & (norm_key("key1") == F.lit(name.lower()))
        domain = F.when(cond, F.lit(name)) if domain is None else domain.when(cond, F.lit(name))
    rows = (
        sheet_rows.where(F.col("sheet").isin(sorted(set(domains.values()))) & F.col("key1").isNotNull())
        .select(
            domain.alias("domain"),
            F.expr("try_cast(trim(key2) AS BIGINT)").alias("source_id"),
            F.coalesce(F.col("value1"), F.lit("")).alias("target"),
            F.col("ordinal"),
        )
        .where(F.col("domain").isNotNull() & F.col("source_id").isNotNull())
    )
    first = rows.groupBy("domain", "source_id").agg(F.min(F.struct("ordinal", "target")).alias("w"))
    return first.select("domain", "source_id", F.col("w.target").alias("target"), F.col("w.ordinal").alias("ordinal"))


def domain_mapping(mapping: DataFrame, domain: str, key: str, out: str) -> DataFrame:
    """One domain of ``code_mapping_table`` as a (key, out) lookup."""
    return mapping.where(F.col("domain") == F.lit(domain)).select(
        F.col("source_id").alias(key), F.col("target").alias(out)
    )


def translate(df: DataFrame, mapping: DataFrame, domain: str, id_col: Column, out: str) -> DataFrame:
    """Add ``out`` = target of ``id_col`` in ``domain``, null when unmapped (a left join on a
    mapping that is unique per id, so the row count is unchanged)."""
    return translate_many(df, mapping, [(domain, id_col, out)])


def translate_many(df: DataFrame, mapping: DataFrame, rules: list[tuple[str, Column, str]]) -> DataFrame:
    """Apply several (domain, id expression, output column) translations at once.

    The lookup keys are computed in one projection, then each domain's mapping is left-joined
    on its key; the mappings are unique per id, so the row count never changes.
    """
    keys = {f"__k_{out}": id_col for _, id_col, out in rules}
    out_df = df.select("*", *[c.alias(k) for k, c in keys.items()])
    for domain, _, out in rules:
        key = f"__k_{out}"
        out_df = out_df.join(domain_mapping(mapping, domain, key, out), on=key, how="left")
    return out_df.drop(*keys)


def first_by_ordinal(rows: DataFrame, keys: list[Column], values: dict[str, Column]) -> DataFrame:
    """For each key, the values of its lowest-ordinal line (rows need an ``ordinal`` column)."""
    key_names = [f"__key{i}" for i in range(len(keys))]
    pre = rows.select(
        *[k.alias(n) for k, n in zip(keys, key_names)],
        F.struct(F.col("ordinal"), *[v.alias(n) for n, v in values.items()]).alias("w"),
    )
    agg = pre.groupBy(*key_names).agg(F.min("w").alias("w"))
    return agg.select(*key_names, *[F.col(f"w.{n}").alias(n) for n in values])


def labels(lookups: DataFrame, list_name: str, locale_id: int, key: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Label rows of one pick list at one locale, one row per value id.

    ``columns`` maps lookups columns to output names (default: display_text -> ``label``).
    lookups holds one row per (list_name, locale_id, value_id), so the result is unique per
    value id and joining it never multiplies rows.
    """
    columns = columns or {"display_text": "label"}
    return lookups.where(
        (F.col("list_name") == F.lit(list_name)) & (F.col("locale_id") == F.lit(locale_id))
    ).select(F.col("value_id").alias(key), *[F.col(c).alias(n) for c, n in columns.items()])


def workflow_mapping(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pipelines, stages) from the workflow mapping sheet.

    pipelines: (wf_key, pipeline) from the lowest-ordinal line of each workflow label.
    stages: (wf_key, folder_key, stage) from the lowest-ordinal line of each label pair.
    Keys are labels with case and trailing blanks ignored; lines with a null workflow label
    are ignored.
    """
    rows = sheet_rows.where((F.col("sheet") == F.lit(WORKFLOW_MAPPING_SHEET)) & F.col("key1").isNotNull())
    pipelines = first_by_ordinal(rows, [norm_key("key1")], {"pipeline": F.col("value1")}).withColumnRenamed(
        "__key0", "wf_key"
    )
    stages = (
        first_by_ordinal(rows.where(F.col("key2").isNotNull()), [norm_key("key1"), norm_key("key2")],
                         {"stage": F.col("value2")})
        .withColumnRenamed("__key0", "wf_key")
        .withColumnRenamed("__key1", "folder_key")
    )
    return pipelines, stages

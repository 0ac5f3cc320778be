"""Typing, entity resolution and provenance of raw extraction rows.

Everything here is a narrow projection of the raw table plus one lookup join to the
entity map, so the typed and observation layers stream through a single stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpi_ledger.functions import filenames, periods, values

TYPED_COLUMNS = [
    "source_file", "canonical_company", "reported_company", "period", "currency", "canonical_metric",
    "reported_label", "value_raw", "verification", "notes", "loaded_at", "unit", "value_num",
    "period_quarter", "period_year", "period_sort",
]
OBSERVATION_COLUMNS = TYPED_COLUMNS + ["source_type", "doc_period", "provenance"]


def value_sign_magnitude(raw: DataFrame) -> DataFrame:
    """Sign and unsigned magnitude of each distinct raw value string."""
    v = F.col("value_raw")
    return (raw.select("value_raw").distinct()
            .select("value_raw", values.is_negative(v).alias("is_negative"),
                    values.magnitude(v).alias("magnitude")))


def value_unit(raw: DataFrame) -> DataFrame:
    """Unit of each distinct raw value string."""
    v = F.col("value_raw")
    return raw.select("value_raw").distinct().select("value_raw", values.value_unit(v).alias("unit"))


def value_number(raw: DataFrame) -> DataFrame:
    """Signed number of each distinct raw value string, money in millions."""
    v = F.col("value_raw")
    return raw.select("value_raw").distinct().select("value_raw", values.value_number(v).alias("value_num"))


def period_parts(raw: DataFrame) -> DataFrame:
    """Quarter, year and sort key of each distinct period string."""
    p = F.col("period")
    return (raw.select("period").distinct()
            .select("period", periods.period_quarter(p).alias("period_quarter"),
                    periods.period_year(p).alias("period_year"))
            .withColumn("period_sort", periods.period_sort(F.col("period_year"), F.col("period_quarter"))))


def with_canonical_company(rows: DataFrame, entity_map: DataFrame, name_col: str = "company_name") -> DataFrame:
    """Add ``canonical_company``: one exact, case-sensitive hop through the entity map.

    The map is unique on ``reported_name``, so the left join never fans out. The planner
    broadcasts it while its size estimate stays under the broadcast threshold and falls
    back to a sort-merge join beyond that.
    """
    em = entity_map.select(F.col("reported_name").alias("_em_name"),
                           F.col("canonical_company").alias("_em_company"))
    joined = rows.join(em, rows[name_col] == em["_em_name"], "left")
    return (joined.withColumn("canonical_company", F.coalesce(F.col("_em_company"), F.col(name_col)))
            .drop("_em_name", "_em_company"))


def resolve_entities(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Canonical company for each distinct reported company name."""
    names = raw.select("company_name").distinct()
    return with_canonical_company(names, entity_map).select("company_name", "canonical_company")


def typed_extractions(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Raw rows with typed value, unit, period parts and canonical company; repeats kept."""
    v, p = F.col("value_raw"), F.col("period")
    year, quarter = periods.period_year(p), periods.period_quarter(p)
    typed = with_canonical_company(raw, entity_map)
    return typed.select(
        "source_file", "canonical_company", F.col("company_name").alias("reported_company"), "period",
        "currency", "canonical_metric", "reported_label", "value_raw", "verification", "notes", "loaded_at",
        values.value_unit(v).alias("unit"), values.value_number(v).alias("value_num"),
        quarter.alias("period_quarter"), year.alias("period_year"),
        periods.period_sort(year, quarter).alias("period_sort"),
    )


def tag_source(raw: DataFrame) -> DataFrame:
    """Snapshot or standalone, and the file's own quarter, per distinct source file."""
    f = F.col("source_file")
    return (raw.select("source_file").distinct()
            .select("source_file", filenames.source_type(f).alias("source_type"),
                    filenames.doc_period(f).alias("doc_period")))


def provenance(source_type_col, period_col, doc_period_col):
    return (F.when(source_type_col == "snapshot", "snapshot")
            .when(period_col == doc_period_col, "own_report")
            .otherwise("prior_column"))


def tag_provenance(raw: DataFrame) -> DataFrame:
    """own_report, prior_column or snapshot per distinct (source_file, period)."""
    f, p = F.col("source_file"), F.col("period")
    return (raw.select("source_file", "period").distinct()
            .select("source_file", "period",
                    provenance(filenames.source_type(f), p, filenames.doc_period(f)).alias("provenance")))


def metric_observations(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Every typed sighting with source type, document quarter and provenance; repeats kept."""
    f = F.col("source_file")
    typed = typed_extractions(raw, entity_map)
    tagged = typed.withColumn("source_type", filenames.source_type(f)).withColumn("doc_period", filenames.doc_period(f))
    return tagged.withColumn(
        "provenance", provenance(F.col("source_type"), F.col("period"), F.col("doc_period"))
    ).select(*OBSERVATION_COLUMNS)


# ---------------------------------------------------------------------------------------
# The typing rules as DuckDB SQL over the raw tables, used to test the Spark plans.
# ---------------------------------------------------------------------------------------

_UNIT_SQL = """CASE WHEN contains(value_raw, '%') THEN 'pct'
            WHEN regexp_matches(value_raw, 'bps\\)?$') THEN 'bps'
            WHEN regexp_matches(value_raw, 'x\\)?$') THEN 'ratio_x'
            WHEN regexp_matches(value_raw, '[MBkK]\\)?$') THEN 'currency_m'
            ELSE 'count' END"""
_NEGATIVE_SQL = "(starts_with(value_raw, '(') OR starts_with(value_raw, '-'))"
_MAGNITUDE_TEXT_SQL = "replace(nullif(regexp_extract(value_raw, '[0-9][0-9,]*(\\.[0-9]+)?', 0), ''), ',', '')"
# Money scaled in decimal arithmetic, then converted to double once.
_NUMBER_SQL = f"""CAST(CASE WHEN {_NEGATIVE_SQL} THEN -1 ELSE 1 END
     * CAST({_MAGNITUDE_TEXT_SQL} AS DECIMAL(38, 12))
     * CASE WHEN {_UNIT_SQL} = 'currency_m' THEN
            CASE regexp_extract(value_raw, '([MBkK])\\)?$', 1) WHEN 'B' THEN 1000 WHEN 'M' THEN 1
                 ELSE 0.001 END
       ELSE 1 END AS DOUBLE)"""
_QUARTER_SQL = "TRY_CAST(nullif(regexp_extract(period, 'Q([1-4])', 1), '') AS INTEGER)"
_YEAR_SQL = "TRY_CAST(nullif(regexp_extract(period, '([0-9]{4})', 1), '') AS INTEGER)"
_SOURCE_TYPE_SQL = "CASE WHEN source_file ILIKE 'portfolio_snapshot%' THEN 'snapshot' ELSE 'standalone' END"
_DOC_PERIOD_SQL = "replace(regexp_extract(source_file, 'Q[1-4]_20[0-9][0-9]', 0), '_', ' ')"

VALUE_SIGN_MAGNITUDE_SQL = f"""
SELECT value_raw, {_NEGATIVE_SQL} AS is_negative, CAST({_MAGNITUDE_TEXT_SQL} AS DOUBLE) AS magnitude
FROM (SELECT DISTINCT value_raw FROM raw_extractions)"""

VALUE_UNIT_SQL = f"SELECT value_raw, {_UNIT_SQL} AS unit FROM (SELECT DISTINCT value_raw FROM raw_extractions)"

VALUE_NUMBER_SQL = f"SELECT value_raw, {_NUMBER_SQL} AS value_num FROM (SELECT DISTINCT value_raw FROM raw_extractions)"

PERIOD_PARTS_SQL = f"""
SELECT period, {_QUARTER_SQL} AS period_quarter, {_YEAR_SQL} AS period_year,
       CAST({_YEAR_SQL} AS DOUBLE) + (CAST({_QUARTER_SQL} AS DOUBLE) - 1) / 4 AS period_sort
FROM (SELECT DISTINCT period FROM raw_extractions)"""

RESOLVE_ENTITIES_SQL = """
SELECT r.company_name, coalesce(e.canonical_company, r.company_name) AS canonical_company
FROM (SELECT DISTINCT company_name FROM raw_extractions) r
LEFT JOIN entity_map e ON r.company_name = e.reported_name"""

TAG_SOURCE_SQL = f"""
SELECT source_file, {_SOURCE_TYPE_SQL} AS source_type, {_DOC_PERIOD_SQL} AS doc_period
FROM (SELECT DISTINCT source_file FROM raw_extractions)"""

TAG_PROVENANCE_SQL = f"""
SELECT source_file, period,
       CASE WHEN {_SOURCE_TYPE_SQL} = 'snapshot' THEN 'snapshot'
            WHEN period = {_DOC_PERIOD_SQL} THEN 'own_report' ELSE 'prior_column' END AS provenance
FROM (SELECT DISTINCT source_file, period FROM raw_extractions)"""

TYPED_EXTRACTIONS_SQL = f"""
SELECT r.source_file, coalesce(e.canonical_company, r.company_name) AS canonical_company,
       r.company_name AS reported_company, r.period, r.currency, r.canonical_metric, r.reported_label,
       r.value_raw, r.verification, r.notes, r.loaded_at,
       {_UNIT_SQL} AS unit, {_NUMBER_SQL} AS value_num,
       {_QUARTER_SQL} AS period_quarter, {_YEAR_SQL} AS period_year,
       CAST({_YEAR_SQL} AS DOUBLE) + (CAST({_QUARTER_SQL} AS DOUBLE) - 1) / 4 AS period_sort
FROM raw_extractions r LEFT JOIN entity_map e ON r.company_name = e.reported_name"""

METRIC_OBSERVATIONS_SQL = f"""
SELECT t.*, {_SOURCE_TYPE_SQL} AS source_type, {_DOC_PERIOD_SQL} AS doc_period,
       CASE WHEN {_SOURCE_TYPE_SQL} = 'snapshot' THEN 'snapshot'
            WHEN period = {_DOC_PERIOD_SQL} THEN 'own_report' ELSE 'prior_column' END AS provenance
FROM ({TYPED_EXTRACTIONS_SQL}) t"""

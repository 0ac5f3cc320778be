"""Canonical metric extraction: validating model responses and the rule-driven extractor.

Model responses arrive as JSON text per report file. They are parsed once into Spark's
VARIANT type, which keeps JSON types, so the structure checks can tell a string from a
number and a JSON null from a missing key without any Python.

The rule-driven extractor reads the harvested tables instead of asking a model: labels map
to metrics through the alias table, one candidate per table, quarter and metric is kept, and
currency, caveats, prose-only figures, document notes and company attribution come from
cues in the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.functions import filenames
from kpi_ledger.functions.text import label_key, label_key_sql
from kpi_ledger.operators import commentary, harvest
from kpi_ledger.schemas import EXTRACTION_RESPONSE, EXTRACTION_ROW_COLUMNS
from kpi_ledger.session import written

# Extraction rows before grading: the extraction-row columns without the verification tier.
CANDIDATE_COLUMNS = [c for c in EXTRACTION_ROW_COLUMNS if c != "verification"]

STATUS_VALID = "valid"

# Currency cues, tested in order on the whole text: (code, literal cues).
CURRENCY_CUES = [("GBP", ["£", "Pound"]), ("USD", ["$", "(USD)"])]
UNKNOWN_CURRENCY = "unknown"

PROSE_NOTE = "stated in commentary, not in a table"
EMPLOYEES_METRIC = "headcount"
PERCENT_METRICS = ["gross_margin", "logo_churn", "net_dollar_retention"]    # all others but headcount are money

# Renames: (pattern, group of the old name, group of the new one or None if the company's own is meant).
WORD = r"[\p{Lu}\p{N}](?:[^\s,;]*[^\s,;.])?"
NAME = rf"({WORD}(?: (?:(?:&|of|and) )?{WORD})*)"
RENAMES = [
    (rf"\bFormerly (?:known as )?{NAME}[;,]", 1, None),
    (rf"\brebranded from {NAME} (?:to|as) {NAME}", 1, 2),
    (rf"{NAME} is the (?:legal )?successor (?:of|to) {NAME}", 2, 1),
    (rf"{NAME},? \(?(?:formerly|previously)(?: known as)? {NAME}", 2, 1),
    (rf"{NAME} (?:(?:has )?changed its name to|(?:was|has been) (?:renamed|rebranded)(?: to| as)?|"
     rf"is now(?: known as| called)?|now (?:trades|operates|reports) as) {NAME}", 1, 2),
]
# Lines that declare a changed label or definition.
LABELS_CHANGED_LINE = r"(?i)\bmetric labels changed\b"
DEFINITION_LINE = (r"(?i)\b(?:formerly|previously) (?:labelled|labeled|called|reported (?:as|under)|shown as)\b|\bredefined\b"
                   r"|\bis equivalent to\b.*\bearlier reports\b|\bdefinition\b.*\b(?:changed|revised|updated)\b"
                   r"|\brelabel+ed\b|\bnow (?:includes|excludes)\b")
FOOTNOTE_MARK = r"\A\(\d+\)\s*"


# ---------------------------------------------------------------------------------------
# Model responses
# ---------------------------------------------------------------------------------------

def current_responses(extraction_results: DataFrame) -> DataFrame:
    """Latest response per file; ties go to the greatest response text (null lowest)."""
    latest = F.max(F.struct("extracted_at", "response"))
    return (extraction_results.groupBy("source_file").agg(latest.alias("r"))
            .select("source_file", "r.extracted_at", "r.response"))


def _jtype(v: Column, path: str) -> Column:
    """JSON type name of ``path`` inside a variant: STRING, VOID (null), ARRAY<..>, ...; null if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_jtype(v, path) == "STRING", F.lit(False))


def _is_array(v: Column, path: str) -> Column:
    return F.coalesce(_jtype(v, path).startswith("ARRAY"), F.lit(False))


def _string_or_null(v: Column, path: str) -> Column:
    return F.coalesce(_jtype(v, path).isin("STRING", "VOID"), F.lit(False))


def _metric_ok(m: Column, metrics: list[str]) -> Column:
    name = F.variant_get(m, "$.canonical_metric", "string")
    notes_ok = F.coalesce(_jtype(m, "$.notes").isin("STRING", "VOID"), F.lit(True))
    return (_is_string(m, "$.canonical_metric") & F.coalesce(name.isin(*metrics), F.lit(False))
            & _is_string(m, "$.period") & _is_string(m, "$.reported_label") & _is_string(m, "$.value_raw")
            & notes_ok)


def _company_ok(c: Column, metrics: list[str]) -> Column:
    return (_is_string(c, "$.company_name") & _is_string(c, "$.period") & _is_string(c, "$.currency")
            & _is_array(c, "$.metrics")
            & F.forall(F.variant_get(c, "$.metrics", "array<variant>"), lambda m: _metric_ok(m, metrics)))


def validate_extraction(extraction_results: DataFrame, metrics: list[str]) -> DataFrame:
    """Status of each file's current response: no_response, malformed, invalid or valid.

    Also returns the parsed response (``parsed``) for valid rows, for the flatteners.
    """
    cur = current_responses(extraction_results).withColumn("v", F.try_parse_json("response"))
    v = F.col("v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    companies = F.variant_get(v, "$.companies", "array<variant>")
    rules = (_is_array(v, "$.companies") & _string_or_null(v, "$.entity_notes")
             & _string_or_null(v, "$.definition_notes")
             & F.coalesce(F.forall(companies, lambda c: _company_ok(c, metrics)), F.lit(False)))
    status = (F.when(F.col("response").isNull(), "no_response")
              .when(v.isNull() | ~is_object, "malformed")
              .when(~rules, "invalid")
              .otherwise(STATUS_VALID))
    checked = cur.withColumn("status", status)
    valid = F.col("status") == STATUS_VALID
    parsed = F.when(valid, F.from_json("response", EXTRACTION_RESPONSE))
    checked = checked.withColumn("parsed", parsed)
    return checked.select(
        "source_file", "extracted_at", "status",
        F.when(valid, F.size("parsed.companies")).alias("n_companies"),
        F.when(valid, F.aggregate(F.col("parsed.companies"), F.lit(0),
                                  lambda acc, c: acc + F.size(c["metrics"]))).alias("n_metrics"),
        "parsed",
    )


def extraction_status(extraction_results: DataFrame, metrics: list[str]) -> DataFrame:
    """The published columns of :func:`validate_extraction`."""
    return validate_extraction(extraction_results, metrics).drop("parsed")


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Files whose current response is not valid, with the reason."""
    return validated.filter(F.col("status") != STATUS_VALID).select("source_file", "extracted_at", "status")


def flatten_metrics(validated: DataFrame) -> DataFrame:
    """One row per metric entry of every valid response, with its company's currency."""
    # Outer explodes with explicit filters: see harvest.explode_array.
    companies = (validated.filter(F.col("status") == STATUS_VALID)
                 .select("source_file", F.explode_outer("parsed.companies").alias("c"))
                 .filter(F.col("c").isNotNull()))
    metrics = (companies.select("source_file", F.col("c.company_name").alias("company_name"),
                                F.col("c.currency").alias("currency"), F.explode_outer("c.metrics").alias("m"))
               .filter(F.col("m").isNotNull()))
    return metrics.select(
        "source_file", "company_name", F.col("m.period").alias("period"), "currency",
        F.col("m.canonical_metric").alias("canonical_metric"), F.col("m.reported_label").alias("reported_label"),
        F.col("m.value_raw").alias("value_raw"), F.coalesce(F.col("m.notes"), F.lit("")).alias("notes"))


def unpivot_notes(validated: DataFrame) -> DataFrame:
    """Entity and definition notes of valid responses, one row per non-empty note."""
    notes = (validated.filter(F.col("status") == STATUS_VALID)
             .select("source_file", F.col("parsed.entity_notes").alias("entity_notes"),
                     F.col("parsed.definition_notes").alias("definition_notes")))
    long = notes.unpivot("source_file", ["entity_notes", "definition_notes"], "note_type", "note")
    return long.filter(F.col("note").isNotNull() & (F.col("note") != "")).select("source_file", "note_type", "note")


# ---------------------------------------------------------------------------------------
# Rule-driven extraction from harvested tables
# ---------------------------------------------------------------------------------------

def detect_currency_col(text: Column) -> Column:
    expr = F.lit(UNKNOWN_CURRENCY)
    for code, cues in reversed(CURRENCY_CUES):
        hit = F.lit(False)
        for cue in cues:
            hit = hit | text.contains(cue)
        expr = F.when(F.coalesce(hit, F.lit(False)), code).otherwise(expr)
    return expr


def detect_currency(report_files: DataFrame) -> DataFrame:
    """Reporting currency of each report from cues in its text."""
    text = harvest.document_text_col(F.col("pages"))
    return report_files.select("source_file", detect_currency_col(text).alias("currency"))


def harvested_documents(report_files: DataFrame) -> DataFrame:
    """Harvested documents with their detected currency, all computed inside each file's row."""
    return harvest.documents(report_files).withColumn("currency", detect_currency_col(F.col("text")))


def own_company() -> Column:
    """The company a report is about, null for snapshots: its title line where the file name confirms it,
    since copies carry altered names, else the company in the file name."""
    title = F.get("lines", F.lit(0))
    name = F.lower(F.translate("source_file", "_", " "))
    confirmed = F.when(F.contains(name, F.lower(title)), title)
    return F.when(filenames.source_type(F.col("source_file")) != "snapshot", F.coalesce(confirmed, "file_company"))


def table_company(heading: Column) -> Column:
    """Company that a snapshot's table belongs to: the line above it, unless that is a sentence."""
    return F.when(~heading.rlike(harvest.UNITS_LINE) & ~heading.rlike(r" \p{Ll}.*\.\z"), heading)


def map_labels_from(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs whose whole normalised label equals a normalised alias, one row per match."""
    # The alias table has a fixed, small size, so it is broadcast.
    known = F.broadcast(aliases.select(label_key(F.col("alias")).alias("_alias_key"), "canonical_metric",
                                       "priority", "caveat"))
    keyed = pairs.withColumn("_label_key", label_key(F.col("label_raw")))
    return keyed.join(known, keyed["_label_key"] == known["_alias_key"]).drop("_label_key", "_alias_key")


MAP_LABEL_COLUMNS = ["source_file", "file_company", "period", "label_raw", "value_raw", "value_line", "table_no",
                     "canonical_metric", "priority", "caveat"]


def map_labels(report_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Harvested pairs mapped onto canonical metrics through the alias table."""
    return map_labels_from(harvest.harvest_pairs(report_files), aliases).select(*MAP_LABEL_COLUMNS)


SELECT_GROUP = ["source_file", "table_no", "period", "canonical_metric"]


def select_candidates(mapped: DataFrame, *carry: str) -> DataFrame:
    """One candidate per file, table, quarter and metric: lowest alias priority, then earliest line.

    A stated total (priority 1) beats its components; values are never summed. ``carry``
    names per-file columns that ride along in the grouping key without changing the groups.
    """
    best = F.min(F.struct("priority", "value_line", "label_raw", "value_raw", "caveat"))
    return (mapped.groupBy(*SELECT_GROUP, *carry).agg(best.alias("b"))
            .select(*SELECT_GROUP, *carry, "b.label_raw", "b.value_raw", "b.value_line", "b.priority", "b.caveat"))


def select_total_revenue(report_files: DataFrame, aliases: DataFrame) -> DataFrame:
    mapped = map_labels_from(harvest.harvest_pairs(report_files), aliases)
    return select_candidates(mapped).select(*SELECT_GROUP, "label_raw", "value_raw", "value_line", "priority",
                                            "caveat")


def metric_caveats(report_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Selected candidates with the alias caveat as notes ('' when none); values unchanged."""
    return select_total_revenue(report_files, aliases).select(
        *SELECT_GROUP, "value_raw", F.coalesce(F.col("caveat"), F.lit("")).alias("notes"))


def _table_candidates(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    pairs = harvest.pairs_from(docs, "currency")
    return select_candidates(map_labels_from(pairs, aliases), "file_company", "currency")


def rule_extraction_from(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    cands = _table_candidates(docs, aliases)
    return cands.select(
        "source_file", F.col("file_company").alias("company_name"), "period", "currency", "canonical_metric",
        F.col("label_raw").alias("reported_label"), "value_raw",
        F.coalesce(F.col("caveat"), F.lit("")).alias("notes"))


def rule_extraction(report_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Candidate rows in the extraction-row shape, read from the harvested tables."""
    return rule_extraction_from(harvested_documents(report_files), aliases)


def label_pattern(aliases: DataFrame) -> str:
    """Any alias, longest first. The alias table has a fixed, small size."""
    names = aliases.agg(F.collect_set("alias")).first()[0]
    return "|".join(re.escape(name) for name in sorted(names, key=lambda name: (-len(name), name))) or r"(?!)"


def readings(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per readable document, all that extraction needs of it, without its text: companies, pairs, what
    commentary says of each label, and notes. Written once, since several steps read it."""
    sections = F.transform("pairs", lambda p: F.struct(
        p["value_line"].alias("line_no"), F.coalesce(F.col("company"), table_company(p["heading"])).alias("company")))
    # Only documents about several companies need to tell them apart.
    several = F.array_compact(F.array_distinct(F.transform("sections", lambda s: s["company"])))
    named = F.when(F.col("company").isNull(), several).otherwise(F.array())
    said = commentary.statements(F.col("lines"), label_pattern(aliases), F.col("default_period"), named)
    docs = docs.filter(F.col("text").isNotNull()).withColumn("company", own_company()).withColumn("sections", sections)
    return written(docs.select(
        "source_file", "file_company", "file_period", "default_period", "currency", "company", "pairs", "sections",
        said.alias("statements"),
        _entity_notes().alias("entity_notes"), _definition_notes().alias("definition_notes")), "readings")


def _table_metrics(read: DataFrame, aliases: DataFrame) -> DataFrame:
    """Selected table candidates with the company of their table."""
    pairs = harvest.pairs_from(read, "currency", "default_period", "company")
    pairs = pairs.withColumn("company_name", F.coalesce("company", table_company(F.col("heading"))))
    return select_candidates(map_labels_from(pairs, aliases), "company_name", "currency", "default_period").select(
        "source_file", "company_name", "period", "currency", "default_period", "canonical_metric",
        F.col("label_raw").alias("reported_label"), "value_raw", F.col("caveat").alias("notes"),
        F.col("value_line").alias("line_no"))


def _prose_metrics(read: DataFrame, aliases: DataFrame, tabled: DataFrame) -> DataFrame:
    """Current figures that commentary states of metrics which the company's tables lack."""
    said = harvest.explode_array(read, "statements", "label", "source_file", "company", "currency", "default_period",
                                 "sections")
    known = aliases.select(label_key(F.col("alias")).alias("_key"), "canonical_metric", "priority", "caveat")
    uncounted = read.sparkSession.createDataFrame([(commentary.EMPLOYEES_LABEL, EMPLOYEES_METRIC, 1 << 30, None)],
                                                  known.schema)
    said = said.join(F.broadcast(known.unionByName(uncounted)), label_key(F.col("label")) == F.col("_key"))
    # A figure of another kind than the metric's tells that the sentence was not about the metric itself.
    metric, value = F.col("canonical_metric"), F.col("value_raw")
    fits = (F.when(metric == EMPLOYEES_METRIC, value.rlike(r"\A[\d,]+\z"))
            .when(metric.isin(PERCENT_METRICS), value.contains("%")).otherwise(value.rlike(r"[MBkK]\)?\z")))
    # The company named beside the figure, else the one whose table stands above the sentence.
    above = F.element_at(F.filter("sections", lambda s: s["line_no"] < F.col("line_no")), -1)["company"]
    said = said.filter(fits).withColumn(
        "company_name", F.coalesce("company", "named", F.when(F.size("sections") > 0, above)))
    first = F.min(F.struct("priority", "line_no", "label", "value_raw", "caveat")).alias("s")
    once = said.groupBy("source_file", "company_name", "currency", "default_period", "canonical_metric").agg(first)
    prose = once.select("source_file", "company_name", F.col("default_period").alias("period"), "currency",
                        "default_period", "canonical_metric", F.col("s.label").alias("reported_label"), "s.value_raw",
                        F.concat_ws("; ", "s.caveat", F.lit(PROSE_NOTE)).alias("notes"), "s.line_no")
    t = tabled.select(*[F.col(c).alias(f"_{c}") for c in ("source_file", "company_name", "period", "canonical_metric")])
    return prose.join(t, (prose["source_file"] == t["_source_file"]) & (prose["period"] == t["_period"])
                      & prose["company_name"].eqNullSafe(t["_company_name"])
                      & (prose["canonical_metric"] == t["_canonical_metric"]), "left_anti")


def prose_metrics(report_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Metrics stated only in commentary or footnotes, with the quarter's own figure."""
    read = readings(harvested_documents(report_files), aliases)
    return _prose_metrics(read, aliases, _table_metrics(read, aliases)).select(*CANDIDATE_COLUMNS)


def _entity_notes() -> Column:
    """Renames that a document's lines declare, one sentence each; null if there are none."""
    def declared(line: Column) -> Column:
        own = F.coalesce(own_company(), F.lit("a new name"))
        found = F.lit(None).cast("string")
        for pattern, old, new in reversed(RENAMES):
            now = F.regexp_extract(line, pattern, new) if new else own
            found = F.when(line.rlike(pattern), F.concat(
                F.lit("The company formerly reported as "), F.regexp_extract(line, pattern, old),
                F.lit(" now reports as "), now, F.lit("."))).otherwise(found)
        return found

    about_names = F.filter("lines", lambda line: line.rlike(
        r"(?i)\b(formerly|previously|rebranded|renamed|successor|changed its name|is now|now (trades|operates|reports) as)\b")
        & ~line.rlike(DEFINITION_LINE))
    notes = F.array_distinct(F.filter(F.transform(about_names, declared), lambda note: note.isNotNull()))
    return F.when(F.size(notes) > 0, F.array_join(notes, "\n"))


def _definition_notes() -> Column:
    """Changes of labels and definitions: the declaring lines, and the labels in use if they all changed."""
    stated = F.transform(F.filter("lines", lambda line: line.rlike(DEFINITION_LINE) & ~line.rlike(LABELS_CHANGED_LINE)),
                         lambda line: F.regexp_replace(line, FOOTNOTE_MARK, ""))
    labels = F.array_distinct(F.transform("pairs", lambda p: p["label_raw"]))
    changed = F.exists("lines", lambda line: line.rlike(LABELS_CHANGED_LINE)) & (F.size(labels) > 0)
    listed = F.when(changed, F.array(F.concat(F.lit("Metric labels changed this quarter:\n- "),
                                              F.array_join(labels, "\n- "))))
    notes = F.concat(F.coalesce(listed, F.array().cast("array<string>")), F.array_distinct(stated))
    return F.when(F.size(notes) > 0, F.array_join(notes, "\n"))


def detect_document_notes(report_files: DataFrame) -> DataFrame:
    """Renames and changed labels or definitions that each document declares."""
    notes = harvest.documents(report_files).filter(F.col("text").isNotNull()).select(
        "source_file", _entity_notes().alias("entity_notes"), _definition_notes().alias("definition_notes"))
    return (notes.unpivot("source_file", ["entity_notes", "definition_notes"], "note_type", "note")
            .filter(F.col("note").isNotNull()))


def attribute_companies(report_files: DataFrame) -> DataFrame:
    """Company of each table: the report's own, or in snapshots the line above the table."""
    tables = F.array_distinct(F.transform("pairs", lambda p: F.struct(p["table_no"].alias("table_no"),
                                                                      p["heading"].alias("heading"))))
    docs = harvest.documents(report_files).withColumn("_tables", tables).withColumn("own", own_company())
    rows = harvest.explode_array(docs, "_tables", "table_no", "source_file", "own")
    heading = table_company(F.col("heading"))
    return rows.select("source_file", "table_no", F.coalesce("own", heading).alias("company_name"),
                       F.when(F.col("own").isNotNull(), "report").when(heading.isNotNull(), "table_heading")
                       .alias("attributed_by"))


def extract_structured(report_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rule-driven structured result per readable report file, in the model's response shape (JSON).

    One entry per company: its table figures, then those that only commentary states.
    """
    read = readings(harvested_documents(report_files), aliases)
    tabled = _table_metrics(read, aliases)
    rows = tabled.unionByName(_prose_metrics(read, aliases, tabled))
    metric = F.struct("line_no", "canonical_metric", "period", "reported_label", "value_raw", "notes")
    companies = rows.groupBy("source_file", "company_name", "currency", "default_period").agg(
        F.array_sort(F.collect_list(metric)).alias("ms"), F.min("line_no").alias("line_no"))
    company = F.struct("line_no", F.coalesce("company_name", F.lit("unknown")).alias("company_name"),
                       F.col("default_period").alias("period"), "currency",
                       F.transform("ms", lambda m: m.dropFields("line_no")).alias("metrics"))
    files = companies.groupBy("source_file").agg(F.array_sort(F.collect_list(company)).alias("cs"))
    response = F.struct(
        F.coalesce(F.transform("cs", lambda c: c.dropFields("line_no")),
                   F.array().cast(EXTRACTION_RESPONSE["companies"].dataType)).alias("companies"),
        "entity_notes", "definition_notes")
    return read.select("source_file", "entity_notes", "definition_notes").join(files, "source_file", "left").select(
        "source_file", F.to_json(response, {"ignoreNullFields": "false"}).alias("response"))


ModelCall = Callable[[str, str], str]


def model_extraction(documents: DataFrame, make_client: Callable[[], ModelCall]) -> DataFrame:
    """Ask a caller-supplied model client for each document's structured result.

    ``make_client()`` runs once per partition on the executors and returns a function
    ``(source_file, text) -> response JSON``. A failing call gives a null response and its
    error, so one bad document never stops the rest; validate the output with
    :func:`validate_extraction`. Calls are at-least-once under task retries, so write the
    result once and read it back rather than recomputing it.
    """
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("response", T.StringType()),
                           T.StructField("error", T.StringType())])

    def run(batches: Iterator) -> Iterable:
        import pandas as pd
        call = make_client()
        for pdf in batches:
            out = []
            for name, text in zip(pdf["source_file"], pdf["text"]):
                try:
                    out.append((name, call(name, text), None))
                except Exception as exc:  # keep the document, record why it failed
                    out.append((name, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["source_file", "response", "error"])

    return documents.select("source_file", "text").filter(F.col("text").isNotNull()).mapInPandas(run, schema)



DETECT_CURRENCY_SQL = """
SELECT source_file,
       CASE WHEN contains(t, '£') OR contains(t, 'Pound') THEN 'GBP'
            WHEN contains(t, '$') OR contains(t, '(USD)') THEN 'USD'
            ELSE 'unknown' END AS currency
FROM (SELECT source_file, array_to_string(pages, chr(10)) AS t FROM report_files)"""


# ---------------------------------------------------------------------------------------
# Response checks as DuckDB JSON SQL, used to test the VARIANT-based Spark plan.
# ---------------------------------------------------------------------------------------

_CURRENT_SQL = """
SELECT source_file, extracted_at, response FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file
                               ORDER BY extracted_at DESC, response DESC NULLS LAST) AS rn
  FROM extraction_results) WHERE rn = 1"""

_METRIC_OK_SQL = """(coalesce(json_type(m, '$.canonical_metric') = 'VARCHAR', false)
      AND coalesce(list_contains(d.names, json_extract_string(m, '$.canonical_metric')), false)
      AND coalesce(json_type(m, '$.period') = 'VARCHAR', false)
      AND coalesce(json_type(m, '$.reported_label') = 'VARCHAR', false)
      AND coalesce(json_type(m, '$.value_raw') = 'VARCHAR', false)
      AND coalesce(json_type(m, '$.notes') IN ('VARCHAR', 'NULL'), true))"""

_COMPANY_OK_SQL = f"""(coalesce(json_type(c, '$.company_name') = 'VARCHAR', false)
      AND coalesce(json_type(c, '$.period') = 'VARCHAR', false)
      AND coalesce(json_type(c, '$.currency') = 'VARCHAR', false)
      AND coalesce(json_type(c, '$.metrics') = 'ARRAY', false)
      AND len(list_filter(json_extract(c, '$.metrics[*]'), lambda m: NOT {_METRIC_OK_SQL})) = 0)"""

VALIDATE_EXTRACTION_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
d AS (SELECT list(canonical_metric) AS names FROM metric_dictionary),
checked AS (
  SELECT cur.*,
         CASE WHEN response IS NULL THEN 'no_response'
              WHEN NOT json_valid(response) OR json_type(response) <> 'OBJECT' THEN 'malformed'
              WHEN NOT (coalesce(json_type(response, '$.companies') = 'ARRAY', false)
                        AND coalesce(json_type(response, '$.entity_notes') IN ('VARCHAR', 'NULL'), false)
                        AND coalesce(json_type(response, '$.definition_notes') IN ('VARCHAR', 'NULL'), false)
                        AND len(list_filter(json_extract(response, '$.companies[*]'),
                                            lambda c: NOT {_COMPANY_OK_SQL})) = 0) THEN 'invalid'
              ELSE 'valid' END AS status
  FROM cur, d)
SELECT source_file, extracted_at, status,
       CASE WHEN status = 'valid' THEN CAST(json_array_length(response, '$.companies') AS INTEGER) END AS n_companies,
       CASE WHEN status = 'valid' THEN CAST(coalesce(list_sum(list_transform(json_extract(response, '$.companies[*]'),
            lambda c: json_array_length(c, '$.metrics'))), 0) AS INTEGER) END AS n_metrics
FROM checked"""

FLATTEN_METRICS_SQL = f"""
WITH v AS (SELECT source_file FROM ({VALIDATE_EXTRACTION_SQL}) WHERE status = 'valid'),
r AS (SELECT cur.* FROM ({_CURRENT_SQL}) cur JOIN v USING (source_file)),
c AS (SELECT source_file, unnest(json_extract(response, '$.companies[*]')) AS c FROM r),
m AS (SELECT source_file, c, unnest(json_extract(c, '$.metrics[*]')) AS m FROM c)
SELECT source_file, json_extract_string(c, '$.company_name') AS company_name,
       json_extract_string(m, '$.period') AS period, json_extract_string(c, '$.currency') AS currency,
       json_extract_string(m, '$.canonical_metric') AS canonical_metric,
       json_extract_string(m, '$.reported_label') AS reported_label,
       json_extract_string(m, '$.value_raw') AS value_raw,
       coalesce(json_extract_string(m, '$.notes'), '') AS notes
FROM m"""

UNPIVOT_NOTES_SQL = f"""
WITH v AS (SELECT source_file FROM ({VALIDATE_EXTRACTION_SQL}) WHERE status = 'valid'),
r AS (SELECT cur.source_file,
             CASE WHEN json_valid(response) THEN json_extract_string(response, '$.entity_notes') END AS entity_notes,
             CASE WHEN json_valid(response) THEN json_extract_string(response, '$.definition_notes') END
               AS definition_notes
      FROM ({_CURRENT_SQL}) cur JOIN v USING (source_file))
SELECT source_file, 'entity_notes' AS note_type, entity_notes AS note FROM r WHERE coalesce(entity_notes, '') <> ''
UNION ALL
SELECT source_file, 'definition_notes', definition_notes FROM r WHERE coalesce(definition_notes, '') <> ''"""


_PAIRS_SQL = harvest.HARVEST_PAIRS_SQL

MAP_LABELS_SQL = f"""
SELECT p.source_file, p.file_company, p.period, p.label_raw, p.value_raw, p.value_line, p.table_no,
       a.canonical_metric, a.priority, a.caveat
FROM ({_PAIRS_SQL}) p JOIN metric_aliases a ON {label_key_sql('p.label_raw')} = {label_key_sql('a.alias')}"""

SELECT_TOTAL_REVENUE_SQL = f"""
SELECT source_file, table_no, period, canonical_metric, label_raw, value_raw, value_line, priority, caveat
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, table_no, period, canonical_metric
                                   ORDER BY priority, value_line) AS rn FROM ({MAP_LABELS_SQL}))
WHERE rn = 1"""

METRIC_CAVEATS_SQL = f"""
SELECT source_file, table_no, period, canonical_metric, value_raw, coalesce(caveat, '') AS notes
FROM ({SELECT_TOTAL_REVENUE_SQL})"""

RULE_EXTRACTION_SQL = f"""
SELECT s.source_file, m.file_company AS company_name, s.period, c.currency, s.canonical_metric,
       s.label_raw AS reported_label, s.value_raw, coalesce(s.caveat, '') AS notes
FROM ({SELECT_TOTAL_REVENUE_SQL}) s
JOIN (SELECT source_file, file_company FROM ({_PAIRS_SQL}) GROUP BY ALL) m USING (source_file)
JOIN ({DETECT_CURRENCY_SQL}) c USING (source_file)"""

"""Declared schemas of every input table; nothing is inferred."""

from pyspark.sql import types as T

REPORT_FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("pages", T.ArrayType(T.StringType())),
])

EXTRACTION_RESULTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

# The ten columns of the loaded raw extraction table, in their published order.
RAW_EXTRACTIONS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("canonical_metric", T.StringType()),
    T.StructField("reported_label", T.StringType()),
    T.StructField("value_raw", T.StringType()),
    T.StructField("verification", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DOCUMENT_NOTES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("note_type", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ENTITY_MAP = T.StructType([
    T.StructField("reported_name", T.StringType()),
    T.StructField("canonical_company", T.StringType()),
])

METRIC_DICTIONARY = T.StructType([
    T.StructField("canonical_metric", T.StringType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("expected_unit", T.StringType()),
])

METRIC_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("canonical_metric", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("caveat", T.StringType()),
])

TABLES = {
    "report_files": REPORT_FILES,
    "narrative_reports": REPORT_FILES,
    "extraction_results": EXTRACTION_RESULTS,
    "raw_extractions": RAW_EXTRACTIONS,
    "document_notes": DOCUMENT_NOTES,
    "entity_map": ENTITY_MAP,
    "metric_dictionary": METRIC_DICTIONARY,
    "metric_aliases": METRIC_ALIASES,
}

# Extraction rows before loading: the raw columns without the load stamp.
EXTRACTION_ROW_COLUMNS = [f.name for f in RAW_EXTRACTIONS.fields if f.name != "loaded_at"]
RAW_COLUMNS = [f.name for f in RAW_EXTRACTIONS.fields]
NOTE_COLUMNS = ["source_file", "note_type", "note"]

# The structured result of one extraction call on one report file.
EXTRACTION_RESPONSE = T.StructType([
    T.StructField("companies", T.ArrayType(T.StructType([
        T.StructField("company_name", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("metrics", T.ArrayType(T.StructType([
            T.StructField("canonical_metric", T.StringType()),
            T.StructField("period", T.StringType()),
            T.StructField("reported_label", T.StringType()),
            T.StructField("value_raw", T.StringType()),
            T.StructField("notes", T.StringType()),
        ]))),
    ]))),
    T.StructField("entity_notes", T.StringType()),
    T.StructField("definition_notes", T.StringType()),
])

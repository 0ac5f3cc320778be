"""Harvest (label, value, quarter) triples from the tables in report text.

A report page holds one table cell per line: a header word, quarter headings, then labels
each followed by one value per quarter column. The harvester walks a document's lines as a
state machine over *runs* (maximal blocks of lines of one kind):

* a quarter-heading run sets the quarter columns and keeps a pending label;
* a text run ending in a header word starts a new table: columns reset to the file's own
  quarter, the label is cleared and the table number grows;
* any other text run makes its last line the pending label if it is under 60 characters;
* a value run with a label yields one pair per value, position by position, when it has
  no more values than there are columns, else one pair of its first value with the file's
  quarter; it then clears the label.

Every step is evaluated inside the document's own row with array functions (``transform``,
``filter``, ``slice``), so the text is never exploded into line rows or shuffled: a
document is harvested in the scan task that reads it and only the small pair rows leave it.
The state before a value run is looked up by position: the document is cut where a header word
or a quarter heading changes it, so the cost of a document grows with its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.functions import filenames
from kpi_ledger.functions.text import WS_RE2, split_lines

# Header words that open a table, matched against a whole stripped line, case-sensitively.
HEADER_WORDS = ["Metric", "Item", "KPI", "Stage", "Sector", "Platform Metric", "Opportunities",
                "Total Pipeline", "Weighted", "Outstanding Balance", "Share of Book"]

# Whole-line patterns; \d and \s are Unicode-aware.
PERIOD_LINE = r"(?U)\AQ[1-4] 20\d\d\z"
VALUE_LINE = r"(?U)\A\(?[+\-]?\$?[\d,]+(?:\.\d+)?\s*(?:M|B|k|K|bps|x|%)?\)?\z"

# A line that states the units of a table.
UNITS_LINE = r"(?i)\b(amounts|figures|values)\b.*\bin\b|\bin (thousands|millions|billions)\b"

# A text line is a usable label only when shorter than this many characters.
LABEL_MAX_CHARS = 60

RUN_TYPE = T.StructType([
    T.StructField("run_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("first_line", T.IntegerType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("lines", T.ArrayType(T.StringType())),
])

PAIR_COLUMNS = ["source_file", "file_company", "file_period", "period", "label_raw", "value_raw", "value_line",
                "table_no"]


def document_text_col(pages: Column) -> Column:
    """Pages joined by one newline, an empty page as ''; null when the file could not be read."""
    return F.when(pages.isNotNull(), F.array_join(pages, "\n", ""))


def line_kind(line: Column) -> Column:
    return (F.when(line.rlike(PERIOD_LINE), "period")
            .when(line.rlike(VALUE_LINE), "value")
            .otherwise("text"))


def run_starts_col(lines: Column, kinds: Column) -> Column:
    """0-based line positions where a new run begins."""
    n = F.size(lines)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(positions, lambda i: (i == 0) | (F.element_at(kinds, i + 1) != F.element_at(kinds, i)))


def runs_col(lines: Column, kinds: Column, starts: Column) -> Column:
    """Array of runs: maximal blocks of consecutive lines of one kind."""
    n = F.size(lines)

    def run(start, j):
        nxt = F.coalesce(F.try_element_at(starts, j + 2), n)
        return F.struct(j.alias("run_no"), F.element_at(kinds, start + 1).alias("kind"),
                        start.alias("first_line"), (nxt - start).alias("n_lines"),
                        F.slice(lines, start + 1, nxt - start).alias("lines"))

    return F.transform(starts, run)


def compact_runs_col(runs: Column) -> Column:
    """What the table state needs of each run: cells of quarter and value runs, and only the last lines
    of text runs (prose runs can be long and need not be carried along). A line that states the units
    may stand between a table's heading and its header word."""
    def compact(r):
        last = F.element_at(r["lines"], -1)
        is_text = r["kind"] == "text"
        opens_table = is_text & last.isin(*HEADER_WORDS)
        above = F.try_element_at(r["lines"], F.lit(-2))
        heading = F.when(above.rlike(UNITS_LINE), F.try_element_at(r["lines"], F.lit(-3))).otherwise(above)
        return F.struct(
            r["run_no"].alias("run_no"), r["kind"].alias("kind"), r["first_line"].alias("first_line"),
            F.when(is_text & ~opens_table & (F.length(last) < LABEL_MAX_CHARS), last).alias("label"),
            F.when(opens_table, heading).alias("heading"), opens_table.alias("opens_table"),
            F.when(~is_text, r["lines"]).otherwise(F.array().cast("array<string>")).alias("cells"))
    return F.transform(runs, compact)


def _between(compact: Column, after: Column, before: Column) -> Column:
    """Runs between two run numbers, both exclusive."""
    return F.slice(compact, after + 2, before - after - 1)


def table_starts_col(compact: Column) -> Column:
    """Run numbers after which a table begins; the first is -1, for what stands before any header word."""
    opening = F.transform(F.filter(compact, lambda r: r["opens_table"]), lambda r: r["run_no"])
    return F.concat(F.array(F.lit(-1)), opening)


def sections_col(compact: Column, table_starts: Column) -> Column:
    """Stretches of runs with the same table and quarter columns: the run that sets them, table number and heading."""
    def sections(start, table_no):
        end = F.coalesce(F.get(table_starts, table_no + 1), F.size(compact))
        periods = F.filter(_between(compact, start, end), lambda r: r["kind"] == "period")
        return F.transform(F.concat(F.array(start), F.transform(periods, lambda r: r["run_no"])), lambda setter: F.struct(
            setter.alias("setter"), table_no.alias("table_no"), F.get(compact, start)["heading"].alias("heading")))

    return F.flatten(F.transform(table_starts, sections))


def context_col(compact: Column, sections: Column, default: Column) -> Column:
    """State in force before every value run, in run order (see the module docstring)."""
    def states(section, i):
        setter = F.get(compact, section["setter"])
        end = F.coalesce(F.get(sections, i + 1)["setter"], F.size(compact))
        values = F.filter(_between(compact, section["setter"], end), lambda r: r["kind"] == "value")

        def state(r):
            # A run of quarter headings keeps the label before it.
            above = F.get(compact, r["run_no"] - 1)
            label = F.when(above["kind"] == "period", F.get(compact, r["run_no"] - 2)["label"]).otherwise(above["label"])
            return F.struct(
                r["run_no"].alias("run_no"),
                F.when(setter["kind"] == "period", setter["cells"]).otherwise(F.array(default)).alias("periods"),
                label.alias("label"), section["table_no"].alias("table_no"), section["heading"].alias("heading"),
                r["first_line"].alias("first_line"), r["cells"].alias("lines"))

        return F.transform(values, state)

    return F.flatten(F.transform(sections, states))


def pairs_col(context: Column, default: Column) -> Column:
    """Harvested pairs of one document from its value-run states."""
    def pairs_of(c):
        fits = F.size(c["lines"]) <= F.size(c["periods"])
        zipped = F.transform(c["lines"], lambda v, i: F.struct(
            F.element_at(c["periods"], i + 1).alias("period"), c["label"].alias("label_raw"),
            v.alias("value_raw"), (c["first_line"] + i).alias("value_line"), c["table_no"].alias("table_no"),
            c["heading"].alias("heading")))
        single = F.array(F.struct(
            default.alias("period"), c["label"].alias("label_raw"), F.element_at(c["lines"], 1).alias("value_raw"),
            c["first_line"].alias("value_line"), c["table_no"].alias("table_no"), c["heading"].alias("heading")))
        return F.when(fits, zipped).otherwise(single)

    return F.flatten(F.transform(F.filter(context, lambda c: c["label"].isNotNull()), pairs_of))


def documents(report_files: DataFrame) -> DataFrame:
    """One row per report file with its text, lines, runs, table context and pairs as arrays."""
    f = F.col("source_file")
    text = document_text_col(F.col("pages"))
    docs = report_files.select(
        "source_file",
        text.alias("text"),
        F.when(F.col("pages").isNotNull(), F.size("pages")).alias("n_pages"),
        filenames.file_company(f).alias("file_company"),
        filenames.file_period(f).alias("file_period"),
        filenames.default_period(f).alias("default_period"),
    )
    docs = docs.withColumn("lines", split_lines(F.col("text")))
    docs = docs.withColumn("kinds", F.transform("lines", line_kind))
    docs = docs.withColumn("run_starts", run_starts_col(F.col("lines"), F.col("kinds")))
    docs = docs.withColumn("runs", runs_col(F.col("lines"), F.col("kinds"), F.col("run_starts")))
    # Columns of their own, since the steps after them look up single elements.
    docs = docs.withColumn("compact", compact_runs_col(F.col("runs")))
    docs = docs.withColumn("table_starts", table_starts_col(F.col("compact")))
    docs = docs.withColumn("sections", sections_col(F.col("compact"), F.col("table_starts")))
    docs = docs.withColumn("context", context_col(F.col("compact"), F.col("sections"), F.col("default_period")))
    docs = docs.drop("compact", "table_starts", "sections")
    return docs.withColumn("pairs", pairs_col(F.col("context"), F.col("default_period")))


def explode_array(df: DataFrame, array_col: str, not_null: str, *keep: str) -> DataFrame:
    """One row per struct of ``array_col`` (fields become columns), next to ``keep`` columns.

    Uses ``inline_outer`` and drops the empty rows afterwards: for a plain ``inline`` the
    optimizer infers a ``size(array) > 0`` filter and pushes it below the projections, which
    would re-evaluate the whole per-document expression chain inside that filter.
    """
    return df.select(*keep, F.inline_outer(array_col)).filter(F.col(not_null).isNotNull())


def file_metadata(report_files: DataFrame) -> DataFrame:
    """Company and quarter encoded in each report file name."""
    f = F.col("source_file")
    return report_files.select("source_file", filenames.file_company(f).alias("file_company"),
                               filenames.file_period(f).alias("file_period"))


def document_text(report_files: DataFrame) -> DataFrame:
    """Whole decoded text of each report file, pages in order."""
    return report_files.select(
        "source_file", document_text_col(F.col("pages")).alias("text"),
        F.when(F.col("pages").isNotNull(), F.size("pages")).alias("n_pages"))


def document_lines(report_files: DataFrame) -> DataFrame:
    """Non-blank stripped lines of every document with their 0-based position."""
    docs = report_files.select("source_file", split_lines(document_text_col(F.col("pages"))).alias("lines"))
    # posexplode_outer: see explode_array for why the outer form is used.
    return (docs.select("source_file", F.posexplode_outer("lines").alias("line_no", "line"))
            .filter(F.col("line_no").isNotNull()))


def classify_lines(report_files: DataFrame) -> DataFrame:
    """Each document line tagged 'period', 'value' or 'text'."""
    return document_lines(report_files).withColumn("kind", line_kind(F.col("line")))


def line_runs(report_files: DataFrame) -> DataFrame:
    """Runs of consecutive lines of one kind, per document."""
    docs = documents(report_files)
    return explode_array(docs, "runs", "run_no", "source_file").select(
        "source_file", "run_no", "kind", "first_line", "n_lines", "lines")


def table_context(report_files: DataFrame) -> DataFrame:
    """Quarter columns, pending label and table number before each value run."""
    docs = documents(report_files)
    return explode_array(docs, "context", "run_no", "source_file").select(
        "source_file", "run_no", "periods", "label", "table_no")


def pairs_from(docs: DataFrame, *extra: str) -> DataFrame:
    """Explode the in-row pairs of ``documents`` output to one row per pair."""
    return explode_array(docs, "pairs", "value_line", "source_file", "file_company", "file_period", *extra)


def harvest_pairs(report_files: DataFrame) -> DataFrame:
    """Label, value and quarter triples of every report table; repeats kept."""
    return pairs_from(documents(report_files)).select(*PAIR_COLUMNS)


def harvest_counts(report_files: DataFrame) -> DataFrame:
    """Pairs per report file, zero for files without any (undecodable ones included)."""
    docs = documents(report_files)
    return docs.select("source_file", F.coalesce(F.size("pairs"), F.lit(0)).cast("bigint").alias("n_pairs"))


# ---------------------------------------------------------------------------------------
# File-level rules as DuckDB SQL over report_files, used to test the Spark plans.
# ---------------------------------------------------------------------------------------

_NAME_RE2 = "^(.+)_(Q[1-4]_[0-9]{4})\\.pdf$"

FILE_METADATA_SQL = f"""
SELECT source_file,
       CASE WHEN regexp_matches(source_file, '{_NAME_RE2}')
             AND replace(regexp_extract(source_file, '{_NAME_RE2}', 1), '_', ' ') <> 'Portfolio Snapshot'
            THEN replace(regexp_extract(source_file, '{_NAME_RE2}', 1), '_', ' ') END AS file_company,
       CASE WHEN regexp_matches(source_file, '{_NAME_RE2}')
            THEN replace(regexp_extract(source_file, '{_NAME_RE2}', 2), '_', ' ') END AS file_period
FROM report_files"""

DOCUMENT_TEXT_SQL = """
SELECT source_file, array_to_string(pages, chr(10)) AS text, CAST(len(pages) AS INTEGER) AS n_pages
FROM report_files"""

SCAN_DOCUMENTS_SQL = """
SELECT source_file, CAST(row_number() OVER (ORDER BY source_file) AS INTEGER) AS file_no
FROM report_files WHERE ends_with(source_file, '.pdf')"""


# The harvest as DuckDB SQL over exploded lines with windows, an independent statement of
# the rules used to test the in-row Spark plan. RE2 classes spell out Unicode whitespace and
# digits (RE2's \s and \d are ASCII-only).
_WS_RE2 = WS_RE2
_LINE_BREAK_RE2 = "\\r\\n|[\\n\\r\\x{0b}\\x{0c}\\x{1c}\\x{1d}\\x{1e}\\x{85}\\x{2028}\\x{2029}]"
_PERIOD_RE2 = "Q[1-4] 20\\p{Nd}\\p{Nd}"
_VALUE_RE2 = f"\\(?[+\\-]?\\$?[\\p{{Nd}},]+(?:\\.\\p{{Nd}}+)?{_WS_RE2}*(?:M|B|k|K|bps|x|%)?\\)?"
_HEADERS_SQL = ", ".join(f"'{h}'" for h in HEADER_WORDS)

DOCUMENT_LINES_SQL = f"""
WITH d AS (
  SELECT source_file,
         list_filter(list_transform(string_split_regex(array_to_string(pages, chr(10)), '{_LINE_BREAK_RE2}'),
                                    lambda x: regexp_replace(x, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')),
                     lambda x: x <> '') AS l
  FROM report_files WHERE pages IS NOT NULL)
SELECT source_file, CAST(i AS INTEGER) AS line_no, l[i + 1] AS line FROM d, unnest(range(len(l))) AS t(i)"""

CLASSIFY_LINES_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(line, '{_PERIOD_RE2}') THEN 'period'
               WHEN regexp_full_match(line, '{_VALUE_RE2}') THEN 'value' ELSE 'text' END AS kind
FROM ({DOCUMENT_LINES_SQL})"""

LINE_RUNS_SQL = f"""
WITH k AS (
  SELECT *, CASE WHEN kind = lag(kind) OVER (PARTITION BY source_file ORDER BY line_no) THEN 0 ELSE 1 END AS starts
  FROM ({CLASSIFY_LINES_SQL})),
r AS (SELECT *, sum(starts) OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS run_no FROM k)
SELECT source_file, CAST(run_no AS INTEGER) AS run_no, min(kind) AS kind, CAST(min(line_no) AS INTEGER) AS first_line,
       CAST(count(*) AS INTEGER) AS n_lines, list(line ORDER BY line_no) AS lines
FROM r GROUP BY source_file, run_no"""

_FILE_DEFAULTS_SQL = """
SELECT source_file,
       CASE WHEN regexp_matches(source_file, '^(.+)_(Q[1-4]_[0-9]{4})\\.pdf$')
            THEN replace(regexp_extract(source_file, '^(.+)_(Q[1-4]_[0-9]{4})\\.pdf$', 2), '_', ' ')
            ELSE 'unknown' END AS default_period
FROM report_files"""

_CONTEXT_SQL = f"""
WITH r AS (
  SELECT runs.*, f.default_period, lines[len(lines)] AS last_line,
         kind = 'text' AND lines[len(lines)] IN ({_HEADERS_SQL}) AS opens
  FROM ({LINE_RUNS_SQL}) runs JOIN ({_FILE_DEFAULTS_SQL}) f USING (source_file)),
s AS (
  SELECT *,
         last_value(CASE WHEN kind = 'period' OR opens THEN run_no END IGNORE NULLS)
           OVER (PARTITION BY source_file ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS setter,
         coalesce(sum(CASE WHEN opens THEN 1 ELSE 0 END)
           OVER (PARTITION BY source_file ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS table_no,
         CASE WHEN lag(kind, 1) OVER w = 'period' THEN lag(kind, 2) OVER w ELSE lag(kind, 1) OVER w END AS src_kind,
         CASE WHEN lag(kind, 1) OVER w = 'period' THEN lag(opens, 2) OVER w ELSE lag(opens, 1) OVER w END AS src_opens,
         CASE WHEN lag(kind, 1) OVER w = 'period' THEN lag(last_line, 2) OVER w ELSE lag(last_line, 1) OVER w END
           AS src_last
  FROM r WINDOW w AS (PARTITION BY source_file ORDER BY run_no))
SELECT v.source_file, v.run_no, v.first_line, v.lines, v.default_period,
       CASE WHEN p.kind = 'period' THEN p.lines ELSE [v.default_period] END AS periods,
       CASE WHEN v.src_kind = 'text' AND NOT v.src_opens AND length(v.src_last) < {LABEL_MAX_CHARS}
            THEN v.src_last END AS label,
       CAST(v.table_no AS INTEGER) AS table_no
FROM s v LEFT JOIN r p ON p.source_file = v.source_file AND p.run_no = v.setter
WHERE v.kind = 'value'"""

TABLE_CONTEXT_SQL = f"SELECT source_file, run_no, periods, label, table_no FROM ({_CONTEXT_SQL})"

HARVEST_PAIRS_SQL = f"""
WITH c AS (SELECT * FROM ({_CONTEXT_SQL}) WHERE label IS NOT NULL),
p AS (
  SELECT source_file, periods[i + 1] AS period, label, lines[i + 1] AS value_raw, first_line + i AS value_line, table_no
  FROM c, unnest(range(len(lines))) AS t(i) WHERE len(lines) <= len(periods)
  UNION ALL
  SELECT source_file, default_period, label, lines[1], first_line, table_no FROM c WHERE len(lines) > len(periods))
SELECT p.source_file, m.file_company, m.file_period, p.period, p.label AS label_raw, p.value_raw,
       CAST(p.value_line AS INTEGER) AS value_line, p.table_no
FROM p JOIN ({FILE_METADATA_SQL}) m USING (source_file)"""

HARVEST_COUNTS_SQL = f"""
SELECT f.source_file, CAST(count(p.source_file) AS BIGINT) AS n_pairs
FROM report_files f LEFT JOIN ({HARVEST_PAIRS_SQL}) p USING (source_file) GROUP BY f.source_file"""

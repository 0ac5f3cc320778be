"""Check the approved company renames against what loaded documents declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpi_ledger.functions import filenames, periods
from kpi_ledger.functions.text import WS_RE2, strip_ws
from kpi_ledger.operators.normalize import with_canonical_company

# Texts are cut into words and the single characters between them. A name that touches no further
# letter or digit covers whole pieces.
WORD = r"[\p{L}\p{Nd}]+"
PIECE = rf"(?s){WORD}|."


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), 0)


def mentions(notes: DataFrame, names: DataFrame) -> DataFrame:
    """The ``names`` (``name``) that stand verbatim in each note (``source_file``, ``note_id``, ``note``), next to no
    letter or digit and not only inside a longer name.

    Every run of pieces as long as some name is looked up by equality, so the work grows with the text
    of the notes and never with notes times names.
    """
    # The distinct lengths of names: a few numbers, however many names there are.
    lengths = names.agg(F.array_sort(F.collect_set(F.size(_pieces(F.col("name")))))).first()[0]
    cut = notes.select("source_file", "note_id", _pieces(F.col("note")).alias("pieces"))
    starts = cut.select("source_file", "note_id", "pieces", F.posexplode("pieces").alias("first", "piece"))
    runs = starts.filter(strip_ws(F.col("piece")) != "").select(
        "source_file", "note_id", "pieces", "first", F.explode(F.lit(lengths).cast("array<int>")).alias("n"))
    after = F.col("first") + F.col("n")

    def is_word(position: Column) -> Column:
        return F.coalesce(F.get("pieces", position).rlike(WORD), F.lit(False))

    touches_word = is_word(F.col("first") - 1) | is_word(after)
    runs = runs.filter((after <= F.size("pieces")) & ~touches_word).select(
        "source_file", "note_id", "first", after.alias("after"),
        F.array_join(F.slice("pieces", F.col("first") + 1, F.col("n")), "").alias("name"))
    found = runs.join(names, "name", "left_semi")
    # A run lies inside a longer one if a run that begins no later reaches its end.
    earlier = (Window.partitionBy("source_file", "note_id").orderBy("first", F.desc("after"))
               .rowsBetween(Window.unboundedPreceding, -1))
    outer = found.withColumn("_reach", F.coalesce(F.max("after").over(earlier), F.lit(0)))
    return outer.filter(F.col("_reach") < F.col("after")).select("source_file", "note_id", "name").distinct()


DATED_MAP_SCHEMA = "reported_name string, canonical_company string, valid_from double"


def resolve_as_of(raw: DataFrame, dated_map: DataFrame) -> DataFrame:
    """Canonical company of each distinct ``source_file`` and ``company_name``, as names stood when the file was written.

    An entry of ``dated_map`` holds from the quarter ``valid_from`` (2025.25 is Q2 2025; null: ever since) until the
    name's next entry, so a name that another company takes over stands for the old one in old files. Of several
    entries for one quarter the greatest company counts. Names without an entry stand for themselves, and in
    files without a quarter only entries without one hold.

    The entries of a name, at most a few per quarter, are one array, so rows are joined once by name and never sorted.
    """
    entry = F.struct(F.col("valid_from"), F.col("canonical_company"))
    entries = dated_map.groupBy(F.col("reported_name").alias("company_name")).agg(
        F.sort_array(F.collect_set(entry)).alias("entries"))
    written_in = filenames.doc_period(F.col("source_file"))
    quarter = periods.period_sort(periods.period_year(written_in), periods.period_quarter(written_in))
    rows = raw.select("source_file", "company_name").distinct().withColumn("quarter", quarter)
    in_force = F.filter("entries", lambda e: e["valid_from"].isNull() | (e["valid_from"] <= F.col("quarter")))
    return rows.join(entries, "company_name", "left").select(
        "source_file", "company_name",
        F.coalesce(F.try_element_at(in_force, F.lit(-1))["canonical_company"], "company_name").alias("canonical_company"))


def entity_map_audit(raw: DataFrame, notes: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Renames that the map holds or a document declares, and which of the two is missing.

    A note declares a rename when it names a company that its own file reports on beside one that it
    doesn't. Similar names alone prove nothing.
    """
    rows = (raw.select("source_file", strip_ws(F.col("company_name")).alias("name")).filter(F.col("name") != "")
            .groupBy("source_file", "name").agg(F.count(F.lit(1)).alias("n")))
    counts = rows.groupBy("name").agg(F.sum("n").alias("n_rows"))
    # A file may hold several notes, and each stands for itself; repeated rows are one note.
    entity_notes = notes.filter(F.col("note_type") == "entity_notes").select(
        "source_file", "note", F.xxhash64("note").alias("note_id"))
    own = rows.select("source_file", "name")
    # Only notes that name a company of their own file can declare anything.
    telling = entity_notes.join(own, (entity_notes["source_file"] == own["source_file"])
                                & F.contains(entity_notes["note"], own["name"]), "left_semi")
    named = mentions(telling, counts.select("name"))
    reported = own.withColumn("_own", F.lit(True))
    named = named.join(reported, ["source_file", "name"], "left")
    successors = with_canonical_company(named.filter("_own"), entity_map, "name").select(
        "source_file", "note_id", "canonical_company").distinct()
    declared = (named.filter(F.col("_own").isNull()).select("source_file", "note_id", F.col("name").alias("reported_name"))
                .join(successors, ["source_file", "note_id"]).filter(F.col("reported_name") != F.col("canonical_company"))
                .groupBy("reported_name", "canonical_company").agg(F.count(F.lit(1)).alias("n_notes")))
    approved = entity_map.select("reported_name", "canonical_company", F.lit(True).alias("_approved"))
    pairs = declared.join(approved, ["reported_name", "canonical_company"], "full")
    status = (F.when(F.col("_approved").isNull(), "proposed").when(F.col("n_notes").isNull(), "undeclared")
              .otherwise("approved"))
    return (pairs.join(counts.withColumnRenamed("name", "reported_name"), "reported_name", "left")
            .select("reported_name", "canonical_company", status.alias("status"),
                    F.coalesce("n_notes", F.lit(0)).alias("n_notes"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")))


# The audit as DuckDB SQL that compares every note with every name, used to test the Spark plan. A name
# is struck from the notes once the longer names around it are.
ENTITY_MAP_AUDIT_SQL = rf"""
WITH r AS (SELECT source_file, regexp_replace(company_name, '^{WS_RE2}+|{WS_RE2}+$', '', 'g') AS name
           FROM raw_extractions),
names AS (SELECT name, count(*) AS n_rows FROM r WHERE name <> '' GROUP BY name),
hits AS (
  SELECT d.source_file, n.name, i AS s, i + length(n.name) AS e
  FROM (SELECT DISTINCT source_file, note FROM document_notes WHERE note_type = 'entity_notes') d
  JOIN names n ON contains(d.note, n.name), unnest(range(1, length(d.note) + 1)) t(i)
  WHERE substr(d.note, i, length(n.name)) = n.name
    AND NOT regexp_matches(CASE WHEN i > 1 THEN substr(d.note, i - 1, 1) ELSE '' END, '[\p{{L}}\p{{Nd}}]')
    AND NOT regexp_matches(substr(d.note, i + length(n.name), 1), '[\p{{L}}\p{{Nd}}]')),
m AS (SELECT DISTINCT source_file, name FROM hits h
      WHERE NOT EXISTS (SELECT 1 FROM hits o WHERE o.source_file = h.source_file AND o.s <= h.s AND o.e >= h.e
                        AND o.e - o.s > h.e - h.s)),
own AS (SELECT * FROM m WHERE (source_file, name) IN (SELECT (source_file, name) FROM r)),
declared AS (
  SELECT m.name AS reported_name, coalesce(e.canonical_company, own.name) AS canonical_company,
         count(DISTINCT m.source_file) AS n_notes
  FROM m JOIN own USING (source_file) LEFT JOIN entity_map e ON e.reported_name = own.name
  WHERE (m.source_file, m.name) NOT IN (SELECT (source_file, name) FROM own)
    AND m.name <> coalesce(e.canonical_company, own.name)
  GROUP BY ALL)
SELECT reported_name, canonical_company,
       CASE WHEN e.ok IS NULL THEN 'proposed' WHEN d.n_notes IS NULL THEN 'undeclared' ELSE 'approved' END AS status,
       coalesce(d.n_notes, 0) AS n_notes, coalesce(n.n_rows, 0) AS n_rows
FROM declared d FULL JOIN (SELECT *, true AS ok FROM entity_map) e USING (reported_name, canonical_company)
LEFT JOIN names n ON n.name = reported_name"""

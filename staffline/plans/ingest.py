"""Ingestion of raw HR extract lines: typing, quarantine, manager-id repair,
merging into the roster, reconciliation and inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions import dates, numbers, text
from staffline.schema import (EXTRACT_KEY, EXTRACT_PAYLOAD_COLUMNS,
                              ROSTER_COLUMNS, ROSTER_TYPES, TYPED_EXTRACT_COLUMNS)

# Columns whose text must parse, with the parser for each.
_INT_TYPES = {T.IntegerType: "int", T.LongType: "bigint"}


def _parser(name: str):
    dtype = ROSTER_TYPES[name]
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return lambda c: numbers.parse_integer(c, _INT_TYPES[type(dtype)])
    if isinstance(dtype, T.DecimalType):
        return lambda c: numbers.parse_money(c, dtype.precision, dtype.scale)
    if isinstance(dtype, T.DoubleType):
        return numbers.parse_double
    if isinstance(dtype, T.DateType):
        if name == "DOB":
            return lambda c: dates.move_future_back(dates.parse_flexible_date(c))
        return dates.parse_flexible_date
    return None


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (source_file, line_number); repeated deliveries collapse.

    Copies of a line are identical, so whichever copy survives is the line.
    """
    return raw.dropDuplicates(EXTRACT_KEY)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed canonical columns plus ``bad_columns``, the sorted names of the
    columns whose non-blank text failed to parse (empty when the line is clean).

    Three projections of built-in expressions, so typing stays in generated
    code with no Python in the loop: blank text becomes NULL first, each
    column is parsed from that once, and the failure list compares the two.
    Keeping the stages apart keeps every expression small, because a stage
    refers to the previous one's columns instead of repeating its work.
    """
    meta = ["source_file", "line_number", "extracted_at"]
    cleaned = lines.select(*meta, *[text.blank_to_null(F.col(n)).alias(n) for n in EXTRACT_PAYLOAD_COLUMNS])
    parsed_cols = []
    checked = []
    for name in ROSTER_COLUMNS:
        parse = _parser(name)
        if name == "Employee_Name":
            parsed_cols.append(text.flip_name(name).alias(name))
        elif parse is None:
            parsed_cols.append(F.col(name))
        else:
            parsed_cols.append(parse(F.col(name)).alias(f"_p_{name}"))
            checked.append(name)
    parsed = cleaned.select(*meta, *parsed_cols, *[F.col(n).alias(f"_raw_{n}") for n in checked])
    failures = [F.when(F.col(f"_raw_{n}").isNotNull() & F.col(f"_p_{n}").isNull(), F.lit(n))
                for n in checked]
    bad = F.array_sort(F.filter(F.array(*failures), lambda x: x.isNotNull()))
    return parsed.select(
        *meta,
        *[F.col(f"_p_{n}").alias(n) if n in checked else F.col(n) for n in ROSTER_COLUMNS],
        bad.alias("bad_columns"))


def manager_id_lookup(typed: DataFrame) -> DataFrame:
    """Manager names that appear with exactly one distinct non-NULL id.

    Distinct (name, id) pairs are formed first, so a manager named on a
    large share of lines shrinks to one row per task before the shuffle.
    """
    pairs = (typed.where(F.col("ManagerName").isNotNull() & F.col("ManagerID").isNotNull())
             .select("ManagerName", "ManagerID").distinct())
    return (pairs.groupBy("ManagerName")
            .agg(F.count(F.lit(1)).alias("_ids"), F.min("ManagerID").alias("_imputed_id"))
            .where(F.col("_ids") == 1)
            .select("ManagerName", "_imputed_id"))


def impute_manager_ids(typed: DataFrame, value: int | None = None,
                       lookup_source: DataFrame | None = None) -> DataFrame:
    """Fill NULL ManagerIDs.

    With ``value`` every NULL becomes that id. Otherwise a NULL is filled
    when the line's exact ManagerName has exactly one known id elsewhere,
    among the rows of ``lookup_source`` (default: ``typed`` itself).
    Only the lines missing an id meet the lookup; the rest pass through
    untouched, so the lookup join never sees the bulk of the table.
    """
    if value is not None:
        return typed.withColumn("ManagerID", F.coalesce(F.col("ManagerID"), F.lit(int(value)).cast("bigint")))
    columns = typed.columns
    missing = F.col("ManagerID").isNull() & F.col("ManagerName").isNotNull()
    complete = typed.where(~missing)
    repaired = (typed.where(missing)
                .join(manager_id_lookup(typed if lookup_source is None else lookup_source),
                      on="ManagerName", how="left")
                .withColumn("ManagerID", F.col("_imputed_id"))
                .select(*columns))
    return complete.unionByName(repaired)


def type_extract(raw: DataFrame, impute: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed canonical lines and quarantined lines of a raw extract.

    Returns ``(typed, quarantine)``. ``typed`` holds one row per distinct
    line that parsed cleanly, with the delivery metadata followed by the 29
    canonical columns; ``quarantine`` holds (source_file, line_number,
    bad_columns) for lines that did not.
    """
    parsed = parse_lines(distinct_lines(raw))
    clean = parsed.where(F.size("bad_columns") == 0).select(*TYPED_EXTRACT_COLUMNS)
    quarantine = parsed.where(F.size("bad_columns") > 0).select(
        "source_file", "line_number", "bad_columns")
    if impute:
        clean = impute_manager_ids(clean)
    return clean, quarantine


def type_csv_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed employee rows and records set aside, from ``read_csv_records``.

    A record is set aside whole, with its file, its text and the columns at fault, if it
    has more or fewer than 29 values (no columns at fault then) or a value that doesn't
    fit its column. Dates are yyyy-MM-dd or month/day/year. Blank values become NULL and
    everything else in a text is kept.
    """
    def typed(name):
        value, dtype = text.blank_to_null(F.col("values")[name]), ROSTER_TYPES[name]
        if isinstance(dtype, T.DateType):
            return dates.parse_flexible_date(value)
        if isinstance(dtype, T.DoubleType):
            return F.when(value == "NaN", F.lit(float("nan"))).otherwise(numbers.parse_double(value))
        parse = _parser(name)
        return parse(value) if parse else value

    rows = records.select("file", "text", "values", *[typed(n).alias(n) for n in ROSTER_COLUMNS])
    bad = F.filter(F.array(*[F.when((F.col("values")[n] != "") & F.col(n).isNull(), F.lit(n)) for n in ROSTER_COLUMNS]),
                   lambda name: name.isNotNull())
    rows = rows.withColumn("bad_columns", bad)
    fits = F.col("values").isNotNull() & (F.size("bad_columns") == 0)
    return rows.where(fits).select(*ROSTER_COLUMNS), rows.where(~fits).select("file", "text", "bad_columns")


def latest_records(typed: DataFrame) -> DataFrame:
    """Per EmpID, the line with the latest extracted_at (ties: greatest
    source_file, then line_number), in the 29 canonical columns.

    A max over a struct led by the ordering fields is an ordinary
    aggregation: each task keeps one candidate per EmpID before the
    shuffle, so even an EmpID re-sent on a huge number of lines moves one
    row per task.
    """
    payload = [c for c in ROSTER_COLUMNS if c != "EmpID"]
    best = (typed.where(F.col("EmpID").isNotNull())
            .groupBy("EmpID")
            .agg(F.max(F.struct("extracted_at", "source_file", "line_number", *payload)).alias("_r")))
    return best.select("EmpID", *[F.col("_r")[c].alias(c) for c in payload]).select(*ROSTER_COLUMNS)


def upsert_roster(roster: DataFrame, typed: DataFrame) -> DataFrame:
    """Replace every roster row of an EmpID seen in the typed extract with
    that EmpID's latest record; other roster rows are kept as they are."""
    latest = latest_records(typed)
    kept = roster.join(latest.select("EmpID"), on="EmpID", how="left_anti")
    return kept.select(*ROSTER_COLUMNS).unionByName(latest)


def load_reconciliation(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Announced against landed lines per extract file.

    Lines are reduced to distinct (file, line) pairs with their copy counts
    first, then to one row per file; only then do they meet the manifest.
    """
    per_line = raw.groupBy("source_file", "line_number").agg(F.count(F.lit(1)).alias("_copies"))
    landed = per_line.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("landed_rows"),
        F.count("line_number").alias("distinct_lines"))
    joined = manifest.select("source_file", "expected_rows").join(landed, "source_file", "full_outer")
    return joined.select(
        "source_file",
        F.col("expected_rows").cast("bigint"),
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        (F.coalesce(F.col("distinct_lines"), F.lit(0)) - F.col("expected_rows")).cast("bigint")
        .alias("difference"),
        F.when(F.coalesce(F.col("distinct_lines"), F.lit(0)) == F.col("expected_rows"), F.lit("PASS"))
        .otherwise(F.lit("FAIL")).alias("status"))


def resend_request(manifest: DataFrame, landed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Runs of lines that senders must deliver again: ``lost`` ones, announced but not
    landed, and ``rejected`` ones, landed but not typed.

    Announced lines are 2 to ``expected_rows`` + 1. Gaps are read off the lines that did
    land, between the header and the line after the last one, so that a file that is missing
    whole costs two rows, not one for each of its lines.
    """
    last = F.col("expected_rows") + 1
    present = (landed.select("source_file", "line_number").join(manifest.select("source_file", "expected_rows"), "source_file")
               .where((F.col("line_number") >= 2) & (F.col("line_number") <= last)).select("source_file", "line_number").distinct())
    ends = manifest.select("source_file", F.explode(F.array(F.lit(1).cast("long"), last + 1)).alias("line_number"))
    in_file = Window.partitionBy("source_file").orderBy("line_number")
    lost = (present.unionByName(ends).withColumn("next", F.lead("line_number").over(in_file)).where("next > line_number + 1")
            .select("source_file", (F.col("line_number") + 1).alias("first_line"), (F.col("next") - 1).alias("last_line"),
                    F.lit("lost").alias("reason")))
    rejected = (quarantine.select("source_file", "line_number").distinct()
                .withColumn("run", F.col("line_number") - F.row_number().over(in_file)).groupBy("source_file", "run")
                .agg(F.min("line_number").alias("first_line"), F.max("line_number").alias("last_line"))
                .select("source_file", "first_line", "last_line", F.lit("rejected").alias("reason")))
    return (lost.unionByName(rejected).join(manifest.select("source_file", "sender_system"), "source_file", "left")
            .select("source_file", "first_line", "last_line", (F.col("last_line") - F.col("first_line") + 1).alias("line_count"),
                    "reason", "sender_system"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-NULL count and NULL count of every column, from one aggregation."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null_count"),
                              (F.col("_n") - F.col(f"_c{i}")).alias("null_count"))
                     for i, f in enumerate(fields)])
    return agg.select(F.explode(rows).alias("p")).select("p.*")


def missing_manager_lines(raw: DataFrame) -> DataFrame:
    """Lines lacking a manager id, together with every line naming the same
    manager, as stored. The set of such names is small and distinct, so
    the semi-join keeps the lines where they are."""
    names = (raw.where(F.col("ManagerID").isNull() & F.col("ManagerName").isNotNull())
             .select("ManagerName").distinct())
    return (raw.join(names, on="ManagerName", how="left_semi")
            .select("source_file", "line_number", "EmpID", "ManagerName", "ManagerID"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once, identical in every column."""
    return (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source_file", "line_number", "copies"))

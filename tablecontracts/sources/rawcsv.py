"""Raw provider CSV files held as lines.

The raw store keeps each file as rows ``(file_name, line_no, line)``.  Line 1
of a file is its header.  These readers turn the store into rows the way a
CSV reader with a header would, and report what such a reader would skip,
guess or choke on: malformed lines, header drift, missing-value spellings,
unparseable numbers and inferred types.

Every reader is a line-parallel Spark job.  Headers (one row per file) are
measured and sent to the data lines, which are shuffled only if the headers
are too large for that.  Per-file statistics are grouped aggregates, combined
on each partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecontracts.functions.columns import normalize_name, normalize_name_col
from tablecontracts.functions.csvtext import (
    NULL_TOKENS,
    clean_line,
    is_decimal_text,
    is_integer_text,
    is_well_formed,
    null_if_token,
    parse_decimal,
    parse_integer,
    split_fields,
)
from tablecontracts.functions.salting import join_per_key

# The 22 provider columns, spelled and ordered as the annual file has them.
PROVIDER_COLUMNS = (
    "Rndrng_NPI", "Rndrng_Prvdr_Last_Org_Name", "Rndrng_Prvdr_First_Name",
    "Rndrng_Prvdr_MI", "Rndrng_Prvdr_Crdntls", "Rndrng_Prvdr_Gndr",
    "Rndrng_Prvdr_Ent_Cd", "Rndrng_Prvdr_St1", "Rndrng_Prvdr_City",
    "Rndrng_Prvdr_State_Abrvtn", "Rndrng_Prvdr_Zip5", "Rndrng_Prvdr_Type",
    "Rndrng_Prvdr_Mdcr_Prtcptg_Ind", "Tot_HCPCS_Cds", "Tot_Benes", "Tot_Srvcs",
    "Tot_Sbmtd_Chrg", "Tot_Mdcr_Alowd_Amt", "Tot_Mdcr_Pymt_Amt",
    "Tot_Mdcr_Stdzd_Amt", "Bene_Avg_Age", "Bene_Avg_Risk_Scre",
)
# Two more columns some monthly files carry.
EXTRA_COLUMNS = ("rndrng_prvdr_cntry", "rndrng_prvdr_ruca")
# Output columns of a scan: the provider columns (normalized) and the extras.
SCAN_COLUMNS = tuple(c.lower() for c in PROVIDER_COLUMNS) + EXTRA_COLUMNS

# Declared types of the typed read; every other column stays text.
INTEGER_COLUMNS = ("tot_hcpcs_cds", "tot_benes")
DECIMAL_COLUMNS = (
    "tot_srvcs", "tot_sbmtd_chrg", "tot_mdcr_alowd_amt", "tot_mdcr_pymt_amt",
    "tot_mdcr_stdzd_amt", "bene_avg_age", "bene_avg_risk_scre",
)

OK = "ok"
BLANK = "blank"
UNCLOSED_QUOTE = "unclosed_quote"
FIELD_COUNT = "field_count"


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of CSV files on disk: file_name (the full path), line_no, line.

    Spark cuts large files into blocks.  A line's number is its place in its
    block plus the lines of the file's earlier blocks, so numbering moves one
    row per block and no lines.
    """
    # Only a line feed ends a line; a carriage return before it is dropped on parsing.
    rows = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    blocks = rows.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.struct("file_name", "block").alias("part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = join_per_key(rows.withColumn("part", F.struct("file_name", "block")), blocks, "part")
    return numbered.select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Clean every line and split well-formed ones into unquoted fields.

    Returns file_name, line_no, text, fields (null for a line with an
    unclosed quote).
    """
    text = clean_line(F.col("line"))
    return (lines.select("file_name", "line_no", text.alias("text"))
            .withColumn("fields", F.when(is_well_formed(F.col("text")),
                                         split_fields(F.col("text")))))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: raw header names, normalized names, field count."""
    h = split_lines(lines.where(F.col("line_no") == 1))
    return h.select(
        "file_name",
        F.col("fields").alias("raw_names"),
        F.transform("fields", normalize_name_col).alias("names"),
        F.when(F.col("fields").isNotNull(), F.size("fields")).alias("n_header"),
    ).dropDuplicates(["file_name"])


def classified_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines with their file's header and a status.

    status is ``ok``, ``unclosed_quote``, ``blank`` or ``field_count``; under a
    header that cannot be split no field count is right.
    ``heads`` may pass the header table (one row per file) with extra
    per-file columns, such as those of :func:`column_positions`.
    """
    data = split_lines(lines.where(F.col("line_no") > 1))
    joined = join_per_key(data, headers(lines) if heads is None else heads, "file_name")
    n = F.size("fields")
    status = (F.when(F.col("fields").isNull(), F.lit(UNCLOSED_QUOTE))
              .when(F.col("text") == "", F.lit(BLANK))
              .when(~n.eqNullSafe(F.col("n_header")), F.lit(FIELD_COUNT))
              .otherwise(F.lit(OK)))
    return joined.withColumn("status", status)


def kept_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines a reader turns into rows."""
    return classified_lines(lines, heads).where(F.col("status") == OK)


def _position_col(name: str) -> str:
    return f"__field_of_{name}"


def field_of(name: str) -> Column:
    """A line's text in a column whose position its file's header gave (see :func:`column_positions`)."""
    return F.get(F.col("fields"), F.col(_position_col(name)))


def field_of_is_missing(name: str) -> Column:
    """Whether a line's file has no such column."""
    return F.col(_position_col(name)) < 0


def column_positions(lines: DataFrame, columns: tuple[str, ...] = SCAN_COLUMNS) -> DataFrame:
    """:func:`headers` plus, per file, the 0-based field index of each column.

    A column the file lacks gets index -1, which reads as null.  Resolving
    names once per file keeps the per-line work to one array lookup per
    column.
    """
    pos = [(F.array_position("names", c) - 1).cast("int").alias(_position_col(c)) for c in columns]
    return headers(lines).select("*", *pos)


def scan_csv(lines: DataFrame) -> DataFrame:
    """Text rows keyed by file and line; null tokens read as missing.

    Columns are matched by normalized header name, so their order may differ
    between files; a column a file lacks is null.
    """
    kept = kept_lines(lines, column_positions(lines))
    cols = [null_if_token(field_of(c)).alias(c)
            for c in SCAN_COLUMNS]
    return kept.select("file_name", "line_no", *cols)


def type_text_columns(rows: DataFrame) -> DataFrame:
    """Pin the declared types: integers and decimals parsed, the rest text."""
    out = []
    for c in rows.columns:
        if c in INTEGER_COLUMNS:
            out.append(parse_integer(F.col(c)).alias(c))
        elif c in DECIMAL_COLUMNS:
            out.append(parse_decimal(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def scan_csv_typed(lines: DataFrame) -> DataFrame:
    """:func:`scan_csv` with declared types; the NPI stays text."""
    return type_text_columns(scan_csv(lines))


def header_cells(lines: DataFrame) -> DataFrame:
    """One row per file and header field: position, raw and normalized name."""
    return headers(lines).select(
        "file_name",
        F.posexplode(F.arrays_zip("raw_names", "names")).alias("p", "h"),
    ).select("file_name", (F.col("p") + 1).cast("int").alias("position"),
             F.col("h.raw_names").alias("raw_header"), F.col("h.names").alias("column_name"))


def data_cells(lines: DataFrame) -> DataFrame:
    """One row per kept data line and field: file, position, value as read."""
    return kept_lines(lines).select(
        "file_name", F.posexplode("fields").alias("p", "raw")
    ).select("file_name", (F.col("p") + 1).cast("int").alias("position"), "raw")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per file and header column, the type a whole-file read infers.

    bigint when every present value is integer text within 64 bits, else
    double when every present value is decimal text, else string; a column
    with no present value is string.
    """
    v = null_if_token(F.col("raw"))
    stats = data_cells(lines).groupBy("file_name", "position").agg(
        F.count(v).alias("present_count"),
        F.count(F.when(v.isNull(), 1)).alias("missing_count"),
        F.count(F.when(v.isNotNull() & ~is_integer_text(v), 1)).alias("not_integer"),
        F.count(F.when(v.isNotNull() & ~is_decimal_text(v), 1)).alias("not_decimal"),
    )
    cells = header_cells(lines)
    j = cells.join(stats, ["file_name", "position"], "left")
    present = F.coalesce(F.col("present_count"), F.lit(0))
    inferred = (F.when(present == 0, F.lit("string"))
                .when(F.col("not_integer") == 0, F.lit("bigint"))
                .when(F.col("not_decimal") == 0, F.lit("double"))
                .otherwise(F.lit("string")))
    return j.select(
        "file_name", "column_name", "position", inferred.alias("inferred_type"),
        present.cast("bigint").alias("present_count"),
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines a reader leaves out, with the reason."""
    c = classified_lines(lines).where(F.col("status") != OK)
    found = (F.when(F.col("status") == UNCLOSED_QUOTE, F.lit(None))
             .when(F.col("status") == BLANK, F.lit(0))
             .otherwise(F.size("fields")))
    return c.select("file_name", "line_no", F.col("status").alias("reason"),
                    F.col("n_header").cast("int").alias("expected_fields"),
                    found.cast("int").alias("found_fields"))


def schema_drift(lines: DataFrame, expected: tuple[str, ...] = PROVIDER_COLUMNS) -> DataFrame:
    """Each file's header against the expected columns, by normalized name."""
    found = (header_cells(lines).groupBy("file_name", "column_name")
             .agg(F.min_by(F.struct("position", "raw_header"), F.col("position")).alias("h"))
             .select("file_name", "column_name", F.col("h.position").alias("file_position"),
                     F.col("h.raw_header").alias("raw_header")))
    wanted = F.array(*[
        F.struct(F.lit(normalize_name(c)).alias("column_name"),
                 F.lit(i + 1).alias("expected_position"), F.lit(c).alias("expected_name"))
        for i, c in enumerate(expected)])
    exp = (headers(lines).select("file_name", F.inline(wanted)))
    j = found.join(exp, ["file_name", "column_name"], "full")
    both = F.col("file_position").isNotNull() & F.col("expected_position").isNotNull()
    return j.select(
        "file_name", "column_name",
        F.col("file_position").isNotNull().alias("in_file"),
        F.col("expected_position").isNotNull().alias("expected"),
        F.col("file_position").cast("int").alias("file_position"),
        F.col("expected_position").cast("int").alias("expected_position"),
        "raw_header",
        F.when(both, F.col("raw_header") != F.col("expected_name")).alias("respelled"),
    )


def null_token_counts(lines: DataFrame) -> DataFrame:
    """How often each missing-value spelling occurs, per file and column."""
    cells = data_cells(lines).where(F.col("raw").isin(list(NULL_TOKENS)))
    counts = cells.groupBy("file_name", "position", F.col("raw").alias("token")).agg(
        F.count(F.lit(1)).alias("field_count"))
    return (counts.join(header_cells(lines), ["file_name", "position"])
            .select("file_name", "column_name", "token", "field_count"))


def unparseable_values(lines: DataFrame) -> DataFrame:
    """Present values of declared numeric columns that do not parse."""
    rows = scan_csv(lines)
    checks = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                       (~is_integer_text(F.col(c))).alias("bad"))
              for c in INTEGER_COLUMNS]
    checks += [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                        (~is_decimal_text(F.col(c))).alias("bad"))
               for c in DECIMAL_COLUMNS]
    cells = rows.select("file_name", F.inline(F.array(*checks)))
    return (cells.where(F.col("value").isNotNull() & F.col("bad"))
            .groupBy("file_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def landing_status(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """One status row per file named in the manifest or the raw store."""
    ann = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("byte_count").alias("byte_count"),
        F.max("expected_bytes").alias("expected_bytes"),
    )
    held = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("bytes_in_lines"),
    )
    j = ann.join(held, "file_name", "full")
    status = (F.when(F.col("announcements").isNull(), F.lit("unannounced"))
              .when(F.col("expected_bytes").isNull(), F.lit("unverified"))
              .when(F.col("byte_count") == F.col("expected_bytes"), F.lit("complete"))
              .when(F.col("byte_count") < F.col("expected_bytes"), F.lit("incomplete"))
              .otherwise(F.lit("oversize")))
    return j.select(
        "file_name",
        F.coalesce(F.col("announcements"), F.lit(0)).cast("bigint").alias("announcements"),
        "first_landed_at", "byte_count", "expected_bytes",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("bytes_in_lines"), F.lit(0)).cast("bigint").alias("bytes_in_lines"),
        status.alias("status"),
    )


def complete_files(landed: DataFrame) -> DataFrame:
    """Files with an announcement whose size matches, or none announced.

    One row per file with its earliest landing time among all announcements.
    """
    ok = (F.col("expected_bytes").isNull()) | (F.col("byte_count") == F.col("expected_bytes"))
    return landed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.max(ok).alias("complete"),
    ).where(F.col("complete")).drop("complete")


# A monthly release label: four-digit year, dash, two-digit month 01-12.
RELEASE_LABEL = r'^[0-9]{4}-(0[1-9]|1[0-2])\z'


def release_gaps(landed: DataFrame) -> DataFrame:
    """Monthly releases per year that are missing, incomplete or landed out of order.

    Each year lists its months from January up to the latest release
    announced for it (later months are not due yet).  A month is ``missing``
    with no announcement, ``incomplete`` when none of its files landed
    complete, ``out_of_order`` when it first landed before a release of an
    earlier month of the same year did, and ``ok`` otherwise.  Labels that are
    not ``YYYY-MM`` are listed once each as ``unparseable``.

    The manifest is grouped to one row per release before anything else, so
    the month grid and the running maximum over earlier months (a window
    partitioned by year) hold at most twelve rows per year.
    """
    good = F.col("release").rlike(RELEASE_LABEL)
    ok = F.col("expected_bytes").isNull() | (F.col("byte_count") == F.col("expected_bytes"))
    parsed = landed.select(
        "release", "file_name", "landed_at",
        F.when(good, F.substring("release", 1, 4).cast("int")).alias("year"),
        F.when(good, F.substring("release", 6, 2).cast("int")).alias("month"),
        F.when(ok, F.col("file_name")).alias("complete_file"),
    )
    per_release = parsed.groupBy("year", "month", "release").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct("complete_file").alias("complete_files"),
        F.min("landed_at").alias("first_landed_at"),
    )
    known = per_release.where(F.col("year").isNotNull())
    grid = (known.groupBy("year").agg(F.max("month").alias("last_month"))
            .select("year", F.explode(F.sequence(F.lit(1), F.col("last_month"))).alias("month")))
    months = grid.join(known.drop("release"), ["year", "month"], "left")
    earlier = (Window.partitionBy("year").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, -1))
    months = months.withColumn("latest_earlier_landing", F.max("first_landed_at").over(earlier))
    announced = F.coalesce(F.col("announcements"), F.lit(0))
    status = (F.when(announced == 0, F.lit("missing"))
              .when(F.col("complete_files") == 0, F.lit("incomplete"))
              .when(F.col("first_landed_at") < F.col("latest_earlier_landing"), F.lit("out_of_order"))
              .otherwise(F.lit("ok")))
    dated = months.select(
        "year", "month", F.format_string("%04d-%02d", "year", "month").alias("release"),
        announced.cast("bigint").alias("announcements"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.col("complete_files"), F.lit(0)).cast("bigint").alias("complete_files"),
        "first_landed_at", "latest_earlier_landing", status.alias("status"))
    odd = per_release.where(F.col("year").isNull()).select(
        "year", "month", "release", F.col("announcements").cast("bigint"),
        F.col("files").cast("bigint"), F.col("complete_files").cast("bigint"), "first_landed_at",
        F.lit(None).cast("timestamp").alias("latest_earlier_landing"),
        F.lit("unparseable").alias("status"))
    return dated.unionByName(odd)

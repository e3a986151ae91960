"""Files landed in the inbound drop: checks, re-deliveries and CSV parsing.

Landed files arrive as two tables: ``landing_files`` (file_id, file_name,
byte_size, received_at) and ``landing_lines`` (file_id, line_no, line).  A
file's kind comes from its header line, not its name.

Everything here is a per-file aggregate or a per-line projection, so a huge
file is handled by partial aggregation and by line-level parallelism; no
file's lines are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import CUSTOMER_COLUMNS, MISSING_TOKENS, ORDER_COLUMNS
from orderlens.functions import (
    is_missing,
    normalize_status,
    null_if_missing,
    parse_amount,
    parse_date,
    split_csv_line,
    strip_carriage_return,
)

ORDER_HEADER = ",".join(ORDER_COLUMNS)
CUSTOMER_HEADER = ",".join(CUSTOMER_COLUMNS)


def _text(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (one trailing carriage return removed) and ``is_blank``."""
    text = strip_carriage_return("line")
    return lines.select("file_id", "line_no", "line", text.alias("text"), (text == "").alias("is_blank"))


def file_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed file: header, kind, line counts, verdict and content fingerprint.

    Columns: file_id, file_name, received_at, header, kind ('orders',
    'customers' or null), n_lines, data_lines, verdict ('zero_byte',
    'header_only' or 'ok') and the fingerprint columns.  The fingerprint is an
    order-aware content hash summed over lines (two independent hashes, the
    line count and the total length), so equal files have equal fingerprints
    and it is computed with partial aggregation.
    """
    t = _text(lines)
    line_key = F.concat_ws("\u0001", F.col("line_no").cast("string"), F.col("line"))
    per_file = t.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_no") > 1) & ~F.col("is_blank")).alias("data_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("header"),
        F.sum(F.xxhash64(line_key).cast("decimal(38,0)")).alias("_fp_xx"),
        F.sum(F.hash(line_key).cast("bigint")).alias("_fp_mm"),
        F.sum(F.length("line").cast("bigint")).alias("_fp_len"),
    )
    joined = files.join(per_file, "file_id", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        "file_name",
        "received_at",
        "header",
        F.when(F.col("header") == ORDER_HEADER, F.lit("orders"))
        .when(F.col("header") == CUSTOMER_HEADER, F.lit("customers"))
        .alias("kind"),
        n_lines.alias("n_lines"),
        data_lines.alias("data_lines"),
        F.when(n_lines == 0, F.lit("zero_byte"))
        .when(data_lines == 0, F.lit("header_only"))
        .otherwise(F.lit("ok"))
        .alias("verdict"),
        "_fp_xx",
        "_fp_mm",
        "_fp_len",
    )


def input_guard(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Verdict per landed file: 'zero_byte' (no lines), 'header_only' (no data line) or 'ok'."""
    return file_summary(files, lines).select("file_id", "file_name", "verdict", "data_lines")


def mark_redeliveries(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """``summary`` with ``resend``: the file repeats an earlier accepted file line by line.

    Only files with verdict 'ok' are compared; "earlier" orders by
    received_at, then file_id.  Files with equal fingerprints form a group
    whose earliest file is the original; every later file is then checked
    line by line against that original only (never all pairs), so the
    result is exact.
    """
    ok = summary.where(F.col("verdict") == "ok")
    fp = ["_fp_xx", "_fp_mm", "_fp_len", "n_lines"]
    first = Window.partitionBy(*fp).orderBy("received_at", "file_id")
    ranked = ok.select("file_id", *fp, F.first("file_id").over(first).alias("original_id"))
    candidates = ranked.where(F.col("file_id") != F.col("original_id")).select(
        "file_id", "original_id", "n_lines"
    )
    # Candidate lines against the original's line with the same number.
    cand_lines = lines.join(candidates.select("file_id", "original_id"), "file_id").select(
        "file_id", "original_id", "line_no", F.col("line").alias("_cand_line")
    )
    originals = candidates.select(F.col("original_id").alias("file_id")).distinct()
    orig_lines = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_id"), "line_no", F.col("line").alias("_orig_line")
    )
    compared = cand_lines.join(orig_lines, ["original_id", "line_no"], "left")
    matching = compared.groupBy("file_id").agg(
        F.count_if(F.col("_cand_line") == F.col("_orig_line")).alias("_equal_lines")
    )
    verified = candidates.join(matching, "file_id").where(
        F.col("_equal_lines") == F.col("n_lines")
    ).select("file_id", F.lit(True).alias("_resend"))
    return summary.join(verified, "file_id", "left").withColumn(
        "resend", F.coalesce(F.col("_resend"), F.lit(False))
    ).drop("_resend")


def parse_lines(
    lines: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Data lines split into fields, with their field count.

    Input: lines of files of one kind, with the file's ``header`` text
    attached.  Keeps lines after line 1 that are neither blank nor a repeat of
    the header.  Output: file_id, line_no, line, n_fields and one text column
    per name in ``columns`` (missing trailing fields and missing tokens are
    null).
    """
    t = lines.select(
        "file_id", "line_no", "line", "header", strip_carriage_return("line").alias("text")
    )
    data = t.where((F.col("line_no") > 1) & (F.col("text") != "") & (F.col("text") != F.col("header")))
    fields = split_csv_line("text")
    parsed = data.select("file_id", "line_no", "line", fields.alias("_fields"))
    return parsed.select(
        "file_id",
        "line_no",
        "line",
        F.size("_fields").alias("n_fields"),
        *[
            null_if_missing(F.try_element_at("_fields", F.lit(i + 1)), tokens).alias(c)
            for i, c in enumerate(columns)
        ],
    )


def _lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given files, with each file's header text."""
    return lines.join(files.select("file_id", "header"), "file_id")


def csv_scan(files: DataFrame, lines: DataFrame, kind: str = "orders") -> DataFrame:
    """Rows of every file of ``kind`` (re-deliveries included) with at most the header's field count."""
    columns = ORDER_COLUMNS if kind == "orders" else CUSTOMER_COLUMNS
    summary = file_summary(files, lines).where(F.col("kind") == kind)
    parsed = parse_lines(_lines_of(summary, lines), columns)
    return parsed.where(F.col("n_fields") <= len(columns)).select("file_id", "line_no", *columns)


def accepted_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Summary of every file with verdict, kind and re-delivery flag (see :func:`mark_redeliveries`)."""
    return mark_redeliveries(file_summary(files, lines), lines)


def ingest_lines(
    summary: DataFrame, lines: DataFrame, kind: str
) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and quarantined lines of the files of ``kind`` in a marked summary.

    Files are taken when their verdict is 'ok' and they are not
    re-deliveries.  Returns (accepted, quarantine): accepted has file_id,
    line_no and the header's columns; quarantine has file_id, line_no, line,
    n_fields and reason 'too_many_fields'.
    """
    columns = ORDER_COLUMNS if kind == "orders" else CUSTOMER_COLUMNS
    taken = summary.where((F.col("kind") == kind) & (F.col("verdict") == "ok") & ~F.col("resend"))
    parsed = parse_lines(_lines_of(taken, lines), columns)
    accepted = parsed.where(F.col("n_fields") <= len(columns)).select("file_id", "line_no", *columns)
    quarantine = parsed.where(F.col("n_fields") > len(columns)).select(
        "file_id", "line_no", "line", "n_fields", F.lit("too_many_fields").alias("reason")
    )
    return accepted, quarantine


def file_quality_counts(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-file line counts: blank lines, repeated headers and lines with too many fields."""
    t = lines.join(summary.select("file_id", "header", "kind"), "file_id").select(
        "file_id", "line_no", "line", "header", "kind", strip_carriage_return("line").alias("text")
    )
    later = t.where(F.col("line_no") > 1)
    width = F.when(F.col("kind") == "orders", F.lit(len(ORDER_COLUMNS))).when(
        F.col("kind") == "customers", F.lit(len(CUSTOMER_COLUMNS))
    )
    is_blank = F.col("text") == ""
    is_header = F.col("text") == F.col("header")
    too_wide = ~is_blank & ~is_header & (F.size(split_csv_line("text")) > width)
    return later.groupBy("file_id").agg(
        F.count_if(is_blank).alias("blank_lines"),
        F.count_if(~is_blank & is_header).alias("header_repeats"),
        F.count_if(F.coalesce(too_wide, F.lit(False))).alias("too_wide"),
    )


def file_quality(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: verdict, re-delivery, and how its lines were treated.

    blank_lines, header_repeats and quarantined (too many fields) describe
    every file's lines after line 1; accepted counts the remaining lines of a
    file that is ingested (verdict 'ok', a known kind, not a re-delivery) and
    is 0 otherwise.  For ingested order files, unidentified counts accepted
    rows missing both ids, and bad_dates, bad_amounts and unknown_status count
    kept rows whose non-missing date, amount or status text does not parse.
    """
    return file_quality_of(accepted_files(files, lines), lines)


def file_quality_of(summary: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`file_quality` for a summary already marked with ``resend``."""
    counts = file_quality_counts(summary, lines)
    ingested = (F.col("verdict") == "ok") & ~F.col("resend") & F.col("kind").isNotNull()

    orders, _ = ingest_lines(summary, lines, "orders")
    unidentified = is_missing(F.col("order_id")) & is_missing(F.col("customer_id"))
    kept = ~unidentified
    order_counts = orders.groupBy("file_id").agg(
        F.count_if(unidentified).alias("unidentified"),
        F.count_if(kept & ~is_missing(F.col("order_date")) & parse_date(F.col("order_date")).isNull())
        .alias("bad_dates"),
        F.count_if(kept & ~is_missing(F.col("amount")) & parse_amount(F.col("amount")).isNull())
        .alias("bad_amounts"),
        F.count_if(kept & ~is_missing(F.col("status")) & normalize_status(F.col("status")).isNull())
        .alias("unknown_status"),
    )
    out = summary.join(counts, "file_id", "left").join(order_counts, "file_id", "left")
    zero = F.lit(0).cast("bigint")

    def n(c: str) -> F.Column:
        return F.coalesce(F.col(c), zero)

    accepted = F.when(
        ingested,
        F.col("n_lines") - 1 - n("blank_lines") - n("header_repeats") - n("too_wide"),
    ).otherwise(zero)
    return out.select(
        "file_id",
        "verdict",
        "resend",
        n("blank_lines").alias("blank_lines"),
        n("header_repeats").alias("header_repeats"),
        n("too_wide").alias("quarantined"),
        F.greatest(accepted, zero).cast("bigint").alias("accepted"),
        n("unidentified").alias("unidentified"),
        n("bad_dates").alias("bad_dates"),
        n("bad_amounts").alias("bad_amounts"),
        n("unknown_status").alias("unknown_status"),
    )

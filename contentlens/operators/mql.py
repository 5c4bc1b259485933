"""Sales tracker sheets to MQL records.

A tracker export row is one whole sheet (an array of ragged string rows).
Header detection and column resolution are array expressions on that sheet
row; data rows are then exploded so records are parsed, deduplicated and
matched to leads in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import asset_type, trim_whitespace

MQL_COLUMNS = ("brand", "email", "name", "company", "status", "owner", "matched_lead", "created_at", "raw")


def _lower_trim(c: Column) -> Column:
    return F.lower(trim_whitespace(c))


def locate_headers(tracker_export: DataFrame, aliases=rules.TRACKER_FIELD_ALIASES,
                   scan_rows: int = rules.TRACKER_HEADER_SCAN_ROWS) -> DataFrame:
    """Per sheet: the header row (first of the top ``scan_rows`` with an 'email' cell),
    the header cells and the column of each field (null when no alias matches).

    Copies of a sheet collapse to one. Each field takes its first alias that is
    a substring of a lower-cased, trimmed header cell, at the leftmost such cell.
    """
    sheets = tracker_export.dropDuplicates(["brand", "sheet_id"])
    marks = F.transform(
        F.slice(F.col("values"), 1, scan_rows),
        lambda row, i: F.when(F.exists(row, lambda c: _lower_trim(c).contains("email")), i))
    header_row = F.get(F.filter(marks, lambda x: x.isNotNull()), 0)
    located = sheets.select("brand", "sheet_id", "values", header_row.alias("header_row"))
    header = F.get(F.col("values"), F.col("header_row"))
    located = located.withColumn("header", header)

    def leftmost(alias: str) -> Column:
        hits = F.transform(F.col("header"), lambda c, i: F.when(_lower_trim(c).contains(alias), i))
        return F.get(F.filter(hits, lambda x: x.isNotNull()), 0)

    fields = [F.coalesce(*[leftmost(a) for a in names]).alias(field) for field, names in aliases]
    return located.select("brand", "sheet_id", "values", F.col("header_row").cast("int"), "header",
                          F.struct(*fields).alias("columns"))


def tracker_header_map(located: DataFrame, aliases=rules.TRACKER_FIELD_ALIASES) -> DataFrame:
    """One row per sheet and resolved field; a sheet without a header gets one 'error' row."""
    entries = F.array(*[F.struct(F.lit(field).alias("field"),
                                 F.col("columns")[field].cast("int").alias("column_index"))
                        for field, _ in aliases])
    found = (located.where(F.col("header_row").isNotNull())
             .select("brand", "sheet_id", "header_row", F.explode(entries).alias("e"))
             .where(F.col("e.column_index").isNotNull())
             .select("brand", "sheet_id", "header_row", "e.field", "e.column_index"))
    missing = (located.where(F.col("header_row").isNull())
               .select("brand", "sheet_id", F.lit(None).cast("int").alias("header_row"),
                       F.lit("error").alias("field"), F.lit(None).cast("int").alias("column_index")))
    return found.unionByName(missing)


def sheets_without_header(live: DataFrame, archived: DataFrame,
                          scan_rows: int = rules.TRACKER_HEADER_SCAN_ROWS) -> DataFrame:
    """Sheets with rows of which none of the first ``scan_rows`` has a cell with 'email' in it."""
    sheets = (live.withColumn("source", F.lit("tracker_export"))
              .unionByName(archived.withColumn("source", F.lit("tracker_archive")))
              .dropDuplicates(["brand", "source", "sheet_id"]))
    is_header = F.exists(F.slice("values", 1, scan_rows), lambda row: F.coalesce(F.exists(
        row, lambda cell: F.lower(F.coalesce(cell, F.lit(""))).contains("email")), F.lit(False)))
    return sheets.where((F.size("values") > 0) & ~is_header).select(
        "brand", "source", "sheet_id", "tab_title", F.size("values").alias("row_count"),
        F.lit(f"no header row with 'email' in the first {scan_rows} rows").alias("error"))


def _cell(cells: Column, index: Column) -> Column:
    value = trim_whitespace(F.get(cells, index))
    return F.when(value != "", value)


def _raw_map(header: Column, cells: Column) -> Column:
    """Header text to trimmed cell value; a repeated header keeps its last column."""
    keys = F.transform(header, lambda h: F.coalesce(trim_whitespace(h), F.lit("")))
    entries = F.transform(keys, lambda k, i: F.struct(k.alias("key"), _cell(cells, i).alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                   lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def tracker_records(located: DataFrame) -> DataFrame:
    """Data rows below each header with a parsed email (rows without one are dropped)."""
    rows = (located.where(F.col("header_row").isNotNull())
            .select("brand", "sheet_id", "header_row", "header", "columns",
                    F.posexplode("values").alias("row_no", "cells"))
            .where(F.col("row_no") > F.col("header_row")))
    cols = F.col("columns")
    found = F.regexp_extract_all(F.coalesce(_cell(F.col("cells"), cols["email"]), F.lit("")),
                                 F.lit(rules.TRACKER_EMAIL_REGEX), 0)
    email = F.lower(F.element_at(found, -1))
    out = rows.select(
        "brand", "sheet_id", "row_no",
        F.when(F.size(found) > 0, email).alias("email"),
        *[_cell(F.col("cells"), cols[f]).alias(f) for f in ("name", "company", "status", "owner")],
        _raw_map(F.col("header"), F.col("cells")).alias("raw"),
    )
    return out.where(F.col("email").isNotNull())


def mql_records(records: DataFrame, leads: DataFrame, as_of: datetime = rules.AS_OF) -> DataFrame:
    """One MQL per (brand, email): the last row wins (highest sheet, then row), flagged
    when any lead of the brand has the email."""
    latest = records.groupBy("brand", "email").agg(
        F.max_by(F.struct("name", "company", "status", "owner", "raw"),
                 F.struct("sheet_id", "row_no")).alias("r"))
    lead_emails = leads.select("brand", "email").distinct().withColumn("matched_lead", F.lit(True))
    out = latest.join(lead_emails, ["brand", "email"], "left")
    return out.select("brand", "email", "r.name", "r.company", "r.status", "r.owner",
                      F.coalesce(F.col("matched_lead"), F.lit(False)).alias("matched_lead"),
                      F.lit(as_of).cast("timestamp").alias("created_at"), "r.raw")


def converted(status: str | Column, markers=rules.CONVERTED_STATUS_MARKERS) -> Column:
    s = F.lower(F.col(status) if isinstance(status, str) else status)
    cond = None
    for m in markers:
        c = s.contains(m)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def mql_summary(mqls: DataFrame) -> DataFrame:
    """Per brand: MQL total, matched to a lead, converted (by status markers)."""
    return mqls.groupBy("brand").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("matched_lead")).alias("matched"),
        F.count_if(converted("status")).alias("converted"))


def mql_first_leads(mqls: DataFrame, leads: DataFrame) -> DataFrame:
    """For every MQL that also sent a form: the first lead with its email, and what it asked for."""
    first = F.min(F.struct(F.col("received_at").isNull().alias("undated"), "received_at", "id", "description"))
    by_email = leads.groupBy("brand", "email").agg(F.count(F.lit(1)).alias("leads"), first.alias("first"),
                                                   F.max("received_at").alias("last_lead_at"))
    return mqls.join(by_email, ["brand", "email"]).select(
        "brand", "email", "company", "status", converted("status").alias("converted"), "leads",
        F.col("first.id").alias("lead_id"), F.col("first.received_at").alias("first_lead_at"),
        F.col("first.description").alias("description"), asset_type("first.description").alias("asset_type"), "last_lead_at")


def account_interest(leads: DataFrame, mqls: DataFrame, brands: DataFrame) -> DataFrame:
    """Companies by mail domain: people in leads and MQL records, what they asked for and what came of it.

    Genuine leads with an address count; a brand's own domain is left out.
    """
    asked = leads.where((F.col("segment") == "Genuine") & (F.col("domain") != "")).select(
        "brand", "domain", "email", asset_type("description").alias("asset_type"), "received_at",
        F.lit(True).alias("is_lead"), F.lit(False).alias("is_converted"))
    worked = mqls.select(
        "brand", F.substring_index("email", "@", -1).alias("domain"), "email", F.lit(None).cast("string").alias("asset_type"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(False).alias("is_lead"), converted("status").alias("is_converted"))
    return (asked.unionByName(worked).join(brands.select("brand", "domain"), ["brand", "domain"], "left_anti")
            .groupBy("brand", "domain")
            .agg(F.count_distinct("email").alias("people"), F.count_if("is_lead").alias("leads"),
                 F.sort_array(F.collect_set("asset_type")).alias("asset_types"),
                 F.min("received_at").alias("first_lead_at"), F.max("received_at").alias("last_lead_at"),
                 F.count_if(~F.col("is_lead")).alias("mqls"), F.count_if("is_converted").alias("converted")))

"""Character references decoded in Spark, compared with Python's own decoder."""

from __future__ import annotations

import html
import os
from html.entities import html5

from pyspark.sql import functions as F

from contentlens.functions.references import unescape_html
from contentlens.plans import reports

NUMBERS = [*range(0x120), 0xD7FF, 0xD800, 0xDFFF, 0xE000, 0xFDCF, 0xFDD0, 0xFDEF, 0xFDF0, 0xFFFD, 0xFFFE, 0xFFFF, 0x1F600,
           0x1FFFE, 0x2FFFF, 0x10FFFD, 0x10FFFF, 0x110000, 99999999, 10 ** 12, 10 ** 30]


def decoded(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r["d"] for r in rows.select("i", unescape_html("t").alias("d")).orderBy("i").collect()]


def test_references_match_python(spark):
    texts = [f"a&{name} b&{name.rstrip(';')}c&{name}" for name in html5]
    texts += [f"x&#{n};&#{n} &#0{n}z" for n in NUMBERS] + [f"x&#x{n:x};&#X{n:X}g&#x00{n:X}" for n in NUMBERS]
    texts += ["", "&", "&&", "a & b", "&;", "&#;", "&#x;", "&#xg;", "&unknown;", "&notit;", "&notin;", "&ampamp;", "&amp;lt;", "&\U0001F600;",
              "&" + "a" * 40 + ";", "&lt" + "b" * 40, "a&amp", "\n&nbsp;\n&copy2024", "&" * 5000 + "amp;"]
    assert decoded(spark, texts) == [html.unescape(t) for t in texts]
    assert decoded(spark, [None]) == [None]


def test_page_text_needs_no_python(spark, tables_root):
    plan = reports.page_text(spark, os.path.join(tables_root, "odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_stored_pages_match_python(spark, tables_root):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(os.path.join(tables_root, folder, "crawled_pages.parquet")).where(F.col("html").isNotNull())
        for row in pages.select("html", unescape_html("html").alias("decoded")).collect():
            assert row["decoded"] == html.unescape(row["html"])

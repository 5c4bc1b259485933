"""Keyword research over stored vendor responses, crawled pages and review answers.

Responses are parsed as variants and each field is read on its own, so an odd
value gives null in that field alone. Malformed bodies are reported as errors
rather than dropped. Everything is keyed by request, so one job researches every keyword
request at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules, schemas
from contentlens.functions import is_blank, trim_whitespace
from contentlens.functions.text import is_json_object, visible_text, word_terms

SERP_ENDPOINT = "serp/organic"
DIFFICULTY_ENDPOINT = "keyword_difficulty"
VOLUME_ENDPOINT = "search_volume"
BULK_BACKLINKS_ENDPOINT = "backlinks/bulk_referring_domains"
REFERRERS_ENDPOINT = "backlinks/referring_domains"

ITEM_FIELDS = {
    "type": "string", "rank_group": "int", "title": "string", "url": "string", "domain": "string",
    "description": "string", "keyword": "string", "keyword_difficulty": "int", "search_volume": "bigint",
    "target": "string", "referring_domains": "bigint", "backlinks": "bigint", "rank": "int",
    "first_seen": "string", "is_lost": "boolean",
}
# Where a field is in an item, if not under its own name.
ITEM_PATHS = {"search_volume": "keyword_info.search_volume"}


def _field(value: Column | str, path: str, kind: str) -> Column:
    """The value at a JSON path of a variant; null if it is missing or does not fit ``kind``."""
    return F.try_variant_get(F.col(value) if isinstance(value, str) else value, f"$.{path}", kind)


def _parsed(body: str) -> Column:
    """The JSON object in a response's body, null if there is none."""
    return F.when(F.ltrim(body).startswith("{"), F.try_parse_json(body))


def _is_good(response: Column) -> Column:
    """Whether envelope and first task (if any) of a parsed response report success."""
    task = _field(response, "tasks[0]", "variant")
    task_ok = F.coalesce(_field(response, "tasks[0].status_code", "bigint") == rules.SEO_OK_STATUS, F.lit(False))
    good = (_field(response, "status_code", "bigint") == rules.SEO_OK_STATUS) & (task.isNull() | F.is_variant_null(task) | task_ok)
    return F.coalesce(good, F.lit(False))


def active_requests(requests: DataFrame) -> DataFrame:
    """Keyword requests whose keyword is not blank."""
    return requests.where(~is_blank("keyword"))


def seo_items(responses: DataFrame) -> DataFrame:
    """One row per result item of the response used for each (endpoint, request_key).

    The latest response that parses with envelope and first-task status 20000
    is used; if none does, the latest one, which yields a single error row.
    Equal fetch times are broken by a hash of the body, so the raw body never
    travels through the aggregation.
    """
    parsed = responses.select("endpoint", "request_key", "fetched_at", "body",
                              _parsed("body").alias("r"))
    ok, status = _is_good(F.col("r")), _field("r", "status_code", "bigint")
    error = (F.when(F.col("r").isNull(), F.lit("unparseable"))
             .when(F.coalesce(status != rules.SEO_OK_STATUS, F.lit(True)), _field("r", "status_message", "string"))
             .otherwise(_field("r", "tasks[0].status_message", "string")))
    scored = parsed.select(
        "endpoint", "request_key", "fetched_at", F.xxhash64("body").alias("body_hash"), ok.alias("ok"),
        F.when(~ok, error).alias("error"),
        _field("r", "tasks[0].result[0].items", "array<variant>").alias("items"),
    )
    chosen = scored.groupBy("endpoint", "request_key").agg(
        F.max_by(F.struct("ok", "error", "items"), F.struct("ok", "fetched_at", "body_hash")).alias("c"))
    good = (chosen.where(F.col("c.ok"))
            .select("endpoint", "request_key", F.posexplode("c.items").alias("pos", "item"))
            .select("endpoint", "request_key", (F.col("pos") + 1).cast("int").alias("item_no"),
                    F.lit(None).cast("string").alias("error"),
                    *[_field("item", ITEM_PATHS.get(f, f), kind).alias(f) for f, kind in ITEM_FIELDS.items()]))
    bad = chosen.where(~F.col("c.ok")).select(
        "endpoint", "request_key", F.lit(None).cast("int").alias("item_no"), F.col("c.error").alias("error"),
        *[F.lit(None).cast(good.schema[f].dataType).alias(f) for f in ITEM_FIELDS])
    return good.unionByName(bad)


def keyword_difficulties(responses: DataFrame, items: DataFrame) -> DataFrame:
    """``keyword`` and ``kd``: the known difficulty that was fetched last, whichever request it was fetched for."""
    fetched = (responses.where(F.col("endpoint") == DIFFICULTY_ENDPOINT).groupBy("endpoint", "request_key")
               .agg(F.max(F.when(_is_good(_parsed("body")), F.col("fetched_at"))).alias("fetched_at")))
    known = items.where((F.col("endpoint") == DIFFICULTY_ENDPOINT) & F.col("keyword_difficulty").isNotNull() & F.col("keyword").isNotNull())
    return (known.join(fetched, ["endpoint", "request_key"]).groupBy("keyword")
            .agg(F.max_by("keyword_difficulty", F.struct("fetched_at", "request_key", "item_no")).alias("kd")))


def _first_item_field(items: DataFrame, endpoint: str, field: str) -> DataFrame:
    rows = items.where((F.col("endpoint") == endpoint) & F.col("item_no").isNotNull())
    return rows.groupBy(F.col("request_key").alias("request_id")).agg(F.min_by(field, "item_no").alias(field))


def keyword_metrics(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Difficulty and search volume per non-blank keyword request, null when unknown."""
    kd = _first_item_field(items, DIFFICULTY_ENDPOINT, "keyword_difficulty")
    vol = _first_item_field(items, VOLUME_ENDPOINT, "search_volume")
    out = active_requests(requests).join(kd, "request_id", "left").join(vol, "request_id", "left")
    return out.select("request_id", "brand", "keyword", "keyword_difficulty", "search_volume",
                      F.col("keyword_difficulty").isNotNull().alias("kd_available"))


def serp_top(requests: DataFrame, items: DataFrame, k: int = rules.SERP_TOP_K) -> DataFrame:
    """First ``k`` organic results per request, in response order."""
    organic = (items.where((F.col("endpoint") == SERP_ENDPOINT) & (F.col("type") == "organic")
                           & F.col("item_no").isNotNull())
               .withColumnRenamed("request_key", "request_id")
               .join(active_requests(requests).select("request_id"), "request_id", "left_semi"))
    w = Window.partitionBy("request_id").orderBy("item_no")
    top = organic.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select("request_id", F.col("position").cast("int"), F.col("rank_group").alias("rank"),
                      "title", "url", "domain", "description")


def serp_backlinks(serp: DataFrame, items: DataFrame) -> DataFrame:
    """Referring-domain and backlink counts of each top result (null when unknown)."""
    counts = (items.where((F.col("endpoint") == BULK_BACKLINKS_ENDPOINT) & F.col("item_no").isNotNull())
              .groupBy(F.col("request_key").alias("request_id"), F.col("target").alias("url"))
              .agg(F.min_by(F.struct("referring_domains", "backlinks"), "item_no").alias("c")))
    out = serp.join(counts, ["request_id", "url"], "left")
    return out.select("request_id", "position", "url", F.col("c.referring_domains").alias("referring_domains"),
                      F.col("c.backlinks").alias("backlinks"))


def backlinks_needed(requests: DataFrame, backlinks: DataFrame) -> DataFrame:
    """Upper median of the non-null referring-domain counts of a request's top results."""
    values = backlinks.where(F.col("referring_domains").isNotNull()).groupBy("request_id").agg(
        F.sort_array(F.collect_list("referring_domains")).alias("v"))
    upper_median = F.get(F.col("v"), (F.size("v") / 2).cast("int"))
    out = active_requests(requests).select("request_id").join(values, "request_id", "left")
    return out.select("request_id", upper_median.cast("bigint").alias("backlinks_needed"))


def backlink_opportunities(serp: DataFrame, items: DataFrame, competitors: int = rules.BACKLINK_COMPETITORS,
                           k: int = rules.BACKLINK_TOP_K) -> DataFrame:
    """The ``k`` strongest live referring domains of each of the first results.

    ``position`` numbers a competitor's referring domains from 1 by rank
    (descending), then domain.
    """
    # Two results can share a URL; its referring domains count once.
    first = serp.where((F.col("position") <= competitors) & F.col("url").isNotNull()).groupBy("request_id", "url").agg(
        F.min_by("domain", "position").alias("domain"))
    comps = first.select(
        "request_id", F.col("url").alias("competitor"), F.col("domain").alias("competitor_domain"),
        F.concat(F.col("request_id"), F.lit("|"), F.col("url")).alias("request_key"))
    refs = items.where((F.col("endpoint") == REFERRERS_ENDPOINT) & F.col("item_no").isNotNull()
                       & ~F.coalesce(F.col("is_lost"), F.lit(False)))
    joined = comps.join(refs.select("request_key", "domain", "rank", "backlinks", "first_seen"), "request_key")
    w = Window.partitionBy("request_id", "competitor").orderBy(F.desc("rank"), F.asc("domain"))
    top = joined.withColumn("n", F.row_number().over(w)).where(F.col("n") <= k)
    return top.select("request_id", "competitor", "competitor_domain", F.col("n").cast("int").alias("position"),
                      "domain", "rank", "backlinks", "first_seen")


def page_text(pages: DataFrame, max_chars: int = rules.PAGE_TEXT_CHARS) -> DataFrame:
    """Visible text of each crawled page and its length."""
    text = visible_text("html", "status_code", max_chars)
    return pages.select("url", text.alias("text")).withColumn("chars", F.length("text").cast("int"))


def request_pages(requests: DataFrame, serp: DataFrame, texts: DataFrame,
                  k: int = rules.COMPETITOR_PAGES) -> DataFrame:
    """Per non-blank request: our target page (position 0) and its first ``k`` results,
    with their page text and length (null when the url is null or not crawled).

    The page list is built first and joined to the page texts once, so the
    text extraction runs once per plan however many reports read these rows.
    """
    ours = active_requests(requests).select("request_id", F.lit("ours").alias("role"),
                                            F.lit(0).alias("position"), F.col("target_url").alias("url"))
    theirs = serp.where(F.col("position") <= k).select(
        "request_id", F.lit("competitor").alias("role"), F.col("position").cast("int").alias("position"), "url")
    return ours.unionByName(theirs).join(texts.select("url", "text", "chars"), "url", "left")


def competitor_corpus(pages: DataFrame, chars: int = rules.COMPETITOR_TEXT_CHARS) -> DataFrame:
    """Our page's text (position 0, '' when missing) and the non-empty texts of the results."""
    cut = F.coalesce(F.substring("text", 1, chars), F.lit(""))
    rows = pages.select("request_id", "role", F.col("position").cast("int").alias("position"), "url",
                        cut.alias("text"))
    return rows.where((F.col("role") == "ours") | (F.col("text") != ""))


def text_terms(text: str | Column) -> Column:
    """Distinct words and adjacent word pairs of a text.

    Pairs come from zipping the word list with itself shifted by one; the word
    list is an argument of ``zip_with`` rather than referenced inside a lambda,
    so it is extracted once per row however the optimizer collapses projects.
    """
    words = word_terms(text)
    shifted = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.filter(F.zip_with(words, shifted, lambda a, b: F.concat(a, F.lit(" "), b)),
                     lambda p: p.isNotNull())
    return F.array_distinct(F.concat(words, pairs))


def content_term_gap(corpus: DataFrame, min_competitors: int = rules.TERM_GAP_MIN_COMPETITORS,
                     k: int = rules.TERM_GAP_TOP_K) -> DataFrame:
    """Terms used by at least ``min_competitors`` competitor pages and absent from ours.

    One pass: each page's distinct terms are exploded once and aggregated per
    (request, term) into a competitor count and an "on our page" flag.
    """
    terms = corpus.select("request_id", "role", "position", F.explode(text_terms("text")).alias("term"))
    is_ours = F.col("role") == "ours"
    counts = (terms.groupBy("request_id", "term").agg(
                  F.count_distinct(F.when(~is_ours, F.col("position"))).alias("competitors"),
                  F.bool_or(is_ours).alias("ours"))
              .where((F.col("competitors") >= min_competitors) & ~F.col("ours")))
    w = Window.partitionBy("request_id").orderBy(F.desc("competitors"), F.asc("term"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("request_id", "rank", "term", "competitors")


def gap_review_parse(reviews: DataFrame) -> DataFrame:
    """Summary and five recommendation lists of each stored review, or a note and the raw start."""
    span = F.regexp_extract(F.col("text"), r"(?s)\{.*\}", 0)
    staged = reviews.select("request_id", "text", span.alias("span"))
    staged = staged.withColumn("valid", (F.col("span") != "") & F.coalesce(is_json_object("span"), F.lit(False)))
    body = F.from_json("span", schemas.GAP_REVIEW_BODY)
    fields = [f.name for f in schemas.GAP_REVIEW_BODY.fields]
    return staged.select(
        "request_id",
        *[F.when(F.col("valid"), body[f]).alias(f) for f in fields],
        F.when(~F.col("valid"), F.lit(rules.GAP_NOTE)).alias("note"),
        F.when(~F.col("valid"), F.substring("text", 1, rules.GAP_RAW_CHARS)).alias("raw"),
    )


def _count_by_request(df: DataFrame, name: str, where: Column | None = None) -> DataFrame:
    rows = df.where(where) if where is not None else df
    return rows.groupBy("request_id").agg(F.count(F.lit(1)).alias(name))


def keyword_report(requests: DataFrame, metrics: DataFrame, needed: DataFrame, serp: DataFrame,
                   pages: DataFrame, opportunities: DataFrame, gap_terms: DataFrame, reviews: DataFrame,
                   chars: int = rules.COMPETITOR_TEXT_CHARS) -> DataFrame:
    """One research record per non-blank keyword request (flat counts and findings)."""
    base = active_requests(requests).select("request_id", "brand", trim_whitespace("keyword").alias("keyword"),
                                            "target_url")
    # Competitor pages with text and our page's length, in one pass over the request pages.
    is_competitor = (F.col("role") == "competitor") & (F.coalesce(F.substring("text", 1, chars), F.lit("")) != "")
    page_counts = pages.groupBy("request_id").agg(
        F.count_if(is_competitor).alias("competitors"),
        F.max(F.when(F.col("role") == "ours", F.col("chars"))).alias("our_chars"))
    out = (base.join(metrics.select("request_id", "keyword_difficulty", "search_volume", "kd_available"),
                     "request_id", "left")
           .join(needed, "request_id", "left")
           .join(_count_by_request(serp, "serp_results"), "request_id", "left")
           .join(page_counts, "request_id", "left")
           .join(_count_by_request(opportunities, "opportunities"), "request_id", "left")
           .join(_count_by_request(gap_terms, "gap_terms"), "request_id", "left")
           .join(reviews.select("request_id", F.col("summary").alias("gap_summary"), F.col("note").alias("gap_note")),
                 "request_id", "left"))
    counts = ["serp_results", "competitors", "opportunities", "gap_terms"]
    return out.select(
        "request_id", "brand", "keyword", "target_url", "keyword_difficulty", "search_volume",
        F.coalesce("kd_available", F.lit(False)).alias("kd_available"), "backlinks_needed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "gap_summary", "gap_note", F.coalesce(F.col("our_chars"), F.lit(0)).cast("int").alias("our_chars"))


def keyword_records(report: DataFrame, serp: DataFrame, backlinks: DataFrame, opportunities: DataFrame,
                    gap_terms: DataFrame, reviews: DataFrame) -> DataFrame:
    """The report with its lists nested: results with backlink counts, opportunities, gap terms, review."""
    results = (serp.join(backlinks.select("request_id", "position", "referring_domains", "backlinks"),
                         ["request_id", "position"], "left")
               .groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(
                   "position", "rank", "title", "url", "domain", "referring_domains", "backlinks"))).alias("serp")))
    opps = opportunities.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(
        "competitor", "position", "competitor_domain", "domain", "rank", "backlinks", "first_seen")))
        .alias("backlink_opportunities"))
    terms = gap_terms.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term", "competitors"))).alias("gap_terms_list"))
    review = reviews.select("request_id", F.struct(*[c for c in reviews.columns if c != "request_id"])
                            .alias("content_gap"))
    return (report.join(results, "request_id", "left").join(opps, "request_id", "left")
            .join(terms, "request_id", "left").join(review, "request_id", "left"))

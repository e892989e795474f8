"""Harvest: archived search pages to typed hits, the candidate table and run ledgers.

A search run pages through a remote service; each captured response is one row of
the page archive ``(page_id, run_id, spec_id, page_no, http_status, fetched_at,
body)``.  Service order matters downstream, so (run, page, position) travels with
every hit as data instead of relying on row order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.functions import canonical_list, parse_year
from litspark.operators.ordering import running_offsets

# The fields of one search hit, as the service returns them.
HIT_SCHEMA = (
    "paperId string, title string, publicationDate string, publicationTypes array<string>, "
    "fieldsOfStudy array<string>, influentialCitationCount bigint"
)
# A 200 page body: hits plus an optional continuation token.
PAGE_SCHEMA = f"total bigint, token string, data array<struct<{HIT_SCHEMA}>>"

# Order of the two search modes in the candidate table and in the mode ledger.
PRECISE_FIRST = {"PRECISE": 1, "BROAD": 2}
BROAD_FIRST = {"BROAD": 1, "PRECISE": 2}

# Error status of a run whose last request got no answer at all.
NO_ANSWER = 0

_OBJECT_START, _OBJECT_END = r"^[ \t\n\r]*\{", r"\}[ \t\n\r]*$"


def _rank(col: Column, ranks: dict[str, int]) -> Column:
    out = None
    for name, r in ranks.items():
        out = (F.when(col == name, r) if out is None else out.when(col == name, r))
    return out


def is_json_object(body: Column) -> Column:
    """True when the text is a well-formed JSON object.

    Texts too large for a VARIANT, and objects that repeat a key, are told by the JSON reader.
    """
    whole = body.rlike(_OBJECT_END) & F.get_json_object(body, "$").isNotNull()
    return body.rlike(_OBJECT_START) & (F.try_parse_json(body).isNotNull() | whole)


def unique_pages(pages: DataFrame) -> DataFrame:
    """One capture per (run_id, page_no): the latest one (repeated captures count once)."""
    rest = [c for c in pages.columns if c not in ("run_id", "page_no")]
    latest = F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("p")
    return pages.groupBy("run_id", "page_no").agg(latest).select("run_id", "page_no", "p.*")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Unique pages with ``ok`` (200 and a JSON object body), ``token`` and ``data``."""
    ok = (F.col("http_status") == 200) & is_json_object(F.col("body"))
    page = F.when(ok, F.from_json("body", PAGE_SCHEMA))
    return (
        unique_pages(pages)
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .withColumn("_page", page)
        .withColumn("token", F.col("_page.token"))
        .withColumn("data", F.col("_page.data"))
        .drop("_page", "body")
    )


def read_raw_pages(pages: DataFrame) -> DataFrame:
    """Typed hits of every 200 page in service order: (run_id, page_no, pos) plus hit fields."""
    p = parsed_pages(pages).where("ok AND data IS NOT NULL")
    return p.select(
        "run_id", "page_no", "token", F.posexplode("data").alias("pos", "hit")
    ).select(
        "run_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        "hit.paperId",
        "hit.title",
        "hit.publicationDate",
        "hit.publicationTypes",
        "hit.fieldsOfStudy",
        "hit.influentialCitationCount",
        "token",
    )


def _hit_pages(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """200 pages with data, tagged with their spec's mode."""
    p = parsed_pages(pages).where("ok AND data IS NOT NULL")
    return p.join(specs.select("spec_id", "mode"), "spec_id")


def _explode_hits(hit_pages: DataFrame) -> DataFrame:
    h = hit_pages.select(
        "run_id", "spec_id", "mode", "page_no", F.posexplode("data").alias("pos", "hit"),
        *[c for c in hit_pages.columns if c.startswith("_keep_")],
    )
    return h.select(
        "run_id",
        "spec_id",
        "mode",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("hit.paperId").alias("paperId"),
        F.col("hit.title").alias("title"),
        F.col("hit.publicationDate").alias("publicationDate"),
        parse_year(F.col("hit.publicationDate")).alias("year"),
        F.array_join("hit.publicationTypes", "; ").alias("publicationTypes"),
        F.array_join("hit.fieldsOfStudy", "; ").alias("fieldsOfStudy"),
        F.col("hit.influentialCitationCount").alias("influentialCitationCount"),
        F.col("hit.publicationTypes").alias("_types_list"),
        F.col("hit.fieldsOfStudy").alias("_fields_list"),
        *[c for c in hit_pages.columns if c.startswith("_keep_")],
    )


COLLECT_HITS_COLUMNS = [
    "run_id", "spec_id", "mode", "page_no", "pos", "paperId", "title", "publicationDate",
    "year", "publicationTypes", "fieldsOfStudy", "influentialCitationCount",
]


def collect_hits(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """The flat hit table: one row per returned hit, repeats kept, lists joined with '; '."""
    return _explode_hits(_hit_pages(pages, specs)).select(*COLLECT_HITS_COLUMNS)


CANDIDATE_COLUMNS = [
    "_prov_csv_row", "mode", "paperId", "title", "publication_date", "year",
    "publication_types", "fields_of_study", "influential_citation_count", "_mode_display",
]


def candidate_table(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Both modes' hits with canonical columns and a 1-based provenance row number.

    Order is PRECISE before BROAD, then spec, page and position.  Row numbers are
    page offsets (a running sum over the much smaller page table) plus positions,
    so the hits themselves are never sorted globally.
    """
    hp = _hit_pages(pages, specs).withColumn("_mode_rank", F.coalesce(_rank(F.col("mode"), PRECISE_FIRST), F.lit(3)))
    counts = hp.select("run_id", "page_no", "spec_id", "_mode_rank", F.size("data").alias("n"))
    order = [F.col("_mode_rank"), F.col("spec_id"), F.col("page_no"), F.col("run_id")]
    offsets = running_offsets(counts, order, F.col("n"), "_offset").select("run_id", "page_no", "_offset")
    hits = _explode_hits(hp.join(offsets, ["run_id", "page_no"]).withColumnRenamed("_offset", "_keep_offset"))
    return hits.select(
        (F.col("_keep_offset") + F.col("pos") + 1).alias("_prov_csv_row"),
        "mode",
        "paperId",
        "title",
        F.col("publicationDate").alias("publication_date"),
        "year",
        canonical_list(F.col("_types_list")).alias("publication_types"),
        canonical_list(F.col("_fields_list")).alias("fields_of_study"),
        F.col("influentialCitationCount").alias("influential_citation_count"),
        F.col("mode").alias("_mode_display"),
    )


def page_chain_audit(pages: DataFrame) -> DataFrame:
    """Per run: repeated captures, gaps in page numbers, final page and error pages."""
    final = (F.col("http_status") == 200) & is_json_object(F.col("body")) & F.from_json(
        "body", "token string"
    )["token"].isNull()
    p = pages.withColumn("_final", F.coalesce(final, F.lit(False)))
    g = p.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("page_no").alias("distinct_pages"),
        F.max("page_no").alias("_max_page"),
        F.count_distinct(F.when(F.col("page_no") >= 0, F.col("page_no"))).alias("_nonneg"),
        F.max("_final").alias("has_final_page"),
        F.count_distinct(F.when(F.col("http_status") != 200, F.col("page_no"))).alias("error_pages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return g.select(
        "run_id",
        "captures",
        "distinct_pages",
        (F.col("captures") - F.col("distinct_pages")).alias("repeated_captures"),
        F.greatest(F.col("_max_page") + 1 - F.col("_nonneg"), F.lit(0)).cast("long").alias("missing_pages"),
        "has_final_page",
        "error_pages",
        "first_fetched_at",
        "last_fetched_at",
    )


def _run_states(pages: DataFrame) -> DataFrame:
    """Per run: whether it finished, its last good page and token, and its last error."""
    p = pages.withColumn("_obj", (F.col("http_status") == 200) & is_json_object(F.col("body")))
    p = p.withColumn("_token", F.when(F.col("_obj"), F.from_json("body", "token string")["token"]))
    good = F.col("_obj") & F.col("_token").isNotNull()
    err = ~F.col("http_status").eqNullSafe(200)
    when_key = F.struct("page_no", "fetched_at", "page_id")
    return p.groupBy("run_id").agg(
        F.max(F.coalesce(F.col("_obj"), F.lit(False)) & F.col("_token").isNull()).alias("finished"),
        F.max(F.when(good, F.col("page_no"))).alias("last_good_page"),
        F.max_by(F.when(good, F.col("_token")), F.when(good, when_key)).alias("token"),
        F.max_by(F.when(err, F.coalesce("http_status", F.lit(NO_ANSWER))), F.when(err, when_key)).alias("error_status"),
        F.count_distinct("page_no").alias("pages"),
        F.first("spec_id").alias("spec_id"),
    )


def resume_harvest_runs(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """For each unfinished run: the page number and token to resume from."""
    st = _run_states(pages).where(~F.col("finished"))
    st = st.join(specs.select("spec_id", "mode"), "spec_id", "left")
    return st.select(
        "run_id",
        "spec_id",
        "mode",
        F.col("last_good_page").cast("int").alias("last_good_page"),
        F.coalesce(F.col("last_good_page") + 1, F.lit(0)).cast("int").alias("next_page_no"),
        "token",
        F.col("error_status").cast("int").alias("error_status"),
    )


def harvest_ledger(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """One summary row per run: spec, pages, how it ended and how many hits it returned.

    Of a page captured again, only the latest capture counts, so a resumed run has no error left.
    """
    st = _run_states(unique_pages(pages))
    hits = _hit_pages(pages, specs).groupBy("run_id").agg(F.sum(F.size("data")).alias("_hits"))
    s = specs.select("spec_id", "mode", "query", F.col("year").alias("year_range"))
    return (
        st.join(hits, "run_id", "left")
        .join(s, "spec_id", "left")
        .select(
            "run_id",
            "spec_id",
            "mode",
            "query",
            "year_range",
            F.col("pages").cast("long").alias("pages"),
            F.col("error_status").cast("int").alias("error_status"),
            F.coalesce(F.col("_hits"), F.lit(0)).cast("long").alias("hits_retrieved"),
            (F.col("finished") & F.col("error_status").isNull()).alias("completed"),
            F.lit(None).cast("long").alias("hits_reported"),
        )
    )


def mode_ledger(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Run ledgers combined into one row per search mode, broad first."""
    return (
        ledger.where(F.col("mode").isNotNull())
        .groupBy("mode")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("error_status").isNotNull()).alias("failed_runs"),
            F.sum("pages").cast("long").alias("pages"),
            F.sum("hits_retrieved").cast("long").alias("hits_retrieved"),
        )
        .select(
            "mode",
            _rank(F.col("mode"), BROAD_FIRST).cast("int").alias("mode_order"),
            "runs",
            "failed_runs",
            "pages",
            "hits_retrieved",
            F.lit(as_of).cast("timestamp").alias("as_of"),
        )
    )


def mode_overlap(hits: DataFrame) -> DataFrame:
    """Per paper: found by BROAD, by PRECISE, how many hits and in how many runs."""
    return (
        hits.where(F.col("paperId").isNotNull())
        .groupBy("paperId")
        .agg(
            F.max(F.coalesce(F.col("mode") == "BROAD", F.lit(False))).alias("in_broad"),
            F.max(F.coalesce(F.col("mode") == "PRECISE", F.lit(False))).alias("in_precise"),
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("run_id").alias("runs"),
        )
    )


def hits_per_year(hits: DataFrame) -> DataFrame:
    """Hits and distinct papers per (mode, year); a missing year is its own group."""
    return hits.groupBy("mode", "year").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("paperId").alias("papers")
    )


def approx_distinct_papers_per_run(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: HyperLogLog++ estimate of distinct papers (1% relative error) and exact hits."""
    return hits.groupBy("run_id").agg(
        F.approx_count_distinct("paperId", rsd).cast("double").alias("approx_papers"),
        F.count(F.lit(1)).alias("hits"),
    )


# camelCase hit columns and the canonical names they feed.
CANONICAL_NAMES = {
    "publicationDate": "publication_date",
    "publicationTypes": "publication_types",
    "fieldsOfStudy": "fields_of_study",
    "influentialCitationCount": "influential_citation_count",
}


def canonicalize_columns(hits: DataFrame) -> DataFrame:
    """Add each canonical column from its camelCase source when the source exists and it does not.

    Lists become canonical list text, the count and the year are read leniently
    (``'3.0'`` gives 3), and ``_mode_display`` copies the first column when that
    column is called ``mode`` in any case.
    """
    from litspark.functions import canonical_list_text, lenient_year

    out = hits
    for src, dst in CANONICAL_NAMES.items():
        if src in out.columns and dst not in out.columns:
            c = F.col(src)
            if dst in ("publication_types", "fields_of_study"):
                c = canonical_list_text(c)
            elif dst == "influential_citation_count":
                c = lenient_year(c).cast("long")
            out = out.withColumn(dst, c)
    if "year" in out.columns:
        out = out.withColumn("year", lenient_year(F.col("year")))
    first = hits.columns[0]
    if first.lower() == "mode" and "_mode_display" not in out.columns:
        out = out.withColumn("_mode_display", F.col(first))
    return out


def candidates_from_hit_files(hit_files: DataFrame) -> DataFrame:
    """The candidate table from hit CSV files: PRECISE files first, then BROAD, then file and line order.

    ``hit_files`` comes from ``sources.files.read_harvest_csv`` (with ``_file`` and
    ``_line`` taken at the scan).  Row numbers come from ``row_numbers``, so no
    single task sorts the hits.  A text file can't tell an empty text from a missing one;
    both give NULL.
    """
    from litspark.operators.ordering import row_numbers

    filled = [F.nullif(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n) for n, t in hit_files.dtypes]
    c = canonicalize_columns(hit_files.select(filled))
    rank = F.coalesce(_rank(F.col("mode"), PRECISE_FIRST), F.lit(3))
    numbered = row_numbers(c.withColumn("_rank", rank), [F.col("_rank"), F.col("_file"), F.col("_line")], "_prov_csv_row")
    return numbered.select(*CANDIDATE_COLUMNS)


def harvest_completeness(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Per run: the hit total the service reported against the hits actually archived.

    ``reported_total`` is the ``total`` of the run's first 200 page (JSON integer);
    ``hits_retrieved`` counts the hits of its unique 200 pages; ``missing`` is the
    difference when both are known.  A run is complete when it reached a final page
    and retrieved at least the reported total.
    """
    first_total = F.min_by(F.col("_total"), F.col("page_no"))
    totals = (
        unique_pages(pages)
        .where((F.col("http_status") == 200) & is_json_object(F.col("body")))
        .select("run_id", "page_no", F.col("body"))
    )
    from litspark.functions import json_int, parse_object

    totals = totals.select("run_id", "page_no", json_int(parse_object(F.col("body"), "total variant"), "$.total").alias("_total"))
    reported = totals.groupBy("run_id").agg(first_total.alias("reported_total"))
    ledger = harvest_ledger(pages, specs).select("run_id", "spec_id", "mode", "hits_retrieved", "completed")
    out = ledger.join(reported, "run_id", "left")
    missing = F.col("reported_total") - F.col("hits_retrieved")
    return out.select(
        "run_id",
        "spec_id",
        "mode",
        "reported_total",
        "hits_retrieved",
        missing.alias("missing"),
        (F.col("completed") & F.coalesce(missing <= 0, F.lit(False))).alias("complete"),
    )


def unified_ledger(modes: DataFrame) -> DataFrame:
    """All mode ledgers nested in one row under their shared timestamp, broad first."""
    entry = F.struct("mode_order", "mode", "runs", "failed_runs", "pages", "hits_retrieved")
    return modes.groupBy("as_of").agg(F.array_sort(F.collect_list(entry)).alias("modes"))

"""Enrichment: lookup responses to current records, typed paper fields and statistics.

Lookups arrive as logs with one row per requested ID and arrival order ``seq``.
The last usable response per key is current; wrong JSON types are ignored field
by field, and every per-paper result is a keyed table joined to the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.functions import (
    canonical_json,
    doi_from_url,
    json_array,
    json_bool,
    json_int,
    json_object,
    json_string,
    json_type,
    non_blank,
    normalize_doi,
    page_count,
    parse_object,
)
from litspark.operators.ordering import row_numbers

# Lookup batch size of the remote service (IDs per request).
LOOKUP_BATCH = 100

# What is read of responses that are too large to parse whole.
PAPER_FIELDS = (
    "paperId variant, paper struct<paperId: variant>, title variant, abstract variant, externalIds variant, "
    "isOpenAccess variant, openAccessPdf struct<url: variant>, journal struct<pages: variant>, "
    "referenceCount variant, citationCount variant, authors variant, year variant"
)
AUTHOR_FIELDS = "authorId variant, name variant, hIndex variant"
_REFERENCES = "array<struct<citedPaper: struct<year: variant>, year: variant>>"
REFERENCE_FIELDS = f"data {_REFERENCES}, references {_REFERENCES}"


def _non_empty(col: Column) -> Column:
    return F.when(col != "", col)


# ---------------------------------------------------------------- current records


def _only(rows: DataFrame, keys: DataFrame | None, name: str) -> DataFrame:
    return rows if keys is None else rows.join(keys.select(name), name, "left_semi")


def latest_paper_records(responses: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Current record per paper key, with its parsed VARIANT in ``_v``.

    The key is ``paperId`` when a non-empty string, else ``paper.paperId``.  Rows
    with a NULL or non-object record never replace a usable one; exact repeats have
    the same ``seq`` and so count once.  ``max_by`` aggregates partially on each
    executor, so a key repeated across the whole log is never gathered in one task.
    Only the JSON text crosses the shuffle; the winner is parsed again afterwards.
    With ``only``, a table of ``paperId``, other papers are left out before the aggregation.
    """
    parsed = responses.select("seq", "fetched_at", "record", parse_object(F.col("record"), PAPER_FIELDS).alias("_v"))
    v = F.col("_v")
    key = F.coalesce(_non_empty(json_string(v, "$.paperId")), _non_empty(json_string(v, "$.paper.paperId")))
    keyed = _only(parsed.select(key.alias("paperId"), "seq", "fetched_at", "record"), only, "paperId")
    cur = F.max_by(F.struct("seq", "fetched_at", "record"), F.col("seq")).alias("r")
    # Rows without a key go after the aggregation: a filter before it would parse each record twice.
    latest = keyed.groupBy("paperId").agg(cur, F.count("paperId").alias("_n")).where("_n > 0").select("paperId", "r.*")
    return latest.withColumn("_v", parse_object(F.col("record"), PAPER_FIELDS))


def latest_paper_record(responses: DataFrame) -> DataFrame:
    """Current record per paper key: paperId, seq, fetched_at and the JSON text unchanged."""
    return latest_paper_records(responses).drop("_v")


def latest_author_record(responses: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Current record per author key (``authorId`` stripped), with a strictly integer h-index.

    With ``only``, a table of ``author_id``, other authors are left out before the aggregation.
    """
    parsed = responses.select("seq", parse_object(F.col("record"), AUTHOR_FIELDS).alias("_v"))
    v = F.col("_v")
    keyed = parsed.select(
        non_blank(json_string(v, "$.authorId")).alias("author_id"),
        "seq",
        F.try_variant_get(v, "$.name", "string").alias("name"),
        json_int(v, "$.hIndex").alias("h_index"),
    )
    cur = F.max_by(F.struct("seq", "name", "h_index"), F.col("seq")).alias("r")
    latest = _only(keyed, only, "author_id").groupBy("author_id").agg(cur, F.count("author_id").alias("_n"))
    return latest.where("_n > 0").select("author_id", "r.*")


# ---------------------------------------------------------------- paper fields


def paper_fields(latest: DataFrame) -> DataFrame:
    """Typed enrichment fields of each current paper record (wrong types read as NULL).

    ``_author_ids`` has the key of each author slot, NULL where a slot has none.
    """
    v = F.col("_v")
    id_texts = F.from_json("record", "externalIds map<string,string>")["externalIds"]
    ext = json_object(v, "$.externalIds")
    raw_doi = F.when(
        F.size(ext) > 0,
        F.coalesce(
            _non_empty(json_string(v, "$.externalIds.DOI")),
            _non_empty(json_string(v, "$.externalIds.doi")),
        ),
    )
    url = _non_empty(json_string(v, "$.openAccessPdf.url"))
    pages = _non_empty(json_string(v, "$.journal.pages"))
    return latest.select(
        "paperId",
        _non_empty(json_string(v, "$.abstract")).alias("abstract"),
        canonical_json(ext, id_texts).alias("external_ids"),
        raw_doi.alias("raw_doi"),
        json_bool(v, "$.isOpenAccess").alias("is_open_access"),
        url.alias("open_access_pdf_url"),
        pages.alias("journal_pages_range"),
        json_int(v, "$.referenceCount").alias("references_count"),
        json_int(v, "$.citationCount").alias("citation_count"),
        _author_ids(v).alias("_author_ids"),
    ).select(
        "paperId",
        "abstract",
        "external_ids",
        F.coalesce(normalize_doi(F.col("raw_doi")), doi_from_url(F.col("open_access_pdf_url"))).alias("doi"),
        "raw_doi",
        "is_open_access",
        "open_access_pdf_url",
        "journal_pages_range",
        page_count(F.col("journal_pages_range")).alias("pages_total"),
        "references_count",
        "citation_count",
        "_author_ids",
    )


PAPER_FIELD_COLUMNS = [
    "paperId", "abstract", "external_ids", "doi", "is_open_access", "open_access_pdf_url",
    "journal_pages_range", "pages_total", "references_count", "citation_count",
]


def canonical_external_ids(fields: DataFrame) -> DataFrame:
    """Deterministic JSON text of each non-empty external identifier map."""
    return fields.where(F.col("external_ids").isNotNull()).select("paperId", "external_ids")


def normalized_dois(fields: DataFrame) -> DataFrame:
    """Raw DOI string of each record and its normalised form (NULL when rejected)."""
    return fields.where(F.col("raw_doi").isNotNull()).select(
        "paperId", "raw_doi", normalize_doi(F.col("raw_doi")).alias("doi")
    )


def dois_from_urls(fields: DataFrame) -> DataFrame:
    """DOI recovered from each record's open-access PDF link."""
    return fields.where(F.col("open_access_pdf_url").isNotNull()).select(
        "paperId", F.col("open_access_pdf_url").alias("url"), doi_from_url(F.col("open_access_pdf_url")).alias("doi")
    )


def page_counts(fields: DataFrame) -> DataFrame:
    """Raw journal page range of each record and its page count."""
    return fields.where(F.col("journal_pages_range").isNotNull()).select(
        "paperId", "journal_pages_range", "pages_total"
    )


# ---------------------------------------------------------------- authors


def _author_ids(record: Column) -> Column:
    """The author key of each slot of a record."""
    return F.transform(
        json_array(record, "$.authors"),
        lambda a: F.coalesce(non_blank(json_string(a, "$.authorId")), non_blank(json_string(a, "$.author.authorId"))),
    )


def _slot_keys(latest: DataFrame) -> DataFrame:
    """Author slots with a key, from current records or their typed fields."""
    ids = F.col("_author_ids") if "_author_ids" in latest.columns else _author_ids(F.col("_v"))
    slots = latest.select("paperId", F.posexplode(ids).alias("pos", "author_id"))
    return slots.where(F.col("author_id").isNotNull())


def author_key_slots(latest: DataFrame) -> DataFrame:
    """(paperId, pos, author_id) of every author slot with a key in the current records."""
    return _slot_keys(latest)


def author_slots(latest: DataFrame, authors: DataFrame) -> DataFrame:
    """Each author slot of each current record with its author's h-index; order and repeats kept.

    A few prolific authors appear everywhere; adaptive execution splits their
    skewed join partitions, or broadcasts the author table when it is small.
    """
    known = authors.where(F.col("h_index").isNotNull()).select("author_id", "h_index")
    return _slot_keys(latest).join(known, "author_id").select("paperId", "pos", "author_id", "h_index")


def distinct_author_ids(latest: DataFrame) -> DataFrame:
    """Every author key once, numbered in code-point order, with its lookup batch of 100."""
    keys = _slot_keys(latest).select("author_id").distinct()
    numbered = row_numbers(keys, [F.col("author_id")], "ord")
    return numbered.select(
        "author_id", "ord", F.floor((F.col("ord") - 1) / LOOKUP_BATCH).cast("long").alias("batch_no")
    )


def author_hindex(slots: DataFrame) -> DataFrame:
    """Per paper: h-indexes joined with '; ' in slot order, and their unrounded mean."""
    g = slots.groupBy("paperId").agg(
        F.array_sort(F.collect_list(F.struct("pos", "h_index"))).alias("_hs"),
        F.avg("h_index").alias("mean_author_hindex"),
    )
    return g.select(
        "paperId",
        F.array_join(F.transform("_hs", lambda s: s["h_index"].cast("string")), "; ").alias("authors_hindex_list"),
        "mean_author_hindex",
    )


# ---------------------------------------------------------------- references


def _cited_years(v: Column) -> Column:
    """The cited year of each item of a reference response, NULL where it has none.

    Items are those of ``data``, or of ``references`` when data is absent or empty.
    """
    data, references = json_array(v, "$.data"), json_array(v, "$.references")
    items = F.when(F.coalesce(F.size(data), F.lit(0)) > 0, data).otherwise(references)

    def year(item: Column) -> Column:
        kind = json_type(item, "$.citedPaper.year")
        own = kind.isNotNull() & (kind != "VOID")
        return F.when(own, json_int(item, "$.citedPaper.year")).otherwise(json_int(item, "$.year")).try_cast("int")

    return F.transform(items, year)


def reference_years(responses: DataFrame) -> DataFrame:
    """Cited-year edges of each paper's current reference lookup, JSON integers only.

    A number too large for a year column is no year.
    """
    v = parse_object(F.col("body"), REFERENCE_FIELDS)
    ok = responses.where(F.col("http_status") == 200).select("paper_id", "seq", v.alias("_v")).where(
        F.col("_v").isNotNull()
    )
    cur = ok.groupBy("paper_id").agg(F.max_by(F.col("_v"), F.col("seq")).alias("_v"))
    edges = cur.select("paper_id", F.posexplode(_cited_years(F.col("_v"))).alias("pos", "cited_year"))
    return edges.where(F.col("cited_year").isNotNull())


def current_reference_responses(responses: DataFrame) -> DataFrame:
    """One response per paper: the last usable one, else the last failure.

    Usable is a response with status 200 whose body is a JSON object.
    """
    usable = (F.col("http_status") == 200) & parse_object(F.col("body"), REFERENCE_FIELDS).isNotNull()
    judged = responses.withColumn("_usable", F.coalesce(usable, F.lit(False)))
    last = F.max_by(F.struct(*responses.columns), F.struct("_usable", "seq")).alias("r")
    return judged.groupBy("paper_id").agg(last).select("r.*")


def cited_years(responses: DataFrame) -> DataFrame:
    """(paper_id, http_status, cited_years) of each reference response, years in their order with repeats.

    A paper that cites nothing has an empty list, a failed lookup NULL.
    """
    v = parse_object(F.col("body"), REFERENCE_FIELDS)
    years = F.coalesce(F.filter(_cited_years(v), lambda y: y.isNotNull()), F.array().cast("array<int>"))
    found = F.when((F.col("http_status") == 200) & v.isNotNull(), years)
    return responses.select("paper_id", "http_status", found.alias("cited_years"))


def first_year_per_paper(candidates: DataFrame) -> DataFrame:
    """Citing year of each candidate paper: the year of its first candidate row, even if NULL."""
    first = F.min_by(F.struct("_prov_csv_row", "year"), F.col("_prov_csv_row")).alias("f")
    return (
        candidates.where(F.col("paperId").isNotNull())
        .groupBy("paperId")
        .agg(first)
        .select("paperId", F.col("f._prov_csv_row").alias("first_row"), F.col("f.year").alias("citing_year"))
    )


def join_reference_years(edges: DataFrame, first_years: DataFrame) -> DataFrame:
    """Each cited year of a candidate paper beside its citing year, flagged when not later."""
    fy = first_years.select(F.col("paperId").alias("paper_id"), "citing_year")
    return edges.join(fy, "paper_id").select(
        "paper_id",
        "pos",
        "cited_year",
        "citing_year",
        (F.col("cited_year") <= F.col("citing_year")).alias("not_later"),
    )


def max_cited_year(joined: DataFrame, latest: DataFrame) -> DataFrame:
    """Newest cited year not later than the citing year (the citing year if all are later)."""
    g = joined.groupBy("paper_id").agg(
        F.first("citing_year").alias("citing_year"),
        F.max("cited_year").alias("_max"),
        F.max(F.when(F.col("not_later"), F.col("cited_year"))).alias("_max_le"),
    )
    value = F.when(F.col("citing_year").isNull(), F.col("_max")).otherwise(
        F.coalesce(F.col("_max_le"), F.col("citing_year"))
    )
    keys = latest.select(F.col("paperId").alias("paper_id"))
    return g.join(keys, "paper_id", "left_semi").select(
        F.col("paper_id").alias("paperId"), "citing_year", value.cast("int").alias("max_cited_year")
    )


# ---------------------------------------------------------------- the enriched dataset


DATASET_COLUMNS = [
    ("mode", "string"),
    ("paperId", "string"),
    ("title", "string"),
    ("publication_date", "string"),
    ("year", "int"),
    ("publication_types", "string"),
    ("fields_of_study", "string"),
    ("influential_citation_count", "bigint"),
    ("citation_count", "bigint"),
    ("abstract", "string"),
    ("external_ids", "string"),
    ("doi", "string"),
    ("is_open_access", "boolean"),
    ("open_access_pdf_url", "string"),
    ("journal_pages_range", "string"),
    ("pages_total", "bigint"),
    ("references_pages", "bigint"),
    ("references_count", "bigint"),
    ("_max_cited_year", "int"),
    ("authors_hindex_list", "string"),
    ("mean_author_hindex", "double"),
    ("_prov_csv_row", "bigint"),
    ("_mode_display", "string"),
]


def per_paper_enrichment(fields: DataFrame, recency: DataFrame, hindex: DataFrame) -> DataFrame:
    """All per-paper enrichment columns keyed by paperId (one row per current record)."""
    return (
        fields.select(*PAPER_FIELD_COLUMNS)
        .join(recency.select("paperId", F.col("max_cited_year").alias("_max_cited_year")), "paperId", "left")
        .join(hindex, "paperId", "left")
    )


def conform_dataset(df: DataFrame) -> DataFrame:
    """The fixed 23-column layout: missing columns added as typed NULLs, extras dropped."""
    have = set(df.columns)
    return df.select(
        *[(F.col(n) if n in have else F.lit(None)).cast(t).alias(n) for n, t in DATASET_COLUMNS]
    )


def enriched_dataset(candidates: DataFrame, enrichment: DataFrame) -> DataFrame:
    """Every candidate row with its paper's enrichment; unmatched rows keep NULLs.

    The per-paper table has one row per key, so the left join keeps the row count.
    Candidate columns (title and year included) are never replaced.  Rows without
    a paperId can never match; they bypass the join instead of all hashing to one
    reducer, and a hot paperId is split by adaptive skew-join handling.
    """
    keyed = candidates.where(F.col("paperId").isNotNull()).join(enrichment, "paperId", "left")
    keyless = candidates.where(F.col("paperId").isNull())
    return conform_dataset(keyed).unionByName(conform_dataset(keyless))


def enrichment_status(candidates: DataFrame, latest: DataFrame, responses: DataFrame) -> DataFrame:
    """Per candidate row: matched, not_found, lookup_failed or blank_id."""
    matched = latest.select("paperId", F.lit(True).alias("_m"))
    answered = (
        responses.where(F.col("http_status") == 200)
        .select(F.col("requested_id").alias("paperId"))
        .distinct()
        .withColumn("_a", F.lit(True))
    )
    c = candidates.select("_prov_csv_row", "paperId").where(F.col("paperId").isNotNull())
    keyless = candidates.where(F.col("paperId").isNull()).select(
        "_prov_csv_row", "paperId", F.lit("blank_id").alias("status")
    )
    status = (
        F.when(non_blank(F.col("paperId")).isNull(), "blank_id")
        .when(F.col("_m"), "matched")
        .when(F.col("_a"), "not_found")
        .otherwise("lookup_failed")
    )
    keyed = c.join(matched, "paperId", "left").join(answered, "paperId", "left").select(
        "_prov_csv_row", "paperId", status.alias("status")
    )
    return keyed.unionByName(keyless)


# Scoring weights of the review metrics.
WEIGHTS = {
    "pages_minus_refs": 0.30,
    "references_count": 0.25,
    "recency_delay_years": 0.20,
    "cites_per_day": 0.15,
    "mean_author_hindex": 0.10,
}


def enrichment_stats(
    candidates: DataFrame, dataset: DataFrame, latest: DataFrame, as_of, weights: dict[str, float] = WEIGHTS
) -> DataFrame:
    """One summary row: rows in and out, IDs requested, unique and matched, authors, weights, time."""
    keys = latest.select("paperId", F.lit(True).alias("_m"))
    c = candidates.select("paperId").join(keys, "paperId", "left")
    rows = c.agg(
        F.count(F.lit(1)).alias("records_in"),
        F.count_if(non_blank(F.col("paperId")).isNotNull()).alias("paper_ids_requested"),
        F.count_distinct(F.when(non_blank(F.col("paperId")).isNotNull(), F.col("paperId"))).alias("paper_ids_unique"),
        F.count_if(F.coalesce(F.col("_m"), F.lit(False))).alias("rows_matched"),
    )
    records_out = dataset.select(F.count(F.lit(1))).scalar()
    matched = latest.join(candidates.select("paperId").distinct(), "paperId", "left_semi")
    authors_unique = _slot_keys(matched).select(F.count_distinct("author_id")).scalar()
    wmap = F.create_map(*[x for k, w in weights.items() for x in (F.lit(k), F.lit(float(w)))])
    # The other counts come from other tables as scalar subqueries of this single row.
    return rows.select(
        "records_in",
        records_out.alias("records_out"),
        "paper_ids_requested",
        "paper_ids_unique",
        "rows_matched",
        authors_unique.alias("authors_unique"),
        wmap.alias("weights"),
        F.lit(as_of).cast("timestamp").alias("as_of"),
    )


def review_table(dataset: DataFrame) -> DataFrame:
    """The review table: the first 21 dataset columns as text (NULL as ''), keyed by _prov_csv_row."""
    cols = [n for n, _ in DATASET_COLUMNS[:21]]

    def text(n: str) -> Column:
        c = F.col(n)
        if n == "is_open_access":
            c = F.when(c, "TRUE").when(~c, "FALSE")
        return F.coalesce(c.cast("string"), F.lit("")).alias(n)

    return dataset.select("_prov_csv_row", *[text(n) for n in cols])

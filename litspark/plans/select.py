"""Select stage: candidates enriched with paper, author and reference lookups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litspark.operators import enrich, harvest, works
from litspark.session import ensure_checkpoint_dir, read_table, work_dir
from litspark.sinks.versions import VersionedTable

# Timestamp stamped on enrichment summaries unless the caller gives one.
STATS_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


# The tables of lookup responses.
RESPONSES = ("paper_responses", "author_responses", "reference_responses")


class SelectInputs:
    """The shared intermediate tables of one select run, built lazily once.

    The candidate table and the typed fields of the current papers feed several branches
    of the enrichment (dataset, citing years, status, statistics).  They are written once
    to the shared checkpoint folder, so no branch parses pages and responses again.  Jobs
    with a single branch set ``materialize`` to False and store nothing.  With ``fetched``, a
    condition, only the lookup responses that meet it are read.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, materialize: bool = True, fetched: Column | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.materialize = materialize
        self.fetched = fetched
        self._cache: dict[str, DataFrame] = {}

    def _stored(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        def read() -> DataFrame:
            rows = read_table(self.spark, self.tables_dir, name)
            return rows if self.fetched is None or name not in RESPONSES else rows.where(self.fetched)

        return self._get("t:" + name, read)

    @property
    def candidates(self) -> DataFrame:
        return self._get(
            "candidates",
            lambda: self._stored(harvest.candidate_table(self.table("search_pages"), self.table("search_specs"))),
        )

    @property
    def latest_papers(self) -> DataFrame:
        return self._get("latest_papers", lambda: enrich.latest_paper_records(self.table("paper_responses")))

    @property
    def latest_authors(self) -> DataFrame:
        return self._get("latest_authors", lambda: enrich.latest_author_record(self.table("author_responses")))

    @property
    def fields(self) -> DataFrame:
        return self._get("fields", lambda: self._stored(enrich.paper_fields(self.latest_papers)))

    @property
    def slots(self) -> DataFrame:
        return self._get("slots", lambda: enrich.author_slots(self.fields, self.latest_authors))

    @property
    def hindex(self) -> DataFrame:
        return self._get("hindex", lambda: enrich.author_hindex(self.slots))

    @property
    def ref_years(self) -> DataFrame:
        return self._get("ref_years", lambda: enrich.reference_years(self.table("reference_responses")))

    @property
    def first_years(self) -> DataFrame:
        return self._get("first_years", lambda: enrich.first_year_per_paper(self.candidates))

    @property
    def joined_years(self) -> DataFrame:
        return self._get("joined_years", lambda: enrich.join_reference_years(self.ref_years, self.first_years))

    @property
    def recency(self) -> DataFrame:
        return self._get("recency", lambda: enrich.max_cited_year(self.joined_years, self.fields))

    @property
    def dataset(self) -> DataFrame:
        return self._get(
            "dataset",
            lambda: enrich.enriched_dataset(
                self.candidates, enrich.per_paper_enrichment(self.fields, self.recency, self.hindex)
            ),
        )


def reference_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited-year edges of each paper's current reference lookup, JSON integers only."""
    return SelectInputs(spark, tables_dir, materialize=False).ref_years


def first_year_per_paper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate paper: the year of its first candidate row, the citing year."""
    return SelectInputs(spark, tables_dir).first_years


def join_reference_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cited year of a candidate paper beside its citing year, flagged when not later."""
    return SelectInputs(spark, tables_dir).joined_years


def max_cited_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper with a current record: the newest cited year not later than the paper."""
    return SelectInputs(spark, tables_dir).recency


def latest_paper_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record per paper key from the batch lookup log (last usable response)."""
    return SelectInputs(spark, tables_dir, materialize=False).latest_papers.drop("_v")


def latest_author_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record per author key, with a strictly integer h-index."""
    return SelectInputs(spark, tables_dir, materialize=False).latest_authors


def paper_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed enrichment fields of each current paper record; wrong JSON types read as NULL."""
    return SelectInputs(spark, tables_dir, materialize=False).fields.select(*enrich.PAPER_FIELD_COLUMNS)


def canonical_external_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current record's external identifier map as deterministic JSON text."""
    return enrich.canonical_external_ids(SelectInputs(spark, tables_dir, materialize=False).fields)


def normalize_doi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw DOI of each current record and its bare lower-case form (NULL when invalid)."""
    return enrich.normalized_dois(SelectInputs(spark, tables_dir, materialize=False).fields)


def doi_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOI recovered from each record's open-access link when it points at a DOI resolver."""
    return enrich.dois_from_urls(SelectInputs(spark, tables_dir, materialize=False).fields)


def page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw journal page range of each record and the page count it gives."""
    return enrich.page_counts(SelectInputs(spark, tables_dir, materialize=False).fields)


def author_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author slot of each current record with its author's h-index, order and repeats kept."""
    return SelectInputs(spark, tables_dir, materialize=False).slots


def distinct_author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author to look up, once, in code-point order, with its lookup batch of 100."""
    return enrich.distinct_author_ids(SelectInputs(spark, tables_dir, materialize=False).fields)


def author_hindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paper: the authors' h-indexes in slot order and their mean."""
    return SelectInputs(spark, tables_dir, materialize=False).hindex


def enrichment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate row: matched, not_found, lookup_failed or blank_id."""
    s = SelectInputs(spark, tables_dir)
    return enrich.enrichment_status(s.candidates, s.fields, s.table("paper_responses"))


def enriched_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate row enriched with paper, author and reference data, 23 fixed columns."""
    return SelectInputs(spark, tables_dir).dataset


def review_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched dataset's first 21 columns as text, missing as empty, in row order."""
    return enrich.review_table(SelectInputs(spark, tables_dir).dataset).orderBy("_prov_csv_row")


def enrichment_stats(spark: SparkSession, tables_dir: str, as_of: datetime = STATS_AS_OF) -> DataFrame:
    """One summary row of the enrichment: rows, IDs requested and matched, authors, weights."""
    s = SelectInputs(spark, tables_dir)
    return enrich.enrichment_stats(s.candidates, s.dataset, s.fields, as_of)


def unique_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate papers that are one work under several IDs, so that each is screened once."""
    s = SelectInputs(spark, tables_dir)
    return works.unique_works(s.candidates, s.fields)


def bibliography_ris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate papers as RIS records for a reference manager."""
    s = SelectInputs(spark, tables_dir)
    matched = enrich.enriched_dataset(s.candidates, s.fields.drop("_author_ids", "raw_doi"))
    return works.ris_records(matched, works.author_names(enrich.author_key_slots(s.fields), s.latest_authors))


# What a paper's history tells, apart from its validity.
HISTORY_COLUMNS = [
    "citation_count", "abstract", "external_ids", "doi", "is_open_access", "open_access_pdf_url", "journal_pages_range",
    "pages_total", "references_count", "_max_cited_year", "authors_hindex_list", "mean_author_hindex",
]


def _month(at: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_utc_timestamp(at, F.current_timezone()), "month")


def publish_months(spark: SparkSession, tables_dir: str, table: VersionedTable) -> list[int]:
    """Publish the enriched dataset once for every month in which responses were fetched.

    Version 202605 knows the responses up to the end of May 2026.  Versions that exist stay as they are.
    """
    months = None
    for name in RESPONSES:
        found = read_table(spark, tables_dir, name).select(_month(F.col("fetched_at")).alias("month")).distinct()
        months = found if months is None else months.union(found)
    months = sorted(r["month"] for r in months.distinct().collect())
    for month in months:
        known = SelectInputs(spark, tables_dir, fetched=_month(F.col("fetched_at")) <= F.lit(month))
        table.publish_once(lambda: known.dataset, month.year * 100 + month.month)
    return [m.year * 100 + m.month for m in months]


def paper_history(table: VersionedTable, versions: list[int]) -> DataFrame:
    """Each paper's values with the months from and to which they hold; the latest have no end."""
    values, history = F.struct(*HISTORY_COLUMNS), None
    for version in versions:
        month = F.make_date(F.lit(version // 100), F.lit(version % 100), F.lit(1))
        state = works.first_rows(table.read(version)).select("paperId", month.alias("valid_from"), values.alias("v"))
        history = state if history is None else history.union(state)
    by_time = Window.partitionBy("paperId").orderBy("valid_from")
    before = F.lag(F.struct("v")).over(by_time)
    changed = history.withColumn("new", before.isNull() | ~F.col("v").eqNullSafe(before["v"])).where("new")
    return changed.select("paperId", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "v.*")


def dataset_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset published month by month into a new table, as the history of each paper."""
    table = VersionedTable(spark, work_dir(spark, "dataset-versions"))
    return paper_history(table, publish_months(spark, tables_dir, table))

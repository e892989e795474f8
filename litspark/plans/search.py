"""Local search over the harvested corpus: facets and stored search strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.operators import harvest, search
from litspark.operators import word_index as positions
from litspark.operators.word_index import candidate_papers
from litspark.plans.select import SelectInputs

# Facet parameters of the default facet filter.
FACET_YEARS = (2020, 2026)
FACET_FIELD = "Computer Science"
FACET_TYPE = "Review"
# The stored search whose query string ``search_text`` evaluates.
SEARCH_SPEC_ID = 1


def _spec_rows(s: SelectInputs) -> list[dict]:
    """The search definitions (a small configuration table) as plain rows."""
    cols = ["spec_id", "mode", "query", "year", "fieldsOfStudy", "publicationTypes"]
    return [r.asDict() for r in s.table("search_specs").select(*cols).collect()]


def filter_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits inside the year range that list the field (and the publication type)."""
    s = SelectInputs(spark, tables_dir)
    raw = harvest.read_raw_pages(s.table("search_pages"))
    return search.filter_facets(raw, FACET_YEARS[0], FACET_YEARS[1], FACET_FIELD, FACET_TYPE)


def search_text(spark: SparkSession, tables_dir: str, spec_id: int = SEARCH_SPEC_ID) -> DataFrame:
    """Papers whose title and abstract match the stored search string of one spec."""
    s = SelectInputs(spark, tables_dir, materialize=False)
    row = s.table("search_specs").where(F.col("spec_id") == spec_id).select("query").first()
    if row is None:
        raise ValueError(f"no search spec {spec_id}")
    return search.search_text(search.paper_corpus(s.latest_papers), row["query"])


def search_by_spec(spark: SparkSession, tables_dir: str, index: DataFrame | None = None) -> DataFrame:
    """Every (spec, paper) pair where the paper matches the spec's query, years and facets.

    With a stored ``index`` (see ``word_index``), only papers that hold a rare word of a search
    string are matched against it.
    """
    s = SelectInputs(spark, tables_dir)
    raw, specs = harvest.read_raw_pages(s.table("search_pages")), _spec_rows(s)
    papers = s.latest_papers
    if index is not None:
        papers = papers.join(candidate_papers(index, [r["query"] for r in specs]), "paperId", "left_semi")
    return search.search_by_spec(search.paper_corpus(papers), raw, specs)


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the harvested papers with its positions in each."""
    return positions.word_index(search.paper_corpus(SelectInputs(spark, tables_dir, materialize=False).latest_papers))

"""From searches to the enriched dataset in one job that can stop and go on at any point."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.functions import non_blank
from litspark.operators import enrich, harvest
from litspark.operators.rounds import Service, collect_pages, look_up
from litspark.plans.select import SelectInputs
from litspark.sinks import writers


@dataclass(frozen=True)
class Services:
    """What answers the requests of a harvest.

    ``search`` gets open runs and gives their next pages; the others get a column ``id`` and
    give one response for each, in the layouts of ``fetch.lookup_batches`` and
    ``fetch.lookup_references``.
    """

    search: Service
    papers: Service
    authors: Service
    references: Service


def harvest_to_dataset(spark: SparkSession, runs: DataFrame, specs: DataFrame, services: Services, out_dir: str) -> dict[str, str]:
    """Run the searches, look up what they found, and write the enriched dataset.

    ``runs`` has a ``run_id`` and a ``spec_id`` for each search to run.  Everything fetched is
    kept in the folder ``fetched`` under the names of the table folder that the other jobs
    read; hit files, ledger and dataset are made from it alone.  A second call with the same
    ``out_dir`` asks only for what is missing there.
    """
    fetched = os.path.join(out_dir, "fetched")
    table = {n: os.path.join(fetched, f"{n}.parquet") for n in ("search_specs", "search_pages", "paper_responses", "author_responses", "reference_responses")}
    writers.write_table(specs, table["search_specs"])
    collect_pages(runs.join(specs, "spec_id"), services.search, table["search_pages"])

    inputs = SelectInputs(spark, fetched)
    found = inputs.candidates.select(F.col("paperId").alias("id")).where(non_blank(F.col("id")).isNotNull())
    look_up(found, services.papers, table["paper_responses"], "requested_id")
    look_up(found, services.references, table["reference_responses"], "paper_id")
    authors = enrich.author_key_slots(inputs.fields).select(F.col("author_id").alias("id"))
    look_up(authors, services.authors, table["author_responses"], "requested_id")

    paths = {k: os.path.join(out_dir, k) for k in ("hits", "ledger", "dataset")}
    pages = inputs.table("search_pages")
    writers.write_hit_files(harvest.collect_hits(pages, specs), paths["hits"])
    writers.write_table(harvest.harvest_ledger(pages, specs), paths["ledger"])
    writers.write_table(inputs.dataset, paths["dataset"])
    return paths | {"fetched": fetched}

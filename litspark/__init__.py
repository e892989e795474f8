"""litspark: Spark jobs that build and analyse collections of scholarly papers.

The library turns archived search pages, lookup responses, a download manifest,
a fetch log and TEI XML files into typed tables: harvested hits, an enriched
review dataset, download outcomes and clean document text.  Every job is a
``DataFrame -> DataFrame`` function; ``litspark.plans`` wires them to tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]

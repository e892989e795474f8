"""The flow figures of a systematic review, from records found to texts obtained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.functions import non_blank

MODES = {"total": None, "broad": "BROAD", "precise": "PRECISE"}


def review_flow(candidates: DataFrame, works: DataFrame, corpus: DataFrame) -> DataFrame:
    """One row per stage (step, stage) with its count in total and by search mode.

    ``works`` groups papers into works, ``corpus`` has their outcomes and texts.  A mode counts
    its own candidate rows and the works that have one, so a work found by both counts in both.
    """
    rows = candidates.select(non_blank(F.col("paperId")).isNotNull().alias("has_id"), "paperId", "mode")
    found = rows.where("has_id").groupBy("paperId").agg(*(F.max(F.lit(m is None) | F.col("mode").eqNullSafe(m)).alias(c) for c, m in MODES.items()))
    papers = works.join(found, "paperId").join(corpus.select("paperId", "outcome", "text"), "paperId")
    per_work = papers.groupBy("work_id").agg(
        *(F.max(c).alias(c) for c in MODES),
        F.min(F.col("outcome") == "no_url").alias("no_document"),
        F.max(F.col("outcome").isin("stored", "skipped")).alias("retrieved"),
        F.max(F.coalesce(F.col("text") != "", F.lit(False))).alias("with_text"),
    )

    def counts(mode: str) -> list:
        of = lambda condition: F.count_if(F.col(mode) & condition)
        seen = F.col("retrieved")
        return [
            F.count_if(mode).alias(f"works_{mode}"),
            of(F.col("no_document")).alias(f"no_document_{mode}"),
            of(~F.col("no_document") & ~seen).alias(f"not_retrieved_{mode}"),
            of(seen).alias(f"retrieved_{mode}"),
            of(F.col("with_text")).alias(f"with_text_{mode}"),
        ]

    own = {c: F.lit(True) if m is None else F.col("mode").eqNullSafe(m) for c, m in MODES.items()}
    records = rows.agg(*(F.count_if(own[c]).alias(f"rows_{c}") for c in MODES), *(F.count_if(own[c] & ~F.col("has_id")).alias(f"without_{c}") for c in MODES))
    own_rows = records.select(F.struct("*")).scalar().alias("r")
    both = per_work.agg(*(x for c in MODES for x in counts(c))).select("*", own_rows).select("*", "r.*")
    stages = {
        "identified": "rows_{0}", "without_id": "without_{0}", "duplicates": "rows_{0} - without_{0} - works_{0}", "screened": "works_{0}",
        "no_document": "no_document_{0}", "not_retrieved": "not_retrieved_{0}", "retrieved": "retrieved_{0}", "with_text": "with_text_{0}",
    }
    entries = [
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("stage"), *(F.expr(count.format(c)).cast("long").alias(c) for c in MODES))
        for i, (name, count) in enumerate(stages.items(), 1)
    ]
    return both.select(F.inline(F.array(*entries)))

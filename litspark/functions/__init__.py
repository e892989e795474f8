"""Column -> Column building blocks used by every job.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and run on the executors.
"""

from litspark.functions.json import (
    canonical_json,
    json_array,
    json_bool,
    json_int,
    json_object,
    json_string,
    json_type,
    parse_object,
)
from litspark.functions.text import (
    WS,
    canonical_list,
    canonical_list_text,
    collapse_ws,
    doi_from_url,
    host_of,
    lenient_year,
    non_blank,
    normalize_doi,
    page_count,
    parse_year,
    strip_citations,
    strip_ws,
    target_file_name,
    text_file_name,
    title_key,
)

__all__ = [
    "WS",
    "canonical_json",
    "canonical_list",
    "canonical_list_text",
    "collapse_ws",
    "doi_from_url",
    "host_of",
    "lenient_year",
    "json_array",
    "json_bool",
    "json_int",
    "json_object",
    "json_string",
    "json_type",
    "non_blank",
    "normalize_doi",
    "page_count",
    "parse_object",
    "parse_year",
    "strip_citations",
    "strip_ws",
    "target_file_name",
    "text_file_name",
    "title_key",
]

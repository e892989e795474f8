"""String functions: white space, DOIs, page ranges, list canonicalisation, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white-space set (str.isspace): Unicode separators, \t..\r, \x1c..\x1f and \x85.
# Java's \s covers only six of these characters, so every strip and split uses this class.
WS_CLASS = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"
WS = f"[{WS_CLASS}]"
NOT_WS = f"[^{WS_CLASS}]"

# A DOI resolver prefix, as written in front of bare DOIs.
DOI_PREFIX = r"(?i)^https?://(dx\.)?doi\.org/"
# A DOI resolver link anywhere in a URL; group 1 is the DOI run.
DOI_IN_URL = rf"(?i)https?://(?:dx\.)?doi\.org/({NOT_WS}+)"
# A page range "a - b" with optional white space around each part.
PAGES = rf"^{WS}*([0-9]+){WS}*-{WS}*([0-9]+){WS}*$"
# Numeric citation markers such as [3], [4-7] or [1, 3–5].
CITE_NUM = rf"\[{WS}*\p{{Nd}}+(?:{WS}*[,\-–]{WS}*\p{{Nd}}+)*{WS}*\]"
# Author-year citation markers such as (Smith et al., 2020a).
CITE_AUTHOR = rf"\({WS}*[A-Z][A-Za-z\-{WS_CLASS}\.]{{1,60}}?,{WS}*\p{{Nd}}{{4}}[a-z]?{WS}*\)"
# Characters that are neither Unicode letters nor digits (replaced in file names).
NON_ALNUM = r"[^\p{L}\p{N}]"
# Separators of a list written as text.
LIST_SEP = r"[;,|]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.regexp_replace(_c(col), f"^{WS}+|{WS}+$", "")


def collapse_ws(col) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    return strip_ws(F.regexp_replace(_c(col), f"{WS}+", " "))


def non_blank(col) -> Column:
    """The value stripped of white space, or NULL when nothing is left."""
    s = strip_ws(col)
    return F.when(s != "", s)


def parse_year(col) -> Column:
    """Year from a date string: its first four characters when all are ASCII digits."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]{4}"), F.substring(c, 1, 4).cast("int"))


def lenient_year(col) -> Column:
    """Year from text that may be written as a float ('2013.0' gives 2013, truncating); junk gives NULL."""
    d = strip_ws(col).try_cast("double")
    truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when(~F.isnan(d) & (F.abs(d) < 1e9), truncated.cast("int"))


def canonical_list(col) -> Column:
    """Canonical text of a list of strings.

    Items are stripped, blanks dropped, exact repeats removed, the rest sorted by
    lower-cased text and then by the text itself, and joined with '; '.  NULL when
    nothing remains.
    """
    items = F.filter(F.transform(_c(col), strip_ws), lambda x: x.isNotNull() & (x != ""))
    keyed = F.transform(
        F.array_distinct(items), lambda x: F.struct(F.lower(x).alias("k"), x.alias("v"))
    )
    joined = F.array_join(F.transform(F.array_sort(keyed), lambda s: s["v"]), "; ")
    return F.when(joined != "", joined)


def canonical_list_text(col) -> Column:
    """Canonical text of a list stored as text: a JSON array, or items split on ; , or |.

    Text starting with '[' is read as a JSON array of strings, or as one item when
    it is not valid JSON; any other text is split on the separators.  Then as
    ``canonical_list``.
    """
    c = _c(col)
    stripped = strip_ws(c)
    bracketed = stripped.startswith("[")
    # A bracketed text that is not a JSON array counts as a single item.
    as_json = F.coalesce(F.from_json(stripped, "array<string>"), F.array(stripped))
    items = F.when(bracketed, as_json).otherwise(F.split(c, LIST_SEP))
    return canonical_list(items)


def normalize_doi(col) -> Column:
    """Bare lower-case DOI, or NULL when the result has white space or no '/'."""
    s = strip_ws(F.regexp_replace(strip_ws(col), DOI_PREFIX, ""))
    s = F.lower(F.regexp_replace(s, "^/+|/+$", ""))
    return F.when(~s.rlike(WS) & s.contains("/"), s)


def doi_from_url(col) -> Column:
    """DOI of the first resolver link found in a URL, normalised; query strings stay."""
    run = F.regexp_extract(_c(col), DOI_IN_URL, 1)
    return F.when(run != "", normalize_doi(run))


def page_count(col) -> Column:
    """Pages of a range 'a-b' (b >= a) as b - a + 1; NULL for any other form."""
    c = _c(col)
    a = F.regexp_extract(c, PAGES, 1).try_cast("bigint")
    b = F.regexp_extract(c, PAGES, 2).try_cast("bigint")
    return F.when(c.rlike(PAGES) & (b >= a), b - a + 1)


def target_file_name(title, paper_id) -> Column:
    """Stored document name: the title with each non-alphanumeric character as '_', else the ID."""
    t = strip_ws(title)
    from_title = F.regexp_replace(t, NON_ALNUM, "_")
    return F.concat(F.when(t != "", from_title).otherwise(_c(paper_id)), F.lit(".pdf"))


def title_key(title) -> Column:
    """What titles that differ in case, punctuation and spacing only have in common; NULL when nothing is left.

    Case is folded in full, so that 'ß' equals 'ss'; accents count.  Upper case after lower case
    folds all letters but the dotless i, which is set aside as a private character meanwhile.
    """
    aside = F.translate(_c(title), "ı\ue000", "\ue000 ")
    words = F.regexp_replace(F.upper(F.lower(aside)), r"[^\p{L}\p{N}\x{e000}]+", " ")
    return F.nullif(F.trim(words), F.lit(""))


def text_file_name(path) -> Column:
    """Output text name of a TEI file: its last segment without the TEI/XML ending, plus .txt."""
    name = F.regexp_extract(_c(path), r"([^/]*)$", 1)
    low = F.lower(name)

    def cut(n: int) -> Column:
        return name.substr(F.lit(1), F.length(name) - n)

    stem = (
        F.when(low.endswith(".grobid.tei.xml"), cut(15))
        .when(low.endswith(".tei.xml"), cut(8))
        .when(low.endswith(".xml"), cut(4))
        .otherwise(F.regexp_replace(name, r"\.[^.]*$", ""))
    )
    return F.concat(stem, F.lit(".txt"))


def strip_citations(col) -> Column:
    """Replace numeric, then author-year, citation markers by a space; collapse white space."""
    s = F.regexp_replace(_c(col), CITE_NUM, " ")
    s = F.regexp_replace(s, CITE_AUTHOR, " ")
    return collapse_ws(s)


def host_of(url) -> Column:
    """Lower-cased host of a URL: the text between '://' and the next '/', NULL without '://'."""
    u = _c(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/]*)", 1)))

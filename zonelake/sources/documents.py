"""Submission documents and history pages, parsed with declared schemas.

Documents arrive as ``(file_name, text)`` rows. Parsing never fails a job: an
empty or unreadable text is classified, and the run goes on for every other
company. A root document is usable when it is a JSON object whose ``filings``
is absent, null or an object; a page is usable when it is a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.schemas import PAGE_SCHEMA, SUBMISSION_SCHEMA

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"
STATUS_MISSING = "missing"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def _once(parsed: Column) -> Column:
    """The parsed value as the output of a generator.

    Expressions above a generator cannot be inlined below it, so the parse
    runs once per document however many fields and filters use its result.
    """
    return F.explode(F.array(parsed))


def _is_json_object(text: Column) -> Column:
    # Spark's JSON functions also take single quotes, which JSON doesn't have.
    return F.json_object_keys(text).isNotNull() & text.rlike(r'^\s*\{\s*["}]')


def _is_one_value(text: Column) -> Column:
    """Whether the text holds a single JSON value and nothing after it, which parsers of a first value overlook.

    A stray closing bracket would end an array around the text early, and a stray
    brace an object, but no text does both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(in_array, F.lit(False)) & F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()


def _page_name(element: Column) -> Column:
    """The name in one element of the page list; an element that is no object has none."""
    return F.when(element.startswith("{"), F.get_json_object(element, "$.name"))


def root_file_name(cik: Column) -> Column:
    """Stored name of a company's submission document."""
    return F.concat(F.lit("CIK"), cik, F.lit(".json"))


def parse_roots(submissions: DataFrame) -> DataFrame:
    """``file_name, status, doc``: each submission text classified and parsed.

    A text that parses cleanly against the schema is usable at once; only texts
    the parser flags are examined again for their top-level shape.
    """
    text = F.col("text")
    doc = F.from_json(text, SUBMISSION_SCHEMA, _JSON_OPTIONS)
    parsed = submissions.select("file_name", text, _once(doc).alias("doc"))
    clean = F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    filings_json = F.get_json_object(text, "$.filings")
    shape_ok = _is_json_object(text) & (filings_json.isNull() | filings_json.startswith("{"))
    status = (
        F.when(F.length(text) == 0, F.lit(STATUS_EMPTY))
        .when((clean | shape_ok) & _is_one_value(text), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED))
    )
    return parsed.select("file_name", status.alias("status"), "doc")


def parse_pages(history_pages: DataFrame) -> DataFrame:
    """``file_name, status, block``: each history page classified and parsed."""
    text = F.col("text")
    parsed = history_pages.select("file_name", text, _once(F.from_json(text, PAGE_SCHEMA, _JSON_OPTIONS)).alias("block"))
    block = F.col("block")
    clean = block.isNotNull() & block["_corrupt_record"].isNull()
    status = (
        F.when(F.length(text) == 0, F.lit(STATUS_EMPTY))
        .when((clean | _is_json_object(text)) & _is_one_value(text), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED))
    )
    return parsed.select("file_name", status.alias("status"), "block")


def block_entries(block: Column) -> Column:
    """One struct per element of the block's ``form`` array, with its 0-based position.

    The other arrays give the element at the same position, or ``""`` when
    they are shorter, missing or hold null there; longer arrays are cut.
    """

    def at(name: str, i: Column) -> Column:
        return F.coalesce(F.get(block[name], i), F.lit(""))

    return F.transform(
        block["form"],
        lambda form, i: F.struct(
            i.alias("pos"),
            form.alias("form"),
            at("filingDate", i).alias("filing_date"),
            at("accessionNumber", i).alias("accession_number"),
            at("primaryDocument", i).alias("primary_document"),
        ),
    )


ROOT = "root"
PAGE = "page"

# Element type of a parsed block: one entry per element of the form array.
ENTRY_TYPE = "array<struct<pos:int,form:string,filing_date:string,accession_number:string,primary_document:string>>"


def parse_documents(submissions: DataFrame, history_pages: DataFrame) -> DataFrame:
    """Every stored file parsed once: ``kind, file_name, status, name, listed, entries``.

    ``listed`` holds the page names of a usable root's ``filings.files`` in
    order (NULL for a nameless element); ``entries`` holds one struct per
    element of a usable file's block. Both are NULL for unusable files, so later
    steps explode them without filtering on the status (a filter would be
    pushed below the parse and repeat it). Later steps never parse JSON again.
    """
    ok = F.col("status") == STATUS_OK
    roots = parse_roots(submissions).select(
        F.lit(ROOT).alias("kind"),
        "file_name",
        "status",
        F.col("doc.name").alias("name"),
        F.when(ok, F.transform(F.col("doc.filings.files"), _page_name)).alias("listed"),
        F.when(ok, block_entries(F.col("doc.filings.recent")).cast(ENTRY_TYPE)).alias("entries"),
    )
    pages = parse_pages(history_pages).select(
        F.lit(PAGE).alias("kind"),
        "file_name",
        "status",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("array<string>").alias("listed"),
        F.when(ok, block_entries(F.col("block")).cast(ENTRY_TYPE)).alias("entries"),
    )
    return roots.unionByName(pages)


def read_document_files(spark, path: str, pattern: str = "*.json") -> DataFrame:
    """Stored JSON files under ``path`` as ``(file_name, text)`` rows, one per file.

    Each file is read whole, so a document split over lines stays one row; the
    name comes from the file's metadata. Zero-byte files give no row and are
    found as missing by the quarantine step, like files that never arrived.
    """
    return (
        spark.read.option("pathGlobFilter", pattern)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))
    )

"""Zone schemas and the constants every job shares.

Each zone has a declared schema; inference is only used when discovering
tables from stored files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the ingest extract, in the order the raw zone stores them.
EXTRACT_COLUMNS = [
    "company",
    "cik",
    "form_type",
    "filing_date",
    "accession_number",
    "primary_document",
    "filing_year",
]

# Partition keys of the raw zone: year and zero-padded month of the filing date.
RAW_PARTITION_KEYS = ["ingest_year", "ingest_month"]
RAW_COLUMNS = EXTRACT_COLUMNS + RAW_PARTITION_KEYS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

FILE_META_TYPE = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("file_size", T.LongType(), True),
        T.StructField("file_modification_time", T.TimestampType(), True),
    ]
)

# The raw zone as scanned, with the landed file each row was read from.
RAW_WITH_META_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("file_meta", FILE_META_TYPE, True)])

CURATED_PARTITION_KEYS = ["year", "month"]
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType(), True),
        T.StructField("company_standardised", T.StringType(), True),
        T.StructField("form_type", T.StringType(), True),
        T.StructField("filing_date", T.DateType(), True),
        T.StructField("filing_year", T.IntegerType(), True),
        T.StructField("primary_document", T.StringType(), True),
        T.StructField("accession_number", T.StringType(), True),
        T.StructField("cik_masked", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

COMPANY_YEAR_SCHEMA = T.StructType(
    [
        T.StructField("company_standardised", T.StringType(), True),
        T.StructField("filing_year", T.IntegerType(), True),
        T.StructField("total_filings", T.LongType(), True),
        T.StructField("first_filing", T.DateType(), True),
        T.StructField("most_recent_filing", T.DateType(), True),
    ]
)

YEAR_SCHEMA = T.StructType(
    [
        T.StructField("filing_year", T.IntegerType(), True),
        T.StructField("total_filings", T.LongType(), True),
        T.StructField("unique_filers", T.LongType(), True),
    ]
)

# Catalog names of the zone tables: a zone prefix plus the folder name.
RAW_TABLE = "filings"
CURATED_TABLE = "curated_filings"
REFINED_COMPANY_YEAR_TABLE = "refined_filings_by_company_year"
REFINED_YEAR_TABLE = "refined_filings_by_year"

# Table definitions used to resolve grants: (table, [(column, is_partition_key)]).
ZONE_TABLES = {
    RAW_TABLE: [(c, c in RAW_PARTITION_KEYS) for c in RAW_COLUMNS],
    CURATED_TABLE: [(c, c in CURATED_PARTITION_KEYS) for c in CURATED_COLUMNS],
    REFINED_COMPANY_YEAR_TABLE: [(f.name, False) for f in COMPANY_YEAR_SCHEMA.fields],
    REFINED_YEAR_TABLE: [(f.name, False) for f in YEAR_SCHEMA.fields],
}

# The only form kept by ingest; compared exactly, so "10-k" and "10-K/A" differ.
ANNUAL_REPORT_FORM = "10-K"
AMENDMENT_FORM = "10-K/A"

# How many annual reports per company the ingest keeps, in source order.
FILINGS_PER_COMPANY = 10

# Schema of a block of filings: four parallel arrays.
BLOCK_TYPE = T.StructType(
    [
        T.StructField("accessionNumber", T.ArrayType(T.StringType()), True),
        T.StructField("filingDate", T.ArrayType(T.StringType()), True),
        T.StructField("form", T.ArrayType(T.StringType()), True),
        T.StructField("primaryDocument", T.ArrayType(T.StringType()), True),
    ]
)

# Schema of a submission document; only the keys the ingest reads are declared.
SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField(
            "filings",
            T.StructType(
                [
                    T.StructField("recent", BLOCK_TYPE, True),
                    T.StructField("files", T.ArrayType(T.StringType()), True),  # each element's JSON text
                ]
            ),
            True,
        ),
        T.StructField("_corrupt_record", T.StringType(), True),
    ]
)

# A history page holds one block at the top level.
PAGE_SCHEMA = T.StructType(list(BLOCK_TYPE.fields) + [T.StructField("_corrupt_record", T.StringType(), True)])

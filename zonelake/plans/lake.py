"""A lasting lake that each ingest batch brings up to date.

Every run writes to a folder of its own and changes nothing that an earlier run
wrote. A commit, one small file, then lists which run holds each month of each
zone, so readers see either all of a run or nothing of it, and a run that failed
leaves only files that no commit names. The lists have one entry for each month,
however many rows the months hold.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_iso_date
from zonelake.operators.curate import curate_rows
from zonelake.plans import jobs
from zonelake.schemas import (
    COMPANY_YEAR_SCHEMA,
    CURATED_COLUMNS,
    CURATED_PARTITION_KEYS,
    CURATED_SCHEMA,
    CURATED_TABLE,
    RAW_COLUMNS,
    RAW_PARTITION_KEYS,
    RAW_SCHEMA,
    RAW_TABLE,
    REFINED_COMPANY_YEAR_TABLE,
    REFINED_YEAR_TABLE,
    YEAR_SCHEMA,
)
from zonelake.session import finished
from zonelake.sources import zones
from zonelake.sources.catalog import register_partitions, register_table

#: One row for each raw month and curated month that it feeds, for each curated month, and for the refined tables.
_COMMIT = "commit int, zone string, run string, ingest_year string, ingest_month string, year int, month int, rows long, digest string"
RAW, CURATED, REFINED = "raw", "curated", "refined"


def month_digests(raw: DataFrame) -> DataFrame:
    """Per raw month and calendar month of its filing dates: rows, and a digest that doesn't depend on their order.

    Rows that curation drops for their date count under a null calendar month.
    """
    date = parse_iso_date("filing_date")
    texts = F.to_json(F.struct(*RAW_COLUMNS))
    marks = raw.select(*RAW_PARTITION_KEYS, F.year(date).alias("year"), F.month(date).alias("month"), F.md5(texts).alias("md5"))
    halves = [F.sum(F.conv(F.substring("md5", at, 15), 16, 10).cast("decimal(38,0)")) for at in (1, 17)]
    return marks.groupBy(*RAW_PARTITION_KEYS, "year", "month").agg(F.count("*").alias("rows"), F.concat_ws("-", *halves).alias("digest"))


class Lake:
    """The lake under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def paths(self, run: str) -> jobs.ZonePaths:
        return jobs.ZonePaths(f"{self.root}/runs/{run}")

    def entries(self) -> list:
        """The latest commit's list; empty before the first run."""
        path = f"{self.root}/commits"
        if not finished(self.spark, path):
            return []
        commits = self.spark.read.schema(_COMMIT).parquet(path)
        return commits.join(commits.agg(F.max("commit").alias("commit")), "commit").select(commits.columns).collect()

    def _scan(self, entries: list, zone: str) -> DataFrame:
        """Rows of the listed months of a zone."""
        raw = zone == RAW
        keys, schema = (RAW_PARTITION_KEYS, RAW_SCHEMA) if raw else (CURATED_PARTITION_KEYS, CURATED_SCHEMA)
        runs = defaultdict(set)
        for e in entries:
            runs[e["run"]].add("/".join(str(e[k]) for k in keys))
        parts = []
        for run, months in runs.items():
            base = self.paths(run).raw if raw else self.paths(run).curated
            reader = self.spark.read.schema(schema)
            rows = reader.options(**zones.CSV_OPTIONS).csv(base) if raw else reader.parquet(base)
            parts.append(rows.where(F.concat_ws("/", *keys).isin(sorted(months))))
        empty = self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts, empty).select(*(RAW_COLUMNS if raw else CURATED_COLUMNS))

    def _commit(self, raw: list[dict], curated: dict, run: str, before: list, ticker_map: DataFrame) -> None:
        """Curate again what ``curated`` names, refine, and publish the new lists."""
        spark, paths = self.spark, self.paths(run)
        feeding = {(e["ingest_year"], e["ingest_month"]) for e in raw if (e["year"], e["month"]) in curated}
        rows = curate_rows(self._scan([e for e in raw if (e["ingest_year"], e["ingest_month"]) in feeding], RAW), ticker_map)
        months = spark.createDataFrame(sorted(curated), "year int, month int")
        zones.write_curated(rows.join(F.broadcast(months), CURATED_PARTITION_KEYS, "left_semi"), paths.curated)
        new = zones.scan_curated(spark, paths.curated).groupBy("year", "month").agg(F.count("*").alias("rows")).collect()
        kept = [e.asDict() for e in before if e["zone"] == CURATED and (e["year"], e["month"]) not in curated]
        listed = kept + [{**r.asDict(), "run": run} for r in new]
        jobs.refine_job(spark, self._scan(listed, CURATED), paths)
        number = 1 + max((e["commit"] for e in before), default=0)
        names = [c.split()[0] for c in _COMMIT.split(", ")]
        everything = [{**e, "zone": RAW} for e in raw] + [{**e, "zone": CURATED} for e in listed] + [{"zone": REFINED, "run": run}]
        commit = spark.createDataFrame([tuple({**e, "commit": number}.get(n) for n in names) for e in everything], _COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def start(self, raw: DataFrame, ticker_map: DataFrame) -> None:
        """Build all zones from existing raw rows, unless the lake has been started before."""
        if self.entries():
            return
        run = f"first-{uuid.uuid4().hex[:12]}"
        zones.land_raw(raw, self.paths(run).raw, replace_months_only=False)
        months = [{**r.asDict(), "run": run} for r in month_digests(zones.scan_raw(self.spark, self.paths(run).raw)).collect()]
        self._commit(months, {(m["year"], m["month"]) for m in months if m["year"]}, run, [], ticker_map)

    def update(self, registry: DataFrame, submissions: DataFrame, history_pages: DataFrame, ticker_map: DataFrame) -> bool:
        """Ingest documents and replace the raw months they fill; returns whether anything changed.

        Only the curated months that those raw months fed before or feed now are
        written again, from the raw months that feed them. A batch that the lake
        already holds changes nothing. The run's quarantine stays in its folder.
        """
        run, before = f"batch-{uuid.uuid4().hex[:12]}", self.entries()
        jobs.ingest_job(self.spark, registry, submissions, history_pages, self.paths(run))
        batch, held = defaultdict(list), defaultdict(list)
        for found, entries in ((batch, month_digests(zones.scan_raw(self.spark, self.paths(run).raw)).collect()), (held, before)):
            for e in entries:
                if found is batch or e["zone"] == RAW:
                    found[e["ingest_year"], e["ingest_month"]].append(e.asDict())

        def content(entries: list[dict]) -> set:
            return {(e["year"], e["month"], e["rows"], e["digest"]) for e in entries}

        changed = {m for m, entries in batch.items() if content(entries) != content(held.get(m, []))}
        if not changed:
            return False
        raw = [e for m, entries in held.items() if m not in changed for e in entries]
        raw += [{**e, "run": run} for m in changed for e in batch[m]]
        touched = {(e["year"], e["month"]) for m in changed for e in [*held.get(m, []), *batch[m]] if e["year"]}
        self._commit(raw, touched, run, before, ticker_map)
        return True

    def register(self) -> None:
        """Make the catalog's tables show the latest commit."""
        entries = self.entries()
        for name, zone, fmt, schema, keys in (
            (RAW_TABLE, RAW, "csv", RAW_SCHEMA, RAW_PARTITION_KEYS),
            (CURATED_TABLE, CURATED, "parquet", CURATED_SCHEMA, CURATED_PARTITION_KEYS),
        ):
            folder = {e["run"]: getattr(self.paths(e["run"]), zone) for e in entries}
            months = {tuple(e[k] for k in keys): folder[e["run"]] for e in entries if e["zone"] == zone}
            options = zones.CSV_OPTIONS if fmt == "csv" else None
            register_partitions(self.spark, name, f"{self.root}/{zone}", fmt, schema, keys, months, options)
        paths = self.paths(next(e["run"] for e in entries if e["zone"] == REFINED))
        register_table(self.spark, REFINED_COMPANY_YEAR_TABLE, paths.refined_company_year, "parquet", COMPANY_YEAR_SCHEMA)
        register_table(self.spark, REFINED_YEAR_TABLE, paths.refined_year, "parquet", YEAR_SCHEMA)

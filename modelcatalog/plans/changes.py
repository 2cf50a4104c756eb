"""What each scan run changes in the catalog, for systems that follow it.

Such a system applies the added and removed rows of each run in order instead
of loading all tables again. Only files whose decoded content differs from
their load before are compared, so a run costs what has changed in it.

A feed is a folder. Each publication writes into a fresh folder below it and
then names its runs in a log, so a run is published once, and readers never see
what a stopped publication left.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelcatalog.plans.ingest import WRITE_PARALLELISM, path_exists, run_ids
from modelcatalog.plans.replay import DECODE_KEYS, Replay, registry_row
from modelcatalog.schemas import ALL_TABLES, CATALOG_SCHEMAS, REGISTRY, id_column
from modelcatalog.session import stage

PUBLISHED = "_published"
PUBLISHED_SCHEMA = "run_id long, location string"


def change_fields(table: str) -> list[T.StructField]:
    """The columns that changes carry: all but a child row's own key."""
    return [f for f in CATALOG_SCHEMAS[table] if table == REGISTRY or f.name != id_column(table)]


def replacements(tried: DataFrame, content: str) -> DataFrame:
    """(as_of, sign, run_id, file_path): what each run brings in (1) and what that replaces (-1).

    ``tried`` has a row per run and file; a run changes a file where its
    ``content`` differs from that of the file's run before.
    """
    before = Window.partitionBy("file_path").orderBy("run_id")
    changed = tried.select(*DECODE_KEYS, F.lag("run_id").over(before).alias("_before"),
                           F.col(content).eqNullSafe(F.lag(content).over(before)).alias("_same")) \
        .where(F.col("_before").isNull() | ~F.col("_same"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("run_id").alias("run_id")),
                    F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("run_id")))
    return changed.select("file_path", F.col("run_id").alias("as_of"), F.inline(sides)).where("run_id is not null")


def json_value(text: Column) -> Column:
    """A digest that is equal for JSON texts of equal value, whatever their spelling."""
    return F.sha2(F.coalesce(F.to_json(F.try_parse_json(text)), text), 256)


def changed_rows(rows: DataFrame, table: str) -> DataFrame:
    """(run_id, change, *fields): the rows that ``rows`` (``as_of``, ``sign`` and the table's) add or remove.

    Equal rows cancel out one by one, and what remains is listed as often as it counts.
    """
    names = [f.name for f in change_fields(table)]
    archived = "ExtractJson" in names
    keys = [n for n in names if n != "ExtractJson"] + ["_value"] * archived
    if archived:
        rows = rows.withColumn("_value", json_value(F.col("ExtractJson")))
    net = rows.groupBy("as_of", *keys).agg(F.sum("sign").alias("_net"), *[F.first("ExtractJson").alias("ExtractJson")] * archived)
    return net.where("_net != 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_net").cast("int")))).select(
        F.col("as_of").alias("run_id"), F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"), *names)


@dataclass
class ChangeFeed:
    """A folder of catalog changes by run and table."""

    spark: SparkSession
    root: str

    def published(self) -> DataFrame:
        """(run_id, location) of every published run."""
        path = f"{self.root}/{PUBLISHED}"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.schema(PUBLISHED_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], PUBLISHED_SCHEMA)

    def publish(self, catalog: Replay) -> None:
        """Write the changes of all runs of ``catalog`` that aren't published yet."""
        done = {r.run_id for r in self.published().collect()}
        new = [r for r in run_ids(catalog.inputs) if r not in done]
        if not new:
            return
        ids = catalog.file_ids.select("file_path", "FileId")
        wanted = F.col("as_of").isin(new)
        loads = catalog.attempts.where("Status = 'Success'").join(catalog.fingerprints, DECODE_KEYS)
        loads = stage(replacements(loads, "fingerprint").where(wanted).join(ids, "file_path"), "replaced-loads")
        # Every attempt may change its registry row, as it has its own times.
        tries = replacements(catalog.attempts.withColumn("_run", F.col("run_id")), "_run").where(wanted)
        base = f"{self.root}/changes-{uuid.uuid4().hex[:12]}"

        def write(table: str) -> None:
            if table == REGISTRY:
                found = catalog.attempts.join(tries, DECODE_KEYS).join(ids, "file_path")
                rows = registry_row(found, "as_of", "sign")
            else:
                rows = catalog.child_rows(table, loads, "as_of", "sign")
            changed_rows(rows, table).write.mode("errorifexists").partitionBy("run_id").parquet(f"{base}/{table}")

        with ThreadPoolExecutor(max_workers=WRITE_PARALLELISM) as pool:
            list(pool.map(write, ALL_TABLES))
        self.spark.createDataFrame([(r, base) for r in new], PUBLISHED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/{PUBLISHED}")

    def changes(self, table: str) -> DataFrame:
        """(run_id, change, *fields) of every published run: the ``added`` and ``removed`` rows of a table."""
        schema = T.StructType([*change_fields(table), T.StructField("change", T.StringType()), T.StructField("run_id", T.LongType())])
        places = sorted(r.location for r in self.published().select("location").distinct().collect())
        names = ["run_id", "change", *[f.name for f in change_fields(table)]]
        if not places:
            return self.spark.createDataFrame([], schema).select(names)
        folders = [f"{p}/{table}" for p in places]
        rows = self.spark.read.schema(T.StructType(schema.fields[:-1])).option("recursiveFileLookup", "true").parquet(*folders)
        run = F.regexp_extract(F.col("_metadata.file_path"), r"/run_id=(\d+)/[^/]+$", 1).cast("long")
        return rows.withColumn("run_id", run).select(names)

    def counts(self) -> DataFrame:
        """(run_id, table_name, FileId, added, removed) wherever a run changed a file's rows."""
        return reduce(DataFrame.unionByName, [
            self.changes(t).groupBy("run_id", F.lit(t).alias("table_name"), "FileId").agg(
                F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "removed").alias("removed"))
            for t in ALL_TABLES])

"""Incremental lead ingestion from a mailbox export with Structured Streaming.

New export files are read as a file stream with the declared schema. Each
micro-batch is parsed into leads and upserted by (brand, message id) into a
keyed lead table: a redelivered id replaces its row, late mail is
accepted (there is no watermark), and leads are never deleted. Since a message replaces itself, a batch
that is replayed after a restart, or after its checkpoint was lost, changes
nothing. The query's checkpoint records which files were consumed. A single
export file has a checkpoint for each state of the file, so an export that is
replaced under the same name is read again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens import rules, schemas
from contentlens.operators.leads import inbound_leads
from contentlens.sources.sinks import KeyedTable

LEAD_SCHEMA = ("brand string, id string, email string, description string, segment string, domain string, "
               "received_at timestamp, raw_subject string")


def lead_table(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, ["brand", "id"])


def upsert_leads(spark: SparkSession, batch: DataFrame, brands: DataFrame, table_root: str,
                 as_of: datetime = rules.AS_OF) -> None:
    """Parse one batch of mail into leads and merge them into the table."""
    lead_table(spark, table_root).upsert(inbound_leads(batch, brands, as_of), order=["received_at", "raw_subject"])


def stream_location(spark: SparkSession, source: str) -> tuple[str, str | None, str]:
    """Folder to stream, file name to restrict it to, and a name for the file's present state.

    File streams read folders: a folder streams as is, a single export file
    from its parent folder restricted to that file name.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        return path.getParent().toString(), path.getName(), f"{status.getModificationTime()}-{status.getLen()}"
    return source, None, "folder"


def ingest_leads(spark: SparkSession, source: str, brands: DataFrame, table_root: str, checkpoint: str,
                 as_of: datetime = rules.AS_OF, max_files_per_trigger: int | None = None) -> None:
    """Process every export file available under ``source`` into the lead table, then stop."""
    reader = spark.readStream.schema(schemas.FORM_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern, state = stream_location(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    else:
        # Export drops often land in dated subfolders; pick up files at any depth.
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.parquet(folder)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_leads(spark, batch, brands, table_root, as_of)

    query = (stream.writeStream
             .foreachBatch(on_batch)
             .option("checkpointLocation", f"{checkpoint}/{state}")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_leads(spark: SparkSession, table_root: str) -> DataFrame:
    """The current lead table (empty when nothing was ingested yet)."""
    current = lead_table(spark, table_root).read()
    if current is None:
        return spark.createDataFrame([], LEAD_SCHEMA)
    return current.select(*[F.col(c) for c in ("brand", "id", "email", "description", "segment", "domain",
                                               "received_at", "raw_subject")])

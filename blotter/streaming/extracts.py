"""Incremental ingest of CSV extract files as they appear in a folder.

The file stream source remembers in its checkpoint which files it has
processed, so every file is ingested once, a restart skips finished files,
and files may arrive in any order.  Each micro-batch's lines are classified
once and written to their own ``batch_id=<n>`` folder, partitioned by
``status`` (good or quarantine) and replaced if the batch is replayed, so no
line is lost or written twice.

A batch costs a second or two, however small it is.  So batches are bounded by
bytes and not by files, and many small files make few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sources.extracts import classify_extract_lines, good_lines, quarantined_lines, split_file_lines, with_file_name
from blotter.streaming.changelog import batch_writer, read_batches


#: Bytes of extract files in a micro-batch, about.
BATCH_BYTES = 256 << 20


def start_extract_ingest(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Ingest the files in ``source_dir`` that no earlier run has finished, ``BATCH_BYTES`` at a time or so many files."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    files = with_file_name(reader.load(source_dir))
    write = batch_writer(out_path, partition_by=["status"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        write(classify_extract_lines(split_file_lines(batch)), batch_id)

    return (
        files.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _no_lines(spark: SparkSession) -> DataFrame:
    return classify_extract_lines(spark.createDataFrame([], "file_name string, line_no int, line string"))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The good rows written by ``start_extract_ingest`` to ``path``."""
    return good_lines(read_batches(spark, path, _no_lines(spark)))


def read_ingest_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines written by ``start_extract_ingest`` to ``path``."""
    return quarantined_lines(read_batches(spark, path, _no_lines(spark)))

"""Raw input archive, with one Parquet table per input named `<input>.parquet`.

Jobs that normally read CSV files or a stream can be rerun from the archive, which replays the same rows in that
format.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelspark import schemas
from reelspark.functions.content import CONTENT_TYPES, is_content_type
from reelspark.sources.csv_files import write_csv
from reelspark.sources.feeds import Feed
from reelspark.sources.location import Location
from reelspark.sources.scratch import new_scratch_folder

INPUT_SCHEMAS = {
    "raw_movies": schemas.RAW_MOVIES,
    "raw_series": schemas.RAW_SERIES,
    "external_catalog": schemas.EXTERNAL_CATALOG,
    "favorite_imports": schemas.FAVORITE_IMPORTS,
    "favorite_changes": schemas.FAVORITE_CHANGES,
    "like_imports": schemas.LIKE_IMPORTS,
    "interactions": schemas.INTERACTION_LINES,
    "api_requests": schemas.API_REQUESTS,
    "reply_fragments": schemas.REPLY_FRAGMENTS,
    "event_envelopes": schemas.EVENT_ENVELOPES,
    "activity_stream": schemas.STREAM_RECORDS,
    "status_log": schemas.STATUS_LOG,
    "documents": schemas.DOCUMENTS,
    "embeddings": schemas.EMBEDDINGS,
}

# Enough micro-batches for a replay to exercise persisted state, late data and cross-batch duplicates.
NUM_MICRO_BATCHES = 3

# Config key for a comma-separated list of inputs to repartition across all cores before parsing. This helps when an
# archived input has fewer files than there are cores.
REPARTITION_INPUTS_KEY = "spark.reelspark.spreadInputs"


class Archive:
    def __init__(self, spark: SparkSession, archive_dir: str):
        self.spark = spark
        self.root = Location(spark, str(archive_dir))

    def _location(self, name: str) -> Location:
        return self.root / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            self._location(name).path
        )

    def requests(self, *routes: str) -> DataFrame:
        return self.table("api_requests").filter(col("route").isin(*routes))

    def feed(self, name: str, num_batches: int = 1) -> Feed:
        """Return a feed that replays the table in approximately `num_batches` micro-batches.

        Archived files are streamed in place. If there are too few, the table is first split into scratch files.
        """
        location = self._location(name)
        df = self.table(name)
        num_files = len(df.inputFiles())
        if num_files < num_batches:
            location = new_scratch_folder(self.spark, name)
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(location.path)
            num_files = len(location.children())
        should_repartition = name in self.spark.conf.get(
            REPARTITION_INPUTS_KEY, ""
        ).split(",")
        repartition_col = INPUT_SCHEMAS[name].names[0] if should_repartition else None
        return Feed(
            location,
            INPUT_SCHEMAS[name],
            max(round(num_files / num_batches), 1),
            spread_by=repartition_col,
        )

    def csv(self, name: str) -> Location:
        """Write the table as CSV to a scratch folder and return its location."""
        folder = new_scratch_folder(self.spark, name)
        write_csv(self.table(name), folder)
        return folder

    def csv_by_content_type(self, name: str) -> dict[str, Location]:
        """Write the table as CSV and return one folder per content type. Any unknown types go to `other`."""
        df = self.table(name)
        folder = new_scratch_folder(self.spark, name)
        partition_col = when(
            is_content_type(col("content_type")), col("content_type")
        ).otherwise("other")
        write_csv(
            df.withColumn("content_type", partition_col),
            folder,
            partition_by=["content_type"],
        )
        folders_by_type = {
            partition.name.removeprefix("content_type="): partition
            for partition in folder.children()
        }
        for content_type in CONTENT_TYPES:
            if content_type not in folders_by_type:
                folders_by_type[content_type] = folder / content_type
                write_csv(
                    df.drop("content_type").limit(0), folders_by_type[content_type]
                )
        return folders_by_type

"""Streaming ingestion and live tables over arriving match result files.

Result files land in a folder as they are delivered; each carries the raw
match columns, ``source_file`` and ``received_at``. The streaming jobs read
the folder with the file source (files are taken oldest first), keep their
progress in a checkpoint folder and write to file sinks or versioned tables,
so a job stopped at any point resumes where it left off, without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starlayer.operators.repeats import split_repeated
from starlayer.plans import matches as match_plan
from starlayer.plans.season_stats import standings_from_results
from starlayer.plans.warehouse import bronze_results
from starlayer.session import PARQUET_OPTIONS

# Columns of one arriving results file.
RESULT_FILE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("date", "home_team", "away_team", "home_score", "away_score", "source_file")]
    + [StructField("received_at", TimestampNTZType())]
)


# Files are never too old to read: corrections and backfills often keep their old dates.
MAX_FILE_AGE = "36500d"


def arriving_results(spark: SparkSession, landing: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of raw result rows from the files landing in a folder."""
    rows = (
        spark.readStream.schema(RESULT_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
    )
    return rows.select(*RESULT_FILE_SCHEMA.fieldNames())


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_results(spark: SparkSession, landing: str, table: str, checkpoint: str,
                   available_now: bool = True, files_per_batch: int = 1000) -> StreamingQuery:
    """Append every arriving row, renamed as bronze results, to a Parquet table.

    The file sink commits each batch once in its own log next to the data,
    and the checkpoint records which files were read, so restarts neither
    lose nor repeat rows.
    """
    rows = bronze_results(arriving_results(spark, landing, files_per_batch))
    writer = (rows.writeStream.format("parquet").options(**PARQUET_OPTIONS).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, available_now)


def daily_goals(rows: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Matches and goals per match day from a stream of raw rows.

    Only valid rows count. A day is closed and emitted once the latest match
    day seen is at least ``lateness`` past it; rows for a closed day arriving
    later are dropped. As in Spark's event-time watermarks, rows are compared
    with the watermark of the previous micro-batch, so a row arriving in the
    batch right after the watermark first passes its day may still count.
    Every delivery counts, corrections included.
    """
    checked = match_plan.with_reason(rows).filter(F.col("reason").isNull())
    events = checked.select(
        F.col("match_date").cast("timestamp").alias("match_time"),
        (F.col("home_goals").cast("bigint") + F.col("away_goals")).alias("goals"),
    )
    days = events.withWatermark("match_time", lateness).groupBy("match_time").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals").alias("goals")
    )
    return days.select(F.to_date("match_time").alias("match_day"), "matches", "goals")


def stream_daily_goals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       lateness: str = "7 days", available_now: bool = True,
                       files_per_batch: int = 1000) -> StreamingQuery:
    """Write closed match days to a Parquet table as the watermark passes them."""
    out = daily_goals(arriving_results(spark, landing, files_per_batch), lateness)
    writer = (out.writeStream.format("parquet").options(**PARQUET_OPTIONS).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, available_now)


class LeagueTableSink:
    """foreachBatch target that keeps the league table per season and club.

    Batch n stores the valid deliveries that it brings, recomputes
    the seasons it touches from all deliveries stored up to n, and then commits
    itself. Every batch writes to folders of its own, so a replayed batch
    rewrites the same rows, and readers see committed batches only.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _last_committed(self, spark: SparkSession) -> int | None:
        try:
            commits = spark.read.schema("version long").json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return commits.agg(F.max("version")).first()[0]

    def table(self, spark: SparkSession) -> DataFrame:
        """The league table as of the newest committed batch."""
        last = self._last_committed(spark)
        if last is None:
            raise ValueError("no batch has been committed yet")
        versions = spark.read.parquet(f"{self.root}/league").filter(F.col("batch") <= last)
        newest = versions.groupBy("season").agg(F.max("batch").alias("batch"))
        return versions.join(newest, ["season", "batch"]).select(*LEAGUE_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        season = F.year("match_date").alias("season")
        batch.select(*match_plan.MATCH_KEY, "received_at", "home_goals", "away_goals", season).write.mode("overwrite").options(**PARQUET_OPTIONS).partitionBy("season").parquet(f"{self.root}/matches/batch={batch_id}")
        stored = spark.read.schema(MATCH_LOG_SCHEMA).parquet(f"{self.root}/matches")
        touched = [r["season"] for r in stored.filter(F.col("batch") == batch_id).select("season").distinct().collect()]
        if touched:
            matches = _best_deliveries(stored.filter(F.col("season").isin(touched) & (F.col("batch") <= batch_id)))
            table = standings_from_results(matches)
            table.write.mode("overwrite").options(**PARQUET_OPTIONS).partitionBy("season").parquet(f"{self.root}/league/batch={batch_id}")
        spark.createDataFrame([(batch_id,)], "version long").coalesce(1).write.mode("append").json(f"{self.root}/commits")


LEAGUE_COLUMNS = ["season", "team", "played", "won", "draw", "loss", "goals", "goals_taken", "goals_diff", "points"]
MATCH_LOG_SCHEMA = ("match_date date, home_team string, away_team string, received_at timestamp_ntz, "
                    "home_goals int, away_goals int, batch long, season int")


def _best_deliveries(valid: DataFrame) -> DataFrame:
    """The score of each match's latest delivery, ties going to more home, then more away goals."""
    once, others = split_repeated(valid, match_plan.MATCH_KEY)
    best = F.max(F.struct("received_at", "home_goals", "away_goals")).alias("best")
    columns = [*match_plan.MATCH_KEY, "received_at", "home_goals", "away_goals"]
    return once.select(*columns).unionAll(others.groupBy(*match_plan.MATCH_KEY).agg(best).select(*match_plan.MATCH_KEY, "best.*"))


def stream_league_table(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int = 1000) -> tuple[StreamingQuery, LeagueTableSink]:
    """Keep the league table per season and club current as results arrive.

    A corrected delivery replaces the earlier result of its match. Invalid rows
    are left out.
    """
    sink = LeagueTableSink(root)
    rows = arriving_results(spark, landing, files_per_batch)
    valid = match_plan.with_reason(rows).filter(F.col("reason").isNull())
    writer = valid.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, available_now), sink

"""Recovery of plays that devices logged with common alternate timestamp formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.times import parse_alternate_timestamps
from earshot.operators.plays import with_play_time
from earshot.sources.schemas import PLAY_COLUMNS
from earshot.sources.sinks import write_parquet
from earshot.sources.storage import materialize, output_path
from earshot.sources.tables import read_logs


def with_recovered_time(plays: DataFrame) -> DataFrame:
    """Add the detected timestamp format as ``form`` and the parsed ``played_at`` (null if missing or unparseable)."""
    parsed_by_format = parse_alternate_timestamps("timestamp")
    failure_reason = F.when(F.isnull("timestamp"), "missing").otherwise("unreadable")
    detected_format = F.coalesce(
        *(
            F.when(parsed.isNotNull(), name)
            for name, parsed in parsed_by_format.items()
        ),
        failure_reason,
    )
    return plays.withColumns(
        {"form": detected_format, "played_at": F.coalesce(*parsed_by_format.values())}
    )


def recover_times(logs: DataFrame, output_dir: str) -> DataFrame:
    """Write or quarantine every play, and return the play count for each nonstandard timestamp.

    Parseable plays go to ``plays`` with a typed timestamp. The rest go to ``quarantined_plays`` unchanged, with a
    ``reason``. Alternate formats are tried only for the few timestamps that fail standard parsing.
    """
    parsed = with_play_time(logs)
    nonstandard = materialize(with_recovered_time(parsed.where(F.isnull("played_at"))))
    valid_plays = parsed.unionByName(nonstandard.drop("form")).where(
        F.isnotnull("played_at")
    )
    write_parquet(
        valid_plays.withColumn("timestamp", F.col("played_at")).select(*PLAY_COLUMNS),
        f"{output_dir}/plays",
    )
    invalid_plays = nonstandard.where(F.isnull("played_at")).select(
        *PLAY_COLUMNS, F.col("form").alias("reason")
    )
    write_parquet(invalid_plays, f"{output_dir}/quarantined_plays")
    return nonstandard.groupBy("timestamp", "form", "played_at").agg(
        F.count("*").alias("play_count")
    )


def recover_play_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log with timestamps parsed from all supported formats, and quarantine unparseable plays."""
    return recover_times(
        read_logs(spark, data_dir), output_path(spark, output_dir, "recover_play_times")
    )

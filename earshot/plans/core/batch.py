"""End-to-end batch job that reads the two CSV inputs and writes six JSON reports and the enriched log."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans.core import reports
from earshot.plans.core.mood_lift import mood_offers
from earshot.sources.csv_files import read_logs_csv, read_songs_csv
from earshot.sources.storage import materialize


def run_reports(
    spark: SparkSession,
    logs_path: str,
    songs_path: str,
    output_dir: str,
    as_of: datetime,
    *,
    seed: int = 0,
    check_header: bool = False,
    any_time_form: bool = False,
) -> DataFrame:
    """Write all seven outputs under ``output_dir`` and return the row count of every dataset.

    Each CSV input is parsed once and the log is joined once: reports that need a play's genre or mood
    read it from the written enriched log. The job is idempotent: each output overwrites its own directory
    and depends only on the inputs, ``as_of`` and ``seed``, so a rerun recovers from a partial failure.
    """
    logs = materialize(
        read_logs_csv(
            spark, logs_path, check_header=check_header, any_time_form=any_time_form
        )
    )
    songs = materialize(read_songs_csv(spark, songs_path, check_header=check_header))
    enriched = reports.write_enriched(
        reports.enriched_plays(logs, songs), f"{output_dir}/enriched_logs"
    )
    genre_counts = materialize(
        enriched.groupBy("user_id", "genre").agg(F.count("*").alias("play_count"))
    )

    report_builders = {
        "user_favorite_genres": lambda: reports.get_favorite_genres(genre_counts),
        "avg_listen_time_per_song": lambda: reports.compute_avg_listen_time(logs),
        "top_songs_this_week": lambda: reports.get_top_songs(logs, songs, as_of),
        "happy_recommendations": lambda: mood_offers(
            enriched.withColumn("copies", F.lit(1)), songs, seed=seed
        ),
        "genre_loyalty_scores": lambda: reports.find_loyal_listeners(genre_counts),
        "night_owl_users": lambda: reports.count_night_plays(logs),
    }
    written_reports = write_reports_concurrently(spark, report_builders, output_dir)
    return _count_dataset_rows(
        {
            "listening_logs": logs,
            "songs_metadata": songs,
            "enriched_logs": enriched,
            **written_reports,
        }
    )


def write_reports_concurrently(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write independent reports in a thread pool so that their Spark jobs run concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return reports.write_report(report_builders[name](), output_dir, name)

    with ThreadPoolExecutor(max_workers=len(report_builders)) as pool:
        # Wrap once per submission so that each thread gets its own copy of the job group and other local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(build_and_write), name)
            for name in report_builders
        }
    return {name: future.result() for name, future in futures.items()}


def _count_dataset_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    counts = (
        df.agg(F.lit(name).alias("dataset"), row_count) for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, counts)

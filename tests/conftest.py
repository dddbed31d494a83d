import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from earshot.sources import storage
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    TABLE_SCHEMAS,
    create_cluster_like_session,
    get_sample_data_dir,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The tests build thousands of tiny plans and run each once, so startup overhead dominates their runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    return create_cluster_like_session(spark)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, duplicates, hot keys and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a directory of sample tables with enough plays to evaluate the accuracy of estimates and predictions."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def stored_rows(monkeypatch: pytest.MonkeyPatch) -> Callable[[], int]:
    """Return a function that counts the total rows in all intermediate tables written during the test."""
    paths = []
    original_scratch_path = storage.scratch_path

    def record_scratch_path(session: SparkSession) -> str:
        paths.append(original_scratch_path(session))
        return paths[-1]

    monkeypatch.setattr(storage, "scratch_path", record_scratch_path)
    monkeypatch.setattr(storage, "remove_folder", lambda *_: None)
    return lambda: sum(pyarrow.dataset.dataset(path).count_rows() for path in paths)


@pytest.fixture
def rows_read(spark: SparkSession) -> Callable[[Callable[[], object]], list[int]]:
    """Return a function that runs an action and lists the input row count of each stage that read rows from files."""
    context = spark.sparkContext

    def measure_input_rows(action: Callable[[], object]) -> list[int]:
        job_group = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        store = context._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        # In a long-running session, Spark quickly evicts skipped stages from the status store.
        retained_stages = filter(tracker.getStageInfo, sorted(stages))
        return [
            row_count
            for stage in retained_stages
            if (row_count := store.lastStageAttempt(stage).inputRecords())
        ]

    return measure_input_rows


@pytest.fixture
def shuffled_columns(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> list[set[str]]:
    """Collect the input column names of every shuffle in the query plans of the test's Parquet writes."""
    shuffles = []
    original_parquet = DataFrameWriter.parquet

    def record_shuffles_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return shuffles

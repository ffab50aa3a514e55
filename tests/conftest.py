from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from millrace.operators.skew import MIN_SKEWED_ROWS_SETTING
from millrace.session import build_spark_session, setting
from millrace.sources.exports import WEB_SESSIONS
from millrace.sources.store import TableStore
from tests.rough_exports import generate_dirty_exports
from tests.support import (
    EXPORTS,
    find_plan_nodes,
    make_visit,
    write_exports,
    write_parquet_file,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn512m",
    }
    session = build_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def rough_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("rough"), **generate_dirty_exports())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def pieced_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export from several producers, each with one file that contains many rows of every shard."""
    folder = tmp_path_factory.mktemp("pieced")
    days = range(20170110, 20170116)
    for producer in range(max(4, spark.sparkContext.defaultParallelism)):
        templates = [
            make_visit(str(producer), day, at=str(day), actions="23") for day in days
        ]
        rows = [
            {**template, "full_visitor_id": f"{producer}-{i}"}
            for template in templates
            for i in range(1_200)
        ]
        write_parquet_file(
            folder / "web_sessions.parquet" / f"{producer}.parquet", WEB_SESSIONS, rows
        )
    for export in EXPORTS:
        if export is not WEB_SESSIONS:
            write_parquet_file(folder / f"{export.name}.parquet", export, [])
    return str(folder)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return written_dfs


@pytest.fixture
def landings(spark: SparkSession, monkeypatch) -> list[str]:
    """Capture the executed plan of each write of full export rows, including the operators Spark inserts."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, *args, **options):
        original_write(writer, *args, **options)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        plan = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .last()
            .physicalPlanDescription()
        )
        if any(
            "web_sessions" in scan and "page_path" in scan
            for scan in find_plan_nodes(plan, "Scan parquet")
        ):
            plans.append(plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return plans


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small inputs by lowering the skew threshold and disabling auto-broadcast."""
    with setting(spark, MIN_SKEWED_ROWS_SETTING, 2), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield


@pytest.fixture
def far_from_utc(spark: SparkSession) -> Iterator[None]:
    with setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        yield

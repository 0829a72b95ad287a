import json
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast import cli, limits
from shelfcast.session import session_builder
from tests import sample_tables
from tests.helpers import get_executed_plan, override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Write small sample tables covering edge cases and return their directory."""
    return sample_tables.write(
        tmp_path_factory.mktemp("sample"), **sample_tables.TABLES
    )


@pytest.fixture
def run(capsys):
    """Provide a function that runs a CLI command and returns its output lines and metrics."""

    def run_command(*args) -> tuple[list[str], dict]:
        cli.main(list(map(str, args)))
        *output_lines, metrics_json = capsys.readouterr().out.splitlines()
        return output_lines, json.loads(metrics_json)

    return run_command


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the plans of written or checkpointed DataFrames, which the final plan omits."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return plans


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the limits so the sample data has oversized series and no table can be broadcast."""
    with override_spark_conf(
        spark, {limits.GROUP_ROWS: 40, limits.TASK_ROWS: 400, limits.BROADCAST_BYTES: 0}
    ):
        yield

import os
from contextlib import contextmanager

import pytest

from paytally.operators import joins
from paytally.session import build_session
from paytally.sources.database import embedded_database
from paytally.sources.files import Folder
from paytally.sources.payments import PaymentSource
from tests.awkward import generate_edge_case_tables
from tests.support import Stopped, get_sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": f"local[{min(os.cpu_count(), 8)}]",
            "spark.driver.memory": "4g",
            # Generated code is too short-lived in tests to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 "
                "-Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class _SourceFolders(dict):
    """Synthetic source folders keyed by name. The sample folder is resolved lazily."""

    def __missing__(self, name: str) -> str:
        return {"sample": get_sample_folder("sf0.01")}[name]


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    return _SourceFolders(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def sql_settings(spark):
    """Yield a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(monkeypatch, sql_settings):
    """Lower the size thresholds so small inputs exercise the code paths for large, skewed data."""
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, folders):
    """Parametrize a test over the source folders, applying `at_scale` to the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return folders[request.param]


@pytest.fixture
def make_source(spark, tmp_path_factory):
    def create_source(**tables) -> PaymentSource:
        return PaymentSource.from_parquet(
            spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
        )

    return create_source


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


@pytest.fixture
def stop_after(monkeypatch):
    """Provide a context manager that interrupts a job once it has published `count` files."""

    @contextmanager
    def interrupt_after(count: int):
        original_place, published = Folder._place, []

        def place_then_stop(*args) -> None:
            if len(published) < count:
                published.append(original_place(*args))
            if len(published) == count:
                raise Stopped

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "_place", place_then_stop)
            yield

    return interrupt_after

"""Shared fixtures: the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, settings

from slumpcast.jobs.preparation import Delivery
from slumpcast.operators import groups, joins, skew
from slumpcast.session import build_session
from slumpcast.sources.yearly import YearlyFiles
from tests import odd_tables
from tests.support import get_physical_plan

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to verify that no result depends on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Seven seasons of data with realistic volume and data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Small tables of edge-case rows."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def learnable_data(tmp_path_factory):
    """The edge-case tables, plus rows with a signal that a forecast model should learn."""
    tables = odd_tables.add_stable_entities(odd_tables.build_tables())
    return odd_tables.write(tmp_path_factory.mktemp("learnable"), tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Tables that are all empty except for the column listing."""
    tables = {"column_listing": odd_tables.LISTING}
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def finished_queries():
    return {}


@pytest.fixture
def result_of(request, spark, finished_queries):
    """Provide a function that returns the result of a parametrized ``query`` as an Arrow table.

    Small queries leave most cores idle, so a test's first case runs all its queries concurrently.
    """

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    def get_result(query, data_dir):
        if (request.function, query) not in finished_queries:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for q in (case.callspec.params["query"] for case in cases):
                    finished_queries[request.function, q] = pool.submit(
                        run_query, q, data_dir
                    )
        return finished_queries.pop((request.function, query)).result()

    return get_result


@pytest.fixture
def session_setting(spark):
    """Override session config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of each checkpointed DataFrame before its lineage is truncated."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def as_if_huge(monkeypatch, session_setting):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(skew, "MAX_ROWS_PER_KEY", 4)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "LOOK_BACK_BLOCK_ROWS", 3)
    monkeypatch.setattr(groups, "TOTALS_BLOCK_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_INLINE_ENTRIES", 0)
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "as if huge"])
def at_any_size(request):
    """Run a test twice: with the default thresholds and with :func:`as_if_huge`."""
    if request.param == "as if huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def delivery(tmp_path):
    """Yearly source files for 2010 to 2013 in vendor format, with column listing and glossary."""
    folder = tmp_path / "delivery"
    folder.mkdir()
    for _, file_name, line in odd_tables.build_tables()["play_lines"]:
        with (folder / file_name).open("a", newline="", encoding="utf-8") as file:
            file.write(line + "\r\n")
    listing = [
        "Field,Description,",
        *(f"{n},{text}," for n, text in sorted(odd_tables.LISTING)),
    ]
    glossary = [
        "code,event",
        *(odd_tables.csv_line(e[1:]) for e in sorted(odd_tables.GLOSSARY)),
    ]
    (folder / "listing.csv").write_text(
        "\n".join(listing), encoding="utf-8-sig", newline="\r\n"
    )
    (folder / "glossary.csv").write_text("\n".join(glossary), encoding="utf-8")
    files = YearlyFiles(f"{folder}/all{{year}}.csv", 2010, 2013)
    return Delivery(files, f"{folder}/listing.csv", f"{folder}/glossary.csv")

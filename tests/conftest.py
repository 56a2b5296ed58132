import pytest

from loadloom import build_session
from loadloom.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_sources
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_sources()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))

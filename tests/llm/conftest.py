import pyarrow.parquet as pq
import pytest

from ticketlake.session import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions for these tiny corpora; each costs a Python worker round trip."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sample_texts(tiny) -> dict[int, str]:
    table = pq.read_table(f"{tiny}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))

"""Each batch query equals its plain-SQL statement, run by DuckDB."""

import os

import duckdb
import pytest

from feedpulse.plans import batch
from feedpulse.plans.sql_equivalents import sql_queries
from tests.helpers import normalized

TABLES = ("feed_messages", "topic_records", "archived_posts", "stored_metrics")
QUERIES = sorted(sql_queries())


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = getattr(batch, name)(spark, folder).toPandas()
    want = _duck(folder).execute(sql_queries()[name]).df()[list(got.columns)]
    assert len(got) == len(want)
    assert normalized(got).equals(normalized(want))

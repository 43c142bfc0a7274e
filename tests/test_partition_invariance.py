"""Jobs whose answer depends on ranks, running counts or neighbour searches
give the same rows when Spark lays the data out differently."""

from __future__ import annotations

import pytest

from steerage.plans import stores
from steerage.sources.passengers import passenger_union_frame

LAYOUT = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "65536",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def other_layout(spark):
    before = {k: spark.conf.get(k) for k in LAYOUT}
    for k, v in LAYOUT.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def moved(df) -> str:
    """The plan of ``df`` but for its scans, which list all columns of a file."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Relation" not in line)


def test_union_of_some_columns_moves_no_others(spark, sf0001):
    some = ["passenger_id", "pclass", "ticket"]
    found = passenger_union_frame(spark, sf0001, columns=some)
    whole = passenger_union_frame(spark, sf0001).select(*some, "source")
    assert "cabin" in moved(whole) and "cabin" not in moved(found)
    assert sorted(found.collect()) == sorted(whole.collect())


def test_ticket_consistency_moves_tickets_only(spark, sf0001):
    plan = moved(stores.ticket_consistency_check(spark, sf0001))
    assert "fare" in plan and "cabin" not in plan

"""Tests that the region join minimises shuffling of shingle sets, which make up most of its data."""

import pytest

from hearthmark.llm.voronoi import RegionJoin
from tests.support import settings


@pytest.mark.parametrize(
    "join", [RegionJoin(), RegionJoin(task_sets=10)], ids=["small", "large"]
)
def test_member_join_does_not_shuffle_shingles(spark, capsys, join):
    # Synthetic sets, each similar enough to match the next.
    sets_df = spark.range(30).selectExpr(
        "id AS set_id", "sequence(id, id + 9) AS shingles"
    )
    members_df = spark.range(30).selectExpr(
        "0 AS region", "id AS set_id", "10L AS size", "1L AS copies"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        links_df = join.links(sets_df, members_df)
        links_df.explain()
        assert "hashpartitioning(set_id" not in capsys.readouterr().out
        assert links_df.groupBy().sum("linked").first()[0] == 2 * 29

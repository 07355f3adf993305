"""Shards: equal row counts, gapless slots, equal texts together, whatever the table holds."""

from __future__ import annotations

from collections import Counter, defaultdict

from isotherm.llm.sharding import assign_shards


def _placed(spark, links, shards):
    rows = spark.createDataFrame([(i, link) for i, link in enumerate(links)], "doc_id long, link string")
    return assign_shards(rows, shards).collect()


def _check_law(placed, n, shards):
    assert sorted(row.doc_id for row in placed) == list(range(n))
    sizes = Counter(row["shard"] for row in placed)
    assert max(sizes.values(), default=0) - min((sizes.get(s, 0) for s in range(shards)), default=0) <= 1
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_groups_stay_whole(spark):
    links = [f"pair{i // 2}" if i < 60 else None if i % 3 else f"single{i}" for i in range(200)] + ["many"] * 20
    placed = _placed(spark, links, 5)
    _check_law(placed, len(links), 5)
    held = defaultdict(set)
    for row in placed:
        if row.link:
            held[row.link].add(row["shard"])
    assert all(len(found) == 1 for found in held.values())


def test_group_larger_than_a_shard_fills_whole_shards(spark):
    links = ["hot"] * 50 + [None] * 70
    placed = _placed(spark, links, 6)
    _check_law(placed, len(links), 6)
    assert len({row["shard"] for row in placed if row.link == "hot"}) == 3


def test_most_groups_meet_without_free_room(spark):
    placed = _placed(spark, [f"pair{i // 2}" for i in range(80)], 4)
    _check_law(placed, 80, 4)
    held = defaultdict(set)
    for row in placed:
        held[row.link].add(row["shard"])
    assert sum(len(found) > 1 for found in held.values()) < 40 // 3


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert _placed(spark, [], 3) == []
    _check_law(_placed(spark, ["a", "a"], 3), 2, 3)

"""Sets of whole-number keys against plain Python sets."""

import random

from refinery.operators.keysets import distinct_keys, join_key_set, key_set
from tests.test_plans import plan


def test_rows_are_chosen_by_key(spark):
    draw = random.Random(3)
    numbers = [None, 0, -1, 1, 63, 64, 1023, 1024, -1024, -1025, 2**31 - 1, -(2**31), *(draw.randrange(-3000, 3000) for _ in range(2000))]
    known, asked = numbers[::2] + numbers[:400], numbers[1::3] + numbers[:6]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "k int")
    found = lambda how: sorted((r[0] for r in join_key_set(frame(asked), "k", key_set(frame(known), "k"), how).collect()), key=repr)
    held = set(known) - {None}
    assert found("left_semi") == sorted((v for v in asked if v in held), key=repr)
    assert found("left_anti") == sorted((v for v in asked if v not in held), key=repr)
    assert distinct_keys(frame(known), "k").collect()[0][0] == len(held)
    assert distinct_keys(frame([None]), "k").collect()[0][0] == 0


def test_millions_of_keys_are_broadcast(spark):
    rows = join_key_set(spark.range(10), "id", key_set(spark.range(3_000_000), "id"), "left_anti")
    assert "BroadcastHashJoin" in plan(rows) and "SortMergeJoin" not in plan(rows)
    assert rows.isEmpty()

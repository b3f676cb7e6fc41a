"""What single tasks of the corpus operators hold in memory and pass on.  All rows are made up."""

import tracemalloc

import numpy as np
import pyarrow as pa

from claimsift.llm import jaccard_join, line_dedup


def packs_of(*packs):
    """Rows of packs as the join holds them; a set is ``(set_id, shingles, part)``."""
    kind = pa.list_(pa.struct([("set_id", pa.int64()), ("shingles", pa.list_(pa.int64())), ("extra", pa.int64()), ("least", pa.int64()), ("part", pa.int64())]))
    return pa.array([[{"set_id": i, "shingles": s, "extra": 0, "least": len(s), "part": part} for i, s, part in sets] for sets in packs], kind)


def settled(first, *others):
    n = len(others)
    batch = pa.RecordBatch.from_arrays([pa.array([0] * n), pa.array(range(1, n + 1)), packs_of(*[first] * n), packs_of(*others)], ["a", "b", "sets_a", "sets_b"])
    return [tuple(row.values()) for out in jaccard_join._settle(iter([batch])) for row in out.to_pylist()]


def test_sets_known_to_be_tied_give_one_link_for_each_part():
    common = list(range(20))
    crowd = [(i, [*common, 100 + i], 10) for i in range(10, 40)]  # all similar, and known to be
    others = [(i, [*common, 100 + i], 50) for i in range(50, 80)]
    stranger = (90, list(range(500, 520)), 90)
    assert settled(crowd[:15], crowd[15:]) == []
    assert settled(crowd, [*others, stranger]) == [(50, 10)]


def test_links_between_untied_sets_are_all_found():
    common = list(range(20))
    alone = [(i, [*common, 100 + i], i) for i in (1, 2, 3, 4)]
    assert sorted(settled(alone[:2], alone[2:])) == [(2, 1), (3, 1), (4, 1)]
    assert sorted(settled(alone[:2], alone[2:3], alone[3:])) == [(2, 1), (3, 1), (4, 1)]


def test_describing_lines_takes_little_memory_beside_the_texts():
    text = "\n".join(f"line {i} of a text with some words in it" for i in range(50))
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(4000)), pa.array([text] * 4000)], ["id", "text"])
    tracemalloc.start()
    try:
        for _ in line_dedup._describe(5)(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 << 20

"""Near copies against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from termsim.llm.near_duplicates import group_links, near_duplicates


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


@pytest.mark.parametrize("block_units", [1 << 18, 2000])
def test_classes_match_a_comparison_of_all_pairs(spark, block_units):
    draw, texts = random.Random(3), []
    for family in range(3):
        original = [f"w{family}x{i}" for i in range(150)]
        for _ in range(60):
            text = list(original)
            for place in draw.sample(range(5, 145, 5), draw.randint(0, 9)):
                text[place] = f"new{draw.getrandbits(40)}"
            texts.append(" ".join(text))
    texts += texts[:5]
    sets = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    smallest = list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(sets[i], sets[j]) >= 0.8]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(smallest[i], smallest[j])
            changed |= smallest[i] != smallest[j]
            smallest[i] = smallest[j] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(docs, block_units=block_units).collect()}
    assert [found[i].class_id for i in range(len(texts))] == smallest
    assert all(r.kept == (r.class_id == r.doc_id) for r in found.values())
    assert len(set(smallest)) > 3


def test_a_group_reports_one_link_for_each_class_that_joins():
    base = np.arange(100, dtype=np.uint64)
    texts = [base, base[:95], base[5:], base[:50], base + np.uint64(500)]
    everyone = np.ones(5, bool)
    assert len(group_links(texts, np.arange(5), everyone, everyone, 0.8)) == 2
    assert group_links(texts, np.array([0, 0, 0, 1, 2]), everyone, everyone, 0.8) == []

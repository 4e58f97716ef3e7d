"""Neighbours, groups and links of entity terms equal their SQL statement over all pairs."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from landing_checks import assert_same_rows, data_root, duck, duck_rows, spark_rows

from termsim.operators import associations
from termsim.plans import networks as N

JOBS = [
    ("top_similar_per_entity", N.top_similar_per_entity, N.TOP_SIMILAR_PER_ENTITY_SQL),
    ("mutual_nearest_entities", N.mutual_nearest_entities, N.MUTUAL_NEAREST_ENTITIES_SQL),
    ("entity_similarity_components", N.entity_similarity_components, N.ENTITY_SIMILARITY_COMPONENTS_SQL),
    ("gene_disease_associations", N.gene_disease_associations, N.GENE_DISEASE_ASSOCIATIONS_SQL),
    ("hidden_gene_disease_links", N.hidden_gene_disease_links, N.HIDDEN_GENE_DISEASE_LINKS_SQL),
]


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, landing, name, job, sql):
    tables_dir = os.path.join(data_root(), landing)
    assert_same_rows(spark_rows(job(spark, tables_dir), 6), duck_rows(duck(tables_dir), sql, 6))


def crowded_lines(seed: int) -> list[str]:
    """A made-up corpus with few huge documents, copied vectors and a term in every document."""
    draw = random.Random(seed)
    terms = [f"gene_{i}_gene" for i in range(60)] + [f"dis_{i}_dis" for i in range(30)]
    lines = [f"hub {' '.join(draw.choices(terms, k=150))}" for _ in range(3)]
    lines += [f"side{i} {' '.join(draw.choices(terms[: 30 * i + 30], k=80))}" for i in range(3)]
    lines += [f"d{i} {' '.join(draw.choices(terms, k=draw.randint(0, 6)))} word" for i in range(80)]
    return lines + ["only gene_x1_gene gene_x2_gene dis_x3_dis"] + ["", "hub gene_y1_gene gene_y2_gene gene_y3_gene"]


LANDED = "file_name string, line_no long, value string, arrived_at timestamp"


def landed(spark, values, retry=""):
    rows = [(f"landing/a/dt=2026-01-01/f{retry}.txt", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame([(*r, dt.datetime(2026, 1, 2 if retry else 1)) for r in rows], LANDED)


def test_second_delivery_changes_no_association(spark):
    values = ["1 gene_a_gene dis_b_dis gene_a_gene", "1 gene_a_gene", "2 dis_b_dis gene_c_gene", "", "3 x"]
    once = landed(spark, values)
    again = once.unionByName(once).unionByName(landed(spark, values, "_retry1"))
    expected = spark_rows(associations.gene_disease_associations(once))
    assert len(expected) == 2
    assert_same_rows(spark_rows(associations.gene_disease_associations(again)), expected)
    assert associations.gene_disease_associations(once.limit(0)).count() == 0
    assert associations.hidden_links(once.limit(0)).count() == 0


def test_hub_with_many_links_is_split(spark, monkeypatch):
    monkeypatch.setattr(associations, "HUB_LINKS", 4)
    values = [f"{i} gene_hub_gene gene_{i % 9}_gene" for i in range(27)]
    values += [f"{i} gene_hub_gene dis_{i % 3}_dis" for i in range(9)] + [str(i) for i in range(90)]
    found = associations.hidden_links(landed(spark, values)).collect()
    assert {(r.gene, r.disease) for r in found} == {(f"gene_{i}_gene", f"dis_{j}_dis") for i in range(9) for j in range(3)}
    assert all(r.bridges == ["gene_hub_gene"] and r.n_bridges == 1 for r in found)

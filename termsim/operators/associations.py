"""Links between entity terms from the lines that mention both.

Lines are counted once however often they are delivered, and a term counts once
a line however often it is repeated there. ``mention_counts`` gives the lines of
every term and of every pair; everything else follows from these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.functions.text import entity_kind, is_entity, line_terms
from termsim.operators.landing import dedupe_corpus_lines
from termsim.sources.shared import stored

LINKED_LINES = 3
LINKED_LIFT = 2
# Links of one kind that a task pairs with those of the other kind at a time.
HUB_LINKS = 1024


def line_entities(lines: DataFrame, *keep: str) -> DataFrame:
    """``(genes, diseases)`` with the distinct entity terms of every line, next to the columns in ``keep``."""
    found = F.array_distinct(F.filter(line_terms("value"), is_entity))
    of_kind = lambda kind: F.filter("found", lambda t: t.startswith(f"{kind}_"))
    return lines.select(*keep, found.alias("found")).select(
        *keep, of_kind("gene").alias("genes"), of_kind("dis").alias("diseases")
    )


def gene_disease_associations(lines: DataFrame) -> DataFrame:
    """How far the common mentions of each gene and disease exceed chance.

    Returns ``gene, disease, lines_both, lines_gene, lines_disease, lift,
    log_likelihood`` for every gene and disease that share a line.
    ``log_likelihood`` compares the table of lines with and without each of the
    two with the one expected if they were independent. Its cells come from the
    counts of single terms and pairs, so no line is looked at twice.
    """
    entities = stored(line_entities(dedupe_corpus_lines(lines)), "line-entities")
    single = entities.select(F.explode(F.concat("genes", "diseases")).alias("term")).groupBy("term").agg(
        F.count("*").alias("n")
    )
    of = lambda name: single.select(F.col("term").alias(name), F.col("n").alias(f"lines_{name}"))
    pairs = (
        entities.select("diseases", F.explode("genes").alias("gene"))
        .select("gene", F.explode("diseases").alias("disease"))
        .groupBy("gene", "disease")
        .agg(F.count("*").alias("lines_both"))
    )
    total = entities.agg(F.count("*")).scalar()
    both, gene, disease = (F.col(f"lines_{c}") for c in ("both", "gene", "disease"))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * F.col("n") / (row * column))).otherwise(0.0)

    n = F.col("n")
    likelihood = (
        cell(both, gene, disease)
        + cell(gene - both, gene, n - disease)
        + cell(disease - both, n - gene, disease)
        + cell(n - gene - disease + both, n - gene, n - disease)
    )
    return (
        pairs.join(of("gene"), "gene")
        .join(of("disease"), "disease")
        .withColumn("n", total.cast("double"))
        .select(
            "gene",
            "disease",
            "lines_both",
            "lines_gene",
            "lines_disease",
            (both * n / (gene * disease)).alias("lift"),
            (2 * likelihood).alias("log_likelihood"),
        )
    )


def entity_links(entities: DataFrame, least_lines: int = LINKED_LINES, least_lift: int = LINKED_LIFT) -> DataFrame:
    """``(a, b)``, both ways, of entity terms that share lines far more often than by chance.

    A pair can only reach ``least_lines`` if both its terms do, so rarer terms
    are dropped from the lines before these are paired.
    """
    # Lines are numbered before they are unnested; the numbers only hold once stored.
    numbered = entities.withColumn("line", F.monotonically_increasing_id())
    each = stored(numbered.select("line", F.explode(F.concat("genes", "diseases")).alias("term")), "line-terms")
    single = stored(
        each.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= least_lines), "frequent-terms"
    )
    frequent = each.join(single.select("term"), "term", "left_semi").groupBy("line").agg(
        F.collect_list("term").alias("terms")
    )
    pairs = (
        frequent.select("terms", F.explode("terms").alias("a"))
        .select("a", F.explode("terms").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("both"))
        .where(F.col("both") >= least_lines)
    )
    of = lambda name: single.select(F.col("term").alias(name), F.col("n").alias(f"n_{name}"))
    total = entities.agg(F.count("*")).scalar()
    product = lambda x, y: x.cast("decimal(18,0)") * y.cast("decimal(18,0)")
    often = product(F.col("both"), total) >= product(F.col("n_a"), F.col("n_b") * least_lift)
    links = stored(pairs.join(of("a"), "a").join(of("b"), "b").where(often).select("a", "b"), "entity-links")
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def hidden_links(lines: DataFrame) -> DataFrame:
    """``(gene, disease, n_bridges, bridges)``: pairs never in one line, but linked to the same terms.

    Paths of two links are opened at the term in the middle. Its links to the
    rarer kind are repeated for every portion of its links to the other kind,
    so a term linked to very many others is worked on by many tasks.
    """
    entities = stored(line_entities(dedupe_corpus_lines(lines)), "line-entities")
    links = entity_links(entities).select(F.col("a").alias("bridge"), F.col("b").alias("end"), entity_kind("b").alias("kind"))
    of_kind = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    degrees = (
        links.groupBy("bridge")
        .agg(of_kind("gene").alias("genes"), of_kind("dis").alias("diseases"))
        .where("genes > 0 AND diseases > 0")
        .select(
            "bridge",
            F.when(F.col("genes") >= F.col("diseases"), "gene").otherwise("dis").alias("split"),
            F.ceil(F.greatest("genes", "diseases") / HUB_LINKS).cast("int").alias("portions"),
        )
    )
    dealt = links.join(degrees, "bridge").select(
        "bridge",
        "end",
        "kind",
        F.explode(
            F.when(
                F.col("kind") == F.col("split"), F.array(F.pmod(F.xxhash64("end"), F.col("portions")).cast("int"))
            ).otherwise(F.sequence(F.lit(0), F.col("portions") - 1))
        ).alias("portion"),
    )
    side = lambda kind, name: dealt.where(F.col("kind") == kind).select("bridge", "portion", F.col("end").alias(name))
    known = (
        entities.select("diseases", F.explode("genes").alias("gene"))
        .select("gene", F.explode("diseases").alias("disease"))
        .distinct()
    )
    return (
        side("gene", "gene")
        .join(side("dis", "disease"), ["bridge", "portion"])
        .join(known, ["gene", "disease"], "left_anti")
        .groupBy("gene", "disease")
        .agg(F.array_sort(F.collect_list("bridge")).alias("bridges"))
        .select("gene", "disease", F.size("bridges").alias("n_bridges"), "bridges")
    )

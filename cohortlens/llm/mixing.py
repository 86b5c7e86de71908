"""Mix documents so that sources, languages and topics each reach a target share of tokens.

Iterative proportional fitting rakes the token weights of the cells (source,
language, topic) until each of the three margins fits its target. A document
then takes part as often as its cell's weight says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus
from cohortlens.sources.storage import cut_lineage

MARGINS = ("source", "lang", "topic")
#: Targets are the corpus's own shares to this power: below one, small groups gain at the cost of large ones.
FLATTENING = 0.5
#: Fitting stops when no margin is off by more than this share of all tokens, or after so many passes.
TOLERANCE, PASSES, PASSES_PER_WRITE = 1e-3, 40, 4


def text_topic(text: Column) -> Column:
    """What a text mainly is, told by its form."""
    return (F.when(text.rlike(r"(?: \| \S+){3}"), "table")
            .when(text.rlike(r"\b[Ll]icen[cs]ed?\b"), "licence")
            .when(text.rlike(r"@[^\s@]+\.\w|\d{6,}"), "records")
            .when(text.isNotNull(), "prose"))


def count_tokens(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("double")


def target_tokens(cells: DataFrame, targets: DataFrame | None = None, power: float = FLATTENING) -> DataFrame:
    """``cells`` with a column ``<margin>_target`` for each margin: the tokens it should have.

    ``targets`` (margin, value, share) gives shares of all tokens. Groups it
    does not name divide what is left by their own shares to ``power``. Given
    shares that leave nothing, or nobody to take the rest, are scaled to one in all.
    """
    for margin in MARGINS:
        shares = cells.groupBy(margin).agg(F.sum("tokens").alias("own"))
        if targets is None:
            shares = shares.withColumn("share", F.lit(None).cast("double"))
        else:
            given = targets.where(F.col("margin") == margin).select(F.col("value").alias("named"), F.col("share").cast("double").alias("share"))
            shares = shares.join(given, shares[margin].eqNullSafe(given["named"]), "left")
        shares = shares.withColumn("flat", F.when(F.col("share").isNull(), F.pow("own", F.lit(power))))
        total, named, flat = (x or 0.0 for x in shares.agg(F.sum("own"), F.sum("share"), F.sum("flat")).first())
        rest = max(1.0 - named, 0.0) if flat else 0.0
        share = F.coalesce("share", F.col("flat") * (rest / (flat or 1.0)))
        shares = shares.select(F.col(margin).alias("key"), (share * (total / ((named + rest) or 1.0))).alias(f"{margin}_target"))
        cells = cells.join(shares, cells[margin].eqNullSafe(shares["key"])).drop("key")
    return cells


def rake(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Fit ``weight`` of each cell (``MARGINS``, tokens, targets) to all targets in turn.

    Targets can contradict each other, as when a source is all there is of a
    language. Passes then end at their limit, with the last margin met.
    """
    cells = cells.withColumn("weight", F.col("tokens"))
    for _ in range(PASSES // PASSES_PER_WRITE):
        for margin in MARGINS * PASSES_PER_WRITE:
            reached = F.sum("weight").over(Window.partitionBy(margin))
            cells = cells.withColumn("weight", F.when(reached > 0, F.col("weight") * F.col(f"{margin}_target") / reached).otherwise(0.0))
        cells = cut_lineage(spark, cells, "mixing-weights")
        off = [cells.groupBy(m).agg((F.abs(F.sum("weight") - F.first(f"{m}_target"))).alias("off")) for m in MARGINS]
        worst = off[0].select("off").union(off[1].select("off")).union(off[2].select("off")).agg(F.max("off")).first()[0]
        if (worst or 0.0) <= TOLERANCE * (cells.agg(F.sum("tokens")).first()[0] or 1.0):
            break
    return cells


def describe(documents: DataFrame, topic: Column | None = None) -> DataFrame:
    """``documents`` with topic, tokens and ``draw``, a number from 0 to 1 by a hash of id and text.

    Existing columns of these names are replaced.
    """
    topic = text_topic(F.col("text")) if topic is None else topic
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    return documents.withColumns({"topic": topic, "tokens": count_tokens(F.col("text")), "draw": draw})


def fitted_cells(spark: SparkSession, described: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Each cell (source, language, topic) of ``described`` documents with its tokens, targets and fitted ``weight`` in tokens."""
    sums = cut_lineage(spark, described.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mixing-cells")
    return rake(spark, target_tokens(sums, targets))


def target_report(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """How near fitted ``cells`` came to each target.

    Returns margin, value, target_share, reached_share and ``missed``, true if
    they differ by more than ``tolerance``. Targets are missed where they
    contradict each other: a source that is all there is of a language can't
    have another share than that language.
    """
    rows = cells.select("weight", F.explode(F.array(*(F.struct(
        F.lit(m).alias("margin"), F.col(m).cast("string").alias("value"), F.col(f"{m}_target").alias("target")) for m in MARGINS))).alias("part"))
    groups = rows.groupBy("part.margin", "part.value").agg(F.first("part.target").alias("target"), F.sum("weight").alias("reached"))
    total = F.sum("target").over(Window.partitionBy("margin"))
    return groups.select("margin", "value", (F.col("target") / total).alias("target_share"), (F.col("reached") / total).alias("reached_share"),
                         (F.abs(F.col("reached") - F.col("target")) > tolerance * total).alias("missed"))


def mixing_weights(spark: SparkSession, described: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """``described`` documents with ``weight`` and ``copies`` in place of ``draw``.

    ``weight`` is how often a document should take part; ``copies`` is that
    number rounded up or down by its draw, so that a group's expected
    tokens meet its targets and a rerun draws the same documents. ``cells``
    are those of ``fitted_cells``; without them, the default targets are fitted. A null
    source, language or topic is a group of its own. Documents without tokens
    have weight 1. Existing columns of these names are replaced.
    """
    cells = fitted_cells(spark, described) if cells is None else cells
    cells = cells.select(*(F.col(m).alias(f"cell_{m}") for m in MARGINS), (F.col("weight") / F.col("tokens")).alias("cell_weight"))
    same = [described[m].eqNullSafe(cells[f"cell_{m}"]) for m in MARGINS]
    weight = F.when(F.col("tokens") > 0, F.col("cell_weight")).otherwise(1.0)
    return (described.join(cells, same, "left").withColumn("weight", weight)
            .withColumn("copies", F.floor(F.col("weight") + F.col("draw")))
            .drop("draw", "cell_weight", *(f"cell_{m}" for m in MARGINS)))


def mixed_documents(spark: SparkSession, documents: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """The documents that the mixture draws, with ``copies``, the times each takes part.

    ``targets`` (margin, value, share) are as for ``target_tokens``.

    Their other columns stay as they are, whatever their names.
    """
    columns = [c for c in documents.columns if c != "copies"]
    described = describe(documents.select("doc_id", "text", "source", "lang", F.struct(*columns).alias("row"))).drop("text")
    return mixing_weights(spark, described, fitted_cells(spark, described, targets)).where("copies > 0").select(*(F.col("row")[c].alias(c) for c in columns), "copies")


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and drawn copies of every document; texts are read once, for their description."""
    described = describe(read_corpus(spark, tables_dir, "documents")).select("doc_id", *MARGINS, "tokens", "draw")
    return mixing_weights(spark, cut_lineage(spark, described, "described-documents"))

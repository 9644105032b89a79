"""Mixing sources to target weights, with DataFrame operations only.

Every source gets a budget of words. Its documents are put in a random but repeatable
order (a hash of the id), and words are taken along that order until the budget is met;
a source that is smaller than its budget is gone through again. The running sums are
built in two levels, inside hash ranges and over the ranges' totals, so that no task ever
holds a whole source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrank.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Add ``target`` (double) to one row per source with ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes. No target exceeds ``max_epochs`` times its source's size; what is cut off is shared
    again by weight. With the sources sorted by size per weight, the capped ones come first,
    and the level that the others reach follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * max_epochs
    by_ratio = Window.orderBy("ratio", "weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap")
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (sources
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))
            .withColumn("cap", cap.cast("double")).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("weight", "cap", "ratio", "level"))


def taken_words(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, range_rows: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, and ``taken``.

    ``taken`` is how many words the mix takes from the document, repeats counted: whole passes
    over the source first, then the rest of the budget along the hash order, where the last
    document is taken in part. It never exceeds ``max_epochs`` times ``size``. A null text has no
    words, null is a source like any other, repeated rows count each time, and an empty table
    gives an empty result. ``range_rows`` is the mean number of rows in a hash range.
    """
    sized = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = budgets(sources, weights, max_epochs).withColumnRenamed("source", "of")
    key = F.xxhash64(F.lit("mix"), "doc_id")
    share = (key.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("key", key)
            .withColumn("part", F.floor(share * F.ceil(F.col("n_docs") / range_rows))))
    before = F.sum("size").over(Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    start = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")
                                    .rowsBetween(Window.unboundedPreceding, 0)) - F.col("part_size")
    parts = parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), start.alias("part_start"))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("part_start") - F.col("before")
    return (rows.withColumn("before", before)
            .join(parts, F.col("source").eqNullSafe(F.col("of_source")) & F.expr("part <=> of_part"))
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken")))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
          **options) -> DataFrame:
    """The mix itself: ``docs`` with every row repeated as often as it is taken.

    A document that is taken in part ends after the taken words; there is at most one per
    source. Documents of which nothing is taken, those without words included, are left out.
    Ids should be unique; rows that share an id and a size may swap their shares.
    """
    named = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same = Window.partitionBy("id", "source", "size").orderBy("nr")
    whole = (docs.select(named, F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
             .withColumn("nr", F.lit(0)).withColumn("nr", F.row_number().over(same)))
    take = (taken_words(docs, id_col, source_col, text_col, **options).where("taken > 0")
            .select(F.col("doc_id").alias("id"), F.col("source"), "size", "taken").withColumn("nr", F.lit(0))
            .withColumn("nr", F.row_number().over(same))
            .select(*[F.col(c).alias(f"take_{c}") for c in ("id", "source", "size", "nr")], "taken"))
    keys = [F.col(c).eqNullSafe(F.col(f"take_{c}")) for c in ("id", "source", "size", "nr")]
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    rows = whole.join(take, keys).withColumn("copy", F.explode(copies))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    # Each piece is a word with the white space after it; white space before the first word is a piece too.
    pieces = F.split(F.col("row")[text_col], r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.col("row")[text_col].rlike(r"\A[\x20\x09-\x0D]").cast("int")
    text = F.when(words == F.col("size"), F.col("row")[text_col]).otherwise(F.array_join(F.slice(pieces, F.lit(1), words + lead), ""))
    return rows.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])

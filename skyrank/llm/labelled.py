"""Labelled texts for fitting classifiers: which rows may be learned from, and a bounded sample of them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id's text modulo ``folds`` is ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 1500, max_chars: int = 40_000,
           id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` rows of each class, the same ones on every run.

    Labels are picked by a hash of their id before any text is read. Texts of more than
    ``max_chars`` characters are left out, which bounds what the fitting process holds.
    Null labels and labels without a document do not count.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(per_class) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.length("text") <= max_chars)
    rows = texts.join(picked[0].union(picked[1]), "id").select("id", "text", "label").toArrow()
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending"), ("text", "ascending")])
    text = pa.concat_arrays(rows["text"].chunks) if rows.num_rows else pa.array([], pa.string())
    return text, rows["label"].to_numpy().astype(np.int64)

"""The narrow view of a documents table that the operators share, and tables saved between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import checkpoint_root

#: Stands for a missing document id, so that ids compare and join as plain numbers; it sorts first.
NO_ID = -(2**63)


def with_keys(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """The columns doc (the id), mark (a fingerprint of the text) and text ('' where null)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("mark"), text.alias("text")]


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, mark, text) of every document.

    Nothing else of ``docs`` is read, so other columns can have any name.
    Rows that agree in id and text count as one document that was delivered
    more than once; rows that share only the id are told apart by ``mark``.
    """
    return docs.select(*with_keys(id_col, text_col))


def plain_id(col: Column | str = "doc") -> Column:
    """The id as the caller knows it: null where it was missing."""
    return F.nullif(F.col(col) if isinstance(col, str) else col, F.lit(NO_ID))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    The files stay until the checkpoint folder is emptied, because the
    returned frame still needs them.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """A new path under the checkpoint folder that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"


#: Rows of a small table that may be sent to every executor.
BROADCAST_ROWS = 200_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has few rows; else as it is, for Spark to join by key."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df

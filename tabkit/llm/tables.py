"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import fresh_folder


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a new table in the session's shared folder.

    Later steps then neither recompute the rows nor depend on the executors that made
    them.
    """
    path = fresh_folder(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def labelled_sample(labels: DataFrame, column: str, held_out: int, parts: int, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """Training ids with their label, and how many rows each label has.

    Ids whose CRC-32 leaves the remainder ``held_out`` by ``parts`` are kept out, as are
    rows without an id or label.  At most ``per_class`` ids of each label are taken, in
    the order of a hash.
    """
    known = (
        labels.select("doc_id", F.col(column).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .where(F.crc32(F.col("doc_id").cast("string")) % parts != held_out)
    )
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    taken = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    return taken[0].unionAll(taken[1]), {y: counts.get(y, 0) for y in (0, 1)}


def held_out_column(held_out: int, parts: int):
    """Whether a document's id belongs to the held-out part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))

"""Which fields of a colic record the prediction of its outcome needs.

A forest learns from every prepared field and predicts the test rows.  Then each field's
values are shuffled among the test rows: the more predictions go wrong, the more the forest
relies on that field.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.plans.colic import KEPT_OUTCOMES, LABEL, PREPARED_COLUMNS, load_prepared, split_rows
from tabkit.plans.compare import DIED, LIVED, dealt, fitted, learned_features, numbers_and_codes
from tabkit.storage import written

FIELDS = tuple(c for c in PREPARED_COLUMNS if c not in ("line_id", LABEL))
# Test rows among which one task shuffles a field.
BLOCK_ROWS = 200_000


def shuffled_fields(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each row and field, the row's ``line_id``, the ``field`` and the ``value`` of
    another row, so that each value is handed on exactly once.

    Rows are dealt at random into blocks and ordered at random within them, for each field
    anew; each row then takes the next one's value, and the last row the first one's.
    """
    blocks = rows.count() // block_rows + 1
    values = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in FIELDS))
    long = rows.select("line_id", F.inline(values)).withColumns(
        {"block": F.pmod(F.xxhash64("field", "line_id"), F.lit(blocks)), "place": F.xxhash64("line_id", "field")}
    )
    block = Window.partitionBy("field", "block").orderBy("place", "line_id")
    value = F.struct("value")
    taken = F.coalesce(F.lead(value).over(block), F.first(value).over(block))
    return long.select("line_id", "field", taken["value"].alias("value"))


def with_shuffled(rows: DataFrame) -> DataFrame:
    """The rows as they are, with a null ``field``, and once more for each field with that
    field shuffled."""
    kinds = dict(rows.dtypes)
    swapped = {c: F.when(F.col("field") == c, F.col("value").cast(kinds[c])).otherwise(F.col(c)) for c in FIELDS}
    # merged, since test rows are too many to broadcast although their files are small
    other = rows.join(shuffled_fields(rows).hint("merge"), "line_id").withColumns(swapped).drop("value")
    return rows.withColumn("field", F.lit(None).cast("string")).unionByName(other)


def worth(rows: DataFrame) -> DataFrame:
    """Per ``field`` of prepared rows with ``is_train``: the number of ``test_rows``, how many
    a forest fitted on the training rows gets ``right``, how many with the field shuffled
    (``right_shuffled``), and the share ``lost`` (null without test rows).

    ``line_id`` names one row.  If all training rows have the same label, or there are none,
    every prediction is the commonest label and no field loses anything.
    """
    rows = written(rows, "split_records")
    labels = {r[LABEL]: r["count"] for r in rows.where("is_train").groupBy(LABEL).count().collect()}
    test = with_shuffled(rows.where("not is_train"))
    if len(labels) < len(KEPT_OUTCOMES):
        scored = test.withColumn("predicted", F.lit(next(iter(labels), LIVED)))
    else:
        train = numbers_and_codes(rows.where("is_train"))
        features = learned_features(train)
        dealt_out = features(dealt(train)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = fitted("random_forest", dealt_out)
        finally:
            dealt_out.unpersist()
        predicted = F.when(F.col("prediction") == 1.0, DIED).otherwise(LIVED)
        scored = model.transform(features(numbers_and_codes(test, ["field"]), ["field"])).withColumn("predicted", predicted)
    right = F.count_if(F.col(LABEL) == F.col("predicted"))
    found = {r["field"]: (r["n"], r["right"]) for r in scored.groupBy("field").agg(F.count(F.lit(1)).alias("n"), right.alias("right")).collect()}
    n, as_is = found.get(None, (0, 0))
    results = []
    for field in FIELDS:
        shuffled = found.get(field, (0, 0))[1]
        results.append((field, n, as_is, shuffled, (as_is - shuffled) / n if n else None))
    return rows.sparkSession.createDataFrame(results, "field string, test_rows long, right long, right_shuffled long, lost double")


def field_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each field of the colic records adds to the prediction of their outcome."""
    return worth(split_rows(load_prepared(spark, tables_dir)))

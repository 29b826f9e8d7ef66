"""Which exposures and conditions go with symptoms, beyond what age and sex explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions.flags import any_flag_set, flag_set
from tabkit.functions.text import trimmed
from tabkit.operators.cleaning import complete_rows
from tabkit.plans.repair import UNKNOWN_AGE
from tabkit.plans.survey import RISK_CONDITIONS, SYMPTOMS, load_screening

FACTORS = ("contact", "travelled", *RISK_CONDITIONS)
# Standard errors on either side of the estimate that hold 95% of a normal distribution.
WIDTH = 1.96
_COUNTS = ("with_ill", "with_well", "without_ill", "without_well")


def counts_by_stratum(responses: DataFrame) -> DataFrame:
    """Responses with and without each factor, ill or not, per sex and ten years of age.

    All factors are counted in one pass, so what is shuffled is a few numbers per stratum.
    """
    once = responses.select(
        "response_id",
        F.upper(trimmed(F.col("sex"))).alias("sex"),
        F.floor(F.col("age") / 10).alias("decade"),
        any_flag_set(SYMPTOMS).alias("ill"),
        *(flag_set(f).alias(f) for f in FACTORS),
    ).dropDuplicates(["response_id"])
    ill = F.col("ill")
    cells = lambda f: zip(_COUNTS, (F.col(f) & ill, F.col(f) & ~ill, ~F.col(f) & ill, ~F.col(f) & ~ill))
    wide = once.groupBy("sex", "decade").agg(*(F.count_if(cell).alias(f"{f}_{name}") for f in FACTORS for name, cell in cells(f)))
    rows = [F.struct(F.lit(f).alias("factor"), *(F.col(f"{f}_{name}").alias(name) for name in _COUNTS)) for f in FACTORS]
    return wide.select("sex", "decade", F.inline(F.array(*rows)))


def odds_ratios(strata: DataFrame) -> DataFrame:
    """Per ``factor``: its four counts, the ``crude`` odds ratio of being ill, and the
    Mantel-Haenszel ratio ``adjusted`` for the strata with its 95% interval from ``low`` to
    ``high`` (variance after Robins, Breslow and Greenland).

    A ratio that would divide by zero is null, and so is the interval unless the adjusted
    ratio is above zero.
    """
    a, b, c, d = (F.col(name).cast("double") for name in _COUNTS)
    n = a + b + c + d
    # cross products, and the shares of the diagonals
    terms = strata.where(n > 0).withColumns({"r": a * d / n, "s": b * c / n, "p": (a + d) / n, "q": (b + c) / n})
    sums = terms.groupBy("factor").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.sum("r").alias("r"),
        F.sum("s").alias("s"),
        F.sum(F.expr("p * r")).alias("pr"),
        F.sum(F.expr("p * s + q * r")).alias("cross"),
        F.sum(F.expr("q * s")).alias("qs"),
    )
    variance = F.expr("pr / (2 * r * r) + cross / (2 * r * s) + qs / (2 * s * s)")
    spread = F.when((F.col("r") > 0) & (F.col("s") > 0), WIDTH * F.sqrt(variance))
    return sums.withColumn("adjusted", F.try_divide("r", "s")).select(
        "factor",
        *_COUNTS,
        F.try_divide(a * d, b * c).alias("crude"),
        "adjusted",
        (F.col("adjusted") * F.exp(-spread)).alias("low"),
        (F.col("adjusted") * F.exp(spread)).alias("high"),
    )


def risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much likelier symptoms are with each exposure and risk condition, among complete
    responses of known age.  Without any response all counts are 0."""
    responses = complete_rows(load_screening(spark, tables_dir)).where(F.col("age") != UNKNOWN_AGE)
    found = odds_ratios(counts_by_stratum(responses))
    every = spark.createDataFrame([(f,) for f in FACTORS], "factor string")
    return every.join(found, "factor", "left").fillna(0, list(_COUNTS))

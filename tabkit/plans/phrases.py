"""Fixed phrases of a text collection, and the words that tell its files apart.

Words are longest runs of letters in lower case, with composed accents; everything else
separates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions.names_text import composed
from tabkit.operators.ordering import ranked
from tabkit.plans.wordcount import load_lines
from tabkit.sources.text import read_named_text
from tabkit.storage import written

PHRASES = 100
LEAST_COUNT = 5
KEYWORDS = 10


def letter_words(line: Column) -> Column:
    """The words of a line, in order."""
    return F.array_remove(F.split(F.lower(composed(line)), r"[^\p{L}\p{M}]+"), "")


def phrases(lines: DataFrame, k: int = PHRASES, least: int = LEAST_COUNT) -> DataFrame:
    """The ``k`` pairs of neighbouring words in ``line`` that stand together far more often
    than chance, with their log-likelihood ratio as ``score``.

    Pairs are counted once and written; how often a word is first or second in a pair
    then follows from those counts, not from the lines.  The joins with these totals are
    free of aggregation, so Spark may split those of a very common word.
    """
    words = lines.select(letter_words(F.col("line")).alias("words"))
    neighbours = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words")).alias("second"))
    pairs = (
        words.where(F.size("words") > 1)
        .select(F.inline(neighbours))
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    pairs = written(pairs, "word_pairs")
    all_pairs = pairs.agg(F.sum("count").alias("n")).first()["n"] or 0
    total = lambda word: pairs.groupBy(word).agg(F.sum("count").alias(f"{word}_total"))
    common = pairs.where(F.col("count") >= least).join(total("first"), "first").join(total("second"), "second")
    n, both, a, b = F.lit(float(all_pairs)), F.col("count"), F.col("first_total"), F.col("second_total")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * n / (row * column))).otherwise(0.0)

    ratio = cell(both, a, b) + cell(a - both, a, n - b) + cell(b - both, n - a, b) + cell(n - a - b + both, n - a, n - b)
    scored = (
        common.withColumn("expected", a * (b / n))
        .where(F.col("count") > F.col("expected"))
        .select("first", "second", "count", "expected", F.round(2 * ratio, 3).alias("score"))
    )
    return ranked(scored, k, [F.desc("score"), F.asc("first"), F.asc("second")])


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred pairs of neighbouring words most bound to each other."""
    return phrases(load_lines(spark, tables_dir))


def file_words(lines: DataFrame, line_ends: bool = False) -> DataFrame:
    """Every ``word`` of every ``line``, with the line's ``file_id``.  With ``line_ends`` a null
    word ends each line, so that files without words have rows too."""
    words = letter_words(F.col("line"))
    if line_ends:
        words = F.array_append(words, F.lit(None).cast("string"))
    # the outer explode keeps Spark from splitting each line once more to see if it has words
    found = lines.select("file_id", words.alias("words")).select("file_id", F.explode_outer("words").alias("word"))
    return found if line_ends else found.where(F.col("word").isNotNull())


def keywords(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words that best tell each file from the others.

    ``lines`` has a ``file_id`` and a ``line``.  A word's ``score`` is its ``count`` in the
    file times the log of how many times more files there are than ``files`` that have
    it, so words of every file are never listed.

    The lines are read once: the files are counted while their words are written, by the
    one row that each file has for its line ends.
    """
    counts = file_words(lines, line_ends=True).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("count"))
    seen = Observation()
    counts = written(counts.observe(seen, F.count_if(F.col("word").isNull()).alias("files")), "file_words")
    counts = counts.where(F.col("word").isNotNull())
    all_files = seen.get["files"]
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < all_files)
    score = F.round(F.col("count") * F.log(F.lit(float(all_files)) / F.col("files")), 6)
    scored = counts.join(files, "word").withColumn("score", score)
    # cut to the first k before rows are dealt out by file, so long files cost little
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("score"), F.asc("word")))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("file_id", "rank", "word", "count", "files", "score")


def folder_keywords(spark: SparkSession, path: str, name: str = r"([0-9]+)\.txt$", k: int = KEYWORDS) -> DataFrame:
    """The same for a folder of text files, whose ids are the numbers that the pattern
    ``name`` finds in their paths; files without one are an error."""
    return keywords(read_named_text(spark, path, name), k)

"""A word index of text files: where a word stands, without reading the files again.

The index is a table sorted by word, so a reader who asks for one word skips all row
groups and pages whose range of words leaves it out.  The lines of a word in a file are
kept in sections, so neither a very common word nor a very long file makes one huge row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit import storage
from tabkit.plans.phrases import letter_words
from tabkit.plans.wordcount import load_lines

# Lines of a file whose places share a row of the stored index.
SECTION_LINES = 100_000


def section_words(lines: DataFrame, section_lines: int = SECTION_LINES) -> DataFrame:
    """Each ``word`` of each ``section`` of a file, with its ``count`` there and the ascending
    ``lines`` that contain it.

    The lines of a section are brought together, so their words are grouped without being
    dealt out one by one.  However large the table is, a task gets a quarter of a section's
    lines on average, so that full sections of long files seldom meet in one task.
    """
    tasks = max(lines.rdd.getNumPartitions(), math.ceil(4 * lines.count() / section_lines))
    section = F.floor(F.col("line_no") / section_lines).alias("section")
    split = lines.select("file_id", "line_no", section, letter_words(F.col("line")).alias("words"))
    dealt = split.repartition(tasks, "file_id", "section")
    # the outer explode keeps Spark from splitting each line once more to see if it has words
    words = dealt.select("file_id", "line_no", "section", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
    return words.groupBy("word", "file_id", "section").agg(
        F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("line_no")).alias("lines")
    )


def write_index(lines: DataFrame, folder: str, section_lines: int = SECTION_LINES) -> DataFrame:
    """Index the words of ``line`` by ``file_id`` and ``line_no`` in ``folder`` (a new
    folder), and return the stored index.

    Each row has a ``word``, its ``file_id``, the ``section`` of the file, the word's
    ``count`` there, the ascending ``lines`` that contain it, and in how many ``sections``
    of the file the word stands.  Words are runs of letters in lower case, with composed
    accents; none is left out.
    """
    # written, since dealing rows out by ranges reads them twice
    found = storage.written(section_words(lines, section_lines), "section_words").repartitionByRange("word", "file_id")
    # the window has the order of the stored rows, so they are sorted only once
    word_in_file = Window.partitionBy("word", "file_id").orderBy("section")
    sections = F.count(F.lit(1)).over(word_in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found.withColumn("sections", sections).sortWithinPartitions("word", "file_id", "section").write.parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def places(index: DataFrame) -> DataFrame:
    """One row per word and file of a stored index, its sections put together.  Only words
    that stand in several sections of a file have to be grouped."""
    whole = index.where(F.col("sections") == 1).select("word", "file_id", "count", "lines")
    sections = F.array_sort(F.collect_list(F.struct("section", "lines")))
    joined = (
        index.where(F.col("sections") > 1)
        .groupBy("word", "file_id")
        .agg(F.sum("count").alias("count"), sections.alias("sections"))
        .select("word", "file_id", "count", F.flatten("sections.lines").alias("lines"))
    )
    return whole.unionAll(joined)


def find_word(index: DataFrame, word: str) -> DataFrame:
    """The files and lines that contain ``word`` (lower case, composed accents); only that
    word's part of the index is read."""
    return places(index.where(F.col("word") == word))


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the text files with its places.  The index stays in a new folder of the
    session's shared folder."""
    return places(write_index(load_lines(spark, tables_dir), storage.fresh_folder(spark, "tables", "search-index")))

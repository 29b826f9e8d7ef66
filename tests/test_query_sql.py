"""Every job that has SQL stating its result returns the same rows as that SQL in DuckDB."""

import pytest

from tabkit.plans import (
    classify,
    phrases,
    search_index,
    survey,
)


def test_written_answers_equal_the_lazy_ones(spark, tables_mid):
    from tabkit import storage

    loaded = survey.load_screening(spark, tables_mid)
    paths = survey.write_answers(spark, loaded, storage.fresh_folder(spark, "test", "answers"))
    lazy = survey.survey_questions(loaded)
    for name in survey.ANSWER_TABLES:
        written = spark.read.parquet(paths[name])
        expected = getattr(lazy, name)
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, name

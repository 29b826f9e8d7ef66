"""Run one job from the command line and write its result as Parquet.

    python -m tabkit --list
    python -m tabkit word_count --tables /data/tables --out /data/out/word_count
    spark-submit --py-files tabkit.zip tabkit/__main__.py word_count \
        --tables s3://bucket/tables --out s3://bucket/out/word_count

The session comes from ``SparkSession.builder.getOrCreate()``, so the master,
``spark.checkpoint.dir`` and other settings come from spark-submit or the
defaults.  The output path must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tabkit.plans import (
    classify,
    colic,
    drift,
    files,
    outbreaks,
    phrases,
    record_repair,
    release,
    repair,
    risks,
    search_index,
    survey,
    wordcount,
    worth,
)

# Public jobs: every function of these modules taking (spark, tables_dir).
JOB_MODULES = (
    survey, repair, record_repair, release, risks, outbreaks, colic, drift, classify, worth, wordcount, phrases, search_index, files,
)
JOB_NAMES = {
    "screening_report", "screening_dedup_report", "screening_rows_removed", "screening_complete_rows",
    "screening_shape", "screening_preview", "youngest_fifty", "contact_names", "contact_count",
    "risk_condition_people", "diabetic_women_ages", "diabetic_women_mean_age", "symptomatic_people",
    "travellers_by_sex", "people_by_clinic", "screening_missing_profile", "flag_value_counts",
    "project_columns", "rename_columns", "age_quantiles_approx", "distinct_names_approx",
    "duplicate_responses", "late_arrivals", "people_by_normalized_name",
    "delimited_scan", "outcome_values", "outcome_filter", "temperature_cast", "prepared_rows_removed",
    "prepare_labeled", "complete_records", "record_missing_profile", "record_line_rewrite",
    "train_test_split", "label_balance", "outcome_by_feature",
    "category_index", "assemble_features", "normalize_l1", "mlp_predict", "area_under_roc", "accuracy",
    "confusion_matrix", "mlp_train", "mlp_chain_fit", "grid_search", "classify_end_to_end", "score_records",
    "outcome_by_feature_test",
    "word_count", "tokenize", "top_words", "word_count_by_file", "file_token_totals", "vocabulary_size",
    "vocabulary_size_approx", "top_words_approx", "delimited_to_csv",
    "repaired_responses", "symptom_alerts", "onset_after_contact", "common_phrases", "feature_drift",
    "repaired_records", "search_index", "risk_factors", "anonymous_release", "field_worth",
}


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name in JOB_NAMES:
            if hasattr(module, name):
                found[name] = getattr(module, name)
    return found


def main(argv=None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabkit", description="Run a tabkit job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a job from --list, --tables and --out")
    spark = spark or SparkSession.builder.appName(f"tabkit-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tests.support import data_dir, values
from townwire.models import article_body
from townwire.operators import articles, joins, keys, nesting, similarity, trees
from townwire.queries import archives, news, pages, quality, streets, videos
from townwire.session import run_in_steps, stage
from townwire.sources.paths import HadoopFileSystem


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which two thirds of the rows share one key."""
    return spark.range(60_000, numPartitions=6).selectExpr(
        "if(id < 40000, 0, id) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(hot_rows, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    aggregated_df = hot_rows.groupBy("key").max("id").filter("`max(id)` < 50000")
    joined_df = joins.skew_join(hot_rows, aggregated_df, "key", how)
    assert "skew=true" in get_physical_plan(joined_df.groupBy("key").sum(), run=True)


def test_measured_lookup_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.skew_join(df, lookup_df, "id", measure=True)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        joins.skew_join(df, lookup_df, "id", measure=True)
    )


def test_duplicates_are_dropped_before_shuffle(hot_rows):
    plan = get_physical_plan(keys.keep_first(hot_rows, "key", ["id"]))
    assert plan.index("Exchange") < plan.index("partial_min_by")


def test_stored_keys_are_not_shuffled_for_small_batch(spark, hot_rows, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    filtered_df = joins.prefilter_by_batch_keys(
        hot_rows, spark.range(50_000, 50_003).toDF("key"), "key"
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert filtered_df.count() == 3


def test_comments_of_distinct_posts_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    posts_df = spark.range(100).toDF("post")
    comments_df = spark.range(1000).selectExpr(
        "id DIV 10 AS post", "id", "string(id) AS comment"
    )
    nested = nesting.nest_comments(
        posts_df, comments_df, "post", ["id"], posts_repeat=False
    )
    assert get_physical_plan(nested.records).count("Exchange") == 2


def test_name_variants_are_shuffled_once(spark):
    names_df = spark.range(30).selectExpr("'rua ' || id AS name")
    assert (
        get_physical_plan(similarity.find_similar_names(names_df, [])).count(
            "hashpartitioning(variant"
        )
        == 1
    )


def test_street_names_in_small_parishes_are_shuffled_once_without_variants(spark):
    plan = get_physical_plan(streets.similar_street_names(spark, data_dir()), run=True)
    assert len(re.findall(r"- Exchange", plan)) == 1
    assert "Generate" not in plan and "Broadcast" not in plan


def test_article_extraction_evaluates_python_udf_once(spark):
    plan = get_physical_plan(news.extract_article_text(spark, data_dir()))
    assert re.findall(r"\w+Python|_find_candidates", plan) == [
        "ArrowEvalPython",
        "_find_candidates",
    ]


@pytest.mark.parametrize("query", [news.extract_article_text, news.publisher_coverage])
def test_raw_html_is_not_shuffled(spark, settings, capsys, query):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    query(spark, data_dir()).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"ArrowEvalPython \(\d+\)(\n.*(Project|Filter) .*)*\n.*Scan parquet", plan
    )
    assert not re.search(r"(Exchange|Sort|SortAggregate)\nInput .*html#", plan)


def test_udfs_unpickle_without_package_installed(tmp_path):
    udfs = (
        articles._find_candidates,
        article_body._split_into_blocks,
        trees._traverse_trees,
    )
    script = "import pickle, sys; sys.modules['townwire'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([udf.func for udf in udfs])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_top_n_limit_is_applied_before_shuffle(spark):
    plan = get_physical_plan(archives.most_discussed_posts(spark, data_dir()))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


def test_pages_of_all_platforms_are_scanned_parsed_and_shuffled_once(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(pages.unify_comments(spark, data_dir()))
    assert [
        plan.count(operator) for operator in ("FileScan", "parseJson", "Exchange")
    ] == [1, 1, 1]
    assert re.search(r"PushedFilters: .*EqualTo\(source,reddit\)", plan)


def test_quality_scan_prunes_comments_column(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    (schema,) = re.findall(
        "ReadSchema: (.*)",
        get_physical_plan(quality.quality_problems(spark, data_dir())),
    )
    assert "text" in schema and "comments" not in schema


def test_word_array_is_not_copied_per_exploded_row(spark):
    """Rows in one whole-stage codegen stage share the array, so runtime is linear in text length."""
    plan = get_physical_plan(
        streets.street_mentions(spark, data_dir("sf0.001")), run=True
    )
    (codegen_id,) = re.findall(r"\*\((\d+)\) Generate posexplode\(_words", plan)
    assert re.search(rf"\*\({codegen_id}\) Project .*slice\(_words", plan)


@pytest.mark.parametrize(
    "query",
    [
        archives.clean_comment_text,
        archives.daily_activity,
        archives.keyword_search,
        archives.municipality_mentions,
        news.assign_periods,
        news.feed_entries,
        news.news_search_urls,
        pages.ingest_counts_per_run,
        pages.unfinished_crawls,
        streets.gazetteer_growth,
        videos.admit_videos_to_cap,
        videos.comment_coverage,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, query):
    plan = get_physical_plan(query(spark, data_dir()))
    assert not re.findall(
        "Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_run_in_steps_cleans_up_intermediate_staged_files(spark):
    staged_files = []

    def double_ids(df: DataFrame) -> DataFrame:
        doubled_df = stage(df.selectExpr("id * 2 AS id"))
        staged_files.extend(df.inputFiles() + doubled_df.inputFiles())
        return doubled_df

    input_df = stage(spark.range(3))
    result_df = run_in_steps(input_df, [double_ids] * 3)
    remaining = {
        file for file in staged_files if HadoopFileSystem(spark, file).exists(file)
    }
    assert values(result_df, "id") == [0, 8, 16] and remaining == set(
        input_df.inputFiles()
    )

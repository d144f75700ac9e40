"""Test sketches, digests and samples against exact results."""

import math

import pytest
from pyspark.sql import functions as F

from logferry import Status, Tables
from logferry.operators import id_summary
from logferry.plans import verification
from logferry.queries import monitoring
from logferry.reports import changes
from tests.building import (
    get_branch_id,
    make_guid,
    make_inbox_record,
    record,
    collect_rows,
    values,
)
from tests.comparing import connect_duckdb


def business_row_key_sql(table: str) -> str:
    return f"""(
        SELECT *, rtrim(primary_key, ' ') AS row_key, created_at::DATE AS day
        FROM {table} JOIN branches USING (branch_id)
        WHERE company_id IS NOT NULL AND table_id IS NOT NULL AND row_key <> '')"""


def status_ids_sql(*codes: int) -> str:
    return f"(SELECT code_id FROM code_catalog WHERE kind = 'record_status' AND code IN {codes})"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_dir, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def exact(folder):
    connection = connect_duckdb(folder)
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture
def busy_table(spark, make_tables) -> Tables:
    """Build 200,000 skewed changes over ten days.

    Three hot keys account for a third, 2% and 0.9% of the changes. Most keys have one or two.
    """
    hot_key_sql = "CASE WHEN id < 4000 THEN 'warm' WHEN id < 5800 THEN 'cool' WHEN id % 3 = 0 THEN 'hot: ' "
    log_df = spark.range(200_000).selectExpr(
        f"'{get_branch_id(1)}' AS branch_id",
        "'table' AS table_id",
        f"{hot_key_sql} ELSE string(id div 2) END AS primary_key",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % 10) AS created_at",
    )
    return make_tables().replace(change_log=log_df)


def test_changed_row_estimates_are_within_tolerance(spark, folder, exact):
    expected_rows = exact(f"""
        WITH rows AS {business_row_key_sql("change_log")}
        SELECT d.table_id, d.day, count(*) FILTER (r.day = d.day),
            count(DISTINCT (company_id, row_key)) FILTER (r.day = d.day),
            count(DISTINCT (company_id, row_key))
        FROM (SELECT DISTINCT table_id, day FROM rows) d
        JOIN rows r ON r.table_id = d.table_id AND r.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL ORDER BY ALL""")
    result_df = monitoring.approx_changed_rows(spark, folder)
    estimates = values(result_df, *result_df.columns)
    assert [row[:3] for row in estimates] == [row[:3] for row in expected_rows]
    for estimated, expected in zip(estimates, expected_rows):
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(busy_table):
    sketches_df = changes.build_daily_row_sketches(busy_table)
    assert max(map(len, values(sketches_df, "sketch"))) < 9000
    last_week_df = busy_table.change_log.filter(
        "created_at >= TIMESTAMP_NTZ '2024-01-04'"
    )
    estimate = values(changes.estimate_changed_rows(sketches_df), "day", "rows_week")[
        -1
    ][1]
    assert estimate == pytest.approx(
        last_week_df.select("primary_key").distinct().count(), rel=0.05
    )


def test_hot_row_estimates_are_within_tolerance(spark, folder, exact):
    exact_counts = exact(
        f"""
        SELECT table_id, company_id, row_key, count(*), sum(count(*)) OVER (PARTITION BY table_id)
        FROM {business_row_key_sql("change_log")} GROUP BY table_id, company_id, row_key"""
    )
    result_df = monitoring.approx_hot_rows(spark, folder)
    reported = {row[:3]: row[3:] for row in values(result_df, *result_df.columns)}
    for *key, n_changes, n_table_changes in exact_counts:
        if (reported_counts := reported.pop(tuple(key), None)) is None:
            assert n_changes * 50 < n_table_changes
        else:
            assert n_changes * 100 >= n_table_changes
            assert reported_counts == (
                n_table_changes,
                pytest.approx(n_changes, abs=0.005 * n_table_changes),
            )
    assert not reported


def test_finds_hot_rows_when_cardinality_exceeds_sketch_capacity(busy_table):
    assert dict(
        values(changes.find_hot_rows(busy_table), "row_key", "est_changes")
    ) == {
        "hot:": pytest.approx(64_733, abs=400),
        "warm": pytest.approx(4000, abs=400),
    }


def test_latency_quantiles_are_within_tolerance(spark, folder, exact):
    latencies = dict(exact(f"""
            SELECT company_id, list_sort(list((epoch_us(arrived_at) - epoch_us(created_at)) / 1e6))
            FROM inbox JOIN branches USING (branch_id) JOIN (
                SELECT record_id, min(created_at) AS arrived_at FROM record_audit
                WHERE status_id IN {status_ids_sql(5)} GROUP BY ALL
            ) USING (record_id)
            WHERE company_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""))
    rows = collect_rows(monitoring.approx_delivery_quantiles(spark, folder))
    assert {row["company_id"]: row["n_records"] for row in rows} == {
        c: len(latencies[c]) for c in latencies
    }
    for row in rows:
        sorted_latencies = latencies[row["company_id"]]
        for p in (50, 95, 99):
            low, high = (
                sorted_latencies[math.ceil(q * len(sorted_latencies) / 100) - 1]
                for q in (p - 0.5, p + 0.5)
            )
            assert low - 1e-6 <= row[f"p{p}_seconds"] <= high + 1e-6


def test_missing_record_detection_has_high_recall_and_no_false_positives(
    spark, folder, exact
):
    missing = exact(
        f"""
        SELECT record_id, branch_id, code FROM change_log ANTI JOIN inbox USING (record_id)
        JOIN code_catalog ON code_id = status_id WHERE status_id IN {status_ids_sql(2, 5, 9)}"""
    )
    result_df = monitoring.approx_missing_records(spark, folder)
    reported = values(result_df, *result_df.columns)
    assert set(reported) <= set(missing)
    assert 0.98 * len(missing) - 3 <= len(set(reported)) == len(reported)


def test_id_summary_is_compact_with_low_false_positive_rate(spark):
    ids_df = spark.range(150_000).select(
        "id", F.md5(F.col("id").cast("string")).alias("record_id")
    )
    summary = id_summary.summarize_ids(ids_df.filter("id < 100000"))
    assert id_summary.compute_summary_size(summary).first().n_bytes < 2.5 * 100_000
    absent_df = id_summary.filter_definitely_absent(ids_df, summary)
    min_absent_id, n_absent = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_absent_id >= 100_000 and n_absent > 0.99 * 50_000


def test_all_sent_records_are_undelivered_when_inbox_is_empty(make_tables, store):
    tables = make_tables(change_log=[record(1, Status.SENT), record(2)])
    summary = verification.summarize_inbox(tables, store.step(0))
    assert values(
        verification.find_undelivered_records(tables, summary), "record_id"
    ) == [make_guid(1)]


def test_digests_match_if_and_only_if_row_sets_match(spark, folder, exact):
    def get_latest_version_sets(table: str, condition: str) -> dict[tuple, frozenset]:
        grouped_rows = exact(f"""
            SELECT company_id, table_id, list((row_key, seq)) FROM (
                SELECT company_id, table_id, row_key, max(origin_seq) AS seq
                FROM {business_row_key_sql(table)} WHERE origin_seq IS NOT NULL AND {condition}
                GROUP BY ALL
            ) GROUP BY ALL""")
        return {
            (company_id, table_id): frozenset(pairs)
            for company_id, table_id, pairs in grouped_rows
        }

    versions_by_side = {
        "sender": get_latest_version_sets(
            "change_log", f"status_id IS DISTINCT FROM {status_ids_sql(1)}"
        ),
        "receiver": get_latest_version_sets("inbox", "true"),
    }
    rows = collect_rows(monitoring.replica_checksums(spark, folder))
    assert len(rows) == len(
        versions_by_side["sender"].keys() | versions_by_side["receiver"].keys()
    )
    digest_entries = {(None, frozenset())}
    for row in rows:
        key = (row["company_id"], row["table_id"])
        pairs = {
            side: versions_by_side[side].get(key, frozenset())
            for side in versions_by_side
        }
        assert row["in_sync"] == (pairs["sender"] == pairs["receiver"])
        assert all(row[f"{side}_rows"] == len(pairs[side]) for side in versions_by_side)
        digest_entries |= {
            (row[f"{side}_digest"], pairs[side]) for side in versions_by_side
        }
    assert (
        len(digest_entries)
        == len(dict(digest_entries))
        == len({pairs for _, pairs in digest_entries})
    )


def test_swapped_sequence_numbers_change_the_digest(make_tables, store):
    log = [record(1, Status.SENT), record(2, Status.SENT)]
    tables = make_tables(
        change_log=log,
        inbox=[make_inbox_record(1, origin_seq=2), make_inbox_record(2, origin_seq=1)],
    )
    assert values(verification.check_replicas(tables, store.step(0)), "in_sync") == [
        False
    ]


def test_spot_check_sample_is_uniform_and_deterministic(spark, sliced, folder, exact):
    record_ids_by_company = dict(
        exact(
            """
            SELECT company_id, list(record_id ORDER BY batch_id, record_id)
            FROM inbox JOIN branches USING (branch_id) WHERE company_id IS NOT NULL GROUP BY ALL"""
        )
    )
    columns = ("record_id", "company_id", "n_company", "weight")
    sample = values(monitoring.sample_delivery_checks(spark, folder), *columns)
    assert sample == values(monitoring.sample_delivery_checks(sliced, folder), *columns)
    assert len(set(sample)) == sum(
        min(50, len(record_ids)) for record_ids in record_ids_by_company.values()
    )
    in_first_half = []
    for record_id, company_id, n_company, weight in sample:
        record_ids = record_ids_by_company[company_id]
        assert (n_company, weight) == (
            len(record_ids),
            len(record_ids) / min(50, len(record_ids)),
        )
        if n_company > 50:
            in_first_half.append(record_ids.index(record_id) < n_company / 2)
    assert sum(in_first_half) / len(in_first_half) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(in_first_half))
    )

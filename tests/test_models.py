"""Tests for the models, using holdout data, injected errors and a brute-force reference."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from shopfloor.models import queries
from shopfloor.models.clusters import cluster_machines
from shopfloor.models.forecast import forecast_daily_output
from shopfloor.models.outliers import find_outliers
from shopfloor.models.prediction import expected_wastage, rejection_risk
from shopfloor.schema import RECORDS
from shopfloor.sources.tables import read_table
from tests.support import assert_same_rows, make_df, record, run_sql, collect_tuples

START = queries.PREDICTION_START


def brute_force_factors(rows):
    """Fit factors to ``(machine, employee, units, rejected)`` rows in ten alternating rounds."""
    base_rate = sum(row[3] for row in rows) / max(1, sum(row[2] for row in rows))
    factors, result = [{}, {}], {}
    for dim in (0, 1) * 10:
        units, observed, expected = Counter(), Counter(), Counter()
        for row in rows:
            units[row[dim]] += row[2]
            observed[row[dim]] += row[3]
            expected[row[dim]] += (
                row[2] * base_rate * factors[1 - dim].get(row[1 - dim], 1)
            )
        factors[dim] = {
            code: (100 + observed[code]) / (100 + expected[code]) for code in units
        }
        dim_name = ("machine", "employee")[dim]
        result[dim_name] = [
            (dim_name, c, units[c], observed[c], f) for c, f in factors[dim].items()
        ]
    return result["machine"] + result["employee"]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_rejection_factors_match_brute_force_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_records_sql = """
        SELECT machine_code, emp_code, produced_qty::BIGINT + rejected_qty AS units, rejected_qty
        FROM production_records
        WHERE machine_code || emp_code IS NOT NULL
            AND least(produced_qty, rejected_qty) >= 0 AND units > 0
    """
    expected = brute_force_factors(run_sql(data_dir, valid_records_sql).fetchall())
    assert_same_rows(queries.separate_rejection_factors(spark, data_dir), expected)


def test_rejection_risk_has_high_holdout_auc_and_is_calibrated(spark, sample_dir):
    scored = queries.predict_rejection_risk(spark, sample_dir).toPandas()
    positives = scored.risk[scored.high_rejects].values
    negatives = scored.risk[~scored.high_rejects].values
    assert (positives[:, None] > negatives).mean() > 0.8
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(scored.high_rejects.mean(), abs=0.03)


def test_wastage_predictions_outperform_constant_baseline(spark, sample_dir):
    scored = queries.predict_wastage(spark, sample_dir).toPandas()
    mse = ((scored.predicted_percent - scored.wastage_percent) ** 2).mean()
    assert mse < 0.9 * scored.wastage_percent.var(ddof=0)
    assert scored.predicted_percent.between(0, 100).all()


@pytest.mark.parametrize("model", [rejection_risk, expected_wastage])
def test_predictions_avoid_target_leakage_and_handle_unseen_codes(spark, model):
    def make_record(record_id, machine, rejected, day):
        quantities = {
            "processed_qty": 100,
            "produced_qty": 100 - rejected,
            "rejected_qty": rejected,
        }
        return record(record_id, machine_code=machine, doc_date=day, **quantities)

    rng = random.Random(3)
    train_rows = [
        make_record(
            -1,
            machine,
            max(0, round(rng.gauss(mean_rejected, 4))),
            START - timedelta(1),
        )
        for machine, mean_rejected in [("good", 2), ("bad", 10)] * 150
    ]

    def predict(rejected):
        machines = ["good", "new", None, "bad"]
        test_rows = [
            make_record(n, machine, rejected, START)
            for n, machine in enumerate(machines)
        ]
        scored_df = model(make_df(spark, RECORDS, train_rows + test_rows), START)
        return [prediction for *_, prediction in sorted(collect_tuples(scored_df))]

    good, unseen, missing, bad = predict(rejected=0)
    assert good < unseen == missing < bad
    assert bad > 2.5 * good
    assert predict(rejected=90) == pytest.approx([good, unseen, missing, bad])


def test_predictions_handle_empty_or_single_row_training_set(spark):
    test_row = record(
        1, doc_date=START, processed_qty=4, produced_qty=3, rejected_qty=1
    )
    no_history_df = make_df(spark, RECORDS, [test_row])
    assert collect_tuples(rejection_risk(no_history_df, START)) == [(1, True, 0.5)]
    assert collect_tuples(expected_wastage(no_history_df, START)) == [(1, 25.0, 0.0)]
    one_train_row_df = make_df(
        spark, RECORDS, [test_row, record(0, processed_qty=2, produced_qty=1)]
    )
    assert collect_tuples(rejection_risk(one_train_row_df, START)) == [(1, True, 0.0)]
    assert collect_tuples(expected_wastage(one_train_row_df, START)) == [
        (1, 25.0, 50.0)
    ]


def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample_dir):
    baseline_sql = """
        SELECT department_name, sum(produced_qty) / 28 FROM production_records
        WHERE doc_date BETWEEN '2024-11-06' AND '2024-12-03' GROUP BY ALL
    """
    forecast = queries.forecast_department_output(spark, large_sample_dir).toPandas()
    baseline = forecast.department_name.map(
        dict(run_sql(large_sample_dir, baseline_sql).fetchall())
    ).fillna(0)
    baseline_sse = ((forecast.actual_produced - baseline) ** 2).sum()
    assert (
        (forecast.actual_produced - forecast.forecast_produced) ** 2
    ).sum() < 0.5 * baseline_sse


def test_forecast_repeats_weekly_pattern_without_lookahead(spark):
    def make_record(department, offset, produced):
        day = START + timedelta(offset)
        return record(
            0, department_name=department, doc_date=day, produced_qty=produced
        )

    rows = [
        make_record("Steady", offset, offset % 7)
        for offset in range(-28, 0)
        if offset % 7
    ]
    rows += [
        make_record("Steady", 3, 999),
        make_record("New", 3, 5),
        make_record("", -1, -5),
        make_record(None, -1, 5),
    ]
    assert_same_rows(
        forecast_daily_output(make_df(spark, RECORDS, rows), START),
        [
            ("Steady", START + timedelta(n), 999 * (n == 3), float(n % 7))
            for n in range(28)
        ]
        + [("", START + timedelta(n), 0, 0.0) for n in range(28)],
    )


def test_clusters_explain_most_machine_variance(spark, sample_dir):
    metrics_sql = """
        SELECT machine_code, count(*), 100 * sum(rejected_qty) / sum(produced_qty + rejected_qty),
            100 * sum(greatest(processed_qty - produced_qty, 0)) / sum(processed_qty)
        FROM production_records
        WHERE machine_code IS NOT NULL AND least(processed_qty, produced_qty, rejected_qty + 1) > 0
        GROUP BY ALL
    """
    result_df = queries.cluster_machines(spark, sample_dir)
    assert_same_rows(
        result_df.drop("cluster_no"), run_sql(sample_dir, metrics_sql).fetchall()
    )

    machines = result_df.toPandas()
    machines["workload"] = np.log(machines.records)
    features = machines[["rejection_percent", "wastage_percent", "workload"]]
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(machines.cluster_no).transform("mean")
    assert (residuals**2).values.sum() < 0.4 * (features**2).values.sum()
    assert set(machines.cluster_no) == {0, 1, 2, 3}
    assert (
        machines.groupby("cluster_no").rejection_percent.mean().is_monotonic_increasing
    )


@pytest.mark.parametrize("rejects", [[], [0], [0, 0, 0], [0, 0, 1, 1]])
def test_identical_machines_share_cluster_on_small_inputs(spark, rejects):
    rows = [
        record(
            n,
            machine_code=f"M{n}",
            processed_qty=9,
            produced_qty=7,
            rejected_qty=rejected,
        )
        for n, rejected in enumerate(rejects)
    ]
    machines = (
        cluster_machines(make_df(spark, RECORDS, rows))
        .orderBy("machine_code")
        .collect()
    )
    assert [machine.cluster_no for machine in machines] == rejects


def test_find_outliers_detects_injected_errors_with_few_false_positives(
    spark, sample_dir
):
    records_df = read_table(spark, sample_dir, RECORDS)
    all_positive = least("total_value", "total_qty", "press_qty", "wo_qty") > 0
    valid_df = records_df.where(all_positive & (col("item_code") == "MC027")).dropna()
    ids = sorted(row.record_id for row in valid_df.collect())
    errors = {
        "total_value": (Decimal(2), ids[0:10], "value_per_unit"),
        "wo_qty": (100, ids[10:20], "ordered_per_lot"),
        "press_qty": (-1, ids[20:30], "pressed_per_lot"),
    }
    for column, (factor, corrupted_ids, _) in errors.items():
        multiplier = when(col("record_id").isin(corrupted_ids), factor).otherwise(1)
        records_df = records_df.withColumn(column, col(column) * multiplier)

    flagged = {
        row.record_id: row.relation for row in find_outliers(records_df).collect()
    }
    for _, corrupted_ids, relation in errors.values():
        assert [flagged.get(record_id) for record_id in corrupted_ids] == [
            relation
        ] * 10
    assert len(flagged) < records_df.count() / 100


def test_find_outliers_detects_price_errors_for_rare_and_null_items(spark, sample_dir):
    records_df = read_table(spark, sample_dir, RECORDS)
    priced_df = records_df.where(least("total_value", "total_qty") > 0)
    items_df = priced_df.groupBy("item_code").agg(
        count("*").alias("n"), F.min("record_id").alias("id")
    )
    ids_by_size = {
        size: [row.id for row in items_df.where(col("n") == size).collect()]
        for size in (1, 2, 4)
    }
    ids_by_size[None] = [
        row.record_id for row in priced_df.where("item_code IS NULL").take(20)
    ]
    multiplier = when(
        col("record_id").isin(sum(ids_by_size.values(), [])), 100
    ).otherwise(1)

    outliers = find_outliers(
        records_df.withColumn("total_value", col("total_value") * multiplier)
    ).collect()
    flagged = {row.record_id for row in outliers if row.relation == "value_per_unit"}
    assert set(ids_by_size[4]) <= flagged
    assert all(
        len(flagged & set(ids)) >= 0.9 * len(ids) > 0 for ids in ids_by_size.values()
    )
    assert len(flagged.difference(*ids_by_size.values())) < records_df.count() / 200

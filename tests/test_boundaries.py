"""Boundary-condition tests for the analytics, using synthetic claims and hand-computed results."""

from datetime import date

from pyspark.sql import functions as F

from claimlake.analytics import billing, diagnoses, medication, providers, stays, trends
from claimlake.feeds import PATIENT
from claimlake.operators import baskets
from claimlake.plans import gold, silver
from claimlake.runtime import unique_name
from tests.made_up import make_bronze_df


def claim(patient, first, last=None, hospital="H", paid="1", **more):
    dates = {"clm_from_dt": first, "clm_thru_dt": last or first}
    return {
        PATIENT: patient,
        "prvdr_num": hospital,
        "clm_pmt_amt": paid,
        **dates,
        **more,
    }


def columns(df, *column_names):
    return sorted(df.select(*column_names).collect())


def max_task_row_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_readmission_window_is_days_1_to_30(spark):
    readmit_dates = {
        "day 0": "20090101",
        "day 1": "20090102",
        "day 30": "20090131",
        "day 31": "20090201",
    }
    index_stays = [
        claim(patient, "20081230", "20090101", patient) for patient in readmit_dates
    ]
    inpatient = make_bronze_df(
        spark,
        "inpatient",
        *index_stays,
        *map(claim, readmit_dates, readmit_dates.values()),
    )
    rates = stays.compute_readmission_rates(inpatient).filter("prvdr_num != 'H'")
    expected = {"day 0": 0, "day 1": 1, "day 30": 1, "day 31": 0}
    assert dict(columns(rates, "prvdr_num", "readmitted_count")) == expected


def test_episodes_merge_adjacent_stays_and_split_on_one_day_gap(spark):
    spans = [
        ("20090101", "20090103"),
        ("20090104", "20090105"),
        ("20090107", "20090107"),
    ]
    rows = [
        claim("P", *span, paid=paid) for span, paid in zip(spans, ["0.1", "0.2", "N/A"])
    ]
    episodes = stays.build_episodes(make_bronze_df(spark, "inpatient", *rows))
    expected = [(date(2009, 1, 1), 5, 0.3), (date(2009, 1, 7), 1, 0.0)]
    assert (
        columns(episodes, "episode_start", "episode_days", "total_payment") == expected
    )


def test_visits_during_stays_excludes_admission_and_discharge_dates(spark):
    visits = [claim("P", f"2009010{day}") for day in (1, 2, 3)]
    bronze = {
        "inpatient": make_bronze_df(
            spark, "inpatient", claim("P", "20090101", "20090103")
        ),
        "outpatient": make_bronze_df(spark, "outpatient", *visits),
    }
    assert columns(billing.visits_during_stays(bronze), "visit_date") == [
        (date(2009, 1, 2),)
    ]


def test_follow_up_includes_day_90_and_trailing_window_is_365_days(spark):
    payments_by_date = {"20090116": "10", "20090401": "100", "20090402": "1000"}
    payments_by_date |= {"20091231": "0", "20100101": "0"}
    visits = [claim("P", day, paid=paid) for day, paid in payments_by_date.items()]
    bronze = {
        "inpatient": make_bronze_df(spark, "inpatient", claim("P", "20090101")),
        "outpatient": make_bronze_df(spark, "outpatient", *visits),
    }
    follow_up_df = stays.discharge_follow_up(bronze)
    assert columns(follow_up_df, "seen_within_14_days", "cost_90_days") == [
        (False, 110.0)
    ]
    timeline = columns(
        trends.build_patient_timeline(bronze), "service_date", "cost_365_days"
    )
    assert [cost for _, cost in timeline[-2:]] == [1111.0, 1110.0]


def test_payment_equal_to_iqr_threshold_is_not_an_outlier(spark):
    # Q1 is 0.2 and Q3 is 0.3, so the IQR threshold is 0.6. With doubles it would be slightly lower.
    amounts = ["0.2"] * 5 + ["0.3"] * 5 + ["0.6", "0.61"]
    rows = [
        claim("P", "20090101", paid=amount, icd9_dgns_cd_1="A") for amount in amounts
    ]
    outliers = billing.find_payment_outliers(
        {"inpatient": make_bronze_df(spark, "inpatient", *rows)}
    )
    assert columns(outliers, "payment_amount") == [(0.61,)]


def test_eighty_percent_of_days_covered_is_adherent(spark):
    fills = [("A", "20090101"), ("A", "20090107"), ("B", "20090101"), ("B", "20090108")]
    drug = {"prod_srvc_id": "X", "days_suply_num": "4"}
    rows = [{PATIENT: patient, "srvc_dt": day, **drug} for patient, day in fills]
    result = medication.compute_adherence(make_bronze_df(spark, "prescription", *rows))
    assert columns(result, "longest_gap", "is_adherent") == [(2, True), (3, False)]


def test_audit_sample_meets_quota_when_initial_candidates_are_insufficient(
    dirty, monkeypatch
):
    expected = sorted(billing.draw_audit_sample(dirty, at_least=5).collect(), key=str)
    monkeypatch.setattr(billing, "_SHORTFALL_EXPONENT", 1e-4)
    assert (
        sorted(billing.draw_audit_sample(dirty, at_least=5).collect(), key=str)
        == expected
    )


def test_hot_patient_ids_only_link_hospitals_shared_by_multiple_patients(spark):
    rows = [
        claim(f"P{p}", "20090101", hospital=f"{p}-{h}")
        for p in range(10)
        for h in range(3000)
    ]
    rows += [claim(f"P{p}", "20090101", hospital=h) for p in (7, 8, 9) for h in "XY"]
    links = providers.find_transfer_links(make_bronze_df(spark, "inpatient", *rows))
    assert links.collect() == [("X", "Y")]


def test_same_day_transfer_join_spreads_hot_key_across_partitions(spark):
    events_df = spark.range(2400).selectExpr(
        f"'P' AS {PATIENT}",
        "0 AS day",
        "id % 2 = 0 AS leaves",
        "string(id DIV 2) AS prvdr_num",
    )
    joined_df = providers._join_same_day_transfers(events_df)
    assert joined_df.count() == 1200**2 and max_task_row_fraction(joined_df) < 0.4


def test_large_baskets_are_fully_counted_and_spread_across_partitions(spark):
    patient_codes = [
        (f"P{patient}", f"{code:03}")
        for patient in range(10)
        for code in range(patient, 600)
    ]
    rows = [
        {PATIENT: patient, "icd9_dgns_cd_1": code} for patient, code in patient_codes
    ]
    inpatient = make_bronze_df(spark, "inpatient", *rows)
    pairs = diagnoses.find_comorbidity_pairs(inpatient)
    assert pairs.count() == 596 * 595 // 2
    assert pairs.filter("pair_patients != least(int(category_a) + 1, 10)").isEmpty()
    basket_items_df = inpatient.selectExpr(
        f"{PATIENT} AS basket", "icd9_dgns_cd_1 AS item"
    )
    prepared = baskets._prepare_baskets(basket_items_df, 5, 0)
    assert prepared.contents.selectExpr("max(size(held))").first()[0] < 200
    assert max_task_row_fraction(prepared.extend(prepared.singles)) < 0.4


def test_gold_ignores_stale_silver_table_of_missing_feed(spark, dirty, tmp_path):
    database = unique_name("silver")
    inpatient_only = {"inpatient": dirty["inpatient"]}
    for bronze in (
        {**inpatient_only, "prescription": dirty["prescription"]},
        inpatient_only,
    ):
        silver.write_silver(spark, bronze, f"{tmp_path}/silver", database=database)
    gold_tables = gold.run_gold(
        spark, database, f"{tmp_path}/gold", database=unique_name("gold")
    )
    assert (
        gold_tables["fact_prescriptions"].isEmpty()
        and not gold_tables["fact_claims"].isEmpty()
    )

"""Tests for the silver and gold jobs and their quality checks, using hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from claimlake.feeds import CHRONIC_FLAGS, DIAGNOSIS_COLUMN_PREFIX, STUDY_END
from claimlake.operators.reshape import slot_columns
from claimlake.plans import gold, quality, queries, silver
from claimlake.runtime import unique_name
from claimlake.sources import catalog
from tests.comparing import assert_same_rows
from tests.made_up import make_bronze_df


def test_enrich_patients_derives_demographics_and_condition_count(spark):
    snapshots = make_bronze_df(
        spark,
        "beneficiary",
        dict(
            bene_birth_dt="19230501",
            bene_sex_ident_cd="1",
            bene_race_cd="1",
            sp_chf="1",
        ),
        dict(
            bene_birth_dt="19410101",
            bene_death_dt="20090301",
            bene_race_cd="5",
            sp_chf="2",
        ),
        dict(
            bene_birth_dt="19500230",
            bene_death_dt="BAD",
            bene_race_cd="4",
            sp_state_code="1",
        ),
    )
    columns = ("age", "is_deceased", "gender", "race", "chronic_condition_count")
    assert silver.enrich_patients(snapshots, STUDY_END).select(*columns).collect() == [
        (87, False, "Male", "White", 1),
        (69, True, "Unknown", "Hispanic", 0),
        (None, False, "Unknown", "Unknown", 0),
    ]
    without_flags = silver.enrich_patients(
        snapshots.drop(*CHRONIC_FLAGS), date(2023, 6, 1)
    )
    assert without_flags.select("age", "chronic_condition_count").first() == (100, 0)


def test_same_day_loads_produce_empty_validity_interval(spark):
    load_times = ("2009-01-01T17:00", "2008-01-01T08:00", "2009-01-01T08:00")
    snapshots = make_bronze_df(
        spark, "beneficiary", *({"loaded": ts} for ts in load_times)
    )
    versions = silver.patient_versions(snapshots).orderBy("patient_version")
    assert [row[-3:] for row in versions.collect()] == [
        (date(2008, 1, 1), date(2009, 1, 1), False),
        (date(2009, 1, 1), date(2009, 1, 1), False),
        (date(2009, 1, 1), date(9999, 12, 31), True),
    ]


def test_unify_claims_derives_duration_payment_and_high_cost_flag(spark):
    inpatient = make_bronze_df(
        spark,
        "inpatient",
        dict(clm_from_dt="20080228", clm_thru_dt="20080301", clm_pmt_amt="10000.00"),
        dict(clm_from_dt="20090105", clm_thru_dt="20090103", clm_pmt_amt="10000.01"),
        dict(clm_from_dt="BAD", clm_thru_dt="20090103"),
    )
    carrier = make_bronze_df(
        spark, "carrier", dict(clm_from_dt="20100101", clm_thru_dt="20100101")
    )
    claims = silver.unify_claims({"inpatient": inpatient, "carrier": carrier})
    assert claims.select(
        "claim_duration_days", "payment_amount", "is_high_cost"
    ).collect() == [
        (3, 10000.0, False),
        (-1, 10000.01, True),
        (None, None, False),
        (1, 0.0, False),
    ]


def test_clean_prescriptions_derives_patient_pay_and_cost_per_day(spark):
    fills = make_bronze_df(
        spark,
        "prescription",
        dict(days_suply_num="30", tot_rx_cst_amt="60.00", ptnt_pay_amt="10"),
        dict(days_suply_num="0", tot_rx_cst_amt="60.00"),
        dict(days_suply_num="2.9", tot_rx_cst_amt="10", ptnt_pay_amt=""),
    )
    cleaned = silver.clean_prescriptions(fills).select("patient_pay", "cost_per_day")
    assert cleaned.collect() == [(10.0, 2.0), (0.0, 0.0), (None, 5.0)]
    assert (
        silver.clean_prescriptions(fills.drop("ptnt_pay_amt")).first().patient_pay
        == 0.0
    )


def test_diagnosis_sequence_uses_column_position_not_name(spark):
    codes = dict(icd9_dgns_cd_1="0389", icd9_dgns_cd_3="", icd9_dgns_cd_4=" ")
    claims = make_bronze_df(spark, "carrier", codes).drop("icd9_dgns_cd_2")
    normalized = silver.normalize_diagnoses(claims).select(
        "diagnosis_sequence", "diagnosis_code"
    )
    assert normalized.collect() == [(1, "0389"), (3, " ")]


def test_write_silver_skips_tables_with_missing_feeds_or_columns(
    spark, dirty, tmp_path
):
    assert silver.write_silver(spark, {}, str(tmp_path)).tables == {}
    no_codes = dirty["inpatient"].drop(
        *slot_columns(dirty["inpatient"], DIAGNOSIS_COLUMN_PREFIX)
    )
    run = silver.write_silver(spark, {"inpatient": no_codes}, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["claims_unified"]
    written = silver.compute_control_totals(spark, run.tables).filter("written")
    assert written.select("table_name", "row_count").collect() == [
        ("claims_unified", 345)
    ]


def test_queries_tolerate_missing_feeds_but_not_missing_directory(
    spark, dirty, tmp_path
):
    dirty["carrier"].write.parquet(str(tmp_path / "carrier.parquet"))
    report = queries.report_claims_by_year_type(spark, str(tmp_path)).collect()
    assert sum(row.claim_count for row in report) == dirty["carrier"].count()
    assert queries.silver_diagnosis_normalized(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        queries.silver_claims_unified(spark, str(tmp_path / "mistyped"))


def test_silver_and_gold_build_idempotently_from_partial_database(
    spark, dirty_dir, tmp_path
):
    bronze_db, silver_db, gold_db = (
        unique_name(layer) for layer in ("bronze", "silver", "gold")
    )
    catalog.create_database(spark, bronze_db)
    catalog.register_data_folder(
        spark, bronze_db, dirty_dir, ["beneficiary", "outpatient"]
    )

    def build_layers():
        run = silver.run_silver(
            spark, bronze_db, str(tmp_path / "silver"), database=silver_db
        )
        gold.run_gold(spark, silver_db, str(tmp_path / "gold"), database=gold_db)
        return run, spark.table(f"{gold_db}.fact_claims").toArrow().to_pylist()

    run, facts = build_layers()
    assert set(run.absent_feeds) == {"inpatient", "carrier", "prescription"}
    assert run.row_counts == {
        "beneficiary": 255,
        "outpatient": 345,
        "beneficiary_clean": 255,
        "claims_unified": 345,
    }
    assert (
        tmp_path / "silver/claims_unified/claim_year=2009/claim_type=outpatient"
    ).is_dir()
    assert (tmp_path / "silver/beneficiary_clean/is_current=true").is_dir()
    assert catalog.list_tables(spark, gold_db) == sorted(gold.TABLES)
    assert len(facts) == 345
    assert_same_rows(build_layers()[1], facts)


@pytest.fixture(scope="module")
def layers(spark, dirty, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    silver_tables = silver.write_silver(spark, dirty, str(lake_dir / "silver")).tables
    return silver_tables, gold.write_gold(spark, silver_tables, str(lake_dir / "gold"))


@pytest.mark.parametrize(
    ("table", "column", "damaged", "check"),
    [
        (
            "dim_patient",
            "is_current",
            "is_current OR desynpuf_id = 'P1'",
            "one_current_version",
        ),
        (
            "dim_patient",
            "effective_end_date",
            "effective_end_date + int(desynpuf_id = 'P1' AND patient_version = 2)",
            "contiguous_versions",
        ),
        ("dim_patient", "patient_version_key", "patient_key", "version_key_unique"),
        ("fact_claims", "payment_amount", "payment_amount + 0.01", "amounts_match"),
        (
            "fact_prescriptions",
            "total_cost",
            "explode(array(total_cost, 0))",
            "rows_match",
        ),
    ],
)
def test_each_gold_check_detects_matching_corruption(
    layers, table, column, damaged, check
):
    silver_tables, gold_tables = layers
    corrupted = {
        **gold_tables,
        table: gold_tables[table].withColumn(column, F.expr(damaged)),
    }
    failed = (
        quality.run_gold_checks(silver_tables, corrupted).filter("NOT passed").collect()
    )
    assert {row.check_name for row in failed} == {check, *quality.SOURCE_CHECKS}


def test_missing_dimension_row_produces_orphan_facts(layers):
    _, gold_tables = layers
    providers = gold_tables["dim_provider"].filter("prvdr_num != '3'")
    counts = quality.count_orphans(
        gold_tables["fact_claims"], providers, "provider_key"
    ).first()
    assert counts.orphan_keys == 1
    assert (
        counts.orphan_rows
        == gold_tables["fact_claims"].filter("prvdr_num = '3'").count()
    )

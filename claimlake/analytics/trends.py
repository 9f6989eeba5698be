"""Spending trends: quarterly and monthly totals, claim lag triangles and patient timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import (
    CLAIM_FEEDS,
    HIGH_COST_THRESHOLD,
    LINE_PAYMENT_COLUMN_PREFIX,
    PATIENT,
    SERVICE_FEEDS,
    STUDY_YEARS,
    Tables,
)
from claimlake.functions import money
from claimlake.functions.parsing import number
from claimlake.functions.quoting import identifier, literal_array
from claimlake.operators.reshape import slot_columns, union_by_name
from claimlake.plans.views import TOTAL_PAID, standardize_services, union_services


def price_from_lines(claims: DataFrame) -> DataFrame:
    """Set ``payment_amount`` to the sum of a claim's service lines, or null if none is priced.

    A feed without line payment columns is returned unchanged.
    """
    line_cols = slot_columns(claims, LINE_PAYMENT_COLUMN_PREFIX)
    if not line_cols:
        return claims
    parsed = claims.withColumns({name: number(name) for name in line_cols})
    return parsed.withColumn(
        "payment_amount", F.expr(money.sum_row_amounts(*map(identifier, line_cols)))
    )


def compute_quarterly_payments(bronze: Tables) -> DataFrame:
    """Aggregate claims and payments by type and quarter, pricing physician claims from their lines."""
    feeds = [feed for feed in CLAIM_FEEDS if feed in bronze]
    claims = union_by_name(
        price_from_lines(standardize_services(bronze[feed], feed)) for feed in feeds
    )
    return claims.groupBy(
        F.expr("feed AS claim_type"),
        F.expr("year(service_date) AS claim_year"),
        F.expr("quarter(service_date) AS claim_quarter"),
    ).agg(
        F.expr("count(*) AS claim_count"),
        F.expr("count_if(payment_amount IS NULL) AS unpriced_count"),
        F.expr(f"count_if(payment_amount > {HIGH_COST_THRESHOLD}) AS high_cost_count"),
        F.expr(money.total("payment_amount")).alias("total_payment"),
    )


def compute_monthly_spend(bronze: Tables, years: range = STUDY_YEARS) -> DataFrame:
    """Compute spend per feed for every month of ``years``, including months with no activity.

    Each row also has the trailing 12-month total and the year-over-year ratio.
    """
    feeds = [feed for feed in SERVICE_FEEDS if feed in bronze]
    months = (
        f"sequence(DATE '{years[0]}-01-01', DATE '{years[-1]}-12-01', INTERVAL 1 MONTH)"
    )
    monthly_totals = (
        union_services(bronze, feeds)
        .groupBy("feed", F.expr("trunc(service_date, 'MM') AS month_start"))
        .agg(
            F.expr("count(*) AS services"),
            F.expr(f"count(DISTINCT {PATIENT}) AS patients"),
            F.expr(f"{TOTAL_PAID} AS amount"),
        )
    )
    feed_names = monthly_totals.sparkSession.sql(
        f"SELECT explode({literal_array(feeds)}) AS feed"
    )
    date_spine = feed_names.selectExpr("feed", f"explode({months}) AS month_start")
    feed_window = "PARTITION BY feed ORDER BY month_start"
    spend = "coalesce(amount, 0)"
    return date_spine.join(monthly_totals, ["feed", "month_start"], "left").selectExpr(
        "feed",
        "month_start",
        "coalesce(services, 0) AS service_count",
        "coalesce(patients, 0) AS patient_count",
        f"{spend} AS spend",
        f"{money.total(spend, f'{feed_window} ROWS 11 PRECEDING')} AS spend_12_months",
        f"try_divide({spend}, lag(amount, 12) OVER ({feed_window})) AS year_on_year",
    )


def build_lag_triangle(bronze: Tables) -> DataFrame:
    """Compute incremental and cumulative claims and payments by service month and load lag."""
    lag_months = "int(months_between(trunc(bronze_load_date, 'MM'), service_month)) AS lag_months"
    lag_totals = (
        union_services(bronze, CLAIM_FEEDS)
        .selectExpr(
            "*", "feed AS claim_type", "trunc(service_date, 'MM') AS service_month"
        )
        .groupBy("claim_type", "service_month", F.expr(lag_months))
        .agg(F.expr("count(*) AS claim_count"), F.expr(f"{TOTAL_PAID} AS amount"))
        .dropna(subset="service_month")
    )
    month_window = "PARTITION BY claim_type, service_month"
    cumulative_count = f"sum(claim_count) OVER ({month_window} ORDER BY lag_months)"
    return lag_totals.selectExpr(
        "* EXCEPT (amount)",
        "amount AS payment",
        f"{cumulative_count} AS cumulative_count",
        f"{money.total('amount', f'{month_window} ORDER BY lag_months')} AS cumulative_payment",
        f"{cumulative_count} / sum(claim_count) OVER ({month_window}) AS completion",
    )


def build_patient_timeline(bronze: Tables) -> DataFrame:
    """Return one row per patient and service date, with running and trailing 365-day cost."""
    daily_totals = (
        union_services(bronze, SERVICE_FEEDS)
        .groupBy(PATIENT, "service_date")
        .agg(F.expr("count(*) AS service_count"), F.expr(f"{TOTAL_PAID} AS amount"))
        .dropna(subset=[PATIENT, "service_date"])
        .selectExpr("*", "unix_date(service_date) AS day")
    )
    # With one row per day, window partitions are bounded by the date range even for a hot key.
    patient_window = f"PARTITION BY {PATIENT} ORDER BY day"
    return daily_totals.selectExpr(
        "* EXCEPT (amount, day)",
        "amount AS day_cost",
        f"{money.total('amount', patient_window)} AS running_cost",
        f"{money.total('amount', f'{patient_window} RANGE 364 PRECEDING')} AS cost_365_days",
        f"day - lag(day) OVER ({patient_window}) AS days_since_previous",
    )

"""Issue point-in-time forecasts, retain their history and score them against actual sales."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.forecasting.families import TRAINERS
from tallyhouse.forecasting.forecasts import forecast
from tallyhouse.forecasting.scoring import compute_mae_by_step, score_history
from tallyhouse.forecasting.series import build_monthly_histories
from tallyhouse.plans.silver import silver_lines
from tallyhouse.plans.training import train
from tallyhouse.session import materialized, scratch_copy
from tallyhouse.sources.rewrite import rewrite_partitions
from tallyhouse.sources.warehouse import Warehouse


def issue_forecasts(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    key: str = "productline",
    horizon: int = 12,
) -> None:
    """Train every model family as of a point in time, and add the forecasts to the history.

    For reproducibility, training uses only lines ingested before ``as_of`` and ordered in an
    earlier month. Forecasts for months before the issue month are dropped. Rerunning with the same
    ``as_of`` replaces only that run's forecasts. ``as_of`` defaults to the current time, and a
    naive datetime is treated as UTC.
    """
    as_of = as_of or datetime.now(UTC)
    as_of = as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    month = as_of.date().replace(day=1)
    store = warehouse.models_per(key)
    prior_lines = silver_lines(warehouse, last_day=month - timedelta(days=1))
    training_lines = prior_lines.filter(col("ingestion_time") < as_of)
    with scratch_copy(build_monthly_histories(training_lines, key)) as histories:
        for family in TRAINERS:
            train(store, family, histories)

    issued = forecast(store.load(), horizon).filter(col("ds") >= month)
    issued = issued.select(
        lit(as_of).alias("issued_at"), "*", lit(month).alias("issue_month")
    )
    history = warehouse.forecast_history(key)
    partitions = [(month.isoformat(),)]
    history.open(issued.schema)
    retained = history.read(partitions).filter(col("issued_at") != as_of)
    rewrite_partitions(history, retained.unionByName(issued), partitions)


def score_issues(warehouse: Warehouse, key: str = "productline") -> DataFrame:
    """Return all issued forecasts with actuals from silver, and print MAE per family and step."""
    history = warehouse.forecast_history(key).read()
    first_month = history.agg(F.min("issue_month")).first()[0]
    lines = silver_lines(warehouse, first_day=first_month)
    scored = materialized(score_history(history.drop("issue_month"), lines, key))
    errors = compute_mae_by_step(scored).orderBy("family", "step")
    errors.show(max(errors.count(), 1), truncate=False)
    return scored

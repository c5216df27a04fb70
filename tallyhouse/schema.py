"""Column names and types of the warehouse tables."""

from collections.abc import Mapping

# Order line fields, in the column order of the CSV exports.
ORDER_TYPES = {
    "ordernumber": "bigint",
    "quantityordered": "int",
    "priceeach": "double",
    "orderlinenumber": "int",
    "sales": "double",
    "orderdate": "date",
    "status": "string",
    "qtr_id": "int",
    "month_id": "int",
    "year_id": "int",
    "productline": "string",
    "msrp": "int",
    "productcode": "string",
    "customername": "string",
    "phone": "string",
    "addressline1": "string",
    "addressline2": "string",
    "city": "string",
    "state": "string",
    "postalcode": "string",
    "country": "string",
    "territory": "string",
    "contactlastname": "string",
    "contactfirstname": "string",
    "dealsize": "string",
}
LINEAGE_TYPES = {"ingestion_time": "timestamp", "source_file": "string"}
CHANGE_TYPES = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "is_delete": "boolean",
}

RAW_TYPES = dict.fromkeys(ORDER_TYPES, "string")
BRONZE_TYPES = RAW_TYPES | LINEAGE_TYPES
SILVER_TYPES = ORDER_TYPES | LINEAGE_TYPES
CORRECTION_TYPES = CHANGE_TYPES | ORDER_TYPES

ORDER_COLUMNS = tuple(ORDER_TYPES)
SILVER_COLUMNS = tuple(SILVER_TYPES)

# Business key of an order line. Not unique in silver, because lines can be duplicated or resent.
LINE_KEY = ("ordernumber", "orderlinenumber")
GOLD_KEY = ("productline", "year", "month")
SILVER_PARTITIONS = ("productline", "order_month")

# All model families share this schema and leave unused columns null.
# ``level`` and ``trend`` (per month) are as of ``last_ds``, and seasonal arrays start in January.
# Prediction intervals use ``leverage``, a polynomial in the forecast step, and ``mean_size``, the
# mean absolute monthly value.
MODEL_TYPES = {
    "model_id": "bigint",
    "family": "string",
    "series": "string",
    "trained_at": "timestamp",
    "method": "string",
    "n_obs": "int",
    "first_ds": "date",
    "last_ds": "date",
    "alpha": "double",
    "beta": "double",
    "gamma": "double",
    "level": "double",
    "trend": "double",
    "season": "array<double>",
    "sse": "double",
    "start_level": "double",
    "start_trend": "double",
    "start_season": "array<double>",
    "bend_months": "array<int>",
    "slope_changes": "array<double>",
    "leverage": "array<double>",
    "mean_size": "double",
    "rolled_months": "int",
}
MODEL_KEY = ("family", "series")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Return a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())

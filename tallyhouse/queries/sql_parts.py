"""DuckDB SQL fragments shared by the query definitions."""

from tallyhouse.schema import ORDER_COLUMNS, ORDER_TYPES

ORDER_COLUMN_LIST = ", ".join(ORDER_COLUMNS)
SALES_CENTS = "round(sum(if(isfinite(sales), sales, 0)::VARCHAR::DECIMAL(38, 20)), 2)"
SALES_TOTAL = f"{SALES_CENTS}::DOUBLE"
QUANTITY_TOTAL = "coalesce(sum(quantityordered), 0)::BIGINT"
ORDER_MONTH = "date_trunc('month', orderdate)::DATE"
LOAD_DATE = "(ingestion_time AT TIME ZONE 'UTC')::DATE"

# Splits each CSV line into unquoted ``fields`` and flags it as blank, header or data.
SPLIT_CSV_LINES = r"""
    SELECT *, trim(line_text, ' ') = '' AS is_blank,
           arg_min(line_text, line_no) FILTER (NOT is_blank) OVER file AS header,
           line_no = min(line_no) FILTER (NOT is_blank) OVER file AS is_header,
           NOT is_blank AND NOT is_header AS is_data,
           [if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)] AS fields
    FROM csv_lines WINDOW file AS (PARTITION BY file_name)
"""

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"


def parsed(name: str) -> str:
    """Return SQL that casts a raw column to its declared type, or null if parsing fails."""
    data_type = ORDER_TYPES[name]
    if data_type == "string":
        return f"nullif({name}, '')"
    if data_type == "date":
        pattern = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d\d"
        is_valid = (
            f"regexp_full_match({name}, '{pattern}') AND {name} NOT LIKE '%/0000 %'"
        )
        return f"if({is_valid}, try_strptime({name}, '%m/%d/%Y %H:%M')::DATE, NULL)"
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        if data_type == "double"
        else r"[+-]?\d+"
    )
    cast_expr = f"try_cast(regexp_extract({name}, '^{_WHITESPACE_PATTERN}*({pattern}){_WHITESPACE_PATTERN}*$', 1) AS {data_type})"
    return f"if(isfinite({cast_expr}), {cast_expr}, NULL)"


def unreadable(name: str) -> str:
    """Return a SQL predicate matching non-null raw values that fail to parse."""
    if ORDER_TYPES[name] == "string":
        return "false"
    return f"({name} IS NOT NULL AND {parsed(name)} IS NULL)"


def cleaned_lines_sql(raw_table: str) -> str:
    """Return a query that applies the silver cleaning rules to a raw table."""
    columns = ", ".join(
        f"coalesce({parsed(name)}, {'NULL' if data_type in ('string', 'date') else 0}) AS {name}"
        for name, data_type in ORDER_TYPES.items()
    )
    return f"SELECT * REPLACE ({columns}) FROM {raw_table}"


def monthly_totals_sql(source_table: str, key: str = "productline") -> str:
    """Return a query that sums sales and quantity by key, year and month."""
    return f"""
        SELECT {key}, year(orderdate)::INT AS year, month(orderdate)::INT AS month,
               {SALES_TOTAL} AS total_sales, {QUANTITY_TOTAL} AS total_quantity
        FROM {source_table} GROUP BY ALL"""


def partition_totals_sql(source_table: str) -> str:
    """Return a query for the row count and total sales of each silver partition."""
    return f"""
        SELECT productline, {ORDER_MONTH} AS order_month,
               count(*) AS row_count, {SALES_TOTAL} AS total_sales
        FROM {source_table} GROUP BY ALL"""


def filled_months_cte(key: str = "productcode") -> str:
    """Return CTEs ending in ``months``: gap-filled monthly series with a 1-based index ``t``."""
    return f"""
        sold AS (
            SELECT {key} AS series, {ORDER_MONTH} AS ds, {SALES_CENTS} AS total
            FROM order_lines WHERE {key} IS NOT NULL AND orderdate IS NOT NULL GROUP BY ALL),
        calendar AS (
            SELECT series, count(*)::INT AS n_obs,
                   unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
            FROM sold GROUP BY series),
        months AS (
            SELECT series, ds, n_obs, coalesce(total, 0) AS cents, coalesce(total, 0)::DOUBLE AS y,
                   total IS NOT NULL AS observed,
                   row_number() OVER (PARTITION BY series ORDER BY ds) AS t,
                   count(*) OVER (PARTITION BY series) AS n
            FROM calendar LEFT JOIN sold USING (series, ds))"""


def smoothed_states_cte(key: str = "productcode", seasonal: bool = True) -> str:
    """Return a ``WITH`` clause for exponential smoothing, ending in ``states``.

    ``states`` holds the level ``l``, trend ``b`` and seasonal components ``s`` after ``t`` months.
    The list ``s`` starts with the calendar month of the series' first month.
    """
    period, gamma = (12, 0.2) if seasonal else (1, 0)
    initial_season = "ys[i] - (l + i * b)" if seasonal else "0::DOUBLE"
    return f"""
        WITH RECURSIVE {filled_months_cte(key)},
        starts AS (
            SELECT *, list_avg(ys[1:{period}]) AS first_mean,
                   (list_avg(ys[{period + 1}:{2 * period}]) - first_mean) / {period} AS b,
                   first_mean - {(period + 1) / 2} * b AS l
            FROM (SELECT series, n_obs, n, min(ds) AS first_ds, list(y ORDER BY ds) AS ys
                  FROM months WHERE n_obs >= {2 * period} GROUP BY ALL)),
        states AS (
            SELECT series, n_obs, n, first_ds, ys, 0 AS t, l, b,
                   [{initial_season} FOR i IN range(1, 13)] AS s, 0::DOUBLE AS sse, NULL::DOUBLE AS e
            FROM starts
            UNION ALL
            SELECT series, n_obs, n, first_ds, ys, t + 1, l + b + 0.3 * miss, b + 0.03 * miss,
                   [s[i] + if(i = t % 12 + 1, {gamma} * miss, 0) FOR i IN range(1, 13)],
                   sse + miss * miss, miss
            FROM (SELECT *, ys[t + 1] - (l + b + s[t % 12 + 1]) AS miss FROM states WHERE t < n))"""

"""Gibbs sampling of per-dish table counts in a Chinese restaurant process."""

import numpy as np

EXACT_CUSTOMERS = 256

_BISECTION_STEPS = 40


def sample_table_counts(
    customers: np.ndarray, appeal: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables for each dish, reseating all its customers at once.

    ``appeal`` is the weight of opening a new table for the dish. The seatings of c customers at t
    tables have total weight S(c, t) * appeal ** t, where S is the generalised Stirling number for
    the discount (Teh, 2006). Counts up to ``EXACT_CUSTOMERS`` are sampled exactly from these
    weights; larger counts use the asymptotic distribution, which is tightly concentrated.
    """
    tables = np.ones(len(customers), dtype=np.int64)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
    ]
    counts, group_starts = np.unique(customers[exact_idx], return_index=True)
    log_stirling = _log_stirling(counts.max(initial=1), discount)
    for count, dishes in zip(counts, np.split(exact_idx, group_starts[1:])):
        candidates = np.arange(1, count + 1)[:, None]
        log_weights = log_stirling[count, candidates] + candidates * np.log(
            appeal[dishes]
        )
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[dishes] += (cum_weights < rng.random(len(dishes)) * cum_weights[-1]).sum(
            axis=0
        )

    approx_idx = np.flatnonzero(customers > EXACT_CUSTOMERS)
    table_rate = _estimate_tables_per_customer(
        customers[approx_idx], appeal[approx_idx], discount
    )
    tables[approx_idx] += rng.binomial(customers[approx_idx] - 1, table_rate)
    return tables


def _log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) by recurrence: each customer opens a table or joins an existing one."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for n_seated in range(1, max_customers):
        tables = np.arange(1, n_seated + 1)
        log_s[n_seated + 1, tables] = log_s[n_seated, tables] + np.log(
            n_seated - discount * tables
        )
        log_s[n_seated + 1, 1:] = np.logaddexp(
            log_s[n_seated + 1, 1:], log_s[n_seated, :-1]
        )
    return log_s


def _estimate_tables_per_customer(
    customers: np.ndarray, appeal: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate tables per customer at the saddle point of the weights' generating function."""
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        log_expected_customers = np.log(-np.expm1(mid) * appeal) + (discount - 1) * mid
        exceeds_target = log_expected_customers > np.log(customers)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return np.minimum(-np.expm1(discount * low) * appeal / discount / customers, 1)

"""Sample table counts for a Pitman-Yor Chinese restaurant process, vectorized over dishes.

Predictions depend on a seating arrangement only through the number of tables per dish. If a new
table has weight ``x``, the arrangements of ``c`` customers at ``t`` tables have total weight
``S(c, t) * x**t``, where ``S`` is the generalized Stirling number for the discount (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney", 2006). One Gibbs step can therefore reseat all of a dish's customers.
"""

import numpy as np

from lastro.llm.words import changes

MAX_EXACT_CUSTOMERS = 256


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Compute ``log S(c, t)`` up to ``max_customers`` by recurrence: each customer starts a table or joins one of ``t``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for n_customers in range(1, max_customers):
        n_tables = np.arange(1, n_customers + 1)
        log_s[n_customers + 1, n_tables] = log_s[n_customers, n_tables] + np.log(
            n_customers - discount * n_tables
        )
        log_s[n_customers + 1, n_tables + 1] = np.logaddexp(
            log_s[n_customers + 1, n_tables + 1], log_s[n_customers, n_tables]
        )
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and the weight of a new table.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS`` and uses a saddle-point approximation above that.
    """
    weights = np.maximum(weights, np.finfo(float).tiny)
    table_counts = np.ones(len(customer_counts), np.int64)
    use_approximation = customer_counts > MAX_EXACT_CUSTOMERS
    n_trials = customer_counts[use_approximation] - 1
    table_counts[use_approximation] += rng.binomial(
        n_trials,
        _expected_tables_per_customer(n_trials, weights[use_approximation], discount),
    )

    log_s = log_stirling(discount, MAX_EXACT_CUSTOMERS)
    exact_indices = np.flatnonzero((customer_counts > 1) & ~use_approximation)
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices], kind="stable")
    ]
    for group in np.split(
        exact_indices, np.flatnonzero(changes(customer_counts[exact_indices]))
    )[1:]:
        choices = np.arange(1, customer_counts[group[0]] + 1)
        logits = log_s[len(choices), choices] + np.outer(
            np.log(weights[group]), choices
        )
        table_counts[group] = choices[
            np.argmax(logits + rng.gumbel(size=logits.shape), axis=1)
        ]
    return table_counts


def _expected_tables_per_customer(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Return ``x * (1 - (1 - z)**d) / (d * c)``, solving ``x * z * (1 - z)**(d - 1) = c`` for ``z`` by bisection."""
    low = np.full(len(customer_counts), -700.0)
    high = np.zeros(len(customer_counts))
    for _ in range(60):
        log_one_minus_z = (low + high) / 2
        exceeds_target = np.log(weights) + np.log(-np.expm1(log_one_minus_z)) + (
            discount - 1
        ) * log_one_minus_z > np.log(customer_counts)
        low = np.where(exceeds_target, log_one_minus_z, low)
        high = np.where(exceeds_target, high, log_one_minus_z)
    return np.minimum(
        weights * -np.expm1(discount * low) / (discount * customer_counts), 1.0
    )

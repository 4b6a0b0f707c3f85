from __future__ import annotations

import math

from matinee.plans.monitoring import health
from tests.support import fetch


def test_approximate_metrics_are_within_tolerance(data, sql):
    reference_query = """
        SELECT model_name, request_date, count(*), count(DISTINCT user_id),
               list(execution_ms ORDER BY execution_ms) FILTER (execution_ms IS NOT NULL)
        FROM ${inference_log} GROUP BY model_name, ROLLUP (request_date)
    """
    exact_metrics = {row[:2]: row[2:] for row in fetch(sql, reference_query)}
    estimates = health.report_latency_quantiles(data.spark, data.folder).collect()
    assert len(estimates) == len(exact_metrics)
    for row in estimates:
        n_requests, n_users, latencies = exact_metrics[row[:2]]
        assert row.n_requests == n_requests
        assert abs(row.n_users - n_users) <= max(2, 0.05 * n_users)
        for quantile, estimate in zip(
            (0.5, 0.95, 0.99), (row.p50_ms, row.p95_ms, row.p99_ms)
        ):
            latencies = latencies or [None]
            min_rank = math.floor((quantile - 0.005) * len(latencies))
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert estimate in latencies[max(min_rank - 1, 0) : max_rank]

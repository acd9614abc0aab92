"""Overdue propensity: same scores as a direct computation, and useful on held-out rows."""

from __future__ import annotations

import math
import random

from builders import staging_rows

from paymart.operators import scoring, warehouse


def _logit(p):
    return math.log(p / (1 - p))


def _brute_force(rows, prior_rows=20.0):
    """Scores computed row by row in plain Python, for pending rows keyed by transaction id."""
    settled = [r for r in rows if r["payment_status"] in ("Paid", "Overdue")]
    base = (sum(r["payment_status"] == "Overdue" for r in settled) + 0.5) / (len(settled) + 1.0)
    scores = {}
    for r in rows:
        if r["payment_status"] != "Pending":
            continue
        z = _logit(base)
        for f in ("policy_status", "province", "payment_frequency", "product_type", "band"):
            same = [s for s in settled if s[f] == r[f]]
            if same:
                rate = (sum(s["payment_status"] == "Overdue" for s in same) + prior_rows * base) / (len(same) + prior_rows)
                z += _logit(rate) - _logit(base)
        scores[r["transaction_id"]] = 1 / (1 + math.exp(-z))
    return scores


def _band(amount):
    edges = scoring.PREMIUM_BAND_EDGES
    label = None
    for low, high in zip(edges, edges[1:] + [None]):
        if amount >= low:
            label = f"{low}+" if high is None else f"{low}-{high}"
    return label


def _made_up_rows(n, seed):
    # Made-up transactions where lapsed policies and quarterly plans fall overdue more often.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        status = rng.choice(["Active", "Active", "Lapsed", "Pending"])
        freq = rng.choice(["Monthly", "Quarterly"])
        p_overdue = 0.1 + (0.6 if status == "Lapsed" else 0) + (0.15 if freq == "Quarterly" else 0)
        pay = rng.choice(["Pending", "Settled", "Settled"])
        if pay == "Settled":
            pay = "Overdue" if rng.random() < p_overdue else "Paid"
        amount = rng.choice(["250.00", "750.00", "1500.00", "6000.00"])
        rows.append(
            {
                "transaction_id": i,
                "customer_id": f"C{i}",
                "policy_id": f"P{i}",
                "policy_status": status,
                "payment_frequency": freq,
                "province": rng.choice(["Ontario", "Quebec", None]),
                "payment_status": pay,
                "premium_amount": amount,
                "_p": p_overdue,
            }
        )
    return rows


def test_scores_match_a_direct_computation(spark):
    rows = _made_up_rows(300, seed=3)
    staging = staging_rows(spark, [{k: v for k, v in r.items() if k != "_p"} for r in rows])
    got = {r.transaction_id: r.overdue_score for r in scoring.overdue_propensity_scores(warehouse.mart_from_staging(staging)).collect()}
    plain = [
        {**r, "product_type": "Life", "band": _band(float(r["premium_amount"]))}
        for r in rows
    ]
    want = _brute_force(plain)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_scores_rank_held_out_rows_well(spark):
    rows = _made_up_rows(4000, seed=11)
    train = [{k: v for k, v in r.items() if k != "_p"} for r in rows]
    for r in train[3000:]:
        # Hide the outcome of the last thousand settled rows: they are scored as pending.
        if r["payment_status"] in ("Paid", "Overdue"):
            r["payment_status"] = "Pending"
    staging = staging_rows(spark, train)
    scores = {r.transaction_id: r.overdue_score for r in scoring.overdue_propensity_scores(warehouse.mart_from_staging(staging)).collect()}
    held = [(scores[r["transaction_id"]], r["payment_status"] == "Overdue") for r in rows[3000:] if r["payment_status"] in ("Paid", "Overdue")]
    positives = [s for s, y in held if y]
    negatives = [s for s, y in held if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    auc = wins / (len(positives) * len(negatives))
    assert auc > 0.75

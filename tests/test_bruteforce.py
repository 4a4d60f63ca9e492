"""Models checked against direct Python evaluation of their definitions on small tables."""

from datetime import date, datetime, timedelta

from tarnlake.plans import jobs


def month_add(d: date, n: int) -> date:
    m = d.month - 1 + n
    return date(d.year + m // 12, m % 12 + 1, 1)


def as_of(periods, t, before):
    hits = [p for p in periods if (p["s"] < t if before else p["s"] <= t)
            and (p["e"] is None or (p["e"] >= t if before else p["e"] > t))]
    hits.sort(key=lambda p: (-p["s"].timestamp(), p["id"]))
    return hits[0] if hits else None


def test_monthly_state_matches_direct_evaluation(spark, small):
    snap = jobs.snapshot(spark, small)
    paid_plans = {r.plan_id for r in snap["dim_plan"].collect() if r.is_paid_plan}
    periods = [r.asDict() for r in snap["fact_subscription_period"].collect()]
    cutoff = snap["reporting_cutoff"].first()
    x = cutoff.data_through_exclusive
    by_customer = {}
    for p in periods:
        if p["customer_id"] is None:
            continue
        by_customer.setdefault(p["customer_id"], []).append(
            {"id": p["subscription_period_id"], "s": p["period_start_timestamp"], "e": p["period_end_timestamp"],
             "plan": p["plan_id"], "reason": p["end_reason"], "paid": p["plan_id"] in paid_plans})
    expected = {}
    for c, ps in by_customer.items():
        paid = [p for p in ps if p["paid"] and p["s"] is not None]
        if not paid:
            continue
        first = min(paid, key=lambda p: (p["s"], p["id"]))
        ordered = sorted(ps, key=lambda p: (p["s"] is None, p["s"] or datetime.min, p["id"]))
        react = [cur["s"] for prev, cur in zip(ordered, ordered[1:])
                 if cur["paid"] and prev["reason"] == "cancellation" and prev["e"] is not None
                 and cur["s"] is not None and cur["s"] > prev["e"]]
        m = date(first["s"].year, first["s"].month, 1)
        last = date(cutoff.data_through_date.year, cutoff.data_through_date.month, 1)
        while m <= last:
            start = datetime(m.year, m.month, 1)
            nxt = datetime(month_add(m, 1).year, month_add(m, 1).month, 1)
            opening = as_of(paid, start, before=False)
            closing = as_of(paid, min(nxt, x), before=True)
            ending = [p for p in paid if p["e"] is not None and start <= p["e"] < nxt]
            churned = opening is not None and any(p["reason"] in ("cancellation", "move to free") for p in ending)
            expected[(c, m)] = (opening["plan"] if opening else None, closing["plan"] if closing else None, churned,
                                sum(p["reason"] == "upgrade" for p in ending),
                                sum(p["reason"] == "downgrade" for p in ending),
                                sum(start <= t < nxt for t in react), nxt <= x)
            m = month_add(m, 1)
    got = {(r.customer_id, r.month_start): (r.opening_plan_id, r.closing_plan_id, r.is_churned, r.upgrade_events,
                                            r.downgrade_events, r.reactivation_events, r.is_complete_month)
           for r in snap["monthly_subscription_state"].collect()}
    assert got == expected


def test_recovery_episodes_match_direct_evaluation(spark, small):
    snap = jobs.snapshot(spark, small)
    pays = [r.asDict() for r in snap["fact_payment"].collect()
            if r.subscription_period_id is not None and r.payment_type in ("initial", "renewal", "retry")]
    known_periods = {r.subscription_period_id: r.plan_id for r in snap["fact_subscription_period"].collect()}
    far = datetime.max
    expected = {}
    by_period = {}
    for p in pays:
        by_period.setdefault(p["subscription_period_id"], []).append(p)
    for pid, ps in by_period.items():
        ps.sort(key=lambda p: (p["payment_timestamp"] or far, p["attempt_number"] if p["attempt_number"] is not None
                               else 2 ** 31, p["payment_id"]))
        n, episodes = 0, {}
        for p in ps:
            n += p["payment_type"] in ("initial", "renewal")
            if n:
                episodes.setdefault(n, []).append(p)
        for k, rows in episodes.items():
            failed = [p["payment_timestamp"] for p in rows if p["payment_status"] == "failed" and p["payment_timestamp"]]
            if not failed or pid not in known_periods:
                continue
            first_fail = min(failed)
            ok = [p["payment_timestamp"] for p in rows if p["payment_status"] == "succeeded"
                  and p["payment_timestamp"] is not None and p["payment_timestamp"] >= first_fail]
            recovered = min(ok) if ok else None
            expected[f"{pid}:{k}"] = (len([p for p in rows if p["payment_status"] == "failed"]), recovered,
                                      recovered is not None and recovered <= first_fail + timedelta(days=7))
    got = {r.payment_episode_id: (r.failed_attempt_count, r.recovered_at, r.recovered_within_7_days)
           for r in snap["payment_recovery_episodes"].collect()}
    assert got == expected


def _month(t):
    return date(t.year, t.month, 1)


def test_monthly_payments_and_clv_match_direct_evaluation(spark, odd):
    snap = jobs.snapshot(spark, odd)
    plans = {r.plan_id: r for r in snap["dim_plan"].collect()}
    periods = {r.subscription_period_id: r for r in snap["fact_subscription_period"].collect()}
    expected = {}
    for p in snap["fact_payment"].collect():
        per = periods.get(p.subscription_period_id)
        if p.payment_status != "succeeded" or per is None or per.plan_id is None:
            continue
        price = plans[per.plan_id].monthly_price
        if p.amount is not None:
            eff = p.amount
        elif p.payment_type == "refund":
            eff = -price
        elif p.payment_type in ("initial", "renewal", "retry"):
            eff = price
        else:
            eff = None
        key = (p.customer_id, _month(p.payment_timestamp) if p.payment_timestamp else None)
        cur = expected.setdefault(key, [0, 0, 0])
        cur[0] += eff or 0
        cur[1] += 1
        cur[2] += p.amount is None
    got = {(r.customer_id, r.month_start): [r.effective_net_revenue, r.succeeded_payment_events, r.imputed_amount_events]
           for r in snap["monthly_contribution"].collect() if r.succeeded_payment_events}
    assert got == expected

    paid = {}
    for r in periods.values():
        if r.customer_id is not None and plans.get(r.plan_id) is not None and plans[r.plan_id].is_paid_plan:
            paid.setdefault(r.customer_id, []).append(
                {"id": r.subscription_period_id, "s": r.period_start_timestamp, "e": r.period_end_timestamp,
                 "plan": r.plan_id})
    x = snap["reporting_cutoff"].first().data_through_exclusive
    for r in snap["clv_checkpoints"].collect():
        active = as_of([p for p in paid.get(r.customer_id, []) if p["s"] is not None], r.checkpoint_at, before=False)
        assert r.is_mature == (r.checkpoint_at <= x)
        assert r.active_plan_id == (active["plan"] if active else None)
        if active:
            plan = plans[active["plan"]]
            assert r.standard_contribution_margin == plan.monthly_price - plan.estimated_monthly_variable_cost


def test_assignment_conversions_match_direct_evaluation(spark, odd):
    snap = jobs.snapshot(spark, odd)
    campaigns = {r.campaign_id: r.primary_conversion_event for r in snap["dim_campaign"].collect()}
    customers = [r for r in snap["dim_customer"].collect() if r.prospect_key is not None]
    paid_plans = {r.plan_id for r in snap["dim_plan"].collect() if r.is_paid_plan}
    starts = {}
    for r in snap["fact_subscription_period"].collect():
        if r.customer_id is not None and r.plan_id in paid_plans and r.period_start_timestamp is not None:
            starts.setdefault(r.customer_id, []).append(r.period_start_timestamp)
    got = {r.assignment_id: r for r in snap["assignment_outcomes"].collect()}
    assert len(got) == snap["fact_campaign_assignment"].count()
    for a in snap["fact_campaign_assignment"].collect():
        matches = sorted((c for c in customers if c.prospect_key == a.prospect_key),
                         key=lambda c: (c.signup_timestamp is None, c.signup_timestamp or datetime.min, c.customer_id))
        prospect = matches[0] if matches else None
        resolved = a.customer_id if a.customer_id is not None else (prospect.customer_id if prospect else None)
        event = campaigns[a.campaign_id]
        if event == "registration":
            conv = prospect.signup_timestamp if prospect else None
        elif event == "first_paid_start":
            later = [t for t in starts.get(resolved, []) if a.assigned_at is not None and t >= a.assigned_at]
            conv = min(later) if later else None
        else:
            conv = None
        converted = conv is not None and a.assigned_at is not None and a.assigned_at <= conv < a.assigned_at + timedelta(days=30)
        row = got[a.assignment_id]
        assert (row.resolved_customer_id, row.conversion_at, row.is_converted_30d) == (resolved, conv, converted)

"""Export checks and comparisons against plain recomputation from the tables."""

from __future__ import annotations

import pandas as pd

from aerocase.plans import audit_jobs, case_jobs


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def test_case_families(spark, small):
    links = read(small, "link_feed")[["dossier_id", "linked_dossier_id"]].fillna("").map(str.strip)
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for x in [*read(small, "dossier_feed").dossier_id.str.strip(), *links.to_numpy().ravel()]:
        if x:
            find(x)
    for a, b in links.to_numpy():
        if a and b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    got = {r.dossier_id: (r.family_id, r.family_size) for r in audit_jobs.case_families(spark, small).collect()}
    sizes = pd.Series([find(x) for x in root]).value_counts()
    assert got == {x: (find(x), sizes[find(x)]) for x in root}


def test_export_row_drift(spark, small):
    log = read(small, "export_log")
    for r in audit_jobs.export_row_drift(spark, small).collect():
        own = log[log.export_name == r.export_name]
        before = own[own.run_at == own.run_at.max()].row_count.sum() if len(own) else None
        assert (r.rows, r.previous_rows) == (len(read(small, r.export_name)), before)
        assert r.change_pct is None or abs(r.change_pct - (r.rows - before) / before * 100) < 1e-9


def test_answer_punctuality(spark, small):
    rows = audit_jobs.answer_punctuality(spark, small).toPandas()
    assert not rows.duplicated(["airline", "urgency"]).any()
    assert (rows.requested == rows.on_time + rows.late + rows.overdue + rows.waiting).all()
    assert (rows.median_delay_hours.isna() == (rows.on_time + rows.late == 0)).all()
    assert (rows[rows.late == 0].median_delay_hours.dropna() <= 0).all()


def test_time_fold_check(spark, small):
    rows = audit_jobs.time_fold_check(spark, small).toPandas()
    assert len(rows) == 23 and (rows.rejected >= 0).all() and (rows.assumed_utc <= rows.folded).all()
    raw = read(small, "dossier_feed")
    one = rows[(rows.feed == "dossier_feed") & (rows.time_column == "closure_time")].iloc[0]
    assert one.filled == (~raw.closure_time.fillna("").str.strip(" ").str.lower().isin(["", "null", "none"])).sum()


def test_reconcile_dates(spark, small):
    rows = audit_jobs.reconcile_dates(spark, small).toPandas()
    mined = case_jobs.rts_from_labels(spark, small).toPandas().set_index("dossier_id")
    edits = read(small, "case_edits").sort_values("seq")
    last = edits.dropna(subset=["rts"]).groupby("dossier_id").rts.last()
    own = rows[rows.field_name == "rts"].set_index("dossier_id")
    assert len(own) == len(mined)
    for case, r in own.iterrows():
        a, b = mined.rts[case], last.get(case)
        kind = "both_null" if pd.isna(a) and pd.isna(b) else "v1_null" if pd.isna(a) else "v2_null" if pd.isna(b) else "exact" if a == b else "mismatch"
        assert (r.match_kind, r.matches) == (kind, kind in ("both_null", "exact"))


def test_operator_flag_lookup(spark, small):
    teams = read(small, "teams").sort_values("team_id").drop_duplicates("operator_code").set_index("operator_code")
    for r in audit_jobs.operator_flag_lookup(spark, small).collect():
        known = r.icao is not None and r.icao in teams.index
        watched = known and teams.watch_list[r.icao] is not None and len(teams.watch_list[r.icao]) > 0
        assert r.flag == (watched if known else None)

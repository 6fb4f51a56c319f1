"""DuckDB views that the reference statements of the jobs share.

Each job that has a reference statement is checked against it: the same
tables registered in DuckDB under their names, the statement run there, and
the rows compared. These views restate, in plain SQL, the steps many jobs
start from: the typed dossier and message exports with their row
fingerprints, the current dossier per case, return-to-service dates mined
from labels, the scored entries, the unnested comment logs, posted comments
with mentions resolved, limitation life of issued approvals, and the
snapshot diff. Each is ``WITH`` list text; a statement starts with
``WITH <view>`` and selects from the names it defines. Instants are turned
into days or text in UTC, whatever the session clock.
"""

from __future__ import annotations

from aerocase.sources import layouts

# Shapes of integer, decimal and local-time export text.
INT_RE = "[+-]?[0-9]+"
DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _items(c: str) -> str:
    """List text to a list of trimmed, unquoted items; blank and [] give []."""
    body = f"trim(regexp_replace({c}, '[\\[\\]]', '', 'g'))"
    return (f"CASE WHEN coalesce({body}, '') = '' THEN []::VARCHAR[] ELSE list_transform(string_split({body}, ','), "
            f"lambda x: nullif(trim(replace(trim(x), '\"', '')), '')) END")


def typed_select(layout) -> str:
    """The select list that types every column of a raw export by its layout."""
    out = []
    for name, kind in layout:
        t = f"trim(CAST({name} AS VARCHAR))"
        if kind == "text":
            out.append(f"nullif({t}, '') AS {name}")
        elif kind in ("int", "long"):
            ty = "BIGINT" if kind == "long" else "INTEGER"
            out.append(f"CASE WHEN regexp_full_match({t}, '{INT_RE}') THEN TRY_CAST({t} AS {ty}) END AS {name}")
        elif kind == "double":
            out.append(f"CASE WHEN regexp_full_match({t}, '{DEC_RE}') THEN TRY_CAST({t} AS DOUBLE) END AS {name}")
        elif kind == "flag":
            out.append(f"CASE WHEN lower({t}) IN ('true', '1', 't') THEN true "
                       f"WHEN lower({t}) IN ('false', '0', 'f') THEN false END AS {name}")
        elif kind == "time":
            out.append(f"CASE WHEN regexp_full_match({t}, '{TIME_RE}') THEN try_strptime({t} || "
                       f"coalesce(nullif(trim({name}_tz), ''), '+00:00'), '%Y-%m-%d %H:%M:%S%z') END AS {name}")
            out.append(f"trim({name}_tz) AS {name}_tz")
        elif kind == "texts":
            out.append(f"{_items(name)} AS {name}")
        elif kind == "ints":
            out.append(f"list_transform({_items(name)}, lambda x: CASE WHEN regexp_full_match(x, '{INT_RE}') "
                       f"THEN TRY_CAST(x AS INTEGER) END) AS {name}")
    return ",\n       ".join(out)


def as_text(name: str, kind: str) -> list[str]:
    """A typed column as the text the fingerprint hashes."""
    if kind == "time":
        return [f"strftime(timezone('UTC', {name}), '%Y-%m-%d %H:%M:%S')", f"{name}_tz"]
    if kind in ("texts", "ints"):
        return [f"'[' || array_to_string(list_transform({name}, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ') || ']'"]
    return [f"CAST({name} AS VARCHAR)"]


# Typed dossier rows, their fingerprint, and the latest snapshot of each case.
TYPED_DOSSIERS = f"""typed_dossiers AS (
    SELECT {typed_select(layouts.DOSSIER_INDEX)}
    FROM dossier_feed
), fingerprinted AS (
    SELECT *, sha256(concat_ws('|', {', '.join(x for n, k in layouts.DOSSIER_INDEX for x in as_text(n, k))})) AS _row_uid
    FROM typed_dossiers
), current_dossiers AS (
    SELECT * EXCLUDE (_rank, _row_uid)
    FROM (
        SELECT *, count(*) OVER (PARTITION BY dossier_id) AS snapshots,
               row_number() OVER (PARTITION BY dossier_id ORDER BY update_time DESC NULLS LAST, _row_uid DESC) AS _rank
        FROM fingerprinted
    )
    WHERE _rank = 1
)"""

# Current dossiers with the return-to-service date of their label, and the latest date per serial.
LABEL_RTS = f"""{TYPED_DOSSIERS}, label_parts AS (
    SELECT dossier_id, aircraft_msn, dossier_label AS label, translate(dossier_label, ' -/:.,', '') AS s
    FROM current_dossiers
), label_fields AS (
    SELECT *, substr(s, instr(s, 'RTS') + 3, 2) AS day_t, substr(s, instr(s, 'RTS') + 5, 3) AS mon_t,
           substr(s, instr(s, 'RTS') + 8, 4) AS year_t
    FROM label_parts
), label_numbers AS (
    SELECT *,
           list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                         upper(mon_t)) AS m,
           CASE WHEN regexp_full_match(day_t, '[0-9]+') THEN CAST(day_t AS INTEGER) END AS d,
           regexp_full_match(year_t, '[0-9]+') AS year_ok,
           CASE WHEN regexp_full_match(year_t, '[0-9]+') THEN
                CAST(CASE WHEN CAST(year_t AS INTEGER) < 100 THEN '20' || year_t ELSE year_t END AS INTEGER) END AS y
    FROM label_fields
), labelled AS (
    SELECT dossier_id, aircraft_msn,
           CASE WHEN label IS NULL OR NOT contains(label, 'RTS') THEN NULL
                WHEN year_ok AND NOT (y BETWEEN 2010 AND 2030) THEN NULL
                ELSE coalesce(
                    CASE WHEN year_ok THEN CAST(try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d') AS DATE) END,
                    CAST(try_strptime(printf('%04d-%02d-%02d', 2026, m, d), '%Y-%m-%d') AS DATE))
           END AS rts
    FROM label_numbers
), by_msn AS (
    SELECT msn, max(rts) AS rts
    FROM (SELECT DISTINCT dossier_id, rts, unnest(aircraft_msn) AS msn FROM labelled WHERE rts IS NOT NULL)
    WHERE msn IS NOT NULL
    GROUP BY msn
)"""
# Scoring entries with every single-slot score and the priority under the active configuration.
SCORED_ENTRIES = f"""{TYPED_DOSSIERS}, entries AS (
    SELECT * REPLACE (CASE WHEN operator_code_icao = 'USA' THEN 'AAL' ELSE operator_code_icao END AS operator_code_icao),
           (epoch_ms(creation_time) - epoch_ms(TIMESTAMPTZ '2026-05-14 00:00:00+00')) / 86400000.0 AS creation_days,
           (epoch_ms(update_time) - epoch_ms(TIMESTAMPTZ '2026-05-14 00:00:00+00')) / 86400000.0 AS update_days,
           (epoch_ms(submit_time) - epoch_ms(TIMESTAMPTZ '2026-05-14 00:00:00+00')) / 86400000.0 AS submit_days,
           (epoch_ms(closure_time) - epoch_ms(TIMESTAMPTZ '2026-05-14 00:00:00+00')) / 86400000.0 AS closure_days
    FROM current_dossiers
), slots AS (
    SELECT algorithm_id, main_config_flag, p.key AS key, p.is_span AS is_span,
           list_filter(p.tiers, lambda t: t <> '-') AS tiers
    FROM scoring_configs, unnest(parameters) AS u(p)
), airline_tiers AS (
    SELECT tiers FROM slots WHERE main_config_flag = 1 AND key = 'operator_code_icao'
), title_tiers AS (
    SELECT tiers FROM slots WHERE algorithm_id = 'ALG-002' AND key = 'dossier_title'
), flag_tier AS (
    SELECT tiers[1] AS t FROM slots WHERE algorithm_id = 'ALG-002' AND key = 'is_message_open'
), threshold AS (
    SELECT list_max(list_transform(tiers, lambda t: TRY_CAST(t AS DOUBLE))) AS t
    FROM slots WHERE algorithm_id = 'ALG-002' AND key = 'submit_time'
), hours_bounds AS (
    SELECT trunc(max(coalesce(aircraft_flight_hours, 0))) AS hi, trunc(min(coalesce(aircraft_flight_hours, 0))) AS lo
    FROM entries
), creation_bounds AS (
    SELECT coalesce(max(creation_days), 0) AS hi, coalesce(min(creation_days), 0) AS lo FROM entries
), scores AS (
    SELECT e.dossier_id,
           CASE e.highest_message_urgency WHEN 'Regular' THEN 25.0 WHEN 'Critical' THEN 50.0 WHEN 'High' THEN 75.0
                WHEN 'AOG' THEN 100.0 ELSE 0.0 END AS urgency,
           CASE WHEN e.operator_code_icao IS NULL OR e.operator_code_icao = 'No Value'
                     OR coalesce(list_position(a.tiers, e.operator_code_icao), 0) = 0 THEN 0.0
                ELSE 100 - (list_position(a.tiers, e.operator_code_icao) - 1) * (100.0 / len(a.tiers)) END AS airline,
           CASE WHEN e.aircraft_flight_hours IS NULL THEN 0.0
                WHEN trunc(e.aircraft_flight_hours) <= h.lo THEN 0.0
                WHEN trunc(e.aircraft_flight_hours) >= h.hi THEN 100.0
                ELSE (trunc(e.aircraft_flight_hours) - h.lo) / (h.hi - h.lo) * 100 END AS hours,
           CASE WHEN e.creation_days IS NULL THEN 0.0
                WHEN c.lo < 0 THEN
                    CASE WHEN trunc(c.hi - e.creation_days) <= 0 THEN 0.0
                         WHEN trunc(c.hi - e.creation_days) >= trunc(c.hi - c.lo) THEN 100.0
                         ELSE trunc(c.hi - e.creation_days) / trunc(c.hi - c.lo) * 100 END
                ELSE
                    CASE WHEN trunc(e.creation_days) <= trunc(c.lo) THEN 0.0
                         WHEN trunc(e.creation_days) >= trunc(c.hi) THEN 100.0
                         ELSE (trunc(e.creation_days) - trunc(c.lo)) / (trunc(c.hi) - trunc(c.lo)) * 100 END
           END AS creation,
           CASE WHEN e.dossier_title IS NULL OR e.dossier_title = 'No Value'
                     OR coalesce(list_position(list_transform(tt.tiers, lambda t: contains(e.dossier_title, t)), true), 0) = 0
                THEN 0.0
                ELSE 100 - (list_position(list_transform(tt.tiers, lambda t: contains(e.dossier_title, t)), true) - 1)
                           * (100.0 / len(tt.tiers)) END AS title,
           CASE WHEN e.is_message_open IS NULL THEN 0.0
                WHEN CAST(e.is_message_open AS VARCHAR) = f.t THEN 100.0 ELSE 0.0 END AS flag,
           CASE WHEN e.submit_days IS NULL THEN 0.0 WHEN trunc(e.submit_days) <= th.t THEN 100.0 ELSE 0.0 END AS threshold
    FROM entries e, airline_tiers a, title_tiers tt, flag_tier f, threshold th, hours_bounds h, creation_bounds c
), priority AS (
    SELECT dossier_id,
           CAST(floor((5 * urgency + 4 * airline + 3 * hours + 2 * creation + 1 * 0.0) / 15 + 0.5) AS INTEGER) AS score
    FROM scores
)"""

# Typed message rows with their fingerprint, and the first row of each message id.
TYPED_MESSAGES = f"""typed_messages AS (
    SELECT {typed_select(layouts.MESSAGES)}
    FROM message_feed
), fingerprinted_messages AS (
    SELECT *, sha256(concat_ws('|', {', '.join(x for n, k in layouts.MESSAGES if n != "source_line" for x in as_text(n, k))})) AS _row_uid
    FROM typed_messages
), deduped_messages AS (
    SELECT * EXCLUDE (_rank)
    FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY source_line) AS _rank FROM typed_messages)
    WHERE _rank = 1
), message_flags AS (
    SELECT *,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-05-14 00:00:00+00') - epoch_us(creation_time)) / 3600000000.0)
                AS BIGINT) AS age_hours,
           coalesce(
               from_partner_type = 'External Requestor'
               AND NOT contains(lower(message_title), 'disregard')
               AND NOT contains(lower(message_title), 'clarification')
               AND (
                   ((contains(lower(message_title), 'request') OR contains(lower(message_title), 'rf'))
                    AND contains(lower(message_title), 'rdaf'))
                   OR ((contains(lower(message_title), 'request') OR contains(lower(message_title), 'rf'))
                       AND contains(lower(message_title), 'permanent'))
                   OR (contains(lower(message_title), 'permanent') AND contains(lower(message_title), 'rdaf'))
                   OR ((contains(lower(message_title), 'request') OR contains(lower(message_title), 'rf'))
                       AND contains(lower(message_title), 'repair') AND contains(lower(message_title), 'instruction'))
               ), false) AS permanent_request,
           coalesce(contains(lower(message_title), 'damage') OR contains(lower(message_title), 'report')
                    OR contains(lower(message_title), 'prelim') OR contains(lower(message_title), 'initial'), false)
               AS damage_report
    FROM deduped_messages
), active AS (
    SELECT * FROM message_flags WHERE message_status = 'OPEN' OR age_hours < 500
)"""

# White space that comment fields are trimmed of.
_WS = r"[\s\x{000B}\x{00A0}\x{FEFF}\x{2007}\x{202F}]"


def strip_ws(expr: str) -> str:
    """A text expression with white space trimmed from both ends."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def comment_millis(expr: str) -> str:
    """A comment time field as epoch milliseconds: ISO text when it holds ``-``, else whole milliseconds."""
    t = strip_ws(expr)
    zoned = f"regexp_replace({t}, 'Z$', '+00:00')"
    with_offset = f"CASE WHEN regexp_matches({zoned}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN {zoned} ELSE {zoned} || '+00:00' END"
    iso = f"try_strptime({with_offset}, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M%z', '%Y-%m-%d%z'])"
    return (f"CASE WHEN contains({t}, '-') THEN epoch_ms({iso}) "
            f"WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END")


# Case, linked and team comment logs unnested into long tables of valid items.
COMMENT_LOGS = f"""case_items AS (
    SELECT dossier_id, CAST(pos - 1 AS INTEGER) AS pos, item,
           regexp_extract(item, '(?s)^([^.]*)\\.([^.]*)\\.([^.]*)\\.(.*)$', ['ts', 'author', 'code', 'body']) AS f
    FROM (SELECT dossier_id, unnest(comments) AS item, unnest(generate_series(1, len(comments))) AS pos
          FROM case_logs)
    WHERE item IS NOT NULL AND regexp_matches(item, '(?s)^[^.]*\\.[^.]*\\.[^.]*\\.')
), case_comments AS (
    SELECT dossier_id, pos, {comment_millis("f.ts")} AS ts_ms, {strip_ws("f.author")} AS author,
           {strip_ws("f.code")} AS code, {strip_ws("f.body")} AS body
    FROM case_items
), case_comments_long AS (
    SELECT * FROM case_comments
    WHERE ts_ms IS NOT NULL AND code IN ('Parts', 'Technical', 'Customer Support')
), linked_items AS (
    SELECT dossier_id, CAST(pos - 1 AS INTEGER) AS pos, item,
           regexp_extract(item, '(?s)^([^.]*)\\.([^.]*)\\.(.*)$', ['src', 'ts', 'body']) AS f
    FROM (SELECT dossier_id, unnest(linked_comments) AS item,
                 unnest(generate_series(1, len(linked_comments))) AS pos
          FROM case_logs)
    WHERE item IS NOT NULL AND regexp_matches(item, '(?s)^[^.]*\\.[^.]*\\.')
), linked_comments_long AS (
    SELECT * FROM (
        SELECT dossier_id, pos, {comment_millis("f.ts")} AS ts_ms, {strip_ws("f.src")} AS source_dossier_id,
               {strip_ws("f.body")} AS body
        FROM linked_items
    )
    WHERE ts_ms IS NOT NULL AND length(source_dossier_id) BETWEEN 1 AND 9
), team_items AS (
    SELECT team_id, CAST(pos - 1 AS INTEGER) AS pos, item,
           regexp_extract(item, '(?s)^(.*?)%\\*(.*?)%\\*(.*?)%\\*(.*?)%\\*(.*)$',
                          ['ts', 'dossier', 'author', 'code', 'body']) AS f
    FROM (SELECT team_id, unnest(comments) AS item, unnest(generate_series(1, len(comments))) AS pos FROM teams)
    WHERE item IS NOT NULL AND regexp_matches(item, '(?s)^(.*?)%\\*(.*?)%\\*(.*?)%\\*(.*?)%\\*')
), team_comments_long AS (
    SELECT * FROM (
        SELECT team_id, pos, {comment_millis("f.ts")} AS ts_ms, {strip_ws("f.dossier")} AS dossier_id,
               {strip_ws("f.author")} AS author, {strip_ws("f.code")} AS code, {strip_ws("f.body")} AS body
        FROM team_items
    )
    WHERE ts_ms IS NOT NULL AND code IN ('Parts', 'Technical', 'Customer Support')
)"""

# Every known user id in a body replaced by the user's name, ids in ascending order.
MENTION_DIRECTORY = """directory AS (
    SELECT coalesce(list({'u': user_id, 'n': name} ORDER BY user_id), []) AS users
    FROM reps WHERE user_id IS NOT NULL AND user_id <> ''
)"""


def resolved(body: str) -> str:
    """A body with mentions resolved through the ``directory`` view."""
    return f"list_reduce(users, lambda acc, x: replace(acc, x.u, coalesce(x.n, x.u)), {body})"


# Posted comments: kind comment, a case, a body that is not blank; mentions resolved.
POSTS = f"""{MENTION_DIRECTORY}, posts AS (
    SELECT seq, dossier_id, user_id, code, is_linked, targets, action_time, epoch_ms(action_time) AS ts_ms,
           {resolved("body")} AS body
    FROM user_actions, directory
    WHERE kind = 'comment' AND dossier_id IS NOT NULL AND body IS NOT NULL AND {strip_ws("body")} <> ''
)"""


def _counter(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS BIGINT) END"


def _leading_count(term: str, unit: str) -> str:
    n = f"substr({term}, 1, instr({term}, '{unit}') - 1)"
    return f"CASE WHEN regexp_full_match({n}, '[+]?[0-9]+') THEN TRY_CAST({n} AS BIGINT) END"


# Calendar units of a limitation term and their length in days.
CALENDAR_UNITS = [("year", "365"), ("month", "30.4"), ("week", "7"), ("day", "1")]


def _unit_days(term: str, unit: str, scale: str) -> str:
    n = _leading_count(term, unit)
    return f"CAST(floor({n} * {scale}) AS BIGINT)" if "." in scale else f"({n} * {scale})"


def _term_value(term: str) -> str:
    has = [f"contains({term}, '{u}')" for u, _ in CALENDAR_UNITS]
    bad = " OR ".join(f"({h} AND {_unit_days(term, u, s)} IS NULL)" for h, (u, s) in zip(has, CALENDAR_UNITS))
    total = " + ".join(f"CASE WHEN {h} THEN {_unit_days(term, u, s)} ELSE 0 END"
                       for h, (u, s) in zip(has, CALENDAR_UNITS))
    calendar = (f"CASE WHEN ({bad}) OR days_passed IS NULL OR ({total}) = 0 THEN -1 "
                f"ELSE CAST(trunc(days_passed / ({total}) * 100) AS BIGINT) END")

    def usage(total_c: str, comp_c: str) -> str:
        n = _leading_count(term, "f")
        return (f"CASE WHEN {total_c} IS NULL OR {comp_c} IS NULL OR {n} IS NULL OR {n} = 0 THEN -1 "
                f"ELSE CAST(trunc(({total_c} - {comp_c}) / {n} * 100) AS BIGINT) END")

    return (f"CASE WHEN {' OR '.join(has)} THEN {calendar} "
            f"WHEN contains({term}, 'fc') THEN {usage('tc', 'cc')} "
            f"WHEN contains({term}, 'fh') THEN {usage('th', 'ch')} ELSE -1 END")


# Issued approvals with the percent of their limitation allowance used on 2026-05-14.
LIMITATION_LIFE = f"""issued AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY approval_doc_id ORDER BY source_line) AS rn
          FROM approval_feed
          WHERE approval_doc_status IN ('SENT', 'SCOE') AND approval_doc_id IS NOT NULL)
    WHERE rn = 1
), limitation_inputs AS (
    SELECT *, limitation_type AS lim,
           greatest(instr(limitation_type, '(') - 1, instr(limitation_type, 'which') - 1) AS cut_at,
           date_diff('day', CAST(timezone('UTC', target_date) AS DATE), DATE '2026-05-14') AS days_passed,
           {_counter("total_flight_cycles")} AS tc, {_counter("component_flight_cycles")} AS cc,
           {_counter("total_flight_hours")} AS th, {_counter("component_flight_hours")} AS ch
    FROM issued
), limitation_terms AS (
    SELECT *,
           string_split(
               replace(replace(replace(replace(replace(replace(replace(
                   lower(replace(replace(CASE WHEN cut_at <> -1 THEN substr(lim, 1, cut_at) ELSE lim END,
                                         '/', '-'), 'or', '-')),
                   'months', 'month'), 'years', 'year'), 'days', 'day'),
                   ' ', ''), 'temp', ''), 'calendar', ''), '(', ''),
               '-') AS terms
    FROM limitation_inputs
), limitation_life AS (
    SELECT *,
           CAST(CASE WHEN lim IS NULL OR lim IN ('', 'null', 'N/A') THEN 0
                     WHEN lim = 'See below' THEN -1
                     ELSE greatest(list_max(list_transform(terms, lambda term: {_term_value("term")})), -1)
                END AS INTEGER) AS life
    FROM limitation_terms
)"""


def _list_text(expr: str) -> str:
    return f"'[' || array_to_string(list_transform({expr}, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ') || ']'"


def _diff_row(name: str, v1: str, v2: str, both_null: str, exact: str, n1: str, n2: str, delta: str,
              extra: str | None = None) -> str:
    kind = f"CASE WHEN {both_null} THEN 'both_null' WHEN {exact} THEN 'exact' "
    if extra:
        kind += f"WHEN {extra} THEN 'tz_offset_equivalent' "
    kind += f"WHEN {n1} IS NULL THEN 'v1_null' WHEN {n2} IS NULL THEN 'v2_null' ELSE 'mismatch' END"
    matches = f"({both_null}) OR ({exact})"
    return (f"SELECT k AS dossier_internal_id, '{name}' AS field_name, {v1} AS v1_value, {v2} AS v2_value, "
            f"{matches} AS matches, {kind} AS match_kind, "
            f"CASE WHEN {matches} THEN NULL ELSE {delta} END AS delta FROM pairs")


def _text_diff(name: str) -> str:
    x, y = f"trim(nullif(a_{name}, ''))", f"trim(nullif(b_{name}, ''))"
    return _diff_row(name, f"a_{name}", f"b_{name}", f"{x} IS NULL AND {y} IS NULL",
                     f"{x} IS NOT NULL AND {x} IS NOT DISTINCT FROM {y}", x, y, f"concat_ws(' | ', {x}, {y})")


def _value_diff(name: str, exact: str) -> str:
    a, b = f"a_{name}", f"b_{name}"
    return _diff_row(name, f"CAST({a} AS VARCHAR)", f"CAST({b} AS VARCHAR)", f"{a} IS NULL AND {b} IS NULL",
                     exact, a, b, f"concat_ws(' | ', CAST({a} AS VARCHAR), CAST({b} AS VARCHAR))")


def _list_diff(name: str) -> str:
    a, b = f"a_{name}", f"b_{name}"
    x = f"list_sort(coalesce({a}, []::INTEGER[]), 'ASC', 'NULLS FIRST')"
    y = f"list_sort(coalesce({b}, []::INTEGER[]), 'ASC', 'NULLS FIRST')"
    both_null = f"{a} IS NULL AND {b} IS NULL"
    return _diff_row(name, _list_text(a), _list_text(b), both_null, f"NOT ({both_null}) AND {x} IS NOT DISTINCT FROM {y}",
                     a, b, f"concat_ws(' | ', {_list_text(x)}, {_list_text(y)})")


def _time_diff(name: str) -> str:
    a, b = f"a_{name}", f"b_{name}"
    ta, tb = f"strftime(timezone('UTC', {a}), '%Y-%m-%d %H:%M:%S')", f"strftime(timezone('UTC', {b}), '%Y-%m-%d %H:%M:%S')"
    gap = f"abs(CAST(floor(epoch({a})) AS BIGINT) - CAST(floor(epoch({b})) AS BIGINT))"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return _diff_row(name, ta, tb, f"{a} IS NULL AND {b} IS NULL", f"{both} AND {gap} <= 1", a, b,
                     f"concat_ws(' | ', {ta}, {tb}, 'Δs=' || CAST({gap} AS VARCHAR))",
                     extra=f"{both} AND {gap} > 1 AND {gap} <= 86400")


_RECONCILED = ["dossier_status", "dossier_title", "operator_code_icao", "is_message_open", "aircraft_flight_hours",
               "aircraft_flight_cycles", "aircraft_msn", "update_time", "closure_time"]

# Field-by-field diff of each case's first and latest export, keyed by internal id.
SNAPSHOT_DIFF = f"""{TYPED_DOSSIERS}, keyed AS (
    SELECT * FROM fingerprinted WHERE dossier_internal_id IS NOT NULL
), first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dossier_internal_id
                                                ORDER BY update_time ASC NULLS LAST, _row_uid DESC) AS r FROM keyed)
    WHERE r = 1
), latest_rows AS (
    SELECT * REPLACE (CASE WHEN operator_code_icao = 'USA' THEN 'AAL' ELSE operator_code_icao END AS operator_code_icao)
    FROM (SELECT *, row_number() OVER (PARTITION BY dossier_internal_id
                                       ORDER BY update_time DESC NULLS LAST, _row_uid DESC) AS r FROM keyed)
    WHERE r = 1
), pairs AS (
    SELECT coalesce(f.dossier_internal_id, l.dossier_internal_id) AS k,
           {", ".join(f"f.{c} AS a_{c}, l.{c} AS b_{c}" for c in _RECONCILED)}
    FROM first_rows f FULL OUTER JOIN latest_rows l ON l.dossier_internal_id = f.dossier_internal_id
), snapshot_diff AS (
    {_text_diff("dossier_status")}
    UNION ALL {_text_diff("dossier_title")}
    UNION ALL {_text_diff("operator_code_icao")}
    UNION ALL {_value_diff("is_message_open", "a_is_message_open IS NOT NULL AND a_is_message_open IS NOT DISTINCT FROM b_is_message_open")}
    UNION ALL {_value_diff("aircraft_flight_hours", "a_aircraft_flight_hours IS NOT NULL AND b_aircraft_flight_hours IS NOT NULL AND abs(a_aircraft_flight_hours - b_aircraft_flight_hours) <= 0.01")}
    UNION ALL {_value_diff("aircraft_flight_cycles", "a_aircraft_flight_cycles IS NOT NULL AND b_aircraft_flight_cycles IS NOT NULL AND a_aircraft_flight_cycles = b_aircraft_flight_cycles")}
    UNION ALL {_list_diff("aircraft_msn")}
    UNION ALL {_time_diff("update_time")}
    UNION ALL {_time_diff("closure_time")}
)"""

"""Priority scoring and ranking of case entries.

A scoring configuration is an ordered list of slots ``(key, is_span,
tiers)``. Each slot scores every entry from 0 to 100 by the strategy of its
key; slot ``k`` of ``n`` weighs ``(n - k) / (n (n + 1) / 2)``, and the
rounded weighted sum plus the entry's manual bump is its priority.

Configurations are a handful of short rows, the only rows brought to the
Spark driver: their tiers become literals of one projection. Population
bounds for span slots come from one global aggregate over all entries, a
single row whose values are also inlined as literals. Scoring itself is one
narrow projection over the entries, with no shuffle and no join.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Reading strategy of every scoring key.
RANKED_KEYS = [
    "dossier_domain", "dossier_channel", "dossier_label", "aircraft_program_code", "aircraft_program",
    "manufacturer_aircraft_id", "fleet_aircraft_id", "aircraft_msn", "aircraft_type", "aircraft_model",
    "registration_number", "operator_code_icao", "engine_series", "engine_model",
    "component_serial_number", "component_part_number", "ata_chapter", "ata",
    "requestor_company_code_icao", "visible_by_company_code_icao", "approval_doc_type",
]
NUMERIC_KEYS = [
    "aircraft_flight_hours", "aircraft_flight_cycles", "component_flight_hours",
    "component_flight_cycles", "number_total_messages", "number_closed_messages",
]
# Date keys and the entry column each one reads.
DATE_KEYS = {
    "creation_time": "creation_time",
    "update_time": "update_time",
    "submit_time": "submit_time",
    "closure_time": "closure_time",
    "RTS": "rts",
    "MSN RTS": "msn_rts",
    "message_soonest_requested_answer_time": "new_request_date",
}
BINARY_KEYS = ["is_dossier_migrated", "dossier_status", "is_applicable_for_all_msn", "is_message_open",
               "has_approval_doc"]
KEYWORD_KEYS = ["dossier_title"]

# Fixed ladders: the reading's exact text and its score; other values score 0.
URGENCY_LADDER = {"Regular": 25.0, "Critical": 50.0, "High": 75.0, "AOG": 100.0}
AIRCRAFT_STATUS_LADDER = {"AOG": 100.0, "Heavy Maintenance WSP": 67.0, "Heavy Maintenance Visit": 33.0}
REQUEST_STATUS_LADDER = {
    "At Customer": 100.0, "Interim to Definitive": 85.5, "To Be Assigned": 71.25, "At DO for Justif": 57.0,
    "At DO for Repair": 42.75, "At DOA": 28.5, "RDAF Approved": 14.25, "Completed": 0.0,
}
PRIORITY_LADDER = {"Red": 100.0, "Amber": 50.0}
LADDER_KEYS = {
    "highest_message_urgency": ("highest_message_urgency", URGENCY_LADDER),
    "AircraftStatus": ("aircraft_status", AIRCRAFT_STATUS_LADDER),
    "TR Status": ("tr_status", REQUEST_STATUS_LADDER),
}
ESCALATION_FLAGS = ["customer_escalation", "internal_escalation", "parts_escalation"]

_STRATEGY = {
    **{k: "ranked" for k in RANKED_KEYS},
    **{k: "span" for k in NUMERIC_KEYS},
    **{k: "date" for k in DATE_KEYS},
    **{k: "binary" for k in BINARY_KEYS},
    **{k: "keyword" for k in KEYWORD_KEYS},
    **{k: "ladder" for k in LADDER_KEYS},
    "Priority": "priority",
    "Escalations": "escalations",
}

KNOWN_KEYS = sorted(_STRATEGY)


@dataclass(frozen=True)
class Slot:
    key: str
    is_span: bool
    tiers: tuple


def strategy_of(key: str) -> str:
    """Scoring strategy of ``key``; an unknown key is a configuration error."""
    try:
        return _STRATEGY[key]
    except KeyError:
        raise ValueError(f"scoring configuration names unknown key {key!r}") from None


def slots_of(parameters) -> list[Slot]:
    """Slots of a configuration's ``parameters`` (rows or dicts), validated."""
    out = []
    for p in parameters or []:
        d = p.asDict() if hasattr(p, "asDict") else dict(p)
        strategy_of(d["key"])
        out.append(Slot(d["key"], bool(d.get("is_span")), tuple(d.get("tiers") or ())))
    return out


def fetch_config(configs: DataFrame, algorithm_id: str | None = None) -> list[Slot] | None:
    """Slots of one configuration: ``algorithm_id``, else the active one.

    Returns None when there is no such configuration. Only this one short row
    reaches the Spark driver.
    """
    cond = (F.col("main_config_flag") == 1) if algorithm_id is None else (F.col("algorithm_id") == algorithm_id)
    rows = configs.where(cond).orderBy("algorithm_id").select("parameters").limit(1).collect()
    if not rows:
        return None
    return slots_of(rows[0]["parameters"])


def _drop_dashes(tiers) -> list[str]:
    return [t for t in tiers if t != "-"]


def _leading_int(text) -> int | None:
    """Integer value of a text's leading digits, as a number parser reads it."""
    if text is None:
        return None
    m = re.match(r"\s*([+-]?\d+)", str(text))
    return int(m.group(1)) if m else None


def _js_number(text) -> float | None:
    try:
        v = float(str(text).strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def _trunc(c: Column) -> Column:
    """Truncation toward zero, as a double."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


# -- readings -----------------------------------------------------------------


def reading_text(key: str) -> Column:
    """What slot ``key`` reads from an entry, as text (NULL when absent)."""
    strategy = strategy_of(key)
    if strategy == "escalations":
        return escalation_count().cast("string")
    if strategy == "priority":
        return F.lit(None).cast("string")
    if strategy == "ladder":
        return F.col(LADDER_KEYS[key][0]).cast("string")
    if strategy == "date":
        c = F.col(DATE_KEYS[key])
        return F.date_format(c.cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    c = F.col(key)
    if key in ("manufacturer_aircraft_id", "fleet_aircraft_id", "aircraft_msn",
               "visible_by_company_code_icao", "approval_doc_type"):
        return F.array_join(F.transform(c, lambda x: x.cast("string")), ",", "")
    if strategy == "span":
        return F.when(c == F.floor(c), F.floor(c).cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def escalation_count() -> Column:
    """Number of raised escalation flags of an entry (NULL counts as not raised)."""
    total = F.lit(0)
    for f in ESCALATION_FLAGS:
        total = total + F.coalesce(F.col(f), F.lit(False)).cast("int")
    return total


def date_days(key: str, as_of_ms: int) -> Column:
    """Signed fractional days from ``as_of`` to the date a key reads."""
    c = F.col(DATE_KEYS[key]).cast("timestamp")
    return (F.unix_millis(c) - F.lit(as_of_ms)).cast("double") / float(MS_PER_DAY)


# -- population bounds ----------------------------------------------------------


def numeric_bounds(entries: DataFrame, keys=None) -> DataFrame:
    """Population max and min per numeric key, NULL counted as 0; empty gives 0, 0."""
    keys = keys or NUMERIC_KEYS
    aggs = []
    for k in keys:
        v = F.coalesce(F.col(k).cast("double"), F.lit(0.0))
        aggs += [F.max(v).alias(f"{k}__max"), F.min(v).alias(f"{k}__min")]
    row = entries.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("key"),
                        F.coalesce(F.col(f"{k}__max"), F.lit(0.0)).alias("max_value"),
                        F.coalesce(F.col(f"{k}__min"), F.lit(0.0)).alias("min_value"),
                    )
                    for k in keys
                ]
            )
        ).alias("b")
    ).select("b.*")


def date_bounds(entries: DataFrame, keys, as_of_ms: int) -> DataFrame:
    """Population max and min of each date key in signed days from ``as_of``; 0 if none."""
    aggs = []
    for k in keys:
        d = date_days(k, as_of_ms)
        aggs += [F.max(d).alias(f"{k}__max"), F.min(d).alias(f"{k}__min")]
    row = entries.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("key"),
                        F.coalesce(F.col(f"{k}__max"), F.lit(0.0)).alias("max_days"),
                        F.coalesce(F.col(f"{k}__min"), F.lit(0.0)).alias("min_days"),
                    )
                    for k in keys
                ]
            )
        ).alias("b")
    ).select("b.*")


def population_bounds(entries: DataFrame, slots, as_of_ms: int) -> dict:
    """Bounds of every span slot from one global aggregate: ``{key: (max, min)}``.

    The aggregate is a single row however many entries there are; it is the
    only other data brought to the driver, as literals for the projection.
    """
    aggs = []
    keys = []
    for s in slots:
        if not s.is_span or s.key in keys:
            continue
        st = strategy_of(s.key)
        if st == "date":
            v = date_days(s.key, as_of_ms)
        elif st == "span":
            v = F.coalesce(F.col(s.key).cast("double"), F.lit(0.0))
        else:
            continue
        keys.append(s.key)
        aggs += [F.max(v).alias(f"b{len(keys)}_max"), F.min(v).alias(f"b{len(keys)}_min")]
    if not aggs:
        return {}
    row = entries.agg(*aggs).collect()[0]
    out = {}
    for i, k in enumerate(keys, start=1):
        hi, lo = row[f"b{i}_max"], row[f"b{i}_min"]
        out[k] = (0.0 if hi is None else float(hi), 0.0 if lo is None else float(lo))
    return out


def resolve_slots(slots, bounds: dict) -> list[Slot]:
    """Replace each span slot's tiers by ``[max, min, "span"]`` of the population."""
    out = []
    for s in slots:
        if s.is_span and s.key in bounds:
            hi, lo = bounds[s.key]
            if strategy_of(s.key) == "span":
                tiers = (str(math.trunc(hi)), str(math.trunc(lo)), "span")
            else:
                tiers = (repr(hi), repr(lo), "span")
            out.append(Slot(s.key, True, tiers))
        else:
            out.append(s)
    return out


# -- per-slot scores --------------------------------------------------------------


def _linear(v: Column, hi, lo) -> Column:
    """0 at or below ``lo`` (tested first), 100 at or above ``hi``, linear between."""
    if hi is None or lo is None:
        return F.lit(0.0)
    span = float(hi - lo)
    return (
        F.when(v <= F.lit(float(lo)), F.lit(0.0))
        .when(v >= F.lit(float(hi)), F.lit(100.0))
        .otherwise((v - F.lit(float(lo))) / F.lit(span) * 100.0)
    )


def _two_largest(tiers) -> tuple:
    nums = [_leading_int(t) for t in tiers]
    nums = sorted([n for n in nums if n is not None], reverse=True)
    hi = nums[0] if len(nums) > 0 else None
    lo = nums[1] if len(nums) > 1 else None
    return hi, lo


def score_ranked_match(reading: Column, tiers) -> Column:
    """``100 - i * (100 / N)`` for the first tier equal to the reading; else 0."""
    tiers = _drop_dashes(tiers)
    if not tiers:
        return F.lit(0.0)
    pos = F.array_position(F.array(*[F.lit(t) for t in tiers]), reading)
    step = 100.0 / len(tiers)
    return F.when(pos > 0, F.lit(100.0) - (pos - 1).cast("double") * F.lit(step)).otherwise(F.lit(0.0))


def score_binary(reading: Column, tiers) -> Column:
    """100 when the reading equals the first tier, else 0."""
    tiers = _drop_dashes(tiers)
    if not tiers:
        return F.lit(0.0)
    return F.when(reading == F.lit(tiers[0]), F.lit(100.0)).otherwise(F.lit(0.0))


def score_keywords(reading: Column, tiers) -> Column:
    """The ranked scale for the first tier that is a case-sensitive substring."""
    tiers = _drop_dashes(tiers)
    if not tiers:
        return F.lit(0.0)
    step = 100.0 / len(tiers)
    expr = F.lit(0.0)
    for i in reversed(range(len(tiers))):
        expr = F.when(reading.contains(tiers[i]), F.lit(100.0 - i * step)).otherwise(expr)
    return expr


def score_numeric_span(value: Column, tiers) -> Column:
    """Clipped linear scale of the truncated value between the two largest tiers."""
    tiers = _drop_dashes(tiers)
    bounds = tiers[:2] if len(tiers) > 2 and tiers[2] == "span" else tiers
    hi, lo = _two_largest(bounds)
    return _linear(_trunc(value), hi, lo)


def score_date_span(days: Column, tiers) -> Column:
    """Linear scale on days; reflected so the oldest wins when the range reaches the past."""
    tiers = _drop_dashes(tiers)
    hi, lo = _js_number(tiers[0]), _js_number(tiers[1])
    if hi is None or lo is None:
        return F.lit(0.0)
    if lo < 0:
        rng = hi - lo
        reflected = F.lit(rng) - (days - F.lit(lo))
        top, bottom = sorted([math.trunc(rng), 0], reverse=True)
        return _linear(_trunc(reflected), top, bottom)
    return _linear(_trunc(days), math.trunc(hi), math.trunc(lo))


def score_date_threshold(days: Column, tiers) -> Column:
    """100 when the truncated days are at most the largest tier, else 0."""
    tiers = _drop_dashes(tiers)
    nums = [n for n in (_leading_int(t) for t in tiers) if n is not None]
    if not nums:
        return F.lit(0.0)
    return F.when(_trunc(days) <= F.lit(float(max(nums))), F.lit(100.0)).otherwise(F.lit(0.0))


def score_ladder(reading: Column, ladder: dict) -> Column:
    """Fixed ladder score of the reading's exact text; other values 0."""
    expr = F.lit(0.0)
    for text, value in ladder.items():
        expr = F.when(reading == F.lit(text), F.lit(value)).otherwise(expr)
    return expr


def score_escalations() -> Column:
    """33 for each raised escalation flag."""
    return (escalation_count() * 33).cast("double")


def slot_score(slot: Slot, as_of_ms: int) -> Column:
    """Score column (0 to 100, double) of one slot; NULL or ``No Value`` gives 0."""
    st = strategy_of(slot.key)
    tiers = list(slot.tiers)
    if st == "escalations":
        return score_escalations()
    if st == "priority":
        return F.lit(0.0)
    if st == "date":
        days = date_days(slot.key, as_of_ms)
        clean = _drop_dashes(tiers)
        score = (score_date_span(days, clean) if len(clean) > 2 and clean[2] == "span"
                 else score_date_threshold(days, clean))
        return F.when(days.isNull(), F.lit(0.0)).otherwise(score)
    if st == "span":
        v = F.col(slot.key).cast("double")
        return F.when(v.isNull(), F.lit(0.0)).otherwise(score_numeric_span(v, tiers))
    reading = reading_text(slot.key)
    if st == "ranked":
        score = score_ranked_match(reading, tiers)
    elif st == "binary":
        score = score_binary(reading, tiers)
    elif st == "keyword":
        score = score_keywords(reading, tiers)
    else:
        score = score_ladder(reading, LADDER_KEYS[slot.key][1])
    return F.when(reading.isNull() | (reading == F.lit("No Value")), F.lit(0.0)).otherwise(score)


def weighted_sum(slots, as_of_ms: int) -> Column:
    """``sum_k score_k * (n - k) / (n (n + 1) / 2)``, added in slot order."""
    n = len(slots)
    if n == 0:
        return F.lit(0.0)
    arith = n * (n + 1) / 2
    total = None
    for k, s in enumerate(slots):
        term = slot_score(s, as_of_ms) * F.lit((n - k) / arith)
        total = term if total is None else total + term
    return total


def round_half_up(c: Column) -> Column:
    """Round half up to an integer, as ``floor(x + 0.5)``."""
    return F.floor(c + F.lit(0.5)).cast("int")


def score_entries(entries: DataFrame, slots, as_of_ms: int, bump: str = "bump",
                  out: str = "score", population: DataFrame | None = None, bounds: dict | None = None) -> DataFrame:
    """Priority of every entry under ``slots``: rounded weighted sum plus bump.

    Span slots take their bounds from ``population`` (default: ``entries``), or from
    ``bounds`` if they are known already. With no slots the score is the bump; a NULL bump counts as 0.
    """
    if bounds is None:
        bounds = population_bounds(entries if population is None else population, slots, as_of_ms)
    resolved = resolve_slots(slots, bounds)
    b = F.coalesce(F.col(bump).cast("int"), F.lit(0))
    if not resolved:
        return entries.withColumn(out, b)
    return entries.withColumn(out, round_half_up(weighted_sum(resolved, as_of_ms)) + b)


def priority_scores(entries: DataFrame, configs: DataFrame, as_of_ms: int) -> DataFrame:
    """Rescore every entry under the active configuration; none active changes nothing."""
    slots = fetch_config(configs)
    if slots is None:
        return entries
    return score_entries(entries, slots, as_of_ms)


def preview_scores(entries: DataFrame, configs: DataFrame, algorithm_id: str, as_of_ms: int) -> DataFrame:
    """Score all entries under a candidate configuration without activating it."""
    slots = fetch_config(configs, algorithm_id)
    if slots is None:
        raise ValueError(f"no scoring configuration {algorithm_id!r}")
    return score_entries(entries, slots, as_of_ms)


def parameter_readings(entries: DataFrame, slots, key: str = "dossier_id") -> DataFrame:
    """Long table ``(dossier_id, slot, key, value)`` of what every slot reads, as text."""
    if not slots:
        return entries.select(
            F.col(key), F.lit(None).cast("int").alias("slot"), F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("string").alias("value"),
        ).where(F.lit(False))
    items = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.lit(s.key).alias("key"), reading_text(s.key).alias("value"))
            for i, s in enumerate(slots)
        ]
    )
    return entries.select(F.col(key), F.inline(items))


def activate_config(configs: DataFrame, algorithm_id: str) -> DataFrame:
    """Flag one configuration active (1) and every other one inactive (0)."""
    return configs.withColumn(
        "main_config_flag",
        F.when(F.col("algorithm_id").eqNullSafe(F.lit(algorithm_id)), F.lit(1)).otherwise(F.lit(0)),
    )


def top_priority(scored: DataFrame, k: int = 25, key: str = "dossier_id", score: str = "score") -> DataFrame:
    """The ``k`` highest scores; ties by key ascending. A top-k, not a global sort."""
    from pyspark.sql import Window

    top = scored.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, score)


def latest_bumps(edits: DataFrame) -> DataFrame:
    """Per case, the bump of its latest edit that sets one."""
    return (
        edits.where(F.col("bump").isNotNull())
        .groupBy("dossier_id")
        .agg(F.max_by("bump", "seq").cast("int").alias("_new_bump"))
    )


def bump_and_rescore(scored: DataFrame, bumps: DataFrame, slots, as_of_ms: int, bounds: dict) -> DataFrame:
    """Replace the bump of the listed entries and rescore only them.

    ``bounds`` are those of the whole population that ``scored`` was scored with, so a rescored
    entry is comparable with the untouched ones, which keep their stored score.
    """
    resolved = resolve_slots(slots, bounds)
    j = scored.join(bumps, "dossier_id", "left")
    bumped = F.col("_new_bump").isNotNull()
    weighted = round_half_up(weighted_sum(resolved, as_of_ms)) if resolved else F.lit(0)
    return j.withColumns(
        {
            "bumped": bumped,
            "bump": F.when(bumped, F.col("_new_bump")).otherwise(F.col("bump")),
            "score": F.when(bumped, weighted + F.col("_new_bump")).otherwise(F.col("score")),
        }
    ).drop("_new_bump")


# Legacy configuration key names and the current key each one means.
LEGACY_KEY_NAMES = {
    "id_dossier": "dossier_id",
    "dossier_internal_id": "dossier_internal_id",
    "Domain": "dossier_domain",
    "Title": "dossier_title",
    "dossierLabel": "dossier_label",
    "Channel": "dossier_channel",
    "Dossier_isMigrated": "is_dossier_migrated",
    "Status": "dossier_status",
    "Program_Letter": "aircraft_program_code",
    "Program": "aircraft_program",
    "AircraftID": "manufacturer_aircraft_id",
    "isapplicable_forAll_MSN": "is_applicable_for_all_msn",
    "MSN": "aircraft_msn",
    "Aircraft_Type": "aircraft_type",
    "Aircraft_Model": "aircraft_model",
    "Registration_Number": "registration_number",
    "Aircraft_Flighthrs": "aircraft_flight_hours",
    "Aircraft_Flightcycs": "aircraft_flight_cycles",
    "operator_ICAO": "operator_code_icao",
    "engineSeries": "engine_series",
    "engineModel": "engine_model",
    "component_SerialNum": "component_serial_number",
    "component_PartNum": "component_part_number",
    "component_Flightcycs": "component_flight_cycles",
    "component_FlightHrs": "component_flight_hours",
    "ata_Chapter": "ata_chapter",
    "ata_4d": "ata",
    "Dossier_Requestor_ICAO": "requestor_company_code_icao",
    "Dossier_VisbleBy_ICAO": "visible_by_company_code_icao",
    "Dossier_CreationDate": "creation_time",
    "Dossier_UpDate": "update_time",
    "Dossier_SubmitDate": "submit_time",
    "Dossier_ClosureDate": "closure_time",
    "nb_TotalMessages": "number_total_messages",
    "nb_ClosedMessages": "number_closed_messages",
    "Message_Soonest_ReqDate": "message_soonest_requested_answer_time",
    "highest_Message_Urgency": "highest_message_urgency",
    "Message_Open": "is_message_open",
    "has_Approval_Doc": "has_approval_doc",
    "approval_doc_type": "approval_doc_type",
}

BLANK_SLOT = "BlankParameter"
LEGACY_SLOTS = 10
LEGACY_TIERS = 5


def normalize_scoring_configs(flat: DataFrame, slots: int = LEGACY_SLOTS, tiers: int = LEGACY_TIERS,
                              fleet_key: str = "Fleet_AircraftID") -> DataFrame:
    """Wide legacy configuration rows to ordered slot lists with current key names.

    A wide row has ``parameter_<i>``, ``span_<i>`` and ``tier_<i>_<j>``
    columns for ten slots of five tiers. Blank (``BlankParameter``), ``-``
    and NULL keys are dropped and the remaining slots keep their order;
    legacy key names are translated, unknown ones kept. ``fleet_key`` is the
    legacy name of the second aircraft id, which differs between platforms.
    Each row is reshaped on its own: no shuffle.
    """
    names = F.create_map(*[x for k, v in LEGACY_KEY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    items = F.array(
        *[
            F.struct(
                F.col(f"parameter_{i}").alias("key"),
                F.coalesce(F.col(f"span_{i}"), F.lit(False)).alias("is_span"),
                F.filter(F.array(*[F.col(f"tier_{i}_{j}") for j in range(1, tiers + 1)]), lambda x: x.isNotNull()).alias(
                    "tiers"
                ),
            )
            for i in range(1, slots + 1)
        ]
    )
    kept = F.filter(items, lambda s: s["key"].isNotNull() & ~s["key"].isin(BLANK_SLOT, "-"))
    renamed = F.transform(
        kept,
        lambda s: F.struct(
            F.coalesce(
                F.try_element_at(names, s["key"]),
                F.when(s["key"] == fleet_key, F.lit("fleet_aircraft_id")),
                s["key"],
            ).alias("key"),
            s["is_span"].alias("is_span"),
            s["tiers"].alias("tiers"),
        ),
    )
    keep = [c for c in ("algorithm_id", "config_name", "main_config_flag") if c in flat.columns]
    return flat.select(*keep, renamed.alias("parameters"))

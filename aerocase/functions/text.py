"""Free-text rules over case fields, as Spark expressions.

Return-to-service dates mined from case labels, limitation allowances of
temporary repairs, and the comment-log time field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, as written in labels.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_DIGITS = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(year, month, day) -> Column:
    """The date of integer parts, or NULL when the parts form no real date."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(text, "yyyy-MM-dd")


def rts_date(label, fallback_year: int) -> Column:
    """Return-to-service date written after ``RTS`` in a free-text label.

    The label must contain upper-case ``RTS``. Spaces and ``-/:.,`` are
    removed, then the first ``RTS`` (also inside ``PARTS``) is followed by a
    two-character day, a three-letter month in any case and up to four year
    characters. A numeric year under 100 gets ``20`` in front; a numeric year
    outside 2010 to 2030 gives NULL. A missing or non-numeric year, or an
    impossible date, is retried with ``fallback_year``.
    """
    label = _col(label)
    s = F.translate(label, " -/:.,", "")
    i = F.instr(s, "RTS")
    day_t = s.substr(i + 3, F.lit(2))
    mon_t = s.substr(i + 5, F.lit(3))
    year_t = s.substr(i + 8, F.lit(4))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(mon_t))
    day = F.when(day_t.rlike(_DIGITS), day_t.try_cast("int"))
    year_ok = year_t.rlike(_DIGITS)
    year_text = F.when(year_t.try_cast("int") < 100, F.concat(F.lit("20"), year_t)).otherwise(year_t)
    year = year_text.try_cast("int")
    in_range = (year >= 2010) & (year <= 2030)
    fallback = calendar_date(F.lit(fallback_year), month, day)
    primary = F.coalesce(calendar_date(year, month, day), fallback)
    return (
        F.when(label.isNull() | ~label.contains("RTS"), F.lit(None).cast("date"))
        .when(year_ok & ~in_range, F.lit(None).cast("date"))
        .when(year_ok, primary)
        .otherwise(fallback)
    )


def _counter(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def _whole(value: Column) -> Column:
    """Whole part, held within what the result's ``int`` column can show."""
    return F.greatest(F.least(value, F.lit(2147483647.0)), F.lit(-2147483648.0)).cast("bigint")


def limitation_used_percent(limitation, target_date, as_of_date, total_cycles, component_cycles,
                            total_hours, component_hours) -> Column:
    """Percent of a temporary repair's allowance already used; the worst term wins.

    ``NULL``, empty, ``null`` and ``N/A`` give 0, ``See below`` gives -1. The
    text is cut at the later of the first ``(`` and the first ``which``;
    ``/`` and lower-case ``or`` split terms. A calendar term ``n`` years,
    months, weeks or days is compared with the days since ``target_date``; an
    ``n FC`` or ``n FH`` term with the cycles or hours flown since the
    component was fitted. Unreadable terms and inputs give -1.
    """
    lim = _col(limitation)
    cut_at = F.greatest(F.instr(lim, "(") - 1, F.instr(lim, "which") - 1)
    cut = F.when(cut_at != -1, lim.substr(F.lit(1), cut_at)).otherwise(lim)
    t = F.regexp_replace(F.regexp_replace(cut, "/", "-"), "or", "-")
    t = F.lower(t)
    for plural, single in (("months", "month"), ("years", "year"), ("days", "day")):
        t = F.replace(t, F.lit(plural), F.lit(single))
    for gone in (" ", "temp", "calendar", "("):
        t = F.replace(t, F.lit(gone), F.lit(""))
    terms = F.split(t, "-")

    days_passed = F.datediff(F.lit(as_of_date).cast("date"), F.to_date(_col(target_date)))
    tc, cc = _counter(total_cycles), _counter(component_cycles)
    th, ch = _counter(total_hours), _counter(component_hours)

    def unit_days(term, unit, scale):
        n = term.substr(F.lit(1), F.instr(term, unit) - 1)
        # an allowance of more days than any calendar has uses up nothing
        n_val = F.when(n.rlike(r"^[+]?[0-9]+$"), F.least(n.cast("double"), F.lit(1e12)).cast("bigint"))
        days = F.floor(n_val * F.lit(scale)) if isinstance(scale, float) else n_val * F.lit(scale)
        return F.instr(term, unit) > 0, days

    def calendar_value(term):
        total = F.lit(0).cast("bigint")
        bad = F.lit(False)
        for unit, scale in (("year", 365), ("month", 30.4), ("week", 7), ("day", 1)):
            has, days = unit_days(term, unit, scale)
            bad = bad | (has & days.isNull())
            total = total + F.when(has, days).otherwise(F.lit(0))
        value = F.try_divide(days_passed.cast("double"), total.cast("double")) * 100
        return (
            F.when(bad | days_passed.isNull() | (total == 0), F.lit(-1))
            .otherwise(_whole(value))
        )

    def usage_value(term, total_c, comp_c):
        n = term.substr(F.lit(1), F.instr(term, "f") - 1)
        n_val = F.when(n.rlike(r"^[+]?[0-9]+$"), n.cast("double"))
        value = F.try_divide(total_c.cast("double") - comp_c.cast("double"), n_val) * 100
        return (
            F.when(total_c.isNull() | comp_c.isNull() | n_val.isNull() | (n_val == 0), F.lit(-1))
            .otherwise(_whole(value))
        )

    def term_value(term):
        is_calendar = (
            term.contains("month") | term.contains("year") | term.contains("day") | term.contains("week")
        )
        return (
            F.when(is_calendar, calendar_value(term))
            .when(term.contains("fc"), usage_value(term, tc, cc))
            .when(term.contains("fh"), usage_value(term, th, ch))
            .otherwise(F.lit(-1))
        ).cast("bigint")

    worst = F.greatest(F.array_max(F.transform(terms, term_value)), F.lit(-1).cast("bigint"))
    return (
        F.when(lim.isNull() | lim.isin("", "null", "N/A"), F.lit(0))
        .when(lim == "See below", F.lit(-1))
        .otherwise(worst)
    ).cast("int")


#: Date, hours and minutes, seconds, fraction and offset of an ISO-8601 time.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(?:[.,](\d+))?)?(?:Z|([+-]\d{2}):?(\d{2})?)?$"


def epoch_millis_of(text) -> Column:
    """Comment time field to epoch milliseconds, or NULL when unreadable.

    White space around it is ignored. Text containing ``-`` is ISO-8601 (``Z`` or an offset such
    as ``+02:00``, ``+0200`` or ``+02``; none means UTC, a bare date is midnight, digits after the
    milliseconds are cut); other text must be whole epoch milliseconds.
    """
    t = F.regexp_replace(_col(text), r"^[\s\u00A0\uFEFF\u2007\u202F]+|[\s\u00A0\uFEFF\u2007\u202F]+$", "")
    part = lambda k, default: F.coalesce(F.nullif(F.regexp_extract(t, _ISO, k), F.lit("")), F.lit(default))
    iso = F.concat(
        part(1, ""), F.lit("T"), part(2, "00:00"), part(3, ":00"), F.lit("."), F.rpad(part(4, "0"), 3, "0"),
        part(5, "+00"), F.lit(":"), part(6, "00"),
    )
    return (
        F.when(t.contains("-"), F.unix_millis(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))))
        .when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )

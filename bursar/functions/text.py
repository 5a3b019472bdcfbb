"""Text cleaning expressions for the export columns.

Every function returns a Column built from built-in expressions, so the
cleaning runs inside whole-stage code generation with no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules

CONTROL_CHARS = "[\\x{FEFF}\\x{0000}-\\x{001F}\\x{007F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scoped_key(year, id_) -> Column:
    """``<school year>-<id>``; NULL when either part is NULL (``concat`` keeps NULLs)."""
    return F.concat(_col(year), F.lit("-"), _col(id_).cast("string"))


def replace_chain(c, replacements: list[tuple[str, str]]) -> Column:
    """Ordered, unanchored regular-expression rewrites, each applied to the previous result."""
    out = _col(c)
    for pattern, replacement in replacements:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def strip_control(c) -> Column:
    """Delete U+FEFF, U+0000-U+001F (tab, CR, LF included) and U+007F."""
    return F.regexp_replace(_col(c), CONTROL_CHARS, "")


def recode_values(c, groups: list[tuple[object, list]], default=None, keep_other: bool = False) -> Column:
    """First matching value list wins; the rest keep their value or take ``default``."""
    c = _col(c)
    expr = None
    for value, members in groups:
        cond = c.isin(list(members))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = c if keep_other else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def household_town(c) -> Column:
    """Clean a household's typed town before the label check.

    The label check itself needs the list of official town names, which comes
    from the town table; see ``plans.dimensions.dim_households``. Upper-casing
    happens after that check, so mixed-case input falls outside the list.
    """
    return replace_chain(c, rules.HOUSEHOLD_TOWN_REWRITES)


def staff_town(c) -> Column:
    """Expand saint abbreviations, map JARRY to BAIE MAHAULT, delete hyphens."""
    return replace_chain(c, rules.STAFF_TOWN_REWRITES)


def normalize_phone(c, prefixes: list[str] | None = None) -> Column:
    """Delete whitespace and hyphens, a leading country prefix becomes 0, delete '?'.

    The result stays text, so a leading 0 survives.
    """
    prefixes = rules.PHONE_COUNTRY_PREFIXES if prefixes is None else prefixes
    out = F.regexp_replace(_col(c), "[\\s-]", "")
    out = F.regexp_replace(out, "^\\+(" + "|".join(prefixes) + ")", "0")
    return F.regexp_replace(out, "\\?", "")


def derive_email(first, last, domain: str) -> Column:
    """``<first initial>.<first word of surname>@<domain>``, lower-cased; NULL if a name is NULL."""
    initial = F.substring(F.trim(_col(first)), 1, 1)
    surname = F.get(F.split(F.trim(_col(last)), "\\s+"), 0)
    return F.lower(F.concat(initial, F.lit("."), surname, F.lit("@"), F.lit(domain)))


def full_name(last, first) -> Column:
    """Surname, one space, first name; NULL if either is NULL."""
    return F.concat(_col(last), F.lit(" "), _col(first))


def lookup_map(pairs) -> Column:
    """A literal map from the given ``(key, value)`` pairs; the first pair of a repeated key wins."""
    first: dict = {}
    for k, v in pairs:
        first.setdefault(k, v)
    return F.create_map(*[F.lit(x) for kv in first.items() for x in kv])


def service_name(code) -> Column:
    """Service category of an invoice line code; unknown codes pass through unchanged.

    The substring rewrites run once, then one map lookup replaces the ordered
    code lists (a code listed twice keeps its first category).
    """
    rewritten = replace_chain(code, rules.SERVICE_CODE_REWRITES)
    listed = lookup_map((c, name) for name, codes in rules.SERVICE_CODE_LISTS for c in codes)
    return F.coalesce(F.try_element_at(listed, rewritten), rewritten)


def service_id(code, services: list[tuple[int, str]] | None = None) -> Column:
    """Id of the service category of a line code; NULL when the category is unknown."""
    services = rules.SERVICES if services is None else services
    ids = lookup_map((label, sid) for sid, label in services)
    return F.try_element_at(ids, service_name(code)).cast("int")


def class_label(label, grade) -> Column:
    """Second hyphen-separated piece of the label (untrimmed), else the grade.

    A result equal to a middle-school grade is lower-cased.
    """
    piece = F.coalesce(F.get(F.split(_col(label), "-"), 1), _col(grade))
    return F.when(piece.isin(rules.MIDDLE_SCHOOL_GRADES), F.lower(piece)).otherwise(piece)


def level_of_grade(grade) -> Column:
    """Level id from a cleaned class grade; anything else, NULL included, is level 4."""
    return recode_values(grade, rules.GRADE_LEVELS, default=rules.OTHER_LEVEL).cast("int")


def establishment_of_level(level) -> Column:
    """Establishment 1 hosts levels 1 and 3; every other level is establishment 2."""
    return F.when(_col(level).isin(rules.ESTABLISHMENT_ONE_LEVELS), F.lit(1)).otherwise(F.lit(2)).cast("int")


def trimmed_bigint(c) -> Column:
    """Trimmed text as bigint, NULL if it is not an integer."""
    return F.trim(_col(c)).try_cast("bigint")

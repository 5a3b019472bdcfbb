"""Business rule values of the school system.

These lists are data, not logic: they are the codes and labels that the
school's billing software and ledger use, and the cleaning rules must match
them exactly. Each constant is passed into a rule function as an argument, so
a caller can supply an updated list without changing code.
"""

from __future__ import annotations

# The 13 service categories that invoice lines roll up to, by id.
SERVICES: list[tuple[int, str]] = [
    (1, "SCOLARITE"),
    (2, "CANTINE"),
    (3, "ETUDE"),
    (4, "GARDERIE"),
    (5, "VOYAGE"),
    (6, "UNIFORME"),
    (7, "SORTIE"),
    (8, "PSG"),
    (9, "FRAIS"),
    (10, "CAMBRIDGE"),
    (11, "BABY CLUB"),
    (12, "OUTDOOR"),
    (13, "FOURNITURE"),
]

# Substring rewrites applied to invoice line codes before the code lists,
# in order: (regular expression, replacement).
SERVICE_CODE_REWRITES: list[tuple[str, str]] = [
    ("BABY_CLUB|EXT_BABYCLUB", "BABY CLUB"),
    ("EXT_OUTDOOR|OUTDOOR", "OUTDOOR"),
    ("FOURNITURES", "FOURNITURE"),
]

# Invoice line codes that belong to a service category, checked in this order.
SERVICE_CODE_LISTS: list[tuple[str, list[str]]] = [
    ("VOYAGE", ["CM2_TRIP", "CM2TRIP", "VOYAGE_LING_FLL", "VOYAGE_LING_DOMINICA", "VOYAGE_LING_FTL", "CM1VL",
                "VLMFL", "VLCM2", "VL_ATL", "VOYAGES"]),
    ("CANTINE", ["REPAS_THANKSGIVING"]),
    ("UNIFORME", ["JUPES", "UNIFORME", "POLO", "POLOS", "SHORT", "T_SHIRT", "SORCT", "JUPE"]),
    ("PSG", ["PSG_COMPLET", "PSG_DEMI_JOURNEE", "EXT_PSG_COMPLET", "EXT_PSG_DEMI"]),
    ("ETUDE", ["ACADEMIC_WEDNESDAY"]),
    ("FRAIS", ["FRAIS_INS", "FRAIS_REINSC", "FRAIS_REINSCR", "FRAISRETARD", "PENALITE", "LMS", "ACCES_ED",
               "FRAISREJET"]),
    ("SORTIE", ["SORTIES", "KAYAK", "CINETHEATRE_MILETOIL"]),
    ("CAMBRIDGE", ["CAMBDRIDGEEXAM", "CAMBRIDGEEXAM"]),
]

# Ledger posting codes kept out of the level ledger and added to the service
# code vocabulary: late fees and school trips.
LEDGER_SERVICE_CODES: list[str] = ["FRAISRETARD", "VOYAGES"]

# The two meal plans.
MEAL_PLANS: list[tuple[int, str]] = [(1, "DEMI-PENSIONNAIRE"), (2, "EXTERNE")]

# Meal plan recorded when an invoice carries plan 0.
DEFAULT_MEAL_PLAN = 2

# The four levels: id, name, establishment that hosts it.
LEVELS: list[tuple[int, str, int]] = [
    (1, "MATERNELLE", 1),
    (2, "PRIMAIRE", 2),
    (3, "COLLEGE", 1),
    (4, "ACTIVITES EXTRASCOLAIRES", 1),
]

# Level codes of the level export, grouped by level id; other codes get no id.
LEVEL_CODES: list[tuple[int, list[str]]] = [
    (1, ["MAT"]),
    (2, ["PRIM"]),
    (3, ["6E", "5E", "4E", "3E"]),
    (4, ["AE"]),
]

# Class grades grouped by level id; any other grade, NULL included, is level 4.
GRADE_LEVELS: list[tuple[int, list[str]]] = [
    (1, ["TP", "PS", "MS", "GS"]),
    (2, ["CP", "CE1", "CE2", "CM1", "CM2"]),
    (3, ["6EME", "5EME", "4EME", "3EME"]),
]
MIDDLE_SCHOOL_GRADES: list[str] = ["6EME", "5EME", "4EME", "3EME"]
OTHER_LEVEL = 4

# Levels hosted by establishment 1; every other level belongs to establishment 2.
ESTABLISHMENT_ONE_LEVELS: list[int] = [1, 3]

# Classes added by hand for 2024-2025: (school year, class id, code, label, grade).
EXTRA_CLASSES: list[tuple[str, int, str, str, str]] = [
    ("2024-2025", 24, "5EG", "5ème - Gamma", "5EME"),
    ("2024-2025", 25, "5EK", "5ème - Kappa", "5EME"),
    ("2024-2025", 26, "6E", "6ème", "6EME"),
]

# The after-school class: its id and the grade, label and establishment it gets.
AFTER_SCHOOL_CLASS = (20, "AE", "Activités ExtraScolaires", 1)

# Class ids retired in 2024-2025 and the ids their pupils moved to.
CLASS_REMAP_2024_2025: dict[int, int] = {11: 25, 9: 24, 23: 26}
CLASS_REMAP_YEAR = "2024-2025"
RETIRED_CLASS_KEYS: list[str] = ["2024-2025-9", "2024-2025-11"]

# Pupil ids merged into another id in every year.
PUPIL_REMAP: dict[int, int] = {575: 668}

# Head-count targets: default target and maximum, and the smaller target of 3EME.
TARGET_COUNT = 20
TARGET_COUNT_BY_GRADE: dict[str, int] = {"3EME": 10}
MAXIMUM_COUNT = 22

# Establishment dropped from the establishment dimension, and the name rewrite.
DROPPED_ESTABLISHMENT = 3
ESTABLISHMENT_NAME_REWRITES: list[tuple[str, str]] = [("COLLEGE", "PRIMARY")]

# Home department of the town dimension and the catch-all household town.
HOME_DEPARTMENT = "GUADELOUPE"
OUTSIDE_TOWN = "HORS GUADELOUPE"
OUTSIDE_TOWN_ID = 33

# Household town rewrites, in order (regular expression, replacement).
HOUSEHOLD_TOWN_REWRITES: list[tuple[str, str]] = [
    ("STE ", "SAINTE "),
    ("ST ", "SAINT "),
    ("Baie-Mahault", "BAIE MAHAULT"),
    ("BAIE-", "BAIE MAHAULT"),
    ("BAIE MAHAULTMAHAULT", "BAIE MAHAULT"),
    ("-", " "),
]

# Staff town rewrites, in order.
STAFF_TOWN_REWRITES: list[tuple[str, str]] = [
    ("STE ", "SAINTE "),
    ("ST ", "SAINT "),
    ("JARRY", "BAIE MAHAULT"),
    ("-", ""),
]

# Phone prefixes of the overseas departments and France, replaced by a 0.
PHONE_COUNTRY_PREFIXES: list[str] = ["590", "596", "594", "33"]

# Text that the export writes for a missing compact date.
MISSING_DATE_TOKENS: list[str] = ["NULL", "", "0", "NaN", "InvalidDate", "00000000"]

# Postcodes known to be wrong in the guardian export.
BAD_POSTCODES: list[str] = ["H4V1H2"]

# Fallback profession when a guardian has neither occupation code.
DEFAULT_PROFESSION = 99

# Billing run type rewrites, in order.
RUN_TYPE_REWRITES: list[tuple[str, str]] = [("Toutes", "Calculées")]

# Ledger account code rewrites before the level lookup, in order.
LEDGER_LEVEL_REWRITES: list[tuple[str, str]] = [("TPS", "MATERNELLE")]

# Monthly rent of the premises, used by the EBITDA measures.
RENT_MONTHLY = 25000

# School years of the calendar: first and last starting year.
FIRST_SCHOOL_YEAR = 2021
LAST_SCHOOL_YEAR = 2029

# The school year starts in August (month label) but its month index counts
# September as month 1; the term runs from September to June.
SCHOOL_YEAR_START_MONTH = 8
SCHOOL_MONTH_ONE = 9
TERM_MONTHS: list[int] = [9, 10, 11, 12, 1, 2, 3, 4, 5, 6]

# Default calendar bounds.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2030-12-31"

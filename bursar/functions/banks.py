"""Bank name from the bank code of a French account number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bank codes of some large French banks. A complete table can be passed instead.
BANK_CODES = {
    "10107": "BANQUE POPULAIRE",
    "10278": "CREDIT MUTUEL",
    "17515": "CAISSE D'EPARGNE",
    "20041": "BANQUE POSTALE",
    "30002": "LCL",
    "30003": "SOCIETE GENERALE",
    "30004": "BNP",
    "30006": "CREDIT AGRICOLE",
    "30066": "CIC",
    "40618": "BOURSORAMA",
}

OTHER_BANK = "AUTRES"


def bank_code(iban) -> Column:
    """The five digits after the country and check digits of a French IBAN, grouped by spaces or not; else NULL."""
    iban = F.col(iban) if isinstance(iban, str) else iban
    code = F.regexp_extract(F.upper(F.regexp_replace(iban, r"\s", "")), "^FR[0-9]{2}([0-9]{5})", 1)
    return F.when(code != "", code)


def classify_bank(iban, codes: dict[str, str] | None = None, other: str = OTHER_BANK) -> Column:
    """The bank that ``codes`` names for the account number's bank code; ``other`` for an unknown code or none."""
    names = F.create_map(*[F.lit(x) for pair in (codes or BANK_CODES).items() for x in pair])
    return F.coalesce(F.try_element_at(names, bank_code(iban)), F.lit(other))

"""Rule-based labels: sales direction, market group and plant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.cleanse import title_case


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_direction(
    counterparty,
    country,
    country_code,
    overrides: dict[str, str] | None = None,
    cis_codes: list[str] | None = None,
    cis_prefix: str = rules.CIS_PREFIX,
    other_prefix: str = rules.OTHER_EXPORT_PREFIX,
) -> Column:
    """Market direction by ordered rules, first match wins.

    1. No country code (NULL, not blank) and a firm listed in ``overrides``: its label.
    2. A CIS country code: ``cis_prefix`` + title-cased country.
    3. Otherwise ``other_prefix`` + title-cased country (NULL when the country is NULL).
    """
    overrides = rules.DIRECTION_OVERRIDES if overrides is None else overrides
    cis_codes = rules.CIS_COUNTRY_CODES if cis_codes is None else cis_codes
    cp, country, code = _col(counterparty), _col(country), _col(country_code)
    expr = None
    for firm, label in overrides.items():
        cond = code.isNull() & (cp == F.lit(firm))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    cis = code.isin(cis_codes)
    cis_label = F.concat(F.lit(cis_prefix), title_case(country))
    other_label = F.concat(F.lit(other_prefix), title_case(country))
    if expr is None:
        return F.when(cis, cis_label).otherwise(other_label)
    return expr.when(cis, cis_label).otherwise(other_label)


def classify_prefix(
    c,
    prefixes: list[tuple[str, str]] | None = None,
    default: str = rules.MARKET_GROUP_DEFAULT,
) -> Column:
    """First matching prefix gives the label; other non-NULL text the default; NULL stays NULL."""
    prefixes = rules.MARKET_GROUP_PREFIXES if prefixes is None else prefixes
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for prefix, label in prefixes:
        expr = expr.when(c.startswith(prefix), F.lit(label))
    return expr.otherwise(F.lit(default))


def market_group(direction) -> Column:
    return classify_prefix(direction)


def classify_contains(
    c,
    substrings: list[tuple[str, str]] | None = None,
    default: str = rules.PLANT_DEFAULT,
) -> Column:
    """First contained substring gives the label; anything else, NULL included, the default."""
    substrings = rules.PLANT_SUBSTRINGS if substrings is None else substrings
    c = _col(c)
    expr = None
    for sub, label in substrings:
        cond = F.coalesce(c.contains(sub), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def plant(manufacturer) -> Column:
    return classify_contains(manufacturer)

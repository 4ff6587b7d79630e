"""Business rules as plain data.

Every job takes these as parameters with the values below as defaults, so a
deployment can change a label or a code list without touching job code.
"""

from __future__ import annotations

from decimal import Decimal

# Direction rule 1: firms without a country code get a fixed market label.
DIRECTION_OVERRIDES = {
    "THANH LAM MOTOR TRADING CO": "БЗ-Вьетнам",
    "АО Кранмаш-Комплект": "РФ-комплекты",
    'ООО Торговый дом "Днепровский"': "СНГ-Украина",
    "IMPORTADORA DEL CARIBE S.A.": "БЗ-Куба",
}

# Direction rule 2: ISO numeric codes of the CIS markets (Russia's 643 included).
CIS_COUNTRY_CODES = ["031", "051", "112", "398", "417", "498", "643", "762", "860"]
CIS_PREFIX = "СНГ-"
# Direction rule 3: every other export market.
OTHER_EXPORT_PREFIX = "БЗ-"

# Market group by direction prefix, first match wins; other non-NULL values get the default.
MARKET_GROUP_PREFIXES = [("РФ-", "РФ"), ("СНГ-", "СНГ"), ("ДРКП -", "ДРКП")]
MARKET_GROUP_DEFAULT = "Прочее"

# Plant by manufacturer substring, case-sensitive, first match wins; else the default.
PLANT_SUBSTRINGS = [("ГАЗ", "ГАЗ"), ("ПАЗ", "ПАЗ"), ("КАВЗ", "КАВЗ")]
PLANT_DEFAULT = "Прочее"

# Catalogue rows that may describe a sold kit.
CATALOGUE_MANUFACTURER = "ГАЗПАО"  # upper-cased, spaces removed
CATALOGUE_EXCLUDED_PRODUCT = "Комплект автомобил"

# Classifier property holding the detailed divisional class.
CLASS_PROPERTY = "Подробный по дивизионам (с 2022 г)"

# Legacy workbook spellings of three firms and their current names.
LEGACY_COUNTERPARTY_RENAMES = {
    'ТОО "Степмотор", БИН-050140001234': "Степмотор ТОО, БИН-050140001234",
    'ТОО "Autoline Steppe", БИН-060240007777': "Autoline Steppe, БИН-060240007777 ТОО",
    'ООО "АЗОВМАШ ТРАНС"': "АЗОВМАШ ТРАНС ООО",
}

# Drawing code at the start of a legacy kit description.
DRAWING_CODE_PATTERN = r"^[A-ZА-Я0-9]{3,6}-[0-9]{7}"
# Numeric prefix of a legacy variant, e.g. "260-Бортовая".
VARIANT_PREFIX_PATTERN = r"^[0-9]{1,10}-"

# Cut-over between the legacy history and the current feed.
LEGACY_FIRST_MONTH = "2015-01-01"
LEGACY_LAST_MONTH = "2022-07-01"
CURRENT_FIRST_MONTH = "2022-08-01"

# Constant attributes of the live contracting rows.
CONTRACTING_MANUFACTURER = "ГАЗ ПАО "  # the trailing space is part of the key
CONTRACTING_PAYMENT_KIND = "Неизвестно"
CONTRACTING_PRODUCT_KIND = "Комплекты"
CONTRACTING_LOOKBACK_MONTHS = 8

# Weekly split of a monthly plan; week 4 takes the remainder.
WEEK_WEIGHTS = (Decimal("0.7"), Decimal("0.2"), Decimal("0.05"))

# Months restated by each daily run: the run month and the five before it.
RESTATE_BACK_MONTHS = 5

# Historical check: units of a fixed year compared with a known total.
FIXED_CHECK_YEAR = 2016
FIXED_CHECK_TARGET = 480

"""Fact layer: typed kit sales from the current feed and from the legacy workbooks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import rules
from salesmart.functions.classify import sales_direction
from salesmart.functions.cleanse import (
    clean_date,
    clean_decimal,
    clean_integer,
    clean_month,
    date_is_bad,
    decimal_is_bad,
    extract_drawing_code,
    fold_leading_homoglyphs,
    integer_is_bad,
    is_blank,
    strip_prefix,
)
from salesmart.functions.periods import completion_pct
from salesmart.operators.projections import remap_values
from salesmart.plans.dimensions import counterparty_members
from salesmart.schemas import COMBINED_COLUMNS, FACT_COLUMNS, LEGACY_FACT_COLUMNS

# Stage columns cleaned into numbers or dates, with their target type.
INTEGER_COLUMNS = ["ordered_qty", "shipped_qty"]
DECIMAL_COLUMNS = {
    "price": (11, 3), "discount_pct": (6, 3), "net_price": (11, 3),
    "completion_pct": (11, 3), "cost_amount": (11, 3), "revenue": (11, 3),
}
DATE_COLUMNS = ["contract_month", "ship_month", "invoice_date"]


def clean_stage(stage: DataFrame) -> DataFrame:
    """Typed stage rows: locale numbers and dates parsed, drawing folded, blank division NULL."""
    typed = {
        **{c: clean_integer(c) for c in INTEGER_COLUMNS},
        **{c: clean_decimal(c, p, s) for c, (p, s) in DECIMAL_COLUMNS.items()},
        **{c: clean_date(c) for c in DATE_COLUMNS},
        "drawing": fold_leading_homoglyphs("drawing"),
        "division": F.nullif(F.col("division"), F.lit("")),
        "period": F.col("load_date"),
    }
    return stage.withColumns(typed).withColumnRenamed("counterparty_id", "counterparty_source_id")


def build_sales_fact(stage: DataFrame, counterparties: DataFrame | None = None, with_keys: bool = False,
                     divisions: DataFrame | None = None, countries: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The typed sales fact of a stage; every stage row gives one fact row.

    ``counterparties`` is the counterparty dimension (id, source_id, name); when it
    is not given, the members the stage itself defines are used.  Pass a stored
    dimension for a large stage: its size is then known when the join is planned, so
    a small one is broadcast and the wide stage rows never shuffle.  The name comes
    from the dimension, and the direction is derived from name and country.  With
    ``with_keys`` the three surrogate ids are added for storage; ``carry`` names stage
    columns to keep beside the fact's own.
    """
    if counterparties is None:
        counterparties = counterparty_members(stage)
    typed = clean_stage(stage).drop("counterparty")
    names = counterparties.select(
        F.col("source_id").alias("counterparty_source_id"),
        F.col("name").alias("counterparty"),
        *([F.col("id").alias("counterparty_key")] if with_keys else []),
    )
    fact = typed.join(names, "counterparty_source_id", "left").withColumn(
        "direction", sales_direction("counterparty", "country", "country_code")
    )
    if not with_keys:
        return fact.select(*FACT_COLUMNS, *carry)
    keyed = fact
    if divisions is not None:
        keyed = keyed.join(divisions.select(F.col("name").alias("division"), F.col("id").alias("division_key")),
                           "division", "left")
    if countries is not None:
        c = countries.select(F.col("name").alias("_cn"), F.col("code").alias("_cc"), F.col("id").alias("country_key"))
        keyed = keyed.join(c, keyed["country"].eqNullSafe(c["_cn"]) & keyed["country_code"].eqNullSafe(c["_cc"])
                           & (keyed["country"].isNotNull() | keyed["country_code"].isNotNull()), "left").drop("_cn", "_cc")
    extra = [k for k in ("counterparty_key", "division_key", "country_key") if k in keyed.columns]
    return keyed.select(*FACT_COLUMNS, *extra)


def bad_cells() -> dict[str, F.Column]:
    """Per cleaned stage column, whether its text is present and not blank but fails cleaning."""
    return {
        **{c: integer_is_bad(c) for c in INTEGER_COLUMNS},
        **{c: decimal_is_bad(c, p, s) for c, (p, s) in DECIMAL_COLUMNS.items()},
        **{c: date_is_bad(c) for c in DATE_COLUMNS},
    }


def quarantine_summary(stage: DataFrame) -> DataFrame:
    """Filled and unparseable cells per load month and cleaned column, columns without bad cells included."""
    counts = F.array(*[F.struct(F.lit(c).alias("column"), F.count(F.when(~is_blank(c), 1)).alias("filled"),
                                F.count(F.when(bad, 1)).alias("unparsed")) for c, bad in bad_cells().items()])
    cells = stage.groupBy("load_date").agg(counts.alias("cells")).select("load_date", F.inline("cells"))
    return cells.withColumn("unparsed_share", F.try_divide("unparsed", "filled"))


def quarantine_cells(stage: DataFrame) -> DataFrame:
    """Stage cells that are present and not blank but fail cleaning, one row per cell."""
    cells = F.array(*[F.when(bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c, bad in bad_cells().items()])
    return stage.select(
        "load_date", "extracted_at", "annex_id", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("cell")
    ).select("load_date", "extracted_at", "annex_id", "cell.column", "cell.value")


def unparsed_row_flag(stage: DataFrame) -> F.Column:
    """True for a stage row with at least one cell that fails cleaning."""
    return reduce(lambda a, b: a | b, bad_cells().values())


def legacy_revenue(cabins, loose, cost) -> F.Column:
    """Cab sales plus loose-parts sales minus the amount at purchase prices; any NULL gives NULL."""
    return F.col(cabins) + F.col(loose) - F.col(cost)


def backfill_legacy_fact(legacy: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Legacy workbook rows in the fact layout; rows without a kit description are left out."""
    renames = rules.LEGACY_COUNTERPARTY_RENAMES if renames is None else renames
    cp = remap_values("counterparty", renames)
    month = clean_month("shipment_month")
    code = fold_leading_homoglyphs(extract_drawing_code("kit_drawing_number"))
    money = "decimal(11,3)"
    revenue = legacy_revenue("amount_of_realtion_pf_cabins", "amount_of_realtion_placer",
                             "the_amount_of_realtion_in_purchase_prices")
    return legacy.where(F.col("kit_drawing_number").isNotNull()).select(
        month.alias("period"),
        cp.alias("counterparty"),
        F.col("treaty").alias("contract"),
        F.col("application_no").alias("annex_no"),
        month.alias("ship_month"),
        strip_prefix("equipment", rules.VARIANT_PREFIX_PATTERN).alias("variant"),
        code.alias("drawing"),
        strip_prefix("kit_drawing_number", rules.DRAWING_CODE_PATTERN + " ").alias("kit_name"),
        F.replace(F.col("drawing_number_pf"), F.lit(" "), F.lit("")).alias("cab_drawing"),
        F.round("quantity", 0).try_cast("bigint").alias("ordered_qty"),
        "currency",
        F.col("kit_price").try_cast(money).alias("price"),
        F.col("discount").try_cast("decimal(6,3)").alias("discount_pct"),
        F.col("discounted_package_price").try_cast(money).alias("net_price"),
        F.col("pf_cabins_quantity").alias("shipped_qty"),
        completion_pct("pf_cabins_quantity", "quantity").try_cast(money).alias("completion_pct"),
        F.col("the_amount_of_realtion_in_purchase_prices").try_cast(money).alias("cost_amount"),
        revenue.try_cast(money).alias("revenue"),
        "invoice_no",
        F.col("course").alias("fx_rate"),
        clean_date("invoice_date").alias("invoice_date"),
        F.col("torg12_no").alias("waybill_no"),
        clean_date("torg12_date").alias("waybill_date"),
        F.col("amount_of_realtion_placer").cast("decimal(13,3)").alias("loose_parts_amount"),
    ).select(*LEGACY_FACT_COLUMNS)


def legacy_double_uploads(legacy: DataFrame) -> DataFrame:
    """Legacy months uploaded more than once, and the units they overstate.

    A month was uploaded ``uploads`` times when each of its distinct rows occurs a
    multiple of that many times; 1 when only some of its rows repeat.
    """
    distinct = legacy.groupBy(*legacy.columns).agg(F.count(F.lit(1)).alias("n"))
    months = distinct.groupBy(clean_month("shipment_month").alias("month")).agg(
        F.sum("n").alias("rows"), F.collect_set("n").alias("times"),  # distinct counts only: few, however many rows
        F.sum(F.col("pf_cabins_quantity") * F.col("n")).alias("units"))
    common = F.filter(F.sequence(F.lit(1).cast("bigint"), F.array_min("times")), lambda k: F.forall("times", lambda n: n % k == 0))
    months = months.withColumn("uploads", F.array_max(common))
    surplus = F.col("units") - (F.col("units") / F.col("uploads")).cast("bigint")
    return months.select("month", "rows", "uploads", "units", surplus.alias("surplus_units"))


def in_month_range(col: str, lo: str, hi: str) -> F.Column:
    return F.col(col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def denormalize_star(fact: DataFrame, counterparties: DataFrame, divisions: DataFrame, countries: DataFrame) -> DataFrame:
    """A stored fact with the names that its dimension ids stand for, and the market direction that follows from them.

    A firm or country that got another name in its dimension shows it in all its rows,
    without any row being rewritten.  A missing id leaves its names NULL; no row is lost or
    repeated, as an id belongs to one member.
    """
    named = fact.join(counterparties.select(F.col("id").alias("counterparty_key"), F.col("name").alias("counterparty")), "counterparty_key", "left")
    named = named.join(divisions.select(F.col("id").alias("division_key"), F.col("name").alias("division")), "division_key", "left")
    named = named.join(countries.select(F.col("id").alias("country_key"), F.col("name").alias("country"), F.col("code").alias("country_code")), "country_key", "left")
    return named.withColumn("direction", sales_direction("counterparty", "country", "country_code"))


def stage_country_pairs(stage: DataFrame) -> DataFrame:
    """Distinct (counterparty, country) texts of the stage; a missing country is one of its own."""
    return stage.where(F.col("counterparty").isNotNull()).select("counterparty", "country").distinct()


def _id_as(dimension: DataFrame, key: str) -> list[F.Column]:
    """The surrogate id of a stored dimension; members derived on the fly have none."""
    return [F.col("id").alias(key)] if "id" in dimension.columns else []


def resolve_legacy(legacy_fact: DataFrame, counterparties: DataFrame, pairs: DataFrame,
                   countries: DataFrame) -> DataFrame:
    """Give legacy rows counterparty, country and code by name lookups, keeping every match.

    Each step is a left join that keeps every match, so an ambiguous name multiplies
    rows: counterparty members with that exact name, then the distinct
    (counterparty, country) pairs of the current stage (``stage_country_pairs``, where a
    missing country counts like any other), then country members with that name.  All three right sides are small (dimension-sized) and are
    broadcast by adaptive execution from their measured size.
    """
    members = counterparties.select(F.col("name").alias("_member_name"), *_id_as(counterparties, "counterparty_key")).where(F.col("_member_name").isNotNull())
    step1 = legacy_fact.join(members, legacy_fact["counterparty"] == members["_member_name"], "left")
    pairs = pairs.select(F.col("counterparty").alias("_stage_cp"), "country")
    step2 = step1.join(pairs, step1["counterparty"] == pairs["_stage_cp"], "left")
    codes = countries.where(F.col("name").isNotNull()).select(F.col("name").alias("_country_name"),
                                                              F.col("code").alias("country_code"), *_id_as(countries, "country_key"))
    step3 = step2.join(codes, step2["country"] == codes["_country_name"], "left")
    return step3.withColumn("counterparty", F.col("_member_name")).withColumn(
        "direction", sales_direction("counterparty", "country", "country_code")
    ).drop("_member_name", "_stage_cp", "_country_name")


def combined_fact(current_fact: DataFrame, legacy_fact: DataFrame, counterparties: DataFrame,
                  pairs: DataFrame, countries: DataFrame,
                  legacy_first: str = rules.LEGACY_FIRST_MONTH, legacy_last: str = rules.LEGACY_LAST_MONTH,
                  current_first: str = rules.CURRENT_FIRST_MONTH) -> DataFrame:
    """The whole history in one layout: resolved legacy months, then current months."""
    current = current_fact.where(F.col("period") >= F.lit(current_first).cast("date")).withColumn(
        "source", F.lit("current"))
    legacy = resolve_legacy(legacy_fact.where(in_month_range("period", legacy_first, legacy_last)),
                            counterparties, pairs, countries).withColumn("source", F.lit("legacy"))
    legacy = legacy.withColumns({
        "counterparty_source_id": F.lit(None).cast("string"),
        "division": F.lit(None).cast("string"),
        "annex_id": F.lit(None).cast("string"),
        "contract_id": F.lit(None).cast("string"),
        "contract_month": F.lit(None).cast("date"),
    })
    return current.select(*COMBINED_COLUMNS).unionByName(legacy.select(*COMBINED_COLUMNS))


def combined_drawings(current_fact: DataFrame, legacy_fact: DataFrame,
                      legacy_first: str = rules.LEGACY_FIRST_MONTH, legacy_last: str = rules.LEGACY_LAST_MONTH,
                      current_first: str = rules.CURRENT_FIRST_MONTH) -> DataFrame:
    """Distinct drawings of the combined history without running its fan-out joins.

    The legacy resolution only adds matches to rows (left joins), so the drawings
    present are those of the rows that enter it.
    """
    cur = current_fact.where(F.col("period") >= F.lit(current_first).cast("date")).select("drawing")
    leg = legacy_fact.where(in_month_range("period", legacy_first, legacy_last)).select("drawing")
    return cur.unionByName(leg).where(F.col("drawing").isNotNull()).distinct()

"""Named reports and jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet inputs of that
folder and returns the job's result as a lazy DataFrame.  Parameters that a
scheduler would pass (run date, clock) take the documented example values here;
the underlying job functions in ``salesmart.plans`` take them as arguments.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.measures import monthly_sum
from salesmart.plans import checks, dimensions, facts, history, marts, pipeline, reports, retention, stage
from salesmart.rules import CURRENT_FIRST_MONTH
from salesmart.schemas import SALES_KEY
from salesmart.session import new_work_dir, store
from salesmart.sources.tables import CATALOGUE, CLASSIFIER, EXTRACTS, LEGACY, PLANS, RESPONSES, read_table

# Example run parameters used by the named reports.
NOW = datetime(2025, 1, 1, 0, 0, 0)
RUN_DATE = date(2023, 6, 15)
STAGE_AS_OF = datetime(2023, 6, 15, 0, 0, 0)
CONTRACTING_AS_OF = date(2024, 6, 15)
CATCH_UP_START = date(2022, 1, 1)
CATCH_UP_END = date(2024, 6, 30)
REPLAY_END = date(2024, 12, 31)
REPORT_DAY, LATER_REPORT_DAY = date(2024, 3, 15), date(2024, 6, 15)
HISTORY_FIRST, HISTORY_LAST = "2022-01", "2024-12"


class Inputs:
    """Input tables of one folder and the layers derived from them, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @cached_property
    def extracts(self) -> DataFrame:
        return self.table(EXTRACTS)

    @cached_property
    def stage(self) -> DataFrame:
        return stage.stage_latest_extracts(self.extracts)

    @cached_property
    def members(self) -> DataFrame:
        """Counterparty members, stored so that Spark knows their size when it plans the fact's join."""
        return store(dimensions.counterparty_members(self.stage), "members")

    @cached_property
    def stage_triples(self) -> DataFrame:
        """Distinct (counterparty, country, code) of the stage; stored for its several users."""
        return store(self.stage.select("counterparty", "country", "country_code").distinct(), "stage-triples")

    @cached_property
    def countries(self) -> DataFrame:
        return self.stage_triples.where(F.col("country").isNotNull() | F.col("country_code").isNotNull()).select(
            F.col("country").alias("name"), F.col("country_code").alias("code")).distinct()

    @cached_property
    def pairs(self) -> DataFrame:
        return facts.stage_country_pairs(self.stage_triples)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.build_sales_fact(self.stage, self.members)

    @cached_property
    def legacy_fact(self) -> DataFrame:
        return facts.backfill_legacy_fact(self.table(LEGACY))

    @cached_property
    def combined(self) -> DataFrame:
        return facts.combined_fact(self.fact, self.legacy_fact, self.members, self.pairs, self.countries)

    @cached_property
    def monthly(self) -> DataFrame:
        """The combined fact summed per month and sales key, stored once: all that the sales marts need of it."""
        units = monthly_sum(self.combined, "period", SALES_KEY, "shipped_qty", out="shipped_qty")
        return store(units.withColumnRenamed("month", "period"), "monthly-units")

    @cached_property
    def sales(self) -> DataFrame:
        return marts.sales_mart(self.monthly)

    @cached_property
    def matches(self) -> DataFrame:
        # drawings do not depend on counterparty names, so the cleaned stage suffices
        drawings = facts.combined_drawings(facts.clean_stage(self.stage), self.legacy_fact)
        return marts.catalogue_matches(drawings, self.table(CATALOGUE))

    @cached_property
    def classes(self) -> DataFrame:
        return marts.classifier_lookup(self.table(CATALOGUE), self.table(CLASSIFIER))

    @cached_property
    def classified(self) -> DataFrame:
        return marts.classified_mart(self.sales, marts.catalogue_matches(self.monthly, self.table(CATALOGUE)), self.classes)

    @cached_property
    def control_totals(self) -> DataFrame:
        return stage.stage_control_totals(self.extracts)


# --- stage ---------------------------------------------------------------

def stage_latest_extracts(spark, tables_dir):
    """Current stage: each load month's latest extract."""
    return Inputs(spark, tables_dir).stage


def stage_as_of(spark, tables_dir):
    """Stage replayed up to a moment."""
    return stage.stage_as_of(Inputs(spark, tables_dir).extracts, STAGE_AS_OF)


def stage_control_totals(spark, tables_dir):
    """Control totals of every extract batch."""
    return Inputs(spark, tables_dir).control_totals


def extract_version_changes(spark, tables_dir):
    """Records added, removed and kept by each re-extract."""
    return stage.extract_version_changes(Inputs(spark, tables_dir).extracts)


def stage_duplicate_rows(spark, tables_dir):
    """Repeated records in the current stage."""
    return stage.stage_duplicate_rows(Inputs(spark, tables_dir).stage)


def extract_freshness(spark, tables_dir):
    """Extract arrivals per load month."""
    return stage.extract_freshness(Inputs(spark, tables_dir).extracts)


def month_slices_for_runs(spark, tables_dir):
    """Six request windows per run date."""
    return stage.month_slices_for_runs(stage.run_dates(Inputs(spark, tables_dir).extracts))


def plan_checkpoints(spark, tables_dir):
    """Report month and plan checkpoint per run date."""
    return stage.plan_checkpoints(stage.run_dates(Inputs(spark, tables_dir).extracts))


# --- dimensions and fact ---------------------------------------------------

def load_dim_counterparty(spark, tables_dir):
    """Counterparty dimension loaded from the current stage into an empty dimension."""
    return dimensions.load_dim_counterparty(Inputs(spark, tables_dir).stage, None, NOW)


def load_dim_division(spark, tables_dir):
    """Division dimension loaded from the current stage."""
    return dimensions.load_dim_division(Inputs(spark, tables_dir).stage, None, NOW)


def load_dim_country(spark, tables_dir):
    """Country dimension loaded from the current stage."""
    return dimensions.load_dim_country(Inputs(spark, tables_dir).stage, None, NOW)


def replay_dim_counterparty(spark, tables_dir):
    """Counterparty dimension after daily insert-only loads."""
    return history.replay_dim_counterparty(Inputs(spark, tables_dir).extracts, CATCH_UP_START, REPLAY_END)


def build_sales_fact(spark, tables_dir):
    """Typed sales fact of the current stage."""
    return Inputs(spark, tables_dir).fact


def fact_quarantine(spark, tables_dir):
    """Stage cells that fail cleaning."""
    i = Inputs(spark, tables_dir)
    return facts.quarantine_cells(i.stage)


def fact_quarantine_summary(spark, tables_dir):
    """Filled and unparseable cells per load month and column."""
    return facts.quarantine_summary(Inputs(spark, tables_dir).stage)


def legacy_double_uploads(spark, tables_dir):
    """Legacy months uploaded more than once, with the units they overstate."""
    return facts.legacy_double_uploads(Inputs(spark, tables_dir).table(LEGACY))


def restate_fact_window(spark, tables_dir):
    """One daily run's restated fact months."""
    return history.restate_fact_window(Inputs(spark, tables_dir).extracts, RUN_DATE)


def catch_up_fact(spark, tables_dir):
    """Fact after catching up daily runs."""
    return history.catch_up_fact(Inputs(spark, tables_dir).extracts, CATCH_UP_START, CATCH_UP_END)


def backfill_legacy_fact(spark, tables_dir):
    """Legacy workbook rows in the fact layout."""
    return Inputs(spark, tables_dir).legacy_fact


def combined_fact(spark, tables_dir):
    """Full fact history from both feeds."""
    return Inputs(spark, tables_dir).combined


def sales_directions(spark, tables_dir):
    """Direction label per counterparty and country."""
    return marts.sales_directions(Inputs(spark, tables_dir).fact)


# --- marts -------------------------------------------------------------------

def sales_mart(spark, tables_dir):
    """Monthly units with last year and year-to-date."""
    return Inputs(spark, tables_dir).sales


def sales_mart_as_written(spark, tables_dir):
    """Sales mart as the earlier published report computed it."""
    return marts.sales_mart(Inputs(spark, tables_dir).monthly, prior_year="as_written")


def sales_grid(spark, tables_dir):
    """Dense months x keys grid."""
    return marts.sales_grid(Inputs(spark, tables_dir).monthly)


def catalogue_matches(spark, tables_dir):
    """Sold drawings matched to catalogue products."""
    return Inputs(spark, tables_dir).matches


def classifier_lookup(spark, tables_dir):
    """Catalogue products with their detailed class."""
    return Inputs(spark, tables_dir).classes


def classified_mart(spark, tables_dir):
    """Sales mart enriched with product, class, market group and plant."""
    return Inputs(spark, tables_dir).classified


# --- contracting -------------------------------------------------------------


# --- checks --------------------------------------------------------------------

def check_source_total(spark, tables_dir):
    """Run-month mart totals against the source control total."""
    i = Inputs(spark, tables_dir)
    return checks.check_source_total({"sales_mart": i.sales, "classified_mart": i.classified},
                                     i.control_totals, CONTRACTING_AS_OF)


def check_fixed_total(spark, tables_dir):
    """Fixed-year mart totals against a known target."""
    i = Inputs(spark, tables_dir)
    return checks.check_fixed_total({"sales_mart": i.sales, "classified_mart": i.classified}, NOW)


def check_constraints(spark, tables_dir):
    """Constraint violation counts."""
    i = Inputs(spark, tables_dir)
    return checks.check_constraints(i.stage, i.fact, i.table(CATALOGUE))


def mart_reconciliation(spark, tables_dir):
    """Units per month from stage through fact to both marts."""
    i = Inputs(spark, tables_dir)
    return checks.mart_reconciliation(i.control_totals, i.monthly, i.sales, i.classified)


def legacy_counterparty_matches(spark, tables_dir):
    """Resolution of legacy counterparty names."""
    i = Inputs(spark, tables_dir)
    return checks.legacy_counterparty_matches(i.legacy_fact, i.members, i.stage)


# --- reports -------------------------------------------------------------------

def units_by_direction_month(spark, tables_dir):
    """Units, rows and counterparties per month and direction."""
    return reports.units_by_direction_month(Inputs(spark, tables_dir).combined)


def revenue_by_counterparty_year(spark, tables_dir):
    """Revenue, cost and units per year, counterparty and currency."""
    return reports.revenue_by_counterparty_year(Inputs(spark, tables_dir).combined)


def top_drawings_per_year(spark, tables_dir):
    """Ten best-selling drawings per year."""
    return reports.top_drawings_per_year(Inputs(spark, tables_dir).combined)


def yoy_units_by_direction(spark, tables_dir):
    """Year-over-year units per direction."""
    return reports.yoy_units_by_direction(Inputs(spark, tables_dir).combined)


def net_price_consistency(spark, tables_dir):
    """Fact rows with an inconsistent discounted price."""
    return reports.net_price_consistency(Inputs(spark, tables_dir).fact)


def late_reported_shipments(spark, tables_dir):
    """Shipments loaded after their shipment month."""
    return reports.late_reported_shipments(Inputs(spark, tables_dir).fact)


def contract_to_shipment_lag(spark, tables_dir):
    """Months from contract to shipment."""
    return reports.contract_to_shipment_lag(Inputs(spark, tables_dir).fact)


def fx_rates_by_month(spark, tables_dir):
    """Exchange rates per shipment month and currency."""
    return reports.fx_rates_by_month(Inputs(spark, tables_dir).fact)


def legacy_current_overlap_diff(spark, tables_dir):
    """Legacy against current units over the cut-over range."""
    i = Inputs(spark, tables_dir)
    return reports.legacy_current_overlap_diff(i.legacy_fact, i.fact)


def annex_completion(spark, tables_dir):
    """Ordered against shipped units per annex."""
    return reports.annex_completion(Inputs(spark, tables_dir).fact)


def country_code_conflicts(spark, tables_dir):
    """Country spellings and codes per normalised name."""
    return reports.country_code_conflicts(Inputs(spark, tables_dir).stage)


def division_coverage(spark, tables_dir):
    """Share of rows without a usable division."""
    return reports.division_coverage(Inputs(spark, tables_dir).stage)


def counterparty_name_changes(spark, tables_dir):
    """Source ids seen under several names."""
    return reports.counterparty_name_changes(Inputs(spark, tables_dir).stage)


def unmatched_catalogue_drawings(spark, tables_dir):
    """Sold drawings no catalogue product matches."""
    i = Inputs(spark, tables_dir)
    return reports.unmatched_catalogue_drawings(i.combined, i.matches)


def catalogue_fanout(spark, tables_dir):
    """Drawings matched by several products."""
    i = Inputs(spark, tables_dir)
    return reports.catalogue_fanout(i.combined, i.matches)


def approx_distinct_annexes(spark, tables_dir):
    """Approximate distinct annexes per month and direction."""
    return reports.approx_distinct_annexes(Inputs(spark, tables_dir).fact)


def approx_net_price_quantiles(spark, tables_dir):
    """Approximate price quantiles per drawing."""
    return reports.approx_net_price_quantiles(Inputs(spark, tables_dir).fact)


def heavy_hitter_drawings(spark, tables_dir):
    """Drawings with at least 1% of all units."""
    return reports.heavy_hitter_drawings(Inputs(spark, tables_dir).combined)


# --- streams and scheduled runs -------------------------------------------------------


def daily_run(spark, tables_dir):
    """One scheduled day end to end into a fresh warehouse; returns the audit rows."""
    i, (ns, root) = Inputs(spark, tables_dir), _new_warehouse(spark)
    tables = {"extracts": i.extracts, "catalogue": i.table(CATALOGUE), "classifier": i.table(CLASSIFIER),
              "plans": i.table(PLANS), "legacy": i.table(LEGACY)}
    return pipeline.daily_run(spark, tables, ns, root, CONTRACTING_AS_OF, NOW)


# --- insights ------------------------------------------------------------------------------

def counterparty_entity_resolution(spark, tables_dir):
    """Source counterparty ids grouped into firms."""
    from salesmart.plans.insights import counterparty_entity_resolution as resolve
    return resolve(Inputs(spark, tables_dir).stage)


def forecast_kit_demand(spark, tables_dir):
    """Six-month unit forecast per direction and drawing."""
    from salesmart.plans.insights import forecast_kit_demand as forecast
    return forecast(Inputs(spark, tables_dir).combined)


def suggest_product_class(spark, tables_dir):
    """Class suggestions for catalogue products without one."""
    from salesmart.plans.insights import suggest_product_class as suggest
    i = Inputs(spark, tables_dir)
    return suggest(i.table(CATALOGUE), i.classes)


def forecast_backtest(spark, tables_dir):
    """Error of the demand forecast in the last six months, beside two naive forecasts."""
    from salesmart.plans.insights import forecast_backtest as backtest
    return backtest(Inputs(spark, tables_dir).monthly)


def _new_warehouse(spark):
    """Namespace and folder of a warehouse of its own, under the session's shared folder."""
    return "salesmart_" + uuid.uuid4().hex[:8], new_work_dir(spark, "warehouse")


def load_star_history(spark, tables_dir):
    """What an empty warehouse stores of the whole sales history, per feed and month."""
    i, (ns, root) = Inputs(spark, tables_dir), _new_warehouse(spark)
    tables = {"extracts": i.extracts, "legacy": i.table(LEGACY), "catalogue": i.table(CATALOGUE), "classifier": i.table(CLASSIFIER)}
    return pipeline.load_star_history(spark, tables, ns, root, NOW)


def dimension_history(spark, tables_dir):
    """Dimension members with the run that inserted them and the names later seen for them."""
    return history.dimension_history(Inputs(spark, tables_dir).extracts, CATCH_UP_START, REPLAY_END)


def counterparty_retention(spark, tables_dir):
    """New, kept, returned and lost firms per year, with their units."""
    i = Inputs(spark, tables_dir)
    return retention.counterparty_retention(i.stage, i.legacy_fact)


def order_book(spark, tables_dir):
    """Open, contracted and shipped units per direction and month."""
    return reports.order_book(Inputs(spark, tables_dir).fact)


def restated_mart_figures(spark, tables_dir):
    """Sales mart figures that changed between two report days; each day's mart is stored whole before they are compared."""
    i = Inputs(spark, tables_dir)
    legacy = i.combined.where("source = 'legacy'").select("period", *SALES_KEY, "shipped_qty")

    def mart_of(day):
        current = history.catch_up_fact(i.extracts, CATCH_UP_START, day).where(F.col("period") >= F.lit(CURRENT_FIRST_MONTH).cast("date"))
        return store(marts.sales_mart(current.select(*legacy.columns).unionByName(legacy)), f"mart-{day}")

    return marts.restated_figures(mart_of(REPORT_DAY), mart_of(LATER_REPORT_DAY))

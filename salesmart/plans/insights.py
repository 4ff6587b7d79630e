"""Derived insights: firm entity resolution, demand forecast and product class suggestions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.graph import bipartite_components
from salesmart.session import shared_dir


def normalised_firm_name(c) -> F.Column:
    """Upper-cased name with every character other than a letter or digit removed."""
    return F.regexp_replace(F.upper(c), r"[^\p{L}\p{Nd}]", "")


def counterparty_entity_resolution(stage: DataFrame) -> DataFrame:
    """Group source counterparty ids that are one firm.

    Ids and normalised names form a bipartite graph (an edge per observed pair);
    each id's cluster is the smallest id text of its connected component.  The
    result does not depend on row order.
    """
    shared_dir(stage.sparkSession)  # components cut lineage with checkpoints in the shared folder
    usable = (F.col("counterparty_id").isNotNull() & (F.trim("counterparty_id") != "")
              & F.col("counterparty").isNotNull())
    edges = stage.where(usable).select("counterparty_id", normalised_firm_name(F.col("counterparty")).alias("norm")).distinct()
    labels = bipartite_components(edges, "counterparty_id", "norm")
    ids = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ids_in_cluster"))
    names = edges.join(labels, "counterparty_id").groupBy("label").agg(F.count_distinct("norm").alias("names_in_cluster"))
    return labels.join(ids, "label").join(names, "label").select(
        "counterparty_id", F.col("label").alias("cluster_id"), "ids_in_cluster", "names_in_cluster")


def forecast_backtest(fact: DataFrame, horizon: int = 6) -> DataFrame:
    """How far the demand forecast was off in the last ``horizon`` months, per direction, beside two naive ones.

    The forecasts see earlier months only.  An error is the sum of absolute misses over
    the units sold; the naive forecasts repeat the same month of last year, and the last
    month before the ones held out.
    """
    series = ["direction", "drawing"]
    last = F.add_months(fact.agg(F.max("period")).scalar(), -horizon)
    units = fact.groupBy(*series, F.col("period").alias("month")).agg(F.coalesce(F.sum("shipped_qty"), F.lit(0)).cast("double").alias("units"))
    held_out = F.explode(F.array(*[F.add_months(last, h) for h in range(1, horizon + 1)]))
    model = forecast_kit_demand(fact.where(F.col("period") <= last), horizon, last=last)
    figures = {
        "actual": units.where(F.col("month") > last),
        "model": model.select(*series, "month", F.col("forecast_units").alias("units")),
        "same_month": units.withColumn("month", F.add_months("month", 12)).where(F.col("month").between(F.add_months(last, 1), F.add_months(last, horizon))),
        "last_month": units.where(F.col("month") == last).select(*series, held_out.alias("month"), "units"),
        "none": units.select("direction").distinct(),  # directions without sales in any of these months
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [df.withColumn("figure", F.lit(name)) for name, df in figures.items()])
    of = lambda name: F.sum(F.when(F.col("figure") == name, F.col("units")).otherwise(0.0)).alias(name)
    months = rows.groupBy(*series, "month").agg(*[of(name) for name in figures if name != "none"])
    wape = lambda name: F.try_divide(F.sum(F.abs(F.col(name) - F.col("actual"))), F.sum(F.abs("actual")))
    return months.groupBy("direction").agg(F.sum("actual").cast("bigint").alias("actual_units"), wape("model").alias("model_wape"),
                                           wape("same_month").alias("same_month_wape"), wape("last_month").alias("last_month_wape"))


def forecast_kit_demand(fact: DataFrame, horizon: int = 6, season_weight: float = 0.5, last: Column | None = None) -> DataFrame:
    """Monthly units per direction and drawing for the ``horizon`` months after the history.

    The forecast blends the same month of the previous year with the mean of the
    last twelve months (gaps count as zero):
    ``season_weight * units(m - 12) + (1 - season_weight) * mean12``.  Only series
    with sales in the last twelve months are forecast; every figure is an
    aggregate or an equi-join, so the work grows linearly with the fact.  The history
    ends with the month ``last``, by default the newest in the fact.
    """
    last = fact.agg(F.max("period")).scalar() if last is None else last
    recent = fact.where(F.col("period") > F.add_months(last, -12)).groupBy("direction", "drawing", "period").agg(
        F.coalesce(F.sum("shipped_qty"), F.lit(0)).alias("units"))
    level = recent.groupBy("direction", "drawing").agg((F.sum("units") / F.lit(12.0)).alias("mean12"))
    targets = level.select("direction", "drawing", "mean12", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    targets = targets.withColumn("month", F.add_months(last, F.col("h"))).withColumn(
        "season_month", F.add_months(last, F.col("h") - 12))
    seasonal = recent.select("direction", "drawing", F.col("period").alias("season_month"),
                             F.col("units").alias("same_month_last_year"))
    joined = targets.join(seasonal, [targets["direction"].eqNullSafe(seasonal["direction"]),
                                     targets["drawing"].eqNullSafe(seasonal["drawing"]),
                                     targets["season_month"] == seasonal["season_month"]], "left")
    smly = F.coalesce(seasonal["same_month_last_year"], F.lit(0)).cast("double")
    forecast = F.lit(season_weight) * smly + F.lit(1 - season_weight) * targets["mean12"]
    return joined.select(
        targets["direction"], targets["drawing"], targets["month"], targets["h"].alias("horizon"),
        F.round(forecast, 2).alias("forecast_units"), F.round(targets["mean12"], 2).alias("mean12"),
        smly.cast("bigint").alias("same_month_last_year"),
    )


def product_tokens(catalogue: DataFrame) -> DataFrame:
    """(product_id, token): words of the product name, its division and its code prefix."""
    words = F.filter(F.split(F.lower(F.col("product")), r"[^\p{L}\p{Nd}]+"), lambda w: F.length(w) > 1)
    prefix = F.concat(F.lit("code:"), F.regexp_extract(F.col("code65"), r"^([^-]+)-", 1))
    division = F.concat(F.lit("div:"), F.col("division"))
    toks = F.array_union(F.coalesce(words, F.array().cast("array<string>")),
                         F.filter(F.array(prefix, division), lambda t: t.isNotNull() & ~t.endswith(":")))
    return catalogue.select("product_id", F.explode(F.array_distinct(toks)).alias("token"))


def suggest_product_class(catalogue: DataFrame, classes: DataFrame) -> DataFrame:
    """Suggest a detailed class for catalogue products without one.

    A multinomial naive Bayes (add-one smoothing) over product tokens, learned from the products that
    have a class.  Candidates are only the classes that share a token with the
    product (a sparse join, never all product-class pairs); a product sharing no
    token with any labelled product gets the most frequent class.
    """
    labelled = classes.where(F.col("product_class").isNotNull()).select("product_id", "product_class").distinct()
    unlabelled = catalogue.join(classes.where(F.col("product_class").isNotNull()).select("product_id"), "product_id",
                                "left_anti")
    tokens = product_tokens(catalogue)
    train = tokens.join(labelled, "product_id")
    vocab = tokens.select("token").distinct().count()
    class_tokens = train.groupBy("product_class").agg(F.count(F.lit(1)).alias("n_class_tokens"))
    priors = labelled.groupBy("product_class").agg(F.count(F.lit(1)).alias("n_products"))
    total = labelled.count()
    token_class = train.groupBy("token", "product_class").agg(F.count(F.lit(1)).alias("n"))
    cand = product_tokens(unlabelled).join(token_class, "token")
    scored = cand.groupBy("product_id", "product_class").agg(
        F.sum(F.log(F.col("n") + 1)).alias("hits"), F.count(F.lit(1)).alias("matched_tokens"))
    n_tokens = product_tokens(unlabelled).groupBy("product_id").agg(F.count(F.lit(1)).alias("n_tokens"))
    scored = scored.join(priors, "product_class").join(class_tokens, "product_class").join(n_tokens, "product_id")
    score = (F.log(F.col("n_products") / F.lit(float(total))) + F.col("hits")
             - F.col("n_tokens") * F.log(F.col("n_class_tokens") + F.lit(vocab)))
    best = scored.withColumn("score", score).groupBy("product_id").agg(
        F.max_by(F.struct("product_class", "score", "matched_tokens"), F.struct("score", "product_class")).alias("b"))
    fallback = priors.orderBy(F.col("n_products").desc(), F.col("product_class")).limit(1).select(
        F.col("product_class").alias("fallback_class")).first()
    fb = fallback[0] if fallback else None
    out = unlabelled.select("product_id", "code65", "product").join(best, "product_id", "left")
    return out.select(
        "product_id", "code65", "product",
        F.coalesce(F.col("b.product_class"), F.lit(fb)).alias("suggested_class"),
        F.col("b.score").alias("score"),
        F.coalesce(F.col("b.matched_tokens"), F.lit(0)).cast("bigint").alias("matched_tokens"),
    )

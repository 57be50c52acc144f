"""Model evaluation over a scored table.

Every metric takes a *scored* DataFrame: one row per customer with the
prediction ``p`` and the actual value ``y`` (plus slice attributes where
needed), so it works for any model or for logged scores.

Gini follows the project's definition: with ``n`` rows, ``S = sum(y)`` and
``r`` the 1-based rank by ``p`` descending (tied rows take their mean
rank), ``G = 2((n + 1)S - sum(r y)) / (nS) - 1``, and 0 when ``n = 0`` or
``S = 0``. Rows are grouped by prediction first, and the ranks come from
``ranking.exclusive_running_sums``, so no step orders the whole table in
one task and heavily tied predictions collapse to one row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.draws import seeded_digits
from spendcast.functions.numeric import is_number
from spendcast.operators.ranking import exclusive_running_sums, ordered_running_sums
from spendcast.session import checkpointed

SLICE_COLUMNS = ("country", "acquisition_channel")
# Limits of a model fit for release.
MAX_RMSE = 250.0
MIN_GINI = 0.3


def _gini_expr(n: Column, s: Column, ry: Column) -> Column:
    nd, sd = n.cast("double"), s.cast("double")
    value = F.lit(2.0) * ((nd + F.lit(1.0)) * sd - ry) / (nd * sd) - F.lit(1.0)
    return F.when((n == 0) | s.isNull() | (s == 0), F.lit(0.0)).otherwise(value)


def gini_table(scored: DataFrame, partition_by=(), p: str = "p", y: str = "y",
               with_squared_error: bool = False) -> DataFrame:
    """n, total_label and gini, per group of ``partition_by`` (or overall).

    With ``with_squared_error`` also ``_sse``, the sum of (y - p)^2, so RMSE
    comes from the same pass.
    """
    err = F.pow(F.col(y).cast("double") - F.col(p).cast("double"), 2)
    by_score = scored.groupBy(*partition_by, p).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(F.col(y).cast("double")).alias("_sy"),
        F.sum(err).alias("_sse_g"))
    ranked = exclusive_running_sums(by_score, p, ["_cnt"], descending=True, partition_by=partition_by)
    mid_rank = F.col("before__cnt").cast("double") + (F.col("_cnt").cast("double") + F.lit(1.0)) / F.lit(2.0)
    agg = ranked.groupBy(*partition_by).agg(
        F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("_sy"), F.lit(0.0)).alias("total_label"),
        F.sum(mid_rank * F.col("_sy")).alias("_ry"),
        F.sum("_sse_g").alias("_sse"),
    )
    extra = ["_sse"] if with_squared_error else []
    return agg.select(*partition_by, "n", "total_label",
                      _gini_expr(F.col("n"), F.col("total_label"), F.col("_ry")).alias("gini"), *extra)


def gini(scored: DataFrame, p: str = "p", y: str = "y") -> DataFrame:
    """One row: n, total_label (S) and gini over all scored rows."""
    return gini_table(scored, (), p, y)


def cumulative_gains(scored: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Running share of actual value when customers are taken by prediction.

    Order is p descending, ties by key ascending. One row per customer:
    key, rank, p, y, cum_share (null when the total of y is 0).
    """
    total = scored.agg(F.sum(F.col("y").cast("double"))).first()[0] or 0.0
    with_one = scored.withColumn("_one", F.lit(1).cast("bigint")).withColumn("y", F.col("y").cast("double"))
    ranked = ordered_running_sums(with_one, "p", key, ["_one", "y"], descending=True)
    share = (F.col("before_y") + F.col("y")) / F.lit(total) if total != 0 else F.lit(None).cast("double")
    return ranked.select(
        key, (F.col("before__one") + 1).alias("rank"), "p", "y", share.alias("cum_share"))


def test_count(n: int, test_share: float = 0.2) -> int:
    """ceil(test_share * n) computed exactly (0.2 * 15 is 3, not 4)."""
    frac = Fraction(str(test_share))
    return -((-n * frac.numerator) // frac.denominator)


def assign_split(df: DataFrame, key: str = "CustomerID", test_share: float = 0.2, seed: int = 42,
                 salt: str = "split") -> DataFrame:
    """Seeded split with exact sizes: the ceil(share * n) smallest draws are test.

    Draws come from the key, so the split does not depend on row order or
    partitioning. ``key`` is unique. Adds a ``split`` column ('test' or
    'train'). No row is ranked: counts per leading digits of the draw, then
    per whole draw, find the last test row, and each row is compared with it.
    """
    digits = seeded_digits(key, salt, seed)
    by_prefix = df.groupBy(F.substring(digits, 1, 4).alias("d")).count().orderBy("d").collect()
    left = test_count(sum(r["count"] for r in by_prefix), test_share)
    prefix, left = _last_taken(by_prefix, left)
    if prefix is None:
        return df.withColumn("split", F.lit("train"))
    inside = df.where(F.substring(digits, 1, 4) == prefix)
    draw, left = _last_taken(inside.groupBy(digits.alias("d")).count().orderBy("d").collect(), left)
    last_key = inside.where(digits == draw).select(key).orderBy(key).limit(left).agg(F.max(key)).first()[0]
    test = (digits < draw) | ((digits == draw) & (F.col(key) <= F.lit(last_key)))
    return df.withColumn("split", F.when(test, "test").otherwise("train"))


def _last_taken(counts: list, wanted: int):
    """The group holding the ``wanted``-th row, and that row's place inside it."""
    for group in counts:
        if wanted <= group["count"]:
            return (group["d"], wanted) if wanted else (None, 0)
        wanted -= group["count"]
    return None, 0


def holdout_metrics(scored_split: DataFrame) -> DataFrame:
    """n, rmse and gini on the rows whose split is 'test'."""
    test = scored_split.where(F.col("split") == "test")
    g = gini_table(test, with_squared_error=True)
    return g.select("n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"), "gini")


def overfitting_check(scored_split: DataFrame, factor: float = 1.2) -> DataFrame:
    """Train and test RMSE, their ratio and the overfitting flag (ratio > factor)."""
    sq = F.pow(F.col("y").cast("double") - F.col("p").cast("double"), 2)
    agg = scored_split.agg(
        F.sqrt(F.avg(F.when(F.col("split") == "train", sq))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", sq))).alias("test_rmse"),
    )
    ratio = F.when(F.col("train_rmse").isNotNull() & (F.col("train_rmse") != 0),
                   F.col("test_rmse") / F.col("train_rmse"))
    return agg.select("train_rmse", "test_rmse", ratio.alias("ratio")).select(
        "train_rmse", "test_rmse", "ratio",
        F.coalesce(F.col("ratio") > F.lit(factor), F.lit(True)).alias("overfitting"))


def slice_rows(scored: DataFrame, slice_columns=SLICE_COLUMNS) -> DataFrame:
    """Unpivot slice attributes to (slice, value) rows; null values are left out."""
    present = [c for c in slice_columns if c in scored.columns]
    if not present:
        return scored.select("p", "y", F.lit(None).cast("string").alias("slice"),
                             F.lit(None).cast("string").alias("value")).where(F.lit(False))
    long = scored.unpivot(["CustomerID", "p", "y"], list(present), "slice", "value")
    return long.where(F.col("value").isNotNull())


def slice_gini(scored: DataFrame, slice_columns=SLICE_COLUMNS) -> DataFrame:
    """Gini per (slice column, value)."""
    return gini_table(slice_rows(scored, slice_columns), ("slice", "value")).select("slice", "value", "n", "gini")


def critical_slice_check(scored: DataFrame, value: str = "DE", column: str = "country",
                         threshold: float = 0.25) -> DataFrame:
    """Gini within one slice value; passes when above the threshold.

    One row even when the slice is absent: n = 0, gini and passed null.
    """
    sl = scored.where(F.col(column) == F.lit(value))
    g = gini(sl)
    has_rows = F.col("n") > 0
    return g.select(
        F.lit(value).alias("value"), "n",
        F.when(has_rows, F.col("gini")).alias("gini"),
        F.when(has_rows, F.col("gini") > F.lit(threshold)).alias("passed"),
    )


def disparate_impact(scored: DataFrame, group: str = "country", threshold: float = 0.8) -> DataFrame:
    """Lowest group mean prediction over the highest; passes above the threshold.

    Rows with a null group are dropped. Ties pick the alphabetically first
    group. The ratio is null when the highest mean is not positive.
    """
    means = (scored.where(F.col(group).isNotNull())
             .groupBy(group).agg(F.avg(F.col("p").cast("double")).alias("_mean")))
    agg = means.agg(
        F.min_by(F.col(group), F.struct(F.col("_mean"), F.col(group))).alias("min_group"),
        F.min("_mean").alias("min_mean"),
        F.min_by(F.col(group), F.struct(-F.col("_mean"), F.col(group))).alias("max_group"),
        F.max("_mean").alias("max_mean"),
    )
    ratio = F.when(F.col("max_mean") > 0, F.col("min_mean") / F.col("max_mean"))
    return agg.select("min_group", "min_mean", "max_group", "max_mean", ratio.alias("ratio")).withColumn(
        "passed", F.coalesce(F.col("ratio") > F.lit(threshold), F.lit(False)))


def calibration_curve(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean prediction and mean actual in equal-width bins of prediction.

    Bin b holds p in (lo + b w, lo + (b + 1) w]; bin 0 also holds lo. Empty
    bins are omitted; all rows fall in bin 0 when every prediction is equal.
    """
    lo, hi = scored.agg(F.min("p"), F.max("p")).first()
    if lo is None:
        return scored.sparkSession.createDataFrame([], "bin int, n bigint, mean_prediction double, mean_label double")
    w = (hi - lo) / bins
    if w == 0:
        b = F.lit(0)
    else:
        b = sum((F.col("p") > F.lit(lo + k * w)).cast("int") for k in range(1, bins))
    return (scored.withColumn("bin", b.cast("int"))
            .groupBy("bin").agg(F.count(F.lit(1)).alias("n"),
                                F.avg(F.col("p").cast("double")).alias("mean_prediction"),
                                F.avg(F.col("y").cast("double")).alias("mean_label")))


def regression_suite(cases: DataFrame, predictions: DataFrame) -> DataFrame:
    """Re-check curated cases against predictions (CustomerID, p; p may be null).

    A case is missing when its prediction is absent, null or NaN, failed when
    it is outside tolerance, else passed.
    """
    joined = cases.join(predictions, "CustomerID", "left")
    present = is_number(F.col("p"))
    failed = present & (F.abs(F.col("p") - F.col("expected_clv")) > F.col("tolerance"))
    agg = joined.agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(present & ~failed).alias("passed"),
        F.count_if(failed).alias("bugs_reintroduced"),
        F.count_if(~present).alias("missing"),
    )
    verdict = (F.when(F.col("cases") == 0, "skipped")
               .when(F.col("bugs_reintroduced") > 0, "failed").otherwise("passed"))
    return agg.withColumn("verdict", verdict)


def release_gate(rmse, gini_value, fairness_passed, max_rmse: float = MAX_RMSE, min_gini: float = MIN_GINI) -> dict:
    """Accept when rmse <= max_rmse, gini >= min_gini and fairness passed.

    Takes the three collected metrics; a null or NaN metric rejects.
    """
    ok = (_finite(rmse) and rmse <= max_rmse and _finite(gini_value) and gini_value >= min_gini
          and fairness_passed is True)
    return {"rmse": rmse, "gini": gini_value, "fairness_passed": fairness_passed, "accepted": bool(ok)}


RELEASE_GATE_SCHEMA = "rmse double, gini double, fairness_passed boolean, accepted boolean"


def robustness_check(clean: DataFrame, noisy: DataFrame) -> DataFrame:
    """Clean RMSE, noisy RMSE and their percentage change (null if clean is 0).

    Both scored frames are stacked with a tag and reduced in one aggregate.
    """
    tagged = (clean.select(F.lit(False).alias("_noisy"), "y", "p")
              .unionByName(noisy.select(F.lit(True).alias("_noisy"), "y", "p")))
    sq = F.pow(F.col("y").cast("double") - F.col("p").cast("double"), 2)
    both = tagged.agg(
        F.sqrt(F.avg(F.when(~F.col("_noisy"), sq))).alias("clean_rmse"),
        F.sqrt(F.avg(F.when(F.col("_noisy"), sq))).alias("noisy_rmse"),
    )
    change = F.when(F.col("clean_rmse") > 0,
                    F.lit(100.0) * (F.col("noisy_rmse") - F.col("clean_rmse")) / F.col("clean_rmse"))
    return both.withColumn("percent_change", change)


def _finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))

"""How likely a shortage is to be resolved within a week, judged by earlier shortages like it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scarcity import labels
from scarcity.operators.history import shortage_episodes
from scarcity.operators.snapshots import DATE, stored_dates
from scarcity.session import cut_lineage

HORIZON = 7
FIRST_BACKTEST = 28
#: Shortages of all kinds count as so many of the same kind, so that few cases give no extreme estimate.
PRIOR_CASES = 500.0


def shortage_risk(history: DataFrame) -> DataFrame:
    """``as_of, product_name, days_short, probability, resolved`` for the products in shortage on the last
    stored date and, as backtests, on the stored dates whole weeks before it from FIRST_BACKTEST days on.

    ``probability`` is the share of earlier shortages of the same kind that were resolved within a week. A
    kind has an age class and either was listed as resolved in the week before or was not. The share uses weeks that had ended by ``as_of`` only, and no shortages from the
    first stored date, which may be older than they look. ``resolved`` says what happened within the week
    after; it is null for the last date."""
    dates = stored_dates(history)
    first, last = dates.agg(F.min(DATE), F.max(DATE)).first()
    weekly = dates.where(F.datediff(F.lit(last), DATE) % HORIZON == 0).select(F.col(DATE).alias("as_of"))

    # Per product at most one date per day of the calendar.
    ends = history.where(F.col("status") == labels.RESOLVED).groupBy("product_name").agg(F.collect_set(DATE).alias("ends"))
    start = F.date_add("episode_start", F.pmod(F.datediff(F.lit(last).cast("date"), "episode_start"), F.lit(HORIZON)).cast("int"))
    ages = (shortage_episodes(history).where(start <= F.col("episode_end"))
            .select("product_name", "episode_start", F.explode(F.sequence(start, "episode_end", F.expr(f"INTERVAL {HORIZON} DAYS"))).alias("as_of"))
            .join(F.broadcast(weekly), "as_of").join(ends, "product_name", "left"))
    soon = F.exists("ends", lambda day: (day > F.col("as_of")) & (day <= F.date_add("as_of", HORIZON)))
    lately = F.exists("ends", lambda day: (day <= F.col("as_of")) & (day > F.date_sub("as_of", HORIZON)))
    days = F.datediff("as_of", "episode_start").cast("bigint")
    cases = cut_lineage(ages.select("as_of", "product_name", days.alias("days_short"), F.struct(F.floor(F.log2(days + 1)), F.coalesce(lately, F.lit(False))).alias("kind"),
                                    (F.col("episode_start") > F.lit(first)).alias("whole"),
                                    F.when(F.col("as_of") < F.lit(last), F.coalesce(soon, F.lit(False))).alias("resolved")))

    # One row per week and kind: the cases of weeks that had ended by then, of the kind and in all.
    ended = (Window.partitionBy("kind").orderBy("day").rangeBetween(Window.unboundedPreceding, -HORIZON),
             Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -HORIZON))
    counts = (cases.groupBy("as_of", "kind").agg(F.count_if("whole").alias("n"), F.count_if(F.col("whole") & F.col("resolved")).alias("k"))
              .withColumn("day", F.unix_date("as_of")))
    (n, k), (all_n, all_k) = ([F.coalesce(F.sum(c).over(w), F.lit(0)) for c in ("n", "k")] for w in ended)
    usual = (all_k + 1) / (all_n + 10)
    known = counts.select("as_of", "kind", ((k + PRIOR_CASES * usual) / (n + PRIOR_CASES)).alias("probability"))
    shown = (F.col("as_of") == F.lit(last)) | (F.datediff("as_of", F.lit(first)) >= FIRST_BACKTEST)
    return (cases.where(shown).join(F.broadcast(known), ["as_of", "kind"])
            .select("as_of", "product_name", "days_short", "probability", "resolved"))

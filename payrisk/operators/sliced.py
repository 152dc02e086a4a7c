"""Window features of hot accounts, split across tasks by time slice.

A per-account window runs each account in one task.  For an account with a
large share of all rows that task becomes the job's bottleneck, so accounts
above a row threshold are computed here instead, partitioned by *cell*: one
account in one slice, a fixed span of event time.  The results are exactly
those of the per-account windows:

* Row-ordered features (previous row, previous 30 rows, previous located row)
  need what stands right before a cell.  Copies of the account's last 30 rows
  before it, and of its last located one, are put into the cell as borrowed rows.
* Range counts and sums are running sums over events.  A row adds itself when
  it happens and takes itself off again when it leaves the look-back, often in
  a later cell.  An opening event holds the sums of the account's earlier cells.

Every task then holds whole cells, never a whole account: the cell is a single
key, so that Spark can't take rows dealt by account for rows dealt by cell.
Only the small table with a row per cell is read account by account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import HOUR

DEFAULT_SLICE = HOUR
SUM_TYPE = T.DecimalType(25, 2)

INPUTS = ["transaction_id", "account_id", "merchant_id", "amount", "txn_time", "location_city",
          "_us", "_at_flagged", "_is_round"]
ROW_FEATURES = ["prior_count", "prior_sum", "prev_city", "prev_time", "_prev_us", "_prev_located"]


def with_row_features(rows: DataFrame, key: str, amount_rows: int) -> DataFrame:
    """Add what the previous rows with the same ``key`` tell, in order of time and id."""
    ordered = Window.partitionBy(key).orderBy("_us", "transaction_id")
    prior = ordered.rowsBetween(-amount_rows, -1)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    located = F.when(F.col("location_city").isNotNull(),
                     F.struct(F.col("_us").alias("us"), F.col("location_city").alias("city")))
    return rows.select(
        "*",
        F.count(F.lit(1)).over(prior).cast("int").alias("prior_count"),
        F.sum("amount").over(prior).alias("prior_sum"),
        F.lag("location_city").over(ordered).alias("prev_city"),
        F.lag("txn_time").over(ordered).alias("prev_time"),
        F.lag("_us").over(ordered).alias("_prev_us"),
        F.last(located, ignorenulls=True).over(earlier).alias("_prev_located"),
    )


def _cell(slice_us: int, time: str = "_us") -> Column:
    return F.struct("account_id", F.floor(F.col(time) / F.lit(slice_us)).alias("slice"))


def _borrowed(rows: DataFrame, n: int) -> DataFrame:
    """For each cell, the account's last ``n`` rows before it and its last located row."""
    backwards = Window.partitionBy("_cell").orderBy(F.col("_us").desc(), F.col("transaction_id").desc())
    entry = F.struct("_us", "transaction_id", "amount", "txn_time", "location_city")
    located = F.when(F.col("location_city").isNotNull(), entry)
    tails = (rows.withColumn("_from_end", F.row_number().over(backwards)).where(F.col("_from_end") <= n)
             .groupBy("_cell").agg(F.sort_array(F.collect_list(entry)).alias("tail")))
    places = rows.groupBy("_cell").agg(F.max(located).alias("place"))
    by_slice = Window.partitionBy("_cell.account_id").orderBy("_cell.slice")
    before = F.flatten(F.collect_list("tail").over(by_slice.rowsBetween(-n, -1)))
    place = F.last("place", ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1))
    found = (tails.join(places, "_cell").select("_cell", before.alias("before"), place.alias("place"))
             .withColumn("before", F.slice("before", F.greatest(F.size("before") - n + 1, F.lit(1)), n)))
    older = F.filter(F.array("place"), lambda x: x.isNotNull() & ~F.array_contains(F.col("before"), x))
    borrowed = F.concat(older, "before")
    return found.select("_cell", F.explode(borrowed).alias("row")).select("_cell", "row.*")


def _events(rows: DataFrame, p) -> DataFrame:
    """What each row takes off the running sums when it leaves a look-back.

    ``d_recent``, ``d_flagged`` and ``d_round`` count rows of the trailing
    windows; ``left_n`` and ``left_sum`` are the rows that left the longest one.
    """
    def leaving(members: DataFrame, after: int, **changes: Column) -> DataFrame:
        zero = {"d_recent": F.lit(0), "d_flagged": F.lit(0), "d_round": F.lit(0), "left_n": F.lit(0),
                "left_sum": F.lit(0).cast(SUM_TYPE)}
        return members.select("account_id", (F.col("_us") + F.lit(after + 1)).alias("_at"),
                              *[c.alias(n) for n, c in (zero | changes).items()])

    return (leaving(rows, p.velocity_window, d_recent=F.lit(-1))
            .unionByName(leaving(rows.where("_at_flagged"), p.merchant_window, d_flagged=F.lit(-1)))
            .unionByName(leaving(rows.where("_is_round"), p.round_window, d_round=F.lit(-1)))
            .unionByName(leaving(rows, p.amount_time_window, left_n=F.lit(1),
                                 left_sum=F.col("amount").cast(SUM_TYPE))))


def _with_range_features(rows: DataFrame, leaving: DataFrame, plain: DataFrame, slice_us: int) -> DataFrame:
    """Add the trailing counts and sums to ``rows``; ``plain`` has the same rows without features."""
    own = {"d_recent": F.lit(1), "d_flagged": F.col("_at_flagged").cast("int"), "d_round": F.col("_is_round").cast("int"),
           "left_n": F.lit(0), "left_sum": F.lit(0).cast(SUM_TYPE), "came_n": F.lit(1),
           "came_sum": F.col("amount").cast(SUM_TYPE)}

    def arriving(df: DataFrame) -> DataFrame:
        return df.withColumns({"_at": F.col("_us"), **own})

    sums = list(own)
    changes = (arriving(plain).select("account_id", "_at", *sums)
               .unionByName(leaving.withColumns({"came_n": F.lit(0), "came_sum": F.lit(0).cast(SUM_TYPE)}))
               .groupBy(_cell(slice_us, "_at").alias("_cell")).agg(*[F.sum(n).alias(n) for n in sums]))
    earlier = (Window.partitionBy("_cell.account_id").orderBy("_cell.slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Before every row of its cell, also for sums that leave the current instant out.
    opening = changes.select("_cell", (F.col("_cell.slice") * F.lit(slice_us) - 1).alias("_at"),
                             *[F.sum(n).over(earlier).alias(n) for n in sums])
    events = (arriving(rows).withColumn("_is_row", F.lit(True)).withColumn("_cell", _cell(slice_us, "_at"))
              .unionByName(leaving.withColumn("_cell", _cell(slice_us, "_at")), allowMissingColumns=True)
              .unionByName(opening, allowMissingColumns=True))
    # Events are mostly nulls: small when shuffled and large when sorted.  A fixed number
    # of partitions keeps Spark from joining many of them by their small size.
    events = events.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_cell")
    by_time = Window.partitionBy("_cell").orderBy("_at")
    upto = by_time.rangeBetween(Window.unboundedPreceding, 0)
    before = by_time.rangeBetween(Window.unboundedPreceding, -1)

    def total(name: str, frame=upto) -> Column:
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    return (events.select("_is_row", *INPUTS, *ROW_FEATURES, total("d_recent").alias("count_10m"),
                          F.when(F.col("_at_flagged"), total("d_flagged")).alias("flagged_merchant_count_7d"),
                          F.when(F.col("_is_round"), total("d_round")).alias("round_count_24h"),
                          (total("came_n", before) - total("left_n")).alias("_window_count_30d"),
                          (total("came_sum", before) - total("left_sum")).cast(SUM_TYPE).alias("_window_sum_30d"))
            .where("_is_row").drop("_is_row"))


def sliced_features(rows: DataFrame, params, slice_us: int = DEFAULT_SLICE) -> DataFrame:
    """The columns of ``rule_inputs`` for the given rows, computed cell by cell.

    The rows are read several times, so they are kept in the checkpoint folder first.
    """
    rows = rows.select(*INPUTS).checkpoint()
    celled = rows.withColumn("_cell", _cell(slice_us))
    filled = (celled.withColumn("_own", F.lit(True))
              .unionByName(_borrowed(celled, params.amount_rows), allowMissingColumns=True))
    by_row = with_row_features(filled, "_cell", params.amount_rows).where("_own").drop("_own", "_cell")
    return _with_range_features(by_row, _events(rows, params), rows, slice_us)

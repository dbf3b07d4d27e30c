"""Left lookups of business keys against dimensions, with size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.grouped import Asc, with_position


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``max_rows``.

    Above the bound the DataFrame is returned unchanged and the join falls
    back to a shuffled join that adaptive execution may still convert.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


HOT_SHARE = 0.01
HOT_SAMPLE_FRACTION = 0.01
HOT_SALTS = 32


def _typed(value: str, type_name: str):
    return int(value) if type_name in ("bigint", "int", "smallint", "tinyint") else value


def hot_key_values(
    df: DataFrame,
    columns: list[str],
    share: float = HOT_SHARE,
    fraction: float = HOT_SAMPLE_FRACTION,
    seed: int = 29,
) -> dict[str, list]:
    """Per column, the values estimated to hold at least ``share`` of the rows.

    One job: a sample reading only ``columns`` is counted per (column, value)
    and each count is compared with its column's sampled total. Every value
    returned holds at least ``share`` of its column's sample, so at most
    ``1 / share`` values per column come back to the driver. A value reported
    by chance costs only a little extra work in the join, never a wrong result.
    """
    types = dict(df.dtypes)
    pairs = df.select(*columns).sample(withReplacement=False, fraction=fraction, seed=seed).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("string").alias("_v")) for c in columns]))
    )
    counts = pairs.where(F.col("_v").isNotNull()).groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    # One total per column, so the broadcast side has as many rows as ``columns``.
    totals = counts.groupBy("_c").agg(F.sum("_n").alias("_t"))
    hot = counts.join(F.broadcast(totals), "_c").where(F.col("_n") >= F.lit(share) * F.col("_t"))
    found: dict[str, list] = {c: [] for c in columns}
    for r in hot.select("_c", "_v").collect():
        found[r["_c"]].append(_typed(r["_v"], types[r["_c"]]))
    return found


#: Different values that a stored sketch keeps count of, per column.
SKETCH_VALUES = 1000


def key_sketch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row that tells the most frequent values of each column, and the number of rows.

    Sketches of several loads can be stored one below the other; ``hot_values_of`` merges
    them. They take little room however many rows they stand for.
    """
    return df.selectExpr(
        *[f"approx_top_k_accumulate(`{c}`, {SKETCH_VALUES}) AS `{c}`" for c in columns], "count(*) AS n_rows"
    )


def hot_values_of(sketches: DataFrame, columns: Sequence[str], share: float = HOT_SHARE) -> dict[str, list]:
    """Per column, the values that hold at least ``share`` of all rows behind ``sketches``."""
    most = round(1 / share)
    merged = sketches.selectExpr(
        *[f"approx_top_k_estimate(approx_top_k_combine(`{c}`, {SKETCH_VALUES}), {most}) AS `{c}`" for c in columns],
        "sum(n_rows) AS n_rows",
    ).first()
    least = share * (merged.n_rows or 0)
    return {c: [v.item for v in merged[c] or [] if v.item is not None and v["count"] >= least] for c in columns}


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    take: list[str],
    rename: dict[str, str] | None = None,
    null_spread: int = 256,
    hot_keys: list | None = None,
    salts: int = HOT_SALTS,
    valid_on: tuple[str, str, str] | None = None,
    broadcast_rows: int = 0,
) -> DataFrame:
    """Left outer equi-join adding ``take`` columns from ``right``.

    NULL keys never match, unmatched rows keep NULLs, and repeated right keys
    multiply rows. Only the key and the taken columns of ``right`` are read,
    so the join input stays narrow. The strategy (broadcast or sort-merge) is
    left to adaptive execution, which sees the real sizes at run time.

    Left rows whose key is NULL cannot match anything, yet a shuffled join
    would send them all to one partition. The join key is therefore the pair
    (key is NULL, key); for NULL keys the second part is a hash of the row
    modulo ``null_spread``, which scatters those rows over partitions while
    the first part keeps them from matching.

    ``hot_keys`` (for example from ``hot_key_values``) are key values holding
    a large share of the left rows. Their left rows get a salt from a row
    hash, their right rows are repeated once per salt, and the salt joins the
    key, so one key's rows spread over ``salts`` partitions.

    ``valid_on`` names a date of ``left`` and the first and last valid date of
    ``right`` (a NULL last date is open, a NULL first date never valid): only the
    versions valid on that date match.

    A ``right`` of up to ``broadcast_rows`` rows is sent to every executor. The left rows
    then stay where they are, so neither NULL nor hot keys need spreading.
    """
    rename = rename or {}
    small = bool(broadcast_rows) and right.limit(broadcast_rows + 1).count() <= broadcast_rows
    key_type = dict(left.dtypes)[left_key]
    lk, rk = F.col(left_key), F.col(right_key).cast(key_type)
    hot = [] if small else list(hot_keys or [])
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    if hot:
        left_salt = F.when(lk.isin(hot), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0))
        repeats = F.when(rk.isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        right_salt = F.explode(repeats.cast("array<int>"))
    else:
        left_salt, right_salt = F.lit(0), F.lit(0)
    r = right.select(
        F.lit(False).alias("_lk_null"),
        rk.alias("_lk"),
        right_salt.alias("_salt"),
        *([F.col(valid_on[1]).alias("_from"), F.col(valid_on[2]).alias("_to")] if valid_on else []),
        *[F.col(c).alias(rename.get(c, c)) for c in take],
    )
    spread = F.pmod(row_hash, F.lit(null_spread)).cast(key_type)
    lft = left.select(
        "*",
        lk.isNull().alias("_lk_null"),
        F.when(lk.isNull(), spread).otherwise(lk).alias("_lk"),
        left_salt.cast("int").alias("_salt"),
    )
    if small:
        r, cond = F.broadcast(r), lft[left_key] == r["_lk"]
    else:
        cond = (lft["_lk_null"] == r["_lk_null"]) & (lft["_lk"] == r["_lk"]) & (lft["_salt"] == r["_salt"])
    if valid_on:
        day = lft[valid_on[0]]
        cond &= (r["_from"] <= day) & (r["_to"].isNull() | (r["_to"] >= day))
    joined = lft.join(r, cond, "left")
    helpers = ["_lk_null", "_lk", "_salt"]
    for h in helpers:
        joined = joined.drop(lft[h]).drop(r[h])
    return joined.drop("_from", "_to") if valid_on else joined


class LookupCounts:
    """Counts what lookups missed or multiplied, while their result is being written.

    Rows on the right are numbered within their key. A left row without a number found
    nothing, and a second match shows in a row with the number 2, so the counts come from
    the joined rows as they pass and need no scan of their own.
    """

    FIELDS = ("input_rows", "unmatched_rows", "multiplied_rows", "extra_rows")

    def __init__(self):
        self._watched: list[tuple[Observation, Sequence[str]]] = []

    @staticmethod
    def column(name: str) -> str:
        """The column that holds each match's number for the lookup ``name``."""
        return f"_match_{name}"

    def numbered(self, right: DataFrame, key: str, name: str) -> DataFrame:
        """``right`` with each row's number within its key; NULL keys match nothing and go."""
        others = [Asc(c) for c in right.columns if c != key]
        return with_position(right.where(F.col(key).isNotNull()), [key], others, self.column(name))

    def watch(self, joined: DataFrame, names: Sequence[str]) -> DataFrame:
        """``joined`` without the numbers; writing it fills the counts of the lookups ``names``.

        Each lookup is counted as if it were the only one.
        """
        def alone(name: str) -> Column:
            once = F.lit(True)
            for other in names:
                if other != name:
                    once &= F.coalesce(F.col(self.column(other)), F.lit(1)) == 1
            return once

        metrics = []
        for name in names:
            match = F.col(self.column(name))
            found = (F.coalesce(match, F.lit(1)) == 1, match.isNull(), match == 2, match > 1)
            metrics += [
                F.count_if(alone(name) & F.coalesce(c, F.lit(False))).alias(f"{name}_{field}")
                for field, c in zip(self.FIELDS, found, strict=True)
            ]
        observation = Observation()
        self._watched.append((observation, names))
        return joined.observe(observation, *metrics).drop(*[self.column(n) for n in names])

    def rows(self) -> list[tuple]:
        """``(lookup name, *FIELDS)`` for each lookup, once everything is written."""
        return [
            (name, *(found.get(f"{name}_{field}", 0) for field in self.FIELDS))
            for observation, names in self._watched for found in [observation.get] for name in names
        ]

    def report(self, spark: SparkSession) -> DataFrame:
        columns = ", ".join(f"{f} bigint" for f in self.FIELDS)
        return spark.createDataFrame(self.rows(), f"lookup_name string, {columns}")

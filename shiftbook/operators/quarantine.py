"""Quarantine: decide which raw rows are rejected, and why.

Two rule sets exist for the same tables.

*Cast rules* (the default): every copy of a repeated key text is rejected as
``DUPLICATE KEY DETECTED`` (NULL keys count as one value); any other row with a
non-NULL value that does not convert to its type is ``DATA TYPE MISMATCH``.

*Pattern rules*: a row is rejected when a column lacks its expected shape, a
salary text is negative, or its non-NULL key repeats; the first applicable
reason wins: ``INVALID SALARY RANGE``, ``DUPLICATE EMPLOYEE ID``, then
``DATA TYPE MISMATCH``.

Repeated keys are found with an aggregate of key counts that is joined back,
never with a window over the key: a single hot key (a pooled badge, or NULL)
then costs one partial-aggregation row per task instead of pinning every one
of its rows to one task.  Adaptive execution broadcasts the repeated-key list
when it is small and splits skewed partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.functions.parsing import (
    blank_to_null,
    broken,
    fails,
    has_date_pattern,
    has_digit,
    has_time_pattern,
    is_clock,
    is_negative_amount,
    strict_clock_seconds,
    try_clock_seconds,
    try_integer,
    try_iso_date,
)
from shiftbook.operators.specs import (
    DUPLICATE_KEY,
    RULE_DUPLICATE,
    RULE_NEGATIVE_SALARY,
    RULE_TYPE_MISMATCH,
    TYPE_MISMATCH,
    TableSpec,
)

REPEATED = "_key_repeated"


def normalize_raw(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The raw columns of ``spec`` as text, an empty string read as NULL."""
    return df.select([blank_to_null(F.col(c).cast("string")).alias(c) for c in spec.columns])


def repeated_keys(df: DataFrame, key: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Keys whose exact text occurs in more than one row (NULL is one value),
    counted separately per value of the ``within`` columns (a slice day).

    One row per repeated key with its row count.  The count is pre-aggregated
    on each task before the shuffle, so a hot key adds one row per task.
    """
    return (
        df.groupBy(*within, key)
        .agg(F.count(F.lit(1)).alias("_key_rows"))
        .where(F.col("_key_rows") > 1)
    )


def flag_repeated_keys(df: DataFrame, key: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds boolean ``_key_repeated``: the key text (NULL equals NULL) occurs
    more than once in ``df`` (within the same ``within`` values)."""
    cols = [*within, key]
    return flag_keys(df, repeated_keys(df, key, within), cols)


def flag_keys(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Adds boolean ``_key_repeated``: the values of ``cols`` are among the
    (distinct) rows of ``keys``, NULL equal to NULL."""
    dups = keys.select(*[F.col(c).alias(f"_dup_{i}") for i, c in enumerate(cols)], F.lit(True).alias(REPEATED))
    cond = df[cols[0]].eqNullSafe(dups["_dup_0"])
    for i, c in enumerate(cols[1:], start=1):
        cond = cond & df[c].eqNullSafe(dups[f"_dup_{i}"])
    return (
        df.join(dups, cond, "left")
        .drop(*[f"_dup_{i}" for i in range(len(cols))])
        .withColumn(REPEATED, F.coalesce(F.col(REPEATED), F.lit(False)))
    )


def converted(spec: TableSpec, *, strict: bool = False) -> dict[str, Column]:
    """Each raw column converted by its type rule (NULL when it does not convert)."""
    out = {}
    for col, kind in spec.kinds:
        c = F.col(col)
        if kind in ("int", "bigint"):
            out[col] = try_integer(c, kind)
        elif kind == "date":
            out[col] = try_iso_date(c)
        elif kind == "clock":
            out[col] = strict_clock_seconds(c) if strict else try_clock_seconds(c)
        else:
            raise ValueError(f"unknown column kind {kind!r}")
    return out


def cast_failure_flags(spec: TableSpec, *, strict: bool = False) -> dict[str, Column]:
    """Per raw column: True when its non-NULL value does not convert."""
    conv, clocks = converted(spec, strict=strict), {c for c, kind in spec.kinds if kind == "clock"}
    return {c: broken(is_clock(c, strict=strict)) if c in clocks else fails(c, conv[c]) for c in spec.columns}


def any_of(cols) -> Column:
    cols = list(cols)
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def classify_by_cast(raw: DataFrame, spec: TableSpec, *, per_slice: bool = False) -> DataFrame:
    """Raw rows plus ``rejected_reason`` under the cast rules (NULL = kept).

    With ``per_slice``, keys are judged within each slice day alone, as daily loads do.
    """
    within = (spec.slice_column,) if per_slice else ()
    return with_reason(flag_repeated_keys(normalize_raw(raw, spec), spec.key, within), spec)


def with_reason(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows with ``rejected_reason``, once it is known whose key is repeated."""
    mismatch = any_of(cast_failure_flags(spec).values())
    reason = F.when(F.col(REPEATED), F.lit(DUPLICATE_KEY)).when(mismatch, F.lit(TYPE_MISMATCH))
    return flagged.select(*spec.columns, reason.alias("rejected_reason"))


def quarantine_by_cast(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The rejected rows under the cast rules: raw texts and the reason."""
    return classify_by_cast(raw, spec).where(F.col("rejected_reason").isNotNull())


def rule_flags(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows plus one boolean per pattern rule and ``rejected``.

    Flag names: ``bad_<column>`` for the shape rules, ``negative_salary`` when
    the table has an amount column, ``duplicate_key`` and ``rejected``.  A rule
    on a NULL value is False.
    """
    df = flag_repeated_keys(normalize_raw(raw, spec), spec.key)
    flags: dict[str, Column] = {}
    for c in spec.columns:
        if c in spec.digit_columns:
            flags[f"bad_{c}"] = broken(has_digit(c))
        elif c in spec.date_columns:
            flags[f"bad_{c}"] = broken(has_date_pattern(c))
        elif c in spec.time_columns:
            flags[f"bad_{c}"] = broken(has_time_pattern(c))
    if spec.negative_amount_column:
        flags["negative_salary"] = is_negative_amount(spec.negative_amount_column)
    flags["duplicate_key"] = F.col(REPEATED) & F.col(spec.key).isNotNull()
    df = df.select(*spec.columns, *[v.alias(k) for k, v in flags.items()])
    return df.withColumn("rejected", any_of([F.col(k) for k in flags]))


def classify_by_rules(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows plus ``rejected_reason`` under the pattern rules (NULL = kept)."""
    df = rule_flags(raw, spec)
    reason = F.when(~F.col("rejected"), F.lit(None).cast("string"))
    if spec.negative_amount_column:
        reason = reason.when(F.col("negative_salary"), F.lit(RULE_NEGATIVE_SALARY))
    reason = reason.when(F.col("duplicate_key"), F.lit(RULE_DUPLICATE)).otherwise(F.lit(RULE_TYPE_MISMATCH))
    return df.select(*spec.columns, reason.alias("rejected_reason"))


def quarantine_by_rules(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The rejected rows under the pattern rules: raw texts and the reason."""
    return classify_by_rules(raw, spec).where(F.col("rejected_reason").isNotNull())


def exclude_rejected(bronze: DataFrame, rejects: DataFrame, key: str, *, null_safe: bool) -> DataFrame:
    """Bronze rows whose key text equals no rejected key.

    ``null_safe`` decides whether a NULL key matches a NULL rejected key (cast
    rules) or never matches (pattern rules).  Written as a left anti join so
    Spark never materialises the outer-join rows.
    """
    keys = rejects.select(F.col(key).alias("_rej_key")).distinct()
    cond = bronze[key].eqNullSafe(keys["_rej_key"]) if null_safe else bronze[key] == keys["_rej_key"]
    return bronze.join(keys, cond, "left_anti")


def cast_failures(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (unique-key row, column) whose non-NULL value fails its
    type: table_name, row_key, column_name, raw_value."""
    df = flag_repeated_keys(normalize_raw(raw, spec), spec.key).where(~F.col(REPEATED))
    return failing_values(df, spec, strict=False)


def failing_values(df: DataFrame, spec: TableSpec, *, strict: bool) -> DataFrame:
    """Unpivot the values of ``df`` that fail their type rule into
    (table_name, row_key, column_name, raw_value) rows."""
    flags = cast_failure_flags(spec, strict=strict)
    entries = [
        F.when(flags[c], F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in spec.columns
    ]
    exploded = df.select(
        F.col(spec.key).alias("row_key"),
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_f"),
    )
    return exploded.select(
        F.lit(spec.name).alias("table_name"),
        "row_key",
        F.col("_f.column_name").alias("column_name"),
        F.col("_f.raw_value").alias("raw_value"),
    )


def duplicate_key_summary(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys occurring in more than one row, with the number of rows and of
    different rows sharing each key (NULL is one key value)."""
    df = normalize_raw(raw, spec)
    per_row = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(spec.key)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("key_text"),
            F.col("row_count").cast("long"),
            F.col("distinct_rows").cast("long"),
        )
    )
